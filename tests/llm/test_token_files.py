import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from brickledger.llm import encoding, queries, token_files
from brickledger.llm.token_files import TokenFile, TokenLayout
from tests.llm.support import documents, edge_case_rows, random_text
from tests.support.compare import assert_same_rows, read_table


@pytest.fixture(scope="module")
def tokenizer_file():
    return str(Path(os.environ["TOKENIZER_DIR"]) / queries.TOKENIZER_NAME)


@pytest.fixture(scope="module")
def closed_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", [queries.TOKENIZER_NAME, "word_bpe_49k.json"])
def test_encoder_matches_tokenizer_on_random_text(name, monkeypatch):
    monkeypatch.setattr(encoding, "_MAX_REMEMBERED_PIECES", 2000)
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(
        encoding="utf-8"
    )
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = encoding.Encoder(tokenizer_json)
    parts = [
        *"    \n\n\t\r\x0b\x1c\x00\x85\xa0 　'.,!|<>é中😀sT7",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(8)
    for _ in range(6):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(1000)]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            enc.ids for enc in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_documents_round_trip_in_order_across_shards(
    spark, tmp_path, tokenizer_file, closed_ids
):
    rng = random.Random(1)
    rows = [
        (n * 7 % 101 - 50, random_text(rng, rng.randint(0, 40))) for n in range(101)
    ] + edge_case_rows()
    layout = TokenLayout(sequence_length=16, batch_sequences=40, shards=4)
    path = str(tmp_path / "token files 50%")
    manifest = token_files.write_token_files(
        documents(spark, rows), path, tokenizer_file, layout
    )
    actual = token_files.read_documents(spark, path).orderBy("start").collect()
    assert manifest.count() == 4
    assert_same_rows(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual],
        [(doc_id, closed_ids(text)) for doc_id, text in rows],
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual),
    ][:-1]
    sort_keys = [(row.doc_id is None, row.doc_id) for row in actual]
    assert sort_keys == sorted(sort_keys)


def test_random_access_to_sequences_is_zero_copy(
    spark, tmp_path, tokenizer_file, closed_ids
):
    text = random_text(random.Random(2), 101)
    layout = TokenLayout(sequence_length=32, batch_sequences=3)
    df = documents(spark, [(1, text)])
    [shard] = token_files.write_token_files(
        df, str(tmp_path), tokenizer_file, layout
    ).collect()
    ids = closed_ids(text)
    padding = -len(ids) % 32
    with TokenFile(str(tmp_path / shard.file)) as file:
        allocated_before = pa.total_allocated_bytes()
        sequences = [file[i] for i in reversed(range(len(file)))][::-1]
        assert pa.total_allocated_bytes() <= allocated_before
        assert (
            sum((token_ids.to_pylist() for token_ids, _ in sequences), [])
            == ids + [0] * padding
        )
        masks = sum((mask.to_pylist() for _, mask in sequences), [])
        assert masks == [True] * len(ids) + [False] * padding

    (tmp_path / "shard-000000-lost-attempt.arrow").write_bytes(b"half written")
    assert token_files.read_documents(spark, str(tmp_path)).count() == 1
    with pytest.raises(FileExistsError):
        token_files.write_token_files(df, str(tmp_path), tokenizer_file)


def test_empty_input_produces_no_files(spark):
    assert queries.write_and_verify_tokens(documents(spark, [])).isEmpty()


def test_query_matches_per_document_encoding(spark, ordinary_dir, closed_ids):
    expected, start = [], 0
    for row in read_table(ordinary_dir, "documents").sort_by("doc_id").to_pylist():
        ids = np.array(closed_ids(row["text"]), "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.token_file_contents(spark, ordinary_dir), expected)
