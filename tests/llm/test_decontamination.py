import random
import re

import numpy as np
import pytest

from brickledger.llm import decontamination, queries
from brickledger.llm.arrays import concat_ranges
from brickledger.llm.decontamination import ContaminationOptions
from brickledger.llm.fm_index import FMIndex, suffix_array
from tests.llm.support import (
    run_reference_sql,
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, assert_same_table
from tests.support.sessions import get_final_plan

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def benchmark(spark, items):
    return with_clashing_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def matches(text):
    return list(WORD_PATTERN.finditer((text or "").encode().lower().decode()))


def brute_force(text, items, window):
    word_matches = matches(text)
    words = [match[0] for match in word_matches]
    overlap_indices = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = [match[0] for match in matches(item_text)]
        ngram_size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        }
        for i in range(len(words)) if ngram_size else ():
            if tuple(words[i : i + ngram_size]) in ngrams:
                overlap_indices.update(range(i, i + ngram_size))
                item_ids.add(item_id)
    removed_offsets = set()
    for i in overlap_indices:
        removed_offsets.update(
            range(
                word_matches[i].start(),
                word_matches[i + (i + 1 in overlap_indices)].end(),
            )
        )
    clean_text = "".join(
        char for i, char in enumerate(text or "") if i not in removed_offsets
    )
    is_contaminated = bool(overlap_indices) and 20 * len(overlap_indices) >= len(words)
    return (
        len(words),
        len(overlap_indices),
        is_contaminated,
        sorted(map(str, item_ids - {None})),
        clean_text,
    )


@pytest.mark.parametrize("alphabet", [1, 2, 5, 300])
def test_fm_index_finds_every_occurrence(alphabet):
    rng = np.random.default_rng(alphabet)
    text = np.tile(rng.integers(1, alphabet + 1, 128), 3)
    terminated_text = np.append(text, 0)
    assert suffix_array(terminated_text).tolist() == sorted(
        range(385), key=lambda i: terminated_text[i:].tolist()
    )
    index = FMIndex(text)
    symbols = np.append(text[:60], rng.integers(0, alphabet + 3, 60))
    starts = np.arange(110)
    lengths = rng.integers(1, 9, 110)
    for start, length, row, count in zip(
        starts, lengths, *index.search(symbols, starts, lengths)
    ):
        pattern = symbols[start : start + length].tolist()
        expected = [i for i in range(384) if text[i : i + length].tolist() == pattern]
        assert sorted(index.locate(concat_ranges(row, np.array([count])))) == expected


@pytest.mark.parametrize(
    "options",
    [
        ContaminationOptions(),
        ContaminationOptions(4, shard_bytes=5000, benchmark_block_bytes=900),
    ],
    ids=["default", "small_shards_and_blocks"],
)
def test_find_contamination_matches_brute_force(spark, options):
    rng = random.Random(3)
    items = [
        (n * 5, random_text(rng, size))
        for n, size in enumerate([2, 12, 13, 14, 40, 40])
    ]
    items += [
        items[1],
        (7, items[2][1]),
        (8, None),
        (9, "..."),
        (None, "no ID"),
        (11, "Ж"),
    ]
    rows = edge_case_rows()
    for i in range(60):
        passage = rng.choice(items[:6])[1].split()[
            rng.randint(0, 1) : rng.randint(10, 45)
        ]
        leaked_text = rng.choice([" ", ", ", "\n"]).join(passage).replace("k", "K")
        rows.append(
            (
                i,
                f"{random_text(rng, rng.choice([0, 5, 300]))} {leaked_text} {leaked_text}!",
            )
        )
    item_words = items[2][1].split()
    rows += [(70, " ".join(item_words[:6])), (71, " ".join(item_words[6:]))]
    result_df = decontamination.find_contamination(
        documents(spark, rows, partitions=1), benchmark(spark, items), options
    )
    expected = [
        (doc_id, *brute_force(text, items, options.window)) for doc_id, text in rows
    ]
    assert_same_rows(result_df.drop("spans"), expected)


def test_drops_documents_at_five_percent_overlap_and_preserves_columns(spark):
    docs_df = documents(
        spark, [(1, "leak" + " word" * 19), (2, "leak" + " word" * 20), (3, None)]
    )
    clean_df = decontamination.drop_contaminated(
        docs_df, benchmark(spark, [(1, "Leak")])
    )
    assert_same_rows(clean_df, docs_df.filter("doc_id > 1"))
    assert get_final_plan(clean_df).count("ArrowEvalPython") == 1


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, "some text"), (2, "")])
    benchmark_df = benchmark(spark, [(1, "text")])
    assert decontamination.find_contamination(docs_df.limit(0), benchmark_df).isEmpty()
    assert_same_rows(
        decontamination.drop_contaminated(docs_df, benchmark_df.limit(0)), docs_df
    )


def test_query_matches_reference_sql(spark, ordinary_dir):
    expected = run_reference_sql("benchmark_overlap", ordinary_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(queries.benchmark_overlap(spark, ordinary_dir), expected)
