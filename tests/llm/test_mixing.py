import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from brickledger.llm import mixing, queries
from brickledger.llm.mixing import MixOptions
from tests.llm.support import documents, edge_case_rows
from tests.support.compare import assert_same_rows, read_table
from tests.support.sessions import get_final_plan

SMALL_OPTIONS = MixOptions(block_words=8, shard_blocks=5)
WEIGHTS = {"hot": 1, "tiny": 5, None: 2, "unwanted": 0}


def numbered_rows():
    """Return document rows in which each word encodes its document ID and position."""
    rng = random.Random(1)
    sources = ["hot"] * 60 + ["tiny"] * 2 + [None] * 30 + ["unwanted"] * 5
    sizes = [rng.choice([0, 1, 7, 8, 30, 150]) for _ in sources]
    return [
        (doc_id, " \t".join(f"{doc_id}:{i}" for i in range(size)), source)
        for doc_id, (size, source) in enumerate(zip(sizes, sources))
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 17, 1000])
def test_permutation_is_bijective_and_depends_on_key(size):
    def permute_indices(key):
        keys = np.full(size, key, np.uint64)
        return mixing.permute(np.arange(size), np.full(size, size), keys).tolist()

    assert sorted(permute_indices(1)) == list(range(size))
    assert size < 17 or permute_indices(1) != permute_indices(2)


def test_capped_targets_redistributes_excess_within_limits():
    targets = mixing.capped_targets(
        np.array([1.0, 2, 3, 2]), np.array([900, 33, 3, 0]), 100
    )
    assert targets.tolist() == [64, 33, 3, 0]


def test_blocks_documents_and_counts_are_consistent_and_meet_targets(
    spark, as_if_large
):
    docs_df = documents(spark, numbered_rows())
    mix = mixing.mix_sources(docs_df, WEIGHTS, SMALL_OPTIONS)
    counts = mix.words_taken().collect()
    blocks = mix.blocks(docs_df).collect()
    for source in WEIGHTS:
        source_rows = [row for row in counts if row.source == source]
        assert sum(row.taken for row in source_rows) == round(source_rows[0].target)
    assert all(row.taken == 3 * row.size for row in counts if row.source == "tiny")

    word_counts = Counter(word for block in blocks for word in block.words)
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert words_per_doc == {row.doc_id: row.taken for row in counts if row.taken}
    assert max(word_counts.values()) == 3
    assert len({(block.shard, block.slot) for block in blocks}) == len(blocks)
    assert max(block.shard for block in blocks) > 64
    assert sum(len(block.words) != 8 for block in blocks) <= 3 * len(WEIGHTS)

    mixed_df = mix.documents(docs_df)
    assert mixed_df.columns == docs_df.columns
    assert get_final_plan(mixed_df).count("Exchange hashpartitioning(_key") == 2
    assert (
        Counter(word for row in mixed_df.collect() for word in row.text.split())
        == word_counts
    )


def test_mix_depends_on_seed_but_not_on_row_order_or_duplicates(spark):
    def collect_pieces(rows, partitions, seed=0):
        options = MixOptions(block_words=8, seed=seed)
        mix = mixing.mix_sources(documents(spark, rows, partitions), WEIGHTS, options)
        return set(mix.pieces().collect())

    rows = numbered_rows()
    assert (
        collect_pieces(rows[::-1] * 2, 5)
        == collect_pieces(rows, 1)
        != collect_pieces(rows, 1, seed=1)
    )


def test_single_source_returns_distinct_non_blank_rows_unchanged(spark):
    docs_df = documents(spark, edge_case_rows())
    mixed_df = mixing.mix_sources(docs_df, queries.cycling_weights).documents(docs_df)
    assert_same_rows(mixed_df, docs_df.distinct().filter(r"text RLIKE '\\S'"))


@pytest.mark.parametrize(
    "rows", [[], [(1, None, "a"), (2, " ", "b")]], ids=["empty", "wordless"]
)
def test_empty_or_blank_input_samples_no_words(spark, rows):
    mix = mixing.mix_sources(documents(spark, rows), queries.cycling_weights)
    assert_same_rows(
        mix.words_taken().select("target", "taken"), [(0.0, 0)] * len(rows)
    )


def test_query_matches_cycling_weights(spark, ordinary_dir):
    doc_sizes = {}
    source_sizes = Counter()
    sampled_counts = defaultdict(int)
    for row in read_table(ordinary_dir, "documents").to_pylist():
        doc_sizes[row["doc_id"]] = len(row["text"].encode().split())
        source_sizes[row["source"]] += doc_sizes[row["doc_id"]]
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted(source_sizes))}
    targets = {
        source: source_sizes.total() * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    result = queries.source_mix(spark, ordinary_dir).collect()
    assert {row.doc_id: row.size for row in result} == doc_sizes
    for row in result:
        assert row.target == pytest.approx(targets[row.source])
        assert row.source_size == source_sizes[row.source] and row.taken <= 3 * row.size
        sampled_counts[row.source] += row.taken
    assert sampled_counts == pytest.approx(targets, abs=0.5)
