import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from brickledger.llm import darts, near_duplicates, queries
from brickledger.llm.arrays import counts_to_offsets, hash_integers
from brickledger.llm.near_duplicates import NearDuplicateOptions
from tests.llm.support import documents, edge_case_rows, random_text
from tests.support import brute_force
from tests.support.compare import assert_same_rows, read_table


def shingles(text):
    words = (text or "").lower().encode().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def exact_clusters(rows):
    """Return each document's cluster and its size, using exact pairwise Jaccard similarity."""
    counts = {doc_id: shingles(text) for doc_id, text in rows}
    sets = {
        i: {hash((s, n)) for s in freq for n in range(freq[s])}
        for i, freq in counts.items()
    }
    edges = [(doc_id, doc_id) for doc_id in sets]
    for (a, left), (b, right) in combinations(sets.items(), 2):
        if 0.79 < len(left) / len(right) < 1.26:
            overlap = len(left & right)
            edges += [(a, b)] * (5 * overlap >= 4 * (len(left) + len(right) - overlap))
    clusters = brute_force.find_connected_components(edges)
    return [(i, min(ids), len(ids), i == min(ids)) for ids in clusters for i in ids]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1] * 40, [1] * 30),
        ([5, 1, 1], [1, 1, 5]),
        ([0.5, 2.25], [1.5, 0.75]),
        ([900], [3000]),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(first, second):
    elements = hash_integers(
        np.concatenate([np.arange(len(first)), np.arange(len(second))])
    )
    offsets = counts_to_offsets([len(first), len(second), 0])
    sets = darts.WeightedSets(elements, np.array(first + second), offsets)
    sig1, sig2, empty_sig = darts.signatures(sets, 4096)
    common = sum(map(min, first, second))
    assert (sig1 == sig2).mean() == pytest.approx(
        common / (sum(first + second) - common), abs=0.03
    )
    assert darts.NO_DART not in sig1 and (empty_sig == darts.NO_DART).all()


def test_hot_buckets_chains_and_shared_passages_match_brute_force(spark, as_if_large):
    rng = random.Random(2)
    base = random_text(rng, 150)
    passage = random_text(rng, 100)
    chain = [random_text(rng, 200)]
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    texts = [
        *chain,
        *[apply_random_edits(rng, base, rng.randint(0, 7)) for _ in range(150)],
        *[
            f"{passage} {random_text(rng, rng.choice([5, 14, 20, 60]))}"
            for _ in range(80)
        ],
        *[random_text(rng, 30) for _ in range(20)],
        *["spam " * count for count in (44, 54, 100)],
    ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    options = NearDuplicateOptions(crowded_bucket=10, star_size=100, tile_shingles=1000)
    clusters_df = near_duplicates.near_duplicate_classes(
        documents(spark, rows), options
    )
    assert_same_rows(clusters_df.drop("text_hash", "n_rows"), exact_clusters(rows))


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = edge_case_rows(first_id=1)
    long_text = rows[5][1]
    docs_df = documents(
        spark, [*rows, (20, long_text.upper() + " more"), (21, "No  ID")]
    )
    expected = [rows[0], *rows[3:6], (4, "another text"), (21, "No  ID")]
    assert_same_rows(
        near_duplicates.drop_near_duplicates(docs_df), documents(spark, expected)
    )


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicates.near_duplicate_classes(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, ordinary_dir):
    table = read_table(ordinary_dir, "documents")
    expected = exact_clusters(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist())
    )
    assert_same_rows(queries.near_duplicate_classes(spark, ordinary_dir), expected)
