"""Toxicity and quality. The insults and the junk are made up for the tests."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from brickledger.llm import quality, queries, toxicity, training
from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, read_table

CLASSIFIERS = {
    "toxic": (toxicity.train_toxicity, toxicity.score_toxicity),
    "quality": (quality.train_quality, quality.score_quality),
}


def labels(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, toxic int, quality int")
    )


def labelled_corpus(spark):
    """Return documents and labels where every fourth text is toxic and every fifth is junk."""
    rng = random.Random(4)
    doc_rows = []
    label_rows = []
    for doc_id in range(200):
        is_toxic = doc_id % 4 == 0
        is_junk = doc_id % 5 == 0
        text = random_text(rng, 80) + " blockhead numbskull" * is_toxic
        doc_rows.append((doc_id, text.replace(" ", " | ") if is_junk else text))
        label_rows.append((doc_id, int(is_toxic), int(not is_junk)))
    return documents(spark, doc_rows), labels(spark, label_rows)


def test_drop_toxic_catches_unseen_misspellings_and_preserves_columns(spark):
    model = toxicity.train_toxicity(*labelled_corpus(spark))
    text = random_text(random.Random(9), 60)
    docs_df = documents(
        spark, [(1, f"{text} BLOCKHEADZ! numbskuls"), (2, text), (3, None)]
    )
    assert_same_rows(toxicity.drop_toxic(docs_df, model), docs_df.filter("doc_id > 1"))


def test_toxicity_score_is_softmax_of_mean_embedding():
    rng = np.random.default_rng(1)
    model = toxicity.ToxicityModel(
        *(rng.normal(size=shape) for shape in [(64, 4), (4, 2), 2])
    )
    [(subwords, _)] = toxicity.subword_buckets(pa.array(["añb", "c", "añb"]), 64)
    assert len(subwords) == 7 + 2 + 7
    mean_embedding = model.embeddings[subwords].sum(axis=0) / (
        len(subwords) + toxicity.PADDING_SUBWORDS
    )
    exp_logits = np.exp(mean_embedding @ model.weights + model.bias)
    assert model.score(pa.array(["AÑB c, añb"])) == pytest.approx(
        [exp_logits[1] / exp_logits.sum()]
    )


def test_quality_score_matches_brute_force_knn():
    rng = random.Random(7)
    texts = pa.array([random_text(rng, 30) for _ in range(700)])
    model = quality.fit(training.Sample(texts[:100], np.arange(100) % 2))
    expected = []
    for vector in model.embed(texts[100:]):
        nearest = sorted(zip(model.vectors @ vector, model.labels))[-model.neighbours :]
        expected.append(
            sum(cos * label for cos, label in nearest) / sum(cos for cos, _ in nearest)
        )
    assert np.isclose(model.score(texts[100:]), expected, atol=1e-4).mean() > 0.99


def test_knn_includes_all_tied_neighbours():
    sample = training.Sample(pa.array(["same text"] * 20), np.array([1] * 15 + [0] * 5))
    assert quality.fit(sample).score(pa.array(["same text", ""])) == pytest.approx(
        [0.75, 0]
    )


@pytest.mark.parametrize("column", CLASSIFIERS)
def test_training_and_scoring_handle_edge_cases(spark, column):
    train, score = CLASSIFIERS[column]
    docs_df = documents(spark, edge_case_rows(first_id=0))
    label_rows = [(n, n % 2, n % 2) for n in range(8)] + [
        (0, 1, 1),
        (1, None, None),
        (None, 1, 1),
    ]
    model = train(docs_df, labels(spark, label_rows))
    scored_df = score(docs_df, model)
    assert_same_rows(
        scored_df.filter("score BETWEEN 0 AND 1").select("doc_id"),
        docs_df.select("doc_id"),
    )
    assert score(docs_df.limit(0), model).isEmpty()
    assert (
        score(docs_df, train(docs_df, labels(spark, [])))
        .filter("score >= 0.5")
        .isEmpty()
    )


def test_sample_respects_limits_regardless_of_partitioning(spark):
    def collect_sample(corpus_df, **limits):
        sample = training.labelled_sample(
            corpus_df, labels_df, "toxic", training.SampleLimits(**limits)
        )
        return training.Sample(*training.fit_on_executor(sample, tuple))

    docs_df, labels_df = labelled_corpus(spark)
    row_limited = collect_sample(docs_df, rows=30)
    byte_limited = collect_sample(
        docs_df.union(docs_df).repartition(7), rows=30, text_bytes=5000
    )
    assert len(row_limited.texts) == 30
    assert 4000 < len("".join(byte_limited.texts.to_pylist()).encode()) <= 5000
    assert byte_limited.texts == row_limited.texts[: len(byte_limited.texts)]


@pytest.mark.parametrize(
    ("query", "column", "folds", "held_fold"),
    [
        (queries.toxicity_scores, "toxic", 5, 0),
        (queries.quality_scores, "quality", 4, 2),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, ordinary_dir, tmp_path, query, column, folds, held_fold
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % folds == held_fold

    all_labels = read_table(ordinary_dir, "labels")
    corpus = read_table(ordinary_dir, "documents")
    result = query(spark, ordinary_dir).collect()
    assert len(result) == len(corpus) and all(
        r.held_out == is_held_out(r.doc_id) for r in result
    )
    ground_truth = dict(
        zip(all_labels["doc_id"].to_pylist(), all_labels[column].to_pylist())
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in result
            if row.held_out and ground_truth.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.8 * len(predictions) > 0

    train_labels = all_labels.filter(
        [not is_held_out(doc_id) for doc_id in ground_truth]
    )
    pq.write_table(train_labels, tmp_path / "labels.parquet")
    pq.write_table(corpus, tmp_path / "documents.parquet")
    assert_same_rows(query(spark, str(tmp_path)), result, tolerance=1e-6)
