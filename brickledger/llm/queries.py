"""Queries that apply each operator to a whole corpus folder, as functions of ``(spark, data_dir)``.

Results contain counts and digests instead of texts, so that two runs are cheap to compare.
"""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brickledger.llm import (
    decontamination,
    line_dedup,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    secret_scan,
    surrogates,
    token_files,
    toxicity,
)
from brickledger.llm.corpus import read_table
from brickledger.operators.layout import spread
from brickledger.workspace import scratch_folder

BOILERPLATE_MIN_DOCUMENTS = 10
TOKENIZER_NAME = "byte_bpe_50k.json"

# Config key for a new output folder for token files. If unset, they are written to scratch space.
TOKEN_FOLDER_SETTING = "spark.brickledger.corpus.output"

# Surrogates are private only if you set your own secret. Spark redacts config keys named like this.
SECRET_SETTING = "spark.brickledger.surrogates.secret"
_DEFAULT_PUBLIC_SECRET = "brickledger"


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class of exact and near duplicates, identified by its minimum id."""
    classes = near_duplicates.near_duplicate_classes(_read_documents(spark, data_dir))
    return classes.select("doc_id", "class_id", "class_size", "keep")


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing lines that occur in ten or more documents."""
    docs = _read_documents(spark, data_dir)
    bitmaps = line_dedup.compute_keep_bitmaps(
        docs, BOILERPLATE_MIN_DOCUMENTS, keep_first=False
    )
    return line_dedup.apply_bitmaps(docs, bitmaps).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights cycling 1, 2, 3."""
    mix = mixing.mix_sources(_read_documents(spark, data_dir), cycling_weights)
    return mix.words_taken().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII replaced by surrogates."""
    secret = spark.conf.get(SECRET_SETTING, _DEFAULT_PUBLIC_SECRET).encode()
    pseudonymised = surrogates.replace_personal_data(
        _read_documents(spark, data_dir), secret
    )
    return pseudonymised.withColumn("n_replaced", F.size("replacements").cast("long"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the rule-based matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    kinds = [rule.kind for rule in secret_scan.RULES]
    return secret_scan.scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the documents from training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _assign_fold(5) == 0
    model = toxicity.train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return _select_predictions(
        toxicity.score_toxicity(docs, model), is_held_out, threshold=0.5
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every twentieth vector."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(embeddings, is_query=F.col("vec_id") % 20 == 0)


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and return each document's offset, token count and checksum."""
    return write_and_verify_tokens(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the documents from training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _assign_fold(4) == 2
    model = quality.train_quality(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return _select_predictions(
        quality.score_quality(docs, model), is_held_out, threshold=0.7
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matched items."""
    contamination = decontamination.find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def expected_sql(name: str) -> str:
    """Return the reference DuckDB SQL that defines the expected result of query ``name``."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def cycling_weights(sources: list[str | None]) -> list[int]:
    """Return one weight per source, cycling through 1, 2, 3."""
    return [i % 3 + 1 for i in range(len(sources))]


def write_and_verify_tokens(docs: DataFrame) -> DataFrame:
    """Write token files, then read them back and summarize each document.

    The tokenizer is loaded from the folder set in the TOKENIZER_DIR environment variable.
    """
    spark = docs.sparkSession
    output_dir = spark.conf.get(TOKEN_FOLDER_SETTING, None) or scratch_folder(
        spark, "tokens"
    )
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    token_files.write_token_files(docs, output_dir, tokenizer_file)
    return token_files.read_documents(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def _assign_fold(fold_count: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % fold_count


def _select_predictions(
    scored: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
