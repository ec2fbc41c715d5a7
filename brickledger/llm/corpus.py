"""Helpers for reading corpus tables and building document keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brickledger.sources.datasets import table_path

# Composite key that identifies a document in the narrow tables used in place of the full corpus.
DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> list[Column]:
    """Return the expressions that compute ``DOCUMENT_KEY_COLUMNS`` for a corpus row."""
    return [F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash")]


def keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Select the document key, nesting the input in a ``row`` struct to avoid name collisions."""
    return docs_df.select(*document_key(), F.struct("*").alias("row"))


def join_distinct(
    left_df: DataFrame, right_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Deduplicate ``left_df`` on ``keys`` and null-safe join it to ``right_df``.

    Using a single string join key lets the deduplication and the join share a shuffle.
    """
    join_key = F.to_json(F.struct(*keys))
    deduped_df = left_df.withColumn("_key", join_key).dropDuplicates(["_key"])
    return deduped_df.join(
        right_df.withColumn("_key", join_key).drop(*keys), "_key", how
    ).drop("_key")
