"""Null-safe joins that handle skewed join keys."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickledger.operators.layout import (
    broadcast_threshold,
    estimated_bytes,
    shuffle_partitions,
)
from brickledger.sources.storage import StoragePath
from brickledger.workspace import scratch_folder, staged

# A key is hot if its rows fill several equal-sized buckets. Capping the bucket count bounds both
# the number of hot keys and the replication of their lookup rows.
_MAX_SHARES = 4000

# Salted keys are hash-partitioned, so the load only balances if each salt covers few rows.
_SALTS_PER_SHARE = 8

_BITMAP_WORDS = 1 << 20


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a plain null-safe join, for inputs with few rows per key, such as two aggregates."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [F.equal_null(key, right_key) for key, right_key in right_keys.items()]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    row_count: str | None = None,
) -> DataFrame:
    """Run a many-to-one join of ``df`` to ``lookup_df``, which must have one row per key.

    Skips staging and measuring the lookup table if its source is already small enough to broadcast.
    """
    if estimated_bytes(lookup_df) <= broadcast_threshold(df.sparkSession):
        return join_on(df, F.broadcast(lookup_df), keys, how)
    return Lookup(lookup_df, row_count).attach_to(df, keys, how)


def split_by_bitmap(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys_df`` on ``keys`` and rows that cannot.

    A fixed-size broadcast bitmap acts as a Bloom filter, so only the candidates need a shuffle for
    an exact join. Beyond tens of millions of keys it saturates and every row becomes a candidate.
    """
    word_index = F.pmod(F.xxhash64(*keys), _BITMAP_WORDS)
    bit_index = F.pmod(F.hash(*keys), 64)
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined_df = df.join(F.broadcast(bitmap_df), word_index == F.col("_word"), "left")
    is_set = F.getbit(F.zeroifnull("_bits"), bit_index) == 1
    return tuple(
        joined_df.filter(condition).select(*df.columns)
        for condition in (is_set, ~is_set)
    )


class Lookup:
    """A reusable lookup table with one row per key, staged and measured once.

    Tables within the session's broadcast threshold are broadcast. Larger ones use a shuffle join
    with hot keys salted. If ``row_count`` names a lookup column holding the other side's row count
    per key, hot keys are detected without scanning that side.
    """

    def __init__(self, lookup_df: DataFrame, row_count: str | None = None):
        spark = lookup_df.sparkSession
        staging_dir = scratch_folder(spark, "lookup")
        self.figures = staged(lookup_df, staging_dir)
        self._row_count = row_count
        self._is_small = StoragePath(spark, staging_dir).size() <= broadcast_threshold(
            spark
        )

    def attach_to(
        self, df: DataFrame, keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join ``df`` to the lookup table. Supports inner, left, semi and anti joins."""
        if self._is_small:
            return join_on(df, F.broadcast(self.figures), keys, how)
        key_hash = F.hash(*keys)
        num_buckets = min(2 * shuffle_partitions(df.sparkSession), _MAX_SHARES)
        if self._row_count:
            hot_keys = _find_hot_keys_by_count(
                self.figures, key_hash, self._row_count, num_buckets
            )
        else:
            hot_keys = _find_hot_keys_by_sketch(df, key_hash, num_buckets)
        if not hot_keys:
            return join_on(df, self.figures, keys, how)
        buckets_by_hash = F.expr(
            f"map({', '.join(f'int({key}), {n}' for key, n in hot_keys.items())})"
        )
        is_hot = key_hash.isin(list(hot_keys))
        num_salts = F.when(
            is_hot, buckets_by_hash[key_hash] * _SALTS_PER_SHARE
        ).otherwise(1)
        # Unlike a random salt, the partition id is stable across task retries.
        salted_df = df.withColumn("_salt", F.spark_partition_id() % num_salts)
        replicated_df = self.figures.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return join_on(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys_by_count(
    lookup_df: DataFrame, key_hash: Column, count_column: str, num_buckets: int
) -> dict:
    """Map each hot key's hash to the number of buckets its rows fill, using per-key counts."""
    [total] = lookup_df.select(F.sum(count_column)).first()
    buckets_filled = F.floor(F.col(count_column) / (total or 1) * num_buckets)
    return dict(
        lookup_df.filter(buckets_filled > 1).select(key_hash, buckets_filled).collect()
    )


def _find_hot_keys_by_sketch(df: DataFrame, key_hash: Column, num_buckets: int) -> dict:
    """Estimate hot keys' bucket counts from hashes that repeat among evenly spaced quantiles."""
    fractions = F.expr(
        f"array({', '.join(f'{bucket / num_buckets}D' for bucket in range(num_buckets))})"
    )
    [quantiles] = df.select(
        F.percentile_approx(key_hash, fractions, 2 * num_buckets)
    ).first()
    return {key: count for key, count in Counter(quantiles or []).items() if count > 1}
