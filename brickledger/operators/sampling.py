"""Exact-size stratified sampling that is deterministic for a given dataset and seed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickledger.operators.grouping import count_by, row_hash
from brickledger.operators.joins import join_lookup
from brickledger.operators.running import sum_before, with_running_aggregates

# Draws of a heavily duplicated row are exploded in chunks of this size, spread across tasks.
_DRAWS_PER_PIECE = 100_000

# Two 64-bit hashes, since a single one would have collisions among billions of distinct rows.
_DIGEST = ["_digest_a", "_digest_b"]


def stratified_sample(
    df: DataFrame, strata: Sequence[str], interval: int, seed: int
) -> DataFrame:
    """Sample ``ceil(n / interval)`` of each stratum's ``n`` rows, without replacement.

    Uses systematic sampling: each stratum is ordered by a seeded row hash, and rows are selected
    at even intervals from a random start. Every row is equally likely, duplicates are sampled in
    proportion to their count, and only hashes are shuffled to select the sample.
    """
    hash_exprs = {name: row_hash(df.columns, f"{name} {seed}") for name in _DIGEST}
    hashed_df = df.withColumns(hash_exprs)
    counts_df = count_by(hashed_df, *strata, *_DIGEST)
    cumulative_df = with_running_aggregates(
        counts_df, strata, _DIGEST, {"earlier": sum_before(F.col("row_count"))}
    )
    stratum_size = F.count("*")
    sampling_params_df = df.groupBy(*strata).agg(
        stratum_size.alias("size"),
        F.ceil(stratum_size / interval).cast("decimal(18, 0)").alias("wanted"),
        F.pmod(F.xxhash64(F.lit(seed), *strata), stratum_size).alias("start"),
    )
    # Of the first k rows, (k * wanted + start) div size are sampled.
    draws_df = join_lookup(cumulative_df, sampling_params_df, strata).selectExpr(
        *_DIGEST,
        "((earlier + row_count) * wanted + start) div size"
        " - (earlier * wanted + start) div size AS _draws",
    )
    sampled_df = join_lookup(
        hashed_df, draws_df.filter("_draws > 0"), _DIGEST, "inner"
    ).distinct()
    chunks_df = sampled_df.selectExpr(
        "*", f"explode(sequence(1, _draws, {_DRAWS_PER_PIECE})) AS _first"
    )
    exploded_df = chunks_df.repartition(*_DIGEST, "_first").selectExpr(
        "*",
        f"explode(sequence(_first, least(_first + {_DRAWS_PER_PIECE} - 1, _draws))) AS _copy",
    )
    return exploded_df.select(*df.columns)
