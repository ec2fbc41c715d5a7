"""Incrementally maintain the decade histogram as corrections update and delete buildings.

Spark's state store tracks each building's row counts by decade. It is seeded from the table once,
so a batch reads and writes state only for the buildings it changes. Ids are hashed into buckets of
a few hundred, which share one state entry and one call to the state update function.
"""

import json
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from brickledger.functions.calendar import decade
from brickledger.operators.changes import clean_changes
from brickledger.operators.grouping import count_by, sum_columns
from brickledger.sources import datasets
from brickledger.sources.folders import watch_parquet
from brickledger.sources.tables import Table
from brickledger.streaming.runtime import KEPT_VERSIONS, replay, start_foreach_batch
from brickledger.workspace import scratch_folder

IDS_PER_GROUP = 256

_MIN_GROUPS = 256
_DECADE_COUNT_FIELDS = [
    StructField("decade", IntegerType()),
    StructField("row_count", LongType()),
]
_SEED_SCHEMA = StructType(
    [StructField("house_id", StringType()), *_DECADE_COUNT_FIELDS]
)
_COUNT_SCHEMA = StructType(
    [*_DECADE_COUNT_FIELDS, StructField("net_change", LongType())]
)

# Sentinels that keep nulls out of the state: 1 is not a valid decade, and no change is this old.
_NO_DECADE = 1
_MIN_CHANGE_ORDER = -(1 << 63)


class LiveHistogram:
    """Row counts by decade and their ``net_change`` from the initial data, stored in ``folder``.

    ``initial_houses`` is read only when the histogram is created. If the feed will contain far more
    ids, pass their count as ``expected_ids`` and use the same value on every restart.
    """

    def __init__(self, initial_houses: DataFrame, folder: str, expected_ids: int = 0):
        spark = initial_houses.sparkSession
        self._folder = folder
        self._expected_ids = expected_ids
        self._seed = Table(spark, f"{folder}/stored_decades", _SEED_SCHEMA)
        self._counts = Table(
            spark, f"{folder}/decade_histogram", _COUNT_SCHEMA, (), KEPT_VERSIONS
        )
        if not self._counts.exists():
            decade_col = decade(F.col("maintenance_year")).alias("decade")
            self._seed.replace(count_by(initial_houses, "house_id", decade_col))
            self._counts.create_if_absent()

    def start(self, change_feed: DataFrame) -> list[StreamingQuery]:
        """Start a query that publishes the histogram after each micro-batch of changes."""
        [seed_folder] = self._seed.versions.folders()
        num_buckets = (
            max(self._seed.read().count(), self._expected_ids) // IDS_PER_GROUP
            + _MIN_GROUPS
        )
        seed_stream = watch_parquet(change_feed.sparkSession, seed_folder, _SEED_SCHEMA)
        min_order = F.lit(_MIN_CHANGE_ORDER)
        seed_versions = _to_version_rows(
            seed_stream, min_order, min_order, F.col("decade"), F.col("row_count")
        )
        change_versions = _to_version_rows(
            clean_changes(change_feed).where(F.isnotnull("house_id")),
            F.unix_micros("changed_at"),
            F.col("change_id"),
            decade(F.col("maintenance_year")),
            F.when(F.col("is_delete"), 0).otherwise(1),
        )
        deltas = _compute_decade_deltas(
            seed_versions.union(_deduplicate_within_batches(change_versions)),
            F.pmod(F.xxhash64("house_id"), num_buckets),
        )
        return [
            start_foreach_batch(deltas, self._publish, self._folder, "decade_histogram")
        ]

    def read(self) -> DataFrame:
        """Return the non-empty decades. Empty ones stay in storage to preserve their net change."""
        return self._counts.read().where("row_count > 0")

    def _publish(self, deltas: DataFrame, step: int) -> None:
        nullable_deltas = deltas.withColumn(
            "decade", F.nullif("decade", F.lit(_NO_DECADE))
        )
        grouped = nullable_deltas.union(self._counts.read(step - 1)).groupBy("decade")
        self._counts.replace(grouped.agg(*sum_columns("row_count", "net_change")), step)


def stream_decade_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored table's decade histogram after streaming the full change feed."""
    initial_houses = datasets.stored_houses(spark, data_dir)
    histogram = LiveHistogram(initial_houses, scratch_folder(spark, "stream"))
    replay(datasets.register_changes(spark, data_dir), histogram.start)
    return histogram.read()


def _to_version_rows(
    df: DataFrame,
    event_time: Column,
    change_id: Column,
    decade_col: Column,
    row_count: Column,
) -> DataFrame:
    """Select each building's decade and row count, versioned by event time and change id."""
    return df.select(
        F.coalesce("house_id", F.lit("")).alias("house_id"),
        F.coalesce(event_time, F.lit(_MIN_CHANGE_ORDER + 1)).alias("moment"),
        F.coalesce(change_id, F.lit(_MIN_CHANGE_ORDER)).alias("change_id"),
        F.coalesce(decade_col, F.lit(_NO_DECADE)).alias("decade"),
        row_count.cast("long").alias("row_count"),
    )


def _deduplicate_within_batches(changes: DataFrame) -> DataFrame:
    """Keep the latest change per id in each Arrow batch, so hot keys do not skew their bucket."""

    def keep_latest(batches):
        for batch in batches:
            yield batch.sort_values(["moment", "change_id"]).groupby("house_id").tail(1)

    return changes.mapInPandas(keep_latest, changes.schema)


def _compute_decade_deltas(versions: DataFrame, bucket: Column) -> DataFrame:
    """Compute each micro-batch's deltas to ``row_count`` and ``net_change`` by decade."""
    columns = versions.columns
    min_order = _MIN_CHANGE_ORDER

    def update_state(_, batches, state):
        # Maps each id to its latest version: the ordering key and the row counts by decade.
        latest_by_id = json.loads(state.get[0]) if state.exists else {}
        deltas, seed_counts = Counter(), Counter()
        for batch in batches:
            for house_id, *order_key, decade_key, row_count in zip(
                *(batch[c].tolist() for c in columns)
            ):
                is_seed = order_key[0] == min_order
                seed_counts[decade_key] += row_count * is_seed
                current_order_key, current_counts = latest_by_id.setdefault(
                    house_id, [[min_order, min_order], []]
                )
                if order_key > current_order_key:
                    deltas.subtract(dict(current_counts))
                    latest_by_id[house_id] = [order_key, [[decade_key, row_count]]]
                    deltas[decade_key] += row_count
                elif is_seed and order_key == current_order_key:
                    current_counts[:] = (
                        Counter(dict(current_counts)) + Counter({decade_key: row_count})
                    ).items()
                    deltas[decade_key] += row_count
        state.update((json.dumps(latest_by_id),))
        output_rows = [
            (key, deltas[key], deltas[key] - seed_counts[key])
            for key in {*deltas, *seed_counts}
        ]
        yield pd.DataFrame(output_rows, columns=["decade", "row_count", "net_change"])

    grouped = versions.withColumn("group", bucket).groupBy("group")
    return grouped.applyInPandasWithState(
        update_state, _COUNT_SCHEMA, "latest string", "update", "NoTimeout"
    )
