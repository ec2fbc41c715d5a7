"""Maintain the table from a change feed with late, duplicate and out-of-order corrections.

Spark's state store tracks each building's latest change, so stale changes are never applied.
The table is merge-on-read: instead of rewriting it for each batch, the latest changes are stored
alongside it and merged at read time. They are compacted into a new base version only once they
reach a fraction of the table's size, which keeps rewrite cost proportional to change volume.
"""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from brickledger.operators import changes
from brickledger.operators.cleaning import nullify_non_finite
from brickledger.schema import HOUSE_SCHEMA, SORT_KEY
from brickledger.sources import datasets
from brickledger.sources.storage import require_path
from brickledger.sources.tables import Table
from brickledger.streaming.runtime import (
    KEPT_VERSIONS,
    replay,
    start_appending,
    start_foreach_batch,
)
from brickledger.workspace import scratch_folder

# The twelve house columns plus the id of the change that wrote the row (null for initial rows).
LIVE_SCHEMA = StructType([*HOUSE_SCHEMA, datasets.CHANGE_SCHEMA["change_id"]])

_LATEST_CHANGE_SCHEMA = StructType(
    [
        *LIVE_SCHEMA,
        datasets.CHANGE_SCHEMA["changed_at"],
        StructField("is_delete", BooleanType()),
        StructField("step", LongType()),
    ]
)


class LiveTable:
    """A merge-on-read house table in ``folder``, seeded if new from Parquet data at ``holding``.

    Pending changes are compacted at ``fold_share`` of the base size, but not below ``fold_bytes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        holding: str | None = None,
        fold_share: float = 0.25,
        fold_bytes: int = 64 << 20,
    ):
        self.spark = spark
        self.folder = folder
        self._fold_share = fold_share
        self._fold_bytes = fold_bytes
        self._folded = Table(
            spark, f"{folder}/folded_houses", LIVE_SCHEMA, SORT_KEY, KEPT_VERSIONS
        )
        self._pending = Table(
            spark, f"{folder}/pending_changes", _LATEST_CHANGE_SCHEMA, (), KEPT_VERSIONS
        )
        self._folded.create_if_absent(holding)
        self._pending.create_if_absent()

    @classmethod
    def existing(cls, spark: SparkSession, folder: str) -> "LiveTable":
        """Open the live table in ``folder`` for reading, raising if it does not exist."""
        require_path(spark, f"{folder}/pending_changes")
        return cls(spark, folder)

    def last_step(self) -> int:
        return self._pending.versions.numbers()[-1]

    def read(self, step: int | None = None) -> DataFrame:
        """Read a snapshot as of ``step``, which defaults to the latest step."""
        step = self.last_step() if step is None else step
        snapshot = self._folded.read(self._last_fold(step))
        if self._last_fold(step) < step:
            snapshot = changes.apply_changes(
                snapshot, changes.get_latest_changes(self._pending.read(step))
            )
        return nullify_non_finite(snapshot)

    def apply(self, latest_changes: DataFrame, step: int) -> DataFrame:
        """Commit a batch's latest changes to the table and read them back from storage."""
        changes_with_step = latest_changes.withColumn("step", F.lit(step))
        if self._last_fold(step - 1) == step - 1:
            self._pending.replace(changes_with_step, step)
        else:
            self._pending.append(changes_with_step, step)
        if self._is_due(step):
            self._folded.replace(self.read(step), step)
        return self._pending.read(step).filter(F.col("step") == step)

    def _is_due(self, step: int) -> bool:
        pending_bytes = self._pending.size(step)
        if pending_bytes < self._fold_bytes:
            return False
        return pending_bytes >= self._fold_share * self._folded.size(
            self._last_fold(step)
        )

    def _last_fold(self, step: int) -> int:
        return max(
            version for version in self._folded.versions.numbers() if version <= step
        )


class LiveReport(Protocol):
    """A report derived from a live table and updated after each micro-batch."""

    def update(self, applied_changes: DataFrame, step: int) -> None:
        """Update the report after the table has committed ``applied_changes`` at ``step``."""


def start_corrections(
    change_feed: DataFrame, table: LiveTable, reports: Sequence[LiveReport] = ()
) -> list[StreamingQuery]:
    """Apply a stream of changes to the table and its reports.

    Changes without a house id are appended to ``changes_without_id`` in the table's folder.
    """

    def apply_batch(batch_df: DataFrame, step: int) -> None:
        applied_changes = table.apply(batch_df, step)
        for report in reports:
            report.update(applied_changes, step)

    latest_changes = changes.get_latest_changes(
        changes.clean_changes(change_feed).drop("received_at")
    )
    return [
        start_foreach_batch(latest_changes, apply_batch, table.folder, "corrections"),
        start_appending(
            changes.filter_missing_house_id(change_feed),
            table.folder,
            "changes_without_id",
        ),
    ]


def live_stored_houses(spark: SparkSession, data_dir: str) -> LiveTable:
    """Create a live table in a scratch folder, seeded from the stored houses in ``data_dir``."""
    source_path = datasets.table_path(data_dir, "stored_houses")
    return LiveTable(spark, scratch_folder(spark, "stream"), holding=source_path)


def stream_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full change feed into the stored houses and return the merged result."""
    table = live_stored_houses(spark, data_dir)
    replay(
        datasets.register_changes(spark, data_dir),
        lambda change_feed: start_corrections(change_feed, table),
    )
    output_columns = [
        "house_id",
        "change_id",
        "region",
        "maintenance_year",
        "square",
        "population",
    ]
    return table.read().select(*output_columns)
