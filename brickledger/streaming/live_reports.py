"""A report on a live table, updated incrementally from each micro-batch's changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickledger.jobs.results import TOP_HOUSES_FILE
from brickledger.operators.changes import apply_changes
from brickledger.plans import reports
from brickledger.sources import datasets, exports
from brickledger.sources.tables import Table
from brickledger.streaming.corrections import (
    LiveTable,
    live_stored_houses,
    start_corrections,
)
from brickledger.streaming.runtime import KEPT_VERSIONS, replay


class LiveTopHouses:
    """Incrementally maintains the result file listing the largest buildings.

    The top ``reserve`` rows are stored as candidates, so the next one can move up when a listed
    building shrinks or is deleted. The table is rescanned only when fewer than ``count`` remain.
    """

    def __init__(
        self, table: LiveTable, count: int = reports.TOP_HOUSES, reserve: int = 1000
    ):
        self.path = f"{table.folder}/{TOP_HOUSES_FILE}"
        self._table = table
        self._count = count
        self._reserve = max(reserve, count)
        candidates_dir = f"{table.folder}/leading_houses"
        self._leaders = Table(
            table.spark, candidates_dir, reports.LISTING_SCHEMA, keep=KEPT_VERSIONS
        )
        if not self._leaders.exists():
            self._keep_leaders_of(table.read(), table.last_step())
            self._write_file()

    def update(self, changes_df: DataFrame, step: int) -> None:
        """Apply the batch's changes to the stored candidates and overwrite the result file."""
        previous_df = self._leaders.read(step - 1)
        # Drop changed rows that rank below the last candidate: untracked rows could outrank them.
        sort_key = F.struct(*reports.listing_order())
        candidates_df = apply_changes(previous_df, changes_df).filter(
            sort_key <= previous_df.agg(F.max(sort_key)).scalar()
        )
        if self._keep_leaders_of(candidates_df, step) < self._count:
            self._keep_leaders_of(self._table.read(step), step)
        self._write_file()

    def read(self) -> DataFrame:
        """Read the result file, with the rank (``place``) as the first column."""
        return exports.read_result_file(
            self._table.spark, self.path, reports.LISTING_SCHEMA
        )

    def _keep_leaders_of(self, houses_df: DataFrame, step: int) -> int:
        return self._leaders.replace(
            reports.largest_houses(houses_df, count=self._reserve), step
        )

    def _write_file(self) -> None:
        sort_cols = reports.listing_order()
        top_df = self._leaders.read().orderBy(*sort_cols).limit(self._count)
        exports.write_result_file(top_df, self.path, sort_cols)


def stream_top_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full change feed into the stored table and return its top-25 report."""
    table = live_stored_houses(spark, data_dir)
    report = LiveTopHouses(table)
    changes_df = datasets.register_changes(spark, data_dir)
    replay(changes_df, lambda stream_df: start_corrections(stream_df, table, [report]))
    return report.read()
