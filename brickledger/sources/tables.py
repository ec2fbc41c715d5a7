"""Versioned Parquet tables with atomic overwrites and SQL queries."""

import hashlib
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brickledger.operators.grouping import row_count
from brickledger.operators.layout import shuffle_partitions, sort_for_storage
from brickledger.schema import HOUSE_SCHEMA, SORT_KEY
from brickledger.sources.storage import StoragePath, require_path
from brickledger.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

COMPACTION_FOLDER_THRESHOLD = 12

_REGION_KEY = "region_key"


class Table:
    """A table in a versioned folder. The previous version stays readable until a write commits.

    ``schema`` is enforced if given; otherwise the table accepts any schema. ``sort_by`` is the
    sort order on storage. See ``VersionedFolder`` for the ``keep`` retention setting.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        sort_by: Sequence[str] = (),
        keep: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.sort_by = sort_by
        self.versions = VersionedFolder(spark, path, keep)

    def exists(self) -> bool:
        return bool(self.versions.numbers())

    def create_if_absent(self, source_path: str | None = None) -> "Table":
        """Create the table if absent, empty or from the table or Parquet data at ``source_path``.

        The source data is referenced in place and never modified.
        """
        if not self.exists():
            source = source_path and VersionedFolder(
                self.spark, str(require_path(self.spark, source_path))
            )
            self.versions.publish(source.folders_or_itself() if source else [])
        return self

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of the current or given version. Later writes do not affect it."""
        return self._read_folders(self.versions.folders(version))

    def size(self, version: int | None = None) -> int:
        """Return the storage size in bytes of the current or given version."""
        return sum(self._sizes(self.versions.folders(version)))

    def replace(self, df: DataFrame, version: int | None = None) -> int:
        """Overwrite the table and return the number of rows written."""
        return self.replace_measuring(df, [row_count()], version)["row_count"]

    def replace_measuring(
        self, df: DataFrame, metrics: Sequence[Column], version: int | None = None
    ) -> dict:
        """Overwrite the table and return the aggregate ``metrics`` observed during the write."""
        with self.versions.draft(version) as draft:
            return _write_with_metrics(self._arranged(df), draft.path, metrics)

    def append(self, df: DataFrame, version: int) -> int:
        """Publish ``version`` as the previous version plus ``df``. Retries are idempotent.

        Once the folder count reaches the threshold, small trailing folders are compacted. This
        keeps the folder list short while rewriting each row only O(log n) times.
        """
        previous_folders = self.versions.folders(version - 1)
        num_retained = (
            len(previous_folders)
            if len(previous_folders) < COMPACTION_FOLDER_THRESHOLD
            else _count_compacted_folders(self._sizes(previous_folders))
        )
        with self.versions.draft(version) as draft:
            draft.folders = previous_folders[:num_retained]
            if previous_folders[num_retained:]:
                draft.folders.append(f"{draft.path}/merged")
                compacted = self._read_folders(previous_folders[num_retained:]).hint(
                    "rebalance"
                )
                self._arranged(compacted).write.parquet(draft.folders[-1])
            draft.folders.append(f"{draft.path}/added")
            write_metrics = _write_with_metrics(
                self._arranged(df), draft.folders[-1], [row_count()]
            )
        return write_metrics["row_count"]

    def query(
        self, sql: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run SQL in which ``{table}`` refers to this table and ``:name`` is a named parameter.

        Parameter values are bound, never interpolated. Escape other braces by doubling them.
        """
        return self.spark.sql(sql, args=dict(parameters or {}), table=self.read())

    def _sizes(self, folders: Sequence[str]) -> list[int]:
        return [StoragePath(self.spark, folder).size() for folder in folders]

    def _arranged(self, df: DataFrame) -> DataFrame:
        conformed = self._conformed(df)
        return sort_for_storage(conformed, self.sort_by) if self.sort_by else conformed

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.to(self.schema) if self.schema else df

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return _empty_frame(self.spark, self.schema or StructType())
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(*folders)


class RegionTable(Table):
    """A table partitioned by region, so that each region can be read or overwritten independently.

    The partition key is a hash of the region. The raw name is unsafe: Spark writes nulls and empty
    strings to the same partition, and file systems may limit name length or be case-insensitive.
    """

    def replace_measuring(
        self, df: DataFrame, metrics: Sequence[Column], version: int | None = None
    ) -> dict:
        return self._publish(df, metrics, [], version)

    def replace_regions(self, df: DataFrame) -> int:
        """Overwrite the region partitions present in ``df``, leaving other partitions untouched.

        An unpartitioned table is first rewritten with one partition per region.
        """
        if not _is_partitioned(self.create_if_absent().versions.folders()):
            self.replace(self.read())
        return self._publish(df, [row_count()], self.versions.folders(), None)[
            "row_count"
        ]

    def read_region(self, region: str | None) -> DataFrame:
        folders = self.versions.folders()
        if not _is_partitioned(folders):
            return self._read_folders(folders).filter(
                F.col("region").eqNullSafe(region)
            )
        digest = (
            "none" if region is None else hashlib.sha256(region.encode()).hexdigest()
        )
        return self._read_folders(
            [path for path in folders if path.endswith(f"={digest}")]
        )

    def region_outcome(self) -> Column:
        """Label each row's region as kept, added or replaced by the last ``replace_regions``."""
        previous, current = [
            _index_by_digest(self.versions.folders(v))
            for v in self.versions.numbers()[-2:]
        ]
        unchanged_digests = [
            digest for digest in previous if previous[digest] == current.get(digest)
        ]
        return (
            F.when(_region_digest().isin(unchanged_digests), "kept")
            .when(_region_digest().isin(list(previous)), "replaced")
            .otherwise("added")
        )

    def _publish(
        self,
        df: DataFrame,
        metrics: Sequence[Column],
        previous_folders: list[str],
        version: int | None,
    ) -> dict:
        keyed_df = self._conformed(df).withColumn(_REGION_KEY, _region_digest())
        # Opening a file per region has a fixed cost even for few rows, so avoid coalescing tasks.
        num_partitions = shuffle_partitions(self.spark)
        with self.versions.draft(version) as draft:
            sorted_df = sort_for_storage(
                keyed_df, [_REGION_KEY, *self.sort_by], num_partitions
            )
            write_metrics = _write_with_metrics(
                sorted_df, draft.path, metrics, _REGION_KEY
            )
            new_folders = [
                f"{draft.path}/{name}"
                for name in StoragePath(self.spark, draft.path).names()
            ]
            draft.folders = list(
                (
                    _index_by_digest(previous_folders) | _index_by_digest(new_folders)
                ).values()
            )
        return write_metrics


def house_table(spark: SparkSession, path: str) -> Table:
    """Return the house register table: twelve typed columns, sorted by region and house id."""
    return Table(spark, path, HOUSE_SCHEMA, SORT_KEY)


def house_table_by_region(spark: SparkSession, path: str) -> RegionTable:
    """Return the house register table partitioned by region, for partition overwrites."""
    return RegionTable(spark, path, HOUSE_SCHEMA, ["house_id"])


def publish(df: DataFrame, path: str) -> int:
    """Overwrite the report or side output at ``Table(spark, path)`` and return its row count."""
    return Table(df.sparkSession, path).replace(df)


def publish_and_read(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` and read it back from storage."""
    table = Table(df.sparkSession, path, df.schema)
    log.info("Wrote %d rows to %s", table.replace(df), path)
    return table.read()


def register_in_catalog(table: Table, name: str) -> None:
    """Point a catalog table at the current version of ``table`` so it can be queried by name."""
    folders = table.versions.folders()
    if len(folders) != 1:
        raise ValueError(
            f"{table.path} was not last written as a whole, so it has no one location"
        )
    if table.spark.catalog.tableExists(name):
        location = folders[0].replace("\\", "\\\\").replace("'", "\\'")
        table.spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) SET LOCATION '{location}'", {"name": name}
        )
    else:
        table.spark.catalog.createTable(name, folders[0], "parquet", table.schema)


def _empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(F.lit(None).cast(schema).alias("row")).select("row.*")


def _region_digest() -> Column:
    return F.coalesce(F.sha2("region", 256), F.lit("none"))


def _is_partitioned(folders: Sequence[str]) -> bool:
    return all(f"/{_REGION_KEY}=" in folder for folder in folders)


def _index_by_digest(region_folders: Sequence[str]) -> dict[str, str]:
    return {folder.rpartition("=")[2]: folder for folder in region_folders}


def _count_compacted_folders(sizes: Sequence[int]) -> int:
    """Count the leading folders that are each larger than all subsequent folders combined."""
    return next(
        (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), len(sizes)
    )


def _write_with_metrics(
    df: DataFrame, path: str, metrics: Sequence[Column], *partition_by: str
) -> dict:
    # Observe in the final stage so that sampling passes and retries are not double-counted.
    observation = Observation()
    df.observe(observation, *metrics).write.parquet(
        path, partitionBy=partition_by or None
    )
    return observation.get
