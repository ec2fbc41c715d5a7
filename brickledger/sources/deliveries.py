"""Readers for delivered CSV files, with per-file encoding and header detection.

Files are first split into *records*: one row per CSV record after the header, plus one file-level
row with a null ``record``. Every row carries its file's ``file_id``, ``file_name`` and column
layout. ``with_cells`` then splits the records into fields.

A file is *unusable* if it cannot be decoded, is missing any of the twelve columns, or is marked as
not read by ``folders``. It can be audited, but contributes no rows to the register. File size only
affects how the work is partitioned. Parsing runs as JVM expressions; see ``functions.csv``.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brickledger.functions import csv
from brickledger.operators.joins import join_lookup
from brickledger.operators.layout import with_column_evaluated_once, spread
from brickledger.schema import COLUMNS
from brickledger.session import built_once
from brickledger.sources import folders, large_files
from brickledger.sources.datasets import FILE_SCHEMA
from brickledger.sources.storage import require_path
from brickledger.sources.versions import VersionedFolder
from brickledger.workspace import staged

# Files up to this size are parsed by a single task. Larger files are split across tasks.
WHOLE_FILE_BYTES = 8 << 20

_FILE_COLUMNS = (
    "file_id",
    "file_name",
    "not_read",
    "missing_columns",
    "extra_columns",
    "header_fields",
    "positions",
)

_DEFERRED = "left for a second pass"

# Callback that materializes records, optionally transformed, and returns the stored result.
Store = Callable[[DataFrame], DataFrame]


def read_records(
    spark: SparkSession,
    source: str,
    skip_padding: bool = False,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    store: Store | None = None,
) -> DataFrame:
    """Read a delivery's records, applying ``store`` if given. Raises if the source is missing.

    ``source`` is a CSV file of any size, a directory of them (read recursively), or a Parquet table
    of files with a path ending in ``.parquet``. ``skip_padding`` strips leading spaces and tabs
    from each field, which recovers records with whitespace before an opening quote.
    """
    if str(require_path(spark, source)).endswith(".parquet"):
        files = spark.read.schema(FILE_SCHEMA).parquet(source)
        return parse_file_table(files, skip_padding, whole_file_bytes, store)
    listing = folders.list_files(
        spark, VersionedFolder(spark, source).folders_or_itself()
    )
    return read_listed_files(listing, skip_padding, whole_file_bytes, store)


def parse_file_table(
    files: DataFrame,
    skip_padding: bool = False,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    store: Store | None = None,
) -> DataFrame:
    """Parse a table of ``file_id``, ``file_name`` and ``file_bytes`` into records.

    With a ``store``, large files are detected in the same pass that parses the small files.
    """
    is_large = F.octet_length("file_bytes") > whole_file_bytes
    is_deferred = F.col("not_read").eqNullSafe(_DEFERRED)
    small_files = files.withColumns(
        {
            "not_read": F.when(is_large, _DEFERRED),
            "file_bytes": F.when(~is_large, files.file_bytes),
        }
    )
    materialize = store or (lambda df: df)
    records = materialize(_parse_small_files(small_files, skip_padding))
    if not (records if store else small_files).filter(is_deferred).count():
        return records
    split_files = large_files.split_file_cells(files.filter(is_large), skip_padding)
    large_file_records = materialize(_parse_split_files(split_files, skip_padding))
    return records.filter(~is_deferred).unionByName(large_file_records)


def read_listed_files(
    listing: DataFrame,
    skip_padding: bool = False,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    store: Store | None = None,
) -> DataFrame:
    """Read records from the files listed by ``folders.list_files``."""
    is_large = (F.col("length") > whole_file_bytes) & F.isnull("not_read")
    records = _parse_small_files(
        folders.as_file_table(listing.filter(~is_large)), skip_padding
    )
    # A scan needs explicit paths, and Spark keeps that list on the driver anyway.
    large_paths = [
        row.path for row in listing.filter(is_large).select("path").collect()
    ]
    if large_paths:
        large_file_records = read_large_files(
            listing.sparkSession, large_paths, skip_padding
        )
        records = records.unionByName(large_file_records)
    return store(records) if store else records


def read_large_files(
    spark: SparkSession, paths: Sequence[str], skip_padding: bool = False
) -> DataFrame:
    """Read records from one or more files, processing each file's splits in parallel."""
    by_encoding = folders.read_first_lines(spark, paths).groupBy(
        csv.detect_encoding(F.col("content"))
    )
    paths_by_encoding = dict(by_encoding.agg(F.collect_list("file_name")).collect())
    if sum(map(len, paths_by_encoding.values())) != len(paths):
        raise RuntimeError(f"Not all of {len(paths)} large files gave a first line")
    record_dfs = [
        _parse_split_files(split_files, skip_padding)
        for encoding, file_paths in paths_by_encoding.items()
        for split_files in large_files.split_stored_files(
            spark, file_paths, encoding, skip_padding
        )
    ]
    return reduce(DataFrame.unionByName, record_dfs)


def make_cell_store(
    convert: Callable[[DataFrame], DataFrame], skip_padding: bool = False
) -> Store:
    """Build a ``store`` that stages converted cells and the columns ``unusable_files`` needs."""

    def store(records: DataFrame) -> DataFrame:
        columns = [
            "file_id",
            "file_name",
            "not_read",
            "missing_columns",
            "is_record",
            *COLUMNS,
        ]
        return staged(convert(with_cells(records, skip_padding).select(*columns)))

    return store


def with_cells(records: DataFrame, skip_padding: bool = False) -> DataFrame:
    """Add the twelve raw columns, ``is_record``, ``record_fields`` and ``ragged``.

    A record is ragged if its field count differs from its header's. Missing and empty fields are
    null, and extra fields are dropped.
    """
    with_fields = with_column_evaluated_once(
        records, "fields", _field_values(skip_padding)
    )
    return with_fields.withColumns(_record_columns()).drop("fields", "positions")


def register_rows(parsed: DataFrame) -> DataFrame:
    """Filter the output of ``with_cells`` to the records from usable files."""
    return parsed.filter("is_record AND missing_columns = ''")


def unusable_files(parsed: DataFrame) -> DataFrame:
    """Return the unusable files in the output of ``with_cells``, each with a ``reason``."""
    unusable = parsed.filter("NOT is_record AND missing_columns <> ''")
    all_columns_missing = F.col("missing_columns") == ",".join(COLUMNS)
    header_error = F.when(all_columns_missing, "no readable header").otherwise(
        "lacks columns"
    )
    reason = F.coalesce("not_read", header_error).alias("reason")
    return unusable.select("file_id", "file_name", "missing_columns", reason)


def write_delivery(raw_df: DataFrame, path: str) -> None:
    """Overwrite a versioned folder with UTF-8 CSV files that ``read_records`` can read."""
    with VersionedFolder(raw_df.sparkSession, path).draft() as draft:
        raw_df.select(*COLUMNS).write.csv(
            draft.path,
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            quoteAll=True,
        )


def _parse_small_files(files: DataFrame, skip_padding: bool) -> DataFrame:
    with_records = with_column_evaluated_once(
        spread(files), "records", _file_records(skip_padding)
    )
    with_layout = _with_layout(with_records, F.get("records", 0), skip_padding)
    exploded = with_layout.select(
        "*", F.posexplode_outer("records").alias("record_no", "record")
    )
    record = F.when(F.col("record_no") > 0, F.col("record"))
    return exploded.select(*_FILE_COLUMNS, record.alias("record"))


def _parse_split_files(
    split_files: large_files.SplitFiles, skip_padding: bool
) -> DataFrame:
    headers = split_files.headers.withColumn("not_read", F.lit(None).cast("string"))
    files = _with_layout(headers, F.col("header_record"), skip_padding).select(
        *_FILE_COLUMNS
    )
    records = join_lookup(split_files.records, files, ["file_id"], "inner")
    return records.unionByName(files, allowMissingColumns=True)


def _with_layout(
    files: DataFrame, header_record: Column, skip_padding: bool
) -> DataFrame:
    with_raw_header = files.withColumn("header_record", header_record)
    with_header = with_column_evaluated_once(
        with_raw_header, "header", _header_names(skip_padding)
    )
    return with_header.withColumns(_layout_columns())


@built_once
def _file_records(skip_padding: bool) -> Column:
    content = F.col("file_bytes")
    text = csv.try_decode(csv.strip_bom(content), csv.detect_encoding(content))
    return csv.split_records(text, skip_padding)


@built_once
def _header_names(skip_padding: bool) -> Column:
    return csv.header_names(F.col("header_record"), skip_padding)


@built_once
def _layout_columns() -> dict[str, Column]:
    expected_columns = F.lit(list(COLUMNS))
    extra_columns = F.filter(
        "header", lambda name: ~F.array_contains(expected_columns, name)
    )
    positions = F.transform(
        expected_columns, lambda name: F.array_position("header", name) - 1
    )
    return {
        "missing_columns": F.array_join(
            F.array_except(expected_columns, "header"), ","
        ),
        "extra_columns": F.array_join(extra_columns, ","),
        "header_fields": F.array_size("header"),
        "positions": positions.cast("array<int>"),
    }


@built_once
def _field_values(skip_padding: bool) -> Column:
    return F.transform(csv.split_fields(F.col("record"), skip_padding), csv.unquote)


@built_once
def _record_columns() -> dict[str, Column]:
    raw_columns = {
        name: F.get("fields", F.get("positions", i)) for i, name in enumerate(COLUMNS)
    }
    return raw_columns | {
        "is_record": F.isnotnull("record"),
        "record_fields": F.array_size("fields"),
        "ragged": F.array_size("fields") != F.col("header_fields"),
    }
