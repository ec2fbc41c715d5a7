"""List and read files as DataFrames. ``file_name`` is the file's path and ``file_id`` its hash.

Spark's readers skip empty files and names starting with ``_`` or ``.``, and only some of them
decompress. Listings in this module include every file. Hidden files and files with a compression
extension are listed without content, regardless of size, and with the reason in ``not_read``.
"""

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from brickledger.sources.storage import StoragePath, escape_glob

log = logging.getLogger(__name__)

# File extensions that Spark's text source treats as compressed.
_COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list files in ``paths`` as ``path``, ``length``, ``content`` and ``not_read``.

    File content is read only when used, so filter by length first.
    """
    scanned_files = _scan_binary_files(spark, paths)
    return _as_listing(scanned_files).union(_list_skipped(scanned_files, paths))


def list_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the empty and hidden files that ``list_files`` includes but ``watch_files`` skips."""
    return _list_skipped(_scan_binary_files(spark, [folder]), [folder])


def read_text(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files with LF or CRLF line endings as ``line_text``, with the basename as ``file_name``.

    Bytes are preserved even if they are not valid UTF-8. Hidden files are skipped with a warning.
    """
    if hidden := _list_hidden_files(spark, paths):
        log.warning(
            "%d files with hidden names are not read, such as %s",
            len(hidden),
            hidden[0],
        )
    return _lines_with_file_name(
        spark.read.text(_escape_paths(paths), lineSep="\n", recursiveFileLookup=True)
    )


def watch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the files moved into ``folder``, with the same schema as ``list_files``."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    return _as_listing(_stream_reader(spark).load(folder, "binaryFile", schema))


def watch_parquet(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Stream rows from the Parquet files moved into ``folder``."""
    return _stream_reader(spark).schema(schema).parquet(folder)


def watch_text(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from the files moved into ``folder``, with the same schema as ``read_text``."""
    return _lines_with_file_name(_stream_reader(spark).text(folder, lineSep="\n"))


def as_file_table(listing: DataFrame) -> DataFrame:
    """Convert a file listing to ``file_id``, ``file_name``, ``file_bytes`` and ``not_read``."""
    select_exprs = [
        "xxhash64(path) AS file_id",
        "path AS file_name",
        "content AS file_bytes",
    ]
    return listing.selectExpr(*select_exprs, "not_read")


def read_first_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return each file's ``file_name`` and its ``content`` up to the first line feed.

    Files are split as in any other scan, and each task reads only the first line of its split.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("fs."):
            session.conf.set(key, value)
    # Setting the file open cost to the maximum split size gives each split its own task.
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    session.conf.set("spark.sql.files.maxPartitionBytes", max_partition_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", max_partition_bytes)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    lines = read_raw_lines(session, paths, b"\n").select(
        "file_name", "split", "content"
    )
    return _first_row_per_partition(lines).filter("split = 0")


def read_raw_lines(
    spark: SparkSession, paths: Sequence[str], line_feed: bytes
) -> DataFrame:
    """Read each line as binary ``content``, with its file's ID, name and ``file_size``.

    ``split`` and ``line_no`` order the lines within a file. They are only stable within one scan,
    because Spark sizes file splits based on the number of cores available at the time.
    """
    lines = spark.read.text(_escape_paths(paths), lineSep=line_feed.decode("ascii"))
    path = _uri_to_path(F.col("_metadata.file_path"))
    return lines.select(
        F.xxhash64(path).alias("file_id"),
        path.alias("file_name"),
        "_metadata.file_size",
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").cast("binary").alias("content"),
    )


def _first_row_per_partition(df: DataFrame) -> DataFrame:
    """Return each partition's first row by keeping a limit's LocalLimit without its GlobalLimit."""
    spark = df.sparkSession
    local_limit = df.limit(1)._jdf.queryExecution().logical().child()
    dataset_class = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(dataset_class.ofRows(spark._jsparkSession, local_limit), spark)


def _scan_binary_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.load(_escape_paths(paths), "binaryFile", recursiveFileLookup=True)


def _as_listing(files: DataFrame) -> DataFrame:
    is_compressed = F.col("path").rlike(_COMPRESSED_FILE_PATTERN)
    content = F.when(~is_compressed, F.col("content")).alias("content")
    skip_reason = F.when(is_compressed, "compressed").alias("not_read")
    return files.select("path", "length", content, skip_reason)


def _list_skipped(scanned_files: DataFrame, paths: Sequence[str]) -> DataFrame:
    spark = scanned_files.sparkSession
    jvm = scanned_files.sparkSession._jvm
    # inputFiles() also includes empty files. Convert the list to a Dataset inside the JVM.
    uris = spark._jsparkSession.createDataset(
        jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            scanned_files._jdf.inputFiles()
        ),
        jvm.org.apache.spark.sql.Encoders.STRING(),
    )
    path = F.regexp_replace(_uri_to_path(F.col("value")), "^([^:]+):///", "$1:/").alias(
        "path"
    )
    empty_files = (
        DataFrame(uris.toDF(), spark).select(path).join(scanned_files, "path", "anti")
    )
    hidden_files = pa.table(
        {"path": pa.array(_list_hidden_files(spark, paths), pa.string())}
    )
    return _as_listing(
        empty_files.withColumns({"length": F.lit(0), "content": F.lit(b"")})
    ).union(
        spark.createDataFrame(hidden_files).select(
            "path", F.lit(0), F.lit(None), F.lit("hidden name")
        )
    )


def _list_hidden_files(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """List hidden files, excluding the ``_SUCCESS`` markers written by Spark."""
    hidden_files = (
        file for path in paths for file in StoragePath(spark, path).hidden_files()
    )
    return [file for file in hidden_files if not file.endswith("/_SUCCESS")]


def _uri_to_path(uri: Column) -> Column:
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.when(uri.contains("%"), decoded).otherwise(uri)


def _lines_with_file_name(text_df: DataFrame) -> DataFrame:
    line = F.col("value")
    truncated = F.substr(line.cast("binary"), F.lit(1), F.octet_length(line) - 1).cast(
        "string"
    )
    line_without_cr = F.when(line.endswith("\r"), truncated).otherwise(line)
    return text_df.select("_metadata.file_name", line_without_cr.alias("line_text"))


def _stream_reader(spark: SparkSession) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    return spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")


def _escape_paths(paths: Sequence[str]) -> list[str]:
    return [escape_glob(path) for path in paths]
