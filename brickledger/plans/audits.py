"""Pre-load audits of delivered files and exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, NullType, StringType

from brickledger.functions import csv
from brickledger.functions.cells import (
    is_missing,
    null_if_missing,
    to_double,
    to_long,
    to_type,
)
from brickledger.operators.grouping import row_count
from brickledger.operators.joins import join_lookup
from brickledger.operators.running import sum_before, with_running_aggregates
from brickledger.schema import COLUMNS
from brickledger.sources import datasets, deliveries, exports
from brickledger.sources.databases import BATCH_ROWS
from brickledger.workspace import checkpoint_rows

# Candidate types for schema inference, ordered from narrowest to widest.
INFERRED_TYPES = (NullType(), LongType(), DoubleType(), StringType())


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's encoding, size, header errors, record and ragged counts, and ``copy_of``.

    Duplicates are detected by SHA-256, so the comparison does not shuffle file contents.
    """
    content = F.col("file_bytes")
    metadata = files.select(
        "file_id",
        csv.detect_encoding(content).alias("encoding"),
        F.octet_length(content).cast("bigint").alias("size_bytes"),
        F.sha2(content, 256).alias("digest"),
    )
    metadata = checkpoint_rows(metadata)
    originals = metadata.groupBy("digest").agg(
        F.min("file_id").alias("original"), row_count()
    )
    parsed = deliveries.with_cells(deliveries.parse_file_table(files))
    file_stats = parsed.groupBy("file_id", "missing_columns", "extra_columns").agg(
        (F.col("missing_columns") == "").alias("usable"),
        F.count_if("is_record").alias("record_count"),
        F.count_if("ragged").alias("ragged_count"),
    )
    with_originals = join_lookup(
        metadata, originals.filter("row_count > 1"), ["digest"]
    )
    return with_originals.join(file_stats, "file_id").select(
        "file_id",
        "encoding",
        "size_bytes",
        *file_stats.drop("file_id").columns,
        F.nullif("original", "file_id").alias("copy_of"),
    )


def infer_types_by_file(files: DataFrame) -> DataFrame:
    """Count ``filled_cells`` and infer the narrowest type for each column of each usable file."""
    # The file-level row has only missing cells, and keeps files with no records in the result.
    usable = deliveries.with_cells(deliveries.parse_file_table(files)).filter(
        "missing_columns = ''"
    )
    cells = usable.unpivot("file_id", list(COLUMNS), "column_name", "cell")
    type_names = F.lit([data_type.simpleString() for data_type in INFERRED_TYPES])
    return (
        cells.withColumn("width", _type_width(F.col("cell")))
        .groupBy("file_id", "column_name")
        .agg(
            F.count_if(F.col("width") > 0).alias("filled_cells"),
            F.get(type_names, F.max("width")).alias("inferred_type"),
        )
    )


def with_inferred_types(raw: DataFrame) -> DataFrame:
    """Cast each column of an all-string DataFrame to the narrowest type that fits its values."""
    widths = raw.agg(*[F.max(_type_width(F.col(name))) for name in raw.columns]).first()
    typed_columns = {
        name: (
            to_type(null_if_missing(F.col(name)), INFERRED_TYPES[width])
            if width
            else F.lit(None)
        )
        for name, width in zip(raw.columns, widths)
    }
    return raw.withColumns(typed_columns)


def plan_batches(lines: DataFrame, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Batch valid lines in ``line_id`` order and return each batch's id range and size."""
    line_sizes = exports.filter_valid_lines(lines).select(
        "line_id", (F.octet_length("line_text") + 1).alias("line_bytes")
    )
    numbered = with_running_aggregates(
        line_sizes, [], ["line_id"], {"earlier": sum_before(F.lit(1))}
    )
    return numbered.groupBy(F.expr(f"earlier div {batch_rows:d} + 1 AS batch_no")).agg(
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
        F.count("*").alias("line_count"),
        F.sum("line_bytes").alias("payload_bytes"),
    )


def register_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every delivered file, including unusable and duplicate files."""
    return audit_files(datasets.register_files(spark, data_dir))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types, showing where bad values widen numeric columns to strings."""
    return infer_types_by_file(datasets.register_files(spark, data_dir))


def export_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export lines that a load skips for a wrong field count, with an excerpt."""
    return exports.rejected_lines(datasets.export_lines(spark, data_dir))


def export_field_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the export's unparseable numbers, which must all be fixed for a strict load to pass."""
    invalid_lines = exports.find_unparseable_fields(
        datasets.export_lines(spark, data_dir)
    )
    return invalid_lines.select("line_id", F.inline("faults"))


def load_batch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the export's 10,000-line batches, so a failed batch can be identified and retried."""
    return plan_batches(datasets.export_lines(spark, data_dir))


def _type_width(cell: Column) -> Column:
    """Return the index in ``INFERRED_TYPES`` of the narrowest type that fits a cell."""
    return (
        F.when(is_missing(cell), 0)
        .when(to_long(cell).isNotNull(), 1)
        .when(to_double(cell).isNotNull(), 2)
        .otherwise(3)
    )
