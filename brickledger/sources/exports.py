"""Readers and writers for escaped TSV: multi-part exports and sorted result files with a header."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brickledger.functions import tsv
from brickledger.operators.layout import with_column_evaluated_once
from brickledger.operators.ranking import Order
from brickledger.schema import COLUMNS, HOUSE_SCHEMA, NUMERIC_COLUMNS
from brickledger.session import built_once
from brickledger.sources.datasets import LINE_SCHEMA
from brickledger.sources.folders import read_text
from brickledger.sources.storage import StoragePath, require_path
from brickledger.sources.versions import VersionedFolder
from brickledger.workspace import scratch_folder

MAX_RESULT_BYTES = 1 << 30

# Values that load as null in numeric fields but are not parse errors.
_ACCEPTED_NON_NUMERIC_VALUES = (tsv.NULL_MARKER, "nan", "inf")


@dataclass(frozen=True)
class ExportSize:
    """The number of rows and bytes written by an export, including line endings."""

    rows: int
    bytes: int


def encode_lines(rows: DataFrame) -> DataFrame:
    """Serialize each row as escaped TSV in a ``line_text`` column."""
    return rows.select(_encoded_line(rows.schema))


def write_export(rows: DataFrame, path: str) -> ExportSize:
    """Overwrite the export in a versioned folder: UTF-8 text files, LF line endings, no header."""
    observation = Observation()
    observed_lines = encode_lines(rows).observe(
        observation,
        F.count("*").alias("rows"),
        F.zeroifnull(F.sum(F.octet_length("line_text") + 1)).alias("bytes"),
    )
    with VersionedFolder(rows.sparkSession, path).draft() as draft:
        _with_bom_if_needed(observed_lines).write.text(
            draft.path, lineSep="\n", compression="none"
        )
    return ExportSize(**observation.get)


def read_export(spark: SparkSession, source: str) -> DataFrame:
    """Read an export as ``line_text``, with a column identifying each line's origin.

    ``source`` is a directory written by ``write_export``, any text file or directory of text files,
    or a Parquet table of lines with a path ending in ``.parquet``. Raises if the source is missing.
    """
    source_path = require_path(spark, source)
    if str(source_path).endswith(".parquet"):
        return spark.read.schema(LINE_SCHEMA).parquet(source)
    return read_text(spark, VersionedFolder(spark, source).folders_or_itself())


def filter_valid_lines(lines: DataFrame, width: int = len(HOUSE_SCHEMA)) -> DataFrame:
    """Keep valid UTF-8 lines with exactly ``width`` fields and add the still-escaped ``fields``."""
    return lines.filter(_is_valid_line(width)).withColumn(
        "fields", tsv.split_fields(F.col("line_text"))
    )


def rejected_lines(lines: DataFrame, width: int = len(HOUSE_SCHEMA)) -> DataFrame:
    """Return invalid lines, with a ``field_count`` and an ``excerpt`` in place of the full text."""
    line = F.col("line_text")
    return (
        lines.withColumns(
            {"field_count": tsv.field_count(line), "excerpt": tsv.excerpt(line)}
        )
        .filter(~_is_valid_line(width))
        .drop("line_text")
    )


def decode_lines(
    lines: DataFrame, schema: StructType = HOUSE_SCHEMA, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse valid lines into ``schema`` by position, with the ``keep`` columns first."""
    return filter_valid_lines(lines, len(schema)).select(
        *keep, *_decoded_fields(schema)
    )


def find_unparseable_fields(lines: DataFrame) -> DataFrame:
    """Return valid lines that have unparseable numeric fields, listing those fields in ``faults``.

    Each entry has the ``column_name`` and the raw ``field`` value.
    """
    with_errors = with_column_evaluated_once(
        filter_valid_lines(lines), "faults", _field_errors()
    )
    return with_errors.filter(F.array_size("faults") > 0).drop("fields")


def write_result_file(rows: DataFrame, path: str, order: Order) -> None:
    """Overwrite a single TSV file with a header followed by the rows sorted by ``order``.

    Sorting and encoding are distributed, and the part files are then concatenated. Concatenation
    runs as a single stream, so a result larger than ``MAX_RESULT_BYTES`` raises ``ValueError``.
    """
    spark = rows.sparkSession
    sorted_df = rows.orderBy(*order)
    parts_dir = StoragePath(spark, scratch_folder(spark, "result")) / "parts"
    encode_lines(sorted_df).write.text(str(parts_dir), lineSep="\n", compression="none")
    if parts_dir.size() > MAX_RESULT_BYTES:
        raise ValueError(
            f"The result is too large for the one file {path}; write it as an export"
        )
    header = tsv.SEPARATOR.join(sorted_df.columns) + "\n"
    StoragePath(spark, path).write(
        header.encode(), [parts_dir / name for name in parts_dir.names()]
    )


def read_result_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a small result file, prepending each row's position after the header as ``place``."""
    text_df = spark.read.text(path, wholetext=True)
    lines = text_df.select(
        F.posexplode(F.split("value", r"\n")).alias("place", "line_text")
    )
    return decode_lines(
        lines.filter("place > 0 AND line_text <> ''"), schema, keep=["place"]
    )


def _is_valid_line(width: int) -> Column:
    return (tsv.field_count(F.col("line_text")) == width) & F.is_valid_utf8("line_text")


def _with_bom_if_needed(lines: DataFrame) -> DataFrame:
    """Prepend a byte-order mark (BOM) to any file whose first character would be read as one."""
    bom = "\N{BYTE ORDER MARK}"
    line = F.col("line_text")
    # The lower 33 bits of this ID are the row index within a partition, and so within a file.
    is_first_line = F.monotonically_increasing_id() % (1 << 33) == 0
    line_with_bom = F.when(
        is_first_line & line.startswith(bom), F.concat(F.lit(bom), line)
    )
    return lines.select(line_with_bom.otherwise(line).alias("line_text"))


@built_once
def _encoded_line(schema: StructType) -> Column:
    quoted_names = {
        field.name: "`" + field.name.replace("`", "``") + "`" for field in schema
    }
    fields = [
        tsv.encode_field(F.col(quoted_names[field.name]), field.dataType)
        for field in schema
    ]
    return tsv.join_fields(fields).alias("line_text")


@built_once
def _field_errors() -> Column:
    errors = []
    for name in NUMERIC_COLUMNS:
        field = F.get("fields", COLUMNS.index(name))
        value = tsv.decode_field(field, HOUSE_SCHEMA[name].dataType)
        error = F.struct(F.lit(name).alias("column_name"), field.alias("field"))
        errors.append(
            F.when(~field.isin(*_ACCEPTED_NON_NUMERIC_VALUES) & value.isNull(), error)
        )
    return F.array_compact(F.array(*errors))


@built_once
def _decoded_fields(schema: StructType) -> list[Column]:
    return [
        tsv.decode_field(F.get("fields", position), field.dataType).alias(field.name)
        for position, field in enumerate(schema)
    ]
