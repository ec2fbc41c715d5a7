"""Parse null markers and numbers in raw text cells. Invalid input yields null, never an error."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType

# Strings that spreadsheets and DataFrame libraries write for missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Spark's cast also accepts "12d", "0x1p3" and "Infinity", so validate the format first.
_NUMBER = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_WHOLE_NUMBER = r"\A\s*+[+-]?+\d++\s*+\z"
# Fast path for nearly all numbers. This format cannot overflow, so it is parsed only once.
_PLAIN_DECIMAL = r"\A-?+\d{1,18}+(?:\.\d*+)?+\z"


def is_missing(cell: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Check whether the cell is null or exactly matches a marker, including case and whitespace."""
    return cell.isNull() | cell.isin(*markers)


def null_if_missing(cell: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Replace missing-value markers with null, leaving other text unchanged."""
    return F.when(~cell.isin(*markers), cell)


def null_if_not_finite(value: Column) -> Column:
    """Replace NaN and infinities with null, since Spark sorts them above or below every number."""
    return F.when(F.abs(value) < float("inf"), value)


def to_double(cell: Column) -> Column:
    """Parse a finite number in ASCII digits with an optional sign, decimal point and exponent."""
    value = cell.try_cast("double")
    return F.when(cell.rlike(_PLAIN_DECIMAL), value).when(
        cell.rlike(_NUMBER), null_if_not_finite(value)
    )


def to_int(cell: Column) -> Column:
    """Parse a number and truncate it toward zero. Returns null on 32-bit overflow."""
    return F.when(cell.rlike(_NUMBER), cell.try_cast("double").try_cast("int"))


def to_long(cell: Column) -> Column:
    """Parse an integer with no decimal point or exponent. Returns null on 64-bit overflow."""
    return F.when(cell.rlike(_WHOLE_NUMBER), cell.try_cast("bigint"))


def to_type(cell: Column, data_type: DataType) -> Column:
    """Parse a cell as ``data_type`` with the parsers above, or ``try_cast`` for other types."""
    parser = {DoubleType(): to_double, IntegerType(): to_int, LongType(): to_long}.get(
        data_type
    )
    return parser(cell) if parser else cell.try_cast(data_type)


def normalize_number_format(
    cell: Column, thousands_sep: str = " ", decimal_sep: str = ","
) -> Column:
    """Normalize a locale-formatted number: ``4 017,20`` becomes ``4017.20``."""
    return F.replace(
        F.replace(cell, F.lit(thousands_sep)), F.lit(decimal_sep), F.lit(".")
    )
