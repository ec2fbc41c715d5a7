"""Column expressions for construction years, decades and UTC dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from brickledger.schema import FIRST_VALID_YEAR, LAST_VALID_YEAR

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def valid_year(
    year: Column, min_year: int = FIRST_VALID_YEAR, max_year: int = LAST_VALID_YEAR
) -> Column:
    """Return the year if it is between ``min_year`` and ``max_year`` inclusive, otherwise null."""
    return F.when(year.between(min_year, max_year), year)


def is_invalid_year(
    year: Column, min_year: int = FIRST_VALID_YEAR, max_year: int = LAST_VALID_YEAR
) -> Column:
    """Check whether the year is null or outside ``[min_year, max_year]``. Never returns null."""
    return F.coalesce(~year.between(min_year, max_year), F.lit(True))


def bucket_start(value: Column, width: int) -> Column:
    """Round an integer down to a multiple of ``width``. Returns null on 32-bit overflow."""
    return (value.cast("bigint") - F.pmod(value, F.lit(width))).try_cast("int")


def decade(year: Column) -> Column:
    """Round a year down to the start of its decade: 1959 gives 1950, and -5 gives -10."""
    return bucket_start(year, 10)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = F.unix_micros(timestamp)
    midnight_micros = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date((midnight_micros / MICROS_PER_DAY).cast("int"))


def utc_month(timestamp: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")
