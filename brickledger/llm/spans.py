"""Find regex match spans in text using only built-in functions, without a shuffle."""

from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from brickledger.functions.arrays import let, scan


def find_all(text: Column, pattern: Column) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``start``, ``end`` and ``value``.

    Offsets are 0-based code points, end exclusive. The pattern must not match the empty string.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        end_offsets = F.when(F.size(matches) > 0, scan(segment_lengths, add)).otherwise(
            F.array()
        )
        return F.zip_with(matches, end_offsets, _span)

    return let(F.regexp_extract_all(text, pattern, 0), locate_matches)


def _span(value: Column, end: Column) -> Column:
    return F.struct(
        (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")
    )
