"""Column expressions for the CSV dialect used in register deliveries.

Spark's CSV source requires one encoding and one header for all files, ends records at a lone
carriage return, and does not report the field count of a malformed record. Deliveries mix encodings
and headers and must be audited record by record, so they are parsed with the regexes below.

Records end at LF or CRLF, and fields at commas. A double quote opens a quoted field only as the
field's first character. Inside it, quotes are escaped by doubling, and an unterminated field runs
to the end of the file. With ``skip_padding``, leading spaces and tabs in a field are dropped first.

No pattern backtracks, so matching takes linear time and constant stack space for any field length.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF8 = "UTF-8"
BYTE_ORDER_MARKS = {
    "UTF-16LE": b"\xff\xfe",
    "UTF-16BE": b"\xfe\xff",
    UTF8: b"\xef\xbb\xbf",
}

# Maps each byte to one character, which lets a regex match raw bytes.
BYTE_PRESERVING_ENCODING = "ISO-8859-1"

# Every UTF-16 surrogate contains one of these bytes.
_SURROGATE_BYTES = [bytes([byte]) for byte in range(0xD8, 0xE0)]

# Well-formed UTF-16 as raw bytes: complete code units and paired surrogates. The first alternative
# is only a fast path for runs of bytes that cannot belong to a surrogate.
_WELL_FORMED = {
    "UTF-16LE": r"(?s)\A(?:[^\xD8-\xDF]{64}|.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+\z",
    "UTF-16BE": r"(?s)\A(?:[^\xD8-\xDF]{64}|[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+\z",
}

_OPEN_QUOTE = r'"(?>[^"]*)(?:""(?>[^"]*))*+'
_QUOTED_PART = rf'(?:{_OPEN_QUOTE}"?+)?+'
_UNQUOTED_PART = r"(?>[^,\r\n]*)(?:\r(?!\n)(?>[^,\r\n]*))*+"
_LINE_END = r"(?:\r?+\n|\z)"
_BLANK_LINES = r"(?:[ \t]*+\r?+\n)*+(?![ \t]*+\z)"


def detect_encoding(content: Column) -> Column:
    """Detect UTF-16LE or UTF-16BE from the byte-order mark (BOM), defaulting to UTF-8."""
    candidates = [
        F.when(_starts_with_bom(content, bom), name)
        for name, bom in BYTE_ORDER_MARKS.items()
    ]
    return F.coalesce(*candidates, F.lit(UTF8))


def strip_bom(content: Column) -> Column:
    """Remove the byte-order mark from a file's bytes, if present."""
    bom_lengths = [
        F.when(_starts_with_bom(content, bom), len(bom))
        for bom in BYTE_ORDER_MARKS.values()
    ]
    return F.substr(content, F.coalesce(*bom_lengths, F.lit(0)) + 1)


def try_decode(content: Column, encoding: Column) -> Column:
    """Decode bytes to text, or return null if they are invalid in the given encoding."""
    text = F.when(encoding.isin(UTF8), F.try_validate_utf8(content.cast("string")))
    # Without surrogates, any even-length input is valid. That check is much cheaper than the regex.
    may_have_surrogate = reduce(
        or_, [F.contains(content, F.lit(b)) for b in _SURROGATE_BYTES]
    )
    has_even_length = F.octet_length(content) % 2 == 0
    for name, pattern in _WELL_FORMED.items():
        matches = F.decode(content, BYTE_PRESERVING_ENCODING).rlike(pattern)
        is_valid = F.when(may_have_surrogate, matches).otherwise(has_even_length)
        text = text.when(encoding.isin(name) & is_valid, F.decode(content, name))
    return text


def split_records(text: Column, skip_padding: bool = False) -> Column:
    """Split text into records, dropping line endings and skipping blank lines."""
    return F.regexp_extract_all(text, F.lit(_record_pattern(skip_padding)), 1)


def first_record(
    text: Column, skip_padding: bool = False, as_written: bool = False
) -> Column:
    """Return the first record or null. ``as_written`` keeps leading blank lines and line ending."""
    record = F.regexp_extract(
        text, _record_pattern(skip_padding), 0 if as_written else 1
    )
    return F.nullif(record, F.lit(""))


def ends_inside_quotes(text: Column, skip_padding: bool = False) -> Column:
    """Check whether text starting at a record boundary ends in an unterminated quoted field."""
    padding = _padding_pattern(skip_padding)
    return text.rlike(
        rf"\A(?:{padding}{_QUOTED_PART}(?>[^,\n]*)[,\n])*+{padding}{_OPEN_QUOTE}\z"
    )


def split_fields(record: Column, skip_padding: bool = False) -> Column:
    """Split a record into fields, preserving quotes and any trailing empty field."""
    pattern = rf",{_padding_pattern(skip_padding)}({_QUOTED_PART}[^,]*)"
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(pattern), 1)


def unquote(field: Column) -> Column:
    """Return a field's unquoted value, or null if empty. Text after the closing quote is kept."""
    inner = F.substr(field.cast("binary"), F.lit(2), F.octet_length(field) - 2).cast(
        "string"
    )
    # Each match either ends at a doubled quote and unescapes it, or consumes the rest of the field.
    segment_pattern = r'(?s)(?:\A"|(?!\A)\G)((?>[^"]*))(?:"(")|"(.*)|\z)'
    return (
        F.when(field.isin("", '"', '""'), None)
        .when(~field.startswith('"'), field)
        .when(field.endswith('"') & ~inner.contains('"'), inner)
        .otherwise(F.regexp_replace(field, segment_pattern, "$1$2$3"))
    )


def header_names(record: Column, skip_padding: bool = False) -> Column:
    """Parse a header into trimmed column names. A null record yields an empty array."""

    def parse_name(field: Column) -> Column:
        trimmed = F.regexp_replace(unquote(field), r"(?U)\A\s++|(?<!\s)\s++\z", "")
        return F.coalesce(trimmed, F.lit(""))

    return F.coalesce(
        F.transform(split_fields(record, skip_padding), parse_name), F.array()
    )


def quote(cell: Column) -> Column:
    """Encode a cell as a CSV field, quoting only when needed. Null becomes an empty field."""
    quoted = F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"'))
    needs_quotes = (
        cell.contains(",")
        | cell.contains('"')
        | cell.contains("\n")
        | cell.contains("\r")
    )
    return F.when(needs_quotes, quoted).otherwise(F.coalesce(cell, F.lit("")))


def _starts_with_bom(content: Column, bom: bytes) -> Column:
    return F.substring(content, 1, len(bom)) == F.lit(bom)


def _record_pattern(skip_padding: bool) -> str:
    field = f"{_padding_pattern(skip_padding)}{_QUOTED_PART}{_UNQUOTED_PART}"
    return rf"\G{_BLANK_LINES}({field}(?:,{field})*+){_LINE_END}"


def _padding_pattern(skip_padding: bool) -> str:
    return r"[ \t]*+" if skip_padding else ""
