r"""Encode and decode escaped TSV, which databases load by column position.

Null is ``\N``. Backslash, tab, line feed and carriage return are escaped as ``\\``, ``\t``, ``\n``
and ``\r``. Nothing is quoted or trimmed. Spark's CSV writer quotes instead of escaping and cannot
tell null from a literal ``\N``, so lines are built from expressions and written to the text sink.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from brickledger.functions.cells import to_type

NULL_MARKER = r"\N"
SEPARATOR = "\t"
EXCERPT_LENGTH = 200

_ESCAPE_STEPS = (("\\", r"\\"), ("\t", r"\t"), ("\n", r"\n"), ("\r", r"\r"))

# Reversing the escape steps would turn the path c:\\temp into "c:\<tab>emp". An encoded field has
# no tabs, so tab-prefixed placeholders protect backslashes and tabs while the rest is unescaped.
_UNESCAPE_STEPS = (
    (r"\\", "\tb"),
    (r"\t", "\tt"),
    (r"\n", "\n"),
    (r"\r", "\r"),
    ("\tb", "\\"),
    ("\tt", "\t"),
)


def encode_field(value: Column, data_type: DataType) -> Column:
    """Encode a value as a TSV field. Doubles round-trip exactly."""
    text = value.cast("string")
    if not isinstance(data_type, NumericType):
        # Checking for special characters is much cheaper than replacing them, and they are rare.
        needs_escaping = F.greatest(*[text.contains(char) for char, _ in _ESCAPE_STEPS])
        text = F.when(
            needs_escaping, _apply_replacements(text, _ESCAPE_STEPS)
        ).otherwise(text)
    return F.coalesce(text, F.lit(NULL_MARKER))


def decode_field(field: Column, data_type: DataType) -> Column:
    """Invert ``encode_field``. Unknown escapes are kept, and unparseable numbers become null."""
    if data_type != StringType():
        return to_type(field, data_type)
    unescaped = _apply_replacements(field, _UNESCAPE_STEPS)
    return F.when(~field.contains("\\"), field).when(field != NULL_MARKER, unescaped)


def join_fields(fields: list[Column]) -> Column:
    """Join encoded fields into one line, without a line ending."""
    return F.concat_ws(SEPARATOR, *fields)


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving escapes and trailing empty fields."""
    return F.split(line, SEPARATOR, -1)


def field_count(line: Column) -> Column:
    """Count fields as the number of tabs plus one, without splitting the line."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(SEPARATOR))) + 1


def excerpt(line: Column) -> Column:
    """Truncate a line for display in a message or a list of rejected records."""
    return F.substring(F.make_valid_utf8(line), 1, EXCERPT_LENGTH)


def _apply_replacements(
    text: Column, replacements: tuple[tuple[str, str], ...]
) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
