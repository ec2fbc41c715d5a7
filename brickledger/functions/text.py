"""Build match keys for names and addresses, and extract attributes from free text."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four digits before the Russian word for "year", in any grammatical case.
_YEAR_PATTERN = r"(?<![0-9])([0-9]{4}) год"

# A company's legal form and its name in guillemets.
_COMPANY_PATTERN = r"(?<!\p{L})(?:АО|ЖСК|ЗАО|МУП|ОАО|ООО|ТСЖ|ТСН|УК) «[^«»]+»"


def address_key(address: Column) -> Column:
    """Build a match key ignoring case, punctuation and the diaeresis on ё, or null if empty."""
    normalized = F.replace(F.lower(address), F.lit("ё"), F.lit("е"))
    return F.nullif(
        F.trim(F.regexp_replace(normalized, r"[^\p{L}\p{Nd}]+", " ")), F.lit("")
    )


def spelling_key(name: Column) -> Column:
    """Build a match key for a name by normalizing Unicode form, case and whitespace.

    Spark has no function for NFC normalization, so this calls its bundled ICU library through
    reflection. Apply it to distinct names rather than to every row.
    """
    composed = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), name, F.lit(False)
    )
    return F.trim(F.regexp_replace(F.lower(composed), r"[ \u00A0\t\r\n]+", " "))


def told_year(description: Column) -> Column:
    """Extract the first year mentioned, as in "Сдано в 1987 году", or null if none."""
    return F.nullif(F.regexp_extract(description, _YEAR_PATTERN, 1), F.lit("")).cast(
        "int"
    )


def extract_company(description: Column) -> Column:
    """Extract the first company mentioned, as in "Обслуживает УК «Уют»", or null if none."""
    return F.nullif(F.regexp_extract(description, _COMPANY_PATTERN, 0), F.lit(""))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
