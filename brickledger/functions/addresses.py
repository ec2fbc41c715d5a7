"""Parse Russian postal addresses, such as "г. Тула, ул. Мира, д. 5а, корп. 2".

Apply ``normalize_address`` first, then ``canonicalize_address`` unless ``is_canonical`` is true.
The extraction functions then each return one address component, or null if it is absent.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The full name of each place type, mapped to its abbreviations.
REGION_TYPES = {
    "область": ("обл",),
    "край": (),
    "республика": ("респ",),
    "округ": ("ао",),
}
DISTRICT_TYPES = {"округ": ("окр",), "район": ("р-н",)}
LOCALITY_TYPES = {
    "город": ("г", "гор"),
    "село": ("с",),
    "поселок": ("пос", "п", "пгт", "рп"),
    "деревня": ("дер",),
    "станица": ("ст-ца",),
    "хутор": ("х",),
}
STREET_TYPES = {
    "улица": ("ул",),
    "переулок": ("пер",),
    "проспект": ("пр-т", "пр-кт", "просп"),
    "бульвар": ("б-р", "бул"),
    "набережная": ("наб",),
    "проезд": ("пр-д",),
    "шоссе": ("ш",),
    "площадь": ("пл",),
    "тупик": ("туп",),
    "микрорайон": ("мкр",),
}


def _build_alternation(place_types: Mapping[str, tuple[str, ...]]) -> str:
    words = [
        word
        for full_name, abbrevs in place_types.items()
        for word in (full_name, *abbrevs)
    ]
    return "(?:" + "|".join(map(re.escape, words)) + ")"


_DISTRICT_TYPE = _build_alternation(DISTRICT_TYPES)
# "д" means village before a name, and house before a number or "б/н" ("no number").
_LOCALITY_TYPE = rf"(?:{_build_alternation(LOCALITY_TYPES)}|д(?! \d| б/н))"
_STREET_TYPE = _build_alternation(STREET_TYPES)
_HOUSE = "(?:д|дом)"
_BLOCK = "(?:к|корп|корпус)"
_STRUCTURE = "(?:стр|строение)"
_NUMBER_WITH_SUFFIX = r"\d++(?:[а-я]|-[а-ж])?+"
_NUMBER = rf"{_NUMBER_WITH_SUFFIX}(?:/{_NUMBER_WITH_SUFFIX})*+(?![^ ,])"

# Skip whole comma-separated parts, so a pattern is tried once per part rather than per character.
_PART_START = r"^(?>[^,]*,)*?"
_PART_END = r"(?![^,])"

_DISTRICT = rf"{_PART_START}((?>[^,]*)(?<= {_DISTRICT_TYPE})|{_DISTRICT_TYPE} [^,]+)"
_LOCALITY = rf"{_PART_START}{_LOCALITY_TYPE} ([^,]+)"
# An unlabelled locality is the part just before the street, unless that is a region or district.
_REGION_OR_DISTRICT = (
    rf"[^,]*?(?<![^ ,])(?:{_build_alternation(REGION_TYPES)}|{_DISTRICT_TYPE})(?![^ ,])"
)
_UNLABELLED_LOCALITY = (
    rf"{_PART_START}(?!{_REGION_OR_DISTRICT}|{_STREET_TYPE} )(\p{{L}}[^,]*+)"
    rf"(?=,{_STREET_TYPE} |,[^,]++,д \d)"
)
# A street with no type label is identified by its position just before the house number.
_STREET = rf"{_PART_START}(?:({_STREET_TYPE}) |(?!{_LOCALITY_TYPE} )(?=(?>[^,]+),д \d))([^,]+)"

# (pattern, replacement) pairs that label a bare house number, split it into its own part, and
# move the street type before the street name.
_CANONICALIZATION_RULES = (
    (
        rf"(?s)^(?!.*(?<![^ ,]){_HOUSE} ?\d)(.*?)[ ,]"
        rf"(?={_NUMBER}(?:\z|,(?!\d)| {_BLOCK} | {_STRUCTURE} ))",
        "$1,д ",
    ),
    (rf"[ ,]{_HOUSE} ?(?=\d)", ",д "),
    (
        rf"({_PART_START})(?!{_STREET_TYPE} )([^,]+) ({_STREET_TYPE}){_PART_END}",
        "$1$3 $2",
    ),
)


def normalize_address(address: Column) -> Column:
    """Lowercase, map ё to е and backslash to /, and delimit words by spaces and parts by commas."""
    normalized = F.replace(
        F.replace(F.lower(address), F.lit("ё"), F.lit("е")), F.lit("\\"), F.lit("/")
    )
    collapsed = F.trim(F.regexp_replace(normalized, r"[\s .]+", " "))
    return F.replace(
        F.replace(collapsed, F.lit(", "), F.lit(",")), F.lit(" ,"), F.lit(",")
    )


def is_canonical(address: Column) -> Column:
    """Check for a street type, street name and labelled house number, as in "ул мира,д 5"."""
    return address.rlike(rf"{_PART_START}{_STREET_TYPE} [^,]+,д \d")


def canonicalize_address(address: Column) -> Column:
    """Rewrite "невский пр-т,5" or "пр-т невский дом 5" as "пр-т невский,д 5"."""
    for pattern, replacement in _CANONICALIZATION_RULES:
        address = F.regexp_replace(address, pattern, replacement)
    return address


def district(address: Column) -> Column:
    """Extract the district name, without its leading or trailing type label."""
    return F.regexp_replace(
        _extract_part(address, _DISTRICT), f"^{_DISTRICT_TYPE} | {_DISTRICT_TYPE}$", ""
    )


def locality(address: Column) -> Column:
    """Extract the town or village name, without its type label."""
    return _extract_part(address, _LOCALITY)


def extract_unlabelled_locality(address: Column) -> Column:
    """Extract the name of a locality that has no type label."""
    return _extract_part(address, _UNLABELLED_LOCALITY)


def street_kind(address: Column) -> Column:
    """Extract the street type, expanding any abbreviation."""
    full_names = {
        word: name
        for name, abbrevs in STREET_TYPES.items()
        for word in (name, *abbrevs)
    }
    lookup = F.map_from_arrays(
        F.lit(list(full_names)), F.lit(list(full_names.values()))
    )
    return F.try_element_at(lookup, _extract_part(address, _STREET, 1))


def street(address: Column) -> Column:
    """Extract the street name, without its type label."""
    return _extract_part(address, _STREET, 2)


def house_number(address: Column) -> Column:
    """Extract the house number with any letter or fraction (5, 5а, 5/2). 5-а becomes 5а."""
    return _extract_labelled_number(address, _HOUSE)


def block(address: Column) -> Column:
    """Extract the block (корпус) number, which distinguishes buildings sharing a house number."""
    return _extract_labelled_number(address, _BLOCK)


def structure(address: Column) -> Column:
    """Extract the number of the structure (строение) on the house's plot."""
    return _extract_labelled_number(address, _STRUCTURE)


def capitalize_name(name: Column) -> Column:
    """A tidy name as it is printed: Санкт-Петербург, but Ростов-на-Дону and 1-я Парковая."""
    # initcap only splits on spaces. Normalized names have no dots, so ". " is a safe placeholder.
    with_word_breaks = F.regexp_replace(name, r"(?<!\d)-(?!(?:на|де)-)", "-. ")
    return F.replace(F.initcap(with_word_breaks), F.lit(". "))


def _extract_labelled_number(address: Column, label: str) -> Column:
    return F.replace(_extract_part(address, rf"[ ,]{label} ?({_NUMBER})"), F.lit("-"))


def _extract_part(address: Column, pattern: str, group: int = 1) -> Column:
    return F.nullif(F.regexp_extract(address, pattern, group), F.lit(""))
