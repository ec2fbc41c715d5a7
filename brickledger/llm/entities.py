"""Finding personal data in texts with built-in functions, and saying which mentions are the same.

A mention has a ``kind`` and an ``entity``, its value without case and punctuation. Mentions that
agree in both refer to the same thing. A person's name is one mention per word, so that a surname
on its own is tied to the full name.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from brickledger.functions.arrays import let
from brickledger.llm import names
from brickledger.llm.spans import find_all

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_FEMALE_NAMES = [name for script in names.SCRIPTS for name in script.female_names]
_MALE_NAMES = [name for script in names.SCRIPTS for name in script.male_names]
_GIVEN_NAME = "|".join(_FEMALE_NAMES + _MALE_NAMES)
_TITLE = "|".join(names.FEMALE_TITLES + names.MALE_TITLES + names.NEUTRAL_TITLES)
_GENDERED_SUFFIX = "|".join(
    ending for pair in names.GENDERED_SUFFIXES for ending in pair
)
_NAME_WORD = r"(?:\p{Lu}'|Ma?c(?=\p{Lu}))?+\p{Lu}\p{Ll}++(?![\p{L}\p{N}@])"
_WORD_START = r"(?<![\p{L}\p{N}])"
# How every name begins. It spares most capitalised words the comparison with the lists.
_TWO_CAPITALS = r"[\p{Lu}г][\p{L}-]{1,40}+\.? \p{Lu}"

# Earlier kinds win where two start at one place. The look-behinds keep every scan linear.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]++\.){1,10}\p{L}{2,}+",
    "iban": r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){1,2}(?: ?\d{4}){2,5}(?: ?\d{1,3})?(?!\w)",
    "card": r"(?<![\w+])(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)",
    "ssn": r"(?<![\w-])\d{3}-\d\d-\d{4}(?!-?\w)",
    "ipv4": rf"(?<!\w)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)(?!\w)",
    "phone": r"(?<![\w+])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}"
    r"|\+\d{1,3}[ .-]?(?:\(\d{1,5}\) ?\d{2}|\d{3}|\d[ .-]\d\d|\d\d[ .-]\d)(?:[ .-]?\d){4,9})(?!\w)",
}
_PERSON = (
    rf"(?={_TWO_CAPITALS}){_WORD_START}"
    rf"(?:(?:{_TITLE})\.?(?: (?:{_TITLE})\.?)?|(?:{_GIVEN_NAME})(?:-{_NAME_WORD})?)"
    rf"(?: \p{{Lu}}\.)? {_NAME_WORD}(?:[ -]{_NAME_WORD}){{0,2}}"
)
_NUMBERS = "|".join(pattern for kind, pattern in PATTERNS.items() if kind != "email")
_NUMBER = rf"(?=[0-9+(]|[A-Z]{{2}})(?:{_NUMBERS})"
_ANY_MENTION = f"{PATTERNS['email']}|{_NUMBER}|{_PERSON}"


def has_mention(text: Column) -> Column:
    """Whether any pattern matches. Cheap tests for a needed character go before the costly ones."""
    has_email = text.contains("@") & text.rlike(PATTERNS["email"])
    has_number = text.rlike(r"\d") & text.rlike(_NUMBER)
    has_person = text.rlike(_TWO_CAPITALS) & text.rlike(_PERSON)
    return has_email | has_number | has_person


def mentions(text: Column) -> Column:
    """Structs of ``start``, ``end``, ``value``, ``kind``, ``entity`` and ``gender``, in order.

    The words of a name that a title or a listed given name reveals are also found wherever else
    they stand in that text.
    """

    def with_their_names(people: Column) -> Column:
        words = F.regexp_extract_all(F.array_join(people, " "), F.lit(_NAME_WORD), 0)
        named = F.array_join(F.array_except(words, F.lit(_TITLE.split("|"))), "|")
        alone = F.concat(
            F.lit(f"|{_WORD_START}(?:"), named, F.lit(r")(?![\p{L}\p{N}])")
        )
        return F.concat(
            F.lit(_ANY_MENTION), F.when(F.length(named) > 0, alone).otherwise("")
        )

    pattern = let(F.regexp_extract_all(text, F.lit(_PERSON), 0), with_their_names)
    return F.flatten(
        F.transform(let(pattern, lambda own: find_all(text, own)), _classify_match)
    )


def gendered_suffix(value: Column) -> Column:
    """The ending by which a surname shows its bearer's gender, or the empty text."""
    return F.regexp_extract(value, f"(?<=..)(?:{_GENDERED_SUFFIX})$", 0)


def country_code(phone: Column) -> Column:
    """The ``+`` and the digits that a phone number sets apart at its start, if any."""
    return F.regexp_extract(phone, r"^\+(?:\d{1,3}(?=\D)|[17]|\d\d)", 0)


def _classify_match(match: Column) -> Column:
    """The mentions in one match."""
    value = match.value
    digits = F.regexp_replace(value, r"\D", "")
    entities = {
        "email": F.lower(value),
        "iban": F.replace(value, F.lit(" ")),
        "card": digits,
        "ssn": digits,
        "ipv4": value,
        "phone": F.regexp_replace(
            F.substr(value, F.length(country_code(value)) + 1), r"\D", ""
        ),
    }
    found = F.when(F.lit(False), None)
    for kind, pattern in PATTERNS.items():
        mention = _mention_struct(match.start, value, kind, entities[kind], F.lit(None))
        found = found.when(value.rlike(f"^(?:{pattern})$"), F.array(mention))
    return found.otherwise(_name_parts(match))


def _name_parts(match: Column) -> Column:
    def is_titled(titles: tuple[str, ...]) -> Column:
        return match.value.rlike(f"^(?:{'|'.join(titles)})[. ]")

    def part(word: Column) -> Column:
        # An unlisted word before the last is a given name, unless it ends like a patronymic.
        follows = F.substr(match.value, word.end + 1, F.lit(1))
        is_given = (follows == " ") & (gendered_suffix(word.value) == "")
        gender = (
            F.when(word.value.isin(_FEMALE_NAMES), "female")
            .when(word.value.isin(_MALE_NAMES), "male")
            .when(is_given & is_titled(names.FEMALE_TITLES), "female")
            .when(is_given & is_titled(names.MALE_TITLES), "male")
        )
        stem = F.left(
            word.value, F.length(word.value) - F.length(gendered_suffix(word.value))
        )
        entity = F.when(
            word.value.isin(_FEMALE_NAMES + _MALE_NAMES), word.value
        ).otherwise(stem)
        return _mention_struct(
            match.start + word.start, word.value, "name", entity, gender
        )

    words = find_all(match.value, F.lit(_NAME_WORD))
    return F.transform(
        F.filter(words, lambda word: ~word.value.isin(_TITLE.split("|"))), part
    )


def _mention_struct(
    start: Column, value: Column, kind: str, entity: Column, gender: Column
) -> Column:
    return F.struct(
        start.alias("start"),
        (start + F.length(value)).alias("end"),
        value.alias("value"),
        F.lit(kind).alias("kind"),
        entity.alias("entity"),
        gender.cast("string").alias("gender"),
    )
