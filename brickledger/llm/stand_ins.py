"""Keyed, made-up values of the same type and shape as real ones, from built-in functions.

A proposal depends only on the secret, the entity and the number of the attempt, by way of
HMAC-SHA256, so nobody without the secret can test a guess at the original.
"""

import hashlib
import hmac
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from brickledger.functions.arrays import let
from brickledger.llm.entities import country_code, gendered_suffix
from brickledger.llm.names import SCRIPTS

# After this many collisions an entity's own shape counts as used up, and a wider one is drawn.
SAME_SHAPE_ATTEMPTS = 4

# The block size and the two pads of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def hmac_sha256(secret: bytes, message: Column) -> Column:
    """The HMAC of a string column, in hexadecimal."""
    key = secret if len(secret) <= _BLOCK_BYTES else hashlib.sha256(secret).digest()
    digest = message.cast("binary")
    for pad in (_INNER_PAD, _OUTER_PAD):
        padded = bytes(byte ^ pad for byte in key.ljust(_BLOCK_BYTES, b"\0"))
        digest = F.unhex(F.sha2(F.concat(F.lit(padded), digest), 256))
    return F.lower(F.hex(digest))


def generate_surrogate(
    secret: bytes, kind: Column, entity: Column, gender: Column, attempt: int
) -> Column:
    """A surrogate for an entity, in the entity's own normal form."""
    widening = max(attempt - SAME_SHAPE_ATTEMPTS + 1, 0)

    def from_seed(seed: Column) -> Column:
        return (
            F.when(kind == "email", _generate_email(seed, entity, widening))
            .when(kind == "card", _generate_card_number(seed, entity))
            .when(kind == "iban", _generate_iban(seed, entity))
            .when(kind == "ipv4", _generate_ipv4(seed, entity, widening))
            .when(kind == "name", _generate_name(seed, entity, gender, widening))
            .otherwise(_randomize_chars(seed, entity))
        )

    return let(
        hmac_sha256(secret, F.concat_ws(":", kind, F.lit(attempt), entity)), from_seed
    )


def substitute_given_name(secret: bytes, entity: Column) -> Column:
    """For a listed given name, the next of its gender and script in a keyed cycle; else null."""
    successors = []
    for pool in (
        pool for script in SCRIPTS for pool in (script.female_names, script.male_names)
    ):
        cycle = sorted(
            pool, key=lambda name: hmac.digest(secret, name.encode(), "sha256")
        )
        successors += [
            f"{name}:{following}" for name, following in zip(cycle, cycle[1:] + cycle)
        ]
    return F.try_element_at(F.str_to_map(F.lit(",".join(successors))), entity)


def format_like_original(value: Column, kind: Column, surrogate: Column) -> Column:
    """A surrogate with the case, punctuation, country code or ending of one mention."""

    def cased(own: Column, new: Column) -> Column:
        return F.when(own != F.lower(own), F.upper(new)).otherwise(new)

    email = F.array_join(
        F.zip_with(F.split(value, ""), F.split(surrogate, ""), cased), ""
    )
    dialled = F.concat(F.substr(country_code(value), F.lit(2)), surrogate)
    return (
        F.when(kind == "email", email)
        .when(kind == "ipv4", surrogate)
        .when(kind == "name", F.concat(surrogate, gendered_suffix(value)))
        .otherwise(_fill_template(dialled, value))
    )


def _random_index(seed: Column, place: Column, choices: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, place), choices).cast("int")


def _random_char(seed: Column, place: Column, alphabet: Column | str) -> Column:
    alphabet = F.lit(alphabet)
    return F.substr(
        alphabet, _random_index(seed, place, F.length(alphabet)) + 1, F.lit(1)
    )


def _script_letters(sample: Column, is_vowel: Column) -> Column:
    """The vowels or consonants of the script that ``sample`` starts in; Latin if it is unknown."""
    latin, *others = SCRIPTS
    letters = F.when(is_vowel, latin.vowels).otherwise(latin.consonants)
    for script in others:
        own = F.when(is_vowel, script.vowels).otherwise(script.consonants)
        letters = F.when(sample.rlike(rf"^\p{{Is{script.name}}}"), own).otherwise(
            letters
        )
    return letters


def _randomize_chars(seed: Column, value: Column) -> Column:
    """Every digit, capital, vowel and consonant drawn anew from its class. The rest stays."""

    def redraw(char: Column, place: Column) -> Column:
        is_vowel = F.lit("".join(script.vowels for script in SCRIPTS)).contains(char)
        alphabet = (
            F.when(char.between("0", "9"), string.digits)
            .when(char.between("A", "Z"), string.ascii_uppercase)
            .when(char.rlike(r"[\p{L}\p{N}]"), _script_letters(char, is_vowel))
            .otherwise(char)
        )
        return let(alphabet, lambda own: _random_char(seed, place, own))

    return F.array_join(F.transform(F.split(value, ""), redraw), "")


def _fill_template(characters: Column, template: Column) -> Column:
    """``template`` with its letters and digits replaced by ``characters``, one after the other."""

    def fill(char: Column, place: Column) -> Column:
        turn = F.regexp_count(F.left(template, place + 1), F.lit(r"\w"))
        return F.when(
            char.rlike(r"\w"), F.substr(characters, turn, F.lit(1))
        ).otherwise(char)

    return F.array_join(F.transform(F.split(template, ""), fill), "")


def _generate_email(seed: Column, address: Column, widening: int) -> Column:
    """All is redrawn but the top-level domain."""
    top_level = F.substring_index(address, ".", -1)
    rest = F.left(address, F.length(address) - F.length(top_level))
    return F.concat(
        _randomize_chars(seed, F.concat(F.lit("ba" * widening), rest)), top_level
    )


def _luhn_sum(number: Column) -> Column:
    def term(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (place % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(number), ""), term)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term)


def _generate_card_number(seed: Column, number: Column) -> Column:
    """The network's digit stays, and the number passes the Luhn check just if the original does."""

    def closed(body: Column) -> Column:
        check = F.pmod(_luhn_sum(number) - _luhn_sum(F.concat(body, F.lit("0"))), 10)
        return F.concat(body, check.cast("string"))

    middle = F.substr(number, F.lit(2), F.length(number) - 2)
    return let(
        F.concat(F.left(number, F.lit(1)), _randomize_chars(seed, middle)), closed
    )


def _generate_iban(seed: Column, iban: Column) -> Column:
    """The country stays, and the check digits are right for the new account."""
    country = F.left(iban, F.lit(2))

    def append(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    def closed(account: Column) -> Column:
        rotated = F.split(F.concat(account, country, F.lit("00")), "")
        check = F.format_string("%02d", 98 - F.aggregate(rotated, F.lit(0), append))
        return F.concat(country, check, account)

    return let(_randomize_chars(seed, F.substr(iban, F.lit(5))), closed)


def _generate_ipv4(seed: Column, address: Column, widening: int) -> Column:
    """Valid octets with as many digits as the original's."""

    def redraw(octet: Column, place: Column) -> Column:
        if widening:
            return _random_index(seed, place, 256).cast("string")
        least, end = (
            F.lit([0, 10, 100, 256])[F.length(octet) + shift] for shift in (-1, 0)
        )
        return (least + _random_index(seed, place, end - least)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), redraw), ".")


def _generate_name(seed: Column, name: Column, gender: Column, widening: int) -> Column:
    """Consonants and vowels in turn, to about the same length, with a feminine ending if needed."""
    syllables = F.greatest(F.floor((F.length(name) - 1) / 2), F.lit(2)) + widening
    letters = F.transform(
        F.sequence(F.lit(0), 2 * syllables),
        lambda place: _random_char(seed, place, _script_letters(name, place % 2 == 1)),
    )
    ending = F.when(
        gender == "female", F.left(_script_letters(name, F.lit(True)), F.lit(1))
    )
    return F.initcap(F.concat_ws("", letters, ending))
