"""Every person, address and number here is made up for the tests."""

import hmac
import ipaddress
import re

import pytest
from pyspark.sql import functions as F

from brickledger.llm import names, queries, stand_ins, surrogates
from tests.llm.support import documents, edge_case_rows
from tests.support.compare import assert_same_rows, read_table
from tests.support.sessions import get_final_plan

SECRET = b"made up for the test"
LATIN, CYRILLIC, GREEK = names.SCRIPTS

PII_VALUES = {
    "Jo.Doe7@Mail.example.org": "email",
    "jo.doe7@mail.example.org": "email",
    "иван@почта.рф": "email",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "+7 (495) 123-45-67": "phone",
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "078-05-1120": "ssn",
    "192.0.2.17": "ipv4",
    "DE89 3704 0044 0532 0130 00": "iban",
}
TEXTS_WITH_NAMES = [
    "Anna Keller met Mr. Dunmore. Later Keller thanked Dunmore, and Anna left.",
    "John Keller and Mrs Zenobia O'Hara",
    "Иван Петров и Ольга Петрова, Ελένη Παππά",
]
TEXT_WITHOUT_PII = "Version 4.0 of 2021-03-04 costs 1,299.50 (12 items); see 1.2.3.4.5. Mark Down left."


def shape(value):
    return re.sub(
        r"[^\W\d]", lambda m: "A" if m[0].isupper() else "a", re.sub(r"\d", "9", value)
    )


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(sum(divmod(digit * (i % 2 + 1), 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )


def apply_replacements(text, replacements):
    parts, offset = [], 0
    for edit in replacements:
        parts += [text[offset : edit.start], edit.surrogate]
        offset = edit.end
    return "".join(parts) + text[offset:]


@pytest.fixture(scope="module")
def replaced(spark):
    texts = [
        *[f"﻿😀 {value}, é" for value in PII_VALUES],
        *TEXTS_WITH_NAMES,
        TEXT_WITHOUT_PII,
    ]
    result = surrogates.replace_personal_data(
        documents(spark, list(enumerate(texts))), SECRET
    )
    rows = {texts[row.doc_id]: row for row in result.collect()}
    assert all(
        row.text == apply_replacements(text, row.replacements)
        for text, row in rows.items()
    )
    return rows


@pytest.fixture(scope="module")
def surrogate_of(replaced):
    pairs = {
        (text[edit.start : edit.end], edit.surrogate)
        for text, row in replaced.items()
        for edit in row.replacements
    }
    assert len(pairs) == len(dict(pairs)) == len({surrogate for _, surrogate in pairs})
    return dict(pairs)


def test_surrogates_preserve_pii_type_and_format(replaced):
    for value, kind in PII_VALUES.items():
        [edit] = replaced[f"﻿😀 {value}, é"].replacements
        assert (edit.kind, shape(edit.surrogate)) == (kind, shape(value))
        assert edit.surrogate != value


def test_surrogates_are_valid_values(surrogate_of):
    card = surrogate_of["4111111111111111"]
    iban = surrogate_of["DE89 3704 0044 0532 0130 00"]
    assert card.startswith("4") and passes_luhn(card)
    assert int(iban[4:].replace(" ", "") + "1314" + iban[2:4]) % 97 == 1
    assert ipaddress.ip_address(surrogate_of["192.0.2.17"])
    assert surrogate_of["+44 20 7946 0958"].startswith("+44 ")
    assert re.fullmatch("[а-я]+@[а-я]+.рф", surrogate_of["иван@почта.рф"])


def test_format_variants_map_to_same_surrogate(surrogate_of):
    def canonical_surrogate(value):
        return re.sub(r"\W", "", surrogate_of[value].lower())

    assert canonical_surrogate("Jo.Doe7@Mail.example.org") == canonical_surrogate(
        "jo.doe7@mail.example.org"
    )
    assert canonical_surrogate("+1 (202) 555-0143") == "1" + canonical_surrogate(
        "202.555.0143"
    )
    assert canonical_surrogate("4111 1111 1111 1111") == canonical_surrogate(
        "4111111111111111"
    )


def test_name_surrogates_preserve_gender_script_and_coreference(replaced, surrogate_of):
    assert (
        surrogate_of["Anna"] in LATIN.female_names
        and surrogate_of["John"] in LATIN.male_names
    )
    assert surrogate_of["Ольга"] in CYRILLIC.female_names
    assert surrogate_of["Ελένη"] in GREEK.female_names
    assert re.fullmatch("[A-Z][a-z]+a", surrogate_of["Zenobia"])
    assert re.fullmatch("[А-Я][а-я]+ов", surrogate_of["Петров"])
    assert surrogate_of["Петрова"] == surrogate_of["Петров"] + "а"
    assert (
        all(old != new for old, new in surrogate_of.items())
        and "O'Hara" in surrogate_of
    )
    expected = re.sub(
        "Anna|Keller|Dunmore", lambda m: surrogate_of[m[0]], TEXTS_WITH_NAMES[0]
    )
    assert replaced[TEXTS_WITH_NAMES[0]].text == expected


def test_text_without_pii_is_unchanged(replaced):
    assert replaced[TEXT_WITHOUT_PII].text == TEXT_WITHOUT_PII


def test_surrogates_in_small_value_space_are_unique_and_exclude_originals(
    spark, as_if_large
):
    addresses = [f"1.{n // 100}.{n // 10 % 10}.{n % 10}" for n in range(600)]
    docs_df = documents(spark, list(enumerate(addresses + addresses[:1] * 300)))
    result = surrogates.replace_personal_data(docs_df, SECRET).collect()
    texts = {row.text for row in result}
    assert len(result) == 900 and len(texts) == 600 and not texts & set(addresses)


def test_handles_edge_case_rows_and_surrogate_depends_on_secret(spark, surrogate_of):
    repeated_ip_row = (None, "é 192.0.2.17" * 5000)
    docs_df = documents(spark, [*edge_case_rows(), repeated_ip_row, repeated_ip_row])
    result = surrogates.replace_personal_data(
        docs_df, b"another made-up secret"
    ).collect()
    [surrogate] = {edit.surrogate for row in result for edit in row.replacements}
    expected = [(doc_id, text or "") for doc_id, text in edge_case_rows()] + [
        (None, f"é {surrogate}" * 5000)
    ] * 2
    assert_same_rows([row[:2] for row in result], expected)
    assert surrogate != surrogate_of["192.0.2.17"]


def test_empty_input_returns_no_rows(spark):
    assert surrogates.replace_personal_data(documents(spark, []), SECRET).isEmpty()


@pytest.mark.parametrize("secret", [SECRET, SECRET * 10])
def test_hmac_sha256_matches_stdlib(spark, secret):
    [digest] = spark.range(1).select(stand_ins.hmac_sha256(secret, F.lit("é"))).first()
    assert digest == hmac.digest(secret, "é".encode(), "sha256").hex()


def test_query_replaces_all_pii_without_python_udfs(spark, ordinary_dir):
    pii_regex = re.compile(
        r"\S+@\S+\.com|\+1 \(\d{3}\) 555-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+\b"
    )
    table = read_table(ordinary_dir, "documents")
    texts = dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    result = queries.pseudonymised_texts(spark, ordinary_dir)
    rows = result.collect()
    assert len(rows) == len(texts) and any(row.n_replaced for row in rows)
    for row in rows:
        assert row.text == apply_replacements(texts[row.doc_id], row.replacements)
        assert not any(
            value in row.text for value in pii_regex.findall(texts[row.doc_id])
        )
    assert not re.search("Python|Arrow|Pandas", get_final_plan(result))
