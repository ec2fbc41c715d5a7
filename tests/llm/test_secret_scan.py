"""Every credential here is made up for the tests."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from brickledger.llm import queries, secret_scan
from tests.llm.support import documents, edge_case_rows
from tests.support.compare import assert_same_rows, read_table
from tests.support.sessions import get_final_plan

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def expected_spans(text):
    matches = [
        (match.start(), rule_index, (kind, *match.span()))
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def detect_secret_values(spark, texts):
    scanned = secret_scan.scan_secrets(
        documents(spark, list(enumerate(texts)))
    ).collect()
    spans = [
        (row.doc_id, span)
        for row in scanned
        for span in row.spans
        if span.kind == "entropy"
    ]
    return [texts[doc_id][span.start : span.end] for doc_id, span in spans]


def test_rules_match_python_regex_on_random_text_and_edge_cases(spark):
    rng = random.Random(5)
    parts = [
        "Token",
        "API_KEY",
        "paſſword",
        "secret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
        "AKIA",
    ]
    parts += ["0123abcd", "deadbeef", "X9Y8Z7W", "a/b+c."]
    rows = [
        (n, "".join(rng.choices(parts, k=60))) for n in range(400)
    ] + edge_case_rows()
    rows.append((400, "é 0f1e2d3c4b5a6978" * 20_000))
    scanned_df = secret_scan.scan_secrets(documents(spark, rows))
    actual = [
        (row.doc_id, [tuple(span) for span in row.spans if span.kind != "entropy"])
        for row in scanned_df.collect()
    ]
    assert_same_rows(actual, [(doc_id, expected_spans(text)) for doc_id, text in rows])
    assert {span[0] for _, spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_sliding_window_entropy_matches_brute_force(spark):
    def entropy(window):
        return -sum(n / 8 * math.log2(n / 8) for n in Counter(window).values())

    rng = random.Random(6)
    texts = ["".join(rng.choices("abcdef"[: n % 6 + 1], k=n)) for n in range(1, 120)]
    peak_entropy_df = documents(spark, list(enumerate(texts))).select(
        "text", secret_scan.peak_entropy(F.col("text"), "abcdef", 8)
    )
    expected = [
        (
            text,
            max((entropy(text[i : i + 8]) for i in range(len(text) - 7)), default=None),
        )
        for text in texts
    ]
    assert_same_rows(peak_entropy_df, expected, tolerance=1e-9)


@pytest.mark.parametrize("length", [20, 40])
def test_detects_random_keys_from_each_alphabet(spark, length):
    rng = random.Random(length)
    alphabets = ["0123456789ABCDEF", string.ascii_uppercase + string.digits]
    alphabets.append(string.ascii_letters + string.digits + "+/")
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for _ in range(100)
    ]
    detected = detect_secret_values(spark, [f"é key {key}." for key in keys])
    assert set(detected) <= set(keys) and len(detected) >= 0.97 * len(keys)


def test_detects_high_entropy_substring_inside_padding(spark):
    padded = "x" * 200 + "q7Zk2Vw9Lp4Xr8Tn3Bc6" + "x" * 200
    assert detect_secret_values(spark, [padded]) == [padded]


def test_allowlist_suppresses_false_positives(spark):
    non_secrets = [
        "3f2b8c1e-9a47-4d05-b6e3-7c1f0a9d5e28",
        "getQuickBrownFoxJumpsOverLazyDog2",
        "docs/v2/quick-brown_fox/jumps",
        "Donaudampfschifffahrtsgesellschaft",
        "MAX_QUICK_BROWN_FOX_JUMPS",
        "sha256-q7Zk2Vw9Lp4Xr8Tn3Bc6",
        "q7Zk2Vw9Lp4XEXAMPLEr8Tn3",
        "90817263549081726354",
        "aAaAaAaA1aAaAaAaA1aAaAaAaA",
    ]
    assert detect_secret_values(spark, non_secrets) == []


def test_empty_input_returns_no_rows(spark):
    assert secret_scan.scan_secrets(documents(spark, [])).isEmpty()


def test_query_counts_and_hashes_rule_matches_without_python_udfs(spark, ordinary_dir):
    expected = []
    for row in read_table(ordinary_dir, "documents").to_pylist():
        spans = expected_spans(row["text"])
        counts = [sum(span[0] == kind for span in spans) for kind, *_ in RULES]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (row["doc_id"], *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    result = queries.secret_spans(spark, ordinary_dir)
    assert_same_rows(result.drop("spans"), expected)
    assert not re.search("Python|Arrow|Pandas", get_final_plan(result))
