"""Detect credentials in text using regex rules and Shannon entropy.

Only built-in column expressions are used, so the scan is one pass with no Python UDF or shuffle.
"""

import math
import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickledger.functions.arrays import let
from brickledger.llm.corpus import text_or_empty
from brickledger.llm.spans import find_all
from brickledger.operators.layout import with_column_evaluated_once


class Rule(NamedTuple):
    """A match of ``pattern`` is a secret if its ``group`` is at least ``min_length`` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


class CharacterClass(NamedTuple):
    """A string over ``alphabet`` is high-entropy if any sliding ``window`` reaches ``min_bits``."""

    alphabet: str
    window: int
    min_bits: float


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Ordered from the narrowest alphabet to the widest. About 99% of random window-length strings reach
# the entropy threshold of their class.
CLASSES = (
    CharacterClass(string.hexdigits, 20, 2.8),
    CharacterClass(string.digits + string.ascii_uppercase, 20, 3.35),
    CharacterClass(string.digits + string.ascii_letters + "+/_-", 20, 3.6),
)

# Known high-entropy false positives. A candidate that contains a match for any pattern is ignored.
ALLOW_LIST = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^[0-9+/_-]+$",  # numbers and dates
    r"^[A-Z+/_-]+$",  # constants
    r"^[A-Z]?[a-z+/_-]+$",  # long words
    # identifiers and paths that are made of words
    r"^(?:[A-Za-z][a-z]{2,}+[0-9]{0,4}+|[/_-][A-Za-z]{0,2}+[0-9]*+(?![A-Za-z])|[/_-])++$",
    r"^sha(1|256|384|512)-",  # integrity digests
    r"(?i)example|placeholder|changeme|abcdefgh|01234567",  # placeholders and sequential characters
)

ENTROPY_KIND = "entropy"


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    classes: Sequence[CharacterClass] = CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``: structs of ``kind``, ``start`` and ``end``.

    Each rule yields its leftmost non-overlapping matches that meet its minimum length. In addition,
    each maximal run of the widest class's characters is a candidate, checked against the narrowest
    class that covers it. If it has high entropy and is not allow-listed, the whole run becomes a
    span of kind ``entropy``. The allow-list never suppresses a rule match.

    Offsets are 0-based code points with an exclusive end. Spans may overlap and are sorted by
    start, then by rule, with entropy last. Null or empty texts have no spans, and long texts are
    not truncated. Each input row produces one row regardless of id. Other columns are ignored.
    """
    text = text_or_empty()
    matches = [_find_rule_matches(text, rule) for rule in rules]
    matches.append(_find_high_entropy_strings(text, classes, allow_list))
    kinds = F.lit([*(rule.kind for rule in rules), ENTROPY_KIND])
    sorted_spans = F.sort_array(
        F.concat(*(_with_rank(spans, rank) for rank, spans in enumerate(matches)))
    )
    spans = F.transform(
        sorted_spans,
        lambda span: F.struct(
            kinds[span.rank].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    return with_column_evaluated_once(
        docs.select("doc_id", "text"), "spans", spans
    ).drop("text")


def peak_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over a sliding ``window``.

    The entropy of a window is ``log2(window) - mass / window``, where ``mass`` is the sum of
    ``n * log2(n)`` over its character counts. Each step changes two counts, so only two terms need
    updating. The result is null for a string shorter than the window.
    """
    # The increase in mass when a count goes from n to n + 1.
    mass_deltas = F.lit(
        [(n + 1) * math.log2(n + 1) - n * math.log2(n or 1) for n in range(window + 1)]
    )

    def slide_window(state: Column, step: Column) -> Column:
        entering, leaving = step.entering, step.leaving
        removed_mass = F.zeroifnull(
            F.get(mass_deltas, F.get(state.counts, leaving) - 1)
        )
        added_mass = mass_deltas[
            state.counts[entering] - (entering == leaving).cast("int")
        ]
        mass = state.mass - removed_mass + added_mass
        counts = F.transform(
            state.counts,
            lambda count, i: count
            + (i == entering).cast("int")
            - (i == leaving).cast("int"),
        )
        return _window_state(
            counts, mass, F.when(step.is_full, F.least(state.least_mass, mass))
        )

    def build_steps(symbols: Column) -> Column:
        return F.transform(
            symbols,
            lambda symbol, i: F.struct(
                symbol.alias("entering"),
                F.coalesce(F.get(symbols, i - window), F.lit(-1)).alias("leaving"),
                (i >= window - 1).alias("is_full"),
            ),
        )

    symbols = F.transform(
        F.split(candidate, ""), lambda char: F.instr(F.lit(alphabet), char) - 1
    )
    zero_counts = F.array_repeat(F.lit(0), len(alphabet))
    initial_state = _window_state(zero_counts, F.lit(0.0), F.lit(None).cast("double"))
    return F.aggregate(
        let(symbols, build_steps),
        initial_state,
        slide_window,
        lambda acc: math.log2(window) - acc.least_mass / window,
    )


def _window_state(counts: Column, mass: Column, min_mass: Column) -> Column:
    return F.struct(
        counts.alias("counts"), mass.alias("mass"), min_mass.alias("least_mass")
    )


def _find_rule_matches(text: Column, rule: Rule) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match.value, rule.pattern, rule.group))
            >= rule.min_length
        )

    return F.filter(find_all(text, F.lit(rule.pattern)), meets_min_length)


def _find_high_entropy_strings(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    def is_high_entropy(match: Column) -> Column:
        is_allowed = F.lit(False)
        for pattern in allow_list:
            is_allowed |= match.value.rlike(pattern)
        result = F.when(is_allowed, False)
        for alphabet, window, min_bits in classes:
            matches_alphabet = match.value.rlike(f"^[{re.escape(alphabet)}]++$")
            entropy = peak_entropy(match.value, alphabet, window)
            result = result.when(matches_alphabet, entropy >= min_bits)
        return result

    min_window = min(character_class.window for character_class in classes)
    candidate_pattern = f"[{re.escape(classes[-1].alphabet)}]{{{min_window},}}"
    return F.filter(find_all(text, F.lit(candidate_pattern)), is_high_entropy)


def _with_rank(spans: Column, rank: int) -> Column:
    return F.transform(
        spans,
        lambda span: F.struct(
            span.start.alias("start"), F.lit(rank).alias("rank"), span.end.alias("end")
        ),
    )
