"""Typo detection by grouping on hash keys, avoiding pairwise comparison of names.

Two names are *one typo apart* if they become equal once at most one letter is deleted from each.
That covers a deletion, insertion, substitution or transposition. Digits are never deleted, so
"1-я Парковая" and "2-я Парковая" do not match.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickledger.functions.arrays import let, scan
from brickledger.operators.grouping import count_by
from brickledger.operators.joins import join_lookup, split_by_bitmap
from brickledger.operators.ranking import first_by, desc_with_tiebreaks
from brickledger.workspace import staged


def typo_keys(name: Column) -> Column:
    """Hash a name and its single-letter deletions. Names one typo apart share a hash.

    Each hash is the XOR of per-character hashes of (character, position). A deletion shifts later
    characters left by one, so one prefix scan hashes all variants without building their strings.
    """

    def hash_char(char: Column, index: Column) -> Column:
        return F.struct(
            F.xxhash64(char, index).alias("here"),
            F.xxhash64(char, index - 1).alias("moved"),
            char.between("0", "9").alias("is_digit"),
        )

    def xor_all(hashes: Column) -> Column:
        return F.aggregate(hashes, F.lit(0).cast("long"), _xor)

    def build_keys(chars: Column) -> Column:
        prefix_deltas = scan(
            F.transform(chars, lambda char: _xor(char.here, char.moved)), _xor
        )

        def hash_deletions(shifted_hash: Column) -> Column:
            return F.zip_with(
                chars,
                prefix_deltas,
                lambda char, delta: F.when(
                    ~char.is_digit, _xor(_xor(shifted_hash, delta), char.here)
                ),
            )

        return F.array_append(
            let(xor_all(chars.moved), hash_deletions), xor_all(chars.here)
        )

    return F.array_distinct(
        F.array_compact(let(F.transform(F.split(name, ""), hash_char), build_keys))
    )


def clear_majority(own_rows: Column) -> Column:
    """Return the row count a candidate needs to replace a name: 2 vs 1, 8 vs 2, 200 vs 10.

    The same typo rarely recurs, so a frequent name is more likely to be a valid, distinct name.
    """
    return 2 * F.pow(own_rows, 2)


def spelling_corrections(
    df: DataFrame,
    scope: Sequence[str],
    column: str,
    rows_needed: Callable[[Column], Column] = clear_majority,
) -> DataFrame:
    """Return each misspelled name in ``column`` with its ``scope`` keys and ``correction``.

    The correction is the most frequent name one typo apart in the same scope, provided its row
    count meets the ``rows_needed`` threshold for the misspelled name's count.
    """
    name_counts = count_by(df.dropna(subset=column), *scope, column)
    variants = name_counts.withColumn("typo_key", F.explode(typo_keys(F.col(column))))
    scoped_variants = staged(
        variants.withColumn("typo_key", F.xxhash64(*scope, "typo_key"))
    )
    # Few keys are shared, and they can be found without shuffling the names.
    shared_keys = count_by(scoped_variants, "typo_key").filter("row_count > 1")
    similar_names = staged(
        split_by_bitmap(scoped_variants, shared_keys, ["typo_key"])[0]
    )
    top_names = similar_names.groupBy("typo_key").agg(
        first_by(column, desc_with_tiebreaks("row_count", column)).alias("correction"),
        F.max("row_count").alias("support"),
        F.count("*").alias("names"),
    )
    candidates = (
        join_lookup(
            similar_names, top_names.filter("names > 1"), ["typo_key"], "inner", "names"
        )
        .filter(F.col("correction") != F.col(column))
        .filter(F.col("support") >= rows_needed(F.col("row_count")))
    )
    best_correction = first_by(
        "correction", desc_with_tiebreaks("support", "correction")
    )
    return candidates.groupBy(*scope, column).agg(best_correction.alias("correction"))


def correct_spelling(df: DataFrame, scope: Sequence[str], column: str) -> DataFrame:
    """Apply ``spelling_corrections`` to materialized rows and add a ``<column>_corrected`` flag."""
    joined = join_lookup(df, spelling_corrections(df, scope, column), [*scope, column])
    return joined.withColumns(
        {
            column: F.coalesce("correction", column),
            f"{column}_corrected": F.isnotnull("correction"),
        }
    ).drop("correction")


def _xor(first: Column, second: Column) -> Column:
    return first.bitwiseXOR(second)
