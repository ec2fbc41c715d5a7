"""Replacing personal data with surrogates that keep a text readable, by built-in functions alone.

One table gives every entity of the corpus its surrogate, so that what was the same stays the same
and what differed still differs. Only the documents that hold personal data are stored and shuffled.
"""

import codecs
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickledger.llm import stand_ins
from brickledger.llm.corpus import text_or_empty
from brickledger.llm.entities import has_mention, mentions
from brickledger.operators.joins import join_lookup
from brickledger.operators.layout import with_column_evaluated_once
from brickledger.workspace import staged

MAX_ATTEMPTS = 64

_ENTITY_KEY_COLUMNS = ["kind", "entity"]
_REPLACEMENTS_TYPE = (
    "array<struct<start: int, end: int, kind: string, surrogate: string>>"
)


def replace_personal_data(docs: DataFrame, secret: bytes) -> DataFrame:
    """Each row's ``doc_id``, its ``text`` with surrogates, and the ``replacements`` made.

    Names, e-mail addresses, phone, card and social security numbers, IBANs and IPv4 addresses are
    replaced. A replacement has its ``kind``, its ``surrogate``, and the ``start`` and ``end`` of
    the original in code points, the end exclusive. The same corpus and ``secret`` give the same
    result. Values derived from the secret appear in the query plan, so guard the event log too.

    A null text becomes an empty one, and a long one is searched whole. Every row gives one row,
    whatever its id, and repeated rows give equal ones. Other columns are ignored, and no rows give
    no rows.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    is_affected = has_mention(F.col("text"))
    affected = staged(
        texts.filter(is_affected).withColumns(
            {
                "mentions": mentions(F.col("text")),
                "row": F.monotonically_increasing_id(),
            }
        )
    )
    found = affected.select("row", F.inline("mentions"))
    entities = found.groupBy(*_ENTITY_KEY_COLUMNS).agg(
        F.min("gender").alias("gender"), F.count("*").alias("mentions")
    )
    written = stand_ins.format_like_original(
        F.col("value"), F.col("kind"), F.col("surrogate")
    )
    edits = (
        join_lookup(
            found,
            assign_surrogates(entities, secret),
            _ENTITY_KEY_COLUMNS,
            "inner",
            "mentions",
        )
        .select(
            "row",
            F.struct("start", "end", "kind", written.alias("surrogate")).alias("edit"),
        )
        .groupBy("row")
        .agg(F.sort_array(F.collect_list("edit")).alias("edits"))
    )
    no_edits = F.array().cast(_REPLACEMENTS_TYPE)
    rewritten = _apply_replacements(
        affected.join(edits, "row", "left").select(
            "doc_id", "text", F.coalesce("edits", no_edits).alias("replacements")
        )
    )
    return rewritten.union(
        texts.filter(~is_affected).withColumn("replacements", no_edits)
    )


def assign_surrogates(entities: DataFrame, secret: bytes) -> DataFrame:
    """Add a ``surrogate`` to each distinct ``kind``, ``entity`` and ``gender``.

    No two entities of a kind get the same one, and none gets a real value of the corpus. Of rivals
    for one surrogate the least entity wins, and the others try again. Listed given names instead
    trade places among themselves, which cannot collide.
    """
    kind, entity = F.col("kind"), F.col("entity")
    listed = F.when(kind == "name", stand_ins.substitute_given_name(secret, entity))
    attempts = [staged(entities.withColumn("surrogate", listed))]
    real = attempts[0].select(kind, entity.alias("surrogate"))
    for attempt in range(MAX_ATTEMPTS):
        settled = reduce(DataFrame.unionByName, attempts).filter(
            F.isnotnull("surrogate")
        )
        waiting = attempts[-1].filter(F.isnull("surrogate"))
        if waiting.isEmpty():
            return settled.drop("gender")
        proposal = stand_ins.generate_surrogate(
            secret, kind, entity, F.col("gender"), attempt
        )
        proposed = staged(waiting.withColumn("surrogate", proposal))
        taken = real.union(settled.select("kind", "surrogate"))
        winners = (
            proposed.groupBy("kind", "surrogate")
            .agg(F.min("entity").alias("entity"))
            .join(taken, ["kind", "surrogate"], "anti")
        )
        attempts.append(
            staged(
                proposed.drop("surrogate").join(winners, _ENTITY_KEY_COLUMNS, "left")
            )
        )
    raise RuntimeError(
        "The corpus holds so many values of one format that no surrogates are left"
    )


def _apply_replacements(rows: DataFrame) -> DataFrame:
    """Apply ``replacements`` to ``text``.

    It is cut as UTF-32, where a place is found at once. In UTF-8 each cut would walk the text.
    """

    def between(start: Column, end: Column) -> Column:
        # The decoder swallows a leading byte-order mark, so it is given one that is not the text's.
        piece = F.substr("wide", 4 * start + 1, 4 * (end - start))
        return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), piece), "UTF-32")

    def after(index: Column) -> Column:
        return F.zeroifnull(F.get("replacements", index).end)

    def edited(edit: Column, index: Column) -> Column:
        return F.concat(between(after(index - 1), edit.start), edit.surrogate)

    tail = F.substr("text", after(F.size("replacements") - 1) + 1)
    text = F.concat(F.array_join(F.transform("replacements", edited), ""), tail)
    wide = with_column_evaluated_once(rows, "wide", F.encode("text", "UTF-32"))
    return wide.withColumn("text", text).drop("wide")
