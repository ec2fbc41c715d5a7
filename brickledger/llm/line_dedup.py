"""Corpus-wide line deduplication, to remove boilerplate such as menus, footers and license notices.

Only 128-bit line hashes are sorted. They are range-partitioned by hash and document, with position
as the final sort key, so even a line shared by a third of the corpus is spread over many tasks
instead of causing skew. Each task makes one streaming pass over its partition, and the keep/drop
decisions are returned as one run-length encoded bitmap per document.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickledger.llm.arrays import run_starts
from brickledger.llm.corpus import DOCUMENT_KEY_COLUMNS, document_key, text_or_empty
from brickledger.operators.joins import join_on
from brickledger.workspace import checkpoint_rows, staged

_LINE = pa.struct({"key": pa.binary(), "new_in_document": pa.bool_()})


def compute_keep_bitmaps(
    docs: DataFrame, min_documents: int = 1, keep_first: bool = True
) -> DataFrame:
    """Compute a bitmap of the lines to keep in each document.

    Texts are split on line feeds. A line's dedup key is the line with surrounding ASCII whitespace
    stripped and A-Z lowercased. If a key appears in at least ``min_documents`` documents, all its
    occurrences are dropped. ``keep_first`` retains the first, by id (nulls first) and position.

    Returns one row per document: ``doc_id``, ``text_hash``, ``n_lines``, ``n_dropped`` and
    ``keep_runs``, the alternating run lengths of kept and dropped lines.

    Blank lines are always kept, and a null or empty text counts as one blank line. Duplicate rows
    count as one document. Texts are never truncated, other columns are ignored, and empty input
    produces empty output.
    """
    hash_lines = F.arrow_udf(
        _hash_lines, "array<struct<key: binary, new_in_document: boolean>>"
    )
    hashed = staged(
        docs.select(
            *document_key(), hash_lines(text_or_empty()).alias("lines")
        ).dropDuplicates(DOCUMENT_KEY_COLUMNS)
    )
    occurrences = (
        hashed.select(
            *DOCUMENT_KEY_COLUMNS, F.posexplode("lines").alias("position", "line")
        )
        .select(*DOCUMENT_KEY_COLUMNS, "position", "line.*")
        .filter(F.col("key").isNotNull())
    )
    iter_dropped = partial(
        _iter_dropped_lines, min_documents=min_documents, keep_first=keep_first
    )
    dropped = (
        _range_partition_lines(occurrences)
        .mapInArrow(
            iter_dropped, occurrences.select(*DOCUMENT_KEY_COLUMNS, "position").schema
        )
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list("position")).alias("dropped"))
    )
    positions = F.coalesce("dropped", F.array().cast("array<int>"))
    return join_on(
        hashed.select(*DOCUMENT_KEY_COLUMNS, F.size("lines").alias("n_lines")),
        dropped,
        DOCUMENT_KEY_COLUMNS,
    ).select(
        *DOCUMENT_KEY_COLUMNS,
        F.col("n_lines").cast("long"),
        F.size(positions).cast("long").alias("n_dropped"),
        _run_lengths(positions, F.col("n_lines")).alias("keep_runs"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove dropped lines and return ``doc_id``, ``n_lines``, ``n_dropped`` and ``text`` per row."""
    texts = docs.select(*document_key(), text_or_empty().alias("text"))
    text_to_filter = F.when(F.col("n_dropped") > 0, F.col("text"))
    filtered_text = F.arrow_udf(_filter_lines, "string")(text_to_filter, "keep_runs")
    return join_on(texts, staged(bitmaps), DOCUMENT_KEY_COLUMNS, "inner").select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.coalesce(filtered_text, "text").alias("text"),
    )


def _hash_lines(texts: pa.Array) -> pa.Array:
    def iter_line_hashes(text: bytes) -> Iterator[tuple]:
        seen = set()
        for line in text.lower().split(b"\n"):
            key = (
                xxhash.xxh3_128_digest(stripped) if (stripped := line.strip()) else None
            )
            yield key, key not in seen
            seen.add(key)

    lines = [
        list(iter_line_hashes(text.as_py())) for text in texts.cast(pa.large_binary())
    ]
    return pa.array(lines, pa.list_(_LINE))


def _range_partition_lines(occurrences: DataFrame) -> DataFrame:
    """Range-partition and sort the lines, attaching global stats for keys that span partitions."""
    # Checkpoint to pin the sampled range boundaries; the totals and the streaming pass must agree.
    sorted_lines = checkpoint_rows(
        occurrences.repartitionByRange("key", *DOCUMENT_KEY_COLUMNS)
        .sortWithinPartitions("key", *DOCUMENT_KEY_COLUMNS, "position")
        .withColumn("range", F.spark_partition_id())
    )
    # Both broadcast tables have at most one row per partition.
    last_keys = (
        sorted_lines.groupBy("range").agg(F.max("key").alias("key")).select("key")
    )
    totals = (
        sorted_lines.join(F.broadcast(last_keys), "key", "semi")
        .groupBy("key")
        .agg(
            F.count_if("new_in_document").alias("total"),
            F.min("range").alias("first_range"),
        )
    )
    return sorted_lines.join(F.broadcast(totals), "key", "left").select(
        *occurrences.columns,
        F.zeroifnull("total").alias("total"),
        F.coalesce(F.col("range") > F.col("first_range"), F.lit(False)).alias(
            "begun_earlier"
        ),
    )


def _iter_dropped_lines(
    batches: Iterator[pa.RecordBatch], min_documents: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the lines to drop, buffering a batch's last key only while below ``min_documents``."""
    buffered, last_duplicate_key = [], None
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        keys, new_in_document, total, in_earlier_partition = (
            rows[name].to_numpy(zero_copy_only=False)
            for name in ("key", "new_in_document", "total", "begun_earlier")
        )
        starts = run_starts(keys)
        run_ids = np.cumsum(starts) - 1
        is_duplicate = (
            np.maximum(np.bincount(run_ids, new_in_document), total[starts])
            >= min_documents
        )
        is_first = starts & ~in_earlier_partition
        if keys[0] == last_duplicate_key:
            is_duplicate[0], is_first[0] = True, False
        yield rows.select([*DOCUMENT_KEY_COLUMNS, "position"]).filter(
            is_duplicate[run_ids] & ~(is_first & keep_first)
        )
        if is_duplicate[-1]:
            buffered, last_duplicate_key = [], keys[-1]
        else:
            buffered = [rows[np.flatnonzero(starts)[-1] :]]
            last_duplicate_key = None


def _run_lengths(dropped_positions: Column, n_lines: Column) -> Column:
    """Run-length encode the keep bitmap from the ascending positions of dropped lines."""

    def get_run_boundaries(position: Column, index: Column) -> Column:
        is_run_start = ~F.get(dropped_positions, index - 1).eqNullSafe(position - 1)
        is_run_end = ~F.get(dropped_positions, index + 1).eqNullSafe(position + 1)
        return F.array(F.when(is_run_start, position), F.when(is_run_end, position + 1))

    boundaries = F.array_compact(
        F.flatten(F.transform(dropped_positions, get_run_boundaries))
    )
    return F.zip_with(
        F.array_append(boundaries, n_lines),
        F.array_prepend(boundaries, 0),
        lambda end, start: end - start,
    )


def _filter_lines(texts: pa.Array, keep_runs: pa.Array) -> pa.Array:
    def filter_text(text: bytes, runs: list[int]) -> bytes:
        lines = text.split(b"\n")
        boundaries = [0, *accumulate(runs)]
        segments = (
            lines[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        return b"\n".join(line for segment in segments for line in segment)

    pairs = zip(texts.cast(pa.large_binary()), keep_runs.to_pylist())
    filtered = (
        filter_text(text.as_py(), runs) if text.is_valid else None
        for text, runs in pairs
    )
    return pa.array(filtered, pa.string())
