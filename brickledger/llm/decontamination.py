"""Detect and remove benchmark contamination in a training corpus.

Each task splits its documents into shards of a few megabytes and builds an FM-index over each
shard's words. Benchmark phrases are matched by backward search, and the matches are located and
merged into spans. Word matching is exact, and the corpus is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from brickledger.llm.arrays import to_list_array, group_indices, concat_ranges
from brickledger.llm.corpus import text_or_empty
from brickledger.llm.fm_index import FMIndex
from brickledger.llm.words import (
    ALPHANUMERIC,
    Words,
    chunk_slices,
    split_words,
    utf8_buffers,
)
from brickledger.workspace import staged

# Index symbols: 0 terminates the shard, 1 terminates a document, and word codes start at 2.
_DOCUMENT_END, _FIRST_WORD = 1, 2
_ITEM_OVERHEAD_BYTES = 32
_SPAN = pa.struct(dict.fromkeys(["first_word", "n_words", "start", "end"], pa.int64()))
_FINDINGS = pa.struct(
    {"n_words": pa.int64(), "spans": pa.list_(_SPAN), "item_ids": pa.list_(pa.string())}
)


@dataclass(frozen=True)
class ContaminationOptions:
    """Settings for contamination detection.

    A document is contaminated if matching phrases of ``window`` words cover at least
    ``min_percent`` of it. The benchmark is broadcast in blocks of about ``benchmark_block_bytes``,
    with one pass over the corpus per block. Shard and block sizes do not affect the result.
    """

    window: int = 13
    min_percent: float = 5
    shard_bytes: int = 2 << 20
    benchmark_block_bytes: int = 8 << 20


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    options: ContaminationOptions = ContaminationOptions(),
) -> DataFrame:
    """Report each document's overlap with ``benchmark_df`` (columns ``item_id`` and ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A phrase
    is any ``window`` consecutive words of an item, or the whole item if it is shorter. The result has
    ``doc_id``, ``n_words``, ``n_hit`` (the matched word count), ``contaminated``, ``item_ids``
    (sorted strings), the merged ``spans`` (word and code point offsets, end exclusive) and
    ``clean_text`` (the text with those spans removed).

    Null or empty text in either input has no words, and long texts are indexed whole. Item ids are
    deduplicated; items with a null id still match but are not listed. Every row of ``docs_df``
    produces one output row, even if the benchmark is empty. Other columns are ignored.
    """
    return _with_contamination(
        docs_df.select("doc_id", "text"), benchmark_df, options
    ).select(
        "row.doc_id",
        "n_words",
        "n_hit",
        "contaminated",
        "item_ids",
        "spans",
        F.arrow_udf(_remove_spans, "string")("row.text", "spans").alias("clean_text"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    options: ContaminationOptions = ContaminationOptions(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, keeping all input columns."""
    return (
        _with_contamination(docs_df, benchmark_df, options)
        .where(~F.col("contaminated"))
        .select("row.*")
    )


def _with_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, options: ContaminationOptions
) -> DataFrame:
    null_findings = F.lit(None).cast(from_arrow_type(_FINDINGS))
    df = docs_df.select(F.struct("*").alias("row"), null_findings.alias("found"))
    for block_idx, block in enumerate(
        _blocks(benchmark_df, options.benchmark_block_bytes)
    ):
        df = (staged(df) if block_idx else df).withColumn(
            "found", _search_benchmark_block(block, options)
        )
    n_hit = F.aggregate("spans.n_words", F.lit(0).cast("long"), lambda acc, n: acc + n)
    meets_threshold = 100 * n_hit >= options.min_percent * F.col("n_words")
    return df.select("row", "found.*").withColumns(
        {"n_hit": n_hit, "contaminated": (n_hit > 0) & meets_threshold}
    )


def _blocks(benchmark_df: DataFrame, block_bytes: int) -> Iterator[Broadcast]:
    """Hash-partition the benchmark into one or more broadcasts of about ``block_bytes`` each."""
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    [total_bytes] = items_df.select(
        F.sum(F.octet_length("text") + _ITEM_OVERHEAD_BYTES)
    ).first()
    num_blocks = (total_bytes or 0) // block_bytes + 1
    for block_idx in range(num_blocks):
        block_df = items_df.where(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_idx
        )
        yield benchmark_df.sparkSession.sparkContext.broadcast(block_df.toArrow())


def _search_benchmark_block(block: Broadcast, options: ContaminationOptions) -> Column:
    """Return the ``found`` column updated with the matches from this benchmark block."""

    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        phrases = _extract_phrases(block.value, options.window)
        for texts, prior_findings in batches:
            shards = chunk_slices(texts, options.shard_bytes)
            yield pa.concat_arrays(
                [_Shard(texts[s]).findings(phrases, prior_findings[s]) for s in shards]
            )

    # Mark as nondeterministic so the optimizer does not duplicate the UDF in a filter on its result.
    search_udf = F.arrow_udf(search, from_arrow_type(_FINDINGS)).asNondeterministic()
    return search_udf(F.col("row.text").cast("string"), "found")


class _Phrases(NamedTuple):
    """Phrases stored as slices of the benchmark's ``words``, each with its item's row index."""

    words: Words
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), ALPHANUMERIC)


def _extract_phrases(items: pa.Table, window: int) -> _Phrases:
    words = _tokenize(items["text"].combine_chunks())
    word_counts = np.diff(words.offsets)
    phrase_counts = np.maximum(word_counts - window + 1, word_counts > 0)
    item_idx = group_indices(phrase_counts)
    starts = concat_ranges(words.offsets[:-1], phrase_counts)
    lengths = np.minimum(word_counts, window)[item_idx]
    return _Phrases(words, starts, lengths, item_idx, items["item_id"].to_pylist())


class _Shard:
    """A batch of documents and an FM-index of their words, with a sentinel after each document."""

    def __init__(self, texts: pa.Array):
        self._texts, self._words = texts, _tokenize(texts)
        self._borders = self._words.offsets + np.arange(len(texts) + 1)
        symbols = np.insert(
            self._words.codes + _FIRST_WORD, self._words.offsets[1:], _DOCUMENT_END
        )
        self._index = FMIndex(symbols)

    def findings(
        self, phrases: _Phrases, prior_findings: pa.StructArray
    ) -> pa.StructArray:
        """Find the matches of ``phrases`` and merge them with ``prior_findings``."""
        _, prior_spans, prior_ids = prior_findings.flatten()
        item_ids = [set(ids or ()) for ids in prior_ids.to_pylist()]
        positions, lengths = self._occurrences(phrases, item_ids)
        first_word, n_words, *_ = prior_spans.flatten().flatten()
        doc_idx = group_indices(prior_spans.value_lengths().fill_null(0).to_numpy())
        positions = np.append(positions, self._borders[doc_idx] + first_word.to_numpy())
        spans = self._merged_spans(
            positions, positions + np.append(lengths, n_words.to_numpy())
        )
        sorted_ids = pa.array(
            [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
        )
        columns = [np.diff(self._words.offsets), spans, sorted_ids]
        return pa.StructArray.from_arrays(columns, fields=list(_FINDINGS))

    def _occurrences(
        self, phrases: _Phrases, item_ids: list[set]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return match positions and lengths, updating each document's ``item_ids`` in place."""
        codes = pc.index_in(phrases.words.vocabulary, self._words.vocabulary)
        symbols = (
            pc.add(codes, _FIRST_WORD).fill_null(0).to_numpy()[phrases.words.codes]
        )
        first_rows, counts = self._index.search(
            symbols, phrases.starts, phrases.lengths
        )
        # Identical phrases from different items share FM-index rows, so locate them only once.
        ids_by_phrase = {}
        for i in np.flatnonzero(counts):
            key = first_rows[i], counts[i], phrases.lengths[i]
            ids_by_phrase.setdefault(key, set()).add(phrases.item_ids[phrases.items[i]])
        first_rows, counts, lengths = (
            np.array(list(ids_by_phrase), np.int64).reshape(-1, 3).T
        )
        positions = self._index.locate(concat_ranges(first_rows, counts))
        phrase_idx = group_indices(counts)
        phrase_doc_pairs = np.unique(
            phrase_idx * len(item_ids) + self._document_at(positions)
        )
        phrase_item_ids = list(ids_by_phrase.values())
        for matched_phrase_idx, doc_idx in zip(
            *np.divmod(phrase_doc_pairs, len(item_ids))
        ):
            item_ids[doc_idx] |= phrase_item_ids[matched_phrase_idx]
        return positions, lengths[phrase_idx]

    def _merged_spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Merge adjacent or overlapping matches into a list of spans per document."""
        starts, ends = np.sort(starts), np.sort(ends)
        is_span_start = starts > np.append(-1, ends)[:-1]
        starts, ends = starts[is_span_start], ends[np.roll(is_span_start, -1)]
        doc_idx = self._document_at(starts)
        data, offsets = utf8_buffers(self._texts)
        continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
        doc_starts, char_starts, char_ends = (
            byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
            for byte_offsets in (
                offsets[doc_idx],
                self._words.starts[starts - doc_idx],
                self._words.ends[ends - doc_idx - 1],
            )
        )
        columns = [
            starts - self._borders[doc_idx],
            ends - starts,
            char_starts - doc_starts,
            char_ends - doc_starts,
        ]
        spans = pa.StructArray.from_arrays(columns, fields=list(_SPAN))
        return to_list_array(spans, np.searchsorted(starts, self._borders))

    def _document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._borders, positions, side="right") - 1


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def clean_text(text: str, doc_spans: list[dict]) -> str:
        boundaries = [
            0,
            *(span[key] for span in doc_spans for key in ("start", "end")),
            len(text),
        ]
        return "".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )

    cleaned = (
        clean_text(text.as_py() or "", doc_spans.as_py())
        for text, doc_spans in zip(texts, spans)
    )
    return pa.array(cleaned, pa.string())
