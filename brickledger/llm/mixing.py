"""Weighted mixing of sources by sampling fixed-size blocks of words.

Each source's documents are concatenated and split into fixed-size blocks. Every output shard
samples its slot count per source from a multinomial. A source's n-th slot is assigned the n-th
block of a keyed permutation, with a new permutation per epoch, so blocks are sampled without
replacement within an epoch. Slots and blocks are then joined by block index, so no source can
become a hot key.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brickledger.llm.arrays import (
    derive_hashes,
    group_indices,
    concat_ranges,
    hash_integers,
)
from brickledger.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    join_distinct,
    keyed_rows,
    text_or_empty,
)
from brickledger.operators.joins import join_on
from brickledger.operators.layout import with_column_evaluated_once, shuffle_partitions
from brickledger.operators.running import sum_before, with_running_aggregates
from brickledger.workspace import staged

# The targets table (one row per source) is broadcast, so exceeding this limit raises an error.
MAX_SOURCES = 1_000_000

# Shards sampled sequentially by one task, from its proportional share of each source's slots.
_SHARDS_PER_GROUP = 64
_FEISTEL_ROUNDS = 4
_WORD = r"[^\x20\x09-\x0D]+"
_SPACES = r"[\x20\x09-\x0D]*"
_ENTRY_COLUMNS = [*DOCUMENT_KEY_COLUMNS, "source"]

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


@dataclass(frozen=True)
class MixOptions:
    """Options for sampling a mix.

    ``share`` is the output size relative to the corpus word count, and ``max_epochs`` caps how many
    times any word is sampled.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    shard_blocks: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """The sampling plan for a mix. It holds metadata only, no text.

    ``placed`` has each document's ``size`` and ``offset`` within its source, plus that source's
    ``source_size`` and ``target``. ``slots`` maps each ``shard`` and ``slot`` to its ``block``,
    the ``epoch`` it was sampled in, and ``length``, the number of words used from the block.
    """

    placed: DataFrame
    slots: DataFrame
    block_words: int

    def pieces(self) -> DataFrame:
        """Return the word span (``first_word``, ``n_words``) of each document in each slot."""
        block_start = F.col("block") * self.block_words
        start = F.greatest("offset", block_start)
        end = F.least(F.col("offset") + F.col("size"), block_start + F.col("length"))
        return (
            self._by_block(self.placed)
            .join(self.slots, ["source_index", "block"])
            .withColumns(
                {"first_word": start - F.col("offset"), "n_words": end - start}
            )
            .filter("n_words > 0")
            .select("shard", "slot", "epoch", *_ENTRY_COLUMNS, "first_word", "n_words")
        )

    def words_taken(self) -> DataFrame:
        """Return ``placed`` with ``taken``, each document's sampled word count including repeats."""
        sampled_counts = (
            self.pieces().groupBy(*_ENTRY_COLUMNS).agg(F.sum("n_words").alias("taken"))
        )
        return join_on(self.placed, sampled_counts, _ENTRY_COLUMNS).fillna({"taken": 0})

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return the mix as one row per ``shard`` and ``slot``, with ``source`` and ``words``."""
        texts = docs.select(*document_key(), _source(), text_or_empty().alias("text"))
        with_offsets = join_distinct(texts, self.placed, _ENTRY_COLUMNS, "inner")
        tokenized = with_column_evaluated_once(
            with_offsets, "words", F.regexp_extract_all("text", F.lit(_WORD), 0)
        )
        block_start = F.col("block") * self.block_words - F.col("offset")
        start = F.greatest(block_start, F.lit(0))
        part = F.slice(
            "words", start + 1, block_start + self.block_words - start
        ).alias("words")
        packed = (
            self._by_block(tokenized)
            .select(
                "source_index",
                "block",
                "source",
                F.struct("offset", part).alias("part"),
            )
            .groupBy("source_index", "block", "source")
            .agg(
                F.flatten(F.sort_array(F.collect_list("part"))["words"]).alias("words")
            )
        )
        return packed.join(self.slots, ["source_index", "block"]).select(
            "shard",
            "slot",
            "source",
            F.slice("words", 1, F.col("length")).alias("words"),
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the mix as rows of ``docs``, one per document and epoch in which it is sampled.

        Fully sampled documents are unchanged. Others keep only the words in their sampled blocks.
        """
        sampled = (
            self.pieces()
            .groupBy(*_ENTRY_COLUMNS, "epoch")
            .agg(
                F.sum("n_words").alias("taken"),
                F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias(
                    "parts"
                ),
            )
        )
        sampled = join_on(
            sampled,
            self.placed.select(*_ENTRY_COLUMNS, "size"),
            _ENTRY_COLUMNS,
            "inner",
        )
        rows = keyed_rows(docs).withColumn("source", F.col("row.source").cast("string"))
        joined = join_distinct(rows, sampled, _ENTRY_COLUMNS, "inner")
        is_partial = F.col("taken") < F.col("size")
        spaced_words = F.regexp_extract_all("row.text", F.lit(_WORD + _SPACES), 0)
        parts = F.transform(
            "parts", lambda span: F.slice("words", span.first_word + 1, span.n_words)
        )
        text = F.when(is_partial, F.array_join(F.flatten(parts), "")).otherwise(
            F.col("row.text")
        )
        return (
            with_column_evaluated_once(
                joined, "words", F.when(is_partial, spaced_words)
            )
            .select(F.col("row").withField("text", text).alias("row"))
            .select("row.*")
        )

    def _by_block(self, doc_offsets: DataFrame) -> DataFrame:
        """Explode each document into one row per ``block`` it overlaps."""
        first = F.expr(f"`offset` div {self.block_words}")
        last = F.expr(f"(`offset` + size - 1) div {self.block_words}")
        return doc_offsets.filter("size > 0").withColumn(
            "block", F.explode(F.sequence(first, last))
        )


def mix_sources(
    docs: DataFrame, weights: Weights, options: MixOptions = MixOptions()
) -> Mix:
    """Sample a mix in which each ``source`` meets its target word count, to the nearest word.

    ``weights`` is either a mapping of source to weight (missing sources get 0) or a function that
    takes all sources in code point order, nulls last. Targets are proportional to the weights and
    capped at ``max_epochs`` times the source's size, with the excess redistributed. All blocks are
    full except a source's last block and the one that reaches its target. The result is
    deterministic for the same rows and seed, regardless of partitioning.

    Null is treated as its own source. Null or empty texts have no words and are never sampled, and
    long texts span multiple blocks. Duplicate rows count once. Other columns are ignored, and empty
    input produces an empty mix.
    """
    spark = docs.sparkSession
    size = F.regexp_count(text_or_empty(), F.lit(_WORD)).cast("long").alias("size")
    doc_sizes = staged(docs.select(*document_key(), _source(), size).distinct())
    source_targets = _compute_source_targets(doc_sizes, weights, options)
    indexed = join_on(
        doc_sizes,
        F.broadcast(spark.createDataFrame(source_targets)),
        ["source"],
        "inner",
    )
    offset = {"offset": sum_before(F.col("size"))}
    doc_offsets = staged(
        with_running_aggregates(indexed, ["source_index"], DOCUMENT_KEY_COLUMNS, offset)
    )
    # Stage the slots, or Spark estimates their size from the small input range and broadcasts them.
    return Mix(
        doc_offsets,
        staged(_sample_slots(spark, source_targets, options)),
        options.block_words,
    )


def capped_targets(weights: np.ndarray, limits: np.ndarray, total: float) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing the excess until no target exceeds its limit."""
    capped = np.zeros(len(weights), bool)
    while True:
        remaining = total - limits[capped].sum()
        uncapped_weight = weights[~capped].sum()
        targets = np.where(capped, limits, remaining * weights / (uncapped_weight or 1))
        if not (targets > limits).any():
            return targets
        capped |= targets > limits


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)`` without materializing it.

    Uses a Feistel network over the next even power of two, cycle-walking until the result is in range.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    permuted = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - 1
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = hash_integers(key)
            left, right = right, left ^ (derive_hashes(key, right) & mask)
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted.astype(np.int64)


def _source() -> Column:
    return F.col("source").cast("string").alias("source")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, options: MixOptions
) -> pa.Table:
    """Return one row per ``source`` with its ``source_index``, ``source_size`` and ``target``."""
    totals = dict(
        doc_sizes.groupBy("source").sum("size").limit(MAX_SOURCES + 1).collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"A mix takes at most {MAX_SOURCES} sources; group them first")
    names = sorted(totals, key=lambda name: (name is None, name))
    sizes = np.array([totals[name] for name in names], np.int64)
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    if any(not 0 <= weight < np.inf for weight in source_weights):
        raise ValueError("Weights must be finite and not negative")
    targets = capped_targets(
        np.array(source_weights, float),
        sizes * options.max_epochs,
        sizes.sum() * options.share,
    )
    return pa.table(
        {
            "source": pa.array(names, pa.string()),
            "source_index": np.arange(len(names)),
            "source_size": sizes,
            "target": targets,
        }
    )


def _sample_slots(
    spark: SparkSession, source_targets: pa.Table, options: MixOptions
) -> DataFrame:
    sizes = source_targets["source_size"].to_numpy()
    targets = np.rint(source_targets["target"].to_numpy()).astype(np.int64)
    epochs, remainder = np.divmod(targets, np.maximum(sizes, 1))
    quotas = epochs * -(-sizes // options.block_words) + -(
        -remainder // options.block_words
    )
    n_shards = -(-int(quotas.sum()) // options.shard_blocks)
    broadcast_arrays = spark.sparkContext.broadcast((sizes, targets, quotas))

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_shard in (
            shard for batch in batches for shard in batch["id"].to_pylist()
        ):
            yield from _sample_shards(
                first_shard, n_shards, *broadcast_arrays.value, options
            )

    n_partitions = min(n_shards // _SHARDS_PER_GROUP + 1, shuffle_partitions(spark))
    return spark.range(0, n_shards, _SHARDS_PER_GROUP, n_partitions).mapInArrow(
        sample_partition,
        "shard long, slot long, source_index long, epoch long, block long, length long",
    )


def _sample_shards(
    first_shard: int,
    n_shards: int,
    sizes: np.ndarray,
    targets: np.ndarray,
    quotas: np.ndarray,
    options: MixOptions,
) -> Iterator[pa.RecordBatch]:
    """Yield slots for the group at ``first_shard``, sampling each shard from the remaining quota."""
    rng = np.random.default_rng([options.seed, first_shard])
    end_shard = min(first_shard + _SHARDS_PER_GROUP, n_shards)
    used = quotas * first_shard // n_shards
    allocated = quotas * end_shard // n_shards
    for shard in range(first_shard, end_shard):
        remaining = allocated - used
        counts = _bounded_multinomial(
            rng, remaining.sum() // (end_shard - shard), remaining
        )
        source = group_indices(counts)
        block_columns = _assign_slot_blocks(
            concat_ranges(used, counts), source, sizes[source], targets[source], options
        )
        slot_columns = {
            "shard": np.full(len(source), shard),
            "slot": rng.permutation(len(source)),
        }
        yield pa.record_batch(slot_columns | {"source_index": source} | block_columns)
        used += counts


def _bounded_multinomial(
    rng: np.random.Generator, n_slots: int, limits: np.ndarray
) -> np.ndarray:
    """Sample counts in proportion to ``limits``, resampling any slots that exceed them."""
    counts = np.zeros_like(limits)
    while n_unassigned := n_slots - counts.sum():
        capacity = limits - counts
        counts += np.minimum(
            rng.multinomial(n_unassigned, capacity / capacity.sum()), capacity
        )
    return counts


def _assign_slot_blocks(
    sample_index: np.ndarray,
    source: np.ndarray,
    size: np.ndarray,
    target: np.ndarray,
    options: MixOptions,
) -> dict[str, np.ndarray]:
    """Assign a block to each source's ``sample_index``-th slot.

    A source's trailing partial block always comes last in each epoch.
    """
    block_words = options.block_words
    epoch, position = np.divmod(sample_index, -(-size // block_words))
    keys = derive_hashes(
        derive_hashes(hash_integers(np.full(len(sample_index), options.seed)), source),
        epoch,
    )
    block = position.copy()
    is_full = position < size // block_words
    block[is_full] = permute(
        position[is_full], size[is_full] // block_words, keys[is_full]
    )
    remaining_words = np.minimum(size, target - epoch * size) - position * block_words
    return {
        "epoch": epoch,
        "block": block,
        "length": np.minimum(block_words, remaining_words),
    }
