"""Near-duplicate document clustering using banded DartMinHash signatures and exact verification.

Texts whose signatures match in a band share an LSH bucket. Buckets are never expanded into pairs,
and their size is never capped:

1. Exact duplicates are collapsed into one node before bucketing.
2. A text is pruned from oversized buckets if too many of its shingles are unique among the texts in
   such buckets. This empties the buckets that were filled only because of a common passage.
3. Each text is compared with one central text from its buckets, which resolves most of a group of
   near duplicates at linear cost.
4. Buckets that still span several components are split into tiles of bounded size, and the texts
   outside a bucket's largest component are compared with every tile that could contain a match.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brickledger.llm.arrays import to_list_array, counts_to_offsets
from brickledger.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    join_distinct,
    keyed_rows,
    text_or_empty,
)
from brickledger.llm.darts import band_keys, shingle_counts, signatures, unit_strips
from brickledger.llm.overlap import similar_components
from brickledger.llm.words import iter_text_chunks
from brickledger.operators.components import connected_components
from brickledger.operators.joins import Lookup, join_lookup, split_by_bitmap
from brickledger.operators.running import sum_before, with_running_aggregates
from brickledger.workspace import staged

# DartMinHash needs far more memory than its input text, so signatures are computed in small chunks.
_SIGNATURE_CHUNK_BYTES = 128 << 10


@dataclass(frozen=True)
class NearDuplicateOptions:
    """Texts match if the similarity of their ``shingle_words``-word shingles reaches ``threshold``.

    With the default bands, a pair with similarity 0.8 shares no bucket 1 time in 17,000.
    ``crowded_bucket``, ``star_size`` and ``tile_shingles`` only affect how work is partitioned.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 6
    crowded_bucket: int = 256
    star_size: int = 256
    tile_shingles: int = 1 << 17


def near_duplicate_classes(
    docs: DataFrame, options: NearDuplicateOptions = NearDuplicateOptions()
) -> DataFrame:
    """Return each document's key, ``n_rows``, ``class_id``, ``class_size`` and ``keep`` flag.

    Similarity is the weighted Jaccard similarity of shingle counts over lowercased,
    whitespace-delimited words. A class is a connected component of matching documents.
    ``class_id`` is its minimum id, and ``keep`` flags the one document with that id.

    A text shorter than a shingle counts as one shingle, and all texts without words, including
    nulls, form one class. Long texts are not truncated. Duplicate rows count as one document. Null
    ids sort last, and the text hash breaks ties between equal ids. Other columns are ignored, and
    empty input returns no rows.
    """
    signature_udf = F.arrow_udf(
        _make_signature_fn(options),
        "fingerprint binary, size long, buckets array<long>",
    )
    doc_signatures = staged(
        docs.select(
            *document_key(), signature_udf(text_or_empty()).alias("signed")
        ).select(*DOCUMENT_KEY_COLUMNS, "signed.*")
    )
    nodes = staged(
        doc_signatures.dropDuplicates(["fingerprint"]).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    members = staged(_find_shared_bucket_members(nodes))
    texts = Lookup(
        _get_node_texts(nodes.join(members.select("node").distinct(), "node"), docs)
    )
    members = staged(_prune_unmatchable_members(members, texts.figures, options))
    edges = _verify_candidates(_assign_star_groups(members, options), texts, options)
    unresolved = staged(_find_unresolved_members(members, connected_components(edges)))
    edges = edges.union(
        _verify_candidates(_assign_tile_groups(unresolved, options), texts, options)
    )
    return _assign_duplicate_classes(doc_signatures, nodes, connected_components(edges))


def drop_near_duplicates(
    docs: DataFrame, options: NearDuplicateOptions = NearDuplicateOptions()
) -> DataFrame:
    """Return one row per class, with all input columns, for the document flagged ``keep``."""
    duplicates = staged(
        near_duplicate_classes(docs, options).filter("class_size > 1 OR n_rows > 1")
    )
    candidate_rows, unique_rows = split_by_bitmap(
        keyed_rows(docs), duplicates, DOCUMENT_KEY_COLUMNS
    )
    flagged_rows = join_distinct(
        candidate_rows, duplicates, DOCUMENT_KEY_COLUMNS, "left"
    )
    return (
        flagged_rows.filter("keep IS NOT FALSE")
        .select("row.*")
        .union(unique_rows.select("row.*"))
    )


def _make_signature_fn(options: NearDuplicateOptions):
    def compute_chunk_signatures(texts: pa.Array) -> pa.Array:
        shingles = shingle_counts(texts, options.shingle_words)
        keys = band_keys(
            signatures(shingles, options.bands * options.band_rows), options.bands
        )
        sizes = np.diff(counts_to_offsets(shingles.weights)[shingles.offsets])
        buckets = to_list_array(
            keys[sizes > 0].ravel(), counts_to_offsets(options.bands * (sizes > 0))
        )
        content = np.column_stack(
            [shingles.elements, shingles.weights.view(np.uint64)]
        ).ravel()
        digests = [
            xxhash.xxh3_128_digest(content[start:end])
            for start, end in pairwise(2 * shingles.offsets)
        ]
        return pa.StructArray.from_arrays(
            [digests, sizes, buckets], ["fingerprint", "size", "buckets"]
        )

    def compute_signatures(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute_chunk_signatures(chunk)
                for chunk in iter_text_chunks(texts, _SIGNATURE_CHUNK_BYTES)
            ]
        )

    return compute_signatures


def _find_shared_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``size`` once per ``bucket`` it shares with another node."""
    members = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").agg(F.count("*").alias("bucket_size"))
    shared_buckets = Lookup(bucket_sizes.filter("bucket_size > 1"), "bucket_size")
    candidates, _ = split_by_bitmap(members, shared_buckets.figures, ["bucket"])
    return shared_buckets.attach_to(candidates, ["bucket"], "inner")


def _get_node_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    node_keys = staged(nodes.select(*DOCUMENT_KEY_COLUMNS, "node"))
    texts = docs.select(*document_key(), text_or_empty().alias("text"))
    candidates, _ = split_by_bitmap(texts, node_keys, DOCUMENT_KEY_COLUMNS)
    return join_distinct(candidates, node_keys, DOCUMENT_KEY_COLUMNS, "inner").select(
        "node", "text"
    )


def _prune_unmatchable_members(
    members: DataFrame, texts: DataFrame, options: NearDuplicateOptions
) -> DataFrame:
    """Drop members of oversized buckets that cannot reach the threshold, and add ``centrality``."""

    def extract_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = (
            unit_strips(shingle_counts(chunk, options.shingle_words))
            for chunk in iter_text_chunks(texts)
        )
        return pa.concat_arrays(
            [to_list_array(s.elements.view(np.int64), s.offsets) for s in shingle_sets]
        )

    is_oversized = F.col("bucket_size") > options.crowded_bucket
    unique_shingle_counts = (
        texts.join(members.filter(is_oversized).select("node").distinct(), "node")
        .select(
            "node",
            F.explode(F.arrow_udf(extract_shingles, "array<long>")("text")).alias(
                "strip"
            ),
        )
        .groupBy("strip")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )
    can_match = (F.col("size") - F.zeroifnull("private")) / F.col(
        "size"
    ) >= options.threshold
    return (
        members.join(unique_shingle_counts, "node", "left")
        .filter(~is_oversized | can_match)
        .withColumn("centrality", F.sum("bucket_size").over(Window.partitionBy("node")))
        .drop("private")
    )


def _assign_star_groups(members: DataFrame, options: NearDuplicateOptions) -> DataFrame:
    """Assign each text to a group whose build side is the most frequent leader of its buckets."""
    leaders = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node")).alias("leader"),
        F.count("*").alias("rows"),
    )
    assignments = (
        join_lookup(members, leaders, ["bucket"], "inner", "rows")
        .filter("leader.node <> node")
        .groupBy("node", "leader")
        .count()
        .groupBy("node")
        .agg(F.max(F.struct("count", "leader"))["leader"].alias("leader"))
    )
    # A leader's centrality is an upper bound on the number of nodes assigned to it.
    salt = F.pmod(
        F.xxhash64("node"), F.ceil(F.col("leader.centrality") / options.star_size)
    )
    group_id = F.xxhash64("leader.node", salt)
    probe_member = _group_member_struct(
        group_id, F.col("node"), F.col("node"), is_visitor=True
    )
    build_member = _group_member_struct(
        group_id, F.col("leader.node"), F.col("leader.node"), is_visitor=False
    )
    return assignments.select(F.inline(F.array(probe_member, build_member))).distinct()


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, with the largest component as ``main``."""
    labelled = staged(_with_component(members, components))
    unresolved_buckets = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component")).alias("largest"),
            F.sum("count").alias("rows"),
        )
        .filter("largest.count < rows")
        .select("bucket", "rows", F.col("largest.component").alias("main"))
    )
    return join_lookup(labelled, unresolved_buckets, ["bucket"], "inner", "rows")


def _assign_tile_groups(
    unresolved: DataFrame, options: NearDuplicateOptions
) -> DataFrame:
    """Assign comparison groups that cover every cross-component pair of texts within a bucket.

    Each text is on the build side of one tile, co-located with the others in its largest bucket.
    """
    node_anchors = unresolved.groupBy("node", "component", "size").agg(
        F.max(F.struct("rows", "bucket"))["bucket"].alias("anchor")
    )
    aggregates = {"earlier": sum_before(F.col("size"))}
    node_tiles = with_running_aggregates(
        node_anchors, [], ["anchor", "component", "node"], aggregates
    ).select("node", F.expr(f"earlier div {options.tile_shingles}").alias("tile"))
    tiled = staged(unresolved.join(node_tiles, "node"))
    is_main = F.col("component") == F.col("main")
    tile_stats = tiled.groupBy("bucket", F.col("tile").alias("other_tile")).agg(
        F.max(is_main).alias("has_main"),
        F.when(F.min("component") == F.max("component"), F.min("component")).alias(
            "sole"
        ),
    )
    # Two texts outside the main component are compared in the lower-numbered of their tiles.
    has_other_component = (F.col("other_tile") <= F.col("tile")) & ~F.equal_null(
        "sole", "component"
    )
    probe_members = join_lookup(
        tiled.filter(~is_main), tile_stats, ["bucket"], "inner"
    ).filter(F.col("has_main") | has_other_component)
    node = F.col("node")
    component = F.col("component")
    return (
        probe_members.select(
            _group_member_struct(F.col("other_tile"), node, component, is_visitor=True)
        )
        .union(
            tiled.select(
                _group_member_struct(F.col("tile"), node, component, is_visitor=False)
            )
        )
        .select("seat.*")
        .distinct()
    )


def _group_member_struct(
    group_id: Column, node: Column, component: Column, is_visitor: bool
) -> Column:
    return F.struct(
        group_id.alias("meeting"),
        F.lit(is_visitor).alias("is_visitor"),
        node.alias("node"),
        component.alias("component"),
    ).alias("seat")


def _verify_candidates(
    group_members: DataFrame, texts: Lookup, options: NearDuplicateOptions
) -> DataFrame:
    compare = partial(
        similar_components, width=options.shingle_words, threshold=options.threshold
    )
    return staged(
        texts.attach_to(staged(group_members), ["node"], "inner")
        .repartition("meeting")
        .sortWithinPartitions("meeting", "is_visitor")
        .mapInArrow(compare, "a long, b long")
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = df.join(components, "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _assign_duplicate_classes(
    doc_signatures: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    labels = _with_component(nodes.select("fingerprint", "node"), components).drop(
        "node"
    )
    documents = join_lookup(
        doc_signatures.select(*DOCUMENT_KEY_COLUMNS, "fingerprint"),
        labels,
        ["fingerprint"],
        "inner",
    )
    documents = staged(
        documents.groupBy(*DOCUMENT_KEY_COLUMNS, "component").agg(
            F.count("*").alias("n_rows")
        )
    )
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), *DOCUMENT_KEY_COLUMNS)
    classes = documents.groupBy("component").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("class_size")
    )
    return join_lookup(documents, classes, ["component"], "inner", "class_size").select(
        *DOCUMENT_KEY_COLUMNS,
        "n_rows",
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        (F.col("first") == sort_key).alias("keep"),
    )
