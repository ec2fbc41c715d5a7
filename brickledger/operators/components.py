"""Connected components for graphs with long paths and high-degree nodes.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020): each iteration maps every node to the neighbour with the smallest
hash. An iteration removes a constant fraction of the nodes in expectation, so the number of
iterations is logarithmic in the graph's size, regardless of its diameter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from brickledger.operators.joins import Lookup, join_lookup
from brickledger.workspace import checkpoint_rows

# At or below this many edges (a few megabytes), finish with union-find in a single task.
FINISH_LINKS = 200_000


def connected_components(
    edges_df: DataFrame, max_local_edges: int | None = None, stars: bool = False
) -> DataFrame:
    """Find the connected components of ``edges_df``, which has two node columns of the same type.

    Returns each ``node`` and its ``component``, an arbitrary representative node. Nodes with only
    self-loops are omitted. Set ``stars`` if the graph mostly consists of stars centred on their
    minimum node: the first iteration then ranks by node value and contracts them all at once.
    """
    edges_df = checkpoint_rows(edges_df.toDF("a", "b").filter("a <> b"))
    mappings = []
    while edges_df.count() > (max_local_edges or FINISH_LINKS):
        seed = None if stars and not mappings else len(mappings)
        mappings.append(Lookup(_find_min_neighbours(edges_df, seed)))
        edges_df = checkpoint_rows(_contract_edges(edges_df, mappings[-1]))
    labels_df = checkpoint_rows(_label_in_one_task(edges_df))
    # Propagating labels in reverse keeps each join as small as the graph was at that iteration.
    for mapping in reversed(mappings):
        joined_df = join_lookup(
            mapping.figures, labels_df.toDF("target", "component"), ["target"]
        )
        labels_df = checkpoint_rows(
            joined_df.select(
                "node", F.coalesce("component", "target").alias("component")
            )
        )
    return labels_df


def build_edges_by_key(members_df: DataFrame, node_column: str, key: str) -> DataFrame:
    """Build an edge from each node to the minimum node sharing its key, avoiding all-pairs edges.

    ``members_df`` is read twice, so it should be materialised.
    """
    shared_keys_df = (
        members_df.groupBy(key)
        .agg(F.min(node_column).alias("_least"), F.max(node_column).alias("_greatest"))
        .filter("_least <> _greatest")
    )
    edges_df = join_lookup(members_df, shared_keys_df, [key], "inner").filter(
        F.col(node_column) != F.col("_least")
    )
    return edges_df.select(node_column, "_least").distinct()


def assign_group_ids(labels_df: DataFrame) -> DataFrame:
    """Return each ``node`` with ``group_id`` (its component's minimum node) and ``group_size``."""
    groups_df = labels_df.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_lookup(labels_df, groups_df, ["component"]).drop("component")


def _find_min_neighbours(edges_df: DataFrame, seed: int | None) -> DataFrame:
    """Map each ``node`` to a ``target``: the minimum of itself and its neighbours.

    Nodes are compared by hash if ``seed`` is given, otherwise by value.
    """

    def rank_endpoint(endpoint: str) -> Column:
        rank = F.lit(0) if seed is None else F.xxhash64(F.lit(seed), endpoint)
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("target"))

    min_endpoint = F.least(rank_endpoint("a"), rank_endpoint("b")).alias("to")
    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint
    )
    return candidates_df.groupBy("node").agg(F.min("to")["target"].alias("target"))


def _contract_edges(edges_df: DataFrame, mapping: Lookup) -> DataFrame:
    """Remap both endpoints of every edge, then drop duplicate edges and self-loops."""
    for _ in range(2):
        remapped_df = mapping.attach_to(
            edges_df.toDF("node", "other"), ["node"], "inner"
        )
        edges_df = remapped_df.select("other", "target")
    endpoints = [
        F.least("other", "target").alias("a"),
        F.greatest("other", "target").alias("b"),
    ]
    return edges_df.filter("other <> target").select(*endpoints).distinct()


def _label_in_one_task(edges_df: DataFrame) -> DataFrame:
    """Run union-find in a single task. The caller must check that the edge count is small."""

    def label_components(batches):
        import pyarrow as pa

        parent, node_type = {}, None

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            node_type = batch["a"].type
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                parent[find_root(a)] = find_root(b)
        if parent:
            nodes = list(parent)
            columns = [
                pa.array(nodes, node_type),
                pa.array(map(find_root, nodes), node_type),
            ]
            yield pa.record_batch(columns, names=["node", "component"])

    data_type = edges_df.schema["a"].dataType
    schema = StructType(
        [StructField("node", data_type), StructField("component", data_type)]
    )
    return edges_df.coalesce(1).mapInArrow(label_components, schema)
