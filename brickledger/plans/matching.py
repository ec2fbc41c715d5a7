"""Fuzzy record linkage: find records that describe the same building under different ids.

Two records match if they have the same house number and satisfy one of these rules:

``address``             all address components are equal after normalization;
``point_and_block``     coordinates are within tolerance and the block is the same;
``point_and_area``      coordinates and areas are within tolerance; the block is not in the key;
``place_and_figures``   locality, block and year are equal, and areas are within tolerance.

The last three also require the same street name, allowing one typo. They reject records with
conflicting street types, conflicting blocks, or areas outside the tolerance. If only one record
has a block, the pair is accepted only when the years do not conflict.

Candidates are generated by grouping. Nearby records share a cell in one of ``d + 1`` grids over the
``d`` numeric features, each shifted by a fraction of a cell (Chan, "Approximate nearest neighbor
queries revisited", 1998), so each rule produces a few signatures per record. Cells are wider than
the tolerance, so each record is then verified against its signature's leader, and a new leader is
chosen among those that fail. A leader and its members form a star cluster. No pairs are generated
within a cluster, regardless of its size. When a signature has several clusters, records are
compared across clusters in tiles of bounded size, so that no match is missed.

Most records have no match, so a coarser blocking step runs first. The blocking key, ``site``, is a
house number and street name plus either a locality or a coarse grid cell. Matching records always
share a blocking key, so signatures are computed only for keys that may be shared with another id.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brickledger.functions.calendar import valid_year
from brickledger.functions.geo import has_known_location
from brickledger.operators.cleaning import clean
from brickledger.operators.components import connected_components, assign_group_ids
from brickledger.operators.grouping import row_count
from brickledger.operators.joins import join_lookup, split_by_bitmap
from brickledger.operators.spelling import spelling_corrections
from brickledger.plans.addresses import (
    ADDRESS_COLUMNS,
    PLACE_PARTS,
    parse_addresses,
    correct_place_names,
)
from brickledger.plans.reports import clean_houses
from brickledger.sources import datasets
from brickledger.workspace import staged

# About 55 metres of latitude.
DEGREE_TOLERANCE = 0.0005
# Difference in natural log of the area: about 8%.
AREA_TOLERANCE = 0.08


@dataclass(frozen=True)
class MatchRule:
    """A match rule: ``equal`` columns must match exactly, ``close`` columns within tolerance."""

    name: str
    equal: tuple[str, ...]
    close: tuple[str, ...] = ()

    @property
    def by_point(self) -> bool:
        """Whether the rule compares coordinates. All other rules must require the same place."""
        return {"north", "east"} <= set(self.close)

    def signatures(self) -> list[Column]:
        """Return a ``(rule, signature)`` struct per grid. Any null input gives a null signature."""
        exact_cols = ["house_number", *self.equal]
        num_grids = len(self.close) + 1
        is_complete = F.expr(
            " AND ".join(f"{c} IS NOT NULL" for c in (*exact_cols, *self.close))
        )
        signatures = []
        for shift in range(num_grids):
            cells = [
                F.expr(f"floor(({c} + {shift}) / {num_grids})") for c in self.close
            ]
            sig = F.when(
                is_complete,
                F.xxhash64(F.lit(f"{self.name} {shift}"), *exact_cols, *cells),
            )
            signatures.append(
                F.struct(F.lit(self.name).alias("rule"), sig.alias("signature"))
            )
        return signatures

    def is_confirmed(self, left: Column, right: Column) -> Column:
        """Check whether two candidates that share a signature satisfy this rule."""

        def differs(col_name: str) -> Column:
            return F.coalesce(left[col_name] != right[col_name], F.lit(False))

        def exceeds_tolerance(col_name: str) -> Column:
            return F.coalesce(F.abs(left[col_name] - right[col_name]) > 1, F.lit(False))

        if not self.close:
            return F.lit(True)
        block_conflict = differs("block") | (
            ~left.block.eqNullSafe(right.block) & differs("year")
        )
        out_of_tolerance = [
            exceeds_tolerance(c) for c in dict.fromkeys([*self.close, "size"])
        ]
        return ~F.greatest(differs("street_kind"), block_conflict, *out_of_tolerance)


MATCH_RULES = (
    MatchRule("address", equal=("place", "written_street", "wing")),
    MatchRule("point_and_block", equal=("street_key", "wing"), close=("north", "east")),
    MatchRule("point_and_area", equal=("street_key",), close=("north", "east", "size")),
    MatchRule(
        "place_and_figures",
        equal=("place", "street_key", "wing", "year"),
        close=("size",),
    ),
)

# Columns used to compare candidates. The id is first so that the smallest id becomes the leader.
_COMPARISON_COLUMNS = (
    "house_id",
    "north",
    "east",
    "size",
    "year",
    "street_kind",
    "block",
)

# In tolerance units: the blocking cell width, and the margin within which a record is also assigned
# to the next cell. The margin exceeds one tolerance so that rounding cannot separate nearby points.
_SITE_WIDTH, _SITE_REACH = 64, 2

# Approximate records per tile in cross-cluster comparisons. Affects only how the work is split.
_TILE_ENTRIES = 512

# Id prefixes that distinguish the two inputs. The register's sorts first, so its ids are group ids.
_REGISTERED, _FILED = "0", "1"


def match_buildings(
    houses_df: DataFrame,
    degree_tolerance: float = DEGREE_TOLERANCE,
    area_tolerance: float = AREA_TOLERANCE,
) -> DataFrame:
    """Return one row per id that matches another id, directly or transitively.

    ``building_id`` is the smallest id in the group, ``group_size`` is the number of ids in it, and
    ``matched_on`` lists the rules by which this id's records match those of other ids.
    """
    entries_df = staged(_prepare_entries(houses_df, degree_tolerance, area_tolerance))
    signatures_df = _signed(
        _prefilter_shared_keys(
            _with_blocking_keys(_with_street_keys(entries_df)), "site", "house_id"
        )
    )
    members_df = _with_leaders(
        _prefilter_shared_keys(signatures_df, "signature", "entry.house_id")
    )
    intra_cluster_df = members_df.select("entry.house_id", "leader_id", "rule")
    matches_df = intra_cluster_df.filter("house_id <> leader_id").union(
        _matches_across_stars(members_df)
    )

    edges_df = matches_df.select("house_id", "leader_id").distinct()
    groups_df = assign_group_ids(connected_components(edges_df, stars=True))
    matched_on = F.array_join(F.sort_array(F.collect_set("rule")), ",").alias(
        "matched_on"
    )
    buildings_df = groups_df.toDF("house_id", "building_id", "group_size")
    endpoints_df = matches_df.withColumn(
        "house_id", F.explode(F.array("house_id", "leader_id"))
    )
    return buildings_df.join(
        endpoints_df.groupBy("house_id").agg(matched_on), "house_id"
    )


def link_entries(register: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per id in ``entries`` with its resolved ``building_id``.

    ``status`` is ``registered`` if the id matches a register record, ``repeated`` if it matches
    only a smaller id in ``entries``, and ``new`` otherwise. Sharing an id with a register record
    does not count as a match. ``matched_on`` is null for unmatched ids, and null ids are dropped.
    """

    def prefix_ids(df: DataFrame, prefix: str) -> DataFrame:
        return df.withColumn("house_id", F.concat(F.lit(prefix), "house_id"))

    incoming_df = prefix_ids(entries, _FILED)
    matches_df = match_buildings(
        prefix_ids(register, _REGISTERED).unionByName(incoming_df)
    )
    building_id = F.coalesce("building_id", "house_id")
    status = (
        F.when(building_id.startswith(_REGISTERED), "registered")
        .when(building_id != F.col("house_id"), "repeated")
        .otherwise("new")
    )
    ids_df = incoming_df.select("house_id").dropna().distinct()
    return ids_df.join(matches_df, "house_id", "left").select(
        F.substr("house_id", F.lit(2)).alias("house_id"),
        status.alias("status"),
        F.substr(building_id, F.lit(2)).alias("building_id"),
        "matched_on",
    )


def link_new_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link new records to the registered buildings they match, if any."""
    return link_entries(
        clean_houses(spark, data_dir), clean(datasets.new_entries(spark, data_dir))
    )


def fuzzy_building_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicate building ids and the rules they matched on, for manual review."""
    return match_buildings(clean_houses(spark, data_dir))


def _prepare_entries(
    houses_df: DataFrame, degree_tolerance: float, area_tolerance: float
) -> DataFrame:
    """Drop null ids, parse addresses and scale coordinates and log area to tolerance units."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    has_location = has_known_location(latitude, longitude)
    with_id_df = houses_df.filter(F.isnotnull("house_id")).select(
        "house_id", *ADDRESS_COLUMNS, latitude, longitude, "square", "maintenance_year"
    )
    return correct_place_names(
        staged(parse_addresses(with_id_df).drop(*ADDRESS_COLUMNS))
    ).select(
        "house_id",
        "street_kind",
        "street",
        "block",
        "house_number",
        F.xxhash64("street_kind", "street").alias("written_street"),
        F.xxhash64(F.coalesce("block", F.lit("")), F.lit("/"), "structure").alias(
            "wing"
        ),
        F.when(F.isnotnull("locality"), F.xxhash64(*PLACE_PARTS)).alias("place"),
        F.when(has_location, latitude / degree_tolerance).alias("north"),
        F.when(has_location, longitude / degree_tolerance).alias("east"),
        (F.log("square") / area_tolerance).alias("size"),
        valid_year(F.col("maintenance_year")).alias("year"),
    )


def _with_street_keys(entries: DataFrame) -> DataFrame:
    """Add ``street_key``, with an extra row if a common street name is one typo away."""
    # False corrections are harmless here, since coordinates or year and area must also match.
    corrections_df = staged(
        spelling_corrections(
            entries, ["place"], "street", rows_needed=lambda count: count
        )
    )
    join_keys = ["place", "street"]
    valid_df = entries.dropna(subset=["street", "house_number"])
    candidates_df, _ = split_by_bitmap(valid_df, corrections_df, join_keys)
    corrected_df = staged(
        join_lookup(candidates_df, corrections_df, join_keys, "inner")
    )
    return valid_df.withColumn("street_key", F.xxhash64("street")).unionByName(
        corrected_df.withColumn("street_key", F.xxhash64("correction")).drop(
            "correction"
        )
    )


def _with_blocking_keys(entries: DataFrame) -> DataFrame:
    """Emit a row per blocking key (``site``): one for the place, one per grid cell (``by_point``).

    Two nearby points are both assigned to the cell of their maximum latitude and longitude.
    """

    def build_key(*parts: Column) -> Column:
        return F.when(
            parts[0].isNotNull(), F.xxhash64("house_number", "street_key", *parts)
        )

    def get_cells(col_name: str) -> list[Column]:
        return [
            F.floor((F.col(col_name) + offset) / _SITE_WIDTH)
            for offset in (0, _SITE_REACH)
        ]

    grid_keys = F.array(
        *[build_key(y, x) for y in get_cells("north") for x in get_cells("east")]
    )
    keys = F.concat(F.array(build_key(F.col("place"))), F.array_distinct(grid_keys))
    keyed_df = entries.select("*", F.posexplode(keys).alias("site_no", "site")).dropna(
        subset="site"
    )
    return keyed_df.withColumn("by_point", F.col("site_no") > 0).drop(
        "site_no", "street"
    )


def _prefilter_shared_keys(rows: DataFrame, key: str, id_col: str) -> DataFrame:
    """Materialize rows whose ``key`` is shared by multiple ids, plus a few bitmap false positives.

    Only hashes are shuffled. False positives are harmless: no other id shares their key.
    """
    id_hash = F.xxhash64(id_col)
    keys_df = rows.groupBy(key).agg(
        (F.min(id_hash) != F.max(id_hash)).alias("is_shared")
    )
    return staged(split_by_bitmap(rows, keys_df.filter("is_shared"), [key])[0])


def _signed(sited: DataFrame) -> DataFrame:
    """Generate each record's signatures for the rules that apply to its blocking key type."""

    def build_signatures(by_point: bool) -> Column:
        rules = [rule for rule in MATCH_RULES if rule.by_point == by_point]
        return F.array(
            *[signature for rule in rules for signature in rule.signatures()]
        )

    signatures = F.when(F.col("by_point"), build_signatures(True)).otherwise(
        build_signatures(False)
    )
    entry = F.struct(*_COMPARISON_COLUMNS).alias("entry")
    return sited.select(entry, F.inline(signatures)).filter(F.isnotnull("signature"))


def _is_match(left: Column, right: Column) -> Column:
    """Check whether two records match under the row's ``rule``."""
    checks = [
        F.when(F.col("rule") == rule.name, rule.is_confirmed(left, right))
        for rule in MATCH_RULES
    ]
    return F.coalesce(*checks)


def _with_leaders(candidates_df: DataFrame) -> DataFrame:
    """Assign each candidate a cluster ``leader_id``: its own id or that of a record it matches."""
    entry, leader = F.col("entry"), F.col("leader")
    is_member = _is_match(entry, leader) | (leader.house_id == F.col("last_id"))
    leader_id = leader.house_id.alias("leader_id")
    assigned_dfs = []
    while not assigned_dfs or not candidates_df.isEmpty():
        leaders_df = candidates_df.groupBy("signature").agg(
            F.min(entry).alias("leader"),
            F.max(entry.house_id).alias("last_id"),
            row_count(),
        )
        joined_df = join_lookup(
            candidates_df, leaders_df, ["signature"], "inner", "row_count"
        )
        flagged_df = staged(
            joined_df.select(
                *candidates_df.columns, leader_id, is_member.alias("follows")
            )
        )
        assigned_dfs.append(flagged_df.filter("follows"))
        candidates_df = flagged_df.filter("NOT follows").select(*candidates_df.columns)
    return reduce(DataFrame.union, assigned_dfs).drop("follows")


def _matches_across_stars(members_df: DataFrame) -> DataFrame:
    """Link each ``house_id`` to the ``leader_id`` of every other cluster in which it has a match.

    Linking to the leader rather than each matched record avoids quadratic output on large clusters.
    """
    tiled_df = staged(
        _assign_tiles(_prefilter_shared_keys(members_df, "signature", "leader_id"))
    )
    record = F.struct("house_id", "leader_id", "evidence")
    join_keys = ["signature", "rule"]
    later_tiles = F.expr("explode(sequence(star_end, signature_end - 1))")
    earlier_tiles = F.expr("explode(sequence(0L, star_start - 1))")
    left_df = tiled_df.filter("star_end < signature_end").select(
        *join_keys, "tile", later_tiles.alias("later_tile"), record.alias("host")
    )
    right_df = tiled_df.filter("star_start > 0").select(
        *join_keys,
        earlier_tiles.alias("tile"),
        tiled_df.tile.alias("later_tile"),
        record.alias("visitor"),
    )
    left, right = F.col("host"), F.col("visitor")
    # Force a sort-merge join: Spark underestimates the size of exploded rows, and a broadcast
    # join would run all comparisons in a few tasks.
    pairs_df = left_df.join(right_df.hint("merge"), [*join_keys, "tile", "later_tile"])
    matches_df = pairs_df.filter(
        (left.house_id != right.house_id) & _is_match(left.evidence, right.evidence)
    )
    bidirectional_edges = [
        F.struct(src.house_id.alias("house_id"), dst.leader_id.alias("leader_id"))
        for src, dst in ((left, right), (right, left))
    ]
    return staged(
        matches_df.select(F.inline(F.array(*bidirectional_edges)), "rule").distinct()
    )


def _assign_tiles(members_df: DataFrame) -> DataFrame:
    """For signatures with multiple clusters, hash each record to a ``tile`` within its cluster.

    A signature's tiles span ``[0, signature_end)`` and a cluster's span ``[star_start, star_end)``.
    Records in a cluster that differ only by id are deduplicated.
    """
    cluster_key = ["signature", "leader_id"]
    signature_window = Window.partitionBy("signature")
    features = F.col("entry").dropFields("house_id").alias("evidence")
    entries_df = members_df.select(*cluster_key, "rule", "entry.house_id", features)
    clusters_df = (
        entries_df.groupBy(*cluster_key)
        .agg(
            F.ceil(F.count_distinct("evidence") / _TILE_ENTRIES).alias("tiles"),
            row_count(),
        )
        .withColumn(
            "star_end", F.sum("tiles").over(signature_window.orderBy("leader_id"))
        )
        .withColumn("star_start", F.col("star_end") - F.col("tiles"))
        .withColumn("signature_end", F.sum("tiles").over(signature_window))
    )
    multi_cluster_df = join_lookup(
        entries_df,
        clusters_df.filter("tiles < signature_end"),
        cluster_key,
        "inner",
        "row_count",
    )
    tile = F.col("star_start") + F.pmod(F.xxhash64("evidence"), F.col("tiles"))
    return multi_cluster_df.dropDuplicates([*cluster_key, "evidence"]).withColumn(
        "tile", tile
    )
