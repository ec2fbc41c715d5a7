"""Addresses, matching and map areas. The addresses and their typos are made up for the tests."""

import itertools
import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from brickledger.operators import components
from brickledger.plans import addresses, maps, matching
from brickledger.plans.reports import clean_houses
from tests.support import brute_force
from tests.support.compare import assert_same_rows, expected, read_table, run_sql
from tests.support.frames import houses, ids

MIRA_5 = (None, "Озерск", "улица", "Мира", "5", None, None)
MIRA_5A = (*MIRA_5[:4], "5а", None, None)
ADDRESSES = {
    "Южный край, г. Озёрск, ул. Мира, д. 5": MIRA_5,
    "ЮЖНЫЙ КРАЙ,  Г.ОЗЕРСК ,УЛ.МИРА,\tД.5 ": MIRA_5,
    "город Озёрск, улица Мира, дом 5": MIRA_5,
    "г. Озёрск, Мира ул., д. 5": MIRA_5,
    "г. Озёрск, ул. Мира 5": MIRA_5,
    "г. Озёрск, ул. Мира, 5": MIRA_5,
    "г. Озёрск, ул Мира д 5": MIRA_5,
    "г. Озёрск, Мира, д. 5": MIRA_5,
    "г. Озёрск, Тихая, д. 5": (None, "Озерск", None, "Тихая", "5", None, None),
    "Южная область, Озёрск, ул. Мира, д. 5": MIRA_5,
    "Южная область, ул. Мира, д. 5": (None, None, *MIRA_5[2:]),
    "р-н. Лесной, д. Ивановка, ул. Мира, д. 5-а": ("Лесной", "Ивановка", *MIRA_5A[2:]),
    "г. Санкт-Петербург, ул. Римского-Корсакова, д. 5": (
        *(None, "Санкт-Петербург", "улица", "Римского-Корсакова"),
        *MIRA_5[4:],
    ),
    "г. РОСТОВ-НА-ДОНУ, ул. 1-Я ЛИНИЯ, 5-А": (
        *(None, "Ростов-на-Дону", "улица", "1-я Линия"),
        *MIRA_5A[4:],
    ),
    "ул. 8 Марта, д. 5\\2": (None, None, "улица", "8 Марта", "5/2", None, None),
    "ул. Линия 3, д. 7": (None, None, "улица", "Линия 3", "7", None, None),
    "ул. Набережная, д. 7": (None, None, "улица", "Набережная", "7", None, None),
    "Лесной округ, дер. Новые Дубки, пр-т Тихий, д. 12Б, корп. 2, стр. 1": (
        *("Лесной", "Новые Дубки", "проспект", "Тихий"),
        *("12б", "2", "1"),
    ),
    "ул. "
    + "абв" * 20_000
    + ", д. 5": (None, None, "улица", "Абв" + "абв" * 19_999, *MIRA_5[4:]),
    "без адреса": (None,) * 7,
    "а," * 20_000 + "г. Озёрск, ул. Мира, д. 5": MIRA_5,
}


def test_address_format_variants_are_parsed_consistently(spark):
    df = houses(spark, *[{"full_address": text} for text in ADDRESSES])
    parts_df = addresses.normalize_addresses(df).select(
        "full_address", *addresses.ADDRESS_PARTS
    )
    assert {text: tuple(rest) for text, *rest in parts_df.collect()} == ADDRESSES


def test_falls_back_to_short_address_and_locality_column(spark):
    df = houses(spark, {"address": "ул. Мира, д. 5", "locality_name": "село Озёрск"})
    assert_same_rows(
        addresses.normalize_addresses(df).select(*addresses.ADDRESS_PARTS), [MIRA_5]
    )


def test_rare_street_misspelling_is_corrected_to_most_frequent_spelling(spark):
    streets = ["Парковая", "Парковая", "Парковя"]
    df = houses(
        spark, *[{"full_address": f"г. Тула, ул. {name}, д. 1"} for name in streets]
    )
    normalized_df = addresses.normalize_addresses(df).select(
        "street", "street_corrected"
    )
    assert_same_rows(
        normalized_df, [("Парковая", False), ("Парковая", False), ("Парковая", True)]
    )


def test_district_locality_and_street_are_corrected_hierarchically(spark):
    canonical = "Лесной район, г. Озёрск, ул. Парковая, д. 1"
    misspelled = [
        canonical.replace("Лесной", "Леснй"),
        "Леснй район, г. Озреск, Парковя, д. 1",
    ]
    df = houses(
        spark, *[{"full_address": text} for text in [canonical] * 30 + misspelled]
    )
    normalized_df = addresses.normalize_addresses(df)
    parts_df = normalized_df.select("district", "locality", "street_kind", "street")
    assert_same_rows(parts_df, [("Лесной", "Озерск", "улица", "Парковая")] * 32)
    correction_counts = [
        F.count_if(f"{name}_corrected") for name in ("district", "locality", "street")
    ]
    assert_same_rows(normalized_df.select(*correction_counts), [(2, 1, 1)])


def test_typo_is_corrected_regardless_of_name_length(spark):
    rng = random.Random(1)
    names = ["".join(rng.choices("абвгд", k=length)) for length in (200, 201, 20_000)]
    streets = [
        street
        for name in names
        for street in (name, name, name[:99] + "я" + name[100:])
    ]
    df = houses(
        spark, *[{"full_address": f"г. Тула, ул. {name}, д. 1"} for name in streets]
    )
    normalized_df = addresses.normalize_addresses(df).select(F.lower("street"))
    assert_same_rows(normalized_df, [(name,) for name in names] * 3)


def test_similar_street_with_many_buildings_is_not_corrected(spark):
    streets = ["Полевая"] * 23 + ["Долевая"] * 9
    df = houses(
        spark, *[{"full_address": f"г. Тула, ул. {name}, д. 1"} for name in streets]
    )
    assert addresses.normalize_addresses(df).filter("street_corrected").isEmpty()


def test_address_standardization_preserves_all_rows(spark, data_dir):
    source_columns = ["house_id", "address", "full_address"]
    standardized_df = addresses.standardize_addresses(spark, data_dir)
    assert_same_rows(
        standardized_df.select(*source_columns),
        clean_houses(spark, data_dir).select(*source_columns),
    )


def test_nearly_all_typical_addresses_are_fully_parsed(spark, ordinary_dir):
    standardized_df = addresses.standardize_addresses(spark, ordinary_dir)
    complete_df = standardized_df.dropna(
        subset=["locality", "street_kind", "street", "house_number"]
    )
    assert complete_df.count() > 0.99 * standardized_df.count()


def test_each_match_rule_links_duplicates_but_not_neighbours(spark):
    def make_entry(house_id, address="ул. Парковая, д. 5", **overrides):
        defaults = {
            "latitude": 55.0,
            "longitude": 37.0,
            "square": 1000.0,
            "maintenance_year": 1970,
        }
        return (
            {"house_id": house_id, "full_address": f"г. Тула, {address}"}
            | defaults
            | overrides
        )

    df = houses(
        spark,
        make_entry("1"),
        make_entry("address", latitude=None, square=None),
        make_entry("block", "ул. Парковя, д. 5", latitude=55.0004, square=None),
        make_entry("area", "ул. Парковая, д. 5, стр. 1", square=1050.0),
        make_entry("figures", "ул. Прковая, д. 5", latitude=37.0, longitude=55.0),
        make_entry("next door", "ул. Парковая, д. 7"),
        make_entry("other street", "ул. Лесная, д. 5"),
        make_entry("other block", "ул. Парковая, д. 5, корп. 2", square=3000.0),
        make_entry("other block", "ул. Парковая, д. 5, корп. 2", square=3000.0),
    )
    matches_df = matching.match_buildings(df).filter("house_id <> '1'")
    assert_same_rows(
        matches_df,
        [
            ("address", "1", 5, "address"),
            ("block", "1", 5, "point_and_block"),
            ("area", "1", 5, "point_and_area"),
            ("figures", "1", 5, "place_and_figures"),
        ],
    )


def test_different_blocks_and_street_types_do_not_match(spark):
    def make_entry(house_id, address, square, year, metres_north=0):
        point = {"latitude": 55.0 + metres_north / 111_000, "longitude": 37.0}
        attributes = {"square": square, "maintenance_year": year}
        return (
            {"house_id": house_id, "full_address": f"г. Тула, {address}"}
            | point
            | attributes
        )

    blocks = [
        make_entry(
            f"block {n}",
            f"ул. Парковая, д. 5, корп. {n}",
            1000 * 1.07**n,
            1960 + 8 * n,
            44 * n,
        )
        for n in range(1, 7)
    ]
    df = houses(
        spark,
        *blocks,
        make_entry("a street", "ул. Мира, д. 1", 300.0, 1950),
        make_entry("lane", "пер. Мира, д. 1", 9000.0, 2015),
        make_entry("lane again", "пер. Мираа, д. 1", None, None),
    )
    assert ids(matching.match_buildings(df)) == ["lane", "lane again"]


def make_geocoded_entry(house_id, house_number, lat_offset, **overrides):
    """Build an entry with no locality, so that it can only be matched by coordinates.

    ``lat_offset`` is the northward offset in multiples of ``matching.DEGREE_TOLERANCE``.
    """
    point = {
        "latitude": 55.0 + lat_offset * matching.DEGREE_TOLERANCE,
        "longitude": 37.0,
    }
    return (
        {"house_id": house_id, "full_address": f"ул. Парковая, д. {house_number}"}
        | point
        | overrides
    )


def test_transitive_matches_form_one_building_regardless_of_id_order(spark):
    id_orders = dict(enumerate(itertools.permutations("abc"), start=1))
    chains = [
        make_geocoded_entry(f"{number}{letter}", number, lat_offset)
        for number, letters in id_orders.items()
        for letter, lat_offset in zip(letters, (0.1, 0.9, 1.7))
    ]
    assert_same_rows(
        matching.match_buildings(houses(spark, *chains)),
        [
            (f"{n}{letter}", f"{n}a", 3, "point_and_block")
            for n in id_orders
            for letter in "abc"
        ],
    )


def test_entry_links_to_register_transitively(spark):
    register_df = houses(spark, make_geocoded_entry("9", 5, 0.1))
    entries_df = houses(
        spark, make_geocoded_entry("2", 5, 0.9), make_geocoded_entry("1", 5, 1.7)
    )
    assert_same_rows(
        matching.link_entries(register_df, entries_df),
        [(house_id, "registered", "9", "point_and_block") for house_id in "12"],
    )


def test_matching_in_dense_locations_agrees_with_brute_force(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(matching, "_TILE_ENTRIES", 2)
    randrange = random.Random(3).randrange
    samples = [
        (str(randrange(400)), randrange(1, 9), 0.3 * randrange(12), 0.7 * randrange(14))
        for _ in range(200)
    ]
    samples += [(f"copy of {house_id}", *rest) for house_id, *rest in samples[:20]]
    groups, rules = {sample[0]: {sample[0]} for sample in samples}, defaultdict(set)
    for (a, number_a, *offsets_a), (b, number_b, *offsets_b) in itertools.permutations(
        samples, 2
    ):
        if (
            a != b
            and number_a == number_b
            and all(abs(x - y) < 1 for x, y in zip(offsets_a, offsets_b))
        ):
            rules[a] |= {"point_and_area", "point_and_block"}
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    rows = [
        make_geocoded_entry(
            *sample, square=1000 * math.exp(area_offset * matching.AREA_TOLERANCE)
        )
        for *sample, area_offset in samples
    ]
    assert_same_rows(
        matching.match_buildings(houses(spark, *rows)),
        [
            (a, min(groups[a]), len(groups[a]), ",".join(sorted(rules[a])))
            for a in rules
        ],
    )


def test_signatures_are_not_generated_for_isolated_entries(spark, monkeypatch):
    add_signatures = matching._signed
    ids_with_signatures = set()

    def spy_on_signatures(entries_df):
        signatures_df = add_signatures(entries_df)
        ids_with_signatures.update(ids(signatures_df.select("entry.house_id")))
        return signatures_df

    monkeypatch.setattr(matching, "_signed", spy_on_signatures)
    same_address_rows = [
        make_geocoded_entry(str(n), 5, 200 * n, locality_name=f"Тула-{n}")
        for n in range(100)
    ]
    df = houses(
        spark,
        *same_address_rows,
        *same_address_rows,
        make_geocoded_entry("twin", 5, 0.5),
    )
    assert ids(matching.match_buildings(df)) == ["0", "twin"]
    assert ids_with_signatures == {"0", "twin"}


def test_nearby_points_match_across_grid_cell_boundaries(spark):
    def make_corner_entry(house_id, number, lat_offset, lon_offset):
        latitude = (
            1700 * matching._SITE_WIDTH + lat_offset
        ) * matching.DEGREE_TOLERANCE
        longitude = (
            1200 * matching._SITE_WIDTH + lon_offset
        ) * matching.DEGREE_TOLERANCE
        return make_geocoded_entry(
            house_id, number, 0, latitude=latitude, longitude=longitude
        )

    pairs = itertools.combinations(itertools.product((-0.49, 0.49), repeat=2), 2)
    rows = [
        make_corner_entry(f"{number}{letter}", number, *offsets)
        for number, pair in enumerate(pairs, start=1)
        for letter, offsets in zip("ab", pair)
    ]
    assert_same_rows(
        matching.match_buildings(houses(spark, *rows)),
        [
            (f"{n}{letter}", f"{n}a", 2, "point_and_block")
            for n in range(1, 7)
            for letter in "ab"
        ],
    )


def test_synthetic_neighbours_have_low_false_positive_rate(spark, ordinary_dir):
    def make_neighbours(name, address, lat_offset=0.0, area_factor=1.0):
        return originals_df.withColumns(
            {
                "house_id": F.concat(F.lit(f"planted {name} "), "house_id"),
                "full_address": address,
                "latitude": F.col("latitude") + lat_offset,
                "square": F.col("square") * area_factor,
                "maintenance_year": F.col("maintenance_year") - len(name),
            }
        )

    register_df = clean_houses(spark, ordinary_dir)
    address = F.col("full_address")
    valid_df = register_df.dropna().filter(
        "maintenance_year BETWEEN 1900 AND 2025 AND square > 0"
    )
    originals_df = valid_df.filter("house_id LIKE '%1'").filter(
        address.rlike(r", ул\. [^,]+, д\. \d+$")
    )
    neighbours_df = (
        make_neighbours(
            "block",
            F.concat(address, F.lit(", корп. 9")),
            lat_offset=0.0004,
            area_factor=1.05,
        )
        .union(
            make_neighbours("letter", F.concat(address, F.lit("ж")), lat_offset=0.0002)
        )
        .union(make_neighbours("kind", F.replace(address, F.lit("ул."), F.lit("туп."))))
        .union(
            make_neighbours(
                "annex", F.concat(address, F.lit(", стр. 9")), area_factor=0.8
            )
        )
    )
    matches_df = matching.match_buildings(register_df.union(neighbours_df))
    assert neighbours_df.count() > 500
    assert (
        matches_df.filter("house_id LIKE 'planted%'").count()
        <= 0.02 * neighbours_df.count()
    )


def test_perturbed_copies_match_their_original_records(spark, ordinary_dir):
    register_df = clean_houses(spark, ordinary_dir)
    copies_df = (
        register_df.filter("house_id LIKE '%11'")
        .dropna()
        .withColumns(
            {
                "house_id": F.concat(F.lit("copy of "), "house_id"),
                "full_address": F.regexp_replace("full_address", r"(ул\. ...).", "$1"),
                "latitude": F.col("latitude") + 0.0003,
                "square": F.col("square") * 1.04,
            }
        )
    )
    matches = matching.match_buildings(register_df.union(copies_df)).collect()
    building_ids = {row.house_id: row.building_id for row in matches}
    match_flags = [
        building_ids.get(row.house_id, "")
        == building_ids.get(row.house_id.removeprefix("copy of "))
        for row in copies_df.collect()
    ]
    assert len(match_flags) > 40 and sum(match_flags) >= 0.95 * len(match_flags)
    assert len(building_ids) < 0.05 * register_df.count()


def test_match_groups_are_consistent(spark, data_dir):
    groups = defaultdict(list)
    for row in matching.fuzzy_building_matches(spark, data_dir).collect():
        groups[row.building_id, row.group_size].append(row.house_id)
    for (building_id, size), members in groups.items():
        assert (
            building_id == min(members)
            and size == len(members) == len(set(members)) > 1
        )


def test_entries_are_classified_as_registered_repeated_or_new(spark):
    def make_entry(house_id, address):
        defaults = {
            "latitude": 55.0,
            "longitude": 37.0,
            "square": 1000.0,
            "maintenance_year": 1970,
        }
        return {"house_id": house_id, "full_address": f"г. Тула, {address}"} | defaults

    register_df = houses(
        spark, make_entry("9", "ул. Парковая, д. 5"), make_entry("5", "ул. Мира, д. 1")
    )
    entries_df = houses(
        spark,
        *[make_entry("1", "ул. Парковя, д. 5")] * 2,
        make_entry("2", "пер. Парковая, д. 5"),
        make_entry("3", "ул. Лесная, д. 2"),
        make_entry("4", "улица Лесная, дом 2"),
        make_entry("5", "ул. Парковая, д. 5а"),
        make_entry(None, "ул. Мира, д. 1"),
    )
    assert_same_rows(
        matching.link_entries(register_df, entries_df).drop("matched_on"),
        [
            ("1", "registered", "9"),
            ("2", "new", "2"),
            ("3", "new", "3"),
            ("4", "repeated", "3"),
            ("5", "new", "5"),
        ],
    )


def get_cleaned_houses(data_dir, table):
    return expected("clean_houses", data_dir, register_rows=read_table(data_dir, table))


def test_each_new_id_links_to_exactly_one_valid_building(spark, data_dir):
    def get_house_ids(table):
        return set(
            get_cleaned_houses(data_dir, table)["house_id"].drop_null().to_pylist()
        )

    links = matching.link_new_entries(spark, data_dir).collect()
    assert sorted(link.house_id for link in links) == sorted(
        get_house_ids("new_entries")
    )
    new_ids = {link.house_id for link in links if link.status == "new"}
    valid_ids_by_status = {
        "registered": get_house_ids("register_rows"),
        "repeated": new_ids,
        "new": new_ids,
    }
    assert all(link.building_id in valid_ids_by_status[link.status] for link in links)


# Compare each entry with all nearby buildings: has_namesake flags a match on house number, and
# has_twin also requires a similar area and the same year. Join on locality if coordinates are null.
ALL_PAIRS_SQL = r"""
WITH numbered AS (
    SELECT *, lower(coalesce(full_address, address)) AS written,
           regexp_replace(regexp_extract(written, '[ ,]д\.? *(\d[^,]*)', 1),
                          '[^\pL\d/]', '', 'g') AS number
    FROM (SELECT *, true AS is_entry FROM entries UNION ALL SELECT *, false FROM register)
    WHERE house_id IS NOT NULL AND number <> ''
)
SELECT a.house_id, bool_or(a.number = b.number) AS has_namesake,
       bool_or(a.number = b.number AND abs(a.square - b.square) <= 0.08 * b.square
               AND a.maintenance_year = b.maintenance_year) AS has_twin
FROM numbered a JOIN numbered b
    ON coalesce(abs(a.latitude - b.latitude) < 0.001 AND abs(a.longitude - b.longitude) < 0.002,
                a.locality_name = b.locality_name)
WHERE a.is_entry AND NOT b.is_entry
GROUP BY ALL
"""


def test_new_entry_linkage_agrees_with_brute_force(spark, ordinary_dir):
    tables = {"entries": "new_entries", "register": "register_rows"}
    inputs = {
        alias: get_cleaned_houses(ordinary_dir, table)
        for alias, table in tables.items()
    }
    reference_rows = run_sql(ALL_PAIRS_SQL, ordinary_dir, **inputs).to_pylist()
    linked_ids = set(
        ids(
            matching.link_new_entries(spark, ordinary_dir).filter(
                "status = 'registered'"
            )
        )
    )
    match_ids = {row["house_id"] for row in reference_rows if row["has_twin"]}
    non_match_ids = {
        row["house_id"] for row in reference_rows if not row["has_namesake"]
    }
    assert len(match_ids) > 100 and len(match_ids & linked_ids) >= 0.95 * len(match_ids)
    assert len(non_match_ids) > 30 and len(non_match_ids & linked_ids) <= 0.05 * len(
        non_match_ids
    )


def compute_expected_areas(data_dir):
    cells = defaultdict(list)
    for row in expected("clean_houses", data_dir).to_pylist():
        point = row["latitude"], row["longitude"]
        if None not in point and abs(point[0]) <= 90 and abs(point[1]) <= 180:
            cell = tuple(math.floor(degrees * 500) for degrees in point)
            cells[cell].append(row["locality_name"])
    offsets = list(itertools.product([-1, 0, 1], repeat=2))
    edges = [((y, x), (y + dy, x + dx)) for y, x in cells for dy, dx in offsets]
    expected_rows = []
    for area in brute_force.find_connected_components(
        [edge for edge in edges if edge[1] in cells]
    ):
        name_counts = Counter(name for cell in area for name in cells[cell])
        main_locality = min(
            set(name_counts) - {None},
            key=lambda name: (-name_counts[name], name),
            default=None,
        )
        expected_rows.append(
            (*min(area), len(area), name_counts.total(), main_locality)
        )
    return expected_rows


def test_built_up_areas_match_connected_components_of_grid_cells(spark, data_dir):
    assert_same_rows(
        maps.built_up_areas(spark, data_dir), compute_expected_areas(data_dir)
    )


def test_built_up_areas_with_distributed_graph_contraction(
    spark, ordinary_dir, monkeypatch
):
    monkeypatch.setattr(components, "FINISH_LINKS", 20)
    assert_same_rows(
        maps.built_up_areas(spark, ordinary_dir), compute_expected_areas(ordinary_dir)
    )
