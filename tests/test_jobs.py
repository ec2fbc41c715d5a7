"""Tests for batch job side effects: written outputs, metrics and failure handling."""

import json
from functools import partial

import pytest

from brickledger.jobs import chains, exporting, mastering, merging, sharing
from brickledger.jobs.intake import read_delivery
from brickledger.jobs.stages import StageFailed
from brickledger.jobs.summaries import QUERY_OUTPUT_SETTING
from brickledger.models import house_types, imputation
from brickledger.schema import COLUMNS
from brickledger.sources import datasets, exports
from brickledger.sources.tables import Table, house_table
from tests.support.compare import assert_same_rows, expected, collect_rows
from tests.support.frames import (
    HEADER,
    make_change,
    make_csv_record,
    feed,
    houses,
    ids,
    raw_rows,
)
from tests.support.sessions import count_scanned_rows, settings

REQUIRED_FIELD_VALUES = {"latitude": "1", "longitude": "2", "region": "Юг"}


@pytest.fixture
def table(spark, tmp_path):
    table = house_table(spark, str(tmp_path / "houses"))
    table.replace(
        houses(spark, *[{"house_id": house_id} for house_id in ("a", "b", "b", "c")])
    )
    return table


def write_lines(path, *lines):
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def test_pipeline_is_idempotent(spark, tmp_path):
    source = tmp_path / "source"
    output = tmp_path / "output"
    source.mkdir()
    records = [
        make_csv_record(
            house_id="2",
            square='"1 200,5"',
            maintenance_year="1961.0",
            address='"a\nb"',
        ),
        make_csv_record(house_id="10", square="1200.5", maintenance_year="1700"),
        make_csv_record(house_id="3", square="60"),
        make_csv_record(),
    ]
    (source / "register.csv").write_bytes(
        "\r\n".join([HEADER, *records]).encode("utf-16")
    )
    (source / "other.csv").write_text("name\nvalue\n")

    for _ in range(2):
        run = chains.run_register(
            spark, str(source), str(tmp_path / "houses"), str(output)
        )
        summary = json.loads((output / "summaries" / "analysis.json").read_text())
        counts = {
            "total_rows": 4,
            "empty_rows": 1,
            "invalid_years": 3,
            "unusable_files": 1,
        }
        assert summary.items() >= counts.items()
        assert run.rows_loaded == run.analysis.counts.rows_exported == 4
        assert (
            run.analysis.reports.filter("report = 'year_stats'").first().figure
            == 1830.5
        )
        exported_df = exports.decode_lines(
            exports.read_export(spark, f"{output}/export")
        )
        assert_same_rows(
            house_table(spark, str(tmp_path / "houses")).read(), exported_df
        )
        assert (output / "top_houses.tsv").read_text().splitlines() == [
            "house_id\tregion\tlocality_name\taddress\tsquare\tmaintenance_year\tpopulation",
            "10\t\\N\t\\N\t\\N\t1200.5\t1700\t\\N",
            "2\t\\N\t\\N\ta\\nb\t1200.5\t1961\t\\N",
        ]


@pytest.mark.parametrize("failing", ["read", "reports", "export"])
def test_table_is_unchanged_when_upstream_stage_fails(spark, table, tmp_path, failing):
    source = tmp_path / "source.csv"
    output = tmp_path / "output"
    output.mkdir()
    source.write_bytes(
        f"{HEADER}\nЮг".encode("cp1251" if failing == "read" else "utf-8")
    )
    (output / failing).write_text("A file where a folder is needed.")
    with pytest.raises(StageFailed) as exc_info:
        chains.run_register(spark, str(source), table.path, str(output))
    assert exc_info.value.stage == failing and ids(table.read()) == ["a", "b", "b", "c"]
    assert not (output / "export").is_dir() and not (output / "top_houses.tsv").exists()
    assert Table(spark, f"{output}/unusable_files").read().count() == (
        failing == "read"
    )


def test_header_only_delivery_empties_table(spark, table, tmp_path):
    source = write_lines(tmp_path / "source.csv", HEADER)
    assert (
        chains.run_register(spark, source, table.path, str(tmp_path)).rows_loaded == 0
    )
    assert table.read().isEmpty()


def test_invalid_year_count_uses_configured_range(spark, table, tmp_path):
    records = [
        make_csv_record(maintenance_year=year) for year in ("1850", "2026", "2027")
    ]
    source = write_lines(tmp_path / "source.csv", HEADER, *records)
    run = chains.run_register(
        spark, source, table.path, str(tmp_path), valid_years=(1900, 2030)
    )
    assert run.analysis.counts.invalid_years == 1


@pytest.mark.parametrize(
    ("query", "figures"),
    [
        (house_types.house_type_clusters, {"house_types"}),
        (imputation.predict_area, {"model_error", "median_error"}),
        (imputation.predict_build_year, {"model_error", "median_error"}),
    ],
)
def test_queries_write_summaries(spark, data_root, tmp_path, query, figures):
    with settings(spark, {QUERY_OUTPUT_SETTING: str(tmp_path)}):
        query(spark, str(data_root / "sf0.001"))
    summary = json.loads(
        (tmp_path / "summaries" / f"{query.__name__}.json").read_text()
    )
    assert set(summary) == {"finished_at", *figures} and all(summary.values())


def test_publish_master_writes_id_mapping_corrections_and_rows_without_id(
    spark, tmp_path
):
    address = {"full_address": "ул. Мира, д. 1"}
    detailed_row = {"house_id": "2", "region": "юг", "description": "Сдан в 1987 году"}
    raw_df = raw_rows(
        spark,
        {"house_id": "1"} | address,
        detailed_row | address,
        *[{"region": "Юг"}] * 2,
    )
    [row] = mastering.publish_master(raw_df, str(tmp_path)).collect()
    assert (row.building_id, row.house_id, row.source_rows) == ("1", "2", 2)
    expected_corrections = [
        ("1", "maintenance_year", None, "1987"),
        ("1", "region", "юг", "Юг"),
    ]
    assert_same_rows(Table(spark, f"{tmp_path}/mends").read(), expected_corrections)
    assert_same_rows(
        Table(spark, f"{tmp_path}/building_ids").read(), [("1", "1"), ("2", "1")]
    )
    assert Table(spark, f"{tmp_path}/rows_without_id").read().count() == 2


@pytest.mark.parametrize("threshold", ["10MB", "-1"], ids=["broadcast", "shuffled"])
def test_publish_master_handles_unique_duplicate_and_empty_rows(
    spark, tmp_path, threshold
):
    town = {
        "region": "Юг",
        "locality_name": "Азов",
        "latitude": "47",
        "longitude": "39",
    }
    address = {"full_address": "ул. Мира, д. 1"}
    raw_df = raw_rows(
        spark,
        {"house_id": "bare"},
        {"house_id": "no locality", "region": "юг"},
        {
            "house_id": "no region",
            "locality_name": "Азов",
            "latitude": "39",
            "longitude": "47",
        },
        town | {"house_id": "swapped", "latitude": "39", "longitude": "47"},
        *[town | {"house_id": "copied"}] * 3,
        *[address | {"house_id": "a"}] * 2,
        address | {"house_id": "b", "square": "60"},
        # This region spelling appears in more localities than the canonical one, but in fewer rows.
        {"region": "юг", "locality_name": "Ейск"},
        {},
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        master_df = mastering.publish_master(raw_df, str(tmp_path))
    expected_rows = [
        ("bare", "bare", 1, None, None, ""),
        ("no locality", "no locality", 1, "Юг", None, "region"),
        ("no region", "no region", 1, None, 39.0, ""),
        ("swapped", "swapped", 1, "Юг", 47.0, "latitude,longitude"),
        ("copied", "copied", 3, "Юг", 47.0, ""),
        ("a", "b", 3, None, None, ""),
    ]
    columns = ["building_id", "house_id", "source_rows", "region", "latitude", "mended"]
    assert_same_rows(master_df.select(*columns), expected_rows)
    id_mapping = [
        ("b", "a"),
        *[(building_id, building_id) for building_id, *_ in expected_rows],
    ]
    assert_same_rows(Table(spark, f"{tmp_path}/building_ids").read(), id_mapping)
    assert Table(spark, f"{tmp_path}/rows_without_id").read().count() == 2


def test_publish_master_scan_count_is_bounded(spark, tmp_path, as_if_large):
    town = REQUIRED_FIELD_VALUES | {"locality_name": "Азов"}
    rows = [
        town | {"house_id": f"{n}", "full_address": f"д. {n % 1990}"}
        for n in range(2000)
    ]
    raw_df = raw_rows(spark, *rows)
    scan_count = count_scanned_rows(
        spark, lambda: mastering.publish_master(raw_df, str(tmp_path))
    ) / len(rows)
    assert 1 <= scan_count < 14


@pytest.mark.parametrize(
    ("broken", "redone"),
    [("export_houses", ["export", "load"]), ("load_export", ["load"])],
)
def test_reload_reruns_only_incomplete_stages(
    spark, table, tmp_path, monkeypatch, broken, redone
):
    read_raw = partial(raw_rows, spark, {"house_id": "x"}, {"house_id": "x"})
    run_stage = getattr(chains, broken)
    run_dir = str(tmp_path / "run")

    def fail_before_marking_complete(*args):
        run_stage(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(chains, broken, fail_before_marking_complete)
        chains.reload_through_export(read_raw, table, run_dir)
    assert chains.reload_through_export(read_raw, table, run_dir) == redone
    assert chains.reload_through_export(read_raw, table, run_dir) == []
    assert ids(table.read()) == ["x", "x"]


def test_merge_reports_counts_and_is_idempotent(spark, table, tmp_path):
    changes_df = feed(
        spark,
        make_change(2, "b", square="1,5"),
        make_change(1, "b", "delete"),
        make_change(3, "c", "delete"),
        make_change(4, "unknown", "delete"),
        make_change(5, "new"),
        make_change(6, "NA"),
    )
    assert merging.merge_feed(changes_df, table, str(tmp_path)) == merging.MergeCounts(
        1, 1, 1, 1
    )
    merged_df = table.read()
    assert_same_rows(
        merged_df.select("house_id", "square"), [("a", None), ("b", 1.5), ("new", None)]
    )
    assert ids(Table(spark, f"{tmp_path}/changes_without_id").read()) == ["NA"]
    merging.merge_feed(changes_df, table, str(tmp_path))
    assert_same_rows(table.read(), merged_df)


def test_export_metrics_match_written_fields(spark, data_dir):
    [metrics] = exporting.export_write_metrics(spark, data_dir).collect()
    rows = expected("export_escaped_tsv", data_dir).to_pylist()
    text_columns = [
        "house_id",
        "region",
        "locality_name",
        "address",
        "full_address",
        "description",
    ]
    assert metrics.rows_written == metrics.rows_loadable == len(rows)
    assert metrics.null_fields == sum(
        v in (None, "\\N") for row in rows for v in row.values()
    )
    assert metrics.text_bytes == sum(
        len(row[name].encode()) for row in rows for name in text_columns
    )
    assert metrics.bytes_written >= metrics.text_bytes + 18 * len(rows)


def test_published_sample_round_trips_as_delivery(spark, awkward_dir, tmp_path):
    raw_df = datasets.register_rows(spark, awkward_dir)
    sample = collect_rows(
        sharing.publish_sample(raw_df, str(tmp_path / "sample"), one_in=2)
    )
    reloaded_df = read_delivery(spark, str(tmp_path / "sample"), str(tmp_path)).select(
        *COLUMNS
    )
    assert len(sample) >= raw_df.count() / 2
    assert_same_rows(reloaded_df, [[value or None for value in row] for row in sample])
