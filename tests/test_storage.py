"""Persistence and cleanup tests for tables, exports, result files, databases and scratch space."""

import itertools
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from brickledger import workspace
from brickledger.schema import HOUSE_SCHEMA
from brickledger.sources import databases, exports, tables
from brickledger.sources.versions import VersionedFolder
from tests.support.compare import assert_same_rows
from tests.support.frames import houses, ids
from tests.support.sessions import get_largest_partition_fraction


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def failing(df):
    """Return ``df`` with an ``address`` column that raises an error when evaluated."""
    return df.withColumn(
        "address", F.raise_error("made up for the test").cast("string")
    )


@pytest.fixture
def table(spark, tmp_path):
    table = tables.house_table(spark, str(tmp_path / "houses"))
    table.replace(houses(spark, {"house_id": "old", "square": 70.0}))
    return table


def test_new_table_is_empty_with_expected_schema(spark, tmp_path):
    df = tables.house_table(spark, str(tmp_path)).create_if_absent().read()
    assert df.schema == HOUSE_SCHEMA and df.isEmpty()


def test_create_if_absent_preserves_existing_rows(table):
    assert ids(table.create_if_absent().read()) == ["old"]


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, table):
    snapshot_df = table.read()
    assert table.replace(houses(spark, {"house_id": "a"}, {"house_id": "a"})) == 2
    assert (ids(snapshot_df), ids(table.read())) == (["old"], ["a", "a"])
    assert table.versions.superseded() == table.versions.folders(0)


def test_failed_load_preserves_table_and_leaves_no_orphan_files(spark, table):
    with pytest.raises(Exception, match="made up"):
        table.replace(failing(table.read()))
    assert ids(table.read()) == ["old"]
    assert table.versions.superseded() == []


def test_files_are_sorted_by_region_and_id(spark, table, as_if_large):
    keys = list(itertools.product(["b", None, "B", "a"], map(str, range(50))))
    table.replace(
        houses(
            spark,
            *[{"region": region, "house_id": house_id} for region, house_id in keys],
        )
    )
    [folder] = table.versions.folders()
    files = sorted(local(folder).glob("part-*"))
    stored_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    sort_keys = [(row["region"] or "", row["house_id"]) for row in stored_rows]
    assert (
        len(files) > 1
        and len(sort_keys) == len(keys)
        and sort_keys == sorted(sort_keys)
    )


def test_retention_only_removes_versions_from_same_writer(spark, table):
    writer = tables.Table(spark, table.path, HOUSE_SCHEMA, keep=2)
    for house_id in "abcd":
        writer.replace(houses(spark, {"house_id": house_id}))
    assert writer.versions.numbers() == [0, 3, 4]
    assert (ids(writer.read(0)), len(writer.versions.superseded())) == (["old"], 2)


def test_append_is_idempotent(spark, tmp_path):
    table = tables.Table(spark, str(tmp_path), HOUSE_SCHEMA, keep=2).create_if_absent()
    for version, house_id in [(1, "a"), (2, "b"), (3, "c"), (3, "c"), (4, "d")]:
        table.append(houses(spark, {"house_id": house_id}), version)
    assert ids(table.read()) == ["a", "b", "c", "d"]


def test_appended_folders_are_removed_when_no_retained_version_references_them(
    spark, tmp_path
):
    table = tables.Table(spark, str(tmp_path), HOUSE_SCHEMA, keep=1).create_if_absent()
    for version in (1, 2):
        table.append(houses(spark, {"house_id": "appended"}), version)
    table.replace(houses(spark, {"house_id": "new"}))
    assert [path.name[:2] for path in tmp_path.glob("v*")] == ["v3"]


def test_stream_with_lost_checkpoint_cannot_write_stale_version(table):
    table.replace(table.read(), version=5)
    with pytest.raises(ValueError, match="already at version 5"):
        table.replace(table.read(), version=1)


def test_superseded_excludes_drafts_and_unmanaged_folders(table):
    (local(table.path) / "notes").mkdir()
    with table.versions.draft() as draft:
        table.read().write.parquet(draft.path)
        assert table.versions.superseded() == []


def test_region_partitions_are_overwritten_and_read_independently(spark, tmp_path):
    regions = [None, "", "a/b=c", "Север", "север", "я" * 500]
    table = tables.house_table_by_region(spark, str(tmp_path))
    table.replace(
        houses(spark, *[{"region": name, "house_id": "old"} for name in regions])
    )
    original_files = table.read_region("север").inputFiles()

    new_rows = [{"region": name, "house_id": "new"} for name in (None, "Север", "Юг")]
    assert table.replace_regions(houses(spark, *new_rows)) == 3
    actual_ids = [ids(table.read_region(name)) for name in (*regions, "Юг", "Запад")]
    assert actual_ids == [
        ["new"],
        ["old"],
        ["old"],
        ["new"],
        ["old"],
        ["old"],
        ["new"],
        [],
    ]
    assert table.read_region("север").inputFiles() == original_files


def test_unpartitioned_table_can_be_reloaded_by_region(spark, table):
    partitioned_table = tables.house_table_by_region(spark, table.path)
    assert ids(partitioned_table.read_region(None)) == ["old"]
    partitioned_table.replace_regions(
        houses(spark, {"house_id": "new", "region": "Юг"})
    )
    assert ids(table.read()) == ["new", "old"]


def test_parameter_binding_prevents_sql_injection(table):
    sql = "SELECT house_id FROM {table} WHERE house_id = :wanted"
    assert ids(table.query(sql, {"wanted": "old"})) == ["old"]
    assert ids(table.query(sql, {"wanted": "' OR '' = '"})) == []


def test_reregistering_points_catalog_to_latest_version(spark, table):
    tables.register_in_catalog(table, "registered_houses")
    assert ids(spark.table("registered_houses")) == ["old"]
    table.replace(houses(spark, {"house_id": "new"}))
    tables.register_in_catalog(table, "registered_houses")
    assert ids(spark.table("registered_houses")) == ["new"]


def test_export_writes_expected_bytes_and_replaces_previous_export(spark, tmp_path):
    exports.write_export(spark.range(100), str(tmp_path))
    df = spark.createDataFrame(
        [('\\N "я"\t\r\n', None, 620.0)], "a string, b int, c double"
    )
    size = exports.write_export(df, str(tmp_path))
    [folder] = VersionedFolder(spark, str(tmp_path)).folders()
    content = b"".join(file.read_bytes() for file in local(folder).glob("part-*"))
    assert content == '\\\\N "я"\\t\\r\\n\t\\N\t620.0\n'.encode()
    assert size == exports.ExportSize(1, len(content))


def test_export_round_trips_special_character_combinations(spark, tmp_path):
    sequences = [
        chars
        for size in range(5)
        for chars in itertools.product("\\\t\n\rNtnb", repeat=size)
    ]
    df = houses(
        spark,
        *[
            {"house_id": "".join(chars), "address": "".join(chars)}
            for chars in sequences
        ],
    )
    exports.write_export(df, str(tmp_path))
    assert_same_rows(
        exports.decode_lines(exports.read_export(spark, str(tmp_path))), df
    )


def test_export_preserves_bom_character_at_start_of_file(spark, tmp_path):
    df = houses(
        spark,
        *[{"house_id": house_id} for house_id in ("\ufeff1", "\ufeff\ufeff2", "3")],
    )
    exports.write_export(df, str(tmp_path))
    assert_same_rows(
        exports.decode_lines(exports.read_export(spark, str(tmp_path))), df
    )


def test_uncommitted_export_is_never_read(spark, table, tmp_path):
    with pytest.raises(Exception, match="made up"):
        exports.write_export(failing(table.read()), str(tmp_path / "export"))
    with pytest.raises(FileNotFoundError):
        exports.read_export(spark, str(tmp_path / "export"))


def test_result_is_written_as_single_sorted_file_and_overwritten(
    spark, tmp_path, as_if_large
):
    file = tmp_path / "result.tsv"
    df = spark.range(500).selectExpr("id", "'a\\tb' AS text")
    exports.write_result_file(df, str(file), [F.negative("id")])
    assert file.read_text() == "id\ttext\n" + "".join(
        f"{i}\ta\\tb\n" for i in range(499, -1, -1)
    )
    exports.write_result_file(df.limit(0), str(file), ["id"])
    assert file.read_text() == "id\ttext\n"


def test_result_exceeding_file_size_limit_is_rejected(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exports, "MAX_RESULT_BYTES", 100)
    with pytest.raises(ValueError, match="too large"):
        exports.write_result_file(
            spark.range(100), str(tmp_path / "result.tsv"), ["id"]
        )
    assert not (tmp_path / "result.tsv").exists()


@pytest.mark.parametrize("count", [0, 9, 10, 11])
def test_jdbc_load_overwrites_table_regardless_of_batch_boundaries(spark, count):
    df = houses(
        spark, *[{"house_id": f"{i} ", "address": "я" * 40_000} for i in range(count)]
    )
    with databases.embedded_database(spark) as database:
        databases.load_table(houses(spark, {"house_id": "old"}), database, "houses")
        assert (
            databases.load_table(df.coalesce(1), database, "houses", batch_rows=10)
            == count
        )
        assert_same_rows(databases.read_table(spark, database, "houses"), df)


def test_jdbc_load_preserves_schema_and_fails_on_rejected_batch(spark):
    with databases.embedded_database(spark) as database:
        int_column_writer = spark.range(1).write.option(
            "createTableColumnTypes", "id INT"
        )
        int_column_writer.jdbc(database.url, "numbers")
        with pytest.raises(Exception, match="outside the range"):
            databases.load_table(spark.range(2**40, 2**40 + 3), database, "numbers")


def test_jdbc_load_is_retried_after_duplicate_inserts(spark, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    append_counter = itertools.count()

    def duplicate_first_append(writer, url, table, mode, options):
        for _ in range(2 if mode == "append" and next(append_counter) == 0 else 1):
            original_jdbc(writer, url, table, mode, options)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_append)
    with databases.embedded_database(spark) as database:
        assert (
            databases.load_table(houses(spark, {"house_id": "a"}), database, "houses")
            == 1
        )
        assert ids(databases.read_table(spark, database, "houses")) == ["a"]
    assert next(append_counter) == 2


def test_jdbc_read_balances_skewed_and_null_values_across_partitions(spark):
    longitudes = [37.5] * 200 + [None] * 200 + [1e300, -180.0, 180.0]
    rows = [
        {"longitude": longitude, "square": float(i)}
        for i, longitude in enumerate(longitudes)
    ]
    with databases.embedded_database(spark) as database:
        databases.load_table(houses(spark, *rows), database, "houses")
        result_df = databases.read_table(spark, database, "houses")
        assert_same_rows(result_df, houses(spark, *rows))
        assert get_largest_partition_fraction(result_df) < 0.3


def test_scratch_data_uses_checkpoint_dir_and_is_removed_on_scope_exit(spark):
    unscoped_dir = local(workspace.scratch_folder(spark, "test"))
    checkpoints = set(unscoped_dir.parent.glob("*/rdd-*"))
    with workspace.scratch_scope():
        scoped_dir = local(workspace.scratch_folder(spark, "test"))
        assert scoped_dir.is_dir()
        workspace.checkpoint_rows(spark.range(3))
        assert set(unscoped_dir.parent.glob("*/rdd-*")) > checkpoints
    assert unscoped_dir.is_dir() and not scoped_dir.exists()
    assert set(unscoped_dir.parent.glob("*/rdd-*")) == checkpoints
    assert unscoped_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
