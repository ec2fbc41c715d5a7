"""Micro-batch streaming tests covering stale changes, restarts and batch replay after a crash."""

import itertools
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brickledger.operators.changes import clean_changes, get_latest_changes
from brickledger.schema import HOUSE_SCHEMA, RAW_SCHEMA
from brickledger.sources import folders
from brickledger.sources.datasets import CHANGE_SCHEMA
from brickledger.sources.tables import COMPACTION_FOLDER_THRESHOLD, Table
from brickledger.streaming import (
    corrections,
    decades,
    ingest,
    live_reports,
    monitors,
    runtime,
)
from tests.support.awkward_tables import write_delivery_with_invalid_files
from tests.support.compare import assert_same_rows
from tests.support.frames import (
    HEADER,
    make_arrow_table,
    make_change,
    make_csv_record,
    make_export_line,
    feed,
    houses,
    ids,
)
from tests.support.sessions import with_read_counter


class StreamingInputDirectory:
    """A streaming source directory to which tests add files by atomic rename."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.path = base_dir / "inbox"
        self.output = str(base_dir / "output")
        self._draft = base_dir / "draft"
        self._numbers = itertools.count()
        self._progress = base_dir / "output" / "progress"
        self.path.mkdir()

    def stream(self, schema):
        return folders.watch_parquet(self.spark, str(self.path), schema)

    def put_rows(self, schema, *rows):
        pq.write_table(make_arrow_table(schema, rows), self._draft)
        self.put_bytes(self._draft.read_bytes())

    def put_bytes(self, content):
        self._draft.write_bytes(content)
        self._draft.rename(self.path / f"file-{next(self._numbers)}")

    def forget_last_batch(self):
        """Delete each checkpoint's latest commit to simulate a crash between write and commit."""
        for commits_dir in self._progress.glob("*/commits"):
            last_batch_id = max(
                int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
            )
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamingInputDirectory(spark, tmp_path)


def run_once(queries):
    with runtime.running(queries):
        runtime.process_all_available(queries)


def test_files_load_exactly_once_on_batch_replay(spark, inbox):
    content = f"{HEADER}\n{make_csv_record(house_id='1')}".encode("utf-16")
    for delivery in ([content], [content, b"name\nvalue"]):
        for file in delivery:
            inbox.put_bytes(file)
        run_once(ingest.start_folder_load(spark, str(inbox.path), inbox.output))
        inbox.forget_last_batch()
    run_once(ingest.start_folder_load(spark, str(inbox.path), inbox.output))
    assert ids(ingest.delivered_houses(spark, inbox.output).read()) == ["1", "1"]
    assert Table(spark, f"{inbox.output}/unusable_files").read().count() == 1


def test_lines_load_exactly_once_on_batch_replay(spark, inbox):
    for house_id in "ab":
        inbox.put_bytes(f"{make_export_line(house_id=house_id)}\ncut\n".encode())
        run_once(
            ingest.start_export_load(
                folders.watch_text(spark, str(inbox.path)), inbox.output
            )
        )
        inbox.forget_last_batch()
    assert ids(spark.read.parquet(f"{inbox.output}/houses")) == ["a", "b"]
    rejected_df = spark.read.parquet(f"{inbox.output}/rejected_lines")
    assert_same_rows(rejected_df, [("file-0", 1, "cut"), ("file-1", 1, "cut")])


def test_redelivered_change_is_deduplicated_across_batches_and_crashes(spark, inbox):
    first = make_change(1, "a", maintenance_year="1990")
    second = make_change(2, None, "delete")
    for batch, expected_row in [
        ([first, first], (1, 0, 0, 0, 1)),
        ([first, second], (1, 1, 1, 0, 1)),
    ]:
        inbox.put_rows(CHANGE_SCHEMA, *batch)
        run_once(
            monitors.start_daily_quality(inbox.stream(CHANGE_SCHEMA), inbox.output)
        )
        inbox.forget_last_batch()
        published_df = monitors.daily_quality(spark, inbox.output).read()
        assert_same_rows(published_df.drop("changed_day"), [expected_row])


def test_region_report_is_published_after_each_batch(spark, inbox):
    south = {"region": "Юг", "house_id": "2", "square": "5"}
    north = {"region": "Север"}
    steps = [
        ([south], [("Юг", 1, "2")]),
        ([north, north], [("Север", 1, None), ("Юг", 2, "2")]),
    ]
    queries = monitors.start_region_reports(inbox.stream(RAW_SCHEMA), inbox.output)
    with runtime.running(queries):
        for batch, expected_rows in steps:
            inbox.put_rows(RAW_SCHEMA, *batch)
            runtime.process_all_available(queries)
            report_df = monitors.region_reports(spark, inbox.output).read()
            assert_same_rows(
                report_df.select("region", "place", "largest_house_id"), expected_rows
            )


def test_table_and_reports_reflect_corrections_across_compaction_and_crash(
    spark, inbox, tmp_path
):
    areas = [
        ("a", 900.0),
        ("a", 900.0),
        ("b", 800.0),
        ("c", 700.0),
        ("d", 600.0),
        ("e", 500.0),
    ]
    stored_rows = [
        {"house_id": house_id, "square": area, "maintenance_year": 1955}
        for house_id, area in areas
    ]
    pq.write_table(make_arrow_table(HOUSE_SCHEMA, stored_rows), tmp_path / "stored")

    @contextmanager
    def run_streams():
        table = corrections.LiveTable(
            spark, inbox.output, f"{tmp_path}/stored", fold_bytes=9000
        )
        histogram = decades.LiveHistogram(table.read(), inbox.output)
        top_houses = live_reports.LiveTopHouses(table, count=2, reserve=3)
        stream = inbox.stream(CHANGE_SCHEMA)
        queries = [
            *corrections.start_corrections(stream, table, [top_houses]),
            *histogram.start(stream),
        ]

        def apply_batch(*changes):
            inbox.put_rows(CHANGE_SCHEMA, *changes)
            runtime.process_all_available(queries)
            top_ids = "".join(
                row.house_id for row in top_houses.read().orderBy("place").collect()
            )
            decade_counts = {row.decade: row[1:] for row in histogram.read().collect()}
            return "".join(ids(table.read())), top_ids, decade_counts

        with runtime.running(queries):
            yield apply_batch

    with run_streams() as apply_batch:
        assert apply_batch(make_change(10, "a", "delete"), make_change(11, None)) == (
            "bcde",
            "bc",
            {1950: (4, -2)},
        )
        area_reduction = make_change(12, "b", square="70", maintenance_year="2001")
        assert apply_batch(area_reduction) == (
            "bcde",
            "cd",
            {1950: (3, -3), 2000: (1, 1)},
        )
    inbox.forget_last_batch()
    with run_streams() as apply_batch:
        stale_changes = [
            make_change(1, "a", square="999"),
            make_change(2, "b", "delete"),
            area_reduction,
        ]
        assert apply_batch(*stale_changes) == (
            "bcde",
            "cd",
            {1950: (3, -3), 2000: (1, 1)},
        )
        reinsertion = make_change(20, "a", square="650", maintenance_year="1950")
        assert apply_batch(reinsertion, make_change(21, "b", "delete")) == (
            "acde",
            "ca",
            {1950: (4, -2)},
        )
    quarantined_df = spark.read.parquet(f"{inbox.output}/changes_without_id")
    assert_same_rows(quarantined_df.select("change_id"), [(11,)])
    assert 1 < len(Table(spark, f"{inbox.output}/folded_houses").versions.numbers()) < 5


def test_small_batches_avoid_base_table_rewrite_and_bound_folder_count(
    spark, tmp_path, data_root
):
    stored_path = str(data_root / "sf0.1" / "stored_houses.parquet")
    table = corrections.LiveTable(spark, str(tmp_path), stored_path, fold_bytes=0)
    latest_change_df = get_latest_changes(
        clean_changes(feed(spark, make_change(1, "new")))
    ).checkpoint()
    for step in range(1, 26):
        table.apply(latest_change_df.withColumn("house_id", F.lit(f"new {step}")), step)
    assert Table(spark, f"{tmp_path}/folded_houses").versions.numbers() == [0]
    assert (
        len(Table(spark, f"{tmp_path}/pending_changes").versions.folders())
        <= COMPACTION_FOLDER_THRESHOLD
    )
    assert table.read().count() == spark.read.parquet(stored_path).count() + 25


def test_histogram_reads_the_stored_table_once(spark, inbox):
    rows = [
        {"house_id": house_id, "maintenance_year": 1955}
        for house_id in ("a", "a", "b", None)
    ]
    stored_df, get_read_count = with_read_counter(
        houses(spark, *rows, {"house_id": "a"})
    )
    for change_id, house_id in enumerate("ab"):
        histogram = decades.LiveHistogram(stored_df, inbox.output)
        inbox.put_rows(
            CHANGE_SCHEMA, make_change(change_id, house_id, maintenance_year="2001")
        )
        run_once(histogram.start(inbox.stream(CHANGE_SCHEMA)))
    assert_same_rows(histogram.read(), [(1950, 1, -3), (2000, 2, 2)])
    assert get_read_count() == 1


def test_each_input_file_is_loaded_or_reported_exactly_once(spark, inbox):
    expected_rejects = write_delivery_with_invalid_files(inbox.path)
    for _ in range(2):
        inbox.put_bytes(HEADER.encode())
        run_once(ingest.start_folder_load(spark, str(inbox.path), inbox.output))
    assert ids(ingest.delivered_houses(spark, inbox.output).read()) == [
        "a.csv",
        "north/k=v/b.csv",
    ]
    rejected_df = Table(spark, f"{inbox.output}/unusable_files").read()
    relative_path = F.substring_index("file_name", "inbox/", -1)
    assert_same_rows(rejected_df.select(relative_path, "reason"), expected_rejects)


def test_streams_do_not_leak_session_config_or_active_queries(spark, inbox):
    original_conf = spark.conf.getAll
    run_once(monitors.start_daily_quality(inbox.stream(CHANGE_SCHEMA), inbox.output))
    assert spark.conf.getAll == original_conf and not spark.streams.active
