"""End-to-end tests that run CLI commands in typical workflows."""

import pytest

from brickledger import catalogue
from brickledger.cli import main
from brickledger.jobs.stages import StageFailed
from brickledger.sources import databases
from brickledger.sources.tables import Table, house_table
from brickledger.streaming import ingest, monitors
from tests.support.frames import (
    HEADER,
    make_change,
    make_csv_record,
    make_export_line,
    feed,
    houses,
    ids,
    raw_rows,
)


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@name`` to ``tmp_path/name`` and returns stdout."""
    (tmp_path / "csv").mkdir()
    records = [
        make_csv_record(house_id=f"h{i}", region="Юг", square=f"{i}00") for i in (1, 2)
    ]
    (tmp_path / "csv" / "register.csv").write_bytes(
        "\n".join([HEADER, *records]).encode("utf-16")
    )

    def run(command_line, *extra_args):
        main(
            [
                arg.replace("@", f"{tmp_path}/")
                for arg in (*command_line.split(), *extra_args)
            ]
        )
        return capsys.readouterr().out

    return run


def read_first_column(path):
    return [line.split("\t")[0] for line in path.read_text().splitlines()[1:]]


def test_pipeline_prints_reports_and_creates_usable_table(spark, command, tmp_path):
    stdout = command("run @csv @houses @out")
    assert all(
        word in stdout for word in ("total_rows", "top_regions", "decades", "|h2 ")
    )

    sql = "SELECT house_id FROM {table} WHERE square > :least"
    command("sql --parameter least=150 --order-by house_id @houses", sql, "@answer.tsv")
    assert (tmp_path / "answer.tsv").read_text() == "place\thouse_id\n1\th2\n"

    feed(spark, make_change(1, "h1", "delete"), make_change(2, "h3")).write.parquet(
        f"{tmp_path}/feed"
    )
    command("merge @feed @houses @out")
    command("register @houses houses_from_command")
    assert ids(spark.table("houses_from_command")) == ["h2", "h3"]
    assert len(command("superseded @houses").splitlines()) == 1

    with databases.embedded_database(spark) as database:
        command(f"load-database @houses {database.url} houses --connections 2")
        assert ids(databases.read_table(spark, database, "houses")) == ["h2", "h3"]
        command(f"top-in-database {database.url} houses @asked.tsv --above 100")
    assert read_first_column(tmp_path / "asked.tsv") == ["h2"]


def test_tasks_run_individually(spark, command, tmp_path):
    command("analyze @csv @out")
    command("load @out/export @houses @out --strict")
    command("verify @out/export @houses")
    with pytest.raises(SystemExit, match="1 regions"):
        command("verify @csv @houses")
    command("top-houses @houses @top.tsv --above 100")
    assert read_first_column(tmp_path / "top.tsv") == ["h2"]

    command("dump @houses @dump")
    command("load-regions @dump @by-region @out")
    [region] = Table(spark, f"{tmp_path}/out/regions").read().collect()
    assert region[:3] == ("Юг", "added", 2)


def test_auxiliary_jobs_publish_tables(spark, command, tmp_path):
    def read_ids(table_name):
        return ids(Table(spark, f"{tmp_path}/{table_name}").read())

    command("load-complete @csv @complete @out")
    assert (read_ids("complete"), read_ids("out/quarantine")) == ([], ["h1", "h2"])
    command("reload @csv @houses @run")
    command("top-by-region @houses @out --count 1")
    assert read_ids("out/listings") == ["h2"]
    feed(spark, make_change(1, "h1"), make_change(2, "h1")).write.parquet(
        f"{tmp_path}/feed"
    )
    command("history @feed @out")
    assert read_ids("out/history") == ["h1", "h1"]
    command("master @csv @out")
    assert read_ids("out/master") == ["h1", "h2"]


def test_rejects_delivery_without_usable_files_unless_allowed(spark, command, tmp_path):
    table = house_table(spark, f"{tmp_path}/houses")
    table.replace(houses(spark, {"house_id": "earlier"}))
    (tmp_path / "csv" / "register.csv").write_bytes(f"{HEADER}\nЮг".encode("cp1251"))
    with pytest.raises(StageFailed, match="None of the 1 files"):
        command("run @csv @houses @out")
    assert ids(table.read()) == ["earlier"]
    command("run @csv @houses @out --allow-empty --years 1900 2030")
    assert table.read().isEmpty()


def test_sample_can_be_reloaded_and_queried(spark, command, tmp_path):
    command("sample @csv @out --one-in 1")
    command("reload @out/sample @houses @run")
    assert ids(house_table(spark, f"{tmp_path}/houses").read()) == ["h1", "h2"]
    command("convert @out/sample @data")
    assert "|Юг " in command("query top_regions @data")
    command("query clean_houses @data --save-to @clean")
    assert ids(spark.read.parquet(f"{tmp_path}/clean")) == ["h1", "h2"]


def test_watch_once_processes_available_files(spark, command, tmp_path):
    command("watch files @csv @files --once")
    assert ids(ingest.delivered_houses(spark, f"{tmp_path}/files").read()) == [
        "h1",
        "h2",
    ]

    feed(spark, make_change(1, "h3", square="150")).write.parquet(f"{tmp_path}/feed")
    command("watch changes @feed @live --once --start-from @files/houses")
    assert read_first_column(tmp_path / "live" / "top_houses.tsv") == ["h2", "h3", "h1"]
    command("snapshot @live @houses")
    assert ids(house_table(spark, f"{tmp_path}/houses").read()) == ["h1", "h2", "h3"]
    with pytest.raises(FileNotFoundError):
        command("snapshot @csv @houses")

    raw_rows(spark, {"region": "Юг"}).write.parquet(f"{tmp_path}/rows")
    command("watch rows @rows @live --once")
    assert (
        monitors.region_reports(spark, f"{tmp_path}/live").read().first().region == "Юг"
    )

    (tmp_path / "tsv").mkdir()
    (tmp_path / "tsv" / "part").write_text(make_export_line(house_id="h4"))
    command("watch export @tsv @lines --once")
    assert ids(spark.read.parquet(f"{tmp_path}/lines/houses")) == ["h4"]


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    stdout = capsys.readouterr().out
    assert all(
        catalogue.get_query_description(query) in stdout
        for query in catalogue.all_queries().values()
    )
