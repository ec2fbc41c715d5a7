"""The ``brickledger`` CLI, with one subcommand per schedulable job."""

import argparse
import json
import logging
import os
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brickledger import catalogue
from brickledger.jobs import (
    analysis,
    chains,
    exporting,
    intake,
    loading,
    mastering,
    merging,
    results,
    sharing,
)
from brickledger.operators.cleaning import clean
from brickledger.plans.editions import reconcile, build_version_history
from brickledger.plans.reports import TOP_HOUSES
from brickledger.schema import COLUMNS, LARGE_AREA_THRESHOLD, RAW_SCHEMA, VALID_YEARS
from brickledger.session import build_session
from brickledger.sources import databases, datasets, exports, folders, tables
from brickledger.sources.versions import VersionedFolder
from brickledger.streaming import (
    corrections,
    decades,
    ingest,
    live_reports,
    monitors,
    runtime,
)
from brickledger.workspace import staged

log = logging.getLogger(__name__)

# Keep the password off the command line, where other users of the machine could read it.
PASSWORD_ENV_VAR = "BRICKLEDGER_JDBC_PASSWORD"

Arguments = argparse.Namespace


def run(spark: SparkSession, args: Arguments) -> None:
    """Run the full pipeline on CSV files: validate, report, export, load and save the result."""
    result = chains.run_register(
        spark,
        args.source,
        args.table,
        args.output,
        args.skip_padding,
        args.allow_empty,
        args.years,
    )
    _print_reports(result.analysis.reports)
    _print_table("top_houses", result.top_houses, TOP_HOUSES)


def analyze(spark: SparkSession, args: Arguments) -> None:
    """Validate and report on CSV files, and export the cleaned rows."""
    delivery = analysis.stage_delivery(
        spark, args.source, args.output, args.skip_padding, args.allow_empty
    )
    _print_reports(analysis.analyze(delivery, args.output, args.years).reports)


def load(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the table with the rows of an export."""
    load_export = loading.load_export_strictly if args.strict else loading.load_export
    load_export(spark, args.export, tables.house_table(spark, args.table), args.output)


def load_complete(spark: SparkSession, args: Arguments) -> None:
    """Load CSV rows that have all required values, and quarantine the rest."""
    houses = clean(intake.read_delivery(spark, args.source, args.output))
    loading.load_complete_rows(
        houses, tables.house_table(spark, args.table), args.output
    )


def load_regions(spark: SparkSession, args: Arguments) -> None:
    """Overwrite only the regions present in an export, in a table partitioned by region."""
    table = tables.house_table_by_region(spark, args.table)
    regions = loading.reload_regions(spark, args.export, table, args.output)
    tables.publish(regions, f"{args.output}/regions")


def load_database(spark: SparkSession, args: Arguments) -> None:
    """Clear a SQL database table and load the register table into it."""
    houses = tables.house_table(spark, args.table).read()
    database = _database_from_args(args)
    log.info(
        "Loaded %d rows into %s",
        databases.load_table(houses, database, args.name),
        args.name,
    )


def top_in_database(spark: SparkSession, args: Arguments) -> None:
    """Save the largest buildings in a SQL database table to a result file."""
    top_df = results.save_database_top_houses(
        spark, _database_from_args(args), args.name, args.file, args.above, args.count
    )
    _print_table("top_houses", top_df, args.count)


def master(spark: SparkSession, args: Arguments) -> None:
    """Publish one master record per building from CSV files, with an ID mapping and repair log."""
    mastering.publish_master(
        intake.read_delivery(spark, args.source, args.output), args.output
    )


def reload(spark: SparkSession, args: Arguments) -> None:
    """Export CSV files and load the export. Rerun with the same output to resume."""
    read_raw = partial(intake.read_delivery, spark, args.source, args.output)
    chains.reload_through_export(
        read_raw, tables.house_table(spark, args.table), args.output
    )


def merge(spark: SparkSession, args: Arguments) -> None:
    """Merge a Parquet change feed into the table."""
    table = tables.house_table(spark, args.table).create_if_absent()
    merging.merge_feed(_read_feed(spark, args), table, args.output)


def history(spark: SparkSession, args: Arguments) -> None:
    """Publish each building's version history from a change feed, with validity periods."""
    tables.publish_and_read(
        build_version_history(_read_feed(spark, args)), f"{args.output}/history"
    )


def verify(spark: SparkSession, args: Arguments) -> None:
    """Reconcile the table against an export's accepted lines, and fail on any mismatch."""
    source = exports.decode_lines(exports.read_export(spark, args.export))
    regions = reconcile(tables.house_table(spark, args.table).read(), source)
    mismatches = staged(regions.filter("NOT in_sync"))
    if count := mismatches.count():
        _print_table("differing regions", mismatches, args.count)
        raise SystemExit(f"{count} regions of the table differ from the export")


def dump(spark: SparkSession, args: Arguments) -> None:
    """Export the table as escaped TSV."""
    exporting.export_houses(tables.house_table(spark, args.table).read(), args.export)


def top_houses(spark: SparkSession, args: Arguments) -> None:
    """Save the table's largest buildings to a result file."""
    table = tables.house_table(spark, args.table)
    top_df = results.save_top_houses(table, args.file, args.above, args.count)
    _print_table("top_houses", top_df, args.count)


def top_by_region(spark: SparkSession, args: Arguments) -> None:
    """Publish a list of the largest buildings in each region."""
    houses = tables.house_table(spark, args.table).read()
    results.publish_region_listings(
        houses, f"{args.output}/listings", args.above, args.count
    )


def sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL query against the table and save the sorted rows to a result file."""
    table = tables.house_table(spark, args.table)
    parameters = {name: json.loads(value) for name, value in args.parameter}
    order_by = [F.expr(expression) for expression in args.order_by]
    results.save_sql_report(table, args.statement, parameters, order_by, args.file)


def register(spark: SparkSession, args: Arguments) -> None:
    """Register the table's current version in the Spark catalog under the given name."""
    tables.register_in_catalog(tables.house_table(spark, args.table), args.name)


def sample(spark: SparkSession, args: Arguments) -> None:
    """Publish a reproducible sample of CSV rows that covers every region."""
    raw_df = intake.read_delivery(spark, args.source, args.output).select(*COLUMNS)
    sharing.publish_sample(raw_df, f"{args.output}/sample", args.one_in, args.seed)


def convert(spark: SparkSession, args: Arguments) -> None:
    """Convert CSV files to Parquet to initialize a data directory for the built-in queries."""
    raw_df = intake.read_delivery(spark, args.source, args.data_dir).select(*COLUMNS)
    raw_df.write.parquet(datasets.table_path(args.data_dir, "register_rows"))


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in query on a data directory, and show or save its result."""
    result = catalogue.all_queries()[args.query](spark, args.data_dir)
    if args.save_to:
        result.write.parquet(args.save_to)
    else:
        _print_table(args.query, result, args.count)


def watch(spark: SparkSession, args: Arguments) -> None:
    """Stream files as they arrive in a directory, resuming from the last checkpoint."""
    with runtime.running(_STREAMS[args.stream](spark, args)) as queries:
        if args.once:
            runtime.process_all_available(queries)
        else:
            spark.streams.awaitAnyTermination()


def snapshot(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the table with a snapshot of the live table maintained by `watch changes`."""
    live_table = corrections.LiveTable.existing(spark, args.output)
    log.info(
        "Loaded %d rows",
        tables.house_table(spark, args.table).replace(live_table.read()),
    )


def superseded(spark: SparkSession, args: Arguments) -> None:
    """List the subdirectories of a table or output that its current version no longer uses."""
    for folder in VersionedFolder(spark, args.output).superseded():
        print(folder)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Any failure raises, so the process exits with a non-zero status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("brickledger").setLevel(logging.INFO)
    args.command(build_session(args.master, dict(args.conf)), args)


def _watch_changes(spark: SparkSession, args: Arguments) -> list[StreamingQuery]:
    feed = folders.watch_parquet(spark, args.inbox, datasets.CHANGE_SCHEMA)
    table = corrections.LiveTable(spark, args.output, holding=args.start_from)
    histogram = decades.LiveHistogram(table.read(), args.output)
    return [
        *corrections.start_corrections(
            feed, table, [live_reports.LiveTopHouses(table)]
        ),
        *histogram.start(feed),
        *monitors.start_daily_quality(feed, args.output),
    ]


def _watch_files(spark: SparkSession, args: Arguments) -> list[StreamingQuery]:
    return ingest.start_folder_load(spark, args.inbox, args.output)


def _watch_export(spark: SparkSession, args: Arguments) -> list[StreamingQuery]:
    return ingest.start_export_load(folders.watch_text(spark, args.inbox), args.output)


def _watch_rows(spark: SparkSession, args: Arguments) -> list[StreamingQuery]:
    raw_df = folders.watch_parquet(spark, args.inbox, RAW_SCHEMA)
    return monitors.start_region_reports(raw_df, args.output)


def _database_from_args(args: Arguments) -> databases.Database:
    options = dict(args.option)
    if PASSWORD_ENV_VAR in os.environ:
        options["password"] = os.environ[PASSWORD_ENV_VAR]
    return databases.Database(args.url, options, args.connections)


def _read_feed(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.read.schema(datasets.CHANGE_SCHEMA).parquet(args.feed)


def _print_reports(report_lines: DataFrame) -> None:
    for name, preview in analysis.report_previews(report_lines).items():
        _print_table(name, preview, analysis.MAX_PREVIEW_ROWS)


def _print_table(title: str, df: DataFrame, max_rows: int) -> None:
    print(title)
    df.show(max_rows, truncate=False)


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


_STREAMS = {
    "files": _watch_files,
    "export": _watch_export,
    "changes": _watch_changes,
    "rows": _watch_rows,
}

_KEY_VALUE_KWARGS = {
    "type": _pair,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}
_FLAG_KWARGS = {"action": "store_true"}

_ARGUMENTS = {
    "source": {"help": "a CSV file, a folder of them, or a .parquet table of files"},
    "export": {"help": "a folder of escaped TSV files"},
    "feed": {"help": "Parquet files of changes"},
    "table": {"help": "the folder of the register's table"},
    "output": {"help": "the folder for reports and side outputs"},
    "file": {"help": "the result file"},
    "data_dir": {"help": "a folder of Parquet tables"},
    "statement": {"help": "SQL in which {table} is the table and :name a parameter"},
    "url": {"help": f"a JDBC URL; a password is taken from {PASSWORD_ENV_VAR}"},
    "name": {"help": "the name of the table there"},
    "stream": {
        "choices": _STREAMS,
        "help": "CSV files, TSV files, or Parquet changes or rows",
    },
    "inbox": {"help": "the folder into which finished files are moved"},
    "query": {
        "choices": catalogue.all_queries(),
        "metavar": "query",
        "help": "see below",
    },
    "--skip-padding": _FLAG_KWARGS
    | {"help": "drop spaces and tabs at the start of each field"},
    "--allow-empty": _FLAG_KWARGS
    | {"help": "go on, with no rows, even if no file is usable"},
    "--years": {
        "type": int,
        "nargs": 2,
        "default": VALID_YEARS,
        "help": "first and last valid",
    },
    "--strict": _FLAG_KWARGS
    | {"help": "fail, and keep the table, if any number is unreadable"},
    "--once": _FLAG_KWARGS
    | {"help": "stop when all files that have arrived are processed"},
    "--above": {
        "type": float,
        "default": LARGE_AREA_THRESHOLD,
        "help": "the area to exceed",
    },
    "--count": {"type": int, "default": TOP_HOUSES, "help": "the rows to list"},
    "--connections": {"type": int, "default": databases.CONNECTIONS},
    "--one-in": {"type": int, "default": sharing.SAMPLE_ONE_IN},
    "--seed": {"type": int, "default": sharing.SEED},
    "--option": _KEY_VALUE_KWARGS | {"help": "a JDBC option, such as user"},
    "--parameter": _KEY_VALUE_KWARGS | {"help": "a parameter with its value in JSON"},
    "--order-by": {
        "action": "append",
        "required": True,
        "help": "an expression, ascending",
    },
    "--save-to": {"help": "a new folder for the whole result, as Parquet"},
    "--start-from": {
        "help": "the table, or Parquet data, to which the first changes apply"
    },
}

_COMMANDS: dict[Callable[[SparkSession, Arguments], None], str] = {
    run: "source table output --skip-padding --allow-empty --years",
    analyze: "source output --skip-padding --allow-empty --years",
    load: "export table output --strict",
    top_houses: "table file --above --count",
    reload: "source table output",
    load_complete: "source table output",
    load_regions: "export table output",
    load_database: "table url name --option --connections",
    top_in_database: "url name file --option --connections --above --count",
    master: "source output",
    merge: "feed table output",
    history: "feed output",
    top_by_region: "table output --above --count",
    verify: "export table --count",
    dump: "table export",
    sql: "table statement file --parameter --order-by",
    register: "table name",
    sample: "source output --one-in --seed",
    convert: "source data_dir",
    query: "query data_dir --count --save-to",
    watch: "stream inbox output --once --start-from",
    snapshot: "output table",
    superseded: "output",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "brickledger", description="Jobs for a building register."
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    parser.add_argument("--conf", help="a Spark setting", **_KEY_VALUE_KWARGS)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            epilog=_format_query_list() if command is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for name in arguments.split():
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser


def _format_query_list() -> str:
    queries = catalogue.all_queries().items()
    return "\n".join(
        f"{name}\n    {catalogue.get_query_description(function)}"
        for name, function in queries
    )
