"""Analysis job: read the register files, count invalid rows, build reports and export the rows."""

from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickledger.jobs.exporting import export_houses
from brickledger.jobs.intake import Delivery, ingest_delivery
from brickledger.jobs.stages import stage
from brickledger.jobs.summaries import write_job_summary
from brickledger.operators.cleaning import clean_and_flag_empty
from brickledger.operators.running import with_row_number
from brickledger.plans import reports
from brickledger.plans.quality import quality_counts
from brickledger.schema import VALID_YEARS
from brickledger.session import run_concurrently
from brickledger.sources import datasets
from brickledger.sources.tables import publish_and_read
from brickledger.workspace import scratch_folder

# All reports share one table. Columns that a report does not use are null.
REPORT_COLUMNS = {
    "report": "string",
    "place": "int",
    "region": "string",
    "locality_name": "string",
    "build_year": "int",
    "figure": "double",
    "median_year": "int",
}

MAX_PREVIEW_ROWS = 100

_QUALITY_REPORTS = ["total_rows", "empty_rows", "invalid_years"]

# Row limit and select expressions for each report preview.
_AREA_COLUMNS = ("region", "locality_name", "figure AS square", "build_year")
_PREVIEWS = {
    "total_rows": (1, ["bigint(figure) AS total_rows"]),
    "empty_rows": (1, ["bigint(figure) AS empty_rows"]),
    "invalid_years": (1, ["bigint(figure) AS invalid_years"]),
    "year_stats": (1, ["figure AS avg_year", "median_year"]),
    "top_regions": (reports.TOP_GROUPS, ["region", "bigint(figure) AS row_count"]),
    "top_localities": (
        reports.TOP_GROUPS,
        ["locality_name", "bigint(figure) AS row_count"],
    ),
    "largest": (reports.PREVIEW_LINES, _AREA_COLUMNS),
    "smallest": (reports.PREVIEW_LINES, _AREA_COLUMNS),
    "decades": (
        MAX_PREVIEW_ROWS,
        ["build_year AS decade", "bigint(figure) AS row_count"],
    ),
}


@dataclass(frozen=True)
class AnalysisCounts:
    """Data quality and export metrics. A row can count as both empty and having an invalid year."""

    total_rows: int
    empty_rows: int
    invalid_years: int
    unusable_files: int
    rows_exported: int
    bytes_exported: int


@dataclass(frozen=True)
class AnalysisResult:
    """The published report lines and the job's metrics."""

    reports: DataFrame
    counts: AnalysisCounts


def stage_delivery(
    spark: SparkSession,
    source_path: str,
    output_dir: str,
    skip_padding: bool = False,
    allow_empty: bool = False,
) -> Delivery:
    """Run ``ingest_delivery`` as the ``read`` stage, cleaning cells and flagging empty rows."""
    with stage("read"):
        return ingest_delivery(
            spark,
            source_path,
            output_dir,
            clean_and_flag_empty,
            skip_padding,
            allow_empty,
        )


def analyze(
    delivery: Delivery, output_dir: str, valid_years: tuple[int, int] = VALID_YEARS
) -> AnalysisResult:
    """Publish a staged delivery's ``reports`` and then its ``export`` under ``output_dir``."""
    spark = delivery.rows.sparkSession
    houses = delivery.rows
    with stage("reports"):
        report_lines = publish_and_read(
            build_report_lines(houses, valid_years), f"{output_dir}/reports"
        )
    with stage("export"):
        export = export_houses(houses, f"{output_dir}/export")
    quality_rows = report_lines.filter(F.col("report").isin(_QUALITY_REPORTS)).collect()
    counts = AnalysisCounts(
        **{row.report: int(row.figure) for row in quality_rows},
        unusable_files=delivery.unusable_files,
        rows_exported=export.rows,
        bytes_exported=export.bytes,
    )
    write_job_summary(spark, output_dir, "analysis", asdict(counts))
    return AnalysisResult(report_lines, counts)


def build_report_lines(
    houses: DataFrame, valid_years: tuple[int, int] = VALID_YEARS
) -> DataFrame:
    """Union the three quality counts and six reports for rows from ``clean_and_flag_empty``."""
    year_stats, extremes, decades = run_concurrently(
        houses.sparkSession,
        lambda: reports.year_statistics(houses),
        lambda: with_row_number(reports.extreme_houses(houses), ["region"]),
        lambda: with_row_number(reports.count_decades(houses), ["decade"]),
    )
    quality_metrics = houses.agg(*quality_counts(valid_years))
    counts = quality_metrics.unpivot([], _QUALITY_REPORTS, "report", "figure")
    top_regions = reports.top_groups(houses, ["region"])
    top_localities = reports.top_groups(houses, ["locality_name"])
    report_dfs = [
        _to_report_schema(counts, place="1"),
        _to_report_schema(
            year_stats, report="'year_stats'", place="1", figure="avg_year"
        ),
        _to_report_schema(top_regions, report="'top_regions'", figure="row_count"),
        _to_report_schema(
            top_localities, report="'top_localities'", figure="row_count"
        ),
        _to_report_schema(
            reports.area_report_lines(extremes),
            build_year="maintenance_year",
            figure="square",
        ),
        _to_report_schema(
            decades, report="'decades'", build_year="decade", figure="row_count"
        ),
    ]
    return reduce(DataFrame.union, report_dfs)


def report_previews(report_lines: DataFrame) -> dict[str, DataFrame]:
    """Return the first rows of each published report, with only the columns it uses."""
    return {
        name: report_lines.filter(F.col("report") == name)
        .orderBy("place")
        .limit(max_rows)
        .selectExpr(*exprs)
        for name, (max_rows, exprs) in _PREVIEWS.items()
    }


def register_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse and export the delivered files, and return one row per report line."""
    source_path = datasets.table_path(data_dir, "register_files")
    output_dir = scratch_folder(spark, "analysis")
    return analyze(
        stage_delivery(spark, source_path, output_dir, allow_empty=True), output_dir
    ).reports


def _to_report_schema(df: DataFrame, **expressions: str) -> DataFrame:
    """Select each of ``REPORT_COLUMNS`` from a SQL expression, a same-named column, or null."""
    column_exprs = {name: name for name in df.columns} | expressions
    return df.selectExpr(
        *[
            f"CAST({column_exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
            for name, data_type in REPORT_COLUMNS.items()
        ]
    )
