"""End-to-end pipelines: CSV ingestion through to the result file, and a resumable reload."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickledger.jobs.analysis import AnalysisResult, analyze, stage_delivery
from brickledger.jobs.exporting import export_houses
from brickledger.jobs.loading import load_export, table_of_stored_houses
from brickledger.jobs.results import TOP_HOUSES_FILE, save_top_houses
from brickledger.jobs.stages import stage
from brickledger.jobs.summaries import write_job_summary
from brickledger.operators.cleaning import clean
from brickledger.operators.grouping import row_count
from brickledger.schema import VALID_YEARS
from brickledger.sources import datasets
from brickledger.sources.storage import StoragePath
from brickledger.sources.tables import Table, house_table
from brickledger.workspace import scratch_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RegisterPipelineResult:
    """Result of a full pipeline run. ``top_houses`` is read back from the result file."""

    analysis: AnalysisResult
    rows_loaded: int
    top_houses: DataFrame


def run_register(
    spark: SparkSession,
    source: str,
    table_path: str,
    output: str,
    skip_padding: bool = False,
    allow_empty: bool = False,
    valid_years: tuple[int, int] = VALID_YEARS,
) -> RegisterPipelineResult:
    """Validate the CSV files in ``source`` and write the reports, export, table and result file.

    The stages are read, reports, export, load and result. The first failure raises
    ``StageFailed``, so the table is only modified after reports and export succeed. A delivery
    with no usable files fails the read stage unless ``allow_empty`` is set.

    The pipeline is idempotent and drops no rows. The table is loaded directly from the cleaned
    rows rather than from the export.
    """
    delivery = stage_delivery(spark, source, output, skip_padding, allow_empty)
    analysis = analyze(delivery, output, valid_years)
    table = house_table(spark, table_path)
    with stage("load"):
        rows_loaded = table.create_if_absent().replace(delivery.rows)
        write_job_summary(spark, output, "load", {"rows_loaded": rows_loaded})
    with stage("result"):
        return RegisterPipelineResult(
            analysis, rows_loaded, save_top_houses(table, f"{output}/{TOP_HOUSES_FILE}")
        )


def reload_through_export(
    read_raw: Callable[[], DataFrame],
    table: Table,
    run_folder: str,
    stop_after: str | None = None,
) -> list[str]:
    """Clean and export the register, load the table from the export, and return the stages run.

    Each stage writes a marker to ``run_folder`` only on completion. Rerunning with the same
    folder, after a crash or a ``stop_after``, skips the completed stages. Use a separate folder
    for each new edition of the register.
    """
    spark = table.spark
    export_path = f"{run_folder}/export"
    stages = {
        "export": lambda: export_houses(clean(read_raw()), export_path),
        "load": lambda: load_export(spark, export_path, table, run_folder),
    }
    if stop_after not in (None, *stages):
        raise ValueError(
            f"There is no stage {stop_after!r}; the stages are {list(stages)}"
        )
    executed_stages = []
    for name, run_stage in stages.items():
        marker = StoragePath(spark, run_folder) / "finished_stages" / name
        if marker.exists():
            log.info("Stage %s is already finished: %s", name, marker.read_text())
        else:
            marker.write(repr(run_stage()).encode())
            executed_stages.append(name)
        if name == stop_after:
            break
    return executed_stages


def register_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the delivered files and return the 25 largest buildings."""
    scratch_dir = scratch_folder(spark, "register")
    source = datasets.table_path(data_dir, "register_files")
    return run_register(
        spark, source, f"{scratch_dir}/houses", scratch_dir, allow_empty=True
    ).top_houses


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a reload after the export stage, resume it, and aggregate the table by region."""
    scratch_dir = scratch_folder(spark, "reload")
    table = table_of_stored_houses(spark, data_dir, scratch_dir)
    read_raw = partial(datasets.register_rows, spark, data_dir)
    reload_through_export(read_raw, table, f"{scratch_dir}/run", stop_after="export")
    reload_through_export(read_raw, table, f"{scratch_dir}/run")
    return (
        table.read()
        .groupBy("region")
        .agg(
            row_count(),
            F.count_distinct("house_id").alias("house_ids"),
            F.sum("square").alias("total_square"),
        )
    )
