"""Log job metrics and write them to a small JSON file for monitoring."""

import json
import logging
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from brickledger.sources.storage import StoragePath
from brickledger.workspace import scratch_folder

log = logging.getLogger(__name__)

# Spark config key for the folder where built-in queries write their summaries.
QUERY_OUTPUT_SETTING = "spark.brickledger.query.output"


def write_job_summary(
    spark: SparkSession, output: str, job_name: str, metrics: Mapping[str, object]
) -> None:
    """Log a finished job's metrics and overwrite ``output/summaries/<job_name>.json`` with them."""
    log.info("Finished %s: %s", job_name, metrics)
    summary = {
        "finished_at": datetime.now(UTC).isoformat(timespec="seconds"),
        **metrics,
    }
    StoragePath(spark, f"{output}/summaries/{job_name}.json").write(
        json.dumps(summary).encode()
    )


def write_query_summary(
    spark: SparkSession, query_name: str, metrics: Mapping[str, object]
) -> None:
    """Write a built-in query's summary to the configured folder, or to scratch space if unset."""
    output = spark.conf.get(QUERY_OUTPUT_SETTING, None) or scratch_folder(
        spark, "summary"
    )
    write_job_summary(spark, output, query_name, metrics)
