"""Publish a small sample of the register to share as test data."""

from pyspark.sql import DataFrame, SparkSession

from brickledger.operators.sampling import stratified_sample
from brickledger.sources import datasets, deliveries
from brickledger.workspace import scratch_folder, staged

SAMPLE_ONE_IN = 100
SEED = 42


def publish_sample(
    raw_df: DataFrame, path: str, one_in: int = SAMPLE_ONE_IN, seed: int = SEED
) -> DataFrame:
    """Sample one in ``one_in`` raw rows per region, write them as CSV, and return the sample.

    The files are valid input for any job that reads a delivery.
    """
    sample_df = staged(stratified_sample(raw_df, ["region"], one_in, seed))
    deliveries.write_delivery(sample_df, path)
    return sample_df


def region_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% stratified sample of the raw register, covering every region."""
    return publish_sample(
        datasets.register_rows(spark, data_dir), scratch_folder(spark, "sample")
    )
