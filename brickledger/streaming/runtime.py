"""Helpers for starting streaming queries and replaying a stored table through them.

A *step* is the number of micro-batches applied so far. Each batch's output is versioned by its
step and derived from the previous step, so retrying a batch after a crash is idempotent.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from brickledger.sources.folders import watch_parquet
from brickledger.sources.storage import StoragePath
from brickledger.workspace import scratch_folder, scratch_scope

# Number of its own output versions a stream retains, for readers still using an older one.
KEPT_VERSIONS = 5

# Late changes must not be dropped, so there is no watermark and state has to be stored on disk.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_appending(stream_df: DataFrame, output_dir: str, name: str) -> StreamingQuery:
    """Append a stream to the Parquet table ``output_dir/name``. Read it with ``read_appended``.

    The file sink's metadata log hides files from uncommitted batches and skips batches that are
    already committed, so readers see every row exactly once.
    """
    return _stream_writer(stream_df, output_dir, name).start(
        f"{output_dir}/{name}", "parquet"
    )


def read_appended(
    spark: SparkSession, output_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read the rows of all batches committed by ``start_appending``."""
    return spark.read.schema(schema).parquet(f"{output_dir}/{name}")


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    name: str,
    output_mode: str = "update",
) -> StreamingQuery:
    """Pass each micro-batch and its 1-based step to ``process_batch``, which must be idempotent."""

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id + 1)

    spark = stream_df.sparkSession
    # AQE never coalesces state partitions, so Spark's default of 200 is a poor fit.
    defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    if output_mode != "complete":
        defaults |= _ROCKSDB_STATE_SETTINGS
    with _with_default_settings(spark, defaults):
        return (
            _stream_writer(stream_df, output_dir, name)
            .outputMode(output_mode)
            .foreachBatch(run_batch)
            .start()
        )


def process_all_available(queries: Sequence[StreamingQuery]) -> None:
    """Block until the queries have processed all available input."""
    for query in queries:
        query.processAllAvailable()


@contextmanager
def running(queries: Sequence[StreamingQuery]) -> Iterator[Sequence[StreamingQuery]]:
    """Stop the queries when the block exits, even on error. Their checkpoints are preserved."""
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


def replay(
    df: DataFrame,
    start_queries: Callable[[DataFrame], Sequence[StreamingQuery]],
    batches_per_run: Sequence[int] = (2, 1),
) -> None:
    """Replay a static DataFrame through a streaming job, for a backfill or a test run.

    Rows are split round-robin into ``sum(batches_per_run)`` batches, so they arrive out of order.
    The job is stopped after each run and resumes from its checkpoint.
    """
    spark = df.sparkSession
    replay_dir = StoragePath(spark, scratch_folder(spark, "replay"))
    staging_dir = replay_dir / "waiting"
    source_dir = replay_dir / "inbox"
    batch_index = F.pmod(F.monotonically_increasing_id(), F.lit(sum(batches_per_run)))
    df.withColumn("batch", batch_index).write.parquet(
        str(staging_dir), partitionBy="batch"
    )
    source_dir.make_folder()
    pending_batches = staging_dir.names()
    for num_batches in batches_per_run:
        current_batches = pending_batches[:num_batches]
        pending_batches = pending_batches[num_batches:]
        with running(
            start_queries(watch_parquet(spark, str(source_dir), df.schema))
        ) as queries:
            for batch_name in current_batches:
                (staging_dir / batch_name).move_to(source_dir / batch_name)
                process_all_available(queries)
            process_all_available(queries)
    replay_dir.remove()


def _stream_writer(
    stream_df: DataFrame, output_dir: str, name: str
) -> DataStreamWriter:
    return stream_df.writeStream.option(
        "checkpointLocation", f"{output_dir}/progress/{name}"
    )


@contextmanager
def _with_default_settings(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
