"""Materialize intermediate results on shared storage so that they survive executor loss.

Each result gets its own subdirectory, which is deleted when the application exits.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from brickledger.sources.storage import StoragePath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    If none is configured, local mode falls back to a temporary directory. On a cluster this
    raises an error instead, because each executor would see a different directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="brickledger-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a unique scratch directory on shared storage and return its path."""
    scratch_dir = StoragePath(
        spark, f"{shared_folder(spark)}/brickledger-{label}-{uuid.uuid4().hex}"
    )
    scratch_dir.make_folder()
    _register_cleanup(scratch_dir)
    return str(scratch_dir)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch data created in the block when it exits, as long-running streams require."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage. Best when consumers read every column."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    checkpointed_df = df.select("*").checkpoint()
    # Spark creates a dedicated subdirectory for this checkpoint and would not clean it up.
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    _register_cleanup(StoragePath(spark, checkpoint_path))
    return checkpointed_df


def staged(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet in ``scratch_dir`` (a new one by default) and read it back.

    Downstream reads get column pruning, and the optimizer gets accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{scratch_dir or scratch_folder(spark, 'staged')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _register_cleanup(path: StoragePath) -> None:
    path.remove_at_exit()
    if (scope := _scope.get()) is not None:
        scope.callback(path.remove)
