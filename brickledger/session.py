"""SparkSession setup, plus helpers for concurrent actions and expression caching."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import lru_cache, wraps

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results; every job also runs in a caller-provided session.
_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session for the register's jobs. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("brickledger").config(
        map=_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    This keeps the cluster busy while one action finishes a low-parallelism final stage. Waits for
    all actions to complete and raises the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        make_inheritable = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, make_inheritable(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def built_once(build: Callable) -> Callable:
    """Memoize the column expressions returned by ``build`` for the lifetime of the SparkContext.

    Every ``Column`` operation is a JVM call, so building a wide projection takes longer than
    running a small batch.
    """
    cached_build = lru_cache(maxsize=16)(lambda _context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))
