"""JDBC source and sink for SQL database tables."""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, closing, contextmanager, nullcontext
from dataclasses import dataclass, field
from itertools import accumulate, groupby, pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

BATCH_ROWS = 10_000
CONNECTIONS = 16

# Spark config key for the JDBC URL used by the built-in queries.
URL_SETTING = "spark.brickledger.jdbc.url"

# Partition columns for reads, in priority order, as (name, bins per unit, maximum absolute value
# to bin). The maximum bounds the size of the histogram that the database returns.
_SPLIT_COLUMNS = (
    ("longitude", 100, 180),
    ("square", 1, 20_000),
    ("maintenance_year", 1, 3000),
)

_ALL_ROWS_PREDICATE = "1 = 1"
_MAX_LOAD_ATTEMPTS = 3
_DERBY_DROPPED_SQLSTATE = "08006"


@dataclass(frozen=True)
class Database:
    """JDBC settings: the URL, extra options such as user and password, and a connection limit."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = CONNECTIONS


def load_table(
    df: DataFrame, database: Database, table: str, batch_rows: int = BATCH_ROWS
) -> int:
    """Create the table if missing, truncate it, load ``df`` in batches and return the row count.

    The table is truncated before ``df`` is read for the load, so pass a materialized DataFrame.
    Tasks commit independently, and a task lost just after its commit is retried. The row count is
    therefore verified afterwards, and the load is retried if rows were duplicated.
    """
    spark = df.sparkSession
    options = dict(database.options)
    expected_count = df.count()
    # In most databases, Spark's overwrite mode would drop the table and lose its definition.
    df.limit(0).write.jdbc(database.url, table, "ignore", options)
    writer = df.coalesce(database.connections).write.option("batchsize", batch_rows)
    for _ in range(_MAX_LOAD_ATTEMPTS):
        if _count_rows(spark, database, table, after=f"TRUNCATE TABLE {table}"):
            raise RuntimeError(f"{table} could not be emptied")
        writer.jdbc(database.url, table, "append", options)
        actual_count = _count_rows(spark, database, table)
        if actual_count == expected_count:
            return actual_count
        log.warning(
            "%s holds %d rows instead of %d", table, actual_count, expected_count
        )
    raise RuntimeError(
        f"{table} does not hold exactly the {expected_count} rows that were loaded"
    )


def read_table(spark: SparkSession, database: Database, table: str) -> DataFrame:
    """Read a table of houses in parallel, using JDBC partitions of roughly equal size.

    Spark pushes filters and column pruning on the result down to the database.
    """
    row_counts = _build_partition_predicates(
        spark,
        database,
        table,
        _ALL_ROWS_PREDICATE,
        _SPLIT_COLUMNS,
        database.connections,
    )
    partitions = [[] for _ in range(database.connections)]
    for predicate in sorted(row_counts, key=row_counts.get, reverse=True):
        min(partitions, key=lambda part: sum(map(row_counts.get, part))).append(
            predicate
        )
    predicates = [" OR ".join(part) for part in partitions if part] or [
        _ALL_ROWS_PREDICATE
    ]
    return spark.read.option("fetchsize", BATCH_ROWS).jdbc(
        database.url, table, predicates=predicates, properties=dict(database.options)
    )


def session_database(spark: SparkSession) -> AbstractContextManager[Database]:
    """Return a context manager for the database at ``URL_SETTING``, or an embedded one if unset."""
    url = spark.conf.get(URL_SETTING, None)
    return nullcontext(Database(url)) if url else embedded_database(spark)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an in-memory Derby database for test loads, and drop it on exit.

    The database runs in-process and opens no port, so it requires a session in local mode.
    """
    if not spark.sparkContext._jsc.isLocal():
        raise RuntimeError(
            "Executors cannot reach an embedded database; give a JDBC URL instead"
        )
    java = spark._jvm.java
    # Derby would otherwise leave a log file in the working directory.
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:houses{uuid.uuid4().hex}"
    with closing(java.sql.DriverManager.getConnection(f"{url};create=true")):
        log.info("No database was named, so %s is used", url)
    try:
        yield Database(url, connections=4)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as exc:
            # Derby reports a successful drop by raising an exception with this SQLSTATE.
            if exc.java_exception.getSQLState() != _DERBY_DROPPED_SQLSTATE:
                raise


def _count_rows(
    spark: SparkSession, database: Database, table: str, after: str | None = None
) -> int:
    """Count rows in the database, first running any ``after`` statement on the same connection."""
    options = {**database.options, **({"sessionInitStatement": after} if after else {})}
    count_query = f"(SELECT COUNT(*) AS row_count FROM {table}) counted"
    return int(
        spark.read.jdbc(database.url, count_query, properties=options).first()[0]
    )


def _build_partition_predicates(
    spark: SparkSession,
    database: Database,
    table: str,
    base_predicate: str,
    columns: Sequence,
    num_partitions: int,
) -> dict[str, int]:
    """Split the rows matching ``base_predicate`` into about ``num_partitions`` equal partitions.

    Returns a mapping of predicate to row count. The database computes a histogram of the first
    column. A skewed bin large enough for several partitions, such as a dense location or all the
    nulls, is split recursively on the next column.
    """
    if num_partitions < 2 or not columns:
        return {}
    (name, bins_per_unit, max_abs), *remaining_columns = columns
    dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(database.url)
    column = dialect.quoteIdentifier(name)
    overflow_bin = bins_per_unit * max_abs + 1
    when_clause = f"{column} BETWEEN {-max_abs} AND {max_abs} THEN FLOOR({column} * {bins_per_unit})"
    bin_expr = f"(CASE WHEN {when_clause} ELSE {overflow_bin} END)"
    bin_query = (
        f"(SELECT {bin_expr} AS bin_no FROM {table} WHERE {base_predicate}) numbered"
    )
    count_query = f"(SELECT bin_no, COUNT(*) AS row_count FROM {bin_query} GROUP BY bin_no) counted"
    rows = spark.read.jdbc(
        database.url, count_query, properties=dict(database.options)
    ).collect()
    histogram = {int(bin_no): int(count) for bin_no, count in sorted(rows)}
    target_size = sum(histogram.values()) / num_partitions
    midpoints = {
        bin_no: end - histogram[bin_no] / 2
        for bin_no, end in zip(histogram, accumulate(histogram.values()))
    }
    bin_groups = groupby(
        histogram,
        lambda bin_no: (
            midpoints[bin_no] // target_size,
            histogram[bin_no] > 1.5 * target_size,
        ),
    )
    bin_groups, row_counts = [list(bins) for _, bins in bin_groups], {}
    boundaries = [
        -overflow_bin,
        *(bins[0] for bins in bin_groups[1:]),
        overflow_bin + 1,
    ]
    for bins, (start, end) in zip(bin_groups, pairwise(boundaries)):
        predicate = f"{base_predicate} AND {bin_expr} BETWEEN {start} AND {end - 1}"
        subpartitions = _build_partition_predicates(
            spark,
            database,
            table,
            predicate,
            remaining_columns,
            round(histogram[bins[0]] / target_size),
        )
        row_counts |= subpartitions or {predicate: sum(map(histogram.get, bins))}
    return row_counts
