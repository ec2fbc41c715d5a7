"""Register history: edition diffs, reconciliation and change feed reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brickledger.functions.calendar import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    utc_day,
    utc_month,
)
from brickledger.functions.text import concat_matching_names
from brickledger.operators.changes import (
    CHANGE_ORDER,
    clean_changes,
    get_latest_changes,
)
from brickledger.operators.cleaning import clean, nullify_non_finite
from brickledger.operators.grouping import (
    checksum,
    count_by,
    row_count,
    row_hash,
    sum_columns,
)
from brickledger.operators.joins import Lookup, join_lookup, split_by_bitmap
from brickledger.operators.running import min_after, sum_before, with_running_aggregates
from brickledger.plans.reports import clean_houses
from brickledger.schema import COLUMNS
from brickledger.sources import datasets
from brickledger.workspace import staged

HISTORY_COLUMNS = (
    "region",
    "maintenance_year",
    "square",
    "population",
    "communal_service_id",
)

_VALUE_COLUMNS = [name for name in COLUMNS if name != "house_id"]


def compare_editions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each id in either edition as added, removed, unchanged or changed.

    An id can have any number of rows on each side, so the sides are compared as sets: of whole
    rows for the ``status``, and of each column's values for ``changed_columns``.
    """
    combined = old.select(*COLUMNS, F.lit(True).alias("is_old")).unionByName(
        new.select(*COLUMNS, F.lit(False).alias("is_old"))
    )
    versions = staged(
        combined.filter(F.isnotnull("house_id"))
        .groupBy(*COLUMNS)
        .agg(
            F.count_if("is_old").alias("old_rows"),
            F.count_if(~F.col("is_old")).alias("new_rows"),
        )
    )
    is_unmatched = F.least("old_rows", "new_rows") == 0
    status = (
        F.when(F.sum("old_rows") == 0, "added")
        .when(F.sum("new_rows") == 0, "removed")
        .when(F.bool_or(is_unmatched), "changed")
        .otherwise("unchanged")
    )
    id_statuses = staged(
        versions.groupBy("house_id").agg(
            *sum_columns("old_rows", "new_rows"), status.alias("status")
        )
    )

    changed_ids = id_statuses.filter("status = 'changed'").select("house_id")
    changed_versions = join_lookup(versions, changed_ids, ["house_id"], "semi")
    values = F.expr(f"array({', '.join(f'string({name})' for name in _VALUE_COLUMNS)})")
    cells = changed_versions.select(
        "house_id", "old_rows", "new_rows", F.posexplode(values)
    )
    value_counts = cells.groupBy("house_id", "pos", "col").agg(
        *sum_columns("old_rows", "new_rows")
    )
    diff_flags = {
        name: F.expr(f"any(pos = {index})") for index, name in enumerate(_VALUE_COLUMNS)
    }
    changed_names = concat_matching_names(diff_flags).alias("names")
    column_diffs = (
        value_counts.filter(is_unmatched).groupBy("house_id").agg(changed_names)
    )
    changed_columns = F.when(
        F.col("status") == "changed", F.coalesce("names", F.lit(""))
    )
    return id_statuses.join(column_diffs, "house_id", "left").select(
        *id_statuses.columns, changed_columns.alias("changed_columns")
    )


def reconcile(table: DataFrame, source: DataFrame) -> DataFrame:
    """Return per-region row counts for a table and its source, and whether the rows match.

    Regions are compared by checksum, so this takes one scan of each side and shuffles no rows.
    """
    table_summary, source_summary = [
        df.groupBy("region").agg(
            F.count("*").alias(f"{side}_rows"), checksum(COLUMNS).alias(f"{side}_sum")
        )
        for side, df in {"table": table, "source": source}.items()
    ]
    return (
        table_summary.unionByName(source_summary, allowMissingColumns=True)
        .groupBy("region")
        .agg(
            *[
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("table_rows", "source_rows")
            ],
            F.equal_null(F.max("table_sum"), F.max("source_sum")).alias("in_sync"),
        )
    )


def find_row_differences(table: DataFrame, source: DataFrame) -> DataFrame:
    """Return distinct rows whose counts differ between a table and its source, with both counts.

    A changed row appears twice, once for each side's version. The sides are compared by 128-bit
    digests, so only the rows that differ are shuffled in full.
    """
    digests = {name: row_hash(COLUMNS, name) for name in ("digest_a", "digest_b")}
    combined = (
        table.select(*COLUMNS, F.lit(True).alias("in_table"))
        .unionByName(source.select(*COLUMNS, F.lit(False).alias("in_table")))
        .withColumns(digests)
    )
    counts = combined.groupBy(*digests).agg(
        F.count_if("in_table").alias("table_rows"),
        F.count_if(~F.col("in_table")).alias("source_rows"),
        row_count(),
    )
    mismatches = Lookup(counts.filter("table_rows <> source_rows"), "row_count")
    candidates, _ = split_by_bitmap(combined, mismatches.figures, list(digests))
    mismatched_rows = mismatches.attach_to(candidates, list(digests), "inner")
    return mismatched_rows.select(*COLUMNS, "table_rows", "source_rows").distinct()


def build_version_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row and validity period per non-delete change.

    A version ends at its building's next change of any kind, so a delete closes a version without
    opening another. ``valid_to`` is null for the current version.
    """
    changes = clean_changes(feed).filter(F.isnotnull("house_id"))
    deduplicated = changes.select(
        "house_id", *CHANGE_ORDER, "is_delete", *HISTORY_COLUMNS
    ).distinct()
    aggregates = {
        "earlier_versions": sum_before((~F.col("is_delete")).cast("int")),
        "valid_to": min_after(F.col("changed_at")),
    }
    versions = with_running_aggregates(
        deduplicated, ["house_id"], CHANGE_ORDER, aggregates
    ).filter("NOT is_delete")
    return versions.selectExpr(
        "change_id",
        "house_id",
        "int(earlier_versions + 1) AS version_no",
        "changed_at AS valid_from",
        "valid_to",
        *HISTORY_COLUMNS,
    )


def compute_monthly_stock(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each region's row count and population at the end of every UTC month with a change.

    To avoid rebuilding the table for each month, every row gets a validity interval in months.
    Rows are aggregated by region and interval, and only those totals are exploded into months.
    """
    changes = clean_changes(feed).select(
        "house_id",
        *CHANGE_ORDER,
        "is_delete",
        "region",
        "population",
        utc_month(F.col("changed_at")).alias("since"),
    )
    # This list and each window partition below hold at most one entry per month, so stay small.
    months = changes.select("since").distinct().agg(F.collect_list("since")).scalar()
    monthly_changes = staged(get_latest_changes(changes, "since"))
    next_change_month = F.lead("since").over(
        Window.partitionBy("house_id").orderBy("since")
    )
    change_intervals = monthly_changes.withColumn("until", next_change_month).filter(
        "NOT is_delete"
    )
    first_changes = monthly_changes.groupBy("house_id").agg(
        F.min("since").alias("until")
    )
    stored_intervals = join_lookup(stored, first_changes, ["house_id"])

    intervals = change_intervals.unionByName(stored_intervals, allowMissingColumns=True)
    totals = intervals.groupBy("region", "since", "until").agg(
        row_count(), *sum_columns("population")
    )
    active_months = F.expr(
        "filter(months, m -> (m < since) IS NOT TRUE AND (m >= until) IS NOT TRUE)"
    )
    return (
        totals.withColumn("months", months)
        .withColumn("month_start", F.explode(active_months))
        .groupBy("month_start", "region")
        .agg(*sum_columns("row_count"), F.sum("population").alias("total_population"))
    )


def measure_lateness(feed: DataFrame) -> DataFrame:
    """Return delivery, distinct, late and out-of-order counts and max delay per UTC arrival day.

    A change is late after 24 hours, and out of order if a newer one for its building arrived first.
    """
    changes = count_by(clean_changes(feed), "house_id", *CHANGE_ORDER, "received_at")
    aggregates = {"newer_received_at": min_after(F.col("received_at"))}
    with_newer_arrival = with_running_aggregates(
        changes, ["house_id"], CHANGE_ORDER, aggregates
    )
    delay_micros = F.unix_micros("received_at") - F.unix_micros("changed_at")
    is_out_of_order = F.isnotnull("house_id") & (
        F.col("newer_received_at") < F.col("received_at")
    )
    return with_newer_arrival.groupBy(
        utc_day(F.col("received_at")).alias("received_day")
    ).agg(
        F.sum("row_count").alias("deliveries"),
        F.count("*").alias("change_count"),
        F.count_if(delay_micros > MICROS_PER_DAY).alias("late_count"),
        F.count_if(is_out_of_order).alias("overtaken_count"),
        (F.max(delay_micros) / MICROS_PER_SECOND).alias("max_delay_seconds"),
    )


def edition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the stored table against the current register to preview a full reload."""
    stored = nullify_non_finite(datasets.stored_houses(spark, data_dir))
    return compare_editions(stored, clean_houses(spark, data_dir))


def reconcile_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stored regions match the current register and which need a reload."""
    stored = nullify_non_finite(datasets.stored_houses(spark, data_dir))
    return reconcile(stored, clean_houses(spark, data_dir))


def resent_region_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which regions of the stored table exactly match their resent rows."""
    return reconcile(*_load_stored_and_resent(spark, data_dir))


def resent_row_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that were lost, duplicated or changed between the resent source and the table."""
    return find_row_differences(*_load_stored_and_resent(spark, data_dir))


def month_end_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's building count at the end of every month in the change feed."""
    stored = datasets.stored_houses(spark, data_dir)
    return compute_monthly_stock(stored, datasets.register_changes(spark, data_dir))


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late, duplicate and out-of-order changes by day."""
    return measure_lateness(datasets.register_changes(spark, data_dir))


def _load_stored_and_resent(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    stored = nullify_non_finite(datasets.stored_houses(spark, data_dir))
    return stored, clean(datasets.resent_rows(spark, data_dir))
