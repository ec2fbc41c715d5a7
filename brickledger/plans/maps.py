"""Geospatial reports: building density by grid cell, and contiguous built-up areas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brickledger.functions.calendar import valid_year
from brickledger.functions.geo import grid_cell, has_coordinates_in_range
from brickledger.operators.components import connected_components
from brickledger.operators.grouping import count_by, row_count, sum_columns
from brickledger.operators.layout import with_column_evaluated_once
from brickledger.operators.ranking import first_by, desc_with_tiebreaks
from brickledger.plans.reports import clean_houses
from brickledger.workspace import staged

# Cell ids are packed as lat_cell * _ROW_LENGTH + lon_cell, which preserves the pair's sort order.
_ROW_LENGTH = 1 << 32

# East, north-west, north and north-east. The other four directions are covered by symmetry.
_FORWARD_NEIGHBOUR_OFFSETS = (1, _ROW_LENGTH - 1, _ROW_LENGTH, _ROW_LENGTH + 1)


def grid_density(houses: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Return each grid cell's row count, distinct point count, total area and mean valid year."""
    return (
        _with_grid_cells(houses, cells_per_degree)
        .groupBy("lat_cell", "lon_cell")
        .agg(
            row_count(),
            F.count_distinct("latitude", "longitude").alias("distinct_points"),
            F.sum("square").alias("total_square"),
            F.avg(valid_year(F.col("maintenance_year"))).alias("avg_year"),
        )
    )


def find_built_up_areas(houses: DataFrame, cells_per_degree: int = 500) -> DataFrame:
    """Return one row per connected component of occupied cells, identified by its minimum cell.

    Cells are adjacent if they share a side or corner. Buildings are aggregated by cell first, and
    each cell looks up only four neighbours, so the cost does not grow with building density.
    """
    cell_id = (
        F.col("lat_cell").cast("bigint") * _ROW_LENGTH + F.col("lon_cell")
    ).alias("cell")
    cell_counts = staged(
        count_by(_with_grid_cells(houses, cells_per_degree), cell_id, "locality_name")
    )
    cells = cell_counts.select("cell").distinct()
    neighbour_id = F.explode(
        F.array(*[F.col("cell") + offset for offset in _FORWARD_NEIGHBOUR_OFFSETS])
    )
    edges = cells.withColumn("other", neighbour_id).join(
        cells.toDF("other"), "other", "left_semi"
    )
    labels = connected_components(edges).toDF("cell", "area")
    labelled_cells = cell_counts.join(labels, "cell", "left").withColumn(
        "area", F.coalesce("area", "cell")
    )

    extents = labelled_cells.groupBy("area").agg(
        F.min("cell").alias("cell"), F.count_distinct("cell").alias("cell_count")
    )
    locality_counts = labelled_cells.groupBy("area", "locality_name").agg(
        *sum_columns("row_count")
    )
    locality_order = [
        F.isnull("locality_name"),
        *desc_with_tiebreaks("row_count", "locality_name"),
    ]
    area_stats = locality_counts.groupBy("area").agg(
        *sum_columns("row_count"),
        first_by("locality_name", locality_order).alias("main_locality")
    )
    return extents.join(area_stats, "area").select(
        *_unpack_cell_id(F.col("cell")), "cell_count", "row_count", "main_locality"
    )


def map_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buildings into 0.01-degree grid cells for density and age maps."""
    return grid_density(clean_houses(spark, data_dir))


def built_up_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous built-up areas from coordinates alone, regardless of locality names."""
    return find_built_up_areas(clean_houses(spark, data_dir))


def _with_grid_cells(houses: DataFrame, cells_per_degree: int) -> DataFrame:
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    points = with_column_evaluated_once(
        with_column_evaluated_once(houses, "latitude", latitude), "longitude", longitude
    )
    return points.filter(has_coordinates_in_range(latitude, longitude)).withColumns(
        {
            "lat_cell": grid_cell(latitude, cells_per_degree),
            "lon_cell": grid_cell(longitude, cells_per_degree),
        }
    )


def _unpack_cell_id(cell_id: Column) -> list[Column]:
    lat_cell = F.shiftright(cell_id + _ROW_LENGTH // 2, 32)
    lon_cell = cell_id - lat_cell * _ROW_LENGTH
    return [
        lat_cell.cast("int").alias("lat_cell"),
        lon_cell.cast("int").alias("lon_cell"),
    ]
