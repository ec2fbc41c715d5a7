"""The register's twelve-column schema, keys and shared thresholds."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Schema of the cleaned table. Exports are positional, so column order is part of the format.
HOUSE_SCHEMA = StructType(
    [
        StructField("house_id", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("maintenance_year", IntegerType()),
        StructField("square", DoubleType()),
        StructField("population", IntegerType()),
        StructField("region", StringType()),
        StructField("locality_name", StringType()),
        StructField("address", StringType()),
        StructField("full_address", StringType()),
        StructField("communal_service_id", DoubleType()),
        StructField("description", StringType()),
    ]
)

COLUMNS = tuple(HOUSE_SCHEMA.names)
TEXT_COLUMNS = tuple(
    field.name for field in HOUSE_SCHEMA if field.dataType == StringType()
)
DOUBLE_COLUMNS = tuple(
    field.name for field in HOUSE_SCHEMA if field.dataType == DoubleType()
)
NUMERIC_COLUMNS = tuple(name for name in COLUMNS if name not in TEXT_COLUMNS)

# Schema of the raw CSV input: the same columns, all as strings.
RAW_SCHEMA = StructType([StructField(name, StringType()) for name in COLUMNS])

# A row missing all of these cannot identify a building and is treated as empty.
IDENTIFYING_COLUMNS = ("house_id", "latitude", "longitude")

# Columns that should be populated in every row.
REQUIRED_COLUMNS = ("house_id", "latitude", "longitude", "region")

# Sort key of the stored table. It is not unique.
SORT_KEY = ("region", "house_id")

# Composite key, because the same locality name can occur in several regions.
LOCALITY_KEY = ("region", "locality_name")

# Inclusive range of valid construction years. Fixed so results do not depend on the run date.
FIRST_VALID_YEAR = 1800
LAST_VALID_YEAR = 2025
VALID_YEARS = (FIRST_VALID_YEAR, LAST_VALID_YEAR)

# A building is large if its area, in square metres, is strictly greater than this.
LARGE_AREA_THRESHOLD = 60.0
