"""Queries that select cities from the catalog and audit the selection."""

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import cities
from gustline.plans.layers import write_selected_cities
from gustline.sources.catalog import read_catalog, write_catalog
from gustline.sources.inputs import InputTables
from gustline.sources.lake import Lake
from gustline.sources.workspace import new_workspace_path

IS_LARGE_SQL = "(population > 80000 AND NOT isnan(population))"

FIRST_OF_EACH_NAME_SQL = """
    SELECT city_ascii, lat, lng, country, admin_name, population, id, src_order
    FROM city_catalog
    WHERE country = 'Morocco'
    QUALIFY src_order = min(src_order) OVER (PARTITION BY city_ascii)
"""

SELECTED_LINES_SQL = f"SELECT * FROM ({FIRST_OF_EACH_NAME_SQL}) WHERE {IS_LARGE_SQL}"

SELECTED_IDS_SQL = (
    f"SELECT DISTINCT id AS city_id FROM ({SELECTED_LINES_SQL}) WHERE id IS NOT NULL"
)


def round_trip_catalog_csv(inputs: InputTables) -> DataFrame:
    """Export the catalog table to CSV, the pipeline's input format, and read it back."""
    path = new_workspace_path(inputs.spark, "catalog")
    write_catalog(inputs.catalog(), path)
    return read_catalog(inputs.spark, path)


def scan_city_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return all catalog rows as parsed by the CSV reader, in file order."""
    return (
        round_trip_catalog_csv(InputTables(spark, folder))
        .orderBy("src_order")
        .drop("src_order")
    )


SCAN_CITY_CATALOG_SQL = (
    "SELECT * EXCLUDE (src_order) FROM city_catalog ORDER BY src_order"
)


def select_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV catalog, then write and return the cities selected for forecasting."""
    lake = Lake(spark, new_workspace_path(spark, "lake"))
    write_selected_cities(lake, round_trip_catalog_csv(InputTables(spark, folder)))
    return lake.selected.read().drop("src_order")


SELECT_CITIES_SQL = f"SELECT * EXCLUDE (src_order) FROM ({SELECTED_LINES_SQL})"


def catalog_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duplicate catalog rows for the target country."""
    return cities.find_duplicate_rows(InputTables(spark, folder).catalog())


CATALOG_DUPLICATE_ROWS_SQL = """
    SELECT src_order, city_ascii, lat, lng, country, admin_name, population, id,
        count(*) OVER (PARTITION BY city_ascii, lat, lng, admin_name, population, id) AS copies
    FROM city_catalog
    WHERE country = 'Morocco'
    QUALIFY copies > 1
"""


def shadowed_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Return large cities excluded from forecasting because an earlier row has the same name."""
    return cities.find_shadowed_cities(InputTables(spark, folder).catalog())


SHADOWED_CITIES_SQL = f"""
    SELECT src_order, id, city_ascii, population, first_value(id) OVER namesakes AS first_id,
        first_value({IS_LARGE_SQL} IS TRUE) OVER namesakes AS name_selected
    FROM city_catalog
    WHERE country = 'Morocco'
    WINDOW namesakes AS (PARTITION BY city_ascii ORDER BY src_order)
    QUALIFY {IS_LARGE_SQL} AND id IS DISTINCT FROM first_id
"""
