"""Select the catalog cities to forecast and report those that are excluded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.numbers import nan_to_null
from gustline.operators.keyed import (
    join_null_safe,
    keep_first_per_key,
    find_duplicate_keys,
)
from gustline.schemas import CITY_ATTRIBUTES, SELECTED_CITIES

COUNTRY = "Morocco"
POPULATION_THRESHOLD = 80_000


def filter_by_country(catalog_df: DataFrame, country: str = COUNTRY) -> DataFrame:
    """Return the rows that match `country` exactly."""
    return catalog_df.filter(F.col("country") == country)


def select_city_columns(catalog_df: DataFrame) -> DataFrame:
    """Select only the catalog columns used downstream."""
    return catalog_df.selectExpr(*SELECTED_CITIES.names)


def deduplicate_by_name(catalog_df: DataFrame) -> DataFrame:
    """Keep the first row in source order for each ASCII city name."""
    return keep_first_per_key(catalog_df, ["city_ascii"], ["src_order"])


def is_large(threshold: float = POPULATION_THRESHOLD) -> Column:
    """Return whether the population is strictly above `threshold`, or null if it is unknown."""
    return nan_to_null("population") > threshold


def select_cities(
    catalog_df: DataFrame,
    country: str = COUNTRY,
    threshold: float = POPULATION_THRESHOLD,
) -> DataFrame:
    """Return the country's cities above the population threshold, deduplicated by name.

    Deduplication runs before the population filter, so a large city is dropped if a small town
    with the same name is listed first. `find_shadowed_cities` reports these cases.
    """
    return deduplicate_by_name(
        select_city_columns(filter_by_country(catalog_df, country))
    ).filter(is_large(threshold))


def deduplicate_by_id(selected_cities_df: DataFrame) -> DataFrame:
    """Return one row per non-null `city_id`, keeping the first in source order."""
    keyed_df = selected_cities_df.filter("id IS NOT NULL").withColumnRenamed(
        "id", "city_id"
    )
    return keep_first_per_key(keyed_df, ["city_id"], ["src_order"]).drop("src_order")


def find_duplicate_rows(catalog_df: DataFrame, country: str = COUNTRY) -> DataFrame:
    """Return every occurrence of the country's duplicate rows, with the count in `copies`."""
    key_columns = [*CITY_ATTRIBUTES, "id"]
    country_df = filter_by_country(catalog_df, country)
    return join_null_safe(
        country_df, find_duplicate_keys(country_df, key_columns), key_columns
    ).selectExpr("src_order", *key_columns, "row_count AS copies")


def find_shadowed_cities(
    catalog_df: DataFrame,
    country: str = COUNTRY,
    threshold: float = POPULATION_THRESHOLD,
) -> DataFrame:
    """Return large cities excluded because another city with the same name is listed first.

    `name_selected` is false when that first city fails the population filter, so no city with
    that name is selected.
    """
    country_df = filter_by_country(catalog_df, country)
    first_per_name_df = deduplicate_by_name(country_df).select(
        "city_ascii",
        F.col("id").alias("first_id"),
        is_large(threshold).eqNullSafe(True).alias("name_selected"),
    )
    return (
        join_null_safe(
            country_df.filter(is_large(threshold)), first_per_name_df, ["city_ascii"]
        )
        .filter("id IS DISTINCT FROM first_id")
        .select(
            "src_order", "id", "city_ascii", "population", "first_id", "name_selected"
        )
    )
