"""Deduplicate cities stored under several ids, which occur because loads add ids but never delete them."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.operators.graphs import connected_components
from gustline.operators.keyed import join_null_safe, keep_first_per_key
from gustline.operators.proximity import get_city_points, build_clique_graph
from gustline.schemas import CITY_DATE_KEY
from gustline.sources.workspace import materialize

SAME_CITY_RADIUS_KM = 5.0


def normalize_name(name: Column | str) -> Column:
    """Strip accents from a name, lowercase it and trim surrounding spaces."""

    @F.arrow_udf("string")
    def normalize_nfd(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, form="NFD")

    return F.trim(F.lower(F.regexp_replace(normalize_nfd(name), r"\p{Mn}", "")))


def resolve_surviving_ids(
    forecasts: DataFrame, cities: DataFrame, radius_km: float = SAME_CITY_RADIUS_KM
) -> DataFrame:
    """Map each stored `city_id` to its canonical `surviving_id`.

    Ids match if they share a normalized name and lie within the radius, and matches are transitive.
    The most recently loaded id survives, with ties going to the lowest id. Cities with invalid
    coordinates are never merged. Co-located ids are contracted first to avoid pairwise comparisons.
    """
    normalized_name = normalize_name("city_ascii").alias("name")
    city_points = get_city_points(cities).select(
        "city_id", normalized_name, "x", "y", "z"
    )
    nodes, edges = build_clique_graph(city_points, radius_km, "name")
    last_runs = forecasts.groupBy("city_id").agg(F.max("run_date").alias("last_run"))
    members = materialize(
        join_null_safe(nodes, connected_components(edges), ["node"], "left")
        .selectExpr("city_id", "coalesce(component, node) AS component")
        .join(last_runs, "city_id", "left")
    )
    survivors = keep_first_per_key(
        members, ["component"], [F.desc_nulls_last("last_run"), "city_id"]
    )
    survivor_ids = survivors.selectExpr("component", "city_id AS survivor")
    return (
        cities.selectExpr("id AS city_id")
        .join(join_null_safe(members, survivor_ids, ["component"]), "city_id", "left")
        .selectExpr("city_id", "coalesce(survivor, city_id) AS surviving_id")
    )


def surviving_cities(cities: DataFrame, id_map: DataFrame) -> DataFrame:
    """Filter `cities` to the surviving ids."""
    survivors = id_map.filter("city_id = surviving_id").selectExpr("city_id AS id")
    return cities.join(survivors, "id", "left_semi")


def merged_forecasts(forecasts: DataFrame, id_map: DataFrame) -> DataFrame:
    """Keep the most recently loaded forecast per surviving id and date, breaking ties by highest id.

    `source_city_id` is the forecast's original city id, and `merged_rows` counts the forecasts in
    its group. A forecast with no matching city keeps its `city_id`.
    """
    value_columns = [
        name
        for name in (*forecasts.columns, "source_city_id")
        if name not in CITY_DATE_KEY
    ]
    latest_record = F.max_by(F.struct(*value_columns), F.struct("run_date", "id"))
    return (
        forecasts.join(id_map.filter("city_id != surviving_id"), "city_id", "left")
        .withColumnRenamed("city_id", "source_city_id")
        .groupBy(
            F.expr("coalesce(surviving_id, source_city_id) AS city_id"), "forecast_date"
        )
        .agg(latest_record.alias("winner"), F.count("*").alias("merged_rows"))
        .select(*CITY_DATE_KEY, "winner.*", "merged_rows")
    )
