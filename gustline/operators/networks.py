"""Proximity graphs of city-days: storm systems of high-risk cities and routes through safe cities."""

from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.risk import is_high, is_safe
from gustline.operators.gold import is_past
from gustline.operators.graphs import connected_components, find_nearest_origins
from gustline.operators.keyed import join_null_safe
from gustline.operators.proximity import (
    DENSE_THRESHOLD,
    chord_to_arc_km,
    compute_cube_id,
    with_cartesian_coords,
    get_city_points,
    build_neighbourhoods,
    build_clique_graph,
)
from gustline.schemas import CITY_DATE_KEY
from gustline.sources.workspace import materialize

# Route edges are replicated per day, so dense clusters are split at a lower threshold than elsewhere.
ROUTE_DENSE_THRESHOLD = DENSE_THRESHOLD // 4

_BLOCK_DAY_KEY = ["block", "part", "forecast_date"]

# Node ids are ordered by nested grid cubes of these sizes, so most edges stay within one partition.
_AREA_SIZES_KM = {"region": 2048, "district": 256, "locality": 32}


class _DayGraph(NamedTuple):
    """A graph of city-days and their dense clusters, with edges only between nodes of the same day.

    `reaching` has edges from a block to each nearby city, and `joining` from a city to its clusters.
    """

    city_days: DataFrame
    reaching: DataFrame
    joining: DataFrame


def _build_day_graph(
    forecasts: DataFrame, cities: DataFrame, radius_km: float, crowd_size: int
) -> _DayGraph:
    city_points = get_city_points(cities)
    neighbourhoods = build_neighbourhoods(city_points, radius_km, crowd_size)
    area_ids = (
        compute_cube_id(size_km).alias(area) for area, size_km in _AREA_SIZES_KM.items()
    )
    city_day_areas = forecasts.select(*CITY_DATE_KEY).join(
        city_points.select("city_id", *area_ids), "city_id"
    )
    clusters = city_day_areas.join(neighbourhoods.crowd_members, "city_id").groupBy(
        *_BLOCK_DAY_KEY
    )
    nodes = materialize(
        city_day_areas.selectExpr(
            "city_id AS block", "0L AS part", "forecast_date", *_AREA_SIZES_KM
        )
        .union(clusters.min(*_AREA_SIZES_KM))
        .hint("rebalance", "region", "forecast_date")
        .sortWithinPartitions("region", "forecast_date", "district", "locality")
        .select(*_BLOCK_DAY_KEY, F.monotonically_increasing_id().alias("node"))
    )
    city_days = nodes.filter("part = 0").selectExpr(
        "block AS city_id", "forecast_date", "node"
    )

    def build_edges(city_blocks: DataFrame) -> DataFrame:
        city_nodes = city_days.withColumnRenamed("node", "city_node")
        return city_nodes.join(city_blocks, "city_id").join(nodes, _BLOCK_DAY_KEY)

    return _DayGraph(
        city_days,
        build_edges(neighbourhoods.reach).selectExpr(
            "node AS source", "city_node AS target"
        ),
        build_edges(neighbourhoods.crowd_members).selectExpr(
            "city_node AS source", "node AS target"
        ),
    )


def find_storm_systems(
    forecasts: DataFrame,
    cities: DataFrame,
    radius_km: float = 20,
    crowd_size: int = DENSE_THRESHOLD,
) -> DataFrame:
    """Group high-risk city-days into storm systems using connected components.

    City-days are connected if they are within the radius on the same day, or in the same city on
    consecutive days. A system is keyed by its first date and its lowest city id on that date.
    """
    city_points = get_city_points(cities).select("city_id", "x", "y", "z")
    high_risk_days = (
        forecasts.filter(is_high()).select(*CITY_DATE_KEY).join(city_points, "city_id")
    )
    city_days, spatial_edges = build_clique_graph(
        high_risk_days, radius_km, "forecast_date", crowd_size
    )
    city_days = materialize(city_days.select(*CITY_DATE_KEY, "node"))
    prior_days = city_days.selectExpr(
        "city_id", "date_add(forecast_date, 1) AS forecast_date", "node AS source"
    )
    temporal_edges = prior_days.join(city_days, list(CITY_DATE_KEY)).selectExpr(
        "source", "node AS target"
    )
    components = connected_components(spatial_edges.union(temporal_edges.distinct()))
    members = materialize(
        join_null_safe(city_days, components, ["node"], "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    systems = (
        members.groupBy("component", "city_id")
        .agg(F.min("forecast_date").alias("first_date"), F.count("*").alias("days"))
        .groupBy("component")
        .agg(
            F.min("first_date").alias("system_date"),
            F.expr("min_by(city_id, (first_date, city_id)) AS system_city_id"),
            F.sum("days").alias("system_rows"),
            F.count("*").alias("system_cities"),
        )
    )
    return join_null_safe(members, systems, ["component"]).drop("node", "component")


def compute_storm_tracks(systems: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute each storm system's daily city count, population, centroid and distance moved.

    `systems` is the output of `find_storm_systems`. The centroid is the mean of the cities'
    Cartesian coordinates, so it stays correct across the antimeridian.
    """
    system_key = ("system_date", "system_city_id")
    daily_stats = (
        systems.join(get_city_points(cities), "city_id")
        .groupBy(*system_key, "forecast_date")
        .agg(
            F.count("*").alias("city_count"),
            F.expr("coalesce(sum(population), 0) AS people"),
            F.expr("degrees(atan2(sum(z), hypot(sum(x), sum(y)))) AS lat"),
            F.expr("degrees(atan2(sum(y), sum(x))) AS lng"),
        )
    )
    window = Window.partitionBy(*system_key).orderBy("forecast_date")
    chord_km = reduce(
        F.hypot, (F.col(axis) - F.lag(axis).over(window) for axis in "xyz")
    )
    return (
        with_cartesian_coords(daily_stats)
        .withColumn("moved_km", chord_to_arc_km(chord_km))
        .drop("x", "y", "z")
    )


def compute_safe_route_legs(
    forecasts: DataFrame,
    cities: DataFrame,
    as_of: date,
    max_leg_km: float = 25,
    min_depot_population: int = 1_000_000,
    crowd_size: int = ROUTE_DENSE_THRESHOLD,
) -> DataFrame:
    """For each upcoming safe city-day, compute the fewest legs from a depot through safe cities only.

    Depots are safe cities with a population of at least `min_depot_population`. `legs` and
    `depot_id` are null for unreachable cities.
    """
    graph = _build_day_graph(
        forecasts.filter(is_safe() & ~is_past(as_of)), cities, max_leg_km, crowd_size
    )
    large_cities = cities.filter(
        F.col("population") >= min_depot_population
    ).selectExpr("id AS city_id")
    depots = graph.city_days.join(large_cities, "city_id").selectExpr(
        "node", "city_id AS origin"
    )
    leg_edges = graph.reaching.selectExpr("source", "target", "1 AS length")
    edges = leg_edges.unionByName(graph.joining.withColumn("length", F.lit(0)))
    return graph.city_days.join(
        find_nearest_origins(edges, depots), "node", "left"
    ).selectExpr(*CITY_DATE_KEY, "int(distance) AS legs", "origin AS depot_id")
