"""Risk aggregated across cities: by risk level, by region and week, and by map tile."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.dates import week_start
from gustline.functions.numbers import mean_of_tenths, tenths
from gustline.functions.risk import is_high
from gustline.operators.cities import deduplicate_by_id
from gustline.operators.reports import with_city_attributes

# Indexed by the `grouping_id` of region and week.
GRAINS = ["region_week", "region", "week", "total"]


def _partial_aggregates() -> list[Column]:
    return [
        F.count("*").alias("days"),
        F.count_if(is_high()).alias("high"),
        F.sum(tenths("risk_score")).alias("score_tenths"),
        F.max(tenths("risk_score")).alias("peak"),
    ]


def _merge_aggregates() -> list[Column]:
    sums = (F.sum(name).alias(name) for name in ("days", "high", "score_tenths"))
    return [*sums, F.max("peak").alias("peak")]


def _metric_columns(row_count_alias: str, high_count_alias: str) -> list[Column]:
    return [
        F.col("days").alias(row_count_alias),
        F.col("high").alias(high_count_alias),
        mean_of_tenths(F.col("score_tenths"), F.col("days")).alias("mean_score"),
        (F.col("peak") / 10).alias("peak_score"),
    ]


def compute_population_exposure(forecasts: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute city count, population and share of daily population per date and risk level."""
    level_totals = (
        with_city_attributes(forecasts, cities)
        .groupBy("forecast_date", "risk_level")
        .agg(
            F.count("*").alias("city_count"),
            F.expr("coalesce(sum(population), 0) AS people"),
        )
    )
    total_population = F.sum("people").over(Window.partitionBy("forecast_date"))
    return level_totals.withColumn(
        "people_share", F.try_divide("people", total_population)
    )


def build_region_rollup(forecasts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate risk by region and week, with subtotals for each and a grand total.

    `grain` distinguishes a subtotal from the group of cities with a null region. Daily rows are
    pre-aggregated to city-weeks before the join and before the cube multiplies the rows.
    """
    city_weeks = forecasts.groupBy(
        "city_id", week_start("forecast_date").alias("week_start")
    )
    return (
        city_weeks.agg(*_partial_aggregates())
        .join(deduplicate_by_id(catalog), "city_id", "left")
        .cube("admin_name", "week_start")
        .agg(
            F.get(F.lit(GRAINS), F.grouping_id().cast("int")).alias("grain"),
            F.count_distinct("city_id").alias("city_count"),
            *_merge_aggregates(),
        )
        .filter("city_count > 0")
        .select(
            "grain",
            "admin_name",
            "week_start",
            "city_count",
            *_metric_columns("city_days", "high_days"),
        )
    )


def build_map_tiles(
    forecasts: DataFrame,
    cities: DataFrame,
    cells_per_degree: Sequence[int] = (1, 4, 16),
) -> DataFrame:
    """Aggregate daily risk on map grids at several resolutions.

    Each grid is rolled up from the next finer one, whose resolution must be a multiple of its own.
    """
    resolutions = sorted(cells_per_degree, reverse=True)
    if any(fine % coarse for fine, coarse in pairwise(resolutions)):
        raise ValueError(f"the grids {cells_per_degree} do not nest")
    city_cells = cities.selectExpr(
        "id",
        f"int(floor(lat * {resolutions[0]})) AS cell_y",
        f"int(floor(lng * {resolutions[0]})) AS cell_x",
    )
    tile_key = ("cell_y", "cell_x", "forecast_date")
    grids = [
        with_city_attributes(forecasts, city_cells)
        .groupBy(*tile_key)
        .agg(*_partial_aggregates())
    ]
    for fine, coarse in pairwise(resolutions):
        cells = {
            name: F.expr(f"int(floor({name} / {fine // coarse}))")
            for name in tile_key[:2]
        }
        grids.append(
            grids[-1].withColumns(cells).groupBy(*tile_key).agg(*_merge_aggregates())
        )
    labelled_grids = (
        grid.withColumn("cells_per_degree", F.lit(res))
        for grid, res in zip(grids, resolutions)
    )
    return reduce(DataFrame.union, labelled_grids).select(
        "cells_per_degree", *tile_key, *_metric_columns("city_count", "high_count")
    )
