"""Detect temperature outliers relative to nearby cities, a sign of wrong coordinates or bad data.

Nearby cities share most of their neighbours, so they are processed in small groups. Neighbour
temperatures are shuffled once per group rather than once per pair of neighbours.
Blocks in dense cubes are pre-aggregated into daily histograms.
"""

from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.numbers import tenths
from gustline.operators.proximity import (
    DENSE_THRESHOLD,
    compute_cube_id,
    get_city_points,
    build_neighbourhoods,
)
from gustline.shipping import register_module_by_value
from gustline.sources.workspace import materialize

register_module_by_value(__name__)

# Maximum cities and days per cogroup, and the number of blocks processed at a time.
CITIES_PER_GROUP = 128
PERIOD_DAYS = 128
BLOCKS_PER_SLICE = 256

# Cities are sorted by nested cubes of these sizes. A group never spans two of the largest cubes.
_CUBE_SIDES_KM = (128, 32, 8, 2, 0.5, 0.125)

_BLOCK_KEY = ["block", "part"]
_MEDIAN_COLUMNS = ("city_id", "day", "own", "neighbours", "twice_median")


def _unnest(lists: pa.ChunkedArray) -> list[np.ndarray]:
    """Flatten a list-of-structs column into parent row indices followed by one array per field."""
    fields = pc.list_flatten(lists).flatten()
    return [column.to_numpy() for column in (pc.list_parent_indices(lists), *fields)]


class _Readings(NamedTuple):
    """Temperatures in tenths of a degree, each with its parent row index, day and city count."""

    row: np.ndarray
    day: np.ndarray
    value: np.ndarray
    cities: np.ndarray

    def on(self, day: int) -> Self:
        indices = np.flatnonzero(self.day == day)
        return self._make(column[indices] for column in self)


def _match_cities_to_blocks(
    cities: pa.Table, blocks: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of each (city, nearby block) pair, sorted by block index."""
    city_idx, *block_keys = _unnest(cities["reach"])
    block_lookup = pd.MultiIndex.from_arrays(
        [blocks[name].to_numpy() for name in _BLOCK_KEY]
    )
    block_idx = block_lookup.get_indexer(pd.MultiIndex.from_arrays(block_keys))
    order = np.argsort(block_idx)
    return city_idx[order], block_idx[order]


def _sum_histograms(
    city_idx: np.ndarray, block_idx: np.ndarray, readings: _Readings, bins: np.ndarray
) -> np.ndarray:
    """Sum the histograms of each city's nearby blocks, one slice of blocks at a time."""
    total = np.zeros((city_idx.max() + 1, bins.max() + 1))
    for start in range(0, readings.row[-1] + 1, BLOCKS_PER_SLICE):
        bounds = [start, start + BLOCKS_PER_SLICE]
        pairs = slice(*block_idx.searchsorted(bounds))
        cells = slice(*readings.row.searchsorted(bounds))
        adjacency = np.zeros((len(total), BLOCKS_PER_SLICE))
        adjacency[city_idx[pairs], block_idx[pairs] - start] = 1
        counts = np.zeros((BLOCKS_PER_SLICE, total.shape[1]))
        counts[readings.row[cells] - start, bins[cells]] = readings.cities[cells]
        total += adjacency @ counts
    return total


def _compute_neighbour_medians(cities: pa.Table, blocks: pa.Table) -> pa.Table:
    """Return the neighbour count and twice the neighbour median for each city-day in a group."""
    results = [np.empty((len(_MEDIAN_COLUMNS), 0), dtype=np.int64)]
    if len(cities):
        ids = cities["city_id"].to_numpy()
        pairs = _match_cities_to_blocks(cities, blocks)
        city_readings, block_readings = (
            _Readings(*_unnest(table["readings"])) for table in (cities, blocks)
        )
        for day in np.unique(city_readings.day):
            own = city_readings.on(day)
            nearby = block_readings.on(day)
            values, bins = np.unique(nearby.value, return_inverse=True)
            cum_counts_with_self = _sum_histograms(*pairs, nearby, bins)[
                own.row
            ].cumsum(axis=1)
            cum_counts = cum_counts_with_self - (values >= own.value[:, None])
            count = cum_counts[:, -1:]
            lower = (2 * cum_counts >= count).argmax(axis=1)
            upper = (2 * cum_counts > count).argmax(axis=1)
            twice_median = values[lower] + values[upper]
            results.append(
                [
                    ids[own.row],
                    own.day,
                    own.value,
                    count[:, 0].astype(int),
                    twice_median,
                ]
            )
    return pa.table(dict(zip(_MEDIAN_COLUMNS, np.hstack(results))))


def _assign_city_groups(points: DataFrame) -> DataFrame:
    """Assign each `city_id` to a `tile` and a `group` of nearby cities processed together."""
    cubes = [compute_cube_id(side) for side in _CUBE_SIDES_KM]
    group_id = F.expr(f"monotonically_increasing_id() DIV {CITIES_PER_GROUP}")
    sorted_points = points.orderBy(*cubes, "city_id")
    return materialize(
        sorted_points.select("city_id", cubes[0].alias("tile"), group_id.alias("group"))
    )


def find_neighbour_outliers(
    forecasts: DataFrame,
    cities: DataFrame,
    radius_km: float = 25,
    min_neighbours: int = 3,
    tolerance: float = 8,
    crowd_size: int = DENSE_THRESHOLD,
) -> DataFrame:
    """Find temperatures more than `tolerance` degrees from the exact median of nearby cities."""
    points = get_city_points(cities)
    neighbourhoods = build_neighbourhoods(points, radius_km, crowd_size)
    city_blocks = neighbourhoods.reach.join(_assign_city_groups(points), "city_id")

    readings = forecasts.where("temperature_2m_max IS NOT NULL").select(
        "city_id",
        F.expr(f"unix_date(forecast_date) DIV {PERIOD_DAYS} AS period"),
        F.unix_date("forecast_date").alias("day"),
        tenths("temperature_2m_max").alias("value"),
        F.expr("1L AS count"),
    )
    readings_agg = F.expr("collect_list(struct(day, value, count)) AS readings")
    city_readings = readings.groupBy("city_id", "period").agg(readings_agg)
    block_readings = (
        readings.join(neighbourhoods.crowd_members, "city_id")
        .groupBy(*_BLOCK_KEY, "period", "day", "value")
        .count()
        .groupBy(*_BLOCK_KEY, "period")
        .agg(readings_agg)
        .union(city_readings.selectExpr("city_id", "0L", "period", "readings"))
    )

    cogroup_keys = ("tile", "group", "period")
    group_cities = city_blocks.groupBy("tile", "group", "city_id").agg(
        F.collect_list(F.struct(*_BLOCK_KEY)).alias("reach")
    )
    group_blocks = (
        city_blocks.drop("city_id")
        .distinct()
        .join(block_readings.hint("merge"), _BLOCK_KEY)
    )
    # Both sides share lineage, so Spark needs fresh column IDs to disambiguate them.
    group_blocks = group_blocks.toDF(*group_blocks.columns)
    return (
        group_cities.join(city_readings.hint("merge"), "city_id")
        .groupBy(*cogroup_keys)
        .cogroup(group_blocks.groupBy(*cogroup_keys))
        .applyInArrow(
            _compute_neighbour_medians,
            ", ".join(f"{name} long" for name in _MEDIAN_COLUMNS),
        )
        .where(f"neighbours >= {max(min_neighbours, 1)}")
        .where(f"abs(2 * own - twice_median) > {round(20 * tolerance)}")
        .selectExpr(
            "city_id",
            "date_from_unix_date(int(day)) AS forecast_date",
            "own / 10 AS temperature_2m_max",
            "neighbours AS neighbour_count",
            "twice_median / 20 AS neighbour_median",
        )
    )
