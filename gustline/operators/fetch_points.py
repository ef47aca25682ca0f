"""Reduce API quota usage by letting nearby cities share the forecast of a larger neighbour.

In descending population order, a city becomes a fetch point unless one already lies within the
radius. This greedy rule is sequential, but each decision depends only on larger cities nearby.
Large tiles therefore apply it in parallel and leave unresolved any city that depends on another
tile. The next iteration shifts the tile grid and processes the unresolved cities.

Each tile receives only the top few cities of each small grid cube. The cube's diagonal is within
the radius, so one fetch point covers the whole cube and dense areas need no extra iterations.
"""

from functools import reduce
from itertools import count, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.operators.keyed import keep_first_per_key
from gustline.operators.proximity import (
    arc_to_chord_km,
    compute_clique_id,
    compute_cube_id,
    get_city_points,
    find_pairs_within_radius,
)
from gustline.shipping import register_module_by_value
from gustline.sources.workspace import materialize, materialize_with_count

register_module_by_value(__name__)

TILE_RADII = 32

# Cities evaluated per cube in one iteration. The rest stay unresolved unless they are covered.
CITIES_PER_CUBE = 3

# Shifting by an irrational fraction of a tile ensures that tile boundaries never repeat.
_TILE_SHIFT = (5**0.5 - 1) / 2


def _rank_order(city_id: str) -> list[Column | str]:
    return [F.desc_nulls_last("population"), city_id]


def _find_guaranteed_points(chord_km: float, tile: pa.Table) -> pa.Table:
    """Return the cities in a tile that are fetch points regardless of decisions in other tiles."""
    tile = tile.sort_by([("population", "descending"), ("city_id", "ascending")])
    positions = np.column_stack([tile[axis].to_numpy() for axis in "xyz"])
    cube_ids = tile["cube"].to_numpy()
    is_rest = tile["is_rest"].to_numpy()
    uncertain = ~tile["is_home"].to_numpy()
    covered = np.zeros(len(tile), dtype=bool)
    selected = np.zeros(len(tile), dtype=bool)
    for i, position in enumerate(positions):
        if cube_ids[i] in cube_ids[selected] if is_rest[i] else covered[i]:
            continue
        distances = np.linalg.norm(positions - position, axis=1)
        if is_rest[i]:
            uncertain |= distances <= 2 * chord_km
        elif uncertain[i]:
            uncertain |= distances <= chord_km
        else:
            selected[i] = True
            covered |= distances <= chord_km
    return tile.filter(selected).drop_columns(["cube", "is_rest", "tile", "is_home"])


def _decide(
    open_cities: DataFrame, radius_km: float, number: int, per_cube: int
) -> DataFrame:
    """Select the fetch points for iteration `number`.

    Each city is sent to its own tile and replicated to any other tile it may affect. The first
    city after a cube's top `per_cube` represents all the rest. Unless the cube gets a fetch point,
    any of those could become one, so smaller cities around the cube stay unresolved.
    """
    chord_km = arc_to_chord_km(radius_km)
    tile_km = TILE_RADII * max(radius_km, 1)
    shift = tile_km * (number * _TILE_SHIFT % 1)
    corners = product((shift - 2.001 * chord_km, shift + 2.001 * chord_km), repeat=3)
    tile_ids = F.array_distinct(
        F.array(*(compute_cube_id(tile_km, corner) for corner in corners))
    )
    rank = F.row_number().over(
        Window.partitionBy("cube").orderBy(*_rank_order("city_id"))
    )
    candidates = (
        open_cities.withColumn("cube", compute_clique_id(radius_km))
        .withColumn("rank", rank)
        .filter(F.col("rank") <= per_cube + 1)
        .withColumn("is_rest", F.col("rank") > per_cube)
        .withColumn("tile", F.explode(tile_ids))
        .withColumn("is_home", F.col("tile") == compute_cube_id(tile_km, [shift] * 3))
        .drop("rank")
    )
    return candidates.groupBy("tile").applyInArrow(
        lambda tile: _find_guaranteed_points(chord_km, tile), open_cities.schema
    )


def assign_fetch_points(
    cities: DataFrame, radius_km: float = 10, cities_per_cube: int = CITIES_PER_CUBE
) -> DataFrame:
    """Map each city to the most populous fetch point within the radius, with the distance to it.

    Fetch points are more than the radius apart, so a city matches only a few even in dense areas.
    """
    city_points = get_city_points(cities).select("city_id", "population", "x", "y", "z")
    open_cities, point_dfs = city_points, []
    for iteration in count():
        new_points = materialize(
            _decide(open_cities, radius_km, iteration, cities_per_cube)
        )
        point_dfs.append(new_points.withColumnRenamed("city_id", "point_id"))
        covered = find_pairs_within_radius(
            open_cities.drop("population"), point_dfs[-1], radius_km
        )
        open_cities, open_count = materialize_with_count(
            open_cities.join(covered, "city_id", "left_anti")
        )
        if not open_count:
            break
    pairs = find_pairs_within_radius(
        city_points.drop("population"), reduce(DataFrame.union, point_dfs), radius_km
    )
    return keep_first_per_key(pairs, ["city_id"], _rank_order("point_id")).selectExpr(
        "city_id", "point_id", "floor(distance_km * 1000 + 0.5D) / 1000 AS distance_km"
    )
