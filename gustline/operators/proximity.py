"""Exact radius and nearest-neighbour searches without a cross join.

Locations are converted to 3D Cartesian points, where a great-circle radius becomes a chord length
and neither the poles nor the antimeridian need special handling. Space is divided into cubes twice
as wide as the radius, so each query probes the eight surrounding cubes with an equi-join.

Dense cubes are recursively split into octants (an octree) until their parts are small. A query
uses each part's bounding box to prune it, accept it whole or descend into it. A dense area
therefore costs a few extra steps instead of an all-pairs comparison.
"""

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.operators.keyed import keep_first_per_key
from gustline.sources.workspace import materialize, materialize_with_count

EARTH_RADIUS_KM = 6371.0

# A cube with more points than this is dense. It is split until no part exceeds 1/16 of this count.
DENSE_THRESHOLD = 512

# A part ID uses three bits per split and must fit in 64 bits.
_MAX_SPLIT_DEPTH = 20

# A cube ID packs three grid coordinates, each below 2**20 in magnitude.
_AXIS_STRIDES = {"x": 2**42, "y": 2**21, "z": 1}
_MIN_SIDE_KM = 0.01
_AREA_KM = 2048

# Query rows use x, y and z. Candidate points use px, py and pz.
_POINT_RENAMES = {axis: f"p{axis}" for axis in _AXIS_STRIDES}
_BBOX_COLUMNS = [f"{end}_{axis}" for axis in _AXIS_STRIDES for end in ("low", "high")]


def _vector_norm_sql(template: str) -> str:
    """Build SQL for the Euclidean norm of the vector whose component on each axis is `template`."""
    squares = (f"({template}) * ({template})".format(axis) for axis in _AXIS_STRIDES)
    return f"sqrt({' + '.join(squares)})"


_CHORD_SQL = _vector_norm_sql("{0} - p{0}")
_MIN_BBOX_DISTANCE_SQL = _vector_norm_sql("greatest(low_{0} - {0}, {0} - high_{0}, 0)")
_MAX_BBOX_DISTANCE_SQL = _vector_norm_sql("greatest({0} - low_{0}, high_{0} - {0})")


def arc_to_chord_km(arc: float) -> float:
    """Convert a great-circle distance to a straight-line chord length, in km."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc / (2 * EARTH_RADIUS_KM), math.pi / 2))


def chord_to_arc_km(chord: Column) -> Column:
    """Convert a straight-line chord length to a great-circle distance, in km."""
    half_sine = chord / (2 * EARTH_RADIUS_KM)
    return F.asin(F.when(half_sine > 1, 1.0).otherwise(half_sine)) * (
        2 * EARTH_RADIUS_KM
    )


def with_cartesian_coords(locations: DataFrame) -> DataFrame:
    """Add x, y and z in km, dropping rows with null or out-of-range coordinates."""
    return locations.filter(
        "lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180"
    ).selectExpr(
        "*",
        f"{EARTH_RADIUS_KM}D * cos(radians(lat)) * cos(radians(lng)) AS x",
        f"{EARTH_RADIUS_KM}D * cos(radians(lat)) * sin(radians(lng)) AS y",
        f"{EARTH_RADIUS_KM}D * sin(radians(lat)) AS z",
    )


def get_city_points(cities: DataFrame) -> DataFrame:
    """Return stored cities with valid coordinates as Cartesian points, keyed by `city_id`."""
    return with_cartesian_coords(cities.withColumnRenamed("id", "city_id"))


def compute_cube_id(side_km: float, offsets: Sequence[float] = (0, 0, 0)) -> Column:
    """Return the ID of the cube containing a row's x, y and z after adding `offsets`."""
    terms = (
        f"floor(({axis} + {offset}D) / {side_km}D) * {stride}"
        for (axis, stride), offset in zip(_AXIS_STRIDES.items(), offsets)
    )
    return F.expr(" + ".join(terms))


def compute_clique_id(radius_km: float) -> Column:
    """Return an ID that points share only if they are all within the radius of each other."""
    side = 0.999 * arc_to_chord_km(radius_km) / math.sqrt(3)
    return compute_cube_id(side) if side >= _MIN_SIDE_KM else F.xxhash64(*_AXIS_STRIDES)


def _cube_side_km(radius_km: float) -> float:
    return max(2.001 * arc_to_chord_km(radius_km), _MIN_SIDE_KM)


def _assign_cubes(points: DataFrame, radius_km: float) -> DataFrame:
    cubes = points.withColumns(
        {"cube": compute_cube_id(_cube_side_km(radius_km)), "part": F.expr("1L")}
    )
    return cubes.withColumnsRenamed(_POINT_RENAMES)


def _build_cube_probes(queries: DataFrame, radius_km: float) -> DataFrame:
    """Explode each query into one probe per surrounding cube. `bound` is the max chord length."""
    corner = compute_cube_id(
        _cube_side_km(radius_km), [-arc_to_chord_km(radius_km)] * 3
    )
    offsets = ", ".join(
        f"{sum(step)}L"
        for step in product(*((0, stride) for stride in _AXIS_STRIDES.values()))
    )
    return (
        queries.withColumns(
            {"corner": corner, "bound": F.lit(arc_to_chord_km(radius_km))}
        )
        .selectExpr("*", f"explode(array({offsets})) AS step")
        .selectExpr("* EXCEPT (corner, step)", "corner + step AS cube", "1L AS part")
    )


def _join_probes_to_points(
    probes: DataFrame, points: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Join probes to the points within their `bound` and add `distance_km`.

    Spark underestimates the size of exploded rows, so a merge hint prevents a broadcast join.
    """
    return (
        probes.join(points.hint("merge"), [*keys, "cube", "part"])
        .filter(f"{_CHORD_SQL} <= bound")
        .withColumn("distance_km", chord_to_arc_km(F.expr(_CHORD_SQL)))
        .drop("cube", "part", "bound", *_POINT_RENAMES.values())
    )


def find_pairs_within_radius(
    queries: DataFrame, points: DataFrame, radius_km: float
) -> DataFrame:
    """Return every (query, point) pair within the radius, with its `distance_km`.

    Dense cubes are not split, so use this only for points that are known to be well separated.
    """
    return _join_probes_to_points(
        _build_cube_probes(queries, radius_km), _assign_cubes(points, radius_km)
    )


def _compute_bounding_boxes(
    points: DataFrame, keys: Sequence[str], max_part_size: int
) -> DataFrame:
    """Compute each part's `size` and bounding box.

    `is_split` flags parts that exceed `max_part_size` and have a non-zero extent.
    """
    bbox_exprs = (f"{agg}(p{axis})" for axis in _AXIS_STRIDES for agg in ("min", "max"))
    has_extent = " OR ".join(f"low_{axis} < high_{axis}" for axis in _AXIS_STRIDES)
    return (
        points.groupBy(*keys, "cube", "part")
        .agg(
            F.count("*").alias("size"),
            *(F.expr(e).alias(name) for e, name in zip(bbox_exprs, _BBOX_COLUMNS)),
        )
        .withColumn("is_split", F.expr(f"size > {max_part_size} AND ({has_extent})"))
    )


def _find_dense_cubes(
    points: DataFrame, keys: Sequence[str], crowd_size: int
) -> DataFrame | None:
    """Return the bounding boxes of the dense cubes, or None if there are none."""
    boxes = _compute_bounding_boxes(points, keys, crowd_size).filter(
        f"size > {crowd_size}"
    )
    dense_cubes, dense_count = materialize_with_count(boxes)
    return dense_cubes if dense_count else None


def _split_dense_cubes(
    points: DataFrame, dense_cubes: DataFrame, keys: Sequence[str], crowd_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split dense cubes into octrees. Return the reassigned points and the boxes at each depth.

    A whole cube is part 1, and the octants of part n are parts 8n to 8n + 7.
    """
    octant = " + ".join(
        f"IF(p{axis} > (low_{axis} + high_{axis}) / 2, {2**bit}, 0)"
        for bit, axis in enumerate(_AXIS_STRIDES)
    )
    boxes_by_depth = [dense_cubes]
    for depth in range(1, _MAX_SPLIT_DEPTH + 1):
        points = materialize(
            points.join(boxes_by_depth[-1], [*keys, "cube", "part"], "left")
            .withColumn("part", F.expr(f"IF(is_split, 8 * part + {octant}, part)"))
            .select(*points.columns)
        )
        max_part_size = (
            max(crowd_size // 16, 1) if depth < _MAX_SPLIT_DEPTH else sys.maxsize
        )
        boxes = _compute_bounding_boxes(
            points.filter(f"part >= {8**depth}"), keys, max_part_size
        )
        boxes, split_count = materialize_with_count(boxes, "is_split")
        boxes_by_depth.append(boxes)
        if not split_count:
            break
    return points, boxes_by_depth


def _with_bounding_boxes(
    probes: DataFrame, boxes: DataFrame, depth: int, keys: Sequence[str]
) -> DataFrame:
    """Join this depth's bounding boxes to the probes, dropping probes of empty octants."""
    joined = probes.join(boxes, [*keys, "cube", "part"], "left")
    return joined.filter(f"size IS NOT NULL OR part < {8**depth}") if depth else joined


def _expand_to_octants(probes: DataFrame) -> DataFrame:
    """Explode each probe of a split part into one probe per octant."""
    child_parts = "explode(IF(is_split, sequence(8 * part, 8 * part + 7), array(part)))"
    return probes.withColumn("part", F.expr(child_parts)).drop(
        "size", "is_split", *_BBOX_COLUMNS
    )


def find_nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    radius_km: float,
    *,
    search_id: str,
    point_id: str,
    keys: Sequence[str] = (),
    count: int = 1,
    crowd_size: int = DENSE_THRESHOLD,
) -> DataFrame:
    """Return each query's `count` nearest points within the radius that match on `keys`.

    Both inputs need x, y and z columns. Points are ranked by `metres`, the distance rounded to
    whole metres, then by lowest `point_id`. Queries with no point within the radius are omitted.
    """
    query_key = [*keys, search_id]
    probes = _build_cube_probes(queries, radius_km)
    points = _assign_cubes(points, radius_km)
    if (dense_cubes := _find_dense_cubes(points, keys, crowd_size)) is not None:
        candidates = keep_first_per_key(
            points, [*keys, *_POINT_RENAMES.values()], [point_id], count
        )
        points, boxes_by_depth = _split_dense_cubes(
            candidates, dense_cubes, keys, crowd_size
        )
        # If a part has at least `count` points, anything over a metre beyond its farthest corner
        # can be pruned.
        part_bound = F.expr(
            f"IF(size >= {count}, {_MAX_BBOX_DISTANCE_SQL} + 0.002D, NULL)"
        )
        bound = F.min(F.least("bound", part_bound)).over(Window.partitionBy(*query_key))
        for depth, boxes in enumerate(boxes_by_depth):
            bounded = _with_bounding_boxes(probes, boxes, depth, keys).withColumn(
                "bound", bound
            )
            probes = _expand_to_octants(
                bounded.filter(f"{_MIN_BBOX_DISTANCE_SQL} <= bound")
            )
    matches = _join_probes_to_points(probes, points, keys)
    with_metres = matches.withColumn(
        "metres", F.expr("floor(distance_km * 1000 + 0.5D)")
    )
    return keep_first_per_key(with_metres, query_key, ["metres", point_id], count)


@dataclass(frozen=True)
class Neighbourhoods:
    """The cities within a radius of each city, itself included, as disjoint blocks.

    A block is keyed by `block` and `part`. It is either a single city (its ID and part 0) or a
    whole part of a dense cube. `reach` maps each `city_id` to its nearby blocks, and
    `crowd_members` maps each part of a dense cube to its cities.
    """

    reach: DataFrame
    crowd_members: DataFrame


def build_neighbourhoods(
    cities: DataFrame, radius_km: float, crowd_size: int = DENSE_THRESHOLD
) -> Neighbourhoods:
    """Precompute each city's neighbours from its x, y and z, for reuse across dates."""
    points = _assign_cubes(
        cities.selectExpr("city_id AS member_id", *_AXIS_STRIDES), radius_km
    )
    probes = _build_cube_probes(cities.select("city_id", *_AXIS_STRIDES), radius_km)
    dense_points = points.limit(0)
    boxes_by_depth = []
    blocks = []
    if (dense_cubes := _find_dense_cubes(points, (), crowd_size)) is not None:
        points, boxes_by_depth = _split_dense_cubes(points, dense_cubes, (), crowd_size)
        dense_points = points.join(dense_cubes, "cube", "left_semi")

    is_contained = f"coalesce({_MAX_BBOX_DISTANCE_SQL} <= bound, false)"
    for depth, boxes in enumerate(boxes_by_depth):
        candidates = materialize(
            _with_bounding_boxes(probes, boxes, depth, ()).filter(
                f"{_MIN_BBOX_DISTANCE_SQL} <= bound"
            )
        )
        blocks.append(
            candidates.filter(is_contained).selectExpr(
                "city_id", "cube AS block", "part"
            )
        )
        probes = _expand_to_octants(candidates.filter(f"NOT {is_contained}"))
    blocks.append(
        _join_probes_to_points(probes, points).selectExpr(
            "city_id", "member_id AS block", "0L AS part"
        )
    )

    ancestors = f"transform(sequence(0, {len(boxes_by_depth)}), n -> shiftright(part, least(3 * n, 63)))"
    members = dense_points.selectExpr(
        "cube AS block",
        f"explode(array_remove({ancestors}, 0L)) AS part",
        "member_id AS city_id",
    )
    return Neighbourhoods(materialize(reduce(DataFrame.union, blocks)), members)


def build_clique_graph(
    points: DataFrame, radius_km: float, key: str, crowd_size: int = DENSE_THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Contract Cartesian points into cliques and link those with the same `key` within the radius.

    Returns `points` with their clique's `node`, and one edge from `source` to `target` for each
    pair of adjacent cliques, regardless of their size. One representative point per clique
    resolves most pairs. For the rest, only points near the other clique's bounding box are searched.
    """
    points = materialize(points.withColumn("clique", compute_clique_id(radius_km)))
    bbox_exprs = (f"{agg}({axis})" for axis in _AXIS_STRIDES for agg in ("min", "max"))
    bounds = (F.expr(e).alias(name) for e, name in zip(bbox_exprs, _BBOX_COLUMNS))
    # Assigning node IDs by area keeps most edges within one task of the connected components step.
    cliques = materialize(
        points.groupBy(key, "clique")
        .agg(F.min(F.struct(*_AXIS_STRIDES)).alias("one"), *bounds)
        .select(key, "clique", "one.*", *_BBOX_COLUMNS)
        .withColumn("area", compute_cube_id(_AREA_KM))
        .hint("rebalance", "area", key)
        .sortWithinPartitions("area", key, "clique")
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = points.join(cliques.select(key, "clique", "node"), [key, "clique"]).drop(
        "clique"
    )

    def select_cliques_as(side: str) -> DataFrame:
        box = F.struct(*_BBOX_COLUMNS).alias(f"{side}_box")
        return cliques.select(key, *_AXIS_STRIDES, F.col("node").alias(side), box)

    search_km = 3.001 * radius_km
    chord = arc_to_chord_km(radius_km)
    bbox_gap = (
        "greatest(source_box.low_{0} - target_box.high_{0},"
        " target_box.low_{0} - source_box.high_{0}, 0)"
    )
    pairs, unresolved_count = materialize_with_count(
        _join_probes_to_points(
            _build_cube_probes(select_cliques_as("source"), search_km),
            _assign_cubes(select_cliques_as("target"), search_km),
            [key],
        )
        .filter(f"source < target AND {_vector_norm_sql(bbox_gap)} <= {chord}D")
        .withColumn("is_sure", F.col("distance_km") < 0.999 * radius_km),
        "NOT is_sure",
    )
    edges = pairs.filter("is_sure").select("source", "target")
    if not unresolved_count:
        return members, edges

    def get_boundary_points(side: str, other_side: str) -> DataFrame:
        unresolved = pairs.filter("NOT is_sure").select(
            "source", "target", f"{other_side}_box.*"
        )
        side_points = members.select(F.col("node").alias(side), *_AXIS_STRIDES)
        candidates = unresolved.join(side_points, side).filter(
            f"{_MIN_BBOX_DISTANCE_SQL} <= {chord}D"
        )
        coord_hash = F.xxhash64(*_AXIS_STRIDES).alias(f"{side}_spot")
        return candidates.select(
            "source", "target", *_AXIS_STRIDES, coord_hash
        ).distinct()

    matches = find_nearest_neighbours(
        get_boundary_points("source", "target"),
        get_boundary_points("target", "source"),
        radius_km,
        search_id="source_spot",
        point_id="target_spot",
        keys=["source", "target"],
        crowd_size=crowd_size,
    )
    return members, materialize(
        edges.union(matches.select("source", "target").distinct())
    )
