"""Approximate nearest-neighbour search over city risk profiles, avoiding a full cross join.

Profiles are clustered into cells around k-means centroids, as in an IVF index, and each city
probes only its nearest cells. The search depth is tuned on the data: one exact pass finds the true
neighbours of a small sample, and the depth is set to reach the target recall on them. Cells are
packed into shards, and a query is shuffled once per shard, however many cells it probes there.
"""

import logging
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.numbers import tenths
from gustline.operators.keyed import join_null_safe, keep_first_per_key
from gustline.shipping import register_module_by_value
from gustline.sources.workspace import materialize, materialize_with_count

register_module_by_value(__name__)

log = logging.getLogger(__name__)

TUNING_SAMPLE_SIZE = 256

# Centroids are broadcast, so their number is capped to fit this size.
MAX_CENTROID_BYTES = 128 << 20

_KMEANS_ITERATIONS = 2

# Each task compares about this many queries with as many candidates, regardless of cell size.
CITIES_PER_BLOCK = 20_000

# Number of pairwise distances computed at a time (32 MB).
_PAIRS_PER_BATCH = 2**22

_MISSING_SCORE = np.iinfo(np.int16).min

_PAIR_SORT_ORDER = ("city_id", "profile_distance", "similar_city_id")
_PROFILES_SCHEMA = "city_id long, profile array<short>"
_PAIRS_SCHEMA = "city_id long, similar_city_id long, profile_distance double"


def _to_imputed_matrix(profiles: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert profiles to a score matrix, imputing missing dates with each city's mean."""
    scores = (
        pc.list_flatten(profiles["profile"]).to_numpy().reshape(profiles.num_rows, -1)
    )
    is_present = scores != _MISSING_SCORE
    return (
        np.where(
            is_present, scores, scores.mean(axis=1, where=is_present, keepdims=True)
        )
        / 10
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _find_nearest_indices(
    vectors: np.ndarray, targets: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each vector's `k` nearest targets, nearest first."""
    k = min(k, len(targets))
    half_squared_norms = (targets**2).sum(axis=1) / 2
    batch_size = max(1, _PAIRS_PER_BATCH // len(targets))
    results = []
    for start in range(0, len(vectors), batch_size):
        distance_proxy = (
            half_squared_norms - vectors[start : start + batch_size] @ targets.T
        )
        top_k = np.argpartition(distance_proxy, k - 1, axis=1)[:, :k]
        order = np.take_along_axis(distance_proxy, top_k, axis=1).argsort(axis=1)
        results.append(np.take_along_axis(top_k, order, axis=1))
    return np.concatenate(results)


def _find_nearest_pairs(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's nearest candidates with exact distances, excluding self-matches."""
    query_ids = queries["city_id"].to_numpy()
    candidate_ids = candidates["city_id"].to_numpy()
    nearest, distances = np.empty((len(queries), 0), dtype=int), np.empty(0)
    if len(queries) and len(candidates):
        vectors = _to_imputed_matrix(queries)
        targets = _to_imputed_matrix(candidates)
        nearest = _find_nearest_indices(vectors, targets, k + 1)
        distances = np.column_stack(
            [np.linalg.norm(vectors - targets[column], axis=1) for column in nearest.T]
        )
    pairs = pa.table(
        {
            "city_id": query_ids.repeat(nearest.shape[1]),
            "similar_city_id": candidate_ids[nearest.ravel()],
            "profile_distance": distances.ravel(),
        }
    )
    return pairs.filter(pc.not_equal(pairs["city_id"], pairs["similar_city_id"]))


def build_risk_profiles(forecasts: DataFrame) -> DataFrame:
    """Build each city's `profile`: an int16 array of scores in tenths, one per date in the table."""
    scores = forecasts.select(
        "city_id",
        F.unix_date("forecast_date").alias("day"),
        tenths("risk_score").alias("tenths"),
    )
    all_days = np.sort([day for (day,) in scores.select("day").distinct().collect()])

    def densify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known_scores = batch["known"]
            row_indices = known_scores.value_parent_indices().to_numpy()
            days, values = (
                field.to_numpy() for field in known_scores.flatten().flatten()
            )
            matrix = np.full(
                (batch.num_rows, len(all_days)), _MISSING_SCORE, dtype=np.int16
            )
            matrix[row_indices, all_days.searchsorted(days)] = values
            yield pa.record_batch(
                {"city_id": batch["city_id"], "profile": _to_list_array(matrix)}
            )

    series = scores.groupBy("city_id").agg(
        F.expr("collect_list(struct(day, tenths)) AS known")
    )
    return series.mapInArrow(densify, _PROFILES_SCHEMA)


def _sample_profiles(profiles: DataFrame, city_count: int, size: int) -> pa.Table:
    """Return a deterministic sample of about `size` profiles in pseudorandom order."""
    sample_key = F.pmod(F.xxhash64("city_id"), F.lit(city_count))
    return (
        profiles.where(sample_key < 2 * size + 32)
        .orderBy(sample_key, "city_id")
        .limit(size)
        .toArrow()
    )


def _sum_profiles_by_cell(
    centres: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's profiles by cell, appending the profile count as the last element."""
    sums = np.zeros(np.add(centres.value.shape, (0, 1)))
    for batch in batches:
        vectors = _to_imputed_matrix(batch)
        cells = _find_nearest_indices(vectors, centres.value, 1)[:, 0]
        totals = pd.DataFrame(vectors).assign(cities=1).groupby(cells).sum()
        sums[totals.index] += totals.to_numpy()
    cells = np.flatnonzero(sums[:, -1])
    yield pa.record_batch({"cell": cells, "sums": _to_list_array(sums[cells])})


def _train_centroids(profiles: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Run k-means iterations over all profiles. Only per-cell sums leave the executors."""
    for _ in range(_KMEANS_ITERATIONS):
        broadcast_centres = profiles.sparkSession.sparkContext.broadcast(centres)
        totals = (
            profiles.mapInArrow(
                partial(_sum_profiles_by_cell, broadcast_centres),
                "cell long, sums array<double>",
            )
            .select("cell", F.posexplode("sums"))
            .groupBy("cell", "pos")
            .agg(F.sum("col").alias("total"))
            .toArrow()
            .sort_by([("cell", "ascending"), ("pos", "ascending")])
        )
        sums = totals["total"].to_numpy().reshape(-1, centres.shape[1] + 1)
        centres = sums[:, :-1] / sums[:, -1:]
    return centres


def _with_nearest_cells(
    profiles: DataFrame, centres: Broadcast, n_cells: int
) -> DataFrame:
    """Add `cells`, the `n_cells` nearest cell IDs. `centres` broadcasts (cell IDs, centroids)."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_ids, centroids = centres.value
        for batch in batches:
            cells = cell_ids[
                _find_nearest_indices(_to_imputed_matrix(batch), centroids, n_cells)
            ]
            yield batch.append_column("cells", _to_list_array(cells))

    return profiles.mapInArrow(assign_cells, f"{_PROFILES_SCHEMA}, cells array<long>")


def _tune_search_depth(
    candidates: DataFrame, queries: pa.Table, centres: Broadcast, k: int, recall: float
) -> int:
    """Return the number of cells to probe to reach the target `recall` on the sample queries."""

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = _find_nearest_pairs(queries, pa.table(batch), k)
            neighbour_cells = batch["cell"].take(
                pc.index_in(pairs["similar_city_id"], batch["city_id"])
            )
            yield from pairs.append_column("cell", neighbour_cells).to_batches()

    exact_pairs = candidates.mapInArrow(search_exact, f"{_PAIRS_SCHEMA}, cell long")
    ground_truth = keep_first_per_key(
        exact_pairs, ["city_id"], ["profile_distance", "similar_city_id"], k
    )
    cell_ids, centroids = centres.value
    probe_orders = cell_ids[
        _find_nearest_indices(_to_imputed_matrix(queries), centroids, len(cell_ids))
    ].tolist()
    probe_order_by_city = dict(zip(queries["city_id"].to_pylist(), probe_orders))
    depths = [
        probe_order_by_city[row.city_id].index(row.cell) + 1
        for row in ground_truth.collect()
    ]
    return math.ceil(np.quantile(depths or [1], recall))


def _search_shard(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's `k` nearest candidates from the cells it probes in this shard."""
    probed_cells = pd.Series(pc.list_flatten(queries["cells"]).to_numpy())
    query_indices = pc.list_parent_indices(queries["cells"])
    candidate_cells = candidates["cell"].to_pandas()
    probes_by_cell = probed_cells.groupby(probed_cells).indices
    results = [_find_nearest_pairs(queries[:0], candidates, k)]
    for cell, candidate_indices in candidate_cells.groupby(
        candidate_cells
    ).indices.items():
        if cell in probes_by_cell:
            cell_queries = queries.take(query_indices.take(probes_by_cell[cell]))
            results.append(
                _find_nearest_pairs(cell_queries, candidates.take(candidate_indices), k)
            )
    pairs = pa.concat_tables(results).sort_by(
        [(name, "ascending") for name in _PAIR_SORT_ORDER]
    )
    ids = pairs["city_id"].to_numpy()
    return pairs.filter(np.arange(len(ids)) - ids.searchsorted(ids) < k)


def _search_cells(
    queries: DataFrame,
    candidates: DataFrame,
    cell_sizes: np.ndarray,
    k: int,
    block_cities: int,
) -> DataFrame:
    """Partition the cells into shards by cumulative size and search each shard in blocks."""
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    shard_size = min(block_cities, math.ceil(cell_sizes.sum() / parallelism))
    offsets_sql = (
        f"array({', '.join(f'{end}L' for end in np.cumsum([0, *cell_sizes]))})"
    )
    start = f"{offsets_sql}[int(cell)]"
    end = f"{offsets_sql}[int(cell) + 1]"
    candidate_shard_sql = (
        f"({start} + pmod(xxhash64(city_id), {end} - {start})) DIV {shard_size}"
    )
    cell_shards_sql = (
        f"sequence({start} DIV {shard_size}, ({end} - 1) DIV {shard_size})"
    )
    query_shards_sql = (
        f"explode(array_distinct(flatten(transform(cells, cell -> {cell_shards_sql}))))"
    )

    queries = queries.withColumn("shard", F.expr(query_shards_sql))
    block_counts = queries.groupBy("shard").agg(
        F.expr(f"ceil(count(*) / {block_cities}) AS blocks")
    )
    salted_queries = join_null_safe(queries, block_counts, ["shard"]).selectExpr(
        "city_id",
        "profile",
        "cells",
        "shard",
        "pmod(xxhash64(city_id), blocks) AS block",
    )
    replicated_candidates = join_null_safe(
        candidates.withColumn("shard", F.expr(candidate_shard_sql)),
        block_counts,
        ["shard"],
    ).selectExpr(
        "city_id",
        "profile",
        "cell",
        "shard",
        "explode(sequence(0L, blocks - 1)) AS block",
    )
    return (
        salted_queries.groupBy("shard", "block")
        .cogroup(replicated_candidates.groupBy("shard", "block"))
        .applyInArrow(lambda left, right: _search_shard(left, right, k), _PAIRS_SCHEMA)
    )


def _find_candidate_pairs(
    profiles: DataFrame,
    city_count: int,
    k: int,
    recall: float,
    block_cities: int,
    tuning_sample_size: int,
) -> DataFrame:
    sc = profiles.sparkSession.sparkContext
    max_cells = MAX_CENTROID_BYTES // (
        8 * profiles.select(F.size("profile")).first()[0]
    )
    n_cells = min(math.isqrt(city_count), max_cells)
    # Centroids are biased towards their seed cities, so tune the search on different cities.
    sample = _sample_profiles(profiles, city_count, tuning_sample_size + n_cells)
    tuning_queries = sample.take(np.arange(min(tuning_sample_size, len(sample))))
    centroids = _train_centroids(profiles, _to_imputed_matrix(sample)[-n_cells:])

    # Among duplicate profiles, only the k + 1 with the lowest IDs can appear in any result.
    hashed = profiles.withColumn("mark", F.xxhash64("profile"))
    pruned = keep_first_per_key(hashed, ["mark"], ["city_id"], k + 1).drop("mark")
    all_centres = sc.broadcast((np.arange(len(centroids)), centroids))
    assignments = _with_nearest_cells(pruned, all_centres, 1)
    candidates = materialize(
        assignments.selectExpr("city_id", "profile", "cells[0] AS cell")
    )
    cell_sizes = np.bincount(
        *zip(*candidates.groupBy("cell").count().collect())
    ).astype(int)
    nonempty_cells = np.flatnonzero(cell_sizes)
    centres = sc.broadcast((nonempty_cells, centroids[nonempty_cells]))

    # Probing k + 1 cells yields enough neighbours even if each cell holds a single candidate.
    depth = max(
        k + 1, _tune_search_depth(candidates, tuning_queries, centres, k, recall)
    )
    log.info(
        "each city searches %d of %d cells",
        min(depth, len(nonempty_cells)),
        len(nonempty_cells),
    )
    queries = materialize(_with_nearest_cells(profiles, centres, depth))
    return _search_cells(queries, candidates, cell_sizes, k, block_cities)


def find_similar_cities(
    forecasts: DataFrame,
    k: int = 5,
    recall: float = 0.97,
    block_cities: int = CITIES_PER_BLOCK,
    tuning_sample_size: int = TUNING_SAMPLE_SIZE,
) -> DataFrame:
    """Return each city's `k` approximate nearest neighbours, ranked by exact profile distance.

    The search is tuned to reach roughly the target `recall` on `tuning_sample_size` cities.
    """
    profiles, city_count = materialize_with_count(build_risk_profiles(forecasts))
    if city_count:
        pairs = _find_candidate_pairs(
            profiles, city_count, k, recall, block_cities, tuning_sample_size
        )
    else:
        pairs = forecasts.sparkSession.createDataFrame([], _PAIRS_SCHEMA)
    rank_window = Window.partitionBy("city_id").orderBy(
        "profile_distance", "similar_city_id"
    )
    return pairs.select(
        "city_id",
        F.row_number().over(rank_window).alias("similarity_rank"),
        "similar_city_id",
        "profile_distance",
    ).where(f"similarity_rank <= {k}")
