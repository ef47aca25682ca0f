"""Connected components and shortest paths over edge tables of any size and depth.

Advancing one hop per shuffle would take as many Spark jobs as the graph is deep. Instead, each
task fully traverses its local edges, one bounded chunk at a time, and shuffles only propagate
results between chunks. The result is independent of how the edges are partitioned. Giving nearby
nodes consecutive ids keeps paths within chunks, which reduces the number of iterations.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.operators.keyed import keep_first_per_key
from gustline.shipping import register_module_by_value
from gustline.sources.workspace import materialize, materialize_with_count

register_module_by_value(__name__)

EDGES_PER_CHUNK = 2_000_000
NODES_PER_BLOCK = 65_536

# Multiplying by an odd number permutes the 64-bit integers, so the hash has no collisions.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INFINITE_DISTANCE = np.iinfo(np.int64).max


def _with_block(edges: DataFrame) -> DataFrame:
    return edges.withColumn("block", F.expr(f"source DIV {NODES_PER_BLOCK}"))


def _apply_in_chunks(
    edges: DataFrame, func: Callable[[pa.Table], dict], schema: str, chunk_edges: int
) -> DataFrame:
    """Apply `func` to chunks of edges sorted by source. A high-degree node may span several chunks."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_edges):
                buffer.append(batch.slice(start, chunk_edges))
                buffered_rows += buffer[-1].num_rows
                if buffered_rows >= chunk_edges:
                    yield pa.record_batch(func(pa.Table.from_batches(buffer)))
                    buffer, buffered_rows = [], 0
        if buffer:
            yield pa.record_batch(func(pa.Table.from_batches(buffer)))

    # The sort is a total order, so a retried task produces the same chunks and the same rows.
    sorted_edges = edges.repartitionByRange("source", "target").sortWithinPartitions(
        "source", "target"
    )
    return sorted_edges.mapInArrow(process_partition, schema)


def _reindex_nodes(edges: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct nodes, and each edge's source and target as indices into that array."""
    endpoints = np.concatenate([edges["source"].to_numpy(), edges["target"].to_numpy()])
    indices, nodes = pd.factorize(endpoints)
    return nodes, indices[: edges.num_rows], indices[edges.num_rows :]


def contract(edges: pa.Table) -> dict[str, np.ndarray]:
    """Map each node in a chunk to the root of its component within that chunk.

    The root is the node with the smallest hash. This makes every iteration shrink the graph by
    a constant factor, even along a path with sequential node ids.
    """
    nodes, left, right = _reindex_nodes(edges)
    order = np.argsort(nodes.astype(np.uint64) * _HASH_MULTIPLIER)
    rank = np.argsort(order)
    nodes = nodes[order]
    left = rank[left]
    right = rank[right]
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return {"node": nodes, "root": nodes[parent]}


def connected_components(
    edges: DataFrame, chunk_edges: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Assign a `component` id to each `node` of the undirected edges (`source`, `target`).

    Each chunk is contracted to its roots. A node with different roots in different chunks adds
    edges between those roots, and that smaller graph is solved recursively until no edges remain.
    """
    symmetric_edges = edges.selectExpr(
        "inline(array(struct(source, target), struct(target AS source, source AS target)))"
    )
    contracted = _apply_in_chunks(
        symmetric_edges, contract, "node long, root long", chunk_edges
    )
    node_window = Window.partitionBy("node").orderBy("root")
    ranked = contracted.withColumns(
        {
            "least": F.first("root").over(node_window),
            "place": F.row_number().over(node_window),
        }
    )
    roots, conflict_count = materialize_with_count(ranked, "root != least")
    labels = roots.where("place = 1")
    if not conflict_count:
        return labels.selectExpr("node", "root AS component")
    root_edges = (
        roots.where("root != least")
        .selectExpr("root AS source", "least AS target")
        .distinct()
    )
    root_components = connected_components(root_edges, chunk_edges).withColumnRenamed(
        "node", "root"
    )
    return labels.join(root_components.hint("rebalance"), "root", "left").selectExpr(
        "node", "coalesce(component, root) AS component"
    )


def _relax_edges(edges: pa.Table) -> dict[str, np.ndarray]:
    """Relax a chunk's edges until convergence and return the node labels that improved."""
    nodes, source, target = _reindex_nodes(edges)
    length = edges["length"].to_numpy()
    distance, origin = np.full((2, len(nodes)), _INFINITE_DISTANCE)
    distance[source] = edges["distance"].fill_null(_INFINITE_DISTANCE).to_numpy()
    origin[source] = edges["origin"].fill_null(_INFINITE_DISTANCE).to_numpy()

    improved = np.zeros(len(nodes), dtype=bool)
    frontier = distance != _INFINITE_DISTANCE
    while (active_edges := np.flatnonzero(frontier[source])).size:
        src = source[active_edges]
        dst = target[active_edges]
        new_dist = distance[src] + length[active_edges]
        new_origin = origin[src]
        is_better = (new_dist < distance[dst]) | (
            (new_dist == distance[dst]) & (new_origin < origin[dst])
        )
        dst = dst[is_better]
        new_dist = new_dist[is_better]
        new_origin = new_origin[is_better]
        order = np.lexsort((new_origin, new_dist, dst))
        best = order[np.unique(dst[order], return_index=True)[1]]
        distance[dst[best]], origin[dst[best]] = new_dist[best], new_origin[best]
        frontier = np.zeros(len(nodes), dtype=bool)
        frontier[dst] = True
        improved |= frontier
    return {
        "node": nodes[improved],
        "distance": distance[improved],
        "origin": origin[improved],
    }


def find_nearest_origins(
    edges: DataFrame, origins: DataFrame, chunk_edges: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each reachable `node` with its shortest `distance` and nearest `origin` (lowest on ties).

    `edges` are directed, with `source`, `target` and a non-negative integer `length`. `origins`
    has `node` and `origin`. Iterates until no label improves, processing only the node blocks
    that changed in the previous iteration.
    """
    edges = materialize(_with_block(edges))
    labels = origins.selectExpr("node", "0L AS distance", "origin", "true AS is_new")
    while True:
        sources = labels.withColumnRenamed("node", "source")
        active_blocks = _with_block(sources.where("is_new")).select("block").distinct()
        active_edges = edges.join(active_blocks, "block", "left_semi").join(
            sources, "source", "left"
        )
        updates = _apply_in_chunks(
            active_edges,
            _relax_edges,
            "node long, distance long, origin long",
            chunk_edges,
        )
        candidates = labels.withColumn("is_new", F.lit(False)).unionByName(
            updates.withColumn("is_new", F.lit(True))
        )
        best_labels = keep_first_per_key(
            candidates, ["node"], ["distance", "origin", "is_new"]
        )
        labels, improved_count = materialize_with_count(best_labels, "is_new")
        if not improved_count:
            return labels.drop("is_new")
