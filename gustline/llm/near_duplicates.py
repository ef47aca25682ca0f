"""Cluster near-duplicate documents by word-shingle similarity using a MinHash LSH forest.

Each tree labels a document with a few MinHash digits. The sorted labels act as a trie, in which
documents sharing a prefix form a contiguous range. The search starts with full labels and shortens
the prefix until the recall estimated from the candidate pairs reaches the target. Only then are
the texts re-read to verify the pairs exactly.

Identical shingle sets are first deduplicated into one node. Each node is shuffled to the leader of
every branch it shares, and each leader's nodes are partitioned into tiles of bounded size. A tile
emits link counts and a spanning forest, so large clusters never expand into one row per pair.

Joins over all branches or all texts are forced to be sort-merge joins. Spark estimates exploded
rows as if each array had one element, so it would otherwise broadcast the entire forest of a
mid-sized corpus.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from gustline.llm.arrays import (
    to_list_array,
    to_text_buffer,
    run_start_mask,
    hash_ngrams,
    chunk_batches,
    min_hash_multipliers,
    mix64,
    offsets,
    segment_ids,
    expand_ranges,
    iter_runs,
    split_words,
    hash_words,
)
from gustline.llm.corpus import (
    DOCUMENT_ORDER,
    get_doc_id_type,
    select_keyed_rows,
    select_keyed_texts,
)
from gustline.operators.graphs import connected_components, contract
from gustline.sources.workspace import ScratchTables

# A label is the tree index followed by _DIGITS digits of _DIGIT_BITS bits each.
_DIGITS, _DIGIT_BITS = 8, 7

_BINS = 100
_SHINGLES_PER_NODE = 1024
_ROWS_PER_SEARCH = 32
_COLUMNS_PER_PRODUCT = 2048


@dataclass(frozen=True)
class LshForestConfig:
    """Similarity and recall settings for the LSH forest. A tile holds about twice `block_nodes`."""

    shingle_words: int = 5
    threshold: float = 0.8
    target_recall: float = 0.9999
    trees: int = 32
    block_nodes: int = 768

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.trees < 64 and self.shingle_words > 0
        ):
            raise ValueError(
                "a forest needs a threshold in (0, 1], 1 to 63 trees and shingles"
            )
        if self.chance(self.threshold, 1) < self.target_recall:
            raise ValueError("too few trees for this recall")

    def chance(self, similarity: float | np.ndarray, depth: int) -> float | np.ndarray:
        """Return the probability that two sets share a `depth`-digit prefix in at least one tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    @property
    def least_depth(self) -> int:
        """The longest prefix that meets the target recall even if every link is at the threshold."""
        return self.depth_for(np.zeros(_BINS + 1), _DIGITS)

    def depth_for(self, histogram: np.ndarray, depth: int) -> int:
        """Return the greatest depth that meets the target recall, given the links found at `depth`.

        A link found with probability p is weighted by 1 / p. A small pseudocount is added at the
        threshold so that the search does not stop early when it has found few links.
        """
        similarity = np.maximum(np.arange(_BINS + 1) / _BINS, self.threshold)
        estimated_links = histogram / self.chance(similarity, depth)
        estimated_links[0] += 10
        for candidate_depth in range(depth, 1, -1):
            if (
                np.average(
                    self.chance(similarity, candidate_depth), weights=estimated_links
                )
                >= self.target_recall
            ):
                return candidate_depth
        return 1


def cluster_near_duplicates(
    docs: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Return one row per document with `key`, `doc_id`, `class_id`, `n_links` and `is_first`.

    Two documents are linked if the exact Jaccard similarity of their hashed shingles meets the
    threshold. Words are split on ASCII whitespace without normalization, and a text shorter than
    one shingle is treated as a single shingle. `n_links` counts all linked rows, including exact
    duplicates and repeated rows. A cluster is a connected component of the links. `is_first` marks
    its lowest `doc_id` (nulls last), which is also its `class_id`. Null and blank texts have no
    links.
    """
    texts = select_keyed_texts(docs)
    signature_schema = "digest binary, size int, labels array<long>"
    with ScratchTables(docs.sparkSession) as scratch:
        signatures = scratch.table(
            texts.mapInArrow(
                partial(_compute_signatures, forest),
                f"key binary, doc_id {get_doc_id_type(docs)}, {signature_schema}",
            )
        )
        nodes = scratch.table(
            signatures.filter("size > 0")
            .groupBy("digest", "size")
            .agg(
                F.expr(f"min(struct({DOCUMENT_ORDER})) AS first"),
                F.expr("count(*) AS copies"),
                F.expr("first(labels) AS labels"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        assignments = scratch.table(_assign_blocks(nodes, forest, scratch))
        depth = _choose_prefix_depth(_group_into_tiles(assignments), forest)
        distinct_texts = texts.select("key", "text").dropDuplicates(["key"])
        with_text = assignments.join(distinct_texts.hint("merge"), "key")
        verified_links = scratch.table(
            _verify_candidates(_group_into_tiles(with_text), forest, depth)
        )
        clusters = scratch.table(_resolve_clusters(nodes, verified_links))
        return scratch.result(
            signatures.join(clusters, "digest", "left").selectExpr(
                "key",
                "doc_id",
                "IF(first IS NULL, doc_id, first.doc_id) AS class_id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(first.key = key, true) AS is_first",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Keep the first row of each cluster from `cluster_near_duplicates`, with all its columns.

    Rows with the same ID and text are deduplicated to one.
    """
    representative_keys = (
        cluster_near_duplicates(docs, forest)
        .filter("is_first")
        .select("key")
        .distinct()
    )
    rows = select_keyed_rows(docs).dropDuplicates(["key"])
    return rows.join(representative_keys.hint("merge"), "key", "left_semi").select(
        "row.*"
    )


def _shingle_sets(column: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    texts = to_text_buffer(column)
    words = split_words(texts)
    word_hashes = hash_words(texts.data, words)
    shingles = mix64(hash_ngrams(word_hashes, shingle_words))
    shingle_sets = []
    for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if end - start < shingle_words:
            shingle_sets.append(mix64(hash_ngrams(word_hashes[start:end], end - start)))
        else:
            sorted_shingles = np.sort(shingles[start : end - shingle_words + 1])
            shingle_sets.append(sorted_shingles[run_start_mask(sorted_shingles)])
    return shingle_sets


def _compute_signatures(
    forest: LshForestConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the digest, size and per-tree labels of each document's shingle set."""
    multipliers = min_hash_multipliers(forest.trees * _DIGITS)
    digit_shifts = _DIGIT_BITS * np.arange(_DIGITS)[::-1, None]
    for chunk in chunk_batches(batches):
        shingle_sets = _shingle_sets(chunk["text"], forest.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int32)
        shingles, starts = (
            np.concatenate(shingle_sets).astype(np.uint32),
            offsets(sizes[sizes > 0])[:-1],
        )
        min_hashes = np.array(
            [np.minimum.reduceat(shingles * m, starts) for m in multipliers]
        )
        digits = (mix64(min_hashes.astype(np.uint64)) >> 64 - _DIGIT_BITS).astype(
            np.int64
        )
        labels = (
            (digits.reshape(forest.trees, _DIGITS, len(starts)) << digit_shifts)
            .sum(axis=1)
            .T
        )
        labels |= np.arange(forest.trees) << _DIGITS * _DIGIT_BITS
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "doc_id": chunk["doc_id"],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "size": sizes,
                "labels": to_list_array(
                    labels.ravel(), offsets((sizes > 0) * forest.trees)
                ),
            }
        )


def _prefix_shift(depth: int) -> int:
    """Return the number of label bits that follow a `depth`-digit prefix."""
    return _DIGIT_BITS * (_DIGITS - depth)


def _assign_blocks(
    nodes: DataFrame, forest: LshForestConfig, scratch: ScratchTables
) -> DataFrame:
    """Return each node that shares a branch, once per `leader`, with that leader's `blocks` count.

    A branch is a prefix of the minimum depth, so it covers all longer prefixes. Each branch is
    assigned to the lowest leader of its lowest node ID, which co-locates nearly all branches of a
    cluster. `trees` is a bitmask of the trees in which the node is assigned to this leader.
    """
    branches = nodes.select(
        "node", "size", F.posexplode("labels").alias("tree", "label")
    )
    branches = branches.withColumn(
        "branch", F.shiftright("label", _prefix_shift(forest.least_depth))
    )
    shared_branches = (
        branches.groupBy("branch")
        .agg(F.min("node").alias("least"), F.count("*").alias("nodes"))
        .filter("nodes > 1")
    )
    direct_assignments = scratch.table(
        branches.join(shared_branches.hint("rebalance").hint("merge"), "branch")
        .groupBy("node", "size", "least")
        .agg(F.expr("bit_or(shiftleft(1L, tree)) AS trees"))
    )
    leaders = direct_assignments.groupBy("node").min("least").toDF("least", "leader")
    assignments = (
        direct_assignments.join(leaders.hint("rebalance"), "least")
        .groupBy("node", "size", "leader")
        .agg(F.bit_or("trees").alias("trees"))
    )
    total_weight_sql = (
        f"sum(least(greatest(1, size / {_SHINGLES_PER_NODE}), {forest.block_nodes}))"
    )
    block_counts = assignments.groupBy("leader").agg(
        F.expr(f"ceil({total_weight_sql} / {forest.block_nodes}) blocks")
    )
    return assignments.join(block_counts.hint("rebalance"), "leader").join(
        nodes.select("node", "copies", "labels", "first.key"), "node"
    )


def _group_into_tiles(assignments: DataFrame) -> GroupedData:
    """Group nodes by leader and block pair (`low`, `high`), including each block with itself."""
    return (
        assignments.withColumn("block", F.expr("pmod(xxhash64(node), blocks)"))
        .withColumn("other", F.expr("explode(sequence(0, blocks - 1))"))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("key", "size", "blocks", "other")
        .groupBy("leader", "low", "high")
    )


def _choose_prefix_depth(tiles: GroupedData, forest: LshForestConfig) -> int:
    """Shorten the prefix until the target recall is met, estimating similarity from label digits."""

    def build_similarity_histogram(tile: pa.Table) -> pa.Table:
        labels = _label_matrix(tile)
        histogram = np.zeros(_BINS + 1, np.int64)
        for left, right in _iter_candidate_pairs(tile, forest, depth):
            diff_bits, digit_mask = labels[left] ^ labels[right], (1 << _DIGIT_BITS) - 1
            n_equal_digits = sum(
                (diff_bits >> _prefix_shift(n + 1) & digit_mask == 0).sum(axis=1)
                for n in range(_DIGITS)
            )
            histogram += np.bincount(
                n_equal_digits * _BINS // (forest.trees * _DIGITS), None, _BINS + 1
            )
        percents = np.flatnonzero(histogram)
        return pa.table({"percent": percents, "pairs": histogram[percents]})

    depth = _DIGITS
    while depth > forest.least_depth:
        tile_histograms = tiles.applyInArrow(
            build_similarity_histogram, "percent long, pairs long"
        )
        link_histogram = np.zeros(_BINS + 1)
        for percent, n_pairs in (
            tile_histograms.groupBy("percent").sum("pairs").collect()
        ):
            link_histogram[percent] = (
                n_pairs if percent >= forest.threshold * _BINS else 0
            )
        if (next_depth := forest.depth_for(link_histogram, depth)) == depth:
            break
        depth = next_depth
    return depth


def _verify_candidates(
    tiles: GroupedData, forest: LshForestConfig, depth: int
) -> DataFrame:
    """Verify pairs exactly and return each linked `node`'s link count and cluster `root` per tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        left, right = np.hstack(
            [np.empty((2, 0), np.int64), *_iter_candidate_pairs(tile, forest, depth)]
        )
        if len(left):
            chunks = chunk_batches(tile.select(["text"]).to_batches())
            shingle_sets = [
                s
                for c in chunks
                for s in _shingle_sets(c["text"], forest.shingle_words)
            ]
            is_match = _jaccard(shingle_sets, left, right) >= forest.threshold
            left, right = left[is_match], right[is_match]
        node_ids = tile["node"].to_numpy()
        copy_counts = tile["copies"].to_numpy()
        link_counts = np.bincount(
            np.append(left, right), copy_counts[np.append(right, left)]
        ).astype(np.int64)
        member_idx, root_idx = contract(
            pa.table({"source": left, "target": right})
        ).values()
        return pa.table(
            {
                "node": node_ids[member_idx],
                "root": node_ids[root_idx],
                "links": link_counts[member_idx],
            }
        )

    return tiles.applyInArrow(verify_tile, "node long, root long, links long")


def _label_matrix(tile: pa.Table) -> np.ndarray:
    return (
        tile["labels"].combine_chunks().flatten().to_numpy().reshape(tile.num_rows, -1)
    )


def _iter_candidate_pairs(
    tile: pa.Table, forest: LshForestConfig, depth: int
) -> Iterator[np.ndarray]:
    """Yield batches of row index pairs in a tile that share a `depth`-digit prefix.

    A pair may occur under several leaders. Only the leader of its first shared branch emits it.
    """
    labels = _label_matrix(tile)
    block_ids = tile["block"].to_numpy()
    left_rows, right_rows = (
        np.flatnonzero(block_ids == tile[column][0].as_py())
        for column in ("low", "high")
    )
    is_assigned = tile["trees"].to_numpy()[:, None] >> np.arange(forest.trees) & 1 == 1
    prefixes = labels >> _prefix_shift(depth)
    leaves = np.argsort(prefixes[right_rows], axis=None)
    trie = prefixes[right_rows].ravel()[leaves]
    leaves = right_rows[leaves // forest.trees]
    for start in range(0, len(left_rows), _ROWS_PER_SEARCH):
        probe_rows = left_rows[start : start + _ROWS_PER_SEARCH]
        low, high = (
            trie.searchsorted(prefixes[probe_rows].ravel(), side)
            for side in ("left", "right")
        )
        is_candidate = np.zeros((len(probe_rows), len(labels)), bool)
        is_candidate[
            segment_ids(offsets(high - low)) // forest.trees,
            leaves[expand_ranges(low, high - low)],
        ] = True
        if tile["low"][0] == tile["high"][0]:
            is_candidate &= probe_rows[:, None] < np.arange(len(labels))
        probe_idx, right = np.nonzero(is_candidate)
        shares_branch = labels[probe_rows[probe_idx]] ^ labels[
            right
        ] < 1 << _prefix_shift(forest.least_depth)
        yield np.array([probe_rows[probe_idx], right])[
            :, is_assigned[probe_rows[probe_idx], shares_branch.argmax(axis=1)]
        ]


def _jaccard(
    shingle_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each pair of sets using incidence matrix products."""
    shingles = np.concatenate(shingle_sets)
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    order = np.argsort(shingles)
    is_first = run_start_mask(shingles[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_idx = segment_ids(offsets(sizes))[order[is_shared]]
    column_idx = np.cumsum(is_first[is_shared]) - 1
    in_left, in_right = (
        np.bincount(side, minlength=len(sizes)) > 0 for side in (left, right)
    )
    overlap = np.zeros((in_left.sum(), in_right.sum()))
    for start, end in iter_runs(column_idx // _COLUMNS_PER_PRODUCT):
        local_columns = column_idx[start:end] - column_idx[start]
        incidence = np.zeros((len(sizes), local_columns[-1] + 1), np.float32)
        incidence[set_idx[start:end], local_columns] = 1
        overlap += incidence[in_left] @ incidence[in_right].T
    overlap = overlap[np.cumsum(in_left)[left] - 1, np.cumsum(in_right)[right] - 1]
    return overlap / (sizes[left] + sizes[right] - overlap)


def _resolve_clusters(nodes: DataFrame, verified_links: DataFrame) -> DataFrame:
    """Return each `digest` with links or exact duplicates, its `n_links` and its cluster's `first`."""
    edges = verified_links.filter("node != root").selectExpr(
        "node AS source", "root AS target"
    )
    link_counts = verified_links.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = (
        nodes.join(
            link_counts.join(connected_components(edges), "node"), "node", "left"
        )
        .filter("copies > 1 OR links > 0")
        .selectExpr(
            "digest",
            "first",
            "coalesce(component, node) AS component",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )
    representatives = linked_nodes.groupBy("component").agg(
        F.min("first").alias("first")
    )
    return linked_nodes.drop("first").join(
        representatives.hint("rebalance"), "component"
    )
