"""Distributed matching of duplicate text windows, shared by word- and byte-level deduplication.

A window is a fixed number of consecutive units (words or bytes). Its anchor is the minimum hash
of its shorter n-grams (winnowing), so identical windows have the same anchor, and a window whose
anchor occurs only once in the corpus cannot be a duplicate. The steps are:

1. count anchors, and assign each repeated one a bucket (`home`) based on its first occurrence;
2. shuffle the text around repeated anchors by bucket, and split it into shards of bounded size;
3. match windows within each shard using the operator's `MatchStrategy`;
4. merge unresolved windows across shards as sorted runs of 128-bit digests.

To avoid skew, very frequent anchors are salted across many buckets, which keeps shards bounded.
Each shard then emits a single digest for all of its copies of a window.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gustline.llm.arrays import (
    TextBuffer,
    to_binary_array,
    to_list_array,
    to_text_buffer,
    run_start_mask,
    coverage_mask,
    chunk_batches,
    offsets,
    segment_ids,
    expand_ranges,
    runs,
    iter_runs,
)
from gustline.llm.corpus import (
    get_doc_id_type,
    select_keyed_texts,
    get_shuffle_partitions,
)
from gustline.sources.workspace import ScratchTables

SHARD_BYTES = 1 << 19

_WINDOWS_PER_REGION = 1 << 15
_WINDOW_LENGTHS_PER_BUCKET = 8
_COPIES_PER_BUCKET = 64
_WINDOWS_PER_RANGE = 1_000_000

_ENTRY_DTYPE = np.dtype([("digest", "S16"), ("key", "V16"), ("start", "<i4")])
_STARTS_SCHEMA = pa.schema(
    {"key": pa.binary(), "first": pa.int32(), "stop": pa.int32()}
)
_FINDINGS_SCHEMA = pa.schema(
    [*_STARTS_SCHEMA, ("range", pa.int32()), ("run", pa.binary())]
)


class WindowMatches(NamedTuple):
    """Match results for the window starting at each unit of a shard."""

    repeated: np.ndarray
    copy: np.ndarray  # represented by an identical window in the same shard
    undecided: (
        np.ndarray
    )  # may match a window in the shard that it was not compared with
    units: np.ndarray  # the value of each unit


class MatchStrategy(Protocol):
    """Interface for splitting texts into units and matching windows within a shard."""

    window: int
    gram: int

    def unit_bounds(self, texts: TextBuffer) -> np.ndarray:
        """Return each text's start and end offsets in the concatenated units of all texts."""

    def grams(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the `gram` units starting at each unit, and the `unit_bounds`."""

    def byte_spans(
        self, texts: TextBuffer, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert unit spans to byte spans."""

    def match(self, shard: TextBuffer) -> WindowMatches:
        """Find duplicate windows within one shard."""


def remove_repeated_spans(
    docs: DataFrame, method: MatchStrategy, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove repeated spans from each document.

    Returns `doc_id`, `n_units`, `n_removed`, the removed `spans` and the remaining bytes (`kept`).
    """
    texts_df = select_keyed_texts(docs)
    with ScratchTables(docs.sparkSession) as scratch:
        anchors_df, n_windows = _find_repeated_anchors(texts_df, method, scratch)
        n_ranges = max(get_shuffle_partitions(docs), n_windows // _WINDOWS_PER_RANGE)
        regions_df = (
            texts_df.join(anchors_df, "key")
            .select("key", "text", "anchors")
            .mapInArrow(
                partial(_extract_regions, method),
                f"home long, key binary, start int, text binary, anchors {anchors_df.dtypes[1][1]}",
            )
        )
        # Use a total ordering so that a retried task produces the same shards.
        shards_df = regions_df.repartition("home").sortWithinPartitions(
            "home", "key", "start"
        )
        match_fn = partial(_match_shards, method, shard_bytes, n_ranges)
        findings_df = scratch.table(
            shards_df.mapInArrow(match_fn, from_arrow_schema(_FINDINGS_SCHEMA))
        )
        cross_shard_df = (
            findings_df.where("run IS NOT NULL")
            .select("range", "run")
            .repartition("range")
            .sortWithinPartitions("range")
            .mapInArrow(_merge_runs, from_arrow_schema(_STARTS_SCHEMA))
        )
        within_shard_df = findings_df.where("key IS NOT NULL").select(
            *_STARTS_SCHEMA.names
        )
        starts = F.collect_set(F.struct("first", "stop")).alias("starts")
        repeats_df = scratch.result(
            within_shard_df.union(cross_shard_df).groupBy("key").agg(starts)
        )
    return (
        texts_df.join(repeats_df, "key", "left")
        .select("doc_id", "text", "starts")
        .mapInArrow(
            partial(_remove_spans, method),
            f"doc_id {get_doc_id_type(docs)}, n_units long, n_removed long, "
            "spans array<struct<start: long, end: long>>, kept binary",
        )
    )


def _find_repeated_anchors(
    texts_df: DataFrame, method: MatchStrategy, scratch: ScratchTables
) -> tuple[DataFrame, int]:
    """Return the repeated `anchors` for each `key` and the total number of windows they cover."""
    occurrences_df = scratch.table(
        texts_df.select("key", "text").mapInArrow(
            partial(_winnow, method),
            "anchor long, key binary, first int, stop int, recurs boolean",
        )
    )
    units_per_bucket = _WINDOW_LENGTHS_PER_BUCKET * method.window
    repeated_df = scratch.table(
        occurrences_df.groupBy("anchor")
        .agg(
            F.count("*").alias("copies"),
            F.expr(
                f"min(shiftleft(xxhash64(key), 24) | first DIV {units_per_bucket}) AS home"
            ),
            F.expr("sum(stop - first) AS windows"),
            F.bool_or("recurs").alias("recurs"),
        )
        .where("copies > 1 OR recurs")
    )
    n_salts_sql = (
        f"shiftleft(1L, int(log2(greatest(copies DIV {_COPIES_PER_BUCKET}, 1))))"
    )
    anchor_sql = f"struct(first, stop, anchor, copies, xxhash64(home, pmod(hash(key), {n_salts_sql})) home)"
    anchors_df = scratch.table(
        occurrences_df.join(repeated_df, "anchor")
        .groupBy("key")
        .agg(F.expr(f"sort_array(collect_set({anchor_sql})) AS anchors"))
    )
    n_windows = repeated_df.agg(F.sum("windows")).first()[0] or 0
    scratch.drop(occurrences_df, repeated_df)
    return anchors_df, n_windows


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _winnow(
    method: MatchStrategy, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows [`first`, `stop`) that share an anchor.

    In periodic text, a single run contains its anchor many times. `recurs` is true for such runs.
    """
    for chunk in chunk_batches(batches):
        gram_hashes, bounds = method.grams(to_text_buffer(chunk["text"]))
        min_hashes = _sliding_min(gram_hashes, method.window - method.gram + 1)
        text_starts = bounds[:-1]
        n_windows = np.maximum(np.diff(bounds) - method.window + 1, 0)
        n_regions = -(-n_windows // _WINDOWS_PER_REGION)
        region_starts = np.repeat(
            text_starts, n_regions
        ) + _WINDOWS_PER_REGION * expand_ranges(0, n_regions)
        splits = np.union1d(
            np.flatnonzero(run_start_mask(min_hashes)),
            np.append(region_starts, text_starts + n_windows),
        )
        text_idx = np.searchsorted(text_starts, splits[:-1], "right") - 1
        first = splits[:-1] - text_starts[text_idx]
        stop = splits[1:] - text_starts[text_idx]
        in_bounds = first < n_windows[text_idx]
        anchors = min_hashes[splits[:-1][in_bounds]]
        yield pa.record_batch(
            {
                "anchor": anchors.view(np.int64),
                "key": chunk["key"].take(text_idx[in_bounds]),
                "first": first[in_bounds].astype(np.int32),
                "stop": stop[in_bounds].astype(np.int32),
                "recurs": _count_occurrences(anchors, gram_hashes) > 1,
            }
        )


def _count_occurrences(targets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Count each target's occurrences in `hashes`, prefiltering on the low 16 bits."""
    prefilter = np.zeros(1 << 16, bool)
    prefilter[targets.astype(np.uint16)] = True
    candidates = np.sort(hashes[prefilter.take(hashes.astype(np.uint16))])
    return candidates.searchsorted(targets, "right") - candidates.searchsorted(targets)


def _unnest(lists: pa.ListArray, *field_names: str) -> list[np.ndarray]:
    """Flatten a list-of-structs column into parent row indices followed by the named fields."""
    structs = lists.flatten()
    rows = segment_ids(offsets(lists.value_lengths().fill_null(0).to_numpy()))
    return [
        rows,
        *(structs.field(name).to_numpy().astype(np.int64) for name in field_names),
    ]


def _extract_regions(
    method: MatchStrategy, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the text regions around repeated anchors, merging neighbours in the same bucket."""
    for chunk in chunk_batches(batches):
        texts = to_text_buffer(chunk["text"])
        text_idx, first, stop, buckets = _unnest(
            chunk["anchors"], "first", "stop", "home"
        )
        is_first = (
            run_start_mask(text_idx)
            | run_start_mask(buckets)
            | run_start_mask(first // _WINDOWS_PER_REGION)
        )
        is_first[1:] |= first[1:] - stop[:-1] >= method.window
        run_starts, run_ends = runs(is_first)
        text_starts = method.unit_bounds(texts)[text_idx[run_starts]]
        spans = method.byte_spans(
            texts,
            text_starts + first[run_starts],
            text_starts + stop[run_ends - 1] + method.window - 1,
        )
        yield pa.record_batch(
            {
                "home": buckets[run_starts],
                "key": chunk["key"].take(text_idx[run_starts]),
                "start": first[run_starts].astype(np.int32),
                "text": pa.array([texts.data[start:end] for start, end in zip(*spans)]),
                "anchors": to_list_array(
                    chunk["anchors"].flatten(), np.append(0, run_ends)
                ),
            }
        )


def _match_shards(
    method: MatchStrategy,
    shard_bytes: int,
    n_ranges: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's repeated window intervals, then digest runs for cross-shard matching."""
    for shard in chunk_batches(batches, shard_bytes):
        texts = to_text_buffer(shard["text"])
        bounds = method.unit_bounds(texts)
        matches = method.match(texts)
        doc_offsets = shard["start"].to_numpy() - bounds[:-1]

        is_first = run_start_mask(matches.repeated)
        is_first[bounds[:-1]] = True
        first, stop = runs(is_first)
        first, stop = first[matches.repeated[first]], stop[matches.repeated[first]]
        region_idx = np.searchsorted(bounds, first, "right") - 1
        yield _build_findings_batch(
            key=shard["key"].take(region_idx),
            first=first + doc_offsets[region_idx],
            stop=stop + doc_offsets[region_idx],
        )

        is_unresolved = matches.undecided | _cross_shard_mask(
            shard["anchors"], doc_offsets, bounds[-1]
        )
        starts = np.flatnonzero(is_unresolved & ~matches.copy)
        region_idx = np.searchsorted(bounds, starts, "right") - 1
        entries = np.empty(len(starts), _ENTRY_DTYPE)
        units = memoryview(matches.units)
        entries["digest"] = [
            xxhash.xxh3_128_digest(units[start : start + method.window])
            for start in starts.tolist()
        ]
        entries["key"] = np.frombuffer(to_text_buffer(shard["key"]).data, "V16")[
            region_idx
        ]
        entries["start"] = starts + doc_offsets[region_idx]
        yield _sorted_runs(entries, n_ranges)


def _cross_shard_mask(
    anchors: pa.ListArray, doc_offsets: np.ndarray, size: int
) -> np.ndarray:
    """Return a mask of the shard's windows whose anchor also occurs in other shards."""
    region_idx, first, stop, anchor, global_counts = _unnest(
        anchors, "first", "stop", "anchor", "copies"
    )
    _, inverse, local_counts = np.unique(
        anchor, return_inverse=True, return_counts=True
    )
    is_cross_shard = local_counts[inverse] < global_counts
    return coverage_mask(
        (first - doc_offsets[region_idx])[is_cross_shard],
        (stop - doc_offsets[region_idx])[is_cross_shard],
        size,
    )


def _sorted_runs(entries: np.ndarray, n_ranges: int) -> pa.RecordBatch:
    """Sort entries by digest and range-partition them into runs for the merge tasks."""
    entries = entries[np.argsort(entries["digest"])]
    prefixes = entries["digest"].astype("S4").view(">u4").astype(np.int64)
    range_ids = prefixes * n_ranges >> 32
    starts, ends = runs(run_start_mask(range_ids))
    bounds = np.append(0, ends) * _ENTRY_DTYPE.itemsize
    return _build_findings_batch(
        range=range_ids[starts], run=to_binary_array(entries.tobytes(), bounds)
    )


def _build_findings_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    null_column = pa.nulls(len(next(iter(columns.values()))))
    all_columns = {
        name: columns.get(name, null_column) for name in _FINDINGS_SCHEMA.names
    }
    return pa.record_batch(all_columns).cast(_FINDINGS_SCHEMA)


def _merge_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sorted runs in each digest range by binary search and yield duplicate windows.

    The merged run keeps one entry per digest, so it does not grow with the number of duplicates.
    """
    current_range = None
    merged = np.empty(0, _ENTRY_DTYPE)
    for batch in batches:
        range_ids = batch["range"].to_numpy()
        for start, end in iter_runs(range_ids):
            if range_ids[start] != current_range:
                current_range = range_ids[start]
                merged = merged[:0]
            incoming = np.frombuffer(
                to_text_buffer(batch["run"][start:end]).data, _ENTRY_DTYPE
            )
            incoming = incoming[np.argsort(incoming["digest"], kind="stable")]
            is_first = run_start_mask(incoming["digest"])
            positions = np.searchsorted(merged["digest"], incoming["digest"])
            is_seen = positions < np.searchsorted(
                merged["digest"], incoming["digest"], "right"
            )
            is_unique = is_first & np.append(is_first[1:], True) & ~is_seen
            duplicates = np.concatenate(
                [incoming[~is_unique], merged[positions[is_seen & is_first]]]
            )
            merged = np.insert(
                merged, positions[is_first & ~is_seen], incoming[is_first & ~is_seen]
            )
            keys = to_binary_array(
                duplicates["key"].tobytes(), 16 * np.arange(len(duplicates) + 1)
            )
            yield pa.record_batch(
                [keys, duplicates["start"].copy(), duplicates["start"] + 1],
                schema=_STARTS_SCHEMA,
            )


def _remove_spans(
    method: MatchStrategy, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each document's repeated windows into maximal spans and remove them."""
    for chunk in chunk_batches(batches):
        texts = to_text_buffer(chunk["text"])
        bounds = method.unit_bounds(texts)
        text_idx, first, stop = _unnest(chunk["starts"], "first", "stop")
        starts = np.sort(bounds[text_idx] + first)
        ends = np.sort(bounds[text_idx] + stop + method.window - 1)
        is_first = run_start_mask(text_idx)
        is_first[1:] |= starts[1:] > ends[:-1]
        run_starts, run_ends = runs(is_first)
        text_idx = text_idx[run_starts]
        starts = starts[run_starts]
        ends = ends[run_ends - 1]

        span_bounds = np.searchsorted(text_idx, np.arange(len(bounds)))
        spans = pa.StructArray.from_arrays(
            [starts - bounds[text_idx], ends - bounds[text_idx]], ["start", "end"]
        )
        byte_starts, byte_ends = method.byte_spans(texts, starts, ends)
        kept_bytes = np.frombuffer(texts.data, np.uint8)[
            ~coverage_mask(byte_starts, byte_ends, len(texts.data))
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_units": np.diff(bounds),
                "n_removed": np.diff(offsets(ends - starts)[span_bounds]),
                "spans": to_list_array(spans, span_bounds),
                "kept": to_binary_array(
                    kept_bytes,
                    texts.bounds - offsets(byte_ends - byte_starts)[span_bounds],
                ),
            }
        )
