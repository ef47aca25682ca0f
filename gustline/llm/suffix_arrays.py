"""Byte-level substring deduplication using one suffix array per shard."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from gustline.llm.arrays import (
    TextBuffer,
    run_start_mask,
    uint64_windows,
    hash_ngrams,
    mix64,
    window_starts,
)
from gustline.llm.repeats import SHARD_BYTES, WindowMatches, remove_repeated_spans

# A suffix's rank, its successor's rank and its position are packed into one 64-bit sort key.
_POSITION_BITS = 21
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_INITIAL_PREFIX_BYTES = 4


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of at least `min_bytes` bytes that occurs more than once.

    Texts are read as UTF-8, and matches never cross document boundaries. All occurrences are
    removed, including the first, overlapping ones within a document and those in duplicate rows.
    Duplicates are detected in the original input only, not in the remaining bytes.

    Returns one row per document: `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans`
    with exclusive ends, and `kept_bytes`, which is binary because a span may split a character.
    Texts shorter than `min_bytes` are unchanged; null text is treated as empty.
    """
    if not 8 <= min_bytes <= SHARD_BYTES or shard_bytes > 2 * SHARD_BYTES:
        raise ValueError(
            f"min_bytes must be 8 to {SHARD_BYTES}, and shards twice that at most"
        )
    matcher = SuffixArrayMatcher(
        window=min_bytes, gram=min(128, max(8, min_bytes // 3))
    )
    return remove_repeated_spans(docs, matcher, shard_bytes).selectExpr(
        "doc_id", "n_units AS n_bytes", "n_removed", "spans", "kept AS kept_bytes"
    )


@dataclass(frozen=True)
class SuffixArrayMatcher:
    """Byte-level matcher that finds equal windows as adjacent entries in a shard's suffix array."""

    window: int
    gram: int

    def unit_bounds(self, texts: TextBuffer) -> np.ndarray:
        return texts.bounds

    def grams(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        return (
            hash_ngrams(mix64(uint64_windows(texts.data)[:-8].copy()), self.gram, 8),
            texts.bounds,
        )

    def byte_spans(
        self, texts: TextBuffer, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return starts, ends

    def match(self, shard: TextBuffer) -> WindowMatches:
        """Find duplicate windows by common prefix, excluding any that cross a text boundary."""
        suffix_array = build_suffix_array(shard.data, self.window)
        group_ids = np.cumsum(
            build_lcp_array(shard.data, suffix_array, self.window) < self.window
        )
        is_valid_start, is_repeated, is_copy = np.zeros((3, len(suffix_array)), bool)
        is_valid_start[window_starts(shard.bounds, self.window)] = True
        is_valid_suffix = is_valid_start[suffix_array]
        suffix_array = suffix_array[is_valid_suffix]
        matches_previous = ~run_start_mask(group_ids[is_valid_suffix])
        is_copy[suffix_array[matches_previous]] = True
        is_repeated[suffix_array[:-1][matches_previous[1:]]] = True
        byte_values = np.frombuffer(shard.data, np.uint8)
        return WindowMatches(
            is_repeated | is_copy, is_copy, np.zeros_like(is_copy), byte_values
        )


def build_suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Return the suffix positions of `data`, sorted by at least their first `depth` bytes.

    Uses Larsson-Sadakane prefix doubling. Suffixes with the same prefix form a group, ranked by
    its position in the array. Each pass sorts only the groups that still have ties, using the
    rank of the suffix that follows the shared prefix, which doubles the sorted depth.
    """
    size = len(data)
    if size > _POSITION_MASK:
        raise ValueError(f"a suffix array holds at most {_POSITION_MASK} bytes")
    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    slots = suffixes = np.arange(size)
    prefixes = np.ndarray(
        size, ">u4", data + bytes(_INITIAL_PREFIX_BYTES), strides=(1,)
    ).astype(np.int64)
    keys = prefixes << 3 | np.minimum(size - slots, _INITIAL_PREFIX_BYTES)
    sorted_depth = _INITIAL_PREFIX_BYTES
    while len(slots):
        packed = keys << _POSITION_BITS | suffixes
        packed.sort()
        suffix_array[slots] = suffixes = packed & _POSITION_MASK
        if sorted_depth >= depth:
            break
        is_group_start = run_start_mask(packed >> _POSITION_BITS)
        ranks[suffixes] = new_ranks = np.maximum.accumulate(
            (slots + 1) * is_group_start
        )
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = new_ranks[is_tied] << _POSITION_BITS | ranks.take(
            suffixes + sorted_depth, mode="clip"
        )
        sorted_depth *= 2
    return suffix_array


def build_lcp_array(data: bytes, suffix_array: np.ndarray, limit: int) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor, up to `limit`.

    Uses Kasai's algorithm in text order: when a suffix and its predecessor both advance past an
    equal byte, their LCP shrinks by one. Only the last pair in each such run is compared.
    """
    size = len(suffix_array)
    if not size:
        return suffix_array
    positions = np.arange(size)
    predecessors = np.empty(size, np.int64)
    predecessors[suffix_array] = np.append(size, suffix_array[:-1])
    byte_values = np.frombuffer(data + bytes(1), np.uint8)
    continues_run = (predecessors[1:] == predecessors[:-1] + 1) & (
        byte_values[: size - 1] == byte_values[predecessors[:-1]]
    )
    run_ends = np.flatnonzero(np.append(~continues_run, True))
    match_ends = run_ends + _common_prefix_lengths(
        data, run_ends, predecessors[run_ends], limit
    )
    lcp = np.repeat(match_ends, np.diff(run_ends, prepend=-1)) - positions
    return np.minimum(lcp, limit)[suffix_array]


def _common_prefix_lengths(
    data: bytes, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP length of each position pair, up to `limit`, comparing 8 bytes at a time."""
    blocks = uint64_windows(data)
    max_lengths = np.minimum(len(data) - np.maximum(left, right), limit)
    lcp = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    for offset in range(0, limit, 8):
        diff_bits = blocks[left[active] + offset] ^ blocks[right[active] + offset]
        lcp[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        active = active[(diff_bits == 0) & (max_lengths[active] > offset + 8)]
        if not len(active):
            break
    return np.minimum(lcp, max_lengths)
