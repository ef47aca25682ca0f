"""NumPy steps that tasks share: cutting batches, finding words, and hashing them."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 18

# Translation tables that turn each byte into 1 if it belongs to a word.
NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# The multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class TextBuffer(NamedTuple):
    """Texts laid end to end. Text i is `data[bounds[i]:bounds[i + 1]]`."""

    data: bytes
    bounds: np.ndarray


class WordSpans(NamedTuple):
    """The words of some texts as byte spans. Text i has words `bounds[i]` to `bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def chunk_batches(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slices with less than `size` bytes of `text` before their last row, which stays whole."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in iter_runs(offsets(lengths)[:-1] // size):
            yield batch.slice(start, end - start)


def to_text_buffer(column: pa.Array) -> TextBuffer:
    """The bytes of a string or binary column. Nulls are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, places, data = column.buffers()
    bounds = np.frombuffer(places, np.int64, len(column) + 1, 8 * column.offset)
    return TextBuffer(data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0])


def to_binary_array(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of `as_texts`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """A list column whose row i holds `values[bounds[i]:bounds[i + 1]]`."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of consecutive pieces with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of the piece that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions in all these ranges, one range after the other."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True at the first element of each run of equal values."""
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return first


def runs(is_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive ends of the runs that begin where `is_first` is true."""
    bounds = np.append(np.flatnonzero(is_first), len(is_first))
    return bounds[:-1], bounds[1:]


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """The start and exclusive end of each run of equal values."""
    starts, ends = runs(run_start_mask(values))
    return zip(starts.tolist(), ends.tolist())


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """For each of `size` positions, whether one of the ranges holds it."""
    order = np.argsort(starts)
    ends = np.maximum.accumulate(ends[order])
    starts = np.maximum(starts[order], np.append(0, ends)[:-1])
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """The positions at which `width` elements lie within one piece."""
    return expand_ranges(bounds[:-1], np.maximum(np.diff(bounds) - width + 1, 0))


def split_words(texts: TextBuffer, alphabet: bytes = NOT_SPACE) -> WordSpans:
    """The longest runs of the alphabet's bytes within each text."""
    inside = np.frombuffer(texts.data.translate(alphabet), bool)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    seams = texts.bounds[(texts.bounds > 0) & (texts.bounds < len(inside))]
    first[seams], last[seams - 1] = inside[seams], inside[seams - 1]
    starts = np.flatnonzero(first)
    return WordSpans(
        starts, np.flatnonzero(last) + 1, np.searchsorted(starts, texts.bounds)
    )


def uint64_windows(data: bytes) -> np.ndarray:
    """At each position and at the end, the next 8 bytes as one number, padded with zeros."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers without ever merging two."""
    values = (values ^ (values >> 30)) * _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def hash_words(data: bytes, words: WordSpans) -> np.ndarray:
    """A 64-bit hash of all bytes of each word."""
    eights = uint64_windows(data)
    lengths = words.ends - words.starts
    hashes = lengths.astype(np.uint64) * _GOLDEN
    hashes = mix64(hashes ^ (eights[words.starts] & _LOW_BYTES[np.minimum(lengths, 8)]))
    longer = np.flatnonzero(lengths > 8)
    for done in range(8, _LONG_WORD_BYTES, 8):
        left = lengths[longer] - done
        piece = eights[words.starts[longer] + done] & _LOW_BYTES[np.minimum(left, 8)]
        hashes[longer] = mix64(hashes[longer] ^ piece)
        longer = longer[left > 8]
    for word in longer:
        hashes[word] = xxhash.xxh3_64_intdigest(
            data[words.starts[word] : words.ends[word]]
        )
    return hashes


def hash_ngrams(hashes: np.ndarray, width: int, have: int = 1) -> np.ndarray:
    """From hashes of `have` elements at every position, those of `width` elements, by doubling."""
    while have < width:
        step = min(have, width - have)
        joined = hashes[:-step] * _GOLDEN
        joined ^= joined >> 32
        joined += hashes[step:]
        hashes, have = joined, have + step
    return hashes


def min_hash_multipliers(count: int) -> np.ndarray:
    """Odd numbers, each of which puts 32-bit hashes in another random order."""
    return (
        mix64(np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN).astype(np.uint32) | 1
    )
