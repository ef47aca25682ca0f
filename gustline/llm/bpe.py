"""Byte-level BPE that encodes each distinct word in the corpus only once.

Texts are split into pre-tokens, called words here. Each block of documents is dictionary-encoded
as indices into its own list of distinct words, so even the most frequent word is shuffled only
once per block. Words are hash-partitioned into buckets and encoded there. Their token ids are
joined back to the blocks and reassembled in document order.
"""

import base64
import hashlib
import heapq
import os
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_text_buffer,
    chunk_batches,
    offsets,
    iter_runs,
)
from gustline.llm.corpus import get_doc_id_type, select_texts, get_shuffle_partitions
from gustline.sources.workspace import ScratchTables

# Pre-tokenization pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_VOCABULARY_BYTES = 64 << 20
BLOCK_WORDS = 7_000_000

_DISTINCT_WORDS_IN_MEMORY = 1_000_000
_WORDS_PER_BATCH = 250_000
_SEPARATOR = b"\xff"  # never occurs in valid UTF-8

# Each block is a single row of several megabytes and is already compressed.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 << 20),
}


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary in which each token's rank is both its id and its merge priority."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary has a token for every byte")
        if (
            sum(map(len, self.ranks)) + 8 * max(self.ranks.values())
            > MAX_VOCABULARY_BYTES
        ):
            raise ValueError("the vocabulary is too large to broadcast")

    @classmethod
    def read(cls, path: str | os.PathLike, pattern: str = SPLIT_PATTERN) -> Self:
        """Read a local rank file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            return cls(
                {base64.b64decode(token): int(rank) for token, rank in pairs}, pattern
            )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return one row per document with its `doc_id` and the `token_ids` of its full text.

    There are no special tokens. Null and empty texts produce no ids. A block is flushed at the
    first document boundary after it reaches `block_words` words.
    """
    return _encode_blocks(docs, vocabulary, block_words).mapInArrow(
        _reassemble, f"doc_id {get_doc_id_type(docs)}, token_ids array<int>"
    )


def decode(
    spark: SparkSession, token_ids: Column | str, vocabulary: Vocabulary
) -> Column:
    """Decode a column of token ids to bytes. Nulls stay null, and unknown ids raise an error.

    The token lookup table is broadcast and indexed by id within each task, which preserves
    token order without a shuffle.
    """
    token_table = _broadcast_token_table(spark, vocabulary)

    @F.arrow_udf("binary")
    def join_tokens(id_lists: pa.Array) -> pa.Array:
        return _join_tokens(id_lists, token_table.value)

    return join_tokens(token_ids)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode documents and decode the ids in the same task, avoiding an extra Python worker.

    Adds the `decoded` bytes, and `ids_sha256` over the ids as little-endian 32-bit integers.
    """
    token_table = _broadcast_token_table(docs.sparkSession, vocabulary)

    def reassemble_and_decode(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _reassemble(batches):
            id_lists = batch["token_ids"]
            digests = [
                hashlib.sha256(np.asarray(ids.values, "<u4")).hexdigest()
                for ids in id_lists
            ]
            batch = batch.append_column("ids_sha256", pa.array(digests))
            yield batch.append_column(
                "decoded", _join_tokens(id_lists, token_table.value)
            )

    return _encode_blocks(docs, vocabulary, BLOCK_WORDS).mapInArrow(
        reassemble_and_decode,
        f"doc_id {get_doc_id_type(docs)}, token_ids array<int>, ids_sha256 string, decoded binary",
    )


def _encode_blocks(
    docs: DataFrame, vocabulary: Vocabulary, block_words: int
) -> DataFrame:
    """Group documents into blocks and join each block to the token ids of its distinct words."""
    spark = docs.sparkSession
    n_buckets = get_shuffle_partitions(docs)
    ranks = spark.sparkContext.broadcast(dict(vocabulary.ranks))
    pretokenized = select_texts(docs).mapInArrow(
        partial(_split_blocks, vocabulary.pattern, block_words, n_buckets),
        f"doc_ids array<{get_doc_id_type(docs)}>, lengths binary, positions array<binary>, "
        "buckets binary, words array<struct<bucket: int, words: binary>>",
    )
    with ScratchTables(spark) as scratch:
        blocks = scratch.result(
            pretokenized.withColumn("block", F.monotonically_increasing_id()),
            _LARGE_ROW_WRITE_OPTIONS,
        )
    encoded_words = (
        blocks.select("block", F.inline("words"))
        .repartitionById(n_buckets, "bucket")
        .mapInArrow(partial(_encode_words, ranks), "block long, bucket int, ids binary")
        .groupBy("block")
        .agg(F.expr("sort_array(collect_list(struct(bucket, ids))).ids AS ids"))
    )
    return blocks.drop("words").join(encoded_words.hint("merge"), "block", "left")


def _broadcast_token_table(spark: SparkSession, vocabulary: Vocabulary) -> Broadcast:
    by_id = {rank: token for token, rank in vocabulary.ranks.items()}
    return spark.sparkContext.broadcast(
        pa.array([by_id.get(i) for i in range(max(by_id) + 1)])
    )


def _join_tokens(id_lists: pa.Array, token_table: pa.Array) -> pa.Array:
    bounds = offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    chunks = []
    for start, end in iter_runs(bounds[:-1] // _WORDS_PER_BATCH):
        tokens = token_table.take(id_lists[start:end].flatten())
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        data, token_bounds = to_text_buffer(tokens)
        texts = to_binary_array(
            data, token_bounds[bounds[start : end + 1] - bounds[start]]
        )
        chunks.append(pc.if_else(id_lists[start:end].is_valid(), texts, None))
    return pa.concat_arrays(chunks)


def merge_pairs(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

    A heap keeps the running time near linear for very long words.
    """
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(word[start : start + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = next_start[start]
        if not start < middle < end or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, 0, start
        if start and (rank := get_rank(word[prev_start[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_start[start], end))
        if end < size and (rank := get_rank(word[start : next_start[end]])) is not None:
            heapq.heappush(heap, (rank, start, next_start[end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start : next_start[start]]])
        start = next_start[start]
    return ids


def _pack(values: np.ndarray) -> bytes:
    """Compress mostly small integers by grouping similarly distributed bytes into streams."""
    high = (values >> 8).astype("<i4")
    low = values.astype(np.uint8)
    prefixes = np.minimum(high, 255).astype(np.uint8)
    overflow = high[prefixes == 255].view(np.uint8).reshape(-1, 4).T
    streams = (prefixes, low[prefixes == 0], low[prefixes > 0], *overflow)
    frames = [zstandard.compress(stream.tobytes(), 1) for stream in streams]
    return len(values).to_bytes(4) + b"".join(frames)


def _unpack(packed: bytes) -> np.ndarray:
    size = int.from_bytes(packed[:4])
    decompressor = zstandard.ZstdDecompressor().decompressobj(read_across_frames=True)
    data = np.frombuffer(decompressor.decompress(packed[4:]), np.uint8)
    prefixes, low, overflow = np.split(data, [size, 2 * size])
    values = prefixes.astype(np.int32)
    values[prefixes == 255] = np.frombuffer(overflow.reshape(4, -1).T.tobytes(), "<i4")
    values <<= 8
    values[np.argsort(prefixes > 0, kind="stable")] |= low
    return values


def _chunk_ranges(lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the ranges of a block's documents whose positions are packed and unpacked together."""
    return iter_runs(offsets(lengths)[:-1] // _WORDS_PER_BATCH)


class _Block:
    """A block of documents, dictionary-encoded as indices into its distinct words."""

    def __init__(self) -> None:
        self.numbers: dict[str, int] = defaultdict(count().__next__)
        self.doc_ids: list[pa.Scalar] = []
        self.positions: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_id: pa.Scalar, words: list[str]) -> None:
        self.doc_ids.append(doc_id)
        self.positions.append(
            np.fromiter(map(self.numbers.__getitem__, words), "<i4", len(words))
        )
        self.size += len(words)

    def is_full(self, block_words: int) -> bool:
        n_entries = len(self.numbers) + len(self.doc_ids)
        return self.size >= block_words or n_entries >= _DISTINCT_WORDS_IN_MEMORY

    def as_row(self, n_buckets: int) -> pa.RecordBatch:
        """Serialize to one row, reindexing and bucketing words in descending frequency order."""
        lengths = np.array([len(document) for document in self.positions])
        chunks = [self.positions[start:end] for start, end in _chunk_ranges(lengths)]
        counts = sum(
            np.bincount(np.concatenate(c), minlength=len(self.numbers)) for c in chunks
        )
        by_count = np.argsort(-counts, kind="stable")
        new_indices = np.argsort(by_count).astype(np.int32)
        words = np.array([word.encode() for word in self.numbers], object)[by_count]
        buckets = np.fromiter(map(xxhash.xxh32_intdigest, words), np.int64) % n_buckets
        by_bucket = np.argsort(buckets, kind="stable")
        payloads = [
            (buckets[by_bucket[start]], _SEPARATOR.join(words[by_bucket[start:end]]))
            for start, end in iter_runs(buckets[by_bucket])
        ]
        return pa.record_batch(
            {
                "doc_ids": to_list_array(
                    pa.array(self.doc_ids), np.array([0, len(self.doc_ids)])
                ),
                "lengths": [_pack(lengths)],
                "positions": [
                    [_pack(new_indices[np.concatenate(chunk)]) for chunk in chunks]
                ],
                "buckets": [_pack(buckets)],
                "words": pa.array(
                    [
                        [
                            (bucket, zstandard.compress(payload))
                            for bucket, payload in payloads
                        ]
                    ],
                    pa.list_(pa.struct({"bucket": pa.int32(), "words": pa.binary()})),
                ),
            }
        )


def _split_blocks(
    pattern: str, block_words: int, n_buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    splitter, block = regex.compile(pattern), _Block()
    if splitter.groups:
        raise ValueError("the split pattern must not capture groups")
    for chunk in chunk_batches(batches):
        for doc_id, text in zip(
            chunk["doc_id"], chunk["text"].cast(pa.binary()).to_pylist()
        ):
            block.add(
                doc_id,
                splitter.findall(text.decode(errors="replace"), concurrent=False),
            )
            if block.is_full(block_words):
                yield block.as_row(n_buckets)
                block = _Block()
    if block.doc_ids:
        yield block.as_row(n_buckets)


def _encode_words(
    ranks: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode the words of each (block, bucket) row. An extra low bit flags each word's last id."""
    cache: dict[bytes, bytes] = {}
    for batch in batches:
        encoded = []
        for payload in batch["words"]:
            if len(cache) > _DISTINCT_WORDS_IN_MEMORY:
                cache.clear()
            words = zstandard.decompress(payload.as_py()).split(_SEPARATOR)
            for word in set(words).difference(cache):
                flagged = array(
                    "i", [token << 1 for token in merge_pairs(word, ranks.value)]
                )
                flagged[-1] |= 1
                cache[word] = flagged.tobytes()
            encoded.append(
                _pack(np.frombuffer(b"".join(map(cache.get, words)), np.intc))
            )
        yield batch.select(["block", "bucket"]).append_column(
            "ids", pa.array(encoded, pa.binary())
        )


def _reassemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            lengths, buckets = (
                _unpack(batch[col][row].as_py()) for col in ("lengths", "buckets")
            )
            ids_by_bucket = [
                _unpack(packed) for packed in batch["ids"][row].as_py() or []
            ]
            flagged = np.concatenate([np.empty(0, np.int32), *ids_by_bucket])
            word_tokens = to_list_array(
                flagged >> 1, np.append(0, np.flatnonzero(flagged & 1) + 1)
            )
            word_tokens = word_tokens.take(
                np.argsort(np.argsort(buckets, kind="stable"))
            )
            doc_ids = batch["doc_ids"][row].values
            for (start, end), positions in zip(
                _chunk_ranges(lengths), batch["positions"][row].values
            ):
                tokens = word_tokens.take(_unpack(positions.as_py()))
                bounds = tokens.offsets.to_numpy()[offsets(lengths[start:end])]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start:end],
                        "token_ids": to_list_array(tokens.values, bounds),
                    }
                )
