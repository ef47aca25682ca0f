"""Detect license notices in documents using MinHash LSH over sliding windows.

Templates are grouped by length. For each group, documents are split into tiles of half that
length. A window spans three tiles, so every notice is fully contained in some window. This gives
a lower bound on the Jaccard similarity of window and template, and the LSH bands are tuned to
collide at that similarity with a given probability. Candidates are then verified by exact
shingle containment.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.arrays import (
    ALPHANUMERIC,
    WordSpans,
    to_list_array,
    to_text_buffer,
    hash_ngrams,
    chunk_batches,
    min_hash_multipliers,
    mix64,
    offsets,
    segment_ids,
    expand_ranges,
    split_words,
    window_starts,
    hash_words,
)
from gustline.llm.corpus import select_keyed_texts
from gustline.llm.license_texts import NOTICES

SHINGLE_WORDS = 3
MAX_TEMPLATES = 10_000
MAX_TEMPLATE_CHARS = 16 << 20

_MAX_HASHES = 256
_FILTER_BITS = 18


class Shingles(NamedTuple):
    """Ordered shingle hashes for a batch of texts, with byte spans relative to each text."""

    hashes: np.ndarray
    spans: WordSpans


class BandIndex(NamedTuple):
    """LSH index for one tile size: sorted band `keys` and a prefilter on their leading bits."""

    tile: int
    multipliers: np.ndarray
    keys: np.ndarray
    templates: np.ndarray
    may_be_key: np.ndarray


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = NOTICES,
    containment: float = 0.8,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Return one row per document with `doc_id`, sorted `licenses` and the matching `notices`.

    `templates` holds (license name, text) pairs; each text needs at least three words. A notice
    is a window containing at least the fraction `containment` of a template's three-word
    shingles, ignoring ASCII case and punctuation. For notices no longer than their template, the
    false negative rate is at most `miss_probability`.

    `notices` holds the best match per template (the earliest on ties) as byte offsets `start` and
    `end` (exclusive), `license` and `containment`. When two matches overlap, the one with lower
    containment is dropped so that other versions of the same license are not reported; ties keep
    both. Both arrays are empty if the text is null or has no notices.
    """
    if not 0 < len(templates) <= MAX_TEMPLATES:
        raise ValueError(f"a scan takes 1 to {MAX_TEMPLATES} templates")
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError("the templates are too long to broadcast")
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    template_shingles = _compute_shingles(pa.array([text for _, text in templates]))
    # Broadcast plain tuples so executors without this package can deserialize them.
    index = spark.sparkContext.broadcast(
        [*map(tuple, _build_index(template_shingles, containment, miss_probability))]
    )
    template_table = pa.table(
        {
            "template": np.arange(len(templates)),
            "license": [name for name, _ in templates],
            "wanted": to_list_array(
                template_shingles.hashes.view(np.int64), template_shingles.spans.bounds
            ),
        }
    )
    templates_df = spark.createDataFrame(template_table).withColumn(
        "wanted", F.array_distinct("wanted")
    )
    candidates = texts.select("key", "text").mapInArrow(
        partial(_find_candidates, index),
        "key binary, template long, shingles array<long>, starts array<long>, ends array<long>",
    )
    notices = _select_best_notices(
        _verify_candidates(
            candidates.join(F.broadcast(templates_df), "template"), containment
        )
    )
    return (
        texts.join(notices.hint("rebalance"), "key", "left")
        .select("doc_id", F.coalesce("notices", F.array()).alias("notices"))
        .selectExpr(
            "doc_id",
            "array_sort(array_distinct(notices.license)) AS licenses",
            "notices",
        )
    )


def choose_lsh_params(similarity: float, miss_probability: float) -> tuple[int, int]:
    """Return (bands, rows per band) that miss a pair at `similarity` with at most `miss_probability`.

    More rows make a band more selective, so this uses as many as the hash budget allows.
    """
    if not (0 < similarity < 1 and 0 < miss_probability < 1):
        raise ValueError("similarity and miss chance must lie between 0 and 1")

    def count_required_bands(rows_per_band: int) -> int:
        return math.ceil(
            math.log(miss_probability) / math.log1p(-(similarity**rows_per_band))
        )

    rows_per_band = 1
    while count_required_bands(rows_per_band + 1) * (rows_per_band + 1) <= _MAX_HASHES:
        rows_per_band += 1
    return count_required_bands(rows_per_band), rows_per_band


def _compute_shingles(column: pa.Array) -> Shingles:
    texts = to_text_buffer(column)
    words = split_words(texts, ALPHANUMERIC)
    first_word_idx = window_starts(words.bounds, SHINGLE_WORDS)
    hashes = hash_ngrams(hash_words(texts.data.lower(), words), SHINGLE_WORDS)[
        first_word_idx
    ]
    bounds = np.searchsorted(first_word_idx, words.bounds)
    starts = words.starts[first_word_idx]
    ends = words.ends[first_word_idx + SHINGLE_WORDS - 1]
    text_offsets = texts.bounds[segment_ids(bounds)]
    return Shingles(
        mix64(hashes), WordSpans(starts - text_offsets, ends - text_offsets, bounds)
    )


def _build_index(
    templates: Shingles, containment: float, miss_probability: float
) -> list[BandIndex]:
    sets_by_tile_size = defaultdict(dict)
    for template_id, hashes in enumerate(
        np.split(templates.hashes, templates.spans.bounds[1:-1])
    ):
        if not len(hashes):
            raise ValueError(
                f"template {template_id} has fewer than {SHINGLE_WORDS} words"
            )
        # Any run of up to 2 * tile_size + 1 shingles fits in three consecutive tiles.
        tile_size = 1 << (max(2, len(hashes) // 2) - 1).bit_length()
        sets_by_tile_size[tile_size][template_id] = np.unique(hashes).astype(np.uint32)
    index = []
    for tile_size, shingle_sets in sets_by_tile_size.items():
        min_size = min(map(len, shingle_sets.values()))
        min_overlap = containment * min_size
        n_bands, rows_per_band = choose_lsh_params(
            min_overlap / (3 * tile_size + min_size - min_overlap), miss_probability
        )
        multipliers = min_hash_multipliers(n_bands * rows_per_band).reshape(
            n_bands, rows_per_band
        )
        signatures = [
            (multipliers[..., None] * hashes).min(axis=2)
            for hashes in shingle_sets.values()
        ]
        keys = _band_keys(np.concatenate(signatures).T)
        key_filter = np.zeros(1 << _FILTER_BITS, bool)
        key_filter[keys >> 32 - _FILTER_BITS] = True
        order = np.argsort(keys)
        template_ids = np.repeat(list(shingle_sets), n_bands)[order]
        index.append(
            BandIndex(tile_size, multipliers, keys[order], template_ids, key_filter)
        )
    return index


def _band_keys(rows: Iterable[np.ndarray]) -> np.ndarray:
    keys = np.uint32(0)
    for min_hashes in rows:
        keys = (keys + min_hashes) * np.uint32(0x9E3779B1)
    return keys


def _find_candidates(
    index: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the windows that share an LSH band key with a template."""
    for chunk in chunk_batches(batches):
        hashes, spans = _compute_shingles(chunk["text"])
        for band_index in map(BandIndex._make, index.value if len(hashes) else ()):
            text_idx, starts, template_ids = _find_band_collisions(
                hashes, spans.bounds, band_index
            )
            lengths = np.minimum(
                3 * band_index.tile, spans.bounds[text_idx + 1] - starts
            )
            shingle_idx = expand_ranges(starts, lengths)
            bounds = offsets(lengths)
            yield pa.record_batch(
                {
                    "key": chunk["key"].take(text_idx),
                    "template": template_ids,
                    "shingles": to_list_array(
                        hashes[shingle_idx].view(np.int64), bounds
                    ),
                    "starts": to_list_array(spans.starts[shingle_idx], bounds),
                    "ends": to_list_array(spans.ends[shingle_idx], bounds),
                }
            )


def _find_band_collisions(
    hashes: np.ndarray, bounds: np.ndarray, band_index: BandIndex
) -> tuple[np.ndarray, ...]:
    """Return the text index, first shingle index and template ID of each colliding window.

    Each text is padded with its last shingle to fill its final tile plus two more, so windows
    never cross into the next text.
    """
    lengths = np.diff(bounds)
    n_tiles = np.where(lengths > 0, -(-lengths // band_index.tile) + 2, 0)
    text_idx = segment_ids(offsets(n_tiles))
    tile_starts = bounds[text_idx] + band_index.tile * expand_ranges(0, n_tiles)
    last_shingle_idx = bounds[text_idx + 1] - 1
    tiles = hashes[
        np.minimum(tile_starts + np.arange(band_index.tile)[:, None], last_shingle_idx)
    ].astype(np.uint32)
    windows_by_band, keys_by_band = [], []
    for band_multipliers in band_index.multipliers:
        min_hashes = [
            (tiles * multiplier).min(axis=0) for multiplier in band_multipliers
        ]
        keys = _band_keys(
            np.minimum(np.minimum(row[:-2], row[1:-1]), row[2:]) for row in min_hashes
        )
        windows_by_band.append(
            np.flatnonzero(band_index.may_be_key.take(keys >> 32 - _FILTER_BITS))
        )
        keys_by_band.append(keys[windows_by_band[-1]])
    window_idx, keys = np.concatenate(windows_by_band), np.concatenate(keys_by_band)
    low, high = (
        np.searchsorted(band_index.keys, keys, side) for side in ("left", "right")
    )
    hit_counts = np.where(
        tile_starts[window_idx] <= last_shingle_idx[window_idx], high - low, 0
    )
    packed_pairs = (
        np.repeat(window_idx, hit_counts) * MAX_TEMPLATES
        + band_index.templates[expand_ranges(low, hit_counts)]
    )
    window_idx, template_ids = np.divmod(np.unique(packed_pairs), MAX_TEMPLATES)
    return text_idx[window_idx], tile_starts[window_idx], template_ids


def _verify_candidates(candidates: DataFrame, containment: float) -> DataFrame:
    """Return the windows that meet the containment threshold, trimmed to the matching shingles."""
    return (
        candidates.withColumn("shared", F.array_intersect("shingles", "wanted"))
        .withColumn("containment", F.size("shared") / F.size("wanted"))
        .filter(F.col("containment") >= containment)
        .selectExpr(
            "key",
            "template",
            "license",
            "containment",
            "element_at(starts, int(array_position(shingles, element_at(shared, 1)))) AS start",
            "element_at(ends, int(array_position(shingles, element_at(shared, -1)))) AS end",
        )
    )


def _select_best_notices(matches: DataFrame) -> DataFrame:
    best_match_sql = "min_by(struct(start, end, license, containment), struct(-containment, start, end))"
    is_superseded_sql = (
        "o.containment > n.containment AND o.start < n.end AND n.start < o.end"
    )
    return (
        matches.groupBy("key", "template")
        .agg(F.expr(f"{best_match_sql} AS notice"))
        .groupBy("key")
        .agg(F.expr("sort_array(collect_set(notice)) AS found"))
        .selectExpr(
            "key",
            f"filter(found, n -> NOT exists(found, o -> {is_superseded_sql})) AS notices",
        )
    )
