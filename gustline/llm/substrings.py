"""Word-level substring deduplication using seed-and-extend matching."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from gustline.llm.arrays import (
    TextBuffer,
    run_start_mask,
    coverage_mask,
    hash_ngrams,
    offsets,
    runs,
    split_words,
    window_starts,
    hash_words,
)
from gustline.llm.repeats import SHARD_BYTES, WindowMatches, remove_repeated_spans

_LEADERS = 6


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every passage of at least `min_words` words that occurs more than once.

    Words are split on ASCII whitespace and compared by 64-bit hash without normalization. All
    occurrences are removed, including the first and those within one document or in duplicate
    rows. Duplicates are detected in the original input only, not in the remaining text.

    Returns one row per document: `doc_id`, `n_words`, `n_removed`, the maximal removed `spans`
    as word offsets with exclusive ends, and `kept_text` with its whitespace preserved. Texts
    with fewer than `min_words` words are unchanged; null text becomes an empty string.
    """
    if min_words < 1:
        raise ValueError("a passage has at least one word")
    matcher = SeedAndExtendMatcher(window=min_words, gram=max(1, min_words // 2))
    return remove_repeated_spans(docs, matcher, shard_bytes).selectExpr(
        "doc_id",
        "n_units AS n_words",
        "n_removed",
        "spans",
        "string(kept) AS kept_text",
    )


@dataclass(frozen=True)
class SeedAndExtendMatcher:
    """Word-level matcher that seeds on minimizers and extends matches in both directions."""

    window: int
    gram: int

    def unit_bounds(self, texts: TextBuffer) -> np.ndarray:
        return split_words(texts).bounds

    def grams(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        return hash_ngrams(hash_words(texts.data, words), self.gram), words.bounds

    def byte_spans(
        self, texts: TextBuffer, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        return words.starts[starts], words.ends[ends - 1]

    def match(self, shard: TextBuffer) -> WindowMatches:
        """Find duplicate windows in a shard without comparing all pairs of seeds.

        Each seed is compared with its leader, the first pending seed with the same minimizer.
        Equality is transitive, so a seed is resolved once all its windows match a leader's.
        The rest are compared with the next leader. Seeds still pending after `_LEADERS` rounds
        are marked undecided.
        """
        words = split_words(shard)
        word_hashes = hash_words(shard.data, words)
        ngram_hashes = hash_ngrams(word_hashes, self.gram)
        positions, starts, stops = self._seeds(ngram_hashes, words.bounds)
        is_repeated, is_copy = np.zeros((2, len(word_hashes)), bool)
        pending = np.argsort(ngram_hashes[positions], kind="stable")
        for _ in range(_LEADERS):
            is_leader = run_start_mask(ngram_hashes[positions[pending]])
            seed = pending[~is_leader]
            leader = pending[is_leader][np.cumsum(is_leader)[~is_leader] - 1]
            left, right = self._extend(word_hashes, positions[seed], positions[leader])
            shift = positions[seed] - positions[leader]
            low = np.max(
                [positions[seed] - left, starts[seed], starts[leader] + shift], axis=0
            )
            high = np.min(
                [
                    positions[seed] + right - self.window + 1,
                    stops[seed],
                    stops[leader] + shift,
                ],
                axis=0,
            )
            has_match = low < high
            low = low[has_match]
            high = high[has_match]
            shift = shift[has_match]
            is_copy |= coverage_mask(low, high, len(word_hashes))
            is_repeated |= coverage_mask(low - shift, high - shift, len(word_hashes))
            unmatched_cumsum = offsets(~is_copy)
            pending = seed[
                unmatched_cumsum[stops[seed]] > unmatched_cumsum[starts[seed]]
            ]
            if not len(pending):
                break
        is_undecided = coverage_mask(starts[pending], stops[pending], len(word_hashes))
        return WindowMatches(is_repeated | is_copy, is_copy, is_undecided, word_hashes)

    def _seeds(
        self, ngram_hashes: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each minimizer's position and the [start, stop) range of windows that share it."""
        starts = window_starts(bounds, self.window)
        candidates = sliding_window_view(ngram_hashes, self.window - self.gram + 1)
        minimizer_positions = starts + candidates[starts].argmin(axis=1)
        run_starts, run_ends = runs(run_start_mask(minimizer_positions))
        return (
            minimizer_positions[run_starts],
            starts[run_starts],
            starts[run_ends - 1] + 1,
        )

    def _extend(
        self,
        word_hashes: np.ndarray,
        seed_positions: np.ndarray,
        leader_positions: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count the matching words to the left (exclusive) and right (inclusive) of each pair.

        Extension is bounded by the window size. Longer duplicates are covered by additional
        seeds with overlapping extensions.
        """
        max_extension = self.window - self.gram
        contexts = sliding_window_view(
            np.pad(word_hashes, max_extension), max_extension + self.window
        )
        is_equal = contexts[seed_positions] == contexts[leader_positions]
        left = np.logical_and.accumulate(
            is_equal[:, :max_extension][:, ::-1], axis=1
        ).sum(axis=1)
        return left, np.logical_and.accumulate(is_equal[:, max_extension:], axis=1).sum(
            axis=1
        )
