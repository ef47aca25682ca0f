"""Text quality statistics that measure how closely a text resembles prose."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.llm.arrays import (
    TextBuffer,
    to_text_buffer,
    run_start_mask,
    hash_ngrams,
    chunk_batches,
    mix64,
    offsets,
    segment_ids,
    split_words,
    window_starts,
    hash_words,
)

COUNTS = {
    "n_words": "runs without ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that occur twice or more, the first included",
    "n_lines": "lines with a word",
    "n_capitals": "ASCII capital letters",
    "n_digits": "ASCII digits",
    "n_sentence_ends": "words that end in a full stop, a question mark or an exclamation mark",
}

_REPEAT_WORDS = 3


def text_counts(text: Column | str) -> Column:
    """Return a struct of all `COUNTS` for the full text. Null or empty text yields zeros."""

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def count(column: pa.Array) -> pa.Array:
        chunks = chunk_batches([pa.record_batch({"text": column})])
        counts = [
            pa.record_batch(_compute_counts(to_text_buffer(chunk["text"])))
            for chunk in chunks
        ]
        return pa.concat_batches(counts).to_struct_array()

    return count(text)


def repeated_word_mask(word_hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the words in any trigram that occurs more than once in the same text."""
    starts = window_starts(bounds, _REPEAT_WORDS)
    text_salts = mix64(segment_ids(bounds)[starts].astype(np.uint64))
    ngram_hashes = hash_ngrams(word_hashes, _REPEAT_WORDS)[starts] + text_salts
    order = np.argsort(ngram_hashes)
    is_first = run_start_mask(ngram_hashes[order])
    repeated_starts = starts[order[~(is_first & np.roll(is_first, -1))]]
    is_repeated = np.zeros(len(word_hashes), bool)
    is_repeated[repeated_starts + np.arange(_REPEAT_WORDS)[:, None]] = True
    return is_repeated


def _compute_counts(texts: TextBuffer) -> dict[str, np.ndarray]:
    words = split_words(texts)

    def count_bytes_in(alphabet: bytes | range) -> np.ndarray:
        flags = texts.data.translate(bytes(byte in alphabet for byte in range(256)))
        return np.diff(
            np.searchsorted(np.flatnonzero(np.frombuffer(flags, bool)), texts.bounds)
        )

    def sum_over_words(values: np.ndarray) -> np.ndarray:
        return np.diff(offsets(values)[words.bounds])

    lines_per_text = [
        [
            line
            for line in texts.data[start:end].split(b"\n")
            if line and not line.isspace()
        ]
        for start, end in zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist())
    ]
    continuation_bytes = count_bytes_in(range(0x80, 0xC0))
    last_bytes = np.frombuffer(texts.data, np.uint8)[words.ends - 1]
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": sum_over_words(words.ends - words.starts) - continuation_bytes,
        "n_symbols": count_bytes_in(b"#*$%&|<>"),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
        "n_repeat_words": sum_over_words(
            repeated_word_mask(hash_words(texts.data, words), words.bounds)
        ),
        "n_lines": np.array([len(lines) for lines in lines_per_text]),
        "n_capitals": count_bytes_in(range(ord("A"), ord("Z") + 1)),
        "n_digits": count_bytes_in(b"0123456789"),
        "n_sentence_ends": sum_over_words(np.isin(last_bytes, list(b".?!"))),
    }
