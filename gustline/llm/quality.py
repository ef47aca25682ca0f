"""Document quality grading using ordinal cumulative-link regression on hashed text features.

A single weight vector scores each text, and ordered thresholds convert the score to a probability
for every grade: P(grade >= k) = sigmoid(score - threshold k). Word presence features detect a
single toxic word in a long document. Word shape frequencies detect tables, all-caps text and
repetition in any language.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm.arrays import (
    ALPHANUMERIC,
    to_list_array,
    to_text_buffer,
    run_start_mask,
    chunk_batches,
    mix64,
    segment_ids,
    runs,
    split_words,
    hash_words,
)
from gustline.llm.ordinal import SparseMatrix, fit_sparse
from gustline.llm.samples import labelled_sample
from gustline.llm.text_statistics import repeated_word_mask
from gustline.sources.workspace import ScratchTables

_FEATURE_BITS = 31


def _char_class(byte: int) -> int:
    """Map a byte to "a" (lowercase or non-ASCII), "A" (uppercase), "0" (digit) or itself."""
    character = chr(byte) if byte < 128 else "a"
    for class_char, predicate in (
        ("a", str.islower),
        ("A", str.isupper),
        ("0", str.isdigit),
    ):
        if predicate(character):
            return ord(class_char)
    return byte


_CHAR_CLASSES = np.array([_char_class(byte) for byte in range(256)])


@dataclass(frozen=True)
class QualityModel:
    """Ascending `grades`, the thresholds between them, and weights for sorted hashed features."""

    grades: list[int]
    thresholds: list[float]
    features: list[int]
    weights: list[float]

    def score(self, text: Column | str) -> Column:
        """Return the weighted sum of the full text's features. Higher is better."""
        features = np.array([*self.features, 1 << _FEATURE_BITS])
        weights = np.array(self.weights)

        @F.arrow_udf("double")
        def compute_scores(column: pa.Array) -> pa.Array:
            scores = []
            for chunk in chunk_batches([pa.record_batch({"text": column})]):
                rows, columns, values = _extract_features(chunk["text"])
                feature_idx = np.searchsorted(features, columns)
                in_model = features[feature_idx] == columns
                terms = weights[feature_idx[in_model]] * values[in_model]
                scores.append(np.bincount(rows[in_model], terms, chunk.num_rows))
            return pa.array(np.concatenate(scores), pa.float64())

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on the score.
        return compute_scores.asNondeterministic()(text)

    def tail_probability(self, score: Column, min_grade: int) -> Column:
        """Return P(grade >= `min_grade`), or 1 if the model has no grades."""
        level = sum(grade < min_grade for grade in self.grades)
        if level in (0, len(self.grades)):
            return F.lit(float(level == 0))
        return 1 / (1 + F.exp(self.thresholds[level - 1] - score))

    def expected_grade(self, score: Column) -> Column:
        """Return the expected grade, or null if the model has no grades."""
        mean = F.lit(self.grades[0] if self.grades else None).cast("double")
        for lower, higher in pairwise(self.grades):
            mean += (higher - lower) * self.tail_probability(score, higher)
        return mean

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Self:
        return cls(**json.loads(text))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_rows: int = 12_000,
    max_values: int = 5_000_000,
) -> QualityModel:
    """Fit a model to `ratings`, which map `doc_id` to an integer `grade` (higher is better).

    The training sample is limited to `max_rows` rated documents and `max_values` nonzero feature
    values in total. See `labelled_sample` for how null and duplicate ratings are handled.
    With a single grade the model predicts that grade, and with none it keeps every document.
    Training runs on an executor, so the sample's features are never collected to the client.
    """

    @F.arrow_udf("array<struct<feature: int, value: float>>")
    def featurize(column: pa.Array) -> pa.Array:
        arrays = []
        for chunk in chunk_batches([pa.record_batch({"text": column})]):
            rows, columns, values = _extract_features(chunk["text"])
            pairs = pa.StructArray.from_arrays([columns, values], ["feature", "value"])
            arrays.append(
                to_list_array(
                    pairs, np.searchsorted(rows, np.arange(chunk.num_rows + 1))
                )
            )
        return pa.concat_arrays(arrays)

    sample_df = labelled_sample(docs, ratings, "grade", max_rows)
    with ScratchTables(docs.sparkSession) as scratch:
        features_df = scratch.table(
            sample_df.select(
                F.xxhash64("doc_id").alias("draw"),
                "label",
                featurize("text").alias("x"),
            )
        )
        sizes = (
            features_df.select("draw", F.size("x").alias("size"))
            .toArrow()
            .sort_by("draw")
        )
        excess_hashes = sizes["draw"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy()) > max_values
        ]
        train_df = (
            features_df.filter(F.col("draw") < int(excess_hashes[0]))
            if len(excess_hashes)
            else features_df
        )
        model_rows = (
            train_df.coalesce(1).mapInArrow(_fit_sample, "model string").collect()
        )
    return (
        QualityModel.from_json(model_rows[0].model)
        if model_rows
        else QualityModel([], [], [], [])
    )


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add `quality_score`, `expected_grade`, `tail_probability` and `kept` columns to `docs`.

    A document is kept if P(grade >= `min_grade`) is at least `min_probability`.
    Existing columns with these names are replaced. Null text is graded as an empty string, and
    text without words is never kept.
    """
    score = F.col("quality_score")
    has_words = F.coalesce("text", F.lit("")).rlike(r"\S")
    tail_probability = model.tail_probability(score, min_grade)
    return docs.withColumn("quality_score", model.score("text")).withColumns(
        {
            "expected_grade": model.expected_grade(score),
            "tail_probability": tail_probability,
            "kept": has_words & (tail_probability >= min_probability),
        }
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Filter to the rows that `grade_documents` keeps, preserving the input schema."""
    temp_names = [f"column_{i}" for i in range(len(docs.columns))]
    renamed_df = docs.select("*", "text").toDF(*temp_names, "text")
    graded_df = grade_documents(renamed_df, model, min_grade, min_probability)
    return graded_df.filter("kept").select(*temp_names).toDF(*docs.columns)


def _fit_sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit the sample and yield the `model` as JSON. Yield nothing if the sample is empty."""
    sample = [batch for batch in batches if batch.num_rows]
    if not sample:
        return
    x, labels = _to_feature_matrix(pa.Table.from_batches(sample))
    sample.clear()
    grades, levels = np.unique(labels, return_inverse=True)
    params = (
        [array.tolist() for array in fit_sparse(x, levels)]
        if len(grades) > 1
        else [[], [], []]
    )
    # Release memory because the Python worker is reused for other tasks.
    del x
    pa.default_memory_pool().release_unused()
    yield pa.record_batch({"model": [QualityModel(grades.tolist(), *params).to_json()]})


def _to_feature_matrix(sample: pa.Table) -> tuple[SparseMatrix, np.ndarray]:
    """Return the feature matrix and labels, with rows indexed in order of the `draw` hash."""
    order = np.argsort(sample["draw"].to_numpy())
    rows = np.argsort(order).astype(np.int32).repeat(pc.list_value_length(sample["x"]))
    columns, values = (
        field.to_numpy() for field in pc.list_flatten(sample["x"]).flatten()
    )
    return SparseMatrix(rows, columns, values), sample["label"].to_numpy()[order]


def _extract_features(column: pa.Array) -> SparseMatrix:
    """Extract hashed features from each text.

    Each distinct word and the text's length bucket have value 1. Each word shape has the square
    root of its relative frequency.
    """
    texts = to_text_buffer(column)
    terms = split_words(texts, ALPHANUMERIC)
    words = split_words(texts)
    n_words = np.diff(words.bounds)
    text_bytes = np.frombuffer(texts.data, np.uint8)
    lengths = words.ends - words.starts
    shapes = (
        _CHAR_CLASSES[text_bytes[words.starts]] << 16
        | _CHAR_CLASSES[text_bytes[words.ends - 1]] << 8
    )
    shapes |= np.minimum(lengths // 3, 4)
    shapes[repeated_word_mask(hash_words(texts.data, words), words.bounds)] = 1 << 24
    length_buckets = np.frexp(n_words)[1] | 1 << 25

    def count_features(
        text_idx: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        features = (mix64(hashes.astype(np.uint64)) >> 64 - _FEATURE_BITS).view(
            np.int64
        )
        keys = np.sort(text_idx << _FEATURE_BITS | features)
        starts, ends = runs(run_start_mask(keys))
        return keys[starts], ends - starts

    shape_keys, counts = count_features(segment_ids(words.bounds), shapes)
    term_keys, _ = count_features(
        segment_ids(terms.bounds), hash_words(texts.data.lower(), terms)
    )
    length_keys, _ = count_features(np.arange(len(n_words)), length_buckets)
    keys = np.concatenate([shape_keys, term_keys, length_keys])
    values = np.ones(len(keys), np.float32)
    values[: len(shape_keys)] = np.sqrt(counts / n_words[shape_keys >> _FEATURE_BITS])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    features = (keys & (1 << _FEATURE_BITS) - 1).astype(np.int32)
    return SparseMatrix(keys >> _FEATURE_BITS, features, values[order])
