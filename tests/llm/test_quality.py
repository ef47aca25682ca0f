"""Test both quality classifiers on held-out labels, and text counts against a Python reference."""

from collections import Counter

import numpy as np
import pytest

from gustline.llm import queries
from gustline.llm.ordinal import SparseMatrix, fit_sparse
from gustline.llm.quality import (
    QualityModel,
    drop_low_quality,
    fit_quality_model,
    grade_documents,
)
from gustline.llm.quality_rules import Condition, DecisionList, apply_rules, learn_rules
from gustline.llm.samples import labelled_sample
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_text,
    read,
    normalize_rows,
    split_words,
)


def compute_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + i
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_counts_match_brute_force(spark, sample):
    rows = [
        (-1, "a a a a\n \n \n#*$%&|<>\na a a a\r\na a a a"),
        (-2, "a a a"),
        *make_edge_case_rows(),
    ]
    rows += read(sample, "documents", "doc_id", "text")
    actual = apply_rules(documents(spark, rows), DecisionList(())).collect()
    assert all(row.kept != row.base_failed for row in actual)
    actual = [(*row[:6], row.base_failed) for row in actual]
    assert normalize_rows(actual) == normalize_rows(
        (doc_id, *compute_base_counts(text)) for doc_id, text in rows
    )


def test_reports_first_matching_rule(spark):
    many_symbols = Condition("symbols_per_word", True, 0.5)
    too_short = Condition("words", False, 60)
    rules = DecisionList.from_json(
        DecisionList(((many_symbols, too_short), (too_short,))).to_json()
    )
    rows = [
        (1, generate_text(1, 60).replace(" ", "# ")),
        (2, generate_text(2, 60)),
        (3, generate_text(3, 61)),
    ]
    actual_df = apply_rules(documents(spark, rows), rules).select(
        "doc_id", "rejected_by", "kept"
    )
    assert sorted(actual_df.collect()) == [
        (1, "symbols_per_word > 0.5 AND words <= 60", False),
        (2, "words <= 60", False),
        (3, None, True),
    ]


def test_learned_rules_generalize_to_held_out_labels(spark, sample):
    docs_df, labels_df = (
        queries.read_table(spark, sample, name) for name in ("documents", "labels")
    )
    rules = learn_rules(docs_df, labels_df.where("doc_id % 4 > 0"))
    holdout = (
        apply_rules(docs_df, rules)
        .join(labels_df.where("doc_id % 4 = 0"), "doc_id")
        .collect()
    )
    assert 0 < len(rules.rules) <= 6
    assert (
        np.mean([(row.rejected_by is None) == row.quality for row in holdout]) >= 0.95
    )


def test_quality_model_generalizes_to_held_out_ratings(spark, sample):
    docs_df = queries.read_table(spark, sample, "documents")
    ratings_df = queries.read_ratings(spark, sample)
    model = fit_quality_model(docs_df, ratings_df.where("doc_id % 4 > 0"))
    assert QualityModel.from_json(model.to_json()) == model
    assert model.grades == [0, 1, 2] and model.thresholds[0] < model.thresholds[1]
    graded_df = grade_documents(docs_df, model, min_grade=queries.CLEAN)
    holdout = graded_df.join(ratings_df.where("doc_id % 4 = 0"), "doc_id").toPandas()
    assert (holdout.kept == (holdout.grade == queries.CLEAN)).mean() >= 0.9
    assert holdout.groupby("grade").expected_grade.mean().is_monotonic_increasing


def test_fit_sparse_recovers_known_parameters():
    rng = np.random.default_rng(0)
    x = rng.random((6000, 40)) < 0.3
    levels = np.digitize(
        2 * x[:, 3] - 1.5 * x[:, 7] + rng.logistic(size=len(x)), [-1, 0.5, 2]
    )
    thresholds, features, weights = fit_sparse(
        SparseMatrix(*x.nonzero(), np.ones(x.sum())), levels
    )
    assert features.tolist() == [3, 7]
    np.testing.assert_allclose(
        [*thresholds, *weights], [-1, 0.5, 2, 2, -1.5], atol=0.15
    )


def test_grades_edge_cases_and_drops_blank_documents(spark):
    model = QualityModel([1, 3, 4], [-1.0, 0.0], [], [])
    docs_df = documents(spark, make_edge_case_rows())
    graded_rows = grade_documents(docs_df, model, min_grade=4).collect()
    assert len(graded_rows) == len(make_edge_case_rows())
    for row in graded_rows:
        assert row.expected_grade == pytest.approx(1 + 2 / (1 + np.exp(-1)) + 0.5)
        assert (row.tail_probability, row.kept) == (0.5, bool(split_words(row.text)))
    expected = [
        (*row, *CONFLICTING_COLUMNS)
        for row in make_edge_case_rows()
        if split_words(row[1])
    ]
    assert normalize_rows(
        drop_low_quality(docs_df, model, min_grade=4).collect()
    ) == normalize_rows(expected)


def test_sample_respects_limit_and_handles_duplicate_and_null_labels(spark):
    docs_df = documents(spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (None, "d")])
    labels = [(1, 1), (1, 0), (2, 1), (2, 1), (3, None), (None, 1), (4, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    sampled_rows = labelled_sample(docs_df, labels, "quality", 9).collect()
    assert sorted(sampled_rows) == [(1, 0, "a"), (2, 1, "")]
    assert labelled_sample(docs_df, labels, "quality", 1).count() == 1


@pytest.mark.parametrize("labelled", [[], [(9001, 1, 1), (9005, 1, 1)]])
def test_fewer_than_two_classes_yields_trivial_models(spark, labelled):
    docs_df = documents(spark, make_edge_case_rows())
    labels_df = spark.createDataFrame(labelled, "doc_id long, quality int, grade int")
    rules = learn_rules(docs_df, labels_df)
    model = fit_quality_model(docs_df, labels_df)
    assert (rules, model) == (
        DecisionList(()),
        QualityModel([1] if labelled else [], [], [], []),
    )
    assert (
        grade_documents(documents(spark, [(1, "text")]), model, min_grade=1)
        .first()
        .kept
    )
    empty_df = documents(spark, [])
    assert apply_rules(empty_df, rules).collect() == []
    assert grade_documents(empty_df, model, min_grade=1).collect() == []


def test_training_features_are_not_collected_to_driver(spark, monkeypatch):
    docs_df = documents(
        spark, [(n, generate_text(n, 300) + " spam" * (n % 2)) for n in range(200)]
    )
    ratings_df = docs_df.selectExpr("doc_id", "1 - doc_id % 2 AS grade")
    collected_tables = []
    original_to_arrow = type(docs_df).toArrow

    def spy_to_arrow(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(docs_df), "toArrow", spy_to_arrow)
    model = fit_quality_model(docs_df, ratings_df)
    assert sum(table.nbytes for table in collected_tables) < 200 * 20
    retained_rows = drop_low_quality(docs_df, model, min_grade=1).collect()
    assert sorted(row.doc_id for row in retained_rows) == list(range(0, 200, 2))
