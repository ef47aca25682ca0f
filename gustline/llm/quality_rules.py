"""Interpretable quality rules, learned from labelled documents by sequential covering.

Each rule is a conjunction of thresholds on text statistics that rejects a document. It is grown
using FOIL information gain on two thirds of the examples not covered by earlier rules, and pruned
on the held-out third. The rules are evaluated as a single ordered CASE expression.
"""

import json
import operator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm.samples import labelled_sample
from gustline.llm.text_statistics import COUNTS, text_counts

# Statistics available to rules, as SQL expressions over the text count columns.
STATISTICS = {
    "words": "double(n_words)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "sentence_ends_per_word": "n_sentence_ends / greatest(n_words, 1)",
}

# Reject documents that are too short or too repetitive, regardless of the labels.
BASE_RULE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

_MAX_CONDITIONS = 6


class Condition(NamedTuple):
    """The predicate `statistic > threshold` if `above`, otherwise `statistic <= threshold`."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Document rejection rules, in evaluation order."""

    rules: tuple[Rule, ...]

    def first_match(self) -> Column:
        """Return the description of the first rule that matches a row's counts, or null."""
        case_expr = F.when(F.lit(False), F.lit(""))
        for rule in self.rules:
            predicates = (
                cond.holds(F.expr(STATISTICS[cond.statistic])) for cond in rule
            )
            case_expr = case_expr.when(
                reduce(operator.and_, predicates), " AND ".join(map(str, rule))
            )
        return case_expr

    def to_json(self) -> str:
        return json.dumps(self.rules)

    @classmethod
    def from_json(cls, text: str) -> Self:
        return cls(
            tuple(tuple(Condition(*cond) for cond in rule) for rule in json.loads(text))
        )


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = 50_000, max_rules: int = 32
) -> DecisionList:
    """Learn rules from at most `max_rows` documents whose `quality` in `labels` is 0 (bad) or 1.

    See `labelled_sample` for how null and duplicate labels are handled. No rules are learned
    unless both classes are present. Ties go to the first statistic and the lowest threshold.
    """
    sample = (
        labelled_sample(docs, labels, "quality", max_rows)
        .select("doc_id", "label", text_counts("text").alias("counts"))
        .select("doc_id", "label", "counts.*")
        .selectExpr(
            "label = 0 AS is_bad",
            "pmod(hash(doc_id), 3) = 0 AS is_held_out",
            *(f"{expr} AS {name}" for name, expr in STATISTICS.items()),
        )
        .toArrow()
    )
    uncovered = np.rec.fromarrays(
        [c.to_numpy() for c in sample.columns], names=sample.column_names
    )
    rules = []
    while len(rules) < max_rules:
        rule = _prune_rule(
            _grow_rule(uncovered[~uncovered.is_held_out]),
            uncovered[uncovered.is_held_out],
        )
        if not rule:
            break
        rules.append(rule)
        uncovered = uncovered[~_covers(rule, uncovered)]
    return DecisionList(tuple(rules))


def apply_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return `doc_id`, text counts, `base_failed`, `rejected_by` and `kept` for each document.

    `rejected_by` is the first learned rule that matches the text, or null. A document is kept if
    neither a learned rule nor `BASE_RULE` rejects it. Null and empty texts fail the base rule.
    """
    return (
        docs.select("doc_id", text_counts("text").alias("counts"))
        .select("doc_id", *(f"counts.{name}" for name in COUNTS))
        .withColumns(
            {"base_failed": F.expr(BASE_RULE), "rejected_by": rules.first_match()}
        )
        .withColumn("kept", F.expr("NOT base_failed AND rejected_by IS NULL"))
    )


def _covers(rule: Rule, examples: np.recarray) -> np.ndarray:
    return np.all([cond.holds(examples[cond.statistic]) for cond in rule], axis=0)


def _grow_rule(examples: np.recarray) -> Rule:
    """Greedily add the highest-gain condition until only bad examples are covered."""
    rule = ()
    while len(rule) < _MAX_CONDITIONS and (condition := _find_best_condition(examples)):
        rule += (condition,)
        examples = examples[_covers(rule, examples)]
    return rule


def _find_best_condition(examples: np.recarray) -> Condition | None:
    n_bad = examples.is_bad.sum()
    best_condition = None
    best_gain = 0
    if n_bad in (0, len(examples)):
        return None
    for name in STATISTICS:
        order = np.argsort(examples[name])
        values = examples[name][order]
        splits = np.flatnonzero(np.diff(values))
        n_below = splits + 1
        n_bad_below = np.cumsum(examples.is_bad[order])[splits]
        sides = {
            False: (n_below, n_bad_below),
            True: (len(values) - n_below, n_bad - n_bad_below),
        }
        for above, (n_covered, n_bad_covered) in sides.items():
            gain = n_bad_covered * np.log(
                np.maximum(n_bad_covered, 1) * len(values) / (n_covered * n_bad)
            )
            if len(splits) and gain.max() > best_gain:
                split = splits[gain.argmax()]
                best_condition = Condition(
                    name, above, float(values[split : split + 2].mean())
                )
                best_gain = gain.max()
    return best_condition


def _prune_rule(rule: Rule, held_out: np.recarray) -> Rule:
    """Return the shortest prefix with the best positive held-out margin, or an empty rule."""
    best_prefix, best_margin = (), 0
    for length in range(1, len(rule) + 1):
        is_bad = held_out.is_bad[_covers(rule[:length], held_out)]
        margin = is_bad.sum() - (~is_bad).sum()
        if margin > best_margin:
            best_prefix, best_margin = rule[:length], margin
    return best_prefix
