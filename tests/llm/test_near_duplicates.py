"""Test LSH forest matches and clusters against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest

from gustline.llm.near_duplicates import (
    LshForestConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    documents,
    edited,
    make_edge_case_rows,
    generate_text,
    normalize_rows,
    split_words,
)
from tests.plans import find_broadcast_subplans, get_query_plan, capture_scratch_plans


def brute_force(rows):
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in (split_words(text) for _, text in rows)
    ]
    link_counts = [0] * len(rows)
    clusters = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 9 * overlap >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b])):
            link_counts[a] += 1
            link_counts[b] += 1
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    for (doc_id, _), members, n_links in zip(rows, clusters, link_counts):
        ids = [rows[member][0] for member in members if rows[member][0] is not None]
        yield doc_id, min(ids, default=None), n_links


def build_corpus():
    """Build a large borderline cluster, a chain, exact duplicates and a pair at Jaccard 0.8."""
    original = generate_text("original", 120)
    chain = generate_text("chain", 300).split()
    texts = [edited(original, n, n % 4) for n in range(80)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 200, 8)]
    texts += [generate_text(n, 40) for n in range(100)] + [
        "two words",
        "two  words",
        "words two",
    ]
    texts += [
        generate_text("edge", 44),
        generate_text("edge", 54),
        generate_text("under", 43),
        generate_text("under", 54),
    ]
    return [*enumerate(texts), (None, original), *make_edge_case_rows()]


@pytest.mark.parametrize("block_nodes", [768, 9])
def test_matches_brute_force(spark, block_nodes):
    rows = build_corpus()
    actual = cluster_near_duplicates(
        documents(spark, rows), LshForestConfig(block_nodes=block_nodes)
    )
    actual = actual.select("doc_id", "class_id", "n_links").collect()
    assert normalize_rows(actual) == normalize_rows(brute_force(rows))


def test_keeps_one_row_per_cluster(spark):
    text = generate_text("kept", 200)
    rows = [
        (2, text),
        (2, text),
        (3, edited(text, 1, 1)),
        (None, text),
        (4, None),
        (5, ""),
    ]
    actual = drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted(actual) == [
        (*row, *CONFLICTING_COLUMNS) for row in [(2, text), (4, None), (5, "")]
    ]


def test_lsh_forest_and_retained_rows_are_not_broadcast(spark, monkeypatch):
    plans = capture_scratch_plans(monkeypatch)
    deduped_df = drop_near_duplicates(
        documents(spark, [(1, generate_text(1, 50)), (2, generate_text(1, 51))])
    )
    assert any("posexplode(labels" in plan for plan in plans)
    assert not any(
        "posexplode(labels" in subplan for subplan in find_broadcast_subplans(plans)
    )
    assert not [*find_broadcast_subplans([get_query_plan(deduped_df)])]
    assert [row.doc_id for row in deduped_df.collect()] == [1]


def test_selects_longest_prefix_that_meets_target_recall():
    config = LshForestConfig()
    high_similarity_hist = np.zeros(101)
    borderline_hist = np.zeros(101)
    high_similarity_hist[97] = borderline_hist[80] = 10_000
    assert config.depth_for(high_similarity_hist, 8) == 8
    assert config.depth_for(borderline_hist, 8) == config.least_depth == 6
    assert config.chance(0.8, 6) >= config.target_recall > config.chance(0.8, 7)


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
