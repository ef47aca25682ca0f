"""Test line deduplication against a brute-force pairwise comparison."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from gustline.llm.corpus import select_keyed_texts
from gustline.llm.lines import (
    _compute_line_signatures,
    _hash_lines,
    _might_contain,
    _compute_frequency_levels,
    _read_lines,
    remove_similar_lines,
)
from gustline.sources.workspace import materialize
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
from tests.sessions import settings


def brute_force(rows, threshold):
    p, q = Fraction(str(threshold)).as_integer_ratio()
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, removed_lines = [] if text is None else text.split("\n"), []
        for index, line in enumerate(lines):
            words = frozenset(split_words(line))
            if words and any(
                q * len(words & prev) >= p * len(words | prev) for prev in seen
            ):
                removed_lines.append(index)
            seen.add(words)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_lines
        )
        results[doc_id, text] = (
            doc_id,
            text and deduped_text,
            len(lines),
            removed_lines,
        )
    return [results[row] for row in rows]


def build_corpus():
    """Build edited and truncated lines of varied lengths, with boilerplate in a third of rows."""
    rng = random.Random(3)
    originals = [
        generate_text(f"line{n}", size)
        for n, size in enumerate([4, 9, 10, 18, 63, 66, 150] * 3)
    ]
    lines = [
        edited(line, n, n * len(line) // 450) for line in originals for n in range(12)
    ]
    lines += [line.rsplit(" ", n)[0] for line in originals for n in (1, 2, 3, 13, 30)]
    lines += [generate_text(n, rng.randrange(1, 12), vocabulary=12) for n in range(300)]
    lines += ["the " * 5000 + "end", "the end", "end\tthe\r", "", "  "]
    rng.shuffle(lines)
    texts = [
        "\n".join(lines[n::120] + ["all rights kept"] * (n % 3 == 0))
        for n in range(120)
    ]
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize("threshold", [0.8, 0.55])
def test_matches_brute_force(spark, threshold):
    rows = build_corpus()
    actual = remove_similar_lines(documents(spark, rows), threshold).collect()
    assert {row[2:-2] for row in actual} == {CONFLICTING_COLUMNS}
    actual = [(row.doc_id, row.text, row.n_lines, row.removed_lines) for row in actual]
    assert normalize_rows(actual) == normalize_rows(brute_force(rows, threshold))


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    rows = [
        (1, "a b c d", "x"),
        (2, "a b c d e\na b c", "x"),
        (None, "a b c d e f", "x"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id int, text string, n_lines string")
    expected = [(1, "a b c d", 1, []), (2, "a b c", 2, [0]), (None, "", 1, [0])]
    assert normalize_rows(remove_similar_lines(docs_df).collect()) == normalize_rows(
        expected
    )


def test_line_postings_are_not_broadcast(spark, monkeypatch):
    plans = capture_scratch_plans(monkeypatch)
    remove_similar_lines(documents(spark, [(1, "a b c d"), (2, "a b c d e")]))
    assert any("posexplode(prefix" in plan for plan in plans)
    assert not any(
        "posexplode(prefix" in subplan for subplan in find_broadcast_subplans(plans)
    )


def test_exact_duplicates_are_resolved_in_signature_step(spark, monkeypatch):
    plans = capture_scratch_plans(monkeypatch)
    remove_similar_lines(documents(spark, [(1, "a b c d"), (2, "a b c d e")]))
    assert (
        "posexplode(split(" in plans[0]
        and "Exchange hashpartitioning(digest" in plans[0]
    )
    assert not any("digest" in plan for plan in plans[1:])


def test_matches_at_threshold_across_bitmap_widths(spark):
    lines = []
    for size in (52, 60, 64, 128, 156, 160, 400):
        for n_extra in (size // 4, size // 4 + 1):
            words = [f"w{size}-{n_extra}-{n}" for n in range(size + n_extra)]
            lines += ["\t".join(words[:size]), " \v", " ".join(words)]
    for ordered_lines in (lines, lines[::-1]):
        rows = [(1, "\n".join(ordered_lines))]
        actual = remove_similar_lines(documents(spark, rows)).first()
        assert len(actual.removed_lines) == 7
        assert [(1, actual.text, actual.n_lines, actual.removed_lines)] == brute_force(
            rows, 0.8
        )


def test_empty_input(spark):
    assert remove_similar_lines(documents(spark, [])).collect() == []


def test_word_counts_are_not_inlined_in_query_plans(spark, monkeypatch):
    plans = capture_scratch_plans(monkeypatch)
    remove_similar_lines(documents(spark, [(1, "a b c d"), (2, "a b c d e")]))
    assert max(map(len, plans)) < 100_000
    assert not any(" AS levels" in plan for plan in plans)


def test_read_lines_filters_texts_before_shuffle(spark):
    rows = [(n, f"title\nline {n}") for n in range(300)]
    texts_df = materialize(select_keyed_texts(documents(spark, rows)))
    selected_df = texts_df.filter("doc_id % 3 = 0")
    locations_df = selected_df.select(
        F.col("doc_id").alias("id"), F.expr("struct(key, 1 AS number) AS place")
    )
    with settings(spark, {"autoBroadcastJoinThreshold": "-1"}):
        lines_df = _read_lines(locations_df, texts_df)
        pre_shuffle_plan = get_query_plan(lines_df).split("Exchange")[1]
        assert "Subquery" in pre_shuffle_plan and "text#" in pre_shuffle_plan
        assert sorted(lines_df.collect()) == [
            (n, f"line {n}") for n in range(0, 300, 3)
        ]
    assert texts_df.filter(_might_contain(selected_df)).count() == 100


def test_postings_use_narrowest_bitmap_for_set_size(spark, monkeypatch):
    plans = capture_scratch_plans(monkeypatch)
    remove_similar_lines(documents(spark, [(1, "a b c d"), (2, "a b c d e")]))
    joins = [line for line in plans[1].splitlines() if "SortMergeJoin [word" in line]
    widths = [
        sum(f"bits{suffix}#" in join for suffix in ("", "_x", "_y", "_xy"))
        for join in joins
    ]
    assert widths == [1, 2, 4]


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_finds_matches_at_size_band_boundaries(spark, threshold):
    p, q = Fraction(str(threshold)).as_integer_ratio()
    lines = []
    for size in range(1, 200):
        max_extra = size * (q - p) // p
        for n_extra in (max_extra, max_extra + 1):
            words = [f"w{size}-{n_extra}-{n}" for n in range(size + n_extra)]
            n_left_only = n_extra * (size % 3) // 2
            lines += [
                " ".join(words[: size + n_left_only]),
                f" {'  '.join(words[n_left_only:])} ",
            ]
    rows = [(1, "\n".join(lines))]
    actual = remove_similar_lines(documents(spark, rows), threshold).first()
    assert actual.removed_lines == list(range(1, len(lines), 4))


def test_matches_lines_with_only_frequent_words(spark):
    frequent_words = "a b c d e f g h "
    rows = [
        (1, frequent_words * 5000),
        (2, "a b c d e f g\na b c\nb c a\na b c d e f g h rare"),
    ]
    actual = remove_similar_lines(documents(spark, rows)).collect()
    assert sorted((row.doc_id, row.removed_lines) for row in actual) == [
        (1, []),
        (2, [0, 2, 3]),
    ]


def test_matches_words_occurring_in_thousands_of_lines(spark):
    rows = [
        (1, "a b c d e f g h\n" * 5000),
        (2, "a b c d e f g\na b c\na b c d e f g h rare"),
    ]
    actual = remove_similar_lines(documents(spark, rows)).collect()
    expected = [(1, list(range(1, 5000))), (2, [0, 2])]
    assert sorted((row.doc_id, row.removed_lines) for row in actual) == expected


def test_scans_input_once_for_words_and_once_for_candidates(spark):
    sc = spark.sparkContext
    read_count = sc.accumulator(0)
    initial_rdd_ids = set(sc._jsc.getPersistentRDDs())

    def count_read(row):
        read_count.add(1)
        return row

    rdd = sc.parallelize([(1, "a b c d\na b c d e")], 1).map(count_read)
    remove_similar_lines(spark.createDataFrame(rdd, "doc_id long, text string"))
    assert read_count.value == 2
    assert set(sc._jsc.getPersistentRDDs()) <= initial_rdd_ids


def test_signatures_ignore_word_order_and_list_rarest_words_first(spark):
    rows = [
        (1, "a b c d rare"),
        (1, "rare\td c  b a a"),
        (2, "rare"),
        (3, "a b c d\n" * 50),
    ]
    lines_df = materialize(_hash_lines(select_keyed_texts(documents(spark, rows))))
    signatures_df = (
        _compute_line_signatures(
            lines_df, _compute_frequency_levels(lines_df)[0], Fraction(4, 5)
        )
        .drop("place")
        .distinct()
    )
    rare, common, mixed = signatures_df.orderBy("size").collect()
    assert (rare.size, common.size, mixed.size) == (1, 4, 5)
    assert mixed.prefix == rare.prefix + common.prefix


def test_word_hash_collisions_do_not_cause_false_matches(spark):
    hashed_df = _hash_lines(
        select_keyed_texts(documents(spark, [(n, f"w{n}") for n in range(40_000)]))
    )
    buckets_df = hashed_df.groupBy("words").agg(
        F.collect_list("place.doc_id").alias("ids")
    )
    word_a, word_b = (f"w{n}" for n in buckets_df.filter("size(ids) = 2").first().ids)
    rows = [
        (
            1,
            f"{word_a}\n{word_b}\na b c {word_a}\na b c {word_b}\na b c {word_a} {word_b}",
        )
    ]
    assert remove_similar_lines(documents(spark, rows)).first().removed_lines == [4]
