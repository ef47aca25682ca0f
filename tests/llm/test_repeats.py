"""Test word- and byte-level substring deduplication against brute-force sliding window counts."""

import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gustline.llm import queries
from gustline.llm.substrings import remove_repeated_passages
from gustline.llm.suffix_arrays import (
    build_lcp_array,
    remove_repeated_bytes,
    build_suffix_array,
)
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    documents,
    edited,
    make_edge_case_rows,
    generate_text,
    normalize_rows,
    split_words,
)


def brute_force(rows, tokenize, width):
    """Yield each row's ID, token count, removed token count, removed spans and retained tokens."""
    sequences = [tokenize(text) for _, text in rows]
    counts = Counter(
        s[i : i + width] for s in sequences for i in range(len(s) - width + 1)
    )
    for (doc_id, _), tokens in zip(rows, sequences):
        removal_mask = [False] * len(tokens)
        for start in range(len(tokens) - width + 1):
            if counts[tokens[start : start + width]] > 1:
                removal_mask[start : start + width] = [True] * width
        removed_runs = [
            [*run]
            for is_removed, run in groupby(
                range(len(removal_mask)), removal_mask.__getitem__
            )
            if is_removed
        ]
        spans = [(run[0], run[-1] + 1) for run in removed_runs]
        retained_tokens = [
            token for token, is_removed in zip(tokens, removal_mask) if not is_removed
        ]
        yield doc_id, len(tokens), sum(removal_mask), spans, retained_tokens


def assert_words_match(spark, rows, width, **options):
    actual = remove_repeated_passages(
        documents(spark, rows), width, **options
    ).collect()
    actual = [
        (*row[:3], [tuple(s) for s in row.spans], split_words(row.kept_text))
        for row in actual
    ]
    expected = brute_force(rows, lambda text: tuple(split_words(text)), width)
    assert normalize_rows(actual) == normalize_rows(expected)


def assert_bytes_match(spark, rows, width, **options):
    actual = remove_repeated_bytes(documents(spark, rows), width, **options).collect()
    actual = [
        (*row[:3], [tuple(s) for s in row.spans], list(row.kept_bytes))
        for row in actual
    ]
    expected = brute_force(rows, lambda text: (text or "").encode(), width)
    assert normalize_rows(actual) == normalize_rows(expected)


def corpus():
    """Build near duplicates, a passage shared by a third of rows, and repeats at both thresholds."""
    shared = generate_text("shared", 70)
    original = generate_text("original", 400)
    prefix = generate_text("side", 30)
    texts = [
        f"{generate_text(n, n % 40)} {shared} {generate_text(-n, 25)}"
        for n in range(150)
    ]
    texts += [edited(original, n, n % 6) for n in range(20)]
    texts += [generate_text(f"clean{n}", 80) for n in range(250)]
    texts += [
        f"{generate_text(f'p{n}', 20)} {prefix} {shared[:250]} tail{n}"
        for n in range(2)
    ]
    for size in (34, 35):
        boundary_text = generate_text(f"edge{size}", size)
        texts += [
            f"a{n} {boundary_text.replace(' ', sep)} z{n}"
            for n, sep in enumerate(" \n")
        ]
    for size in (399, 400):
        letters = "".join(random.Random(size).choices("abcdefgh", k=size))
        texts += [f"{n}{letters}{n}" for n in range(2)]
    words = generate_text("halves", 60).split()
    texts += [" ".join(words), " ".join(words[:30]), " ".join(words[30:])]
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize("shard_bytes", [3_000, 1 << 19])
def test_passage_deduplication_matches_brute_force(spark, shard_bytes):
    assert_words_match(spark, corpus(), 35, shard_bytes=shard_bytes)


@pytest.mark.parametrize("shard_bytes", [3_000, 1 << 19])
def test_byte_deduplication_matches_brute_force(spark, shard_bytes):
    assert_bytes_match(spark, corpus(), 400, shard_bytes=shard_bytes)


def test_small_alphabets_with_many_contexts_per_anchor(spark):
    rng = random.Random(1)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(150)]
    assert_words_match(spark, rows, 14)
    rows = [(n, "".join(rng.choices("\0a", k=rng.randrange(90)))) for n in range(300)]
    assert_bytes_match(spark, rows, 17, shard_bytes=20_000)


def test_fully_removes_duplicate_spanning_multiple_regions(spark):
    text = generate_text("book", 12_000)
    assert_bytes_match(spark, [(1, text), (2, f"preface {text}")], 400)


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_bytes])
def test_empty_input_and_null_text(spark, operator):
    assert operator(documents(spark, [])).collect() == []
    assert [row[:4] for row in operator(documents(spark, [(1, None)])).collect()] == [
        (1, 0, 0, [])
    ]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(b"\0\0a\xff"), max_size=70).map(bytes), st.integers(1, 80)
)
def test_suffix_and_lcp_arrays_match_brute_force(data, depth):
    suffix_array = build_suffix_array(data, depth)
    prefixes = [data[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )
    expected = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected


def test_passage_report_matches_reference_sql(spark, sample):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'")
        expected = conn.sql(queries.REPEATED_PASSAGES_SQL).to_arrow_table()
    assert_same_rows(queries.repeated_passages(spark, sample).toArrow(), expected)
