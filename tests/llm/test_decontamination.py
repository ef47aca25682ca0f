"""Test that injected benchmark items are detected without false positives."""

import random
import re

import pytest

from gustline.llm.decontamination import (
    drop_contaminated,
    find_benchmark_passages,
    flag_contaminated,
    simhash,
)
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_text,
    normalize_rows,
)


def benchmark(spark, items):
    rows = [(*item, "x", "x") for item in items]
    return spark.createDataFrame(
        rows, "item_id long, text string, words string, item string"
    )


def test_simhash_adder_tree_computes_bitwise_majority(spark):
    rng = random.Random(5)
    hashes = [rng.randrange(-(2**63), 2**63) for _ in range(80)]
    rows = [
        (hashes, start, width) for width in range(1, 64, 2) for start in (0, 80 - width)
    ]
    windows_df = spark.createDataFrame(rows, "hashes array<long>, start int, width int")
    for start, width, actual in simhash(windows_df, 63, ["start", "width"]).collect():
        bit_counts = [
            sum(h >> bit & 1 for h in hashes[start : start + width])
            for bit in range(64)
        ]
        assert actual % 2**64 == sum(
            (2 * n > width) << bit for bit, n in enumerate(bit_counts)
        )


def test_simhash_codegen_stays_below_jit_method_size_limit(spark, capsys):
    windows_df = spark.createDataFrame(
        [([1], 0, 1)], "hashes array<long>, start int, width int"
    )
    simhash(windows_df, 63, ["start"]).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_detects_benchmark_items_across_lengths_and_offsets(spark):
    items = [
        (size, generate_text(f"item{size}", size)) for size in [*range(5, 82), 300]
    ]
    rows, expected = [], []
    for size, text in items:
        for offset in (0, 1, 2, size % 17):
            expected.append((len(rows), size, offset, offset + size, 1.0))
            variant = text.replace("a", "A").replace(" ", ",\n", 2)
            rows.append(
                (
                    len(rows),
                    f"{generate_text(len(rows), offset)} {variant}! {generate_text(-size, offset)}",
                )
            )
    clean_rows = [
        *make_edge_case_rows(),
        (8000, items[50][1][:150]),
        (8001, "too short to count"),
    ]
    docs_df = documents(spark, [*rows, rows[0], *clean_rows])
    edge_case_items = [
        items[0],
        (400, None),
        (401, ""),
        (402, "too short to count"),
        (None, None),
    ]
    passages_df = find_benchmark_passages(
        docs_df, benchmark(spark, items + edge_case_items)
    )
    assert normalize_rows(passages_df.drop("key").collect()) == normalize_rows(expected)

    expected_flags = [(doc_id, True, 1, 1.0) for doc_id, _ in [*rows, rows[0]]]
    expected_flags += [(doc_id, False, 0, 0.0) for doc_id, _ in clean_rows]
    assert normalize_rows(
        flag_contaminated(docs_df, passages_df).collect()
    ) == normalize_rows(expected_flags)
    retained_rows = drop_contaminated(docs_df, passages_df).collect()
    assert normalize_rows(retained_rows) == normalize_rows(
        (*row, *CONFLICTING_COLUMNS) for row in clean_rows
    )


def test_scores_edited_items_and_ignores_prompt_only_overlap(spark):
    prompt = generate_text("prompt", 60)
    item_words = generate_text("edited", 64).split()
    items = [(n, f"{prompt} {generate_text(n, 3)}") for n in range(20)] + [
        (None, " ".join(item_words))
    ]
    item_words[30] = "changed"
    rows = [
        (1, f"{prompt} some other words"),
        (2, items[7][1]),
        (3, " ".join(item_words)),
    ]
    actual = find_benchmark_passages(
        documents(spark, rows), benchmark(spark, items), radius=11, index_rows=150_000
    )
    actual = sorted(actual.select("doc_id", "item_id", "similarity").collect())
    assert actual == [(2, 7, 1.0), (3, None, pytest.approx(55 / 65))]


def test_empty_documents_or_benchmark(spark):
    nonempty_rows = [(1, generate_text(1, 20))]
    for rows, items in [(nonempty_rows, []), ([], nonempty_rows)]:
        assert find_benchmark_passages(
            documents(spark, rows), benchmark(spark, items)
        ).isEmpty()
