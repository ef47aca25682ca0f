"""Test that each pipeline stage removes exactly the content it targets."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gustline.sources.workspace import materialize
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    generate_text,
    table,
    normalize_rows,
    split_words,
)

BENCHMARK_ITEM = generate_text("item", 30)
FOOTER = "follow us for more of this"
CLEAN_DOCS = [
    (n, f"{generate_text(n, 5 + 2 * n)}\n{generate_text(n + 0.5, 9)}")
    for n in range(1, 80)
]
# Deliberately corrupted synthetic text.
LOW_QUALITY_DOCS = [
    (100 + n, generate_text(100 + n, 8 + n).replace(" ", " | ")) for n in range(60)
]
ORIGINAL_WORDS = generate_text("original", 120).split()
EDGE_CASE_DOCS = [
    (200, f"{generate_text(200, 50)}\n{FOOTER}"),
    (201, f"{generate_text(201, 50)}\n{FOOTER} too"),
    (202, CLEAN_DOCS[0][1]),
    (203, " ".join(ORIGINAL_WORDS)),
    (204, f"{' '.join(ORIGINAL_WORDS[:60])}\n{' '.join(ORIGINAL_WORDS[60:])}"),
    (205, f"{generate_text(205, 30)} {BENCHMARK_ITEM} {generate_text(206, 30)}"),
]


def write_tables(data_dir, rows):
    extra_columns = {
        name: pa.array([name] * len(rows), "string")
        for name in (*CONFLICTING_COLUMNS, "n_lines")
    }
    lengths = pa.array([len(text or "") for _, text in rows], "int64")
    pq.write_table(
        table(rows, n_chars=lengths, **extra_columns), data_dir / "documents.parquet"
    )
    ids = [doc_id for doc_id, _ in CLEAN_DOCS[:60] + LOW_QUALITY_DOCS[:50]]
    labels = {
        "doc_id": ids,
        "quality": [int(n < 100) for n in ids],
        "toxic": [0] * len(ids),
    }
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def build_expected_rows(rows):
    return normalize_rows(
        (n, text, len(text or ""), *CONFLICTING_COLUMNS, "n_lines") for n, text in rows
    )


def test_quality_filter_drops_low_quality_and_blank_docs_and_keeps_prose(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *EDGE_CASE_DOCS, *make_edge_case_rows()],
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    filtered_df = corpus_pipeline.filter_quality(spark, docs_df, data_dir)
    assert filtered_df.dtypes == docs_df.dtypes

    # These documents resemble neither prose nor any labelled text, so either prediction is valid.
    ambiguous_ids = {-(2**63), 9004, 9007, 9008}
    edge_case_prose = [
        row
        for row in make_edge_case_rows()
        if split_words(row[1]) and row[0] not in ambiguous_ids
    ]
    actual = [row for row in filtered_df.collect() if row.doc_id not in ambiguous_ids]
    assert normalize_rows(actual) == build_expected_rows(
        [*CLEAN_DOCS, *EDGE_CASE_DOCS, *edge_case_prose]
    )


def test_downstream_stages_remove_target_content_and_preserve_edge_cases(
    spark, tmp_path
):
    rows = [*CLEAN_DOCS, *EDGE_CASE_DOCS, *make_edge_case_rows()]
    data_dir = write_tables(tmp_path, rows)
    line_deduped = [
        (n, generate_text(201, 50) if n == 201 else text)
        for n, text in rows
        if n != 202
    ]
    doc_deduped = {row for row in line_deduped if row[0] != 204}
    decontaminated = [row for row in doc_deduped if row[0] != 205]

    docs_df = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES[1:], [line_deduped, doc_deduped, decontaminated]
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == source_df.dtypes, name
        assert normalize_rows(docs_df.collect()) == build_expected_rows(expected), name
    tokens_df = corpus_pipeline.tokenize(spark, docs_df, data_dir).select(
        "doc_id", "decoded_sha256"
    )
    digests = [
        (n, hashlib.sha256((text or "").encode()).hexdigest())
        for n, text in decontaminated
    ]
    assert normalize_rows(tokens_df.collect()) == normalize_rows(digests)


@pytest.mark.parametrize(
    "rows", [[], [(1, "Hello world"), (2, "world Hello"), (3, None)]]
)
def test_pipeline_end_to_end(spark, tmp_path, rows):
    actual = corpus_pipeline.run(spark, write_tables(tmp_path, rows)).collect()
    assert [row[:3] for row in actual] == ([(1, [15496, 995], 2)] if rows else [])
