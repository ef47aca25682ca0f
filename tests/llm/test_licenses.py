"""Test that injected license notices are reported with the correct offsets and names."""

import pytest

from gustline.llm.license_texts import NOTICES
from gustline.llm.licenses import choose_lsh_params, scan_licenses
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    generate_text,
    normalize_rows,
)


def test_detects_all_notices_across_offsets(spark):
    rows, expected = [], []
    for name, notice in NOTICES:
        for offset in range(18):
            prefix = f"{generate_text(len(rows), offset)}\n"
            start = len(prefix.encode())
            expected.append(
                (len(rows), [name], [(start, start + len(notice), name, 1.0)])
            )
            rows.append(
                (
                    len(rows),
                    f"{prefix}{notice.upper()}. {generate_text(offset, offset % 3 * 20)}",
                )
            )
    expected += [
        expected[0],
        *((doc_id, [], []) for doc_id, _ in make_edge_case_rows()),
    ]
    actual = scan_licenses(
        documents(spark, [*rows, rows[0], *make_edge_case_rows()])
    ).collect()
    actual = [(*row[:2], [tuple(notice) for notice in row.notices]) for row in actual]
    assert normalize_rows(actual) == normalize_rows(expected)


def test_computes_exact_containment_and_ignores_scattered_fragments(spark):
    template = generate_text("terms", 202).split()

    def edit_template(n_edits):
        positions = range(4, 5 * n_edits, 5)
        return " ".join(
            "other" if n in positions else word for n, word in enumerate(template)
        )

    fragments = (" ".join(template[start : start + 52]) for start in range(0, 200, 50))
    scattered_text = f" {generate_text('filler', 500)} ".join(fragments)
    rows = [
        (1, edit_template(1)),
        (13, edit_template(13)),
        (14, edit_template(14)),
        (99, scattered_text),
    ]
    actual = scan_licenses(documents(spark, rows), [("Own", " ".join(template))])
    actual = dict(actual.select("doc_id", "notices.containment").collect())
    assert actual == {1: [197 / 200], 13: [161 / 200], 14: [], 99: []}


def test_reports_multiple_licenses_and_tied_templates(spark):
    templates = [*NOTICES, ("Expat", "released under the MIT license")]
    text = "All rights reserved. Released under the MIT License."
    actual = scan_licenses(documents(spark, [(1, text)]), templates).first()
    assert actual.licenses == ["Expat", "LicenseRef-Proprietary", "MIT"]


@pytest.mark.parametrize("similarity", [0.05, 0.25, 0.3, 0.6, 0.9])
def test_lsh_params_meet_false_negative_target_with_fewest_bands(similarity):
    bands, rows_per_band = choose_lsh_params(similarity, 1e-4)
    assert (
        (1 - similarity**rows_per_band) ** bands
        <= 1e-4
        < (1 - similarity**rows_per_band) ** (bands - 1)
    )


def test_empty_input_and_invalid_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(documents(spark, []), [("Short", "MIT License")])
