import json
import math
import random
import re
import tracemalloc
from contextlib import suppress
from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest

from gustline.errors import MissingDataError
from gustline.operators import bronze
from gustline.schemas import ARCHIVE_FILES, MEASURE_COLUMNS, INTEGER_MEASURES
from gustline.sources.archive import (
    _list_folders,
    _read_files,
    export_archive_tree,
    read_archive,
)
from gustline.sources.inputs import InputTables
from gustline.sources.task_files import SerializableLocation
from tests.rows import day, make_document, file, make_df, values

VALID_DOCUMENT = make_document()

# Synthetic malformed documents, keyed by expected rejection reason.
INVALID_BODIES_BY_REASON = {
    "bad_json": [
        "",
        " ",
        "null",
        "42",
        '"text"',
        '""',
        "[]",
        f"[{VALID_DOCUMENT}]",
        "<html>busy</html>",
        VALID_DOCUMENT[:-1],
        VALID_DOCUMENT + "}",
        VALID_DOCUMENT + "]",
        VALID_DOCUMENT + "]}",
        VALID_DOCUMENT + " tail",
        VALID_DOCUMENT + ',{"_end":true}]} junk',
        VALID_DOCUMENT + VALID_DOCUMENT,
        f"{VALID_DOCUMENT},{VALID_DOCUMENT}",
        VALID_DOCUMENT + ', "more": 1',
        VALID_DOCUMENT.replace('"', "'"),
        VALID_DOCUMENT.replace("500.0", "0500"),
        VALID_DOCUMENT.replace("500.0", '"a\tb"'),
        "\ufeff" + VALID_DOCUMENT,
        make_document(precipitation_sum=[math.nan, 0]),
        '{"daily": {"time": [],}}',
    ],
    "no_days": [
        "{}",
        '{"daily": null}',
        '{"daily": 7}',
        '{"daily": ""}',
        '{"daily": [{"time": []}]}',
        '{"Daily": {"time": []}}',
        '{"daily": {"weather_code": ["x"]}}',
        make_document(time=None),
        make_document(time="2025-10-15"),
        make_document(time='["2025-10-15", "2025-10-16"]'),
        make_document(time={"0": "2025-10-15"}),
    ],
    "uneven": [
        make_document(weather_code=[]),
        make_document(weather_code=[0, 0, 0]),
        make_document(time=[]),
        make_document(time=["soon"]),
        make_document(weather_code=["n/a"]),
        make_document(precipitation_sum=3, weather_code=[0]),
    ],
    "bad_value": [
        VALID_DOCUMENT.replace("elevation", "daily"),
        *(
            make_document(time=["2025-10-15", bad_date])
            for bad_date in (
                None,
                20251016,
                "2025-02-29",
                "2025-1-16",
                "2025-10-16T00:00",
            )
        ),
        *(
            make_document(time=["2025-10-15", text])
            for text in ("2025-10-16\n", "0000-01-01", "")
        ),
        *(
            make_document(precipitation_sum=[0, value])
            for value in ("1.5", "NaN", "", True, [1], {})
        ),
        *(
            make_document(precipitation_sum=value)
            for value in (3, "", "[0, 0]", {}, False)
        ),
        *(
            make_document(weather_code=[0, value])
            for value in (1.5, 2**31, -(2**31) - 1, 10**30)
        ),
    ],
}

VALID_BODIES = [
    f"\n\t {VALID_DOCUMENT} \r\n",
    '{"daily": {"time": []}}',
    '{"daily": {"time": ["2024-02-29"], "extra": [1, 2]}, "note": "a", "note": {"daily": 1}}',
    make_document(time=["2025-10-15", "2025-10-15"]),
    make_document(weather_code=None, precipitation_sum=[None, -1e3]),
    make_document(
        weather_code=[2**31 - 1, -(2**31)], temperature_2m_max=[10**30, 9999.9]
    ),
]


def get_rejection_reasons(spark, files):
    inspected_df = bronze.inspect_files(make_df(spark, ARCHIVE_FILES, files))
    return dict(values(bronze.rejected_files(inspected_df), "file_path", "reason"))


def test_rejects_only_invalid_documents_with_first_matching_reason(spark):
    cases = [
        (body, reason)
        for reason, bodies in INVALID_BODIES_BY_REASON.items()
        for body in bodies
    ]
    cases += [(body, None) for body in VALID_BODIES]
    files = [file(city_id, body=body) for city_id, (body, _) in enumerate(cases)]
    reasons = get_rejection_reasons(spark, files)
    assert [(f["body"], reasons.get(f["file_path"])) for f in files] == cases

    flattened_df = bronze.flatten_files(make_df(spark, ARCHIVE_FILES, files))
    assert reasons.keys().isdisjoint(values(flattened_df, "file_path"))


def reference_rejection_reason(body):
    """Return the expected rejection reason, validating each value in plain Python."""

    def is_iso_date(text):
        with suppress(TypeError, ValueError):
            return date.fromisoformat(text).isoformat() == text

    def matches_column_type(name, value):
        fits_type = name not in INTEGER_MEASURES or (
            abs(value) < 2**31 and value % 1 == 0
        )
        return not isinstance(value, bool) and fits_type

    def decode_object(pairs):
        has_bad_type = any(
            name == "daily" and not isinstance(v, dict | None) for name, v in pairs
        )
        return {**dict(pairs), "has mistyped daily": has_bad_type}

    try:
        document = json.loads(body, parse_constant=int, object_pairs_hook=decode_object)
        daily = document.get("daily")
    except (ValueError, AttributeError):
        return "bad_json"
    if not isinstance(daily, dict) or not isinstance(daily.get("time"), list):
        return "no_days"
    arrays = {
        name: daily[name] for name in MEASURE_COLUMNS if daily.get(name) is not None
    }
    if any(
        isinstance(a, list) and len(a) != len(daily["time"]) for a in arrays.values()
    ):
        return "uneven"
    is_valid = all(map(is_iso_date, daily["time"])) and all(
        isinstance(array, list)
        and all(
            v is None or (isinstance(v, int | float) and matches_column_type(name, v))
            for v in array
        )
        for name, array in arrays.items()
    )
    return None if is_valid and not document["has mistyped daily"] else "bad_value"


def test_rejection_reasons_match_reference_on_fuzzed_documents(spark):
    rng = random.Random(11)
    tokens = re.findall(r'"[^"]*"|[\d.]+|\S', VALID_DOCUMENT)
    fuzz_tokens = [*tokens, *'{}[]:,"\\-+.e0 \n']
    fuzz_tokens += ["", "null", "true", "[]", "{}", '""', "1e2", "-0", "//"]

    # Simulate corruption by replacing random tokens or appending to them.
    def fuzz_document():
        parts = tokens.copy()
        for index in rng.sample(range(len(parts)), rng.choice([1, 1, 1, 2])):
            parts[index] = rng.choice(["", parts[index]]) + rng.choice(fuzz_tokens)
        return "".join(parts)

    files = [file(city_id, body=fuzz_document()) for city_id in range(30_000)]
    reasons = get_rejection_reasons(spark, files)
    assert set(reasons.values()) == set(INVALID_BODIES_BY_REASON)
    assert [
        f["body"]
        for f in files
        if reasons.get(f["file_path"]) != reference_rejection_reason(f["body"])
    ] == []


def test_accepts_only_file_names_matching_exact_pattern(spark):
    invalid_paths = [
        "weather_old_1_2025-10-15.json",
        "weather_1_2025-10-15 (1).json",
        "weather_+1_2025-10-15.json",
        "weather_\u0661_2025-10-15.json",
        "weather_1_2025-02-30.json",
        "Weather_1_2025-10-15.json",
        f"weather_{2**63}_2025-10-15.json",
        "weather_1_2025-10-15.json/notes.json",
    ]
    valid_paths = [
        f"weather_{-(2**63)}_2025-10-15.json",
        "a/b/weather_007_2024-02-29.json",
    ]
    ignored_paths = ["weather_1_2025-10-15.JSON", "broken.json.tmp"]
    files = [
        file(1, file_path=path) for path in invalid_paths + valid_paths + ignored_paths
    ]
    assert get_rejection_reasons(spark, files) == dict.fromkeys(
        invalid_paths, "bad_name"
    )
    flattened_df = bronze.flatten_files(make_df(spark, ARCHIVE_FILES, files))
    assert set(values(flattened_df, "city_id")) == {-(2**63), 7}


def test_flattens_parallel_arrays_with_nulls_for_missing_measures(spark):
    body = (
        '{"daily": {"weather_code": [3, null], "time": ["2025-10-16", "2025-10-14"]}}'
    )
    flattened_df = bronze.flatten_files(
        make_df(spark, ARCHIVE_FILES, [file(5, -1, body)])
    )
    assert values(flattened_df.drop("file_path")) == [
        (0, 5, day(-1), day(1), *[None] * 6, 3),
        (1, 5, day(-1), day(-1), *[None] * 7),
    ]


def test_exported_archive_matches_source_table(spark, tmp_path):
    files = [
        file(1),
        file(1, folder="bronze/a b/é%20"),
        file(2, body="made-up rubbish °\r\n"),
    ]
    source_df = make_df(
        spark, ARCHIVE_FILES, [*files, file(3, file_path="bronze/notes.txt")]
    )
    export_dir = tmp_path / "with space"
    assert export_archive_tree(source_df, str(export_dir)) == 4
    assert (
        Path(export_dir, files[2]["file_path"]).read_bytes()
        == files[2]["body"].encode()
    )

    archive_df = InputTables(spark, str(export_dir)).files()
    assert values(archive_df, "file_path", "body") == sorted(
        (f["file_path"], f["body"]) for f in files
    )


def test_read_archive_includes_hidden_directories_and_empty_files(spark, tmp_path):
    files = [
        file(1, folder="bronze/_retry"),
        file(2, folder="bronze/.old/_a"),
        file(3, body=""),
    ]
    source_df = make_df(
        spark, ARCHIVE_FILES, [*files, file(4, file_path="bronze/_draft.json")]
    )
    export_archive_tree(source_df, f"{tmp_path}/tree")
    archive_df = read_archive(spark, f"{tmp_path}/tree/bronze")
    assert values(bronze.flatten_files(archive_df)) == values(
        bronze.flatten_files(source_df)
    )
    assert values(bronze.flatten_files(archive_df), "city_id") == [1, 1, 2, 2]
    rejected_df = bronze.rejected_files(bronze.inspect_files(archive_df))
    assert values(rejected_df, "reason") == ["bad_json", "bad_name"]


def test_extra_field_does_not_invalidate_document(spark):
    files_df = make_df(
        spark, ARCHIVE_FILES, [file(1, body='{"_end": "x",' + VALID_DOCUMENT[1:])]
    )
    assert values(bronze.flatten_files(files_df), "forecast_date") == [day(0), day(1)]


def test_export_rejects_existing_directory_and_path_traversal(spark, tmp_path):
    traversal_df = make_df(spark, ARCHIVE_FILES, [file(1, folder="bronze/../..")])
    with pytest.raises(FileExistsError):
        export_archive_tree(traversal_df, str(tmp_path))
    with pytest.raises(Exception, match="outside the exported archive"):
        export_archive_tree(traversal_df, str(tmp_path / "tree"))
    assert [path.name for path in tmp_path.iterdir()] == ["tree"]


def test_missing_archive_raises(spark, tmp_path):
    with pytest.raises(MissingDataError):
        read_archive(spark, str(tmp_path / "bronze"))


def measure_listing_peak_memory(directory, n_files):
    """Return the peak memory used to list `n_files` files, checking each is listed exactly once."""
    unseen = {f"{n}.json" for n in range(n_files)}
    directory.mkdir()
    for name in unseen:
        (directory / name).touch()
    root_batches = [pa.record_batch({"file_path": [""]})]
    tracemalloc.start()
    try:
        for batch in _list_folders(
            SerializableLocation(directory.as_uri()), ".json", root_batches
        ):
            for name in batch["file_path"].to_pylist():
                unseen.remove(name)
        assert not unseen
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_listing_memory_stays_bounded_as_file_count_grows(tmp_path):
    small_peak, large_peak = (
        measure_listing_peak_memory(tmp_path / str(n), n) for n in (5_000, 20_001)
    )
    assert large_peak < 1.5 * small_peak


def test_scan_finds_all_documents_in_paginated_listing(spark, tmp_path):
    names = [f"{n}.json" for n in range(2_500)]
    for name in (*names, "notes.txt"):
        (tmp_path / name).write_text(name)
    (tmp_path / "linked.json").symlink_to(tmp_path / "notes.txt")
    (tmp_path / "dangling.json").symlink_to(tmp_path / "absent")
    root_batches = [pa.record_batch({"file_path": [""]})]
    pages = _list_folders(
        SerializableLocation(tmp_path.as_uri()), ".json", root_batches
    )
    assert max(page.num_rows for page in pages) < len(names)
    assert values(read_archive(spark, str(tmp_path)), "body") == sorted(
        [*names, "notes.txt"]
    )


def measure_reading_peak_memory(directory, n_files):
    """Return the peak memory used to read `n_files` files of 50,000 bytes each."""
    directory.mkdir()
    for n in range(n_files):
        (directory / str(n)).write_bytes(bytes(50_000))
    filesystem, root = SerializableLocation(directory.as_uri()).open()
    tracemalloc.start()
    try:
        batches = _read_files(filesystem, (f"{root}/{n}" for n in range(n_files)))
        assert sum(map(len, batches)) == n_files
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_reading_memory_stays_bounded_as_file_count_grows(tmp_path):
    small_peak, large_peak = (
        measure_reading_peak_memory(tmp_path / str(n), n) for n in (30, 301)
    )
    assert large_peak < min(1.5 * small_peak, 2_000_000)


def test_preserves_body_for_each_path_across_batches(spark, tmp_path):
    sizes = [0, 2_000_000, *[150_000] * 20, 1]
    bodies = {f"{n}.json": chr(97 + n) * size for n, size in enumerate(sizes)}
    for name, body in bodies.items():
        (tmp_path / name).write_text(body)
    rows = read_archive(spark, str(tmp_path)).collect()
    assert sorted((Path(row.file_path).name, row.body) for row in rows) == sorted(
        bodies.items()
    )
