"""Test field profiling of raw documents against hand-computed counts. All data is synthetic."""

from gustline import schemas
from gustline.operators.schema_drift import profile_fields
from tests.rows import day, file, make_df, values


def test_values_are_counted_by_decoded_path_and_json_type(spark):
    files = [
        file(1, -1, '{"a": {"b": 1}}'),
        file(
            1,
            0,
            '{"a": "gone", "\\u0061": {"b": 1e999}, "a.b": 2, "": [[true, null], []]}',
        ),
        file(1, 0, " {} ", folder="bronze/copy"),
        file(2, 0, '{"cut": '),
        file(3, 0, "[1]"),
        file(4, 0, '{"a": NaN}'),
        file(2**63, 0, '{"bad_name": 1}'),
        file(5, 0, '{"other": 1}', file_path=f"bronze/weather_5_{day(0)}.JSON"),
    ]
    assert values(profile_fields(make_df(spark, schemas.ARCHIVE_FILES, files))) == [
        (day(-1), "$", "object", 1, 1, 1.0, day(-1)),
        (day(-1), "$.a", "object", 1, 1, 1.0, day(-1)),
        (day(-1), "$.a.b", "number", 1, 1, 1.0, day(-1)),
        (day(0), "$", "object", 2, 2, 1.0, day(-1)),
        (day(0), "$.", "array", 1, 1, 0.5, day(0)),
        (day(0), "$.[]", "array", 2, 1, 0.5, day(0)),
        (day(0), "$.[][]", "boolean", 1, 1, 0.5, day(0)),
        (day(0), "$.[][]", "null", 1, 1, 0.5, day(0)),
        (day(0), "$.a", "object", 1, 1, 0.5, day(-1)),
        (day(0), "$.a.b", "number", 2, 1, 0.5, day(-1)),
    ]


def test_profiles_deep_nesting_and_invalid_unicode_keys(spark):
    body = '{"\\ud800": ' + "[" * 900 + '"x"' + "]" * 900 + "}"
    profile = profile_fields(make_df(spark, schemas.ARCHIVE_FILES, [file(1, 0, body)]))
    assert values(profile.filter("json_type = 'string'"), "field_path") == [
        "$.?" + "[]" * 900
    ]
