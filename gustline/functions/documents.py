"""Parsing and validation of forecast documents.

A document's `daily` object holds parallel arrays: `time` and one per measure. Valid documents
are parsed once, against the typed schema. Only invalid ones are parsed again, with a permissive
schema, to find the rejection reason. JSON leaves duplicate key handling undefined. Here the last
value is used, but an earlier value of the wrong type still counts as a bad value.
"""

import uuid
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.functions.dates import parse_iso_date
from gustline.schemas import MEASURE_COLUMNS, INTEGER_MEASURES

_TYPED_DAILY_FIELDS = ", ".join(
    ["time array<string>", *(f"{name} array<double>" for name in MEASURE_COLUMNS)]
)
_VARIANT_DAILY_FIELDS = ", ".join(
    f"{name} variant" for name in ("time", *MEASURE_COLUMNS)
)

# The name is random so that no document can spoof the end marker or collide with it.
_END_MARKER = f"_end_{uuid.uuid4().hex}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unparsed",
}


def _parse_with_end_marker(body: Column | str, fields_ddl: str) -> Column:
    """Parse `body` as the first element of a two-element array, followed by an end marker.

    `from_json` stops after the first complete value, so on its own it would accept trailing
    content. The end marker is the second element only if the body is exactly one JSON value.
    """
    wrapped = F.concat(
        F.lit('{"_values":['), body, F.lit(f',{{"{_END_MARKER}":true}}]}}')
    )
    schema = (
        f"_values array<struct<{fields_ddl}, {_END_MARKER} boolean>>, _unparsed string"
    )
    return F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def _extract_document(parsed: Column) -> Column:
    values = parsed["_values"]
    is_well_formed = (
        parsed["_unparsed"].isNull()
        & (F.size(values) == 2)
        & F.get(values, 1)[_END_MARKER]
    )
    return F.when(is_well_formed, F.get(values, 0))


def parse_document(body: Column | str) -> Column:
    """Parse `body` with the typed schema. Store the result and pass it to `extract_daily_arrays`."""
    return _parse_with_end_marker(body, f"daily struct<{_TYPED_DAILY_FIELDS}>")


def extract_daily_arrays(parsed: Column) -> Column:
    """Return a parsed document's `daily` arrays, or null on a syntax error or type mismatch."""
    return _extract_document(parsed)["daily"]


def is_valid_daily(daily: Column) -> Column:
    """Return true if all dates are valid and each measure present has one valid value per day."""
    days = daily["time"]
    day_count = F.array_size(days)
    lengths = [day_count, *(F.array_size(daily[name]) for name in MEASURE_COLUMNS)]
    checks = [
        F.least(*lengths) == F.greatest(*lengths),
        F.forall(days, lambda day: parse_iso_date(day).isNotNull()),
    ]
    for name in INTEGER_MEASURES:
        values = daily[name]
        checks.append(
            values.try_cast("array<int>").cast("array<double>").eqNullSafe(values)
        )
    return F.coalesce(reduce(and_, checks), F.lit(False))


def is_json_object(body: Column | str) -> Column:
    """Return true if `body` is exactly one complete JSON object, regardless of its fields."""
    parsed = F.array(_parse_with_end_marker(body, "daily string"))
    return F.exists(parsed, lambda value: _extract_document(value).isNotNull())


def rejection_reason(body: Column | str) -> Column:
    """Return the first validation failure for a document already known to be invalid."""

    def classify_array_error(daily: Column) -> Column:
        day_count, *lengths = (
            F.array_size(daily[name].try_cast("array<variant>"))
            for name in ("time", *MEASURE_COLUMNS)
        )
        length_mismatch = reduce(or_, (length != day_count for length in lengths))
        return (
            F.when(day_count.isNull(), "no_days")
            .when(length_mismatch, "uneven")
            .otherwise("bad_value")
        )

    variant_daily = F.from_json(
        body, f"daily struct<{_VARIANT_DAILY_FIELDS}>", _STRICT_JSON_OPTIONS
    )["daily"]
    array_error = F.get(F.transform(F.array(variant_daily), classify_array_error), 0)
    return F.when(is_json_object(body), array_error).otherwise("bad_json")
