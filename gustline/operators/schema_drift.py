"""Profile the fields and types in raw documents to expose drift a declared schema would hide."""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gustline.functions import documents, file_names
from gustline.operators.keyed import join_null_safe
from gustline.shipping import register_module_by_value
from gustline.sources.workspace import materialize

register_module_by_value(__name__)

_FIELD_KEY = ("field_path", "json_type")
_FIELD_COUNTS_SCHEMA = pa.schema(
    {
        "issue_date": pa.date32(),
        "field_path": pa.string(),
        "json_type": pa.string(),
        "value_count": pa.int64(),
        "file_count": pa.int64(),
    }
)
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def profile_fields(files: DataFrame) -> DataFrame:
    """Count values and files per issue date, field path and JSON type.

    Paths look like `$.daily.time[]`. For duplicate keys in an object, only the last value counts.
    `file_share` is the fraction of that date's profiled files, and `first_seen` is the first date
    with that path and type. Files with an invalid name, or that are not a single JSON object,
    are skipped.
    """
    valid_files = files.where(
        file_names.extract_city_id().isNotNull()
        & file_names.extract_issue_date().isNotNull()
        & documents.is_json_object("body")
    )
    totals = materialize(
        valid_files.select(file_names.extract_issue_date(), F.make_valid_utf8("body"))
        .toDF("issue_date", "body")
        .mapInArrow(_count_fields, from_arrow_schema(_FIELD_COUNTS_SCHEMA))
        .groupBy("issue_date", *_FIELD_KEY)
        .agg(*(F.sum(name).alias(name) for name in ("value_count", "file_count")))
    )
    files_per_date = totals.where("field_path = '$'").selectExpr(
        "issue_date", "file_count AS profiled"
    )
    return join_null_safe(totals, files_per_date, ["issue_date"]).select(
        *totals.columns,
        F.expr("file_count / profiled AS file_share"),
        F.min("issue_date").over(Window.partitionBy(*_FIELD_KEY)).alias("first_seen"),
    )


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate field counts per batch to avoid shuffling individual values."""
    for batch in batches:
        value_counts, file_counts = Counter(), Counter()
        for issue_date, body in zip(*(column.to_pylist() for column in batch.columns)):
            for field, count in Counter(_iter_fields(body)).items():
                value_counts[issue_date, *field] += count
                file_counts[issue_date, *field] += 1
        rows = [(*key, count, file_counts[key]) for key, count in value_counts.items()]
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_FIELD_COUNTS_SCHEMA))
        )


def _iter_fields(body: str) -> Iterator[tuple[bytes, str]]:
    """Yield the path and JSON type of every value. Unpaired surrogates in keys become `?`."""
    stack = [(b"$", json.loads(body, parse_int=float))]
    while stack:
        path, value = stack.pop()
        yield path, _JSON_TYPES[type(value)]
        if isinstance(value, dict):
            stack += (
                (path + b"." + k.encode(errors="replace"), v) for k, v in value.items()
            )
        elif isinstance(value, list):
            element_path = path + b"[]"
            stack += ((element_path, element) for element in value)
