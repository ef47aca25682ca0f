"""Helpers for comparing Spark results with DuckDB SQL results."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TABLES = (
    "city_catalog",
    "service_replies",
    "weather_files",
    "forecast_history",
    "stored_cities",
    "stored_forecasts",
)


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    exact_cols = [f.name for f in table.schema if not pa.types.is_floating(f.type)]
    keys = {name: table[name] for name in exact_cols}
    keys |= {
        name: pc.round(table[name], 6)
        for name in table.column_names
        if name not in exact_cols
    }
    return table.take(
        pc.sort_indices(pa.table(keys), [(name, "ascending") for name in keys])
    )


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert equal columns, types and rows, with a float tolerance for summation order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    if not ordered:
        actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        assert left.is_null().equals(right.is_null()), f"the nulls of {name} differ"
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(left, right, rtol=1e-11, atol=2e-9, err_msg=name)
        elif not left.equals(right):
            row = pc.index(pc.not_equal(left, right), True).as_py()
            assert (
                actual.slice(row, 1).to_pylist() == expected.slice(row, 1).to_pylist()
            )
