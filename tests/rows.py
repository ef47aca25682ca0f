"""Builders for small test datasets. All places, names and documents are synthetic."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from gustline import schemas

TODAY = date(2025, 10, 15)
NOON = datetime(2025, 10, 15, 12)

CALM_MEASURES = dict(zip(schemas.MEASURE_COLUMNS, (25.0, 15.0, 0.0, 5, 10.0, 20.0, 0)))


def day(offset: int) -> date:
    return TODAY + timedelta(days=offset)


def table(schema: StructType, rows: list[dict]) -> pa.Table:
    decimal_columns = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }
    typed_rows = [
        {
            k: Decimal(str(v)) if k in decimal_columns and v is not None else v
            for k, v in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Build a DataFrame from dicts or tuples. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(table(schema, records), schema)


def store(
    spark: SparkSession, forecasts: list, cities: list
) -> tuple[DataFrame, DataFrame]:
    return (
        make_df(spark, schemas.FORECASTS.schema, forecasts),
        make_df(spark, schemas.CITIES.schema, cities),
    )


def values(rows: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or as scalars when a single column is requested."""
    sorted_rows = sorted(
        map(tuple, (rows.select(*columns) if columns else rows).collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [value for (value,) in sorted_rows] if len(columns) == 1 else sorted_rows


def line(src_order: int, name: str | None, **overrides) -> dict:
    """Build a catalog row for a large city. The id defaults to `src_order`."""
    return {
        "src_order": src_order,
        "id": src_order,
        "city": name,
        "city_ascii": name,
        "lat": 31.0,
        "lng": -7.0,
        "country": "Morocco",
        "admin_name": "Région",
        "population": 100_000.0,
        **overrides,
    }


def make_document(first_day: int = 0, days: int = 2, **overrides) -> str:
    """Build a calm-weather JSON forecast, with `overrides` replacing its daily arrays."""
    daily = {name: [value] * days for name, value in CALM_MEASURES.items()}
    daily["time"] = [str(day(first_day + n)) for n in range(days)]
    return json.dumps({"elevation": 500.0, "daily": {**daily, **overrides}}, indent=2)


def file(
    city_id: int,
    issue_offset: int = 0,
    body: str | None = None,
    folder: str = "bronze",
    **overrides,
):
    return {
        "file_path": f"{folder}/weather_{city_id}_{day(issue_offset)}.json",
        "modified_at": NOON + timedelta(days=issue_offset),
        "body": make_document(issue_offset) if body is None else body,
        **overrides,
    }


def reply(
    reply_id: int, city_id: int, result: int | str | None = 200, **overrides
) -> dict:
    """Build a recorded response. `result` is an HTTP status, or the outcome if no response came."""
    has_response = not isinstance(result, str)
    return {
        "reply_id": reply_id,
        "city_id": city_id,
        "requested_at": NOON + timedelta(seconds=reply_id),
        "outcome": "http" if has_response else result,
        "http_status": result if has_response else None,
        "elapsed_ms": 100,
        "body": make_document() if result == 200 else None,
        **overrides,
    }


def make_history_row(
    fetch_id: int, city_id: int, issue_offset: int, forecast_offset: int, **overrides
) -> dict:
    """Build a forecast history row."""
    return {
        "fetch_id": fetch_id,
        "city_id": city_id,
        "issue_date": day(issue_offset),
        "fetched_at": NOON + timedelta(days=issue_offset),
        "forecast_date": day(forecast_offset),
        **CALM_MEASURES,
        **overrides,
    }


def city(city_id: int, name: str = "", lat=31.0, lng=-7.0, population=100_000) -> dict:
    return {
        "id": city_id,
        "city_ascii": name or f"City {city_id}",
        "lat": round(lat, 6),
        "lng": round(lng, 6),
        "population": population,
    }


def get_risk_level(score: float) -> str:
    return ("Faible", "Modere", "Eleve", "Critique")[
        sum(score > bound for bound in (25, 50, 75))
    ]


def make_forecast_row(
    city_id: int, forecast_offset: int, score: float = 10.0, **overrides
) -> dict:
    """Build a stored forecast row."""
    return {
        "id": city_id % 1_000_000 * 1000 + 500 + forecast_offset,
        "city_id": city_id,
        "forecast_date": day(forecast_offset),
        **CALM_MEASURES,
        "risk_score": score,
        "risk_level": get_risk_level(score),
        "days_ahead": 0,
        "run_date": NOON - timedelta(days=1),
        **overrides,
    }
