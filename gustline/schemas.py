"""Explicit schemas for the inputs, layers and stored tables. Schemas are never inferred."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
SHORT = ShortType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def struct_of(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def extend_schema(schema: StructType, **column_types: DataType) -> StructType:
    """Return a copy of `schema` with the given columns appended."""
    return StructType([*schema, *struct_of(**column_types)])


# The seven daily measures, using the weather service's field names.
MEASURE_TYPES = {
    "temperature_2m_max": DOUBLE,
    "temperature_2m_min": DOUBLE,
    "precipitation_sum": DOUBLE,
    "precipitation_probability_max": INT,
    "wind_speed_10m_max": DOUBLE,
    "wind_gusts_10m_max": DOUBLE,
    "weather_code": INT,
}
MEASURE_COLUMNS = tuple(MEASURE_TYPES)
DOUBLE_MEASURES = tuple(
    name for name in MEASURE_COLUMNS if MEASURE_TYPES[name] == DOUBLE
)
INTEGER_MEASURES = tuple(name for name in MEASURE_COLUMNS if MEASURE_TYPES[name] == INT)

# All three measures are required to compute a day's risk score.
SCORED_MEASURES = ("temperature_2m_max", "precipitation_sum", "wind_gusts_10m_max")

CATEGORY_COLUMNS = (
    "temperature_category",
    "precipitation_category",
    "wind_category",
    "weather_category",
)

CITY_DATE_KEY = ("city_id", "forecast_date")

CITY_ATTRIBUTE_TYPES = {
    "city_ascii": STRING,
    "lat": DOUBLE,
    "lng": DOUBLE,
    "country": STRING,
    "admin_name": STRING,
    "population": DOUBLE,
}
CITY_ATTRIBUTES = tuple(CITY_ATTRIBUTE_TYPES)

CATALOG = struct_of(
    src_order=LONG,
    city=STRING,
    city_ascii=STRING,
    lat=DOUBLE,
    lng=DOUBLE,
    country=STRING,
    iso2=STRING,
    iso3=STRING,
    admin_name=STRING,
    capital=STRING,
    population=DOUBLE,
    id=LONG,
)

SELECTED_CITIES = struct_of(**CITY_ATTRIBUTE_TYPES, id=LONG, src_order=LONG)

SERVICE_RESPONSES = struct_of(
    reply_id=LONG,
    city_id=LONG,
    requested_at=TIMESTAMP,
    outcome=STRING,
    http_status=INT,
    elapsed_ms=INT,
    body=STRING,
)

ARCHIVE_FILES = struct_of(file_path=STRING, modified_at=TIMESTAMP, body=STRING)

IMPORTED_FILES = struct_of(
    file_path=STRING,
    size_bytes=LONG,
    modified_ns=LONG,
    body_sha256=STRING,
    action=STRING,
)

REJECTED_FILES = struct_of(
    file_path=STRING, modified_at=TIMESTAMP, reason=STRING, body=STRING
)

# One row per file and day. A file with no days gets one row, with `reason` and `body` if invalid.
PARSED_FILES = struct_of(
    file_path=STRING,
    modified_at=TIMESTAMP,
    day_index=INT,
    city_id=LONG,
    issue_date=DATE,
    forecast_date=DATE,
    **MEASURE_TYPES,
    reason=STRING,
    body=STRING,
)

VIOLATIONS = ArrayType(struct_of(column_name=STRING, violation=STRING))

HISTORY = struct_of(
    fetch_id=LONG,
    city_id=LONG,
    issue_date=DATE,
    fetched_at=TIMESTAMP,
    forecast_date=DATE,
    **MEASURE_TYPES,
)

SILVER = struct_of(
    forecast_date=DATE, **MEASURE_TYPES, city_id=LONG, **CITY_ATTRIBUTE_TYPES
)

QUALITY_FINDINGS = struct_of(
    city_id=LONG,
    forecast_date=DATE,
    finding=STRING,
    temperature_2m_max=DOUBLE,
    temperature_2m_min=DOUBLE,
    precipitation_sum=DOUBLE,
    wind_speed_10m_max=DOUBLE,
)

GOLD = struct_of(
    city_id=LONG,
    forecast_date=DATE,
    **MEASURE_TYPES,
    **dict.fromkeys(CATEGORY_COLUMNS, STRING),
    risk_score=DOUBLE,
    risk_level=STRING,
    day_of_week=STRING,
    is_weekend=BOOLEAN,
    days_ahead=INT,
)


@dataclass(frozen=True)
class TableDefinition:
    """The schema and constraints of a load's target table."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    not_null: tuple[str, ...]
    max_lengths: Mapping[str, int]


CITIES = TableDefinition(
    name="cities",
    schema=struct_of(
        id=LONG,
        city_ascii=STRING,
        lat=DecimalType(9, 6),
        lng=DecimalType(9, 6),
        population=INT,
    ),
    key=("id",),
    not_null=("id", "city_ascii", "lat", "lng"),
    max_lengths={"city_ascii": 100},
)

FORECASTS = TableDefinition(
    name="forecasts",
    schema=struct_of(
        id=LONG,
        city_id=LONG,
        forecast_date=DATE,
        temperature_2m_max=DecimalType(4, 1),
        temperature_2m_min=DecimalType(4, 1),
        precipitation_sum=DecimalType(5, 1),
        precipitation_probability_max=SHORT,
        wind_speed_10m_max=DecimalType(5, 1),
        wind_gusts_10m_max=DecimalType(5, 1),
        weather_code=SHORT,
        **dict.fromkeys(CATEGORY_COLUMNS, STRING),
        risk_score=DecimalType(4, 1),
        risk_level=STRING,
        day_of_week=STRING,
        is_weekend=BOOLEAN,
        days_ahead=SHORT,
        run_date=TIMESTAMP,
    ),
    key=CITY_DATE_KEY,
    not_null=("id", "city_id", "forecast_date", "risk_score", "risk_level", "run_date"),
    max_lengths={
        **dict.fromkeys(CATEGORY_COLUMNS, 30),
        "risk_level": 20,
        "day_of_week": 15,
    },
)
