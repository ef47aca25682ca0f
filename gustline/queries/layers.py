"""Queries that build and audit the bronze, silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import audits, bronze, cities, gold, schema_drift, silver
from gustline.plans import layers
from gustline.queries import FIRST_ARCHIVED_DAY, RUN_DAY
from gustline.queries.catalog import SELECTED_IDS_SQL, SELECTED_LINES_SQL
from gustline.queries.scoring import (
    CATEGORY_COLUMNS_SQL,
    WEEKDAY_COLUMNS_SQL,
    WITH_RISK_SQL,
)
from gustline.schemas import CITY_DATE_KEY, MEASURE_COLUMNS, INTEGER_MEASURES
from gustline.sources.archive import export_archive_tree, read_archive_tree
from gustline.sources.inputs import InputTables
from gustline.sources.lake import Lake
from gustline.sources.workspace import new_workspace_path

MEASURE_COLUMNS_SQL = ", ".join(MEASURE_COLUMNS)

INSPECTED_FILES_SQL = rf"""
    SELECT *, CASE
        WHEN city_id IS NULL OR issue_date IS NULL THEN 'bad_name'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN json_type(daily, 'time') IS DISTINCT FROM 'ARRAY' THEN 'no_days'
        WHEN true IN [json_array_length(m) != len(days) FOR m IN measures IF json_type(m) = 'ARRAY']
            THEN 'uneven'
        WHEN false IN [(try_cast(d AS DATE)::TEXT = d AND len(d) = 10) IS TRUE FOR d IN days]
            OR false IN [json_type(m) IN ('ARRAY', 'NULL') FOR m IN measures]
            OR false IN [json_type(v) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
                FOR v IN flatten([json_extract(m, '$[*]') FOR m IN measures])]
            OR false IN [try_cast(v AS INT) IS NOT DISTINCT FROM try_cast(v AS DOUBLE)
                FOR v IN flatten([json_extract_string(m, '$[*]') FOR m IN whole_measures])]
            THEN 'bad_value' END AS reason
    FROM (
        SELECT * EXCLUDE (body),
            regexp_extract(file_path, '(?:^|/)weather_(-?\d+)_(\d\d\d\d-\d\d-\d\d)\.json$',
                ['id', 'day']) AS name,
            try_cast(name['id'] AS BIGINT) AS city_id, try_cast(name['day'] AS DATE) AS issue_date,
            try_cast(body AS JSON) AS document, json_extract(document, 'daily') AS daily,
            json_extract_string(daily, '$.time[*]') AS days,
            json_extract(daily, {[*MEASURE_COLUMNS]}) AS measures,
            json_extract(daily, {[*INTEGER_MEASURES]}) AS whole_measures
        FROM weather_files WHERE ends_with(file_path, '.json'))
"""


def get_latest_weather(inputs: InputTables) -> DataFrame:
    """Return the latest archived forecast per city and date (silver before the city join)."""
    return silver.newest_per_city_day(bronze.flatten_files(inputs.documents()))


def create_lake_with_silver(inputs: InputTables, file_format: str = "parquet") -> Lake:
    """Create a new lake containing the selected cities and the silver layer."""
    lake = Lake(inputs.spark, new_workspace_path(inputs.spark, "lake"))
    layers.write_selected_cities(lake, inputs.catalog())
    layers.write_silver(lake, inputs.documents(), file_format=file_format)
    return lake


def flatten_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid archive files into one row per file and forecast day."""
    return bronze.flatten_files(InputTables(spark, data_dir).documents())


FLATTEN_BRONZE_SQL = f"""
    SELECT file_path, unnest(range(len(days)))::INT AS day_index, city_id, issue_date,
        unnest(days)::DATE AS forecast_date,
        unnest(daily ->> '$.temperature_2m_max[*]')::DOUBLE AS temperature_2m_max,
        unnest(daily ->> '$.temperature_2m_min[*]')::DOUBLE AS temperature_2m_min,
        unnest(daily ->> '$.precipitation_sum[*]')::DOUBLE AS precipitation_sum,
        unnest(daily ->> '$.precipitation_probability_max[*]')::INT
            AS precipitation_probability_max,
        unnest(daily ->> '$.wind_speed_10m_max[*]')::DOUBLE AS wind_speed_10m_max,
        unnest(daily ->> '$.wind_gusts_10m_max[*]')::DOUBLE AS wind_gusts_10m_max,
        unnest(daily ->> '$.weather_code[*]')::INT AS weather_code
    FROM ({INSPECTED_FILES_SQL})
    WHERE reason IS NULL
"""

LATEST_WEATHER_SQL = f"""
    SELECT * FROM ({FLATTEN_BRONZE_SQL})
    QUALIFY row_number() OVER (PARTITION BY city_id, forecast_date
        ORDER BY issue_date DESC, file_path DESC, day_index DESC) = 1
"""


def scan_bronze_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive as a directory tree of JSON files, then read and flatten them."""
    export_dir = new_workspace_path(spark, "tree")
    export_archive_tree(InputTables(spark, data_dir).files(), export_dir)
    return bronze.flatten_files(read_archive_tree(spark, f"{export_dir}/bronze"))


SCAN_BRONZE_JSON_SQL = FLATTEN_BRONZE_SQL


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw document fields and types by issue date to detect schema drift."""
    return schema_drift.profile_fields(InputTables(spark, data_dir).documents())


def bronze_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid forecast files and return their paths and rejection reasons."""
    quarantine = Lake(spark, new_workspace_path(spark, "lake")).rejected_files
    inspected = bronze.inspect_files(InputTables(spark, data_dir).documents())
    quarantine.replace(bronze.rejected_files(inspected))
    return quarantine.read().select("file_path", "reason")


BRONZE_REJECTS_SQL = (
    f"SELECT file_path, reason FROM ({INSPECTED_FILES_SQL}) WHERE reason NOT NULL"
)


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the silver layer, with one audited forecast per city and date."""
    return create_lake_with_silver(InputTables(spark, data_dir)).silver.read()


BUILD_SILVER_SQL = f"""
    SELECT forecast_date, {MEASURE_COLUMNS_SQL}, city_id,
        city_ascii, lat, lng, country, admin_name, population
    FROM ({LATEST_WEATHER_SQL}) LEFT JOIN (
        SELECT * FROM ({SELECTED_LINES_SQL})
        QUALIFY src_order = min(src_order) OVER (PARTITION BY id)) ON id = city_id
"""


def scan_layer_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver layer as CSV, for tools that need text, and read it back."""
    return create_lake_with_silver(InputTables(spark, data_dir), "csv").silver.read()


SCAN_LAYER_CSV_SQL = BUILD_SILVER_SQL


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold layer as CSV from the stored silver layer, and return it."""
    lake = create_lake_with_silver(InputTables(spark, data_dir))
    layers.write_gold(lake, RUN_DAY)
    return lake.gold.read()


SCORED_LATEST_WEATHER_SQL = WITH_RISK_SQL.format(rows=LATEST_WEATHER_SQL, top_gust=80)

BUILD_GOLD_SQL = f"""
    SELECT city_id, forecast_date, {MEASURE_COLUMNS_SQL}, {CATEGORY_COLUMNS_SQL},
        risk_score, risk_level, {WEEKDAY_COLUMNS_SQL},
        (forecast_date - DATE '{RUN_DAY}')::INT AS days_ahead
    FROM ({SCORED_LATEST_WEATHER_SQL})
    WHERE forecast_date >= '{RUN_DAY}'
"""


def silver_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each key and measure column of the silver layer."""
    return audits.count_nulls(
        get_latest_weather(InputTables(spark, data_dir)),
        [*CITY_DATE_KEY, *MEASURE_COLUMNS],
    )


SILVER_NULL_PROFILE_SQL = f"""
    SELECT column_name, row_count - filled AS null_count, row_count
    FROM (
        SELECT count(*) AS row_count, count(COLUMNS(* EXCLUDE (file_path, day_index, issue_date)))
        FROM ({LATEST_WEATHER_SQL}))
    UNPIVOT (filled FOR column_name IN (city_id, forecast_date, {MEASURE_COLUMNS_SQL}))
"""


def silver_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver rows with invalid measures or no matching city, and log counts by finding."""
    inputs = InputTables(spark, data_dir)
    flattened = bronze.flatten_files(inputs.documents())
    selected_cities = cities.select_cities(inputs.catalog())
    lake = Lake(spark, new_workspace_path(spark, "lake"))
    layers.write_findings(lake, silver.build_silver(flattened, selected_cities))
    return lake.findings.read()


SILVER_FINDINGS_SQL = f"""
    SELECT city_id, forecast_date, finding,
        temperature_2m_max, temperature_2m_min, precipitation_sum, wind_speed_10m_max
    FROM (
        SELECT *, temperature_2m_min > temperature_2m_max AS min_above_max,
            precipitation_sum < 0 AS negative_precipitation,
            wind_speed_10m_max < 0 AS negative_wind, city_ascii IS NULL AS no_city
        FROM ({BUILD_SILVER_SQL}))
    UNPIVOT (found FOR finding IN (min_above_max, negative_precipitation, negative_wind, no_city))
    WHERE found
"""


def layer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize one run's file and row counts, from the archive to the gold layer."""
    return audits.layer_summary(
        bronze.parse_files(InputTables(spark, data_dir).documents()), RUN_DAY
    )


LAYER_SUMMARY_SQL = f"""
    SELECT (SELECT count(*) FROM ({INSPECTED_FILES_SQL})) AS json_files,
        (SELECT count(*) FROM ({BRONZE_REJECTS_SQL})) AS rejected_files,
        (SELECT count(*) FROM ({FLATTEN_BRONZE_SQL})) AS flat_rows,
        count(*) AS silver_rows, count(DISTINCT city_id) AS silver_cities,
        count(*) FILTER (forecast_date < '{RUN_DAY}') AS past_rows,
        (SELECT count(*) FROM ({BUILD_GOLD_SQL})) AS gold_rows
    FROM ({LATEST_WEATHER_SQL})
"""


def risk_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gold rows by risk level."""
    return audits.count_by_risk_level(
        gold.build_gold(get_latest_weather(InputTables(spark, data_dir)), RUN_DAY)
    )


RISK_LEVEL_COUNTS_SQL = f"""
    SELECT risk_level, count(*) AS row_count, count(*) - count(risk_score) AS unscored_rows
    FROM ({BUILD_GOLD_SQL})
    GROUP BY risk_level
    ORDER BY row_count DESC, risk_level
"""


def archive_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a selected city has no usable archive file."""
    inputs = InputTables(spark, data_dir)
    parsed = bronze.parse_files(inputs.documents())
    selected_cities = cities.select_cities(inputs.catalog())
    return audits.archive_gaps(parsed, selected_cities, FIRST_ARCHIVED_DAY, RUN_DAY)


ARCHIVE_GAPS_SQL = f"""
    WITH uncovered AS (
        SELECT city_id, unnest(generate_series(
            DATE '{FIRST_ARCHIVED_DAY}', DATE '{RUN_DAY}', INTERVAL 1 DAY))::DATE AS day
        FROM ({SELECTED_IDS_SQL})
        EXCEPT SELECT city_id, issue_date FROM ({FLATTEN_BRONZE_SQL}))
    SELECT city_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS gap_days
    FROM (
        SELECT *, day - row_number() OVER (PARTITION BY city_id ORDER BY day)::INT AS gap
        FROM uncovered)
    GROUP BY city_id, gap
"""
