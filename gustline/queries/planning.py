"""Planning queries based on per-city time series and cross-city aggregates."""

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import audits, planning, rollups
from gustline.queries import DAY_BEFORE_RUN, RUN_DAY
from gustline.queries.reports import FORECASTS_WITH_CITIES_SQL, IS_HIGH_SQL, IS_SAFE_SQL
from gustline.queries.scoring import STORED_WITH_OLD_RISK_SQL, WITH_RISK_SQL
from gustline.sources.inputs import InputTables


def store_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize forecast completeness and freshness for each stored city."""
    return audits.summarize_city_coverage(
        *InputTables(spark, data_dir).store(), RUN_DAY, fresh_since=DAY_BEFORE_RUN
    )


STORE_COVERAGE_SQL = f"""
    SELECT c.id AS city_id, min(forecast_date) AS first_date, max(forecast_date) AS last_date,
        max(run_date) AS last_run_date,
        coalesce(last_date - first_date + 1 - count(*), 0) AS missing_days,
        count(*) FILTER (forecast_date >= '{RUN_DAY}') AS days_left,
        (last_run_date >= '{DAY_BEFORE_RUN}') IS NOT TRUE AS is_stale
    FROM stored_cities c LEFT JOIN stored_forecasts f ON c.id = f.city_id
    GROUP BY c.id
"""


def fetch_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stored cities for fetching by remaining forecast days, peak risk and population."""
    return planning.compute_fetch_priority(
        *InputTables(spark, data_dir).store(), RUN_DAY
    )


FETCH_PRIORITY_SQL = f"""
    SELECT c.id AS city_id, population, count(f.id) AS days_left,
        max(risk_score)::DOUBLE AS peak_score,
        row_number() OVER (ORDER BY days_left, peak_score DESC, population DESC NULLS LAST, c.id)
            AS priority
    FROM stored_cities c
    LEFT JOIN stored_forecasts f ON c.id = f.city_id AND forecast_date >= '{RUN_DAY}'
    GROUP BY c.id, population
"""


def risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's high-risk days by main driver: wind, rain, heat or weather code."""
    return planning.compute_risk_drivers(InputTables(spark, data_dir).forecasts())


RISK_DRIVERS_SQL = f"""
    SELECT *, high_days / sum(high_days) OVER (PARTITION BY city_id) AS share
    FROM (
        SELECT city_id,
            CASE round(greatest(wind_score, rain_score, temp_score, code_score), 9)
                WHEN round(wind_score, 9) THEN 'wind' WHEN round(rain_score, 9) THEN 'rain'
                WHEN round(temp_score, 9) THEN 'temp' ELSE 'code' END AS driver,
            count(*) AS high_days, max(old_score) AS peak_score
        FROM ({WITH_RISK_SQL.format(rows=STORED_WITH_OLD_RISK_SQL, top_gust=80)})
        WHERE old_level IN ('Eleve', 'Critique')
        GROUP BY ALL)
"""


def high_risk_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive high-risk days for each city."""
    return planning.high_risk_spells(InputTables(spark, data_dir).forecasts())


HIGH_RISK_SPELLS_SQL = f"""
    SELECT city_id, min(forecast_date) AS first_date, max(forecast_date) AS last_date,
        count(*)::INT AS spell_days, max(risk_score)::DOUBLE AS peak_score,
        first(forecast_date ORDER BY risk_score DESC, forecast_date) AS peak_date
    FROM (
        SELECT *, forecast_date
            - row_number() OVER (PARTITION BY city_id ORDER BY forecast_date)::INT AS spell
        FROM stored_forecasts WHERE {IS_HIGH_SQL})
    GROUP BY city_id, spell
"""


def rolling_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 3-day and 7-day rainfall and 7-day mean risk for each city and date."""
    return planning.compute_rolling_rain(InputTables(spark, data_dir).forecasts())


ROLLING_RAIN_SQL = """
    SELECT a.city_id, a.forecast_date,
        sum(b.precipitation_sum) FILTER (
            b.precipitation_sum >= 0 AND a.forecast_date - b.forecast_date < 3)::DOUBLE AS rain_3d,
        sum(b.precipitation_sum) FILTER (b.precipitation_sum >= 0)::DOUBLE AS rain_7d,
        avg(b.risk_score) AS score_7d, count(*)::INT AS days_7d
    FROM stored_forecasts a JOIN stored_forecasts b
        ON a.city_id = b.city_id AND a.forecast_date - b.forecast_date BETWEEN 0 AND 6
    GROUP BY ALL
"""


def best_delivery_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the upcoming three-day window with the lowest peak risk for each city."""
    return planning.best_delivery_window(
        InputTables(spark, data_dir).forecasts(), RUN_DAY
    )


BEST_DELIVERY_WINDOW_SQL = f"""
    SELECT a.city_id, a.forecast_date AS first_date, max(b.forecast_date) AS last_date,
        max(b.risk_score)::DOUBLE AS peak_score, sum(b.risk_score)::DOUBLE AS total_score
    FROM stored_forecasts a JOIN stored_forecasts b
        ON a.city_id = b.city_id AND b.forecast_date - a.forecast_date BETWEEN 0 AND 2
    WHERE a.forecast_date >= '{RUN_DAY}'
    GROUP BY a.city_id, a.forecast_date
    HAVING count(*) = 3
    QUALIFY row_number() OVER (
        PARTITION BY a.city_id ORDER BY peak_score, total_score, first_date) = 1
"""


def next_safe_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the next safe delivery date after each of a city's high-risk days."""
    return planning.find_next_safe_day(InputTables(spark, data_dir).forecasts())


NEXT_SAFE_DAY_SQL = f"""
    SELECT high.city_id, high.forecast_date, safe.forecast_date AS safe_date,
        safe.risk_score::DOUBLE AS safe_score,
        (safe.forecast_date - high.forecast_date)::INT AS wait_days
    FROM (FROM stored_forecasts WHERE {IS_HIGH_SQL}) high
    ASOF LEFT JOIN (FROM stored_forecasts WHERE {IS_SAFE_SQL}) safe
        ON high.city_id = safe.city_id AND high.forecast_date < safe.forecast_date
"""


def population_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate city counts and population by date and risk level."""
    return rollups.compute_population_exposure(*InputTables(spark, data_dir).store())


POPULATION_EXPOSURE_SQL = f"""
    SELECT *, people / nullif(sum(people) OVER (PARTITION BY forecast_date), 0) AS people_share
    FROM (
        SELECT forecast_date, risk_level, count(*) AS city_count,
            sum(coalesce(population, 0))::BIGINT AS people
        FROM ({FORECASTS_WITH_CITIES_SQL})
        GROUP BY ALL)
"""


def region_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate risk by region and week, with subtotals and a grand total."""
    inputs = InputTables(spark, data_dir)
    return rollups.build_region_rollup(inputs.forecasts(), inputs.catalog())


REGION_RISK_ROLLUP_SQL = f"""
    SELECT
        ['region_week', 'region', 'week', 'total'][grouping(admin_name, week_start) + 1] AS grain,
        admin_name, week_start, count(DISTINCT city_id) AS city_count, count(*) AS city_days,
        count(*) FILTER ({IS_HIGH_SQL}) AS high_days, avg(risk_score) AS mean_score,
        max(risk_score)::DOUBLE AS peak_score
    FROM (SELECT *, date_trunc('week', forecast_date)::DATE AS week_start FROM stored_forecasts)
    LEFT JOIN (
        SELECT id AS city_id, first(admin_name ORDER BY src_order) AS admin_name
        FROM city_catalog GROUP BY id) USING (city_id)
    GROUP BY CUBE (admin_name, week_start)
    HAVING count(*) > 0
"""


def risk_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily risk at three grid resolutions, for maps with too many cities to plot."""
    return rollups.build_map_tiles(*InputTables(spark, data_dir).store())


RISK_MAP_TILES_SQL = f"""
    SELECT cells_per_degree, floor(lat * cells_per_degree)::INT AS cell_y,
        floor(lng * cells_per_degree)::INT AS cell_x, forecast_date, count(*) AS city_count,
        count(*) FILTER ({IS_HIGH_SQL}) AS high_count, avg(risk_score) AS mean_score,
        max(risk_score)::DOUBLE AS peak_score
    FROM (SELECT *, unnest([1, 4, 16]) AS cells_per_degree FROM ({FORECASTS_WITH_CITIES_SQL}))
    GROUP BY ALL
"""
