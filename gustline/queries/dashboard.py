"""Queries for the individual dashboard datasets and the full dashboard refresh."""

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gustline.operators import dashboard
from gustline.operators.dashboard import Selection
from gustline.plans.dashboard import Dashboard
from gustline.queries import DAY_BEFORE_RUN
from gustline.queries.reports import FORECASTS_WITH_CITIES_SQL, IS_HIGH_SQL, IS_SAFE_SQL
from gustline.sources.inputs import InputTables
from gustline.sources.workspace import new_workspace_path


def _default_selection(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return Selection().narrow(*InputTables(spark, folder).store())


DEFAULT_SELECTION_SQL = f"""
    SELECT * FROM ({FORECASTS_WITH_CITIES_SQL}) WHERE {IS_HIGH_SQL} OR {IS_SAFE_SQL}
"""


def serving_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecasts joined to cities, registering the result and both tables as SQL views."""
    return dashboard.register_views(*InputTables(spark, folder).store())


SERVING_VIEW_SQL = f"""
    SELECT city_ascii, lat::DOUBLE AS lat, lng::DOUBLE AS lng, population, forecast_date,
        temperature_2m_max::DOUBLE AS temperature_2m_max,
        temperature_2m_min::DOUBLE AS temperature_2m_min,
        precipitation_sum::DOUBLE AS precipitation_sum,
        wind_gusts_10m_max::DOUBLE AS wind_gusts_10m_max, weather_code::INT AS weather_code,
        temperature_category, precipitation_category, wind_category, weather_category,
        risk_score::DOUBLE AS risk_score, risk_level, day_of_week, is_weekend,
        days_ahead::INT AS days_ahead
    FROM ({FORECASTS_WITH_CITIES_SQL})
    ORDER BY city_ascii, forecast_date, city_id
"""


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the city names and date range available in the dashboard filters."""
    return dashboard.filter_options(*InputTables(spark, folder).store())


FILTER_OPTIONS_SQL = f"""
    SELECT DISTINCT city_ascii,
        min(forecast_date) OVER () AS date_min, max(forecast_date) OVER () AS date_max
    FROM ({FORECASTS_WITH_CITIES_SQL})
    ORDER BY city_ascii
"""


def filter_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Return about a month of forecasts at moderate or higher risk.

    The city filter matches by name, using cities with a population above 150,000.
    """
    forecasts, cities = InputTables(spark, folder).store()
    selection = Selection(
        names=cities.filter("population > 150000"),
        first_date=date(2025, 9, 15),
        last_date=date(2025, 10, 18),
        levels=("Modere", "Eleve", "Critique"),
    )
    return dashboard.select_city_days(*selection.narrow(forecasts, cities))


FILTER_SELECTION_SQL = f"""
    SELECT city_id, forecast_date, city_ascii, temperature_2m_max::DOUBLE AS temperature_2m_max,
        precipitation_sum::DOUBLE AS precipitation_sum, risk_score::DOUBLE AS risk_score, risk_level
    FROM ({FORECASTS_WITH_CITIES_SQL})
    WHERE city_ascii IN (SELECT city_ascii FROM stored_cities WHERE population > 150000)
        AND forecast_date BETWEEN DATE '2025-09-15' AND DATE '2025-10-18'
        AND risk_level IN ('Modere', 'Eleve', 'Critique')
"""


def selection_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the four dashboard KPIs for the default selection."""
    return dashboard.kpis(*_default_selection(spark, folder))


SELECTION_KPIS_SQL = f"""
    SELECT count(DISTINCT city_ascii) AS city_count, avg(risk_score) AS mean_risk_score,
        max(temperature_2m_max)::DOUBLE AS max_temperature,
        count(DISTINCT city_ascii) FILTER ({IS_HIGH_SQL}) AS cities_at_risk
    FROM ({DEFAULT_SELECTION_SQL})
    HAVING count(*) > 0
"""


def city_risk_map(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean risk score by city name and coordinates for the map."""
    return dashboard.city_risk_map(*_default_selection(spark, folder))


CITY_RISK_MAP_SQL = f"""
    SELECT city_ascii, lat::DOUBLE AS lat, lng::DOUBLE AS lng, avg(risk_score) AS risk_score_moyen
    FROM ({DEFAULT_SELECTION_SQL})
    GROUP BY ALL
"""


def selection_hottest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten city names by maximum temperature for the bar chart."""
    return dashboard.hottest(*_default_selection(spark, folder))


SELECTION_HOTTEST_SQL = f"""
    SELECT city_ascii, max(temperature_2m_max)::DOUBLE AS temperature_2m_max
    FROM ({DEFAULT_SELECTION_SQL})
    GROUP BY city_ascii
    ORDER BY 2 DESC NULLS LAST, city_ascii LIMIT 10
"""


def rain_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the city-days with precipitation for the scatter plot."""
    return dashboard.rain_events(*_default_selection(spark, folder))


RAIN_EVENTS_SQL = f"""
    SELECT city_ascii, forecast_date, precipitation_sum::DOUBLE AS precipitation_sum
    FROM ({DEFAULT_SELECTION_SQL})
    WHERE precipitation_sum > 0
"""


def risk_heatmap_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full-history risk heatmap in long format, with each cell's row order."""
    return dashboard.heatmap_cells(*_default_selection(spark, folder))


CELL_SCORES_SQL = f"""
    SELECT city_ascii, forecast_date, avg(risk_score) AS cell_score
    FROM ({DEFAULT_SELECTION_SQL})
    GROUP BY ALL
"""

RISK_HEATMAP_CELLS_SQL = f"""
    SELECT *, dense_rank() OVER (ORDER BY round(row_mean, 9) DESC, city_ascii) AS row_order
    FROM (
        SELECT *, avg(cell_score) OVER (PARTITION BY city_ascii) AS row_mean
        FROM ({CELL_SCORES_SQL}))
"""


def risk_heatmap_week(spark: SparkSession, folder: str) -> DataFrame:
    """Return the heatmap for the last loaded forecast week, pivoted by date, highest risk first."""
    return dashboard.heatmap_matrix(
        *_default_selection(spark, folder), DAY_BEFORE_RUN.date()
    )


RISK_HEATMAP_WEEK_SQL = f"""
    SELECT city_ascii,
        max(cell_score) FILTER (forecast_date = '2025-10-14') AS d_2025_10_14,
        max(cell_score) FILTER (forecast_date = '2025-10-15') AS d_2025_10_15,
        max(cell_score) FILTER (forecast_date = '2025-10-16') AS d_2025_10_16,
        max(cell_score) FILTER (forecast_date = '2025-10-17') AS d_2025_10_17,
        max(cell_score) FILTER (forecast_date = '2025-10-18') AS d_2025_10_18,
        max(cell_score) FILTER (forecast_date = '2025-10-19') AS d_2025_10_19,
        max(cell_score) FILTER (forecast_date = '2025-10-20') AS d_2025_10_20,
        row_number() OVER (ORDER BY round(avg(cell_score), 9) DESC, city_ascii) AS row_order
    FROM ({CELL_SCORES_SQL})
    WHERE forecast_date BETWEEN '2025-10-14' AND '2025-10-20'
    GROUP BY city_ascii
    ORDER BY row_order
"""


def high_risk_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the city-days at high or critical risk, with their weather categories."""
    return dashboard.high_risk_rows(*InputTables(spark, folder).store())


HIGH_RISK_ROWS_SQL = f"""
    SELECT city_id, forecast_date, city_ascii, risk_score::DOUBLE AS risk_score, risk_level,
        temperature_category, precipitation_category, wind_category, weather_category
    FROM stored_forecasts f LEFT JOIN stored_cities c ON c.id = f.city_id
    WHERE {IS_HIGH_SQL}
"""


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all seven datasets, and return the number of rows written to each."""
    dashboard_store = Dashboard(spark, new_workspace_path(spark, "dashboard"))
    counts = dashboard_store.refresh(*InputTables(spark, folder).store())
    return spark.createDataFrame(
        pa.table({"dataset": [*counts], "row_count": [*counts.values()]})
    )


DASHBOARD_REFRESH_SQL = f"""
    SELECT 'serving_view' AS dataset, count(*) AS row_count FROM ({SERVING_VIEW_SQL})
    UNION ALL SELECT 'filter_options', count(*) FROM ({FILTER_OPTIONS_SQL})
    UNION ALL SELECT 'selection_kpis', count(*) FROM ({SELECTION_KPIS_SQL})
    UNION ALL SELECT 'city_risk_map', count(*) FROM ({CITY_RISK_MAP_SQL})
    UNION ALL SELECT 'selection_hottest', count(*) FROM ({SELECTION_HOTTEST_SQL})
    UNION ALL SELECT 'rain_events', count(*) FROM ({RAIN_EVENTS_SQL})
    UNION ALL SELECT 'risk_heatmap_cells', count(*) FROM ({RISK_HEATMAP_CELLS_SQL})
"""
