"""The six standard reports, as individual queries and as a SQL script."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import reports
from gustline.plans.sql_reports import PublishedReports
from gustline.sources.inputs import InputTables
from gustline.sources.workspace import new_workspace_path

IS_HIGH_SQL = "risk_level IN ('Eleve', 'Critique')"
IS_SAFE_SQL = "risk_level IN ('Faible', 'Modere')"

FORECASTS_WITH_CITIES_SQL = """
    SELECT f.* EXCLUDE (id), c.* EXCLUDE (id)
    FROM stored_forecasts f JOIN stored_cities c ON c.id = f.city_id
"""

ROUNDED_MEAN_SCORE_SQL = """
    (((20 * sum(risk_score))::HUGEINT + count(*)) // (2 * count(*)))::DOUBLE / 10
"""


def hottest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten city names with the highest forecast temperature."""
    return reports.hottest_cities(*InputTables(spark, data_dir).store())


HOTTEST_CITIES_SQL = f"""
    SELECT city_ascii, max(temperature_2m_max)::DOUBLE AS temp_max_prevue
    FROM ({FORECASTS_WITH_CITIES_SQL})
    GROUP BY city_ascii
    ORDER BY temp_max_prevue DESC NULLS FIRST, city_ascii LIMIT 10
"""


def wettest_city_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten city-date pairs with the highest precipitation."""
    return reports.wettest_city_days(*InputTables(spark, data_dir).store())


WETTEST_CITY_DAYS_SQL = f"""
    SELECT city_ascii, forecast_date AS date, precipitation_sum::DOUBLE AS precipitation_sum
    FROM ({FORECASTS_WITH_CITIES_SQL})
    WHERE precipitation_sum > 0
    ORDER BY precipitation_sum DESC, city_ascii, forecast_date, city_id LIMIT 10
"""


def riskiest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten city names with the highest mean risk score."""
    return reports.riskiest_cities(*InputTables(spark, data_dir).store())


RISKIEST_CITIES_SQL = f"""
    SELECT city_ascii, {ROUNDED_MEAN_SCORE_SQL} AS risk_score_moyen
    FROM ({FORECASTS_WITH_CITIES_SQL})
    GROUP BY city_ascii
    ORDER BY risk_score_moyen DESC, city_ascii LIMIT 10
"""


def riskiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's mean risk score and high-risk city count, highest mean first."""
    return reports.riskiest_days(InputTables(spark, data_dir).forecasts())


RISKIEST_DAYS_SQL = f"""
    SELECT forecast_date AS date, days_ahead::INT AS days_ahead,
        {ROUNDED_MEAN_SCORE_SQL} AS risk_score_moyen_du_jour,
        count(*) FILTER ({IS_HIGH_SQL}) AS nb_villes_a_risque
    FROM stored_forecasts
    GROUP BY ALL
    ORDER BY risk_score_moyen_du_jour DESC, date, days_ahead NULLS LAST
"""


def worst_day_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day with the highest risk score for each city name."""
    return reports.worst_day_per_city(*InputTables(spark, data_dir).store())


WORST_DAY_PER_CITY_SQL = f"""
    SELECT city_ascii, forecast_date AS date, risk_score::DOUBLE AS risk_score, risk_level
    FROM ({FORECASTS_WITH_CITIES_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY city_ascii ORDER BY risk_score DESC, forecast_date, city_id) = 1
    ORDER BY city_ascii
"""


def global_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct city count and the overall maximum temperature and precipitation."""
    return reports.global_summary(InputTables(spark, data_dir).forecasts())


GLOBAL_SUMMARY_SQL = """
    SELECT count(DISTINCT city_id) AS nombre_villes,
        max(temperature_2m_max)::DOUBLE AS temp_max_globale,
        max(precipitation_sum)::DOUBLE AS precipitation_max_globale
    FROM stored_forecasts
"""


def run_sql_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the standard reports from their SQL script and return one row per output cell."""
    script = resources.files(__package__).joinpath("standing_reports.sql").read_text()
    published_reports = PublishedReports(spark, new_workspace_path(spark, "reports"))
    published_reports.run(script, *InputTables(spark, data_dir).store())
    return published_reports.cells()


# Template that unpivots a report to one row per cell: `name` is the report name, `sql` its query.
REPORT_CELLS_SQL = """
    SELECT '{name}' AS report, row_no, column_name,
        CASE WHEN cell.kind = 'VARCHAR' THEN cell.shown END AS text_value,
        CASE WHEN cell.kind = 'DATE' THEN try_cast(cell.shown AS DATE) END AS date_value,
        CASE WHEN cell.kind NOT IN ('VARCHAR', 'DATE')
            THEN try_cast(cell.shown AS DOUBLE) END AS number_value
    FROM (
        SELECT row_number() OVER () AS row_no,
            struct_pack(kind := typeof(COLUMNS(*)), shown := COLUMNS(*)::TEXT)
        FROM ({sql}))
    UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
"""

RUN_SQL_REPORTS_SQL = " UNION ALL ".join(
    REPORT_CELLS_SQL.format(name=name, sql=sql)
    for name, sql in {
        "hottest_cities": HOTTEST_CITIES_SQL,
        "wettest_city_days": WETTEST_CITY_DAYS_SQL,
        "riskiest_cities": RISKIEST_CITIES_SQL,
        "riskiest_days": RISKIEST_DAYS_SQL,
        "worst_day_per_city": WORST_DAY_PER_CITY_SQL,
        "global_summary": GLOBAL_SUMMARY_SQL,
    }.items()
)
