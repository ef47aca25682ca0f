"""Approximate queries and machine learning models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gustline.learning import climate, gusts, high_risk, outlook, rain, temperature
from gustline.operators import similarity, sketches
from gustline.queries.history import RAIN_PAIRS_SQL
from gustline.sources.inputs import InputTables
from gustline.sources.tables import SnapshotTable
from gustline.sources.workspace import new_workspace_path

# Train/test split dates: models are trained on earlier dates and evaluated on later ones.
HISTORY_SPLIT = date(2025, 9, 26)
STORE_SPLIT = date(2025, 10, 1)


def approx_measure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of the scored measures, per issue date and overall, to review thresholds."""
    return sketches.estimate_measure_quantiles(InputTables(spark, folder).history())


def approx_cities_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily sketches and use only those to estimate distinct at-risk cities per date range."""
    summaries = SnapshotTable(
        spark,
        new_workspace_path(spark, "summaries"),
        sketches.DAILY_RISK_SUMMARIES_SCHEMA,
    )
    summaries.replace(
        sketches.build_daily_risk_summaries(InputTables(spark, folder).forecasts())
    )
    return sketches.cities_at_risk(summaries.read())


def approx_heavy_fetchers(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: cities that each account for over 1% of the forecast history."""
    return sketches.find_heavy_hitter_cities(InputTables(spark, folder).history())


def approx_similar_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Find each city's five nearest neighbours by risk history, as fallbacks for a failed fetch."""
    return similarity.find_similar_cities(InputTables(spark, folder).forecasts())


def learn_temperature_correction(spark: SparkSession, folder: str) -> DataFrame:
    """Train a temperature correction model and return early forecasts with their corrections."""
    history = InputTables(spark, folder).history()
    return temperature.learn_correction(
        history, HISTORY_SPLIT, new_workspace_path(spark, "model")
    )


def learn_high_risk_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Train a classifier and return early forecasts with the probability of a high-risk outcome."""
    history = InputTables(spark, folder).history()
    return high_risk.learn_chances(
        history, HISTORY_SPLIT, new_workspace_path(spark, "model")
    )


def learn_missing_gusts(spark: SparkSession, folder: str) -> DataFrame:
    """Train a gust imputation model and predict gusts for missing values and held-out test rows."""
    history = InputTables(spark, folder).history()
    return gusts.train_gust_model(
        history, HISTORY_SPLIT, new_workspace_path(spark, "model")
    )


def learn_climate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's weather averages and its assignment to one of six climate clusters."""
    return climate.train_climate_clusters(
        InputTables(spark, folder).forecasts(), new_workspace_path(spark, "model")
    )


def learn_extended_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's predicted and actual risk for the second week ahead."""
    forecasts = InputTables(spark, folder).forecasts()
    return outlook.train_outlook_model(
        forecasts, STORE_SPLIT, new_workspace_path(spark, "model")
    )


def learn_rain_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the calibrated rain probability for each forecast probability and lead time."""
    return rain.calibrate(InputTables(spark, folder).history())


# Isotonic regression by the max-min formula: among intervals containing a point, take the
# minimum mean for each start, then the maximum over all starts.
LEARN_RAIN_CALIBRATION_SQL = f"""
    WITH points AS (
        SELECT lead_days, stated_probability, count(*) AS pair_count,
            sum(rained)::BIGINT AS rain_count,
            sum(count(*)) OVER rising AS pairs_so_far, sum(sum(rained)) OVER rising AS rain_so_far
        FROM ({RAIN_PAIRS_SQL})
        GROUP BY lead_days, stated_probability
        WINDOW rising AS (PARTITION BY lead_days ORDER BY stated_probability))
    SELECT lead_days, stated_probability, pair_count, rain_count, max(least) AS calibrated_chance
    FROM (
        SELECT p.*, a.stated_probability AS start,
            min((z.rain_so_far - a.rain_so_far + a.rain_count)
                / (z.pairs_so_far - a.pairs_so_far + a.pair_count)) AS least
        FROM points p JOIN points a USING (lead_days) JOIN points z USING (lead_days)
        WHERE p.stated_probability BETWEEN a.stated_probability AND z.stated_probability
        GROUP BY ALL)
    GROUP BY ALL
"""
