"""Gold layer transformations: categories, calendar features and the risk score. None requires a shuffle."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions import dates, risk
from gustline.functions.evaluation import computed_once
from gustline.functions.numbers import round_to_even_tenth
from gustline.model import DEFAULT_MODEL, RiskModel
from gustline.schemas import CITY_DATE_KEY, GOLD

SUB_SCORES = ("wind_score", "rain_score", "temp_score", "code_score")


def with_categories(weather: DataFrame, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """Add the temperature, precipitation, wind and weather categories."""
    return weather.withColumns(
        {
            "temperature_category": risk.categorize(
                "temperature_2m_max", model.temperature_bands
            ),
            "precipitation_category": risk.categorize(
                "precipitation_sum", model.rain_bands
            ),
            "wind_category": risk.categorize("wind_gusts_10m_max", model.wind_bands),
            "weather_category": risk.sky_category(F.col("weather_code"), model),
        }
    )


def with_calendar(weather: DataFrame, as_of: Column | str) -> DataFrame:
    """Add the weekday, the weekend flag and the number of days from `as_of` to the forecast date."""
    return weather.withColumns(
        {
            "day_of_week": dates.day_of_week("forecast_date"),
            "is_weekend": dates.is_weekend("forecast_date"),
            "days_ahead": dates.days_ahead("forecast_date", as_of),
        }
    )


def with_sub_scores(weather: DataFrame, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """Add the four sub-scores. Decimal columns are cast to double before scoring."""
    return weather.withColumns(
        {
            "wind_score": risk.ramp_score(
                F.expr("double(wind_gusts_10m_max)"), model.wind_ramp
            ),
            "rain_score": risk.ramp_score(
                F.expr("double(precipitation_sum)"), model.rain_ramp
            ),
            "temp_score": risk.ramp_score(
                F.expr("double(temperature_2m_max)"), model.temp_ramp
            ),
            "code_score": risk.code_score(F.expr("int(weather_code)"), model),
        }
    )


def with_risk(weather: DataFrame, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """Add the sub-scores, the rounded `risk_score` and its `risk_level`."""
    score = F.col("risk_score")
    blended = risk.blended_score(*map(F.col, SUB_SCORES), model)
    return (
        with_sub_scores(weather, model)
        .withColumn("risk_score", computed_once(blended))
        .withColumn("risk_score", round_to_even_tenth(score))
        .withColumn("risk_level", risk.risk_level(score, model.levels))
    )


def get_scored_rows(weather: DataFrame, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """Drop rows missing a measure required for scoring, then apply `with_risk`."""
    return with_risk(weather.filter(risk.is_scorable()), model)


def is_past(as_of: date) -> Column:
    """Return a predicate that matches forecast dates before `as_of`."""
    return F.col("forecast_date") < F.lit(as_of)


def build_gold(
    silver: DataFrame, as_of: date, model: RiskModel = DEFAULT_MODEL
) -> DataFrame:
    """Build the scored forecasts for `as_of` and later, without city attributes."""
    upcoming = with_calendar(silver.filter(~is_past(as_of)), F.lit(as_of))
    return with_risk(with_categories(upcoming, model), model).selectExpr(*GOLD.names)


def rescore_forecasts(forecasts: DataFrame, model: RiskModel) -> DataFrame:
    """Rescore forecasts with `model` and return the old and new scores and levels."""
    baseline = forecasts.withColumnsRenamed(
        {"risk_score": "old_score", "risk_level": "old_level"}
    )
    return with_risk(baseline, model).selectExpr(
        *CITY_DATE_KEY,
        "double(old_score) AS old_score",
        "old_level",
        "risk_score AS new_score",
        "risk_level AS new_level",
        "risk_level != old_level AS level_changed",
    )
