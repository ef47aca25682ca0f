"""Track how forecasts change between issues, using the history that an upsert would overwrite.

An issue is the last fetch of a day for one city and forecast date. Fetches are first deduplicated
to issues on the map side, so downstream window partitions hold at most one row per issue date,
regardless of how often a city was fetched.
"""

from datetime import time

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gustline.functions.dates import period_start
from gustline.functions.numbers import finite_or_null, nan_to_null
from gustline.functions.risk import is_high, is_scorable
from gustline.model import DEFAULT_MODEL, RiskModel
from gustline.operators.gold import get_scored_rows, with_risk
from gustline.operators.keyed import join_null_safe, keep_latest_per_key
from gustline.schemas import CITY_DATE_KEY, DOUBLE_MEASURES, SCORED_MEASURES

ISSUE_KEY = ("city_id", "issue_date", "forecast_date")
FETCH_ORDER = ("fetched_at", "fetch_id")
ISSUE_ORDER = ("issue_date", *FETCH_ORDER)

_CHANGE_COLUMNS = {
    "score_change": "risk_score",
    "temperature_change": "temperature_2m_max",
    "precipitation_change": "precipitation_sum",
    "gust_change": "wind_gusts_10m_max",
}


def _issue_date_window() -> WindowSpec:
    return Window.partitionBy(*CITY_DATE_KEY).orderBy("issue_date")


def replace_nan_with_null(weather: DataFrame) -> DataFrame:
    """Replace NaN in the measure columns so that missing values are always null."""
    return weather.withColumns({name: nan_to_null(name) for name in DOUBLE_MEASURES})


def issues(history: DataFrame) -> DataFrame:
    """Deduplicate to one row per issue and add `lead_days` from issue date to forecast date."""
    latest_fetches = keep_latest_per_key(history, ISSUE_KEY, FETCH_ORDER)
    return latest_fetches.withColumn(
        "lead_days", F.datediff("forecast_date", "issue_date")
    )


def latest_forecasts(history: DataFrame) -> DataFrame:
    """Return the latest row for each city and date, without filling nulls from older rows."""
    return replace_nan_with_null(
        keep_latest_per_key(history, CITY_DATE_KEY, ISSUE_ORDER)
    )


def backfill_missing_scores(
    history: DataFrame, model: RiskModel = DEFAULT_MODEL
) -> DataFrame:
    """Score city-days whose latest forecast has no score by filling missing measures from older rows.

    Without this, one missing measure makes a day critical. Each scored measure takes its latest
    non-null value, and `oldest_issue_date` records the oldest issue used. The score stays null
    if a measure is missing from every row.
    """
    incomplete = (
        latest_forecasts(history)
        .filter(~is_scorable())
        .select(*CITY_DATE_KEY, "weather_code")
    )
    candidates = join_null_safe(
        replace_nan_with_null(history).drop("weather_code"), incomplete, CITY_DATE_KEY
    )
    latest_non_null = (
        F.max(F.when(F.isnotnull(name), F.struct(*ISSUE_ORDER, name))).alias(name)
        for name in SCORED_MEASURES
    )
    filled = (
        candidates.groupBy(*CITY_DATE_KEY, "weather_code")
        .agg(*latest_non_null)
        .withColumn(
            "oldest_issue_date", F.least(*(f"{m}.issue_date" for m in SCORED_MEASURES))
        )
        .withColumns({name: F.col(f"{name}.{name}") for name in SCORED_MEASURES})
    )
    scored = with_risk(filled, model)
    return scored.select(
        *CITY_DATE_KEY, "oldest_issue_date", "risk_score", "risk_level"
    )


def union_snapshots(history: DataFrame, archive: DataFrame) -> DataFrame:
    """Union the history and the archive by name, filling missing columns with null."""
    return replace_nan_with_null(history).unionByName(
        archive.drop("day_index"), allowMissingColumns=True
    )


def compute_revisions(
    history: DataFrame, model: RiskModel = DEFAULT_MODEL
) -> DataFrame:
    """Return each issue's score and the change in score and measures since the previous issue."""
    window = _issue_date_window()
    changes = []
    for name, measure in _CHANGE_COLUMNS.items():
        value = finite_or_null(F.col(measure))
        changes.append((value - F.lag(value).over(window)).alias(name))
    return with_risk(issues(history), model).select(
        *CITY_DATE_KEY,
        "issue_date",
        F.lag("issue_date").over(window).alias("previous_issue_date"),
        "risk_score",
        *changes,
    )


def level_versions(history: DataFrame, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """Build an SCD Type 2 history of each city-day's risk level, versioned by issue date.

    Only the issues that start a version are kept. The gaps between their row numbers give each
    version's issue count, so no further aggregation is needed.
    """
    window = _issue_date_window()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts = (
        get_scored_rows(issues(history), model)
        .withColumns(
            {
                "previous_level": F.lag("risk_level").over(window),
                "place": F.row_number().over(window),
                "end_place": F.count("*").over(unbounded_window) + 1,
            }
        )
        .filter("risk_level IS DISTINCT FROM previous_level")
    )
    next_start_row = F.coalesce(F.lead("place").over(window), "end_place")
    return version_starts.select(
        *CITY_DATE_KEY,
        F.row_number().over(window).alias("version_no"),
        "risk_level",
        F.col("issue_date").alias("valid_from"),
        F.lead("issue_date").over(window).alias("valid_to"),
        (next_start_row - F.col("place")).alias("issue_count"),
    )


def forecast_at_cutoff(
    history: DataFrame,
    cutoff: time = time(5, 30),
    days_before: int = 1,
    model: RiskModel = DEFAULT_MODEL,
) -> DataFrame:
    """Return each city-day's forecast as of its planning cutoff, or nulls if there was none.

    The cutoff is derived from the key, so this as-of lookup is a single deduplication with no
    join: rows fetched by the cutoff rank above all others.
    """
    cutoff_sql = f"make_timestamp_ntz(1970, 1, 1, {cutoff.hour}, {cutoff.minute}, {cutoff.second})"
    offset_sql = f"make_dt_interval(unix_date(forecast_date) - {days_before})"
    flagged = history.withColumn(
        "in_time", F.expr(f"fetched_at <= {cutoff_sql} + {offset_sql}")
    )
    scored = with_risk(
        keep_latest_per_key(flagged, CITY_DATE_KEY, ["in_time", *FETCH_ORDER]), model
    )
    columns = ("fetch_id", "fetched_at", "risk_score", "risk_level")
    return scored.selectExpr(
        *CITY_DATE_KEY, *(f"IF(in_time, {name}, NULL) AS {name}" for name in columns)
    )


def score_fetches(history: DataFrame, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """Return the risk score and `high` flag of each scorable row."""
    scored = get_scored_rows(history, model).withColumn("high", is_high(model=model))
    return scored.select(*CITY_DATE_KEY, "fetch_id", "fetched_at", "risk_score", "high")


def risk_alerts(scored: DataFrame, long_series: int = 100_000) -> DataFrame:
    """Return the fetches at which a city-day entered ('raised') or left ('cleared') high risk.

    `scored` holds every distinct row from `score_fetches`, so the row count per city-day is
    unbounded. To limit skew, a series with more than `long_series` rows is partitioned by minute,
    and each minute's first row is then compared with the previous minute's final state. Only the
    keys of these series are broadcast. All other series are resolved in the first window, and only
    their alerts are passed downstream.
    """
    size_flags = scored.groupBy(*CITY_DATE_KEY).agg(
        (F.count("*") > long_series).alias("is_long")
    )
    flagged = scored.join(
        F.broadcast(size_flags.filter("is_long")), [*CITY_DATE_KEY], "left"
    )
    minute_window = Window.partitionBy(*CITY_DATE_KEY, "minute").orderBy(*FETCH_ORDER)
    unbounded_window = minute_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    was_high = F.coalesce(
        F.lag("high").over(minute_window), F.when(F.isnull("is_long"), False)
    )
    bucketed = flagged.withColumn(
        "minute", F.when(F.col("is_long"), period_start("fetched_at", 1))
    )
    states = bucketed.withColumns(
        {"was_high": was_high, "ends_high": F.last("high").over(unbounded_window)}
    )
    minute_unless_first = F.expr("IF(was_high IS NULL, NULL, minute)")
    boundary_window = Window.partitionBy(*CITY_DATE_KEY, minute_unless_first).orderBy(
        "minute"
    )
    previous_minute_high = F.lag("ends_high", 1, False).over(boundary_window)
    return (
        states.filter("high IS DISTINCT FROM was_high")
        .withColumn("was_high", F.coalesce("was_high", previous_minute_high))
        .filter("high != was_high")
        .selectExpr(
            *CITY_DATE_KEY,
            "fetch_id",
            "fetched_at",
            "IF(high, 'raised', 'cleared') AS alert",
            "risk_score",
        )
    )
