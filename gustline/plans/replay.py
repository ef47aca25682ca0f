"""Backfill risk scores from the archive, reproducing the result of consecutive daily runs."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.model import DEFAULT_MODEL, RiskModel
from gustline.operators.bronze import FILE_ORDER, flatten_files
from gustline.operators.gold import get_scored_rows
from gustline.operators.history import ISSUE_KEY
from gustline.operators.keyed import keep_latest_per_key
from gustline.schemas import CITY_DATE_KEY, DATE, DOUBLE, INT, LONG, STRING, struct_of
from gustline.sources.tables import DatePartitionedTable

REPLAY_SCHEMA = struct_of(
    city_id=LONG,
    forecast_date=DATE,
    run_day=DATE,
    issue_date=DATE,
    risk_score=DOUBLE,
    risk_level=STRING,
    days_ahead=INT,
)


def compute_last_writes(
    flattened_df: DataFrame,
    first_day: date,
    last_day: date,
    model: RiskModel = DEFAULT_MODEL,
) -> DataFrame:
    """Return the last row per city and date that runs from `first_day` to `last_day` would write.

    Individual runs are not simulated. A forecast issue is current from its issue date until it
    is superseded, the forecast date passes or the replay ends. A run writes only if the current
    issue has a score, so the last write falls on the last day the latest scored issue is current.
    """
    eligible_df = flattened_df.filter(
        F.col("issue_date") <= F.least("forecast_date", F.lit(last_day))
    )
    next_issue_date = F.lead("issue_date").over(
        Window.partitionBy(*CITY_DATE_KEY).orderBy("issue_date")
    )
    effective_df = (
        keep_latest_per_key(eligible_df, ISSUE_KEY, FILE_ORDER)
        .withColumn(
            "run_day",
            F.least(F.date_sub(next_issue_date, 1), "forecast_date", F.lit(last_day)),
        )
        .filter(F.col("run_day") >= first_day)
    )
    last_writes_df = keep_latest_per_key(
        get_scored_rows(effective_df, model), CITY_DATE_KEY, ["run_day"]
    )
    return last_writes_df.withColumn(
        "days_ahead", F.datediff("forecast_date", "run_day")
    )


def replay(
    files: DataFrame,
    path: str,
    first_day: date,
    last_day: date,
    model: RiskModel = DEFAULT_MODEL,
) -> DatePartitionedTable:
    """Overwrite the table at `path` by replaying the archive, without calling the weather service."""
    table = DatePartitionedTable(
        files.sparkSession, path, REPLAY_SCHEMA, "forecast_date"
    )
    table.replace(compute_last_writes(flatten_files(files), first_day, last_day, model))
    return table
