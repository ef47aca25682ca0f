"""Streaming jobs over incoming forecasts: the latest per day, the full history, and alerts."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline import schemas
from gustline.concurrency import together
from gustline.functions.dates import days_ahead
from gustline.functions.risk import is_scorable
from gustline.model import DEFAULT_MODEL, RiskModel
from gustline.operators import history
from gustline.operators.gold import with_risk
from gustline.operators.keyed import keep_latest_per_key
from gustline.operators.reports import with_city_attributes
from gustline.plans.incremental import LatestForecasts
from gustline.schemas import (
    CITY_DATE_KEY,
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    struct_of,
)
from gustline.sources.archive import repartition_if_skewed
from gustline.sources.tables import BucketSpec, DatePartitionedTable
from gustline.streaming.jobs import NUM_BUCKETS, IncrementalAggregate, StreamJob

# Deduplication key: rows that match on these columns are exact duplicates.
FETCH_DATE_KEY = ("fetch_id", "forecast_date")

_FETCH_TYPES = {
    "city_id": LONG,
    "forecast_date": DATE,
    "fetch_id": LONG,
    "fetched_at": TIMESTAMP,
}
SCORED_FETCHES = struct_of(**_FETCH_TYPES, risk_score=DOUBLE, high=schemas.BOOLEAN)
ALERTS = struct_of(**_FETCH_TYPES, alert=STRING, risk_score=DOUBLE)
CURRENT_RISK = struct_of(
    **_FETCH_TYPES,
    issue_date=DATE,
    city_ascii=STRING,
    risk_score=DOUBLE,
    risk_level=STRING,
    days_ahead=INT,
)
REJECTED_FETCHES = schemas.extend_schema(schemas.HISTORY, reason=STRING)


def bronze_ingest(
    files: DataFrame,
    path: str,
    model: RiskModel = DEFAULT_MODEL,
    buckets: int = NUM_BUCKETS,
) -> StreamJob:
    """Maintain the latest forecast for each city and date as archive files land.

    Invalid files go to `<path>/quarantine` without failing the job.
    """
    latest = LatestForecasts(files.sparkSession, path, model, buckets)
    return StreamJob(
        files,
        lambda batch: latest.absorb(repartition_if_skewed(batch)),
        latest.table.read,
        path,
        latest.quarantine.read,
    )


def distinct_history(
    forecasts: DataFrame, path: str, buckets: int = NUM_BUCKETS
) -> StreamJob:
    """Append incoming forecasts, dropping duplicates no matter how late they arrive.

    Duplicates share issue date and city, so a batch is checked only against keys in its own buckets.
    """
    spark = forecasts.sparkSession
    by_city = BucketSpec("city_id", buckets)
    table = DatePartitionedTable(
        spark, f"{path}/history", schemas.HISTORY, "issue_date", by_city
    )
    return StreamJob(
        history.replace_nan_with_null(forecasts),
        lambda batch: table.append_new(batch, FETCH_DATE_KEY),
        table.read,
        path,
    )


def risk_upsert(
    forecasts: DataFrame,
    read_cities: Callable[[], DataFrame],
    path: str,
    model: RiskModel = DEFAULT_MODEL,
    buckets: int = NUM_BUCKETS,
) -> StreamJob:
    """Score incoming forecasts and upsert the most recently issued one for each city and date.

    Rows with no score or an unknown city go to `<path>/quarantine` and never replace stored rows.
    Cities are reloaded for each batch, so a running job picks up those added by later loads.
    """
    spark = forecasts.sparkSession
    by_city = BucketSpec("city_id", buckets)
    table = DatePartitionedTable(
        spark, f"{path}/risk", CURRENT_RISK, "forecast_date", by_city
    )
    quarantine = DatePartitionedTable(
        spark, f"{path}/quarantine", REJECTED_FETCHES, "issue_date", by_city
    )
    reason = F.when(~is_scorable(), "no_score").when(
        F.isnull("city_ascii"), "unknown_city"
    )

    def merge_latest(
        cities: DataFrame, existing: DataFrame, batch: DataFrame
    ) -> DataFrame:
        candidates = keep_latest_per_key(
            batch.filter(is_scorable()), CITY_DATE_KEY, history.ISSUE_ORDER
        )
        updates = (
            with_risk(with_city_attributes(candidates, cities), model)
            .withColumn("days_ahead", days_ahead("forecast_date", "issue_date"))
            .selectExpr(*CURRENT_RISK.names)
        )
        return keep_latest_per_key(
            existing.unionByName(updates), CITY_DATE_KEY, history.ISSUE_ORDER
        )

    def process_batch(batch: DataFrame) -> None:
        cities = read_cities()
        validated = with_city_attributes(batch, cities, "left").withColumn(
            "reason", reason
        )
        together(
            spark,
            lambda: table.merge(batch, partial(merge_latest, cities)),
            lambda: quarantine.append_new(
                validated.filter("reason IS NOT NULL"),
                FETCH_DATE_KEY,
                quarantine.parts_of(batch),
            ),
        )

    return StreamJob(forecasts, process_batch, table.read, path, quarantine.read)


def risk_alerts(
    forecasts: DataFrame,
    path: str,
    model: RiskModel = DEFAULT_MODEL,
    buckets: int = NUM_BUCKETS,
) -> StreamJob:
    """Maintain a table of transitions into and out of high risk for each city and date.

    A late forecast is ordered by event time within its series and may retract earlier alerts.
    """
    spark = forecasts.sparkSession
    by_city = BucketSpec("city_id", buckets)
    alerts = IncrementalAggregate(
        events=DatePartitionedTable(
            spark, f"{path}/scored", SCORED_FETCHES, "forecast_date", by_city
        ),
        table=DatePartitionedTable(
            spark, f"{path}/alerts", ALERTS, "forecast_date", by_city
        ),
        event_key=FETCH_DATE_KEY,
        derive=history.risk_alerts,
    )
    scored = history.score_fetches(forecasts, model)
    return StreamJob(scored, alerts.absorb, alerts.table.read, path)
