"""Backfill multiple days of raw forecasts in one load, with reconciliation counts for every row.

Each issue date is a batch. The result matches loading the batches sequentially, oldest first,
but all are validated in one pass and only the latest valid row per key is written. The number
of Spark jobs therefore does not grow with the backlog, and the load is committed atomically.
"""

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.errors import ConstraintViolationError
from gustline.functions.dates import timestamp_ntz_literal
from gustline.functions.numbers import nan_to_null
from gustline.model import DEFAULT_MODEL, RiskModel
from gustline.operators import constraints, gold, upserts
from gustline.schemas import CITY_DATE_KEY, FORECASTS, DOUBLE_MEASURES, GOLD
from gustline.sources.lake import Lake
from gustline.sources.workspace import ScratchTables

log = logging.getLogger(__name__)

_VERDICT_SQL = """
    CASE WHEN forecast_date < issue_date THEN 'past'
        WHEN reason IS NULL THEN 'valid'
        WHEN reason = 'repeated_key' THEN 'repeated' ELSE 'invalid' END
"""
_REJECT_REASON_SQL = """
    coalesce(
        get(array_remove(violations.violation, 'repeated_key'), 0), get(violations.violation, 0))
"""


def load_backlog(
    lake: Lake,
    history: DataFrame,
    load_time: datetime,
    strict: bool = False,
    model: RiskModel = DEFAULT_MODEL,
) -> DataFrame:
    """Upsert `history` into the lake's forecasts, and return one row of counts per issue date.

    Each row is counted in the first matching category: past, invalid, duplicate within its batch,
    inserted or updated. Invalid and duplicate rows are quarantined; with `strict` they also fail
    the load before the table changes. `final_rows` and `final_score_sum` are computed from the
    written rows stamped with `load_time`. As in any load, existing keys are overwritten.
    """
    table = lake.forecasts

    def upsert(existing: DataFrame, batch: DataFrame) -> DataFrame:
        return upserts.upsert_forecasts(
            existing, batch, table.highest_serial(), load_time
        )

    with ScratchTables(lake.spark) as scratch:
        validated = scratch.table(
            _validate_rows(history, lake.cities.read_or_empty(), model)
        )
        quarantine = lake.rejected_backlog
        if rejected_count := quarantine.replace(
            validated.filter("verdict IN ('invalid', 'repeated')")
        ):
            message = f"{rejected_count} rows of the backlog break constraints; see {quarantine.path}"
            if strict:
                raise ConstraintViolationError(message)
            log.warning(message)

        latest = scratch.table(
            _get_latest_per_key(validated.filter("verdict = 'valid'"))
        )
        partitions = table.parts_of(latest)
        inserted = latest.join(table.read(partitions), list(CITY_DATE_KEY), "left_anti")
        table.merge(constraints.conform(latest, FORECASTS), upsert, partitions)
        written = table.read(partitions).filter(
            F.col("run_date") == timestamp_ntz_literal(load_time)
        )
        return scratch.result(_summarize_load_counts(validated, inserted, written))


def _validate_rows(
    history: DataFrame, cities: DataFrame, model: RiskModel
) -> DataFrame:
    """Build gold rows as of their issue date and add `violations`, main `reason` and `verdict`."""
    weather = history.withColumns({name: nan_to_null(name) for name in DOUBLE_MEASURES})
    labelled = gold.with_categories(gold.with_calendar(weather, "issue_date"), model)
    scored = gold.with_risk(labelled, model).select(*GOLD.names, "issue_date")
    checked = constraints.check_batches(scored, cities, history, "issue_date")
    return checked.withColumn("reason", F.expr(_REJECT_REASON_SQL)).withColumn(
        "verdict", F.expr(_VERDICT_SQL)
    )


def _get_latest_per_key(valid_rows: DataFrame) -> DataFrame:
    """Return each key's latest row with `first_issue`. Valid rows are unique per key and batch."""
    key_window = Window.partitionBy(*CITY_DATE_KEY)
    issue_bounds = {
        "first_issue": F.min("issue_date"),
        "last_issue": F.max("issue_date"),
    }
    with_bounds = valid_rows.withColumns(
        {name: bound.over(key_window) for name, bound in issue_bounds.items()}
    )
    return with_bounds.filter("issue_date = last_issue").select(
        *GOLD.names, "first_issue"
    )


def _summarize_load_counts(
    validated: DataFrame, inserted: DataFrame, written: DataFrame
) -> DataFrame:
    events = (
        validated.select("issue_date", "verdict"),
        inserted.selectExpr("first_issue AS issue_date", "true AS is_new"),
        written.selectExpr(
            "date_sub(forecast_date, days_ahead) AS issue_date", "risk_score"
        ),
    )
    agg_exprs = (
        "count(verdict) AS offered_rows",
        "count_if(verdict = 'past') AS past_rows",
        "count_if(verdict = 'invalid') AS invalid_rows",
        "count_if(verdict = 'repeated') AS repeated_rows",
        "count(is_new) AS inserted_rows",
        "count_if(verdict = 'valid') - count(is_new) AS updated_rows",
        "count(risk_score) AS final_rows",
        "double(coalesce(sum(risk_score), 0)) AS final_score_sum",
    )
    all_events = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), events
    )
    return all_events.groupBy("issue_date").agg(*map(F.expr, agg_exprs))
