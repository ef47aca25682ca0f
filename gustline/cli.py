"""The command line. Jobs print their counts as JSON and exit with 1 if they fail."""

import argparse
import json
import logging
import math
import time
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gustline.errors import GustlineError
from gustline.model import DEFAULT_MODEL, LEVELS, RiskModel
from gustline.operators import cities, reports
from gustline.operators.dashboard import Selection, register_views
from gustline.operators.fetching import FetchPolicy, InstantClock
from gustline.operators.identities import SAME_CITY_RADIUS_KM
from gustline.operators.schema_drift import profile_fields
from gustline.plans import layers, load
from gustline.plans.backlog import load_backlog
from gustline.plans.daily import DailyRun
from gustline.plans.dashboard import Dashboard
from gustline.plans.incremental import LatestForecasts
from gustline.plans.merge import MergedStore
from gustline.plans.replay import replay
from gustline.plans.sql_reports import PublishedReports
from gustline.plans.tree_import import import_tree
from gustline.queries import all_queries
from gustline.schemas import ARCHIVE_FILES, HISTORY, SERVICE_RESPONSES
from gustline.session import build_session
from gustline.sources.archive import repartition_if_skewed, read_archive
from gustline.sources.catalog import read_catalog
from gustline.sources.database import Database
from gustline.sources.lake import Lake
from gustline.sources.service import FORECAST_URL, HttpService, RecordedService
from gustline.streaming import forecasts, replies
from gustline.streaming.jobs import NUM_BUCKETS, read_landing_stream

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

REPORTS = {
    "hottest_cities": reports.hottest_cities,
    "wettest_city_days": reports.wettest_city_days,
    "riskiest_cities": reports.riskiest_cities,
    "worst_day_per_city": reports.worst_day_per_city,
    "riskiest_days": lambda stored, _: reports.riskiest_days(stored),
    "global_summary": lambda stored, _: reports.global_summary(stored),
}

# Each stream job with the schemas of its landing folders.
STREAMS = {
    "bronze_ingest": (forecasts.bronze_ingest, ARCHIVE_FILES),
    "risk_upsert": (forecasts.risk_upsert, HISTORY),
    "distinct_history": (forecasts.distinct_history, HISTORY),
    "risk_alerts": (forecasts.risk_alerts, HISTORY),
    "fetch_monitor": (replies.fetch_monitor, SERVICE_RESPONSES),
    "retry_sessions": (replies.retry_sessions, SERVICE_RESPONSES),
    "archive_reconciliation": (
        replies.archive_reconciliation,
        SERVICE_RESPONSES,
        ARCHIVE_FILES,
    ),
}


def _daily(spark: SparkSession, given: Arguments) -> dict:
    """Run, or resume, the day's refresh from the catalog to the stored tables."""
    service, clock = HttpService(given.url), time
    policy = FetchPolicy(cities_per_second=given.rate, lanes=given.lanes)
    if given.replies:
        recorded = spark.read.schema(SERVICE_RESPONSES).parquet(given.replies)
        service = RecordedService(recorded, given.as_of)
        clock = InstantClock()
        policy = replace(policy, wave_seconds=math.inf)
    return DailyRun(
        Lake(spark, given.lake),
        read_catalog(
            spark, given.catalog, line_breaks_in_values=not given.split_catalog
        ),
        service,
        given.as_of,
        given.load_time,
        country=given.country,
        population_threshold=given.population_above,
        model=given.model,
        policy=policy,
        clock=clock,
        strict=given.strict,
        layer_format=given.layer_format,
        database=(
            Database(spark, given.jdbc_url, given.properties)
            if given.jdbc_url
            else None
        ),
    ).run(given.until)


def _import(spark: SparkSession, given: Arguments) -> dict:
    """Bring an existing archive, or existing stored tables, into a lake."""
    lake = Lake(spark, given.lake)
    if given.cities:
        lake.cities.adopt(given.cities)
    if given.forecasts:
        lake.forecasts.adopt(given.forecasts)
    return (
        layers.import_archive(lake, read_archive(spark, given.archive))
        if given.archive
        else {}
    )


def _sync(spark: SparkSession, given: Arguments) -> dict:
    """Bring the lake's archive in step with a folder tree, reading new and rewritten files only."""
    return import_tree(Lake(spark, given.lake), given.tree)


def _backlog(spark: SparkSession, given: Arguments) -> DataFrame:
    """Load many issue dates of uncleaned forecasts, and show what became of each one's rows."""
    lake = Lake(spark, given.lake)
    history = spark.read.schema(HISTORY).parquet(given.history)
    counts = load_backlog(lake, history, given.load_time, given.strict, given.model)
    return counts.orderBy("issue_date")


def _merge(spark: SparkSession, given: Arguments) -> dict:
    """Copy the stored tables with each city under one id."""
    merged = MergedStore(spark, given.output)
    return merged.rebuild(*Lake(spark, given.lake).store(), given.radius_km)


def _drift(spark: SparkSession, given: Arguments) -> DataFrame:
    """Show the fields and types of the archive's documents, the latest to appear first."""
    fields = profile_fields(
        repartition_if_skewed(Lake(spark, given.lake).bronze.read())
    )
    return fields.orderBy(
        fields.first_seen.desc(), "field_path", "json_type", "issue_date"
    )


def _reports(spark: SparkSession, given: Arguments) -> dict:
    """Run a script of named SQL reports over `forecasts` and `cities`, and publish each result."""
    script = Path(given.script).read_text()
    return PublishedReports(spark, given.output).run(
        script, *Lake(spark, given.lake).store()
    )


def _publish(spark: SparkSession, given: Arguments) -> dict:
    """Upsert the lake's selected cities and gold layer into a SQL database."""
    lake = Lake(spark, given.lake)
    database = Database(spark, given.jdbc_url, given.properties)
    return {
        "cities": load.publish_cities(lake, database, given.strict),
        "forecasts": load.publish_forecasts(
            lake, database, given.load_time, given.strict
        ),
    }


def _dashboard(spark: SparkSession, given: Arguments) -> dict:
    """Publish the dashboard's datasets for a selection."""
    selection = Selection(
        given.city, given.first_day, given.last_day, given.level or LEVELS
    )
    return Dashboard(spark, given.output).refresh(
        *Lake(spark, given.lake).store(), selection
    )


def _replay(spark: SparkSession, given: Arguments) -> dict:
    """Rebuild stored risk from the archive, as a series of daily runs would have left it."""
    files = Lake(spark, given.lake).bronze.read()
    table = replay(files, given.output, given.first_day, given.last_day, given.model)
    return {"rows": table.read().count()}


def _refresh(spark: SparkSession, given: Arguments) -> dict:
    """Merge the archive's newly landed files into a table of the newest scored forecasts."""
    files = Lake(spark, given.lake).bronze.read().drop("issue_date")
    return {
        "new_files": LatestForecasts(spark, given.output, given.model).refresh(files)
    }


def _stream(spark: SparkSession, given: Arguments) -> dict:
    """Run a stream job over landing folders, until it has caught up or else at an interval."""
    build, *input_schemas = STREAMS[given.name]
    if len(given.landing) != len(input_schemas):
        raise GustlineError(
            f"{given.name} reads {len(input_schemas)} landing folder(s)"
        )
    inputs = [
        read_landing_stream(spark, *landing)
        for landing in zip(given.landing, input_schemas)
    ]
    if build is forecasts.risk_upsert:
        if not given.lake:
            raise GustlineError(f"{given.name} needs --lake for its cities")
        inputs.append(Lake(spark, given.lake).cities.read)
    job = build(*inputs, given.output, buckets=given.buckets)
    trigger = {"processingTime": given.every} if given.every else {"availableNow": True}
    job.start(**trigger).awaitTermination()
    return {"rows": job.result().count()}


def _report(spark: SparkSession, given: Arguments) -> DataFrame:
    """Show one of the standing reports."""
    return REPORTS[given.name](*Lake(spark, given.lake).store())


def _sql(spark: SparkSession, given: Arguments) -> DataFrame:
    """Run Spark SQL over `forecasts`, `cities` and `serving_view`."""
    register_views(*Lake(spark, given.lake).store())
    return spark.sql(given.statement)


def _query(spark: SparkSession, given: Arguments) -> DataFrame:
    """Run a ready-made query over a folder of the six input tables."""
    return all_queries()[given.name](spark, given.tables)


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text())


def _model_file(path: str) -> RiskModel:
    return RiskModel.from_settings(_json_file(path))


def _build_parser() -> argparse.ArgumentParser:
    lake, loading, scoring, showing = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    lake.add_argument(
        "--lake", required=True, help="folder of the layers and stored tables"
    )
    loading.add_argument("--load-time", required=True, type=datetime.fromisoformat)
    loading.add_argument(
        "--strict", action="store_true", help="fail instead of quarantining"
    )
    loading.add_argument(
        "--properties", type=_json_file, default={}, help="JSON file for JDBC"
    )
    scoring.add_argument(
        "--model", type=_model_file, default=DEFAULT_MODEL, help="JSON file"
    )
    showing.add_argument(
        "--output", help="write the result to this new folder as Parquet"
    )
    showing.add_argument("--rows", type=int, default=20, help="rows to show otherwise")

    parser = argparse.ArgumentParser(prog="gustline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, *shared: argparse.ArgumentParser, epilog: str = ""
    ) -> Callable:
        added = commands.add_parser(
            action.__name__.lstrip("_"),
            help=action.__doc__,
            description=action.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
            parents=shared,
        )
        added.set_defaults(action=action)
        return added.add_argument

    option = command(_daily, lake, loading, scoring)
    option("--catalog", required=True, help="CSV file, or folder of CSV files")
    option(
        "--split-catalog",
        action="store_true",
        help="read in parts; no value spans lines",
    )
    option("--as-of", required=True, type=date.fromisoformat, help="the run day")
    option("--country", default=cities.COUNTRY)
    option("--population-above", type=float, default=cities.POPULATION_THRESHOLD)
    option("--url", default=FORECAST_URL, help="address of the live service")
    option("--replies", help="Parquet table of recorded replies to play back instead")
    option(
        "--rate",
        type=float,
        default=FetchPolicy.cities_per_second,
        help="cities per second",
    )
    option("--lanes", type=int, default=FetchPolicy.lanes, help="connections at a time")
    option("--layer-format", choices=["parquet", "csv"], default="parquet")
    option("--jdbc-url", help="also load this SQL database")
    option("--until", help="stop after this stage")

    option = command(_import, lake)
    option(
        "--archive", help="folder tree of JSON documents, or a .parquet table of them"
    )
    option("--cities", help="Parquet table, which stays where it is")
    option("--forecasts", help="Parquet table, which stays where it is")

    option = command(_sync, lake)
    option("--tree", required=True, help="the folder that holds `bronze`")

    option = command(_backlog, lake, loading, scoring, showing)
    option(
        "--history", required=True, help="Parquet table with a row per fetch and day"
    )

    option = command(_merge, lake)
    option("--output", required=True)
    option(
        "--radius-km",
        type=float,
        default=SAME_CITY_RADIUS_KM,
        help="how near namesakes must lie",
    )

    option = command(_reports, lake)
    option(
        "--script",
        required=True,
        help="SQL file; a line '-- name: ...' starts each report",
    )
    option("--output", required=True)

    option = command(_publish, lake, loading)
    option("--jdbc-url", required=True)

    option = command(_dashboard, lake)
    option("--output", required=True)
    option("--city", action="append", help="may be repeated; all cities by default")
    option("--level", action="append", help="may be repeated; all levels by default")
    option("--first-day", type=date.fromisoformat)
    option("--last-day", type=date.fromisoformat)

    option = command(_replay, lake, scoring)
    option("--output", required=True)
    option("--first-day", required=True, type=date.fromisoformat)
    option("--last-day", required=True, type=date.fromisoformat)

    option = command(_stream)
    option("name", choices=sorted(STREAMS))
    option(
        "--landing",
        required=True,
        nargs="+",
        help="folder of Parquet files; replies go first",
    )
    option("--output", required=True, help="folder for the job's tables and checkpoint")
    option("--lake", help="where risk_upsert finds the stored cities")
    option(
        "--buckets",
        type=int,
        default=NUM_BUCKETS,
        help="parts per day; fixed by the first run",
    )
    option("--every", help="an interval such as '5 minutes', to keep running")

    command(_drift, lake, showing)
    command(_refresh, lake, scoring)("--output", required=True)
    command(_report, lake, showing)("name", choices=sorted(REPORTS))
    command(_sql, lake, showing)("statement")

    purposes = {
        name: query.__doc__.splitlines()[0] for name, query in all_queries().items()
    }
    listing = "".join(
        f"\n  {name}\n    {purpose}" for name, purpose in purposes.items()
    )
    option = command(_query, showing, epilog=f"queries:{listing}")
    option("name", choices=purposes, metavar="name", help="one of the queries below")
    option("--tables", required=True, help="folder of the six input tables")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    given = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("gustline").setLevel(logging.INFO)
    try:
        result = given.action(SparkSession.getActiveSession() or build_session(), given)
    except GustlineError as failure:
        log.error("%s", failure, exc_info=failure.__cause__)
        return 1
    if not isinstance(result, DataFrame):
        print(json.dumps(result, indent=2))
    elif given.output:
        result.write.parquet(given.output)
    else:
        result.show(given.rows, truncate=False)
    return 0
