"""Run a script of SQL reports against the stored tables and publish the results.

A script is Spark SQL with a `-- name: some_report` header before each query. Queries can read the
`cities` and `forecasts` tables, with `forecast_date` exposed as `date`.
"""

import logging
import re
import uuid
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StructField, StructType

from gustline.concurrency import together
from gustline.errors import GustlineError, MissingDataError, ReportsFailedError
from gustline.operators.keyed import with_global_row_number
from gustline.sources.locations import CommitLog, Location

log = logging.getLogger(__name__)

_NAME_HEADER_PATTERN = re.compile(r"^[ \t]*--[ \t]*name:(.*)$", re.MULTILINE)
_ONLY_COMMENTS_PATTERN = r"(?:\s|--.*+)*+\Z"
_CELL_TYPES = {"text_value": "string", "date_value": "date", "number_value": "double"}

# Spark writes sorted output as numbered, internally sorted part files, so these restore the order.
_WRITE_ORDER_EXPRS = {
    "task": "int(split_part(_metadata.file_name, '-', 2))",
    "file": "_metadata.file_name",
    "place": "_metadata.row_index",
}


def parse_named_queries(script: str) -> dict[str, str]:
    """Parse a script into queries keyed by name, stripping trailing semicolons."""
    preamble, *parts = _NAME_HEADER_PATTERN.split(script)
    names = [name.strip() for name in parts[::2]]
    if not names or not re.match(_ONLY_COMMENTS_PATTERN, preamble):
        raise GustlineError("every report must follow a line '-- name: ...'")
    if "" in names or len(set(names)) < len(names):
        raise GustlineError(f"every report needs a name of its own, unlike {names}")
    return {
        name: re.sub(f";{_ONLY_COMMENTS_PATTERN}", "", sql)
        for name, sql in zip(names, parts[1::2])
    }


class PublishedReports:
    """Report results stored under `path`, each as Parquet with its query's schema."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._data = Location(spark, path) / "data"
        self._ledger = CommitLog(Location(spark, path) / "ledger")

    def run(
        self, script: str, forecasts: DataFrame, cities: DataFrame
    ) -> dict[str, str]:
        """Run all reports on one snapshot, publish them atomically and return their output paths.

        A failed report keeps its previous result and does not block the others. Failures are
        raised as `ReportsFailedError` after publishing. Non-query statements fail, so a script
        cannot modify a table.
        """
        reports = parse_named_queries(script)
        last_commit = self._ledger.latest()
        renamed_df = forecasts.withColumnRenamed("forecast_date", "date")
        write_tasks = (
            partial(self._write, *report, renamed_df, cities)
            for report in reports.items()
        )
        new_results = dict(zip(reports, together(self.spark, *write_tasks)))
        results = {
            name: result or last_commit.content.get(name)
            for name, result in new_results.items()
        }
        self._ledger.publish(
            {name: result for name, result in results.items() if result}, last_commit
        )
        if failed := [name for name, result in new_results.items() if not result]:
            raise ReportsFailedError(failed)
        return {
            name: (self._data / result["folder"]).path
            for name, result in new_results.items()
        }

    def read(self, name: str) -> DataFrame:
        """Read a published report, preserving its query's row order."""
        results = self._results()
        if name not in results:
            raise MissingDataError(f"no report named {name} has been published")
        df, schema = self._stored(results[name])
        return (
            df.orderBy(*_WRITE_ORDER_EXPRS)
            .drop(*_WRITE_ORDER_EXPRS)
            .toDF(*schema.names)
        )

    def cells(self) -> DataFrame:
        """Unpivot all reports into one table with a row per `report`, `row_no` and `column_name`.

        Numbers go in `number_value`, dates in `date_value` and all other types in `text_value`.
        """
        tasks = (partial(self._cells_of, *result) for result in self._results().items())
        return reduce(DataFrame.union, together(self.spark, *tasks))

    def _write(
        self, name: str, sql: str, forecasts: DataFrame, cities: DataFrame
    ) -> dict | None:
        ctes = "WITH forecasts AS (SELECT * FROM {forecasts}), cities AS (SELECT * FROM {cities})"
        query = sql.replace("{", "{{").replace("}", "}}")
        folder = uuid.uuid4().hex
        try:
            df = self.spark.sql(
                f"{ctes} ({query}\n)", forecasts=forecasts, cities=cities
            )
            df.write.parquet((self._data / folder).path)
        except (PySparkException, Py4JJavaError) as exc:
            log.error("report %s failed: %s", name, exc)
            return None
        return {"folder": folder, "schema": df.schema.jsonValue()}

    def _results(self) -> dict[str, dict]:
        if results := self._ledger.latest().content:
            return results
        raise MissingDataError(f"no report has been published in {self._data.path}")

    def _stored(self, result: dict) -> tuple[DataFrame, StructType]:
        """Return a stored result with write-order columns appended, and its original schema.

        Data columns are renamed by position to avoid name collisions.
        """
        schema = StructType.fromJson(result["schema"])
        df = self.spark.read.schema(schema).parquet(
            (self._data / result["folder"]).path
        )
        column_names = [
            *(f"column_{index}" for index in range(len(schema))),
            *_WRITE_ORDER_EXPRS,
        ]
        return (
            df.selectExpr("*", *_WRITE_ORDER_EXPRS.values()).toDF(*column_names),
            schema,
        )

    def _cells_of(self, name: str, result: dict) -> DataFrame:
        df, schema = self._stored(result)
        cells = (
            _build_cell_struct(field, F.col(f"column_{index}"))
            for index, field in enumerate(schema)
        )
        return with_global_row_number(df, list(_WRITE_ORDER_EXPRS), "row_no").select(
            F.lit(name).alias("report"), "row_no", F.inline(F.array(*cells))
        )


def _build_cell_struct(field: StructField, value: Column) -> Column:
    if isinstance(field.dataType, NumericType):
        target_column = "number_value"
    else:
        target_column = (
            "date_value" if isinstance(field.dataType, DateType) else "text_value"
        )
    value_columns = (
        (value if name == target_column else F.lit(None)).cast(data_type).alias(name)
        for name, data_type in _CELL_TYPES.items()
    )
    return F.struct(F.lit(field.name).alias("column_name"), *value_columns)
