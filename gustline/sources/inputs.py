"""Readers for the six Parquet input tables of a daily run."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gustline import schemas
from gustline.sources.archive import repartition_if_skewed, read_archive
from gustline.sources.locations import Location


@dataclass(frozen=True)
class InputTables:
    """Input tables, each stored under `folder` as a `<name>.parquet` file or directory."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table_name))

    def catalog(self) -> DataFrame:
        """Read the city catalog, one row per source line."""
        return self._read("city_catalog", schemas.CATALOG)

    def replies(self) -> DataFrame:
        """Read the recorded weather service requests and their responses."""
        return self._read("service_replies", schemas.SERVICE_RESPONSES)

    def files(self) -> DataFrame:
        """Read the bronze archive table, falling back to the `bronze` directory tree."""
        table_path = self.path("weather_files")
        table_exists = Location(self.spark, table_path).exists()
        return read_archive(
            self.spark, table_path if table_exists else f"{self.folder}/bronze"
        )

    def documents(self) -> DataFrame:
        """Read the bronze archive, repartitioning it for parallel parsing if needed."""
        return repartition_if_skewed(self.files())

    def history(self) -> DataFrame:
        """Read the forecast history, one row per fetch and forecast date."""
        return self._read("forecast_history", schemas.HISTORY)

    def cities(self) -> DataFrame:
        """Read the pre-run snapshot of stored cities."""
        return self._read("stored_cities", schemas.CITIES.schema)

    def forecasts(self) -> DataFrame:
        """Read the pre-run snapshot of stored forecasts, one row per city and date."""
        return self._read("stored_forecasts", schemas.FORECASTS.schema)

    def store(self) -> tuple[DataFrame, DataFrame]:
        """Return the stored `(forecasts, cities)` tables, in the order most operators expect."""
        return self.forecasts(), self.cities()
