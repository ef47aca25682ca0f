"""Copy the stored tables with duplicate city IDs merged, leaving the source tables unchanged."""

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import identities
from gustline.schemas import CITIES, FORECASTS, LONG, extend_schema, struct_of
from gustline.sources.tables import DatePartitionedTable, SnapshotTable

_ID_MAP_SCHEMA = struct_of(city_id=LONG, surviving_id=LONG)
_MERGED_FORECASTS_SCHEMA = extend_schema(
    FORECASTS.schema, source_city_id=LONG, merged_rows=LONG
)


class MergedStore:
    """The ID mapping, deduplicated cities and merged forecast tables stored under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.id_map = SnapshotTable(spark, f"{path}/id_map", _ID_MAP_SCHEMA)
        self.cities = SnapshotTable(spark, f"{path}/surviving_cities", CITIES.schema)
        self.forecasts = DatePartitionedTable(
            spark, f"{path}/merged_forecasts", _MERGED_FORECASTS_SCHEMA, "forecast_date"
        )

    def rebuild(
        self,
        forecasts: DataFrame,
        cities: DataFrame,
        radius_km: float = identities.SAME_CITY_RADIUS_KM,
    ) -> dict[str, int]:
        """Overwrite all three tables and return the counts of source IDs and deduplicated cities."""
        stored_id_count = self.id_map.replace(
            identities.resolve_surviving_ids(forecasts, cities, radius_km)
        )
        id_map = self.id_map.read()
        city_count = self.cities.replace(identities.surviving_cities(cities, id_map))
        self.forecasts.replace(identities.merged_forecasts(forecasts, id_map))
        return {"stored_ids": stored_id_count, "cities": city_count}
