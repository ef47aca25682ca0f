"""Dashboard datasets: serving view, filter options, KPIs, map, charts and heatmap.

Each dataset is derived from the forecasts and cities tables. To compute one for a subset, pass the
tables through `Selection.narrow` first, so that the filters are pushed down to both scans.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.numbers import mean_of_tenths, tenths
from gustline.functions.risk import is_high
from gustline.model import LEVELS
from gustline.operators.constraints import widen
from gustline.operators.keyed import with_global_row_number
from gustline.operators.reports import TOP_N, compute_city_totals, with_city_attributes
from gustline.schemas import CATEGORY_COLUMNS, CITY_DATE_KEY

VIEW_COLUMNS = (
    "city_ascii",
    "lat",
    "lng",
    "population",
    "forecast_date",
    "temperature_2m_max",
    "temperature_2m_min",
    "precipitation_sum",
    "wind_gusts_10m_max",
    "weather_code",
    *CATEGORY_COLUMNS,
    "risk_score",
    "risk_level",
    "day_of_week",
    "is_weekend",
    "days_ahead",
)


@dataclass(frozen=True)
class Selection:
    """The dashboard's filters. None means no filter, and an empty list selects nothing.

    `names` is a list of city names or, for large selections, a DataFrame with a `city_ascii` column.
    """

    names: Sequence[str] | DataFrame | None = None
    first_date: date | None = None
    last_date: date | None = None
    levels: Sequence[str] = LEVELS

    def narrow(
        self, forecasts: DataFrame, cities: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Filter both tables so that joining them yields the selected rows."""
        forecasts = forecasts.filter(F.col("risk_level").isin(list(self.levels)))
        if self.first_date is not None:
            forecasts = forecasts.filter(F.col("forecast_date") >= self.first_date)
        if self.last_date is not None:
            forecasts = forecasts.filter(F.col("forecast_date") <= self.last_date)
        if isinstance(self.names, DataFrame):
            selected_names_df = (
                self.names.selectExpr("city_ascii AS chosen")
                .distinct()
                .hint("rebalance")
            )
            cities = cities.join(
                selected_names_df, F.expr("city_ascii = chosen"), "left_semi"
            )
        elif self.names is not None:
            cities = cities.filter(F.col("city_ascii").isin(list(self.names)))
        return forecasts, cities


def serving_view(forecasts: DataFrame, cities: DataFrame) -> DataFrame:
    """Join forecasts to their cities, sorted by city name and date.

    Including `city_id` in the sort key lets Spark split a skewed city name across tasks.
    """
    joined_df = with_city_attributes(forecasts, cities).orderBy(
        "city_ascii", "forecast_date", "city_id"
    )
    return widen(joined_df.selectExpr(*VIEW_COLUMNS))


def register_views(forecasts: DataFrame, cities: DataFrame) -> DataFrame:
    """Register `forecasts`, `cities` and `serving_view` as temp views and return the serving view.

    In SQL, `forecast_date` is also available under the alias `date`.
    """
    view_df = serving_view(forecasts, cities)
    date_alias = {"date": F.col("forecast_date")}
    forecasts.withColumns(date_alias).createOrReplaceTempView("forecasts")
    cities.createOrReplaceTempView("cities")
    view_df.withColumns(date_alias).createOrReplaceTempView("serving_view")
    return view_df


def select_city_days(forecasts: DataFrame, cities: DataFrame) -> DataFrame:
    """Return one row per city and date, with the columns used by the charts."""
    chart_columns = (
        "city_ascii",
        "temperature_2m_max",
        "precipitation_sum",
        "risk_score",
        "risk_level",
    )
    return widen(
        with_city_attributes(forecasts, cities).selectExpr(
            *CITY_DATE_KEY, *chart_columns
        )
    )


def city_options(forecasts: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the sorted, distinct names of cities that have forecasts."""
    return (
        compute_city_totals(forecasts, cities)
        .select("city_ascii")
        .distinct()
        .orderBy("city_ascii")
    )


def date_bounds(forecasts: DataFrame, cities: DataFrame) -> DataFrame:
    """Return one row with the earliest and latest forecast dates across all stored cities."""
    return compute_city_totals(forecasts, cities).selectExpr(
        "min(first_date) AS date_min", "max(last_date) AS date_max"
    )


def filter_options(forecasts: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the filter options: one row per city name, with the overall date range."""
    bounds = date_bounds(forecasts, cities).selectExpr("struct(*)").scalar()
    names_df = city_options(forecasts, cities)
    return names_df.withColumn("bounds", bounds).select("city_ascii", "bounds.*")


def kpis(forecasts: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the four KPIs in one row, or no rows if the selection is empty."""
    totals_by_name_df = (
        compute_city_totals(forecasts, cities)
        .groupBy("city_ascii")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("days", "score_tenths", "high_days")
            ),
            F.max("hottest").alias("hottest"),
        )
    )
    return totals_by_name_df.agg(
        F.count("*").alias("city_count"),
        mean_of_tenths(F.sum("score_tenths"), F.sum("days")).alias("mean_risk_score"),
        F.max("hottest").alias("max_temperature"),
        F.expr("count_if(high_days > 0) AS cities_at_risk"),
    ).filter("city_count > 0")


def city_risk_map(forecasts: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the mean risk score per city name and coordinates."""
    mean_score = mean_of_tenths(F.sum("score_tenths"), F.sum("days"))
    by_location = compute_city_totals(forecasts, cities).groupBy(
        "city_ascii", "lat", "lng"
    )
    return widen(by_location.agg(mean_score.alias("risk_score_moyen")))


def hottest(forecasts: DataFrame, cities: DataFrame, top: int = TOP_N) -> DataFrame:
    """Return the `top` city names by maximum temperature for the bar chart, with nulls last."""
    return (
        compute_city_totals(forecasts, cities)
        .groupBy("city_ascii")
        .agg(F.max("hottest").alias("temperature_2m_max"))
        .orderBy(F.desc_nulls_last("temperature_2m_max"), "city_ascii")
        .limit(top)
    )


def rain_events(forecasts: DataFrame, cities: DataFrame) -> DataFrame:
    """Return every city and date with precipitation, for the scatter plot."""
    rain_df = with_city_attributes(forecasts.filter("precipitation_sum > 0"), cities)
    return widen(rain_df.select("city_ascii", "forecast_date", "precipitation_sum"))


def high_risk_rows(forecasts: DataFrame, cities: DataFrame) -> DataFrame:
    """Return high-risk forecasts and their categories, including those with no matching city."""
    high_risk_df = with_city_attributes(forecasts.filter(is_high()), cities, "left")
    return widen(
        high_risk_df.selectExpr(
            *CITY_DATE_KEY, "city_ascii", "risk_score", "risk_level", *CATEGORY_COLUMNS
        )
    )


def cell_scores(forecasts: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the mean risk score per city name and date."""
    mean_score = mean_of_tenths(F.sum(tenths("risk_score")), F.count("*"))
    by_cell = with_city_attributes(forecasts, cities).groupBy(
        "city_ascii", "forecast_date"
    )
    return by_cell.agg(mean_score.alias("cell_score"))


def _add_row_order(heatmap_df: DataFrame) -> DataFrame:
    """Add `row_order` by descending mean, rounded so floating-point error does not break ties."""
    return with_global_row_number(
        heatmap_df, [F.round("row_mean", 9).desc(), "city_ascii"], "row_order"
    )


def heatmap_row_order(cells_df: DataFrame) -> DataFrame:
    """Return the mean cell score and heatmap row number for each city name."""
    return _add_row_order(
        cells_df.groupBy("city_ascii").agg(F.avg("cell_score").alias("row_mean"))
    )


def heatmap_cells(forecasts: DataFrame, cities: DataFrame) -> DataFrame:
    """Return one row per populated heatmap cell. This long format stays narrow as history grows."""
    cells_df = cell_scores(forecasts, cities)
    return cells_df.join(heatmap_row_order(cells_df), "city_ascii")


def heatmap_matrix(
    forecasts: DataFrame, cities: DataFrame, first_date: date, days: int = 7
) -> DataFrame:
    """Pivot `days` days of the heatmap into `d_YYYY_MM_DD` columns, highest-risk city name first."""
    dates = [first_date + timedelta(days=offset) for offset in range(days)]
    period_df = forecasts.filter(F.col("forecast_date").between(dates[0], dates[-1]))
    date_columns = (
        F.expr(
            f"max(cell_score) FILTER (WHERE forecast_date = DATE '{day}') AS d_{day:%Y_%m_%d}"
        )
        for day in dates
    )
    by_name = cell_scores(period_df, cities).groupBy("city_ascii")
    matrix_df = by_name.agg(*date_columns, F.avg("cell_score").alias("row_mean"))
    return _add_row_order(matrix_df).drop("row_mean").orderBy("row_order")
