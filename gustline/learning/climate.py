"""Cluster cities by climate, so that each cluster can have its own thresholds and plans."""

from collections.abc import Mapping
from typing import Any

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.numbers import mean_of_tenths, tenths
from gustline.learning.models import save_model
from gustline.sources.workspace import materialize_with_count

# Each feature is the per-city mean of one measure.
CLIMATE_FEATURES = {
    "mean_temperature": "temperature_2m_max",
    "mean_rain": "precipitation_sum",
    "mean_gust": "wind_gusts_10m_max",
}


def compute_climate_features(forecasts: DataFrame) -> DataFrame:
    """Compute the three climate features per city, dropping cities with any missing feature."""
    means = (
        mean_of_tenths(F.sum(tenths(measure)), F.count(measure)).alias(feature)
        for feature, measure in CLIMATE_FEATURES.items()
    )
    return forecasts.groupBy("city_id").agg(*means).dropna()


def _standardize_features(scaling: Mapping[str, Any]) -> list[str]:
    return [
        f"({feature} - {mean}D) / {stddev}D" if stddev else "0D"
        for feature, (mean, stddev) in scaling.items()
    ]


def assign_clusters(features_df: DataFrame, model: Mapping[str, Any]) -> DataFrame:
    """Add `group_no`, the 1-based index of the nearest centroid in a fitted or loaded model."""
    scaled_features = _standardize_features(model["scaling"])
    distances = ", ".join(
        " + ".join(
            f"pow({value} - {coord}D, 2)"
            for value, coord in zip(scaled_features, centroid)
        )
        for centroid in model["group_means"]
    )
    nearest_cluster = (
        f"int(array_position(array({distances}), array_min(array({distances}))))"
    )
    return features_df.withColumn("group_no", F.expr(nearest_cluster))


def train_climate_clusters(
    forecasts: DataFrame, model_path: str, num_clusters: int = 6
) -> DataFrame:
    """Fit k-means on the standardized features and save the model. Cluster 1 is the coldest."""
    features_df, city_count = materialize_with_count(
        compute_climate_features(forecasts)
    )
    if not city_count:
        return features_df.withColumn("group_no", F.lit(1))
    stats_df = features_df.selectExpr(
        *(f"array(avg({c}), stddev_pop({c})) AS {c}" for c in CLIMATE_FEATURES)
    )
    scaling = stats_df.first().asDict()

    feature_vector = array_to_vector(
        F.expr(f"array({', '.join(_standardize_features(scaling))})")
    )
    k_means = KMeans(k=num_clusters, seed=1, maxIter=100, tol=0.01)
    fitted = k_means.fit(features_df.select(feature_vector.alias("features")))
    model = {
        "scaling": scaling,
        "group_means": sorted(c.tolist() for c in fitted.clusterCenters()),
    }
    report = {"cities": city_count, "squared_distances": fitted.summary.trainingCost}
    save_model(forecasts.sparkSession, model_path, model, report)
    return assign_clusters(features_df, model)
