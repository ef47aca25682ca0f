"""SparkSession builders tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Adaptive query execution sizes shuffle partitions, broadcasts tables that turn out to be
    # small at runtime, and splits skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A run consists of many short Spark jobs, so reduce per-job planning and codegen overhead.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(extra_conf: Mapping[str, str] | None = None) -> SparkSession:
    """Create a session on the master set by spark-submit, or return the active session."""
    builder = SparkSession.builder.appName("gustline")
    return builder.config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    ).getOrCreate()


def build_local_session(
    cores: int, driver_memory: str = "8g", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session in local mode."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": driver_memory,
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.sql.shuffle.partitions": str(cores),
            # In local mode, listing directories on the driver is faster than running a Spark job.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
            **(extra_conf or {}),
        }
    )
