"""Temporary config overrides for the shared test SparkSession."""

from contextlib import contextmanager


@contextmanager
def settings(spark, changes, prefix="spark.sql"):
    """Set config options under `prefix` inside a `with` block and unset them on exit."""
    for key, value in changes.items():
        spark.conf.set(f"{prefix}.{key}", value)
    try:
        yield
    finally:
        for key in changes:
            spark.conf.unset(f"{prefix}.{key}")
