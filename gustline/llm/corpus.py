"""Helpers for keying documents and joining results back to their source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Document sort order: by id with nulls last, using the key as a tiebreaker.
DOCUMENT_ORDER = "doc_id IS NULL AS is_unnamed, doc_id, key"


def _document_key() -> Column:
    """Hash the id and text into a 16-byte key, since ids alone may be null or duplicated."""
    hashes = (F.xxhash64(F.lit(seed), "doc_id", "text") for seed in (1, 2))
    return F.unhex(F.concat(*(F.lpad(F.hex(h), 16, "0") for h in hashes))).alias("key")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the same columns as `select_texts`, plus each document's `key`."""
    return select_keyed_rows(docs.select("doc_id", "text")).selectExpr(
        "key", "row.doc_id", "coalesce(row.text, '') AS text"
    )


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select `key` and nest all input columns in a `row` struct to avoid name collisions."""
    # Making the key non-nullable stops Spark from recomputing it for a join's null filter.
    return docs.select(
        F.coalesce(_document_key(), F.lit(b"")).alias("key"), F.struct("*").alias("row")
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_doc_id_type(docs: DataFrame) -> str:
    """Return the SQL type of `doc_id`, for the schemas of Arrow steps that pass it through."""
    return docs.select("doc_id").dtypes[0][1]
