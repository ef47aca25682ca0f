"""Bounded sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.corpus import select_texts

MAX_SAMPLE_ROWS = 1_000_000


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `text` and an integer `label` for at most `max_rows` labelled documents.

    The ids with the smallest hashes are selected, so the sample is independent of partitioning.
    Rows with a null id or label are dropped. Duplicate ids are resolved by taking the minimum
    label and the minimum text.
    """
    if not 0 < max_rows <= MAX_SAMPLE_ROWS:
        raise ValueError(f"a sample has 1 to {MAX_SAMPLE_ROWS} rows")
    sampled_labels_df = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        select_texts(docs)
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
