"""Predefined reports that run each corpus operator with standard settings on a folder of tables.

The folder contains the Parquet tables `documents` (doc_id, text, ...), `labels` (doc_id, quality,
toxic) and `benchmark` (item_id, text). Reports return digests instead of full text so runs can be
compared cheaply. A `<NAME>_SQL` constant holds the equivalent DuckDB query for a report.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm import bpe
from gustline.llm.decontamination import find_benchmark_passages, flag_contaminated
from gustline.llm.licenses import scan_licenses
from gustline.llm.lines import remove_similar_lines
from gustline.llm.near_duplicates import cluster_near_duplicates
from gustline.llm.quality import fit_quality_model, grade_documents
from gustline.llm.quality_rules import apply_rules, learn_rules
from gustline.llm.secrets import BASE_RULES, SecretLedger
from gustline.llm.substrings import remove_repeated_passages
from gustline.llm.suffix_arrays import remove_repeated_bytes
from gustline.sources.workspace import new_workspace_path

TOXIC, JUNK, CLEAN = range(3)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Read labels as ordinal grades (toxic < junk < clean), null if a required label is null."""
    quality, toxic = F.col("quality"), F.col("toxic")
    non_toxic_grade = F.when(quality == 0, JUNK).when(quality == 1, CLEAN)
    grade = F.when(toxic == 1, TOXIC).when(toxic == 0, non_toxic_grade)
    return read_table(spark, folder, "labels").select("doc_id", grade.alias("grade"))


def read_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """Read the 50,000-token byte-level vocabulary from `folder` (default: `$TOKENIZER_DIR`)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.read(os.path.join(folder, "byte_bpe_50k.tiktoken"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document matches benchmark items, how many, and how closely."""
    docs = read_table(spark, folder, "documents")
    passages_df = find_benchmark_passages(docs, read_table(spark, folder, "benchmark"))
    return flag_contaminated(docs, passages_df)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's token count and the digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, folder, "documents"), read_vocabulary()
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Scan for secrets using a new ledger and report counts and spans per document."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    kinds = [rule.kind for rule in BASE_RULES]
    ledger = SecretLedger(spark, new_workspace_path(spark, "secrets"))
    return ledger.scan(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses mentioned in each document and their positions."""
    return scan_licenses(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 35-word passages that occur more than once."""
    normalized_text = F.trim(F.regexp_replace("kept_text", r"\s{2,}|[\t-\r]", " "))
    return remove_repeated_passages(read_table(spark, folder, "documents"), 35).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT *, count(*) OVER ahead = 35 AS is_whole, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
starts AS (
    SELECT doc, place, word, is_whole AND count(*) OVER (PARTITION BY passage) > 1 AS repeats
    FROM windows),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM starts),
totals AS (
    SELECT doc, count(*) FILTER (gone) AS n_removed,
        string_agg(word, ' ' ORDER BY place) FILTER (NOT gone) AS kept
    FROM marked GROUP BY doc)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256
FROM docs LEFT JOIN totals USING (doc)
"""


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's expected grade, probability of being clean and `kept` flag."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality_model(docs, read_ratings(spark, folder))
    graded_df = grade_documents(docs, model, min_grade=CLEAN)
    return graded_df.select("doc_id", "expected_grade", "tail_probability", "kept")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate cluster and link count (Jaccard similarity >= 0.8)."""
    clusters_df = cluster_near_duplicates(read_table(spark, folder, "documents"))
    return clusters_df.select("doc_id", "class_id", "n_links")


def similar_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document after removing near-duplicates of earlier lines in the corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_similar_lines(docs).selectExpr(
        "doc_id", "n_lines", "bigint(size(removed_lines)) AS n_removed", "text"
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings that occur more than once."""
    return remove_repeated_bytes(
        read_table(spark, folder, "documents"), 400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def quality_rule_results(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's statistics and the result of the rules learned from the labels."""
    docs = read_table(spark, folder, "documents")
    return apply_rules(
        docs, learn_rules(docs, read_table(spark, folder, "labels"))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rejected_by",
    )
