"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
`labels` and `benchmark` tables. Every stage except the last preserves its input columns,
regardless of their names. An empty input produces an empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm import bpe
from gustline.llm.decontamination import drop_contaminated, find_benchmark_passages
from gustline.llm.lines import remove_similar_lines
from gustline.llm.near_duplicates import drop_near_duplicates
from gustline.llm.quality import drop_low_quality, fit_quality_model
from gustline.llm.queries import CLEAN, read_ratings, read_table, read_vocabulary
from gustline.sources.workspace import ScratchTables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, blank, or more likely junk or toxic than clean."""
    model = fit_quality_model(docs, read_ratings(spark, sf_dir))
    return drop_low_quality(docs, model, min_grade=CLEAN)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents left blank as a result.

    Updates `n_chars`, if present, for shortened texts. Null and empty texts pass through.
    """
    nested_df = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    is_unchanged = F.size("removed_lines") == 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_unchanged, F.col("row.n_chars")).otherwise(length)
        )
    deduped_df = remove_similar_lines(nested_df).filter(
        is_unchanged | F.col("text").rlike(r"\S")
    )
    return deduped_df.select(row.alias("row")).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, by lowest id. Null and empty texts pass through."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts pass through."""
    passages = find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return drop_contaminated(docs, passages)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids`, `n_tokens` and the SHA-256 of the decoded text for each row.

    Null and empty texts have no tokens.
    """
    return bpe.round_trip(docs, read_vocabulary()).selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each output as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    with ScratchTables(spark) as scratch:
        for stage_index, (_, stage) in enumerate(STAGES):
            write = scratch.result if stage_index == len(STAGES) - 1 else scratch.table
            previous_docs, docs = docs, write(stage(spark, docs, sf_dir))
            if stage_index:
                scratch.drop(previous_docs)
    return docs
