"""Incrementally sync the lake's archive from a directory tree without modifying the source.

A manifest tracks each file's size, modification time and checksum. An import lists the tree, reads
files whose size or modification time differs, and rewrites the issue dates whose content changed.
The manifest is written last, so an interrupted import is safe to retry.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.file_names import extract_city_id
from gustline.plans.layers import import_archive
from gustline.schemas import ARCHIVE_FILES
from gustline.sources.archive import DirectoryTree
from gustline.sources.lake import Lake
from gustline.sources.workspace import ScratchTables, observe_count, observe_counts

ACTIONS = ("added", "changed", "unchanged", "missing")

_FILE_STAT_COLUMNS = ["file_path", "size_bytes", "modified_ns"]


def import_tree(lake: Lake, source_dir: str) -> dict[str, int]:
    """Archive every file under `source_dir` byte for byte, keyed by its relative path.

    Returns the file count per action, plus `read_files`. Files deleted from the source remain in
    the archive and are counted as missing.
    """
    tree = DirectoryTree(lake.spark, source_dir)
    previous_manifest_df = lake.imported.read_or_empty()
    listing_df = tree.files()
    with ScratchTables(lake.spark) as scratch:
        candidates_df = listing_df.join(
            previous_manifest_df, _FILE_STAT_COLUMNS, "left_anti"
        ).join(
            previous_manifest_df.selectExpr("file_path", "body_sha256 AS known_sha256"),
            "file_path",
            "left",
        )
        candidates_df, get_candidate_count = observe_count(candidates_df)
        candidates_df = scratch.table(candidates_df)
        action = (
            F.when(F.isnull("known_sha256"), "added")
            .when(F.expr("known_sha256 != body_sha256"), "changed")
            .otherwise("unchanged")
        )
        loaded_df = scratch.table(
            tree.with_bodies(candidates_df, get_candidate_count())
            .withColumn("body_sha256", F.sha2("body", 256))
            .withColumn("action", action)
        )
        changed_df = loaded_df.filter("action != 'unchanged'")
        if not changed_df.isEmpty():
            import_archive(lake, changed_df.select(*ARCHIVE_FILES.names))

        skipped_df = (
            previous_manifest_df.join(loaded_df, "file_path", "left_anti")
            .join(
                listing_df.selectExpr("file_path", "'unchanged' AS found"),
                "file_path",
                "left",
            )
            .withColumn("action", F.expr("coalesce(found, 'missing')"))
        )
        manifest_df = loaded_df.select(*previous_manifest_df.columns).union(
            skipped_df.select(*previous_manifest_df.columns)
        )
        manifest_df, get_counts = observe_counts(
            manifest_df, {a: F.col("action") == a for a in ACTIONS}
        )
        lake.imported.replace(manifest_df)
        return get_counts() | {"read_files": get_candidate_count()}


def build_archive_inventory(lake: Lake) -> DataFrame:
    """Return each archived file's size, checksum and `action` from the latest import.

    `issue_date` is null for invalid file names, and `action` is null for files not in the manifest.
    """
    archived_df = lake.bronze.read().select(
        "file_path",
        F.when(extract_city_id().isNotNull(), F.col("issue_date")).alias("issue_date"),
        F.octet_length("body").cast("bigint").alias("size_bytes"),
        F.sha2("body", 256).alias("body_sha256"),
    )
    actions_df = lake.imported.read_or_empty().select("file_path", "action")
    return archived_df.join(actions_df, "file_path", "left")
