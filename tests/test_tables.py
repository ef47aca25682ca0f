import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gustline.errors import ConcurrentWriteError, GustlineError, MissingDataError
from gustline.operators.keyed import upsert
from gustline.schemas import DATE, DOUBLE, LONG, STRING, struct_of
from gustline.sources.locations import CommitLog, Location
from gustline.sources.tables import (
    MAX_WRITE_FOLDERS,
    AppendOnlyTable,
    BucketSpec,
    DatePartitionedTable,
    SnapshotTable,
)
from gustline.sources.workspace import ScratchTables
from tests.rows import day, make_df, values

DAILY_SCHEMA = struct_of(id=LONG, day=DATE, text=STRING)


def by_id(stored, batch):
    return upsert(stored, batch, ["id"])


def inject_failure(df):
    return df.withColumn("text", F.expr("IF(id > 0, raise_error('lost'), text)"))


def test_commit_log_returns_latest_commit_and_rejects_stale_writer(spark, tmp_path):
    commit_log = CommitLog(Location(spark, tmp_path))
    for version in range(10):
        assert commit_log.latest() == (version, {"n": version} if version else {})
        stale_commit = commit_log.latest()
        commit_log.publish({"n": version + 1})
    with pytest.raises(ConcurrentWriteError):
        commit_log.publish({"n": "lost"}, after=stale_commit)
    assert commit_log.latest().content == {"n": 10}


def test_csv_snapshot_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        'a "b"',
        "\\",
        'a\\"',
        "a\nb",
        "a\r\nb",
        "a\r",
    ]
    texts += ["null", "#a", "é\U0001f600", "\t"]
    numbers = [None, math.inf, -math.inf, 0.1 + 0.2, 1e-300, 3950000.0]
    rows = [(text, number) for text in texts for number in numbers]
    schema = struct_of(text=STRING, number=DOUBLE)
    table = SnapshotTable(spark, str(tmp_path), schema)
    assert table.replace(make_df(spark, schema, rows), "csv") == len(rows)
    assert set(values(table.read())) == set(rows)
    assert (
        next(Path(table.current_folder()).glob("*.csv"))
        .read_text()
        .startswith("text,number\n")
    )


def test_snapshot_replace_is_atomic(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), DAILY_SCHEMA)
    with pytest.raises(MissingDataError):
        table.read()
    assert table.read_or_empty().isEmpty()

    table.replace(make_df(spark, DAILY_SCHEMA, [(1, day(0), "old")]))
    previous_df = table.read()
    previous_folder = table.current_folder()
    with pytest.raises(Exception, match="lost"):
        table.replace(inject_failure(previous_df))
    with pytest.raises(TypeError):
        table.replace(previous_df.withColumn("id", F.lit("one")))
    assert values(table.read(), "text") == ["old"]

    table.replace(previous_df.withColumn("text", F.lit("new")))
    assert (values(previous_df, "text"), values(table.read(), "text")) == (
        ["old"],
        ["new"],
    )
    assert previous_folder in table.unused_folders()
    assert table.current_folder() not in table.unused_folders()


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), DAILY_SCHEMA, "day")
    table.replace(
        make_df(
            spark, DAILY_SCHEMA, [(1, day(0), "a"), (2, day(1), "b"), (3, day(1), "c")]
        )
    )
    unaffected_files = table.read([day(0)]).inputFiles()

    with pytest.raises(Exception, match="lost"):
        table.merge(table.read([day(1)]), lambda stored, batch: inject_failure(batch))
    table.merge(
        make_df(spark, DAILY_SCHEMA, [(2, day(1), None), (4, None, "d")]), by_id
    )
    assert values(table.read(), "id", "text") == [
        (1, "a"),
        (2, None),
        (3, "c"),
        (4, "d"),
    ]
    assert values(table.read(), "id", "day") == [
        (1, day(0)),
        (2, day(1)),
        (3, day(1)),
        (4, None),
    ]
    assert table.read([day(0)]).inputFiles() == unaffected_files
    assert [Path(folder).name for folder in table.unused_folders()] == [f"day={day(1)}"]

    table.merge(make_df(spark, DAILY_SCHEMA, [(4, None, "e")]), by_id)
    table.merge(table.read([day(1)]), lambda stored, batch: stored.filter("id < 0"))
    assert values(table.read(), "text") == ["a", "e"]


def test_single_partition_can_be_overwritten(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), DAILY_SCHEMA, "day")
    table.replace_days(
        make_df(spark, DAILY_SCHEMA, [(1, day(0), "a"), (2, day(1), "b")])
    )
    table.replace_days(make_df(spark, DAILY_SCHEMA, [(3, day(1), "c")]))
    assert values(table.read(), "id") == [1, 3]
    table.replace(make_df(spark, DAILY_SCHEMA, [(4, day(2), "d")]))
    assert values(table.read(), "id") == [4]


def test_external_files_are_read_in_place_and_never_modified(spark, tmp_path):
    source_dir = tmp_path / "source"
    df = make_df(
        spark, DAILY_SCHEMA, [(1, day(0), "a"), (2, day(1), "b"), (3, None, "c")]
    )
    df.write.parquet(str(source_dir))
    original_contents = {path: path.read_bytes() for path in source_dir.iterdir()}
    table = DatePartitionedTable(spark, str(tmp_path / "table"), DAILY_SCHEMA, "day")
    table.adopt(str(source_dir))
    with pytest.raises(GustlineError):
        table.adopt(str(source_dir))

    for text in ("x", "y"):
        table.merge(make_df(spark, DAILY_SCHEMA, [(2, day(1), text)]), by_id)
    assert values(table.read(), "id", "text") == [(1, "a"), (2, "y"), (3, "c")]
    assert values(table.read([day(0), day(1)]), "id") == [1, 2]
    assert {
        path: path.read_bytes() for path in source_dir.iterdir()
    } == original_contents


def test_merge_fails_on_concurrent_write(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), DAILY_SCHEMA, "day")

    def merge_with_concurrent_write(stored, batch):
        table.merge(make_df(spark, DAILY_SCHEMA, [(1, day(0), "first")]), by_id)
        return batch

    with pytest.raises(ConcurrentWriteError):
        table.merge(
            make_df(spark, DAILY_SCHEMA, [(2, day(0), "second")]),
            merge_with_concurrent_write,
        )
    assert values(table.read(), "text") == ["first"]


def test_highest_serial_includes_external_and_overwritten_rows(spark, tmp_path):
    make_df(spark, DAILY_SCHEMA, [(7, day(0), "a")]).write.parquet(f"{tmp_path}/source")
    table = DatePartitionedTable(
        spark, f"{tmp_path}/table", DAILY_SCHEMA, "day", serial="id"
    )
    assert table.highest_serial() == 0
    table.adopt(f"{tmp_path}/source")
    for row_id, expected_max_id in [(3, 7), (9, 9), (1, 9)]:
        table.replace_days(make_df(spark, DAILY_SCHEMA, [(row_id, day(1), "b")]))
        assert table.highest_serial() == expected_max_id


def test_append_only_table_reads_only_committed_appends(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), DAILY_SCHEMA)
    df = make_df(spark, DAILY_SCHEMA, [(1, day(0), "a")])
    table.append(df)
    with pytest.raises(Exception, match="lost"):
        table.append(inject_failure(table.read()))
    table.append(df)
    assert (table.appends(), values(table.read(), "text")) == (2, ["a", "a"])


def test_appended_rows_are_deduplicated_and_can_be_compacted(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), DAILY_SCHEMA, "day")
    table.append_new(
        make_df(spark, DAILY_SCHEMA, [(1, day(0), "a")] * 2 + [(0, day(0), "b")]),
        ["id"],
    )
    table.append_new(
        make_df(spark, DAILY_SCHEMA, [(0, day(0), "b"), (2, day(0), "c")]), ["id"]
    )
    assert values(table.read(), "text") == ["a", "b", "c"]

    assert len(table.read().inputFiles()) == 2
    table.compact()
    assert len(table.read().inputFiles()) == 1
    assert values(table.read(), "text") == ["a", "b", "c"]


def test_appends_keep_folder_count_bounded_and_bucket_spec_cannot_change(
    spark, tmp_path
):
    table = DatePartitionedTable(
        spark, str(tmp_path), DAILY_SCHEMA, "day", BucketSpec("text", 2)
    )
    for row_id in range(30):
        table.append_new(make_df(spark, DAILY_SCHEMA, [(row_id, day(0), "a")]), ["id"])
        assert len(*table.versions().values()) <= MAX_WRITE_FOLDERS
    assert values(table.read([day(0)]), "id") == list(range(30))
    with pytest.raises(GustlineError, match="other buckets"):
        DatePartitionedTable(spark, str(tmp_path), DAILY_SCHEMA, "day").merge(
            table.read(), by_id
        )


def test_scratch_removes_intermediate_tables_and_keeps_result(spark):
    with ScratchTables(spark) as scratch:
        intermediate_df = scratch.table(spark.range(3))
        result_df = scratch.result(intermediate_df.filter("id > 0"))
    assert not any(
        Path(uri.removeprefix("file:")).exists() for uri in intermediate_df.inputFiles()
    )
    assert values(result_df, "id") == [1, 2]
