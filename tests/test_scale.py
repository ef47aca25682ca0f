"""Test the query plan properties that keep jobs fast on large and skewed data."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gustline.errors import GustlineError
from gustline.operators import bronze, cities
from gustline.operators.keyed import join_null_safe, with_global_row_number
from gustline.queries import all_queries
from gustline.schemas import DATE, LONG, struct_of
from gustline.sources.inputs import InputTables
from gustline.sources.tables import DatePartitionedTable
from gustline.sources.workspace import materialize, shared_folder
from tests.rows import day, make_df, values
from tests.sessions import settings


@pytest.fixture
def explain(capsys):
    def get_query_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_query_plan


@pytest.fixture
def plan(spark, sample, explain):
    return lambda name: explain(all_queries()[name](spark, sample))


@pytest.mark.parametrize(
    "name", ["risk_scores", "weather_categories", "rescore_with_model"]
)
def test_scoring_avoids_shuffles_and_python_udfs(plan, name):
    assert not re.search("Exchange|Python|Arrow", plan(name))


def test_risk_level_filter_compiles_without_codegen_fallback(spark, sample):
    with settings(spark, {"codegen.fallback": "false"}):
        rescored = all_queries()["rescore_with_model"](spark, sample)
        assert rescored.filter("level_changed AND new_score > 20").count() > 0


@pytest.mark.parametrize(
    "name",
    ["flatten_bronze", "layer_summary", "archive_gaps", "risk_level_counts"],
)
def test_each_document_is_parsed_once(plan, name):
    assert plan(name).count("from_json(") == 1


def test_only_rejected_documents_are_reparsed(spark, sample, explain):
    query_plan = explain(
        bronze.rejected_files(bronze.inspect_files(InputTables(spark, sample).files()))
    )
    assert query_plan.count("ArrayType(DoubleType") == 7
    assert "Exchange" not in query_plan


@pytest.mark.parametrize(
    "name",
    [
        "latest_forecasts",
        "forecast_revisions",
        "forecast_at_cutoff",
        "silver_null_profile",
    ],
)
def test_hot_key_rows_are_reduced_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), 1, Partial", plan(name))


@pytest.mark.parametrize(
    "name, pushed, unread",
    [
        ("riskiest_cities", "IsNotNull(city_id)", "temperature_2m_max"),
        ("wettest_city_days", "GreaterThan(precipitation_sum,0.0)", "risk_score"),
        (
            "filter_selection",
            "GreaterThanOrEqual(forecast_date,2025-09-15)",
            "weather_code",
        ),
        (
            "best_delivery_window",
            "GreaterThanOrEqual(forecast_date,2025-10-15)",
            "risk_level",
        ),
        ("high_risk_spells", "In(risk_level, [Critique,Eleve])", "run_date"),
        ("forecast_revisions", "ReadSchema", "temperature_2m_min"),
    ],
)
def test_predicate_pushdown_and_column_pruning(plan, name, pushed, unread):
    query_plan = plan(name)
    assert pushed in query_plan and unread not in query_plan


def test_date_filter_prunes_partitions(spark, tmp_path, explain):
    schema = struct_of(id=LONG, day=DATE)
    table = DatePartitionedTable(spark, str(tmp_path), schema, "day")
    table.replace(make_df(spark, schema, [(1, day(0)), (2, day(1))]))
    filtered = table.read().filter(F.col("day") == day(1))
    assert re.search(r"PartitionFilters: .*2025-10-16", explain(filtered))


def test_joining_totals_on_hot_key_uses_skew_join(spark, explain):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, NULL, id) AS key"
    )
    skew_join_conf = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.coalescePartitions.initialPartitionNum": "64",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, skew_join_conf):
        joined = join_null_safe(df, df.groupBy("key").count(), ["key"])
        assert (
            sorted(row["count"] for row in joined.collect())
            == [1] * 40_000 + [20_000] * 20_000
        )
        assert "skew=true" in explain(joined, "simple")


def test_global_row_number_spans_multiple_partitions(spark):
    df = spark.range(999).selectExpr("id", "IF(id % 3 = 0, 0, id % 50) AS score")
    with settings(spark, {"adaptive.coalescePartitions.enabled": "false"}):
        numbered = with_global_row_number(df, [F.desc("score"), "id"], "place")
    assert len(numbered.inputFiles()) > 1
    expected = sorted(df.collect(), key=lambda row: (-row.score, row.id))
    assert values(numbered, "place", "id") == [
        (n, row.id) for n, row in enumerate(expected, 1)
    ]


def test_intermediate_results_are_written_to_shared_folder(spark):
    folder = shared_folder(spark).removeprefix("file:")
    assert all(folder in path for path in materialize(spark.range(3)).inputFiles())


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(GustlineError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
