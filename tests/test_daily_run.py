import json
import shutil
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from gustline import cli, schemas
from gustline.sources.archive import export_archive_tree
from gustline.sources.catalog import write_catalog
from tests.rows import (
    NOON,
    TODAY,
    city,
    day,
    make_document,
    file,
    make_forecast_row,
    make_df,
    line,
    reply,
    table,
    values,
)

CATALOG = [line(1, "First"), line(2, "Second"), line(3, "Third")]


def test_cli_end_to_end_from_import_to_reports(spark, tmp_path, capsys):
    def run_cli(command, *args):
        exit_code = cli.main([command, "--lake", f"{tmp_path}/lake", *map(str, args)])
        assert exit_code == 0
        return capsys.readouterr().out

    write_catalog(make_df(spark, schemas.CATALOG, CATALOG), f"{tmp_path}/catalog")
    export_archive_tree(
        make_df(spark, schemas.ARCHIVE_FILES, [file(2, -1)]), f"{tmp_path}/old"
    )
    pq.write_table(
        table(schemas.SERVICE_RESPONSES, [reply(1, 1)]), tmp_path / "replies.parquet"
    )
    (tmp_path / "model.json").write_text('{"wind_ramp": {"low": 0, "high": 20}}')
    daily_args = (
        "--as-of",
        TODAY,
        "--load-time",
        NOON,
        "--replies",
        tmp_path / "replies.parquet",
    )

    assert json.loads(run_cli("import", "--archive", tmp_path / "old/bronze")) == {
        "documents": 1
    }
    model_args = ("--model", tmp_path / "model.json")
    report = run_cli(
        "daily", "--catalog", tmp_path / "catalog", *model_args, *daily_args
    )
    assert json.loads(report)["gold"] == {"rows": 3, "past_rows": 1, "Eleve": 3}
    assert "|Second    |74.0" in run_cli("report", "riskiest_cities")

    run_cli(
        "sql",
        "SELECT DISTINCT city_ascii FROM serving_view",
        "--output",
        tmp_path / "names",
    )
    assert values(spark.read.parquet(f"{tmp_path}/names"), "city_ascii") == [
        "First",
        "Second",
    ]
    count_query = "SELECT f.date, count(*) FROM forecasts f GROUP BY f.date, f.days_ahead ORDER BY 1"
    assert f"|{TODAY}|2 " in run_cli("sql", count_query)
    row_counts = json.loads(
        run_cli("dashboard", "--output", tmp_path / "dashboard", "--city", "First")
    )
    assert (row_counts["serving_view"], row_counts["risk_heatmap_cells"]) == (3, 2)
    date_args = ("--first-day", day(-1), "--last-day", TODAY)
    assert json.loads(
        run_cli("replay", "--output", tmp_path / "replay", *date_args)
    ) == {"rows": 4}
    assert json.loads(run_cli("refresh", "--output", tmp_path / "newest")) == {
        "new_files": 2
    }


def test_cli_runs_predefined_query(spark, sample, capsys):
    assert cli.main(["query", "global_summary", "--tables", sample]) == 0
    assert "nombre_villes" in capsys.readouterr().out


def test_cli_returns_nonzero_exit_code_on_failure(spark, tmp_path):
    assert cli.main(["report", "global_summary", "--lake", str(tmp_path)]) == 1
