import math

import pytest

from gustline.errors import MissingDataError
from gustline.operators import cities
from gustline.schemas import CATALOG
from gustline.sources.catalog import read_catalog
from tests.rows import make_df, line, values
from tests.sessions import settings

HEADER = (
    "id,population,city_ascii,city,lat,lng,country,iso2,iso3,admin_name,capital,unused"
)


def make_csv_line(city_id, population, name):
    return f'"{city_id}","{population}","{name}","x","31.0","-7.0","Morocco","MA","MAR","R","",1'


def test_population_must_be_strictly_above_the_threshold(spark):
    populations = [80_000.0, 80_001.0, None, math.nan]
    catalog = make_df(
        spark,
        CATALOG,
        [line(n, f"C{n}", population=p) for n, p in enumerate(populations)],
    )
    assert values(cities.select_cities(catalog), "id") == [1]
    assert values(cities.select_cities(catalog, threshold=0), "id") == [0, 1]
    assert values(cities.select_cities(catalog, country="morocco"), "id") == []


def test_deduplicates_by_name_before_filtering_by_population(spark):
    rows = [
        line(2, "Twin"),
        line(1, "Twin", population=10.0),
        line(3, "twin"),
        line(4, "twin"),
    ]
    catalog = make_df(spark, CATALOG, rows)
    assert values(cities.select_cities(catalog), "id") == [3]
    assert values(
        cities.find_shadowed_cities(catalog), "id", "first_id", "name_selected"
    ) == [
        (2, 1, False),
        (4, 3, True),
    ]


@pytest.mark.parametrize("file_count, line_end", [(1, "\r\n"), (7, "\n")])
def test_preserves_row_order_regardless_of_file_count(
    spark, tmp_path, file_count, line_end
):
    lines = [
        make_csv_line(n, "3950000.0" if n % 3 else "", f'Name, ""{n % 5}""')
        for n in range(28)
    ]
    chunk_size = len(lines) // file_count
    for index in range(file_count):
        text = line_end.join(
            [HEADER, *lines[index * chunk_size : (index + 1) * chunk_size]]
        )
        (tmp_path / f"part é {index}.csv").write_bytes(text.encode())

    catalog = read_catalog(spark, str(tmp_path))
    assert catalog.schema.simpleString() == CATALOG.simpleString()
    src_orders, ids = zip(*values(catalog, "src_order", "id"))
    assert len(set(src_orders)) == 28 and ids == tuple(range(28))
    assert values(cities.select_cities(catalog), "id", "city_ascii") == [
        (n, f'Name, "{n}"') for n in (1, 2, 4)
    ]


def test_splits_large_file_across_partitions_and_preserves_row_order(spark, tmp_path):
    for name, ids in [("a.csv", range(300)), ("b.csv", range(300, 420))]:
        (tmp_path / name).write_text(
            "\n".join([HEADER, *(make_csv_line(n, 1, "A") for n in ids)])
        )
    with settings(
        spark, {"files.maxPartitionBytes": "3000", "files.openCostInBytes": "0"}
    ):
        catalog = read_catalog(spark, str(tmp_path), line_breaks_in_values=False)
        rows = values(catalog.selectExpr("src_order", "id", "spark_partition_id()"))
    src_orders, ids, partition_ids = zip(*rows)
    assert (
        len(set(partition_ids)) > 5
        and len(set(src_orders)) == 420
        and ids == tuple(range(420))
    )


def test_raises_on_missing_catalog_missing_column_or_invalid_number(spark, tmp_path):
    path = tmp_path / "catalog.csv"
    with pytest.raises(MissingDataError, match="no city catalog"):
        read_catalog(spark, str(path))
    path.write_text(HEADER.replace("lng", "longitude"))
    with pytest.raises(MissingDataError, match="lng"):
        read_catalog(spark, str(path))
    path.write_text(f"{HEADER}\n{make_csv_line(1, 'many', 'A')}")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        read_catalog(spark, str(path)).collect()
