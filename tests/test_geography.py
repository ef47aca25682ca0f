"""Test the spatial operators against brute-force, all-pairs reference implementations."""

import math
import random
import statistics
from collections import defaultdict

import pytest

from gustline.operators import fetch_points, geography, networks, outliers
from gustline.operators.proximity import (
    DENSE_THRESHOLD,
    get_city_points,
    build_neighbourhoods,
    build_clique_graph,
)
from gustline.schemas import CATALOG, CITIES
from tests.rows import TODAY, city, day, make_forecast_row, make_df, line, store, values

DAY_OFFSETS = (-1, 0, 1)


def haversine_km(a, b):
    lat_a = math.radians(a["lat"])
    lat_b = math.radians(b["lat"])
    delta_lng = math.radians(a["lng"] - b["lng"])
    lng_term = math.cos(lat_a) * math.cos(lat_b) * math.sin(delta_lng / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lng_term))
    )


def has_valid_coordinates(place):
    return abs(place["lat"]) <= 90 and abs(place["lng"]) <= 180


class GeoDataset:
    """Synthetic cities and forecasts covering spatial edge cases.

    A third of the cities share the same coordinates. The rest include a dense cluster,
    a long chain, and points near the antimeridian and the North Pole.
    """

    def __init__(self):
        rng = random.Random(7)
        coords = [(31.0, -7.0)] * 110
        coords += [(rng.gauss(31.1, 0.1), rng.gauss(-7.1, 0.1)) for _ in range(100)]
        coords += [
            (rng.uniform(-17.3, -17), 179.7 + n / 50 - 360 * (n > 15))
            for n in range(30)
        ]
        coords += [(rng.uniform(89.7, 90), rng.uniform(-180, 180)) for _ in range(25)]
        coords += [(90.0, 0.0), (90.5, 0.0), (-17.1, 180.1), (-60.0, 60.0)]
        populations = [None, 1_000_000, *range(100_000, 900_000, 20_000)]
        self.cities = [
            city(n, "", *coord, rng.choice(populations))
            for n, coord in enumerate(coords, -9)
        ]
        self.forecasts = [
            make_forecast_row(
                place["id"],
                offset,
                rng.choice([5.0, 40.0, 60.0, 90.0] if offset else [5.0, *[60.0] * 9]),
                temperature_2m_max=rng.choice(
                    [None, 17.0, 17.1, 25.0, 25.1, 25.1, 33.1]
                ),
            )
            for place in self.cities
            for offset in DAY_OFFSETS
            if rng.random() < 0.9
        ]
        chain = [city(1000 + n, "", 0.0, n * 0.08, 1_000_000 - n) for n in range(70)]
        self.cities += chain
        self.forecasts += [
            make_forecast_row(c["id"], d, 5.0 if d else 60.0)
            for c in chain
            for d in DAY_OFFSETS
        ]
        self.places = {
            place["id"]: place for place in self.cities if has_valid_coordinates(place)
        }

    def rows(self, predicate):
        """Return forecasts matching `predicate`, keyed by (city_id, forecast_date).

        Cities with invalid coordinates are excluded.
        """
        return {
            (row["city_id"], row["forecast_date"]): row
            for row in self.forecasts
            if row["city_id"] in self.places and predicate(row)
        }

    def around(self, place, date, rows, radius_km):
        """Return (metres, id, km, row) for rows on `date` within `radius_km`, nearest first."""
        candidates = (
            (haversine_km(place, self.places[i]), i, row)
            for (i, d), row in rows.items()
            if d == date
        )
        return sorted(
            (round(km * 1000), i, km, row)
            for km, i, row in candidates
            if km <= radius_km
        )


def is_high(row):
    return row["risk_score"] > 50


def is_calm(row):
    return row["risk_score"] <= 50


@pytest.fixture(scope="module")
def world():
    return GeoDataset()


@pytest.fixture(scope="module")
def tables(spark, world):
    return store(spark, world.forecasts, world.cities)


@pytest.fixture(params=[DENSE_THRESHOLD, 64], ids=["plain", "crowds split"])
def crowd_size(request):
    return request.param


def test_nearest_safe_city(world, tables, crowd_size):
    safe_rows, expected = world.rows(is_calm), []
    for city_id, date in world.rows(is_high):
        candidates = world.around(world.places[city_id], date, safe_rows, 50)
        nearest = [
            (i, metres / 1000, row["risk_score"])
            for metres, i, _, row in candidates[:1]
        ]
        expected.append((city_id, date, *(nearest[0] if nearest else [None] * 3)))
    assert values(
        geography.find_nearest_safe_city(*tables, crowd_size=crowd_size)
    ) == sorted(expected)


def test_small_town_risk(spark, world, tables, crowd_size):
    coords = [
        (31.0, -7.0),
        (31.2, -7.3),
        (31.7, -7.1),
        (-17.1, -180.0),
        (90.0, 77.0),
        (50.0, 50.0),
    ]
    towns = [
        line(n, "Town", id=None, lat=lat, lng=lng)
        for n, (lat, lng) in enumerate(coords * 2)
    ]
    excluded_rows = [line(50, "Stored", id=3), line(51, "Lost", id=None, lat=math.nan)]
    upcoming_rows = world.rows(lambda row: row["forecast_date"] >= TODAY)
    expected = []
    for town in towns:
        for date in (day(0), day(1)):
            if neighbours := world.around(town, date, upcoming_rows, 50)[:3]:
                scores = [row["risk_score"] for *_, row in neighbours]
                mean = statistics.fmean(
                    scores, [max(km, 1) ** -2 for _, _, km, _ in neighbours]
                )
                expected.append(
                    (
                        town["src_order"],
                        date,
                        "Town",
                        len(neighbours),
                        pytest.approx(mean),
                    )
                )
    catalog = make_df(spark, CATALOG, towns + excluded_rows)
    result = geography.estimate_small_town_risk(
        catalog, *tables, TODAY, crowd_size=crowd_size
    )
    assert values(result) == expected


def test_neighbour_outliers(world, tables, crowd_size):
    non_null_rows = world.rows(lambda row: row["temperature_2m_max"] is not None)
    expected = []
    for (city_id, date), row in non_null_rows.items():
        nearby = world.around(world.places[city_id], date, non_null_rows, 25)
        neighbours = [neighbour for _, i, _, neighbour in nearby if i != city_id]
        tenths = [
            round(neighbour["temperature_2m_max"] * 10) for neighbour in neighbours
        ]
        city_temp = row["temperature_2m_max"]
        if (
            len(tenths) >= 3
            and abs(round(city_temp * 10) - statistics.median(tenths)) > 80
        ):
            expected.append(
                (city_id, date, city_temp, len(tenths), statistics.median(tenths) / 10)
            )
    assert expected
    assert values(
        outliers.find_neighbour_outliers(*tables, crowd_size=crowd_size)
    ) == sorted(expected)


def test_storm_systems(world, tables, crowd_size):
    unvisited, expected = world.rows(is_high), []
    while unvisited:
        system = [unvisited.popitem()[0]]
        for city_id, date in system:
            nearby = world.around(world.places[city_id], date, unvisited, 20)
            adjacent = [(i, date) for _, i, *_ in nearby]
            adjacent += [
                (city_id, d) for d in map(day, DAY_OFFSETS) if abs((d - date).days) == 1
            ]
            system += [key for key in adjacent if unvisited.pop(key, None)]
        system_id = min((date, city_id) for city_id, date in system)
        expected += [
            (*key, *system_id, len(system), len({i for i, _ in system}))
            for key in system
        ]
    assert values(
        networks.find_storm_systems(*tables, crowd_size=crowd_size)
    ) == sorted(expected)


def test_storm_is_tracked_across_antimeridian(spark):
    cities = [
        city(1, "", 0, 179.8),
        city(2, "", 0, 179.95),
        city(3, "", 0, -179.9, None),
    ]
    high_risk_rows = [
        make_forecast_row(1, 0, 60.0),
        make_forecast_row(2, 0, 60.0),
        make_forecast_row(2, 1, 60.0),
        make_forecast_row(3, 1, 60.0),
    ]
    tables = store(
        spark,
        [*high_risk_rows, make_forecast_row(1, 1), make_forecast_row(9, 0, 60.0)],
        cities,
    )
    distance_km = haversine_km({"lat": 0, "lng": 179.875}, {"lat": 0, "lng": -179.975})
    assert values(
        networks.compute_storm_tracks(networks.find_storm_systems(*tables), tables[1])
    ) == [
        (day(0), 1, day(0), 2, 200_000, 0, pytest.approx(179.875), None),
        (
            day(0),
            1,
            day(1),
            2,
            100_000,
            0,
            pytest.approx(-179.975),
            pytest.approx(distance_km),
        ),
    ]


def test_safe_route_legs(world, tables, crowd_size):
    unvisited = world.rows(lambda row: is_calm(row) and row["forecast_date"] >= TODAY)
    frontier = {
        key: key[0]
        for key in unvisited
        if (world.places[key[0]]["population"] or 0) >= 10**6
    }
    expected, legs = [], 0
    while frontier:
        expected += [
            (*key, legs, depot) for key, depot in frontier.items() if unvisited.pop(key)
        ]
        candidate_depots = defaultdict(list)
        for (city_id, date), depot in frontier.items():
            for _, i, *_ in world.around(world.places[city_id], date, unvisited, 25):
                candidate_depots[i, date].append(depot)
        frontier, legs = {
            key: min(depots) for key, depots in candidate_depots.items()
        }, legs + 1
    assert legs > 30 and unvisited
    expected += [(*key, None, None) for key in unvisited]
    result = networks.compute_safe_route_legs(*tables, TODAY, crowd_size=crowd_size)
    assert values(result) == sorted(expected)


@pytest.mark.parametrize("cities_per_cube", [fetch_points.CITIES_PER_CUBE, 1])
def test_shared_fetch_points(world, tables, cities_per_cube):
    points, expected = [], []
    for place in sorted(
        world.places.values(), key=lambda p: (-(p["population"] or -1), p["id"])
    ):
        point = next(
            (point for point in points if haversine_km(place, point) <= 10), place
        )
        points += [place] if point is place else []
        expected.append(
            (place["id"], point["id"], round(haversine_km(place, point) * 1000) / 1000)
        )
    result = fetch_points.assign_fetch_points(
        tables[1], cities_per_cube=cities_per_cube
    )
    assert values(result) == sorted(expected)


def test_dense_cluster_avoids_quadratic_row_count(spark):
    rng = random.Random(3)
    dense_cities = [
        city(n, "", rng.gauss(31, 0.02), rng.gauss(-7, 0.02)) for n in range(5000)
    ]
    neighbourhoods = build_neighbourhoods(
        get_city_points(make_df(spark, CITIES.schema, dense_cities)), 25
    )
    assert neighbourhoods.reach.count() < 10 * len(dense_cities)


def test_storm_edges_scale_with_area_not_city_count(spark):
    rng = random.Random(3)
    dense_cities = [
        city(n, "", rng.uniform(31, 31.5), rng.uniform(-7, -6.5)) for n in range(8000)
    ]
    points = get_city_points(make_df(spark, CITIES.schema, dense_cities))
    members, edges = build_clique_graph(points, 20, "population")
    clique_count = members.select("node").distinct().count()
    assert (
        clique_count < 60
        and edges.distinct().count() == edges.count() < clique_count**2 / 2
    )


def test_disjoint_dense_clusters_are_resolved_in_one_pass(spark, monkeypatch):
    rng = random.Random(4)
    original_decide = fetch_points._decide
    calls = []
    monkeypatch.setattr(
        fetch_points, "_decide", lambda *args: calls.append(1) or original_decide(*args)
    )
    coords = [
        (31 + cluster // 4 * 0.4, -7 + cluster % 4 * 0.4)
        for cluster in range(16)
        for _ in range(1100)
    ]
    cities = [
        city(n, "", rng.gauss(lat, 0.005), rng.gauss(lng, 0.005), 900_000 - n)
        for n, (lat, lng) in enumerate(coords)
    ]
    result = fetch_points.assign_fetch_points(make_df(spark, CITIES.schema, cities))
    assert values(result.select("point_id").distinct(), "point_id") == list(
        range(0, 17_600, 1100)
    )
    assert len(calls) == 1
