"""Six small input tables full of edge cases. All values, including invalid ones, are synthetic.

The data is skewed: one city holds a third of the history, files and responses. City coordinates
cover the antimeridian, a pole, duplicate locations and out-of-range values.
"""

import math
import random
from datetime import datetime, time, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from gustline import schemas
from tests import rows

SCHEMAS = {
    "city_catalog": schemas.CATALOG,
    "service_replies": schemas.SERVICE_RESPONSES,
    "weather_files": schemas.ARCHIVE_FILES,
    "forecast_history": schemas.HISTORY,
    "stored_cities": schemas.CITIES.schema,
    "stored_forecasts": schemas.FORECASTS.schema,
}

HOT_CITY_ID = 7_000_000_000
CITY_IDS = [
    -5,
    0,
    *range(HOT_CITY_ID, HOT_CITY_ID + 8),
    -(2**63),
    2**63 - 1,
    *range(HOT_CITY_ID + 10, HOT_CITY_ID + 38),
]
CITY_NAMES = [
    "",
    " Lead",
    "Trail ",
    'Say "hi"',
    "A, B",
    "Two\nlines",
    "Back\\slash",
    "Éa",
    "ea",
    "Ea",
]
CITY_NAMES += ["\U0001d538" * 100, "\uff21", "null", "#hash", "Carriage\r\nreturn"]
RESPONSE_OUTCOMES = [200, 200, 200, 304, 500, None, "timeout", "connection", "other"]
CLUSTER_CENTRES = [(31.0, -7.0), (31.0, -7.0), (-17.0, 180.0), (89.85, 0.0)]


def _generate_measures(chance: random.Random, edge_values: list) -> dict:
    def sample_measure(low: float, high: float):
        if chance.random() < 0.04:
            return chance.choice(edge_values)
        return round(chance.uniform(low, high), 1)

    return {
        "temperature_2m_max": sample_measure(15, 47),
        "temperature_2m_min": sample_measure(0, 22),
        "precipitation_sum": chance.choice([0.0, sample_measure(-2, 40)]),
        "precipitation_probability_max": chance.choice(
            [None, -1, 0, 9, 10, 55, 90, 100, 101]
        ),
        "wind_speed_10m_max": sample_measure(-3, 50),
        "wind_gusts_10m_max": sample_measure(5, 95),
        "weather_code": chance.choice([None, -1, 0, 3, 45, 58, 61, 80, 95, 97]),
    }


def _generate_coordinates(chance: random.Random) -> tuple[float, float]:
    lat, lng = chance.choice(CLUSTER_CENTRES)
    if chance.random() < 0.85:
        lng += chance.uniform(-180, 180) if lat > 80 else chance.uniform(-0.25, 0.25)
        lat += chance.uniform(-0.15, 0.15)
    return lat, lng - 360 if lng > 180 else lng


def _generate_catalog(chance: random.Random) -> list[dict]:
    names = CITY_NAMES + [f"Town {n}" for n in range(len(CITY_IDS))]
    records = [{"name": name, "id": city_id} for name, city_id in zip(names, CITY_IDS)]
    records += [
        {"name": f"Village {n}", "id": n or None, "population": 900.0}
        for n in range(12)
    ]
    for record in records:
        record["lat"], record["lng"] = _generate_coordinates(chance)
    records += [
        {"name": None, "id": 101},
        {"name": None, "id": 102},
        {"name": "No id", "id": None},
        {"name": "No id either", "id": None},
        {"name": "Second name", "id": CITY_IDS[20]},
        {"name": "Village 3", "id": 103},
        {"name": "x" * 101, "id": 104},
        {"name": "Nowhere", "id": 105, "lat": math.nan, "lng": None},
        {"name": "Nowhere", "id": 105, "lat": math.nan, "lng": None},
        {"name": "Off the map", "id": 106, "lat": math.inf, "lng": 999.9999995},
        {
            "name": "Half",
            "id": 107,
            "lat": -0.0000005,
            "lng": 1.0000015,
            "population": 80_000.5,
        },
        {"name": "Crowded", "id": 108, "population": 2_147_483_647.5},
        {"name": "Endless", "id": 109, "population": math.inf},
        {"name": "Uncounted", "id": 110, "population": math.nan},
        {"name": "Uncounted", "id": 111},
        {"name": "Borderline", "id": 112, "population": 80_000.0},
        {"name": "Abroad", "id": 113, "country": "morocco"},
        {"name": "Stateless", "id": 114, "country": None},
        *[records[5]] * 30,
    ]
    return [rows.line(3 * index - 7, **record) for index, record in enumerate(records)]


def _generate_document(chance: random.Random, issue_day: int) -> str:
    edge_values = [None, 9999.9, 12.35, -0.05, 999.95]
    days = [_generate_measures(chance, edge_values) for _ in range(chance.randrange(9))]
    arrays = {
        name: [values[name] for values in days] for name in schemas.MEASURE_COLUMNS
    }
    if chance.random() < 0.2:
        arrays |= chance.choice(
            [
                {"time": [str(rows.day(issue_day))] * len(days)},
                {"time": ["2025-02-30"] * len(days)},
                {"time": "soon"},
                {"weather_code": None},
                {"weather_code": [40_000] * len(days)},
                {"weather_code": [1.5] * len(days)},
                {"precipitation_sum": ["3"] * len(days)},
                {"precipitation_sum": [0] * (len(days) + 1)},
            ]
        )
    body = rows.make_document(issue_day - chance.randrange(2), len(days), **arrays)
    malformed_bodies = ["", "[]", "{}", body[:-9], body + "}"]
    return chance.choice(malformed_bodies) if chance.random() < 0.08 else body


def _generate_files(chance: random.Random) -> list[dict]:
    specs = [
        (i, issue_day, "bronze")
        for i in [*CITY_IDS, 999]
        for issue_day in range(-11, 2)
    ]
    specs = chance.sample(specs, 330) + [
        (HOT_CITY_ID, -(n % 5), f"bronze/w{n}") for n in range(165)
    ]
    files = [
        rows.file(
            city_id,
            issue_day,
            _generate_document(chance, issue_day),
            folder,
            modified_at=rows.NOON
            + timedelta(days=issue_day + chance.choice([0, 0, 0, 6])),
        )
        for city_id, issue_day, folder in specs
    ]
    names = ["weather_007_2025-10-15.json", "weather_1_2025-13-01.json"]
    names += ["weather_1_2025-10-15.JSON"]
    names += [
        f"weather_{2**63}_2025-10-15.json",
        "weather_0_2025-10-15.json/notes.json",
    ]
    extreme_dates_body = rows.make_document(
        days=3, time=["0001-01-01", "1582-10-10", "9999-12-31"]
    )
    files.append(rows.file(0, body=extreme_dates_body, folder="bronze/far"))
    return files + [rows.file(0, file_path=f"bronze/odd/{name}") for name in names]


def _generate_responses(chance: random.Random) -> list[dict]:
    responses = []
    for city_id in [*CITY_IDS[:-2], 7, *[HOT_CITY_ID] * 20]:
        for offset in (-2, -1, 0):
            start = chance.choice([time(5, 9, 30), time(23, 58), time(0, 0, 20)])
            requested_at = datetime.combine(rows.day(offset), start)
            for _ in range(chance.randrange(5)):
                outcome = chance.choice(RESPONSE_OUTCOMES)
                body = (
                    _generate_document(chance, offset)
                    if outcome in (200, 304)
                    else None
                )
                elapsed_ms = chance.randrange(999)
                overrides = {
                    "requested_at": requested_at,
                    "body": body,
                    "elapsed_ms": elapsed_ms,
                }
                responses.append(
                    rows.reply(-len(responses), city_id, outcome, **overrides)
                )
                requested_at += timedelta(
                    seconds=chance.choice([0, 2, 59.999, 60, 60.001])
                )
    midnight = datetime.combine(rows.day(-1), time())
    for index, outcome in enumerate(
        ["timeout", "timeout", 429, 429, "timeout", "timeout"]
    ):
        responses.append(
            rows.reply(index - 5000, CITY_IDS[4], outcome, requested_at=midnight)
        )
    return responses + chance.sample(responses, 60)


def _generate_history(chance: random.Random) -> list[dict]:
    fetches = [
        (city_id, issue_day)
        for city_id in [*CITY_IDS[:9], 999]
        for issue_day in range(-26, -12)
    ]
    fetches = chance.choices(fetches, k=160) + [
        (HOT_CITY_ID, -18 - n % 3) for n in range(80)
    ]
    history = []
    for fetch_id, (city_id, issue_day) in enumerate(fetches):
        fetch_time = chance.choice(
            [time(5, 30), time(5, 30, 0, 1), time(5, 31), time(0, 0), time(23, 0)]
        )
        for lead in range(chance.choice([-1, 0, 0, 0, 1]), chance.choice([7, 7, 10])):
            measures = _generate_measures(
                chance, [None, math.nan, math.inf, -math.inf, 9999.9]
            )
            fetched_at = datetime.combine(rows.day(issue_day), fetch_time)
            row = rows.make_history_row(
                fetch_id, city_id, issue_day, issue_day + lead, fetched_at=fetched_at
            )
            history.append(row | measures)
    return history + chance.sample(history, 200)


def _generate_cities(chance: random.Random) -> list[dict]:
    populations = [None, 0, 90_000, 90_000, 150_000, 150_001, 1_000_000, 2_000_000_000]
    names = CITY_NAMES + [""] * 15
    cities = [
        rows.city(
            i,
            chance.choice(names),
            *_generate_coordinates(chance),
            chance.choice(populations),
        )
        for i in CITY_IDS[:-4]
    ]
    return [
        *cities,
        rows.city(200, lat=90.000001),
        rows.city(201, lng=-353),
        rows.city(202),
    ]


def _generate_forecasts(chance: random.Random) -> list[dict]:
    forecasts = []
    for city_id in [*CITY_IDS[:-3], 200, 201]:
        for offset in chance.sample(range(-32, 6), 33):
            random_score = round(chance.uniform(0, 80), 1)
            score = chance.choice([0.0, 10.2, 10.3, 50.0, 50.1, 100.0, random_score])
            overrides = _generate_measures(chance, [None]) | {
                "id": 7 * len(forecasts),
                "days_ahead": chance.choice([None, 0, 0, 1]),
                "day_of_week": chance.choice([None, "", "Monday "]),
                "run_date": datetime(2025, 10, 14)
                - timedelta(microseconds=city_id % 3),
            }
            if city_id % 9 == 0:
                overrides["temperature_2m_max"] = None
            if chance.random() < 0.05:
                overrides["risk_level"] = chance.choice(["eleve", "Élevé", "Critique"])
            forecasts.append(
                rows.make_forecast_row(city_id, offset, score, **overrides)
            )
    return forecasts


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of each table, in random order."""
    chance = random.Random(seed)
    builders = (
        _generate_catalog,
        _generate_responses,
        _generate_files,
        _generate_history,
        _generate_cities,
        _generate_forecasts,
    )
    tables = {name: builder(chance) for name, builder in zip(SCHEMAS, builders)}
    return {
        name: chance.sample(records, len(records)) for name, records in tables.items()
    }


def write(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all six tables to `folder`. Any missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            rows.table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
