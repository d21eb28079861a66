"""A small set of input tables covering edge cases.

All data is synthetic, including the corrupt response bodies. The tables satisfy their key and
required-column constraints but little else: they contain infinities, timestamps a microsecond
off a boundary, dates before 1970 and across DST changes, the poles, longitude 180, and extreme IDs.
"""

from __future__ import annotations

import json
import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from stationflow import schemas
from stationflow.schemas import GUST, MEASURES, PRESSURE, TEMPERATURE, WIND
from stationflow.spans import utc
from tests.builders import (
    MIDNIGHT,
    make_arrow_table,
    document,
    minute,
    response,
    make_station,
)

MICROSECOND = timedelta(microseconds=1)
EDGE_CASE_NUMBERS = [
    None,
    None,
    math.nan,
    math.inf,
    -math.inf,
    -9999.0,
    9999.0,
    0.0,
    -273.15,
]
LARGE_ID = 2**62

STATIONS = [
    make_station(-7, 5.0, 52.0, "0A"),
    make_station(1, 5.18, 52.1, "01234"),
    make_station(2, 5.1800001, 52.1, ""),
    make_station(3, 5.1814, 52.1, ""),
    make_station(4, 5.1828, 52.1, None),
    make_station(5, 5.4, 52.2, "0A "),
    make_station(6, 179.9999, -17.0, "0A"),
    make_station(7, -179.9999, -17.0, "zoë"),
    make_station(8, -179.8, -17.1, "ZOË"),
    make_station(9, 10.0, 90.0, None),
    make_station(10, -120.0, 89.9, "pole"),
    make_station(11, 200.0, 52.0, "pole"),
    make_station(12, 0.0, 0.0, "null island"),
    make_station(13, 40.0, -95.0, "silent"),
    make_station(15, math.nan, 52.1, "null island"),
    make_station(16, 5.18, -math.inf, "silent"),
    make_station(LARGE_ID, 5.3, 52.0, "far id"),
]
REPORTING_STATION_IDS = [
    row["location_id"] for row in STATIONS if row["station_code"] != "silent"
]


def _make_measure_values(rng: random.Random) -> dict:
    typical = {name: float(rng.randint(-4, 8)) for name in MEASURES}
    typical |= {
        "dd_10": rng.choice([0.0, 10.0, 15.0, 170.0, 345.0, 350.0, 360.0]),
        WIND: round(rng.weibullvariate(7, 2), 1),
        GUST: rng.choice([3.0, 8.0, 19.9, 20.0, 25.0, 90.0, 90.1]),
        PRESSURE: rng.choice([1000.0, 1003.0, 1003.5, 880.0]),
    }
    return {
        k: rng.choice(EDGE_CASE_NUMBERS) if rng.random() < 0.06 else v
        for k, v in typical.items()
    }


def _make_timestamps(rng: random.Random) -> set:
    """Generate three days of timestamps with gaps, plus short runs at calendar edge cases."""
    hours = [
        hour for hour in range(-12, 66) if rng.random() < 0.9 and not 20 <= hour < 25
    ]
    timestamps = {minute(60 * hour + 10 * slot) for hour in hours for slot in range(6)}
    for start in (
        "2025-01-15T05:00",
        "2025-01-20T05:00",
        "2025-01-31T23:00",
        "2025-03-09T04:00",
    ):
        timestamps |= {
            utc(start) + timedelta(minutes=10 * n) for n in range(rng.randint(0, 20))
        }
    offsets = [
        MICROSECOND,
        -MICROSECOND,
        timedelta(minutes=3),
        timedelta(days=1),
        timedelta(hours=3),
    ]
    return timestamps | {
        ts + rng.choice(offsets) for ts in rng.sample(sorted(timestamps), 40)
    }


def _make_readings(rng: random.Random) -> list[dict]:
    delays = [timedelta(hours=n) for n in (0, 1, 30, 24 * 28, 24 * 31, 24 * 31 + 1)]
    rows = []
    for location_id in REPORTING_STATION_IDS:
        timestamps = _make_timestamps(rng)
        if location_id == 1:
            timestamps |= {minute(rng.uniform(50, 130)) for _ in range(1500)}
        for index, timestamp in enumerate(sorted(timestamps)):
            row = {
                "observed_at": timestamp,
                "location_id": location_id,
                **_make_measure_values(rng),
            }
            row["inserted_at"] = (
                None if rng.random() < 0.1 else timestamp + rng.choice(delays)
            )
            if index % 50 < 9 + index // 50 % 9:
                row[TEMPERATURE] = float(index // 50 % 2)
            if location_id == 4:
                row[WIND] = 3.3
            rows.append(row)
    before_epoch = [
        utc("1969-12-31T22:00") + timedelta(minutes=7 * n) - MICROSECOND
        for n in range(40)
    ]
    return rows + [
        {"observed_at": ts, "location_id": 14, **_make_measure_values(rng)}
        for ts in before_epoch
    ]


def _make_staged_readings(rng: random.Random, readings: list[dict]) -> list[dict]:
    rows = []
    existing_readings = rng.sample(readings, 150)
    for batch_id in (-(2**63), -1, 0, 5, 6, LARGE_ID, LARGE_ID + 1, 2**63 - 1):
        received_at = minute(rng.uniform(0, 5000))
        for pos in [*range(-70, 130), 65535, 65536, 2**31 - 1]:
            row = dict(rng.choice(existing_readings))
            if rng.random() < 0.5:
                row |= {
                    "observed_at": minute(
                        rng.choice([-3000, 9000]) + 10 * rng.randint(0, 9)
                    ),
                    "location_id": rng.choice([1, 1, 1, 2, LARGE_ID, 404]),
                }
            if rng.random() < 0.4:
                row[rng.choice(MEASURES)] = rng.choice([*EDGE_CASE_NUMBERS, 2.5])
            row |= {
                name: None
                for name in ("observed_at", "location_id")
                if rng.random() < 0.02
            }
            row |= {"batch_id": batch_id, "pos": pos, "received_at": received_at}
            rows += [row] * rng.choice([1, 1, 1, 3])
    return rows


def _make_response_bodies(rng: random.Random) -> list:
    values = [
        None,
        "",
        "true",
        "4,5",
        "2.5d",
        "0x1p2",
        "1_0",
        "−1",
        [2],
        {},
        "[2]",
        ".",
    ]
    values += [
        True,
        False,
        " 3.5\n",
        "+.5",
        "5.",
        "1E2",
        "-NaN",
        "iNf",
        "-Infinity",
        10**30,
    ]
    times = [
        "2025-02-17 03:00:00",
        "2025-02-17T03:00:00.000001+05:45",
        "2025-03-09T02:30:00",
    ]
    times += [
        "2025-02-30T00:00:00Z",
        "2025-02-17T24:00:00Z",
        "2025-02-17T03:00Z",
        "12:30",
        None,
    ]
    times += [
        "2025-02-17T03:00:00Z\n",
        "2025-02-17T03:00:00.1234567Z",
        1.5,
        ["2025-02-17"],
    ]
    valid = json.dumps(document())
    bodies = [
        document(
            range(len(values)), dd_10=values, t_dryb_10=values[::-1], **{"é.x": values}
        ),
        document(times, extra=list(range(len(times))), DD_10=["a"] * len(times)),
        document(times[:3], x="7.5", y=True, dd_10=["nan", True, "1e-3"]),
        document([], x=8.0, short=[]),
        document(x=0.0, y=-0.0, code="zero"),
        document(x=9.0, code=None),
        document(x=9.0, code="named later"),
        document(x=9.5, code=1234),
        document(x=9.75, code=""),
        document(x="inf"),
        document(x=None, dd_10=[1, "bad", 3]),
        document(dd_10=[1], tx_dryb_10=[1, 2, 3, 4], note="text", longer=[1] * 9),
        document(dd_10=None, ff_10m_10="[1, 2, 3]", fx_10m_10={}, t_dryb_10=[]),
        document() | {"domain": 5},
        document() | {"ranges": [1]},
        document() | {"ranges": {"dd_10": [1, 2, 3], "bare": None}},
        json.dumps(document(x=11.0), indent=2) + "\n",
        *[
            valid + "x",
            valid + valid,
            valid + "}",
            f"[{valid}]",
            valid[:-1],
            valid.replace('"', "'"),
        ],
        *["{}", "", " ", "null", '"text"', "7", "<html>", None],
    ]
    for _ in range(40):
        x = rng.choice([5.18, 5.18, 5.19, 6.0])
        code = rng.choice(["01234", "01234", "other"])
        minutes = [10 * rng.randint(-150, 500) for _ in range(20)]
        bodies.append(
            document(minutes, x=x, code=code, dd_10=list(range(20)), value=rng.random())
        )
    return bodies


def _make_requests_and_responses(rng: random.Random) -> tuple[list[dict], list[dict]]:
    responses = [
        response(
            100 + n, body, request_id=900 - n, received_at=minute(rng.randint(0, 3000))
        )
        for n, body in enumerate(_make_response_bodies(rng))
    ]
    target_id = responses[-1]["response_id"]
    for request_id, n_redirects in ((1, 1), (2, 19), (3, 20), (4, 21), (5, 40)):
        chain = [*range(1000 * request_id, 1000 * request_id + n_redirects), target_id]
        responses += [
            response(src, None, 302, redirect_id=dst)
            for src, dst in zip(chain, chain[1:])
        ]
        responses[-n_redirects]["request_id"] = request_id
    responses += [
        response(-1, None, 308, request_id=6, redirect_id=-1),
        response(-2, "moved", 301, request_id=7, redirect_id=404_404),
        response(-3, document(), 304, request_id=8, redirect_id=target_id),
        response(-4, document(), None, request_id=9),
        response(LARGE_ID, document(x=12.0), 200, request_id=9),
        response(-5, document(x=13.0), 299, request_id=10, redirect_id=target_id),
    ]
    start = f"{MIDNIGHT:%Y-%m-%dT%H:%M:%SZ}"
    requests = [
        (n, rng.choice(["01234", " 01234", "é/?"]), start) for n in range(1, 12)
    ]
    requests += [
        (n, rng.choice(["01234", "0A", "0A", "", None]), start) for n in range(820, 901)
    ]
    starts = [
        None,
        "",
        start + " ",
        start + "\n",
        start.lower(),
        "2025-02-30T00:00:00Z",
    ]
    starts += ["2025-2-17T00:00:00Z", "2025-03-08T02:30:00Z", "2024-02-28T23:59:59Z"]
    requests += [(2000 + n, "0A", text) for n, text in enumerate(starts)]
    return [
        dict(zip(schemas.REQUESTS.names, (*request, MIDNIGHT))) for request in requests
    ], responses


def _make_turbines() -> list[dict]:
    rows = [
        (1, 1, 1, 5.18, 52.1, 100.0, 2000.0),
        (2, 1, 1, 5.3, 52.15, None, 3000.0),
        (3, 1, 2, 180.0, -17.01, math.nan, 0.0),
        (4, 2, None, -60.0, -70.0, 80.0, math.inf),
        (5, None, 5, 77.0, 89.99, -5.0, 900.0),
        (6, 2, 404, math.nan, 1.0, 80.0, None),
        (7, 3, LARGE_ID, None, None, 80.0, math.nan),
    ]
    return [dict(zip(schemas.TURBINES.names, row)) for row in rows]


def _make_jittered_timestamp(rng: random.Random):
    offset = rng.choice(
        [0 * MICROSECOND, MICROSECOND, -MICROSECOND, timedelta(minutes=4)]
    )
    return None if rng.random() < 0.02 else minute(10 * rng.randint(-80, 420)) + offset


def _make_turbine_output(rng: random.Random) -> list[dict]:
    states = ["running"] * 6 + [" RUNNING ", "running\t", "stopped", None]
    return [
        {
            "turbine_id": rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7, 404]),
            "measured_at": _make_jittered_timestamp(rng),
            "power_kw": rng.choice([*EDGE_CASE_NUMBERS[:5], *[-5.0, 500.0, 800.0] * 9]),
            "run_state": rng.choice(states),
        }
        for _ in range(4000)
    ]


def _make_meter_readings(rng: random.Random) -> list[dict]:
    return [
        {
            "meter_id": rng.choice([1, 1, 2, LARGE_ID]),
            "location_id": rng.choice([1, 1, 2, 404, None]),
            "period_start": _make_jittered_timestamp(rng),
            "usage_kwh": rng.choice([*EDGE_CASE_NUMBERS[:5], *[-0.5, 1.0, 2.5] * 9]),
        }
        for _ in range(3000)
    ]


def _make_weather_forecasts(rng: random.Random) -> list[dict]:
    lead_times = [
        -MICROSECOND,
        timedelta(0),
        timedelta(hours=6) - MICROSECOND,
        timedelta(hours=6),
        timedelta(days=2),
    ]
    forecasts = {}
    for _ in range(1000):
        valid_at = _make_jittered_timestamp(rng) or MIDNIGHT
        key = (
            rng.choice([1, 1, 2, LARGE_ID, 404]),
            valid_at - rng.choice(lead_times),
            valid_at,
        )
        values = [
            rng.choice([*EDGE_CASE_NUMBERS, *[typical] * 9])
            for typical in (6.5, 1010.0, 4.0)
        ]
        forecasts[key] = dict(zip(schemas.WEATHER_FORECASTS.names, [*key, *values]))
    return [*forecasts.values(), *rng.sample(list(forecasts.values()), 100)]


def _make_refresh_calls() -> list[dict]:
    rows = [
        (9, minute(100), None, None),
        (1, minute(900), minute(30), minute(600) - MICROSECOND),
        (3, minute(2000), minute(300), None),
        (2, minute(2000), None, minute(420)),
        (4, minute(5000), minute(60) + MICROSECOND, minute(180) - MICROSECOND),
        (5, minute(5000), minute(900), minute(0)),
        (6, minute(90_000), minute(1500), minute(1560)),
        (7, minute(90_000), utc("2100-01-01"), None),
    ]
    return [dict(zip(schemas.REFRESH_CALLS.names, row)) for row in rows]


def _make_limits() -> list[dict]:
    rows = [
        ("dd_10", "degree", 0.0, 360.0, math.inf),
        (WIND, "m/s", 0.0, 60.0, 10.0),
        (GUST, "m/s", None, 90.0, math.nan),
        (PRESSURE, "hPa", 880.0, math.nan, 3.0),
        (TEMPERATURE, "°C", math.nan, 55.0, 0.0),
        ("TN_DRYB_10", "°C", 0.0, 1.0, 1.0),
        ("tx_dryb_10", None, -math.inf, math.inf, None),
    ]
    return [dict(zip(schemas.MEASURE_LIMITS.names, row)) for row in rows]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    readings = _make_readings(rng)
    requests, responses = _make_requests_and_responses(rng)
    tables = {
        "requests": requests,
        "responses": responses,
        "locations": [*STATIONS, make_station(14, -70.0, -33.0, "old")],
        "readings": readings,
        "staged_readings": _make_staged_readings(rng, readings),
        "refresh_calls": _make_refresh_calls(),
        "measure_limits": _make_limits(),
        "turbines": _make_turbines(),
        "turbine_output": _make_turbine_output(rng),
        "meter_readings": _make_meter_readings(rng),
        "weather_forecasts": _make_weather_forecasts(rng),
    }
    for name, rows in tables.items():
        table = make_arrow_table(
            getattr(schemas, name.upper()), rng.sample(rows, len(rows))
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
