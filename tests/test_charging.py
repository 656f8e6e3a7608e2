import datetime as dt
import random

import pytest

from helpers import SAMPLE_SCHEMA, T0
from session_oracle import simulate
from socwatch.operators import charging
from socwatch.operators import sessions as sx


def series(seed):
    """Made-up samples of three devices with runs of both directions, repeats and silences."""
    chance, rows = random.Random(seed), []
    for device in "abc":
        t, soc = T0, 50.0
        for _ in range(40):
            charging_now = chance.random() < 0.5
            for _ in range(chance.randint(1, 14)):
                t += dt.timedelta(seconds=chance.choice([0, 30, 30, 30, 90, 1799, 1800, 4000]))
                soc = round(soc + (0.3 if charging_now else -0.2), 1)
                rows.append(dict(line_id=len(rows), device_id=device, ts=t, current=chance.choice([5.5, 20.0]) * (-1 if charging_now else 1), soc=soc, max_temp=30, min_temp=20))
    return rows


def sessions_by_loop(rows):
    return [(device, own, s) for device in "abc" for own in [sorted((r for r in rows if r["device_id"] == device), key=lambda r: (r["ts"], r["line_id"]))] for s in simulate(own, 5, 1800)[1]]


@pytest.mark.parametrize("rows_per_chunk", [1_000_000, 17])
def test_capacity_equals_a_plain_loop(spark, rows_per_chunk):
    rows = series(1)
    want = {}
    for device, own, s in sessions_by_loop(rows):
        if s["type"] == "charge":
            ids = [r["line_id"] for r in own]
            inside = own[ids.index(s["start_line_id"]) : ids.index(s["end_line_id"]) + 1]
            total = want.setdefault(device, [0, 0.0, 0.0])
            total[0] += 1
            for a, b in zip(inside, inside[1:], strict=False):
                seconds = (b["ts"] - a["ts"]).total_seconds()
                if seconds < 1800:
                    total[1] += -(a["current"] + b["current"]) / 2 * seconds / 3600
                    total[2] += b["soc"] - a["soc"]
    df = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    found = charging.pack_capacity(df, sx.sessions(df, 5, 30, rows_per_chunk), rows_per_chunk).collect()
    assert want and {r.device_id: (r.charges, pytest.approx(r.charged_ah), r.soc_gain) for r in found} == {d: (n, ah, round(gain, 3)) for d, (n, ah, gain) in want.items()}
    assert all(r.capacity_ah == (100 * r.charged_ah / r.soc_gain if r.soc_gain > 0 else None) for r in found)


@pytest.mark.parametrize("rows_per_chunk", [1_000_000, 3])
def test_load_equals_a_count_per_second(spark, rows_per_chunk):
    chance, rows = random.Random(2), []
    for k in range(60):
        start = chance.randrange(0, 300, 5)
        rows.append((chance.choice("abc"), chance.choice(["charge", "charge", "discharge"]), T0 + dt.timedelta(seconds=start), T0 + dt.timedelta(seconds=start + chance.choice([0, 5, 10, 35]))))
    count = [sum(r[1] == "charge" and r[2] <= T0 + dt.timedelta(seconds=s) < r[3] for r in rows) for s in range(400)]
    want, start = [], 0
    for s in range(1, 400):
        if count[s] != count[s - 1]:
            if count[s - 1]:
                want.append((T0 + dt.timedelta(seconds=start), T0 + dt.timedelta(seconds=s), count[s - 1]))
            start = s
    sessions = spark.createDataFrame(rows, "device_id string, type string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    assert sorted(map(tuple, charging.charging_load(sessions, rows_per_chunk).collect())) == want
    assert charging.charging_load(sessions.limit(0)).count() == 0
