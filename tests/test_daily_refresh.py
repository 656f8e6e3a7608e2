import datetime as dt
import random
from collections import Counter

from helpers import SAMPLE_SCHEMA, random_rows
from session_oracle import simulate
from socwatch.operators import sessions as sx
from socwatch.plans import daily_refresh


def sessions_of(rows):
    out = {}
    for device in {r["device_id"] for r in rows}:
        for s in simulate([r for r in rows if r["device_id"] == device], 5, 1800)[1]:
            out[device, s["start_line_id"]] = tuple(dict(s, device_id=device)[c] for c in sx.SESSION_COLUMNS)
    return out


def test_table_and_log_follow_every_day(spark, scratch):
    """Made-up uploads over four days; some arrive late, some twice, and one device is silent for a day."""
    chance, rows = random.Random(8), []
    for n, device in enumerate(["a", "b", "c", "late"]):
        own = random_rows(chance, device, 120, 1000 * n + 1)
        for k, r in enumerate(own):
            day = 1 + k // 30
            if device == "late" and chance.random() < 0.2:
                day = min(4, day + 1)
            if not (device == "c" and day == 3):
                rows.append(dict(r, received_on=dt.date(2015, 5, day)))
    rows += [dict(r, line_id=r["line_id"] + 500, received_on=dt.date(2015, 5, 4)) for r in rows if r["device_id"] == "b" and r["received_on"].day == 2]
    received = spark.createDataFrame(rows, SAMPLE_SCHEMA + ", received_on date")
    days = daily_refresh.refresh_all(received, scratch, 25)
    assert [d.day for d in days] == [1, 2, 3, 4]
    daily_refresh.refresh_day(received, days[-1], days[-2], scratch, 25)  # a finished day again
    before = {}
    for day in days:
        now = sessions_of([r for r in rows if r["received_on"] <= day])
        table = spark.read.parquet(f"{scratch}/sessions/{day}").collect()
        assert sorted(tuple(r[c] for c in sx.SESSION_COLUMNS) for r in table) == sorted(now.values())
        want = Counter((k[0], "added" if k not in before else "removed" if k not in now else "changed") for k in now.keys() | before.keys() if now.get(k) != before.get(k))
        log = spark.read.parquet(f"{scratch}/log/{day}").collect()
        assert {(r.device_id, c): r[c] for r in log for c in ("added", "removed", "changed") if r[c]} == want
        before = now


def test_late_samples_need_only_what_follows_the_midnight_before(spark, scratch):
    """Made-up uploads, some a day late; what is older than the last stored midnight before them is gone."""
    rows = [dict(r, received_on=r["ts"].date()) for r in random_rows(random.Random(5), "a", 400, 1)]
    *_, day, last = sorted({r["received_on"] for r in rows})
    for r in rows[::7]:
        if r["received_on"] == day:
            r["received_on"] = last
    received = spark.createDataFrame(rows, SAMPLE_SCHEMA + ", received_on date")
    daily_refresh.refresh_all(received.filter(received.received_on < last), scratch, 25)
    daily_refresh.refresh_day(received.filter(received.ts >= dt.datetime.combine(day, dt.time())), last, day, scratch, 25)
    table = spark.read.parquet(f"{scratch}/sessions/{last}").collect()
    assert sorted(tuple(r[c] for c in sx.SESSION_COLUMNS) for r in table) == sorted(sessions_of(rows).values())
