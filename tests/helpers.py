"""Small inputs built by the tests."""

from __future__ import annotations

import datetime as dt
import random

SAMPLE_SCHEMA = "line_id long, device_id string, ts timestamp_ntz, current double, soc double, max_temp int, min_temp int"
T0 = dt.datetime(2015, 5, 6, 7, 0, 0)


def case_rows(signs: str, gaps: dict[int, int] | None = None, device: str = "d1", start_id: int = 1):
    """Rows for a sign pattern like '5+ 9-': row i has current +-10,
    soc 100-i, max_temp 20+i, min_temp 20-i, 30 s apart unless ``gaps``
    gives the seconds before row i."""
    seq = []
    for part in signs.split():
        n, s = int(part[:-1]), part[-1]
        seq += [10.0 if s == "+" else -10.0] * n
    rows, t = [], T0
    for i, c in enumerate(seq):
        if i:
            t += dt.timedelta(seconds=(gaps or {}).get(i, 30))
        rows.append(dict(line_id=start_id + i, device_id=device, ts=t, current=c, soc=float(100 - i),
                         max_temp=20 + i, min_temp=20 - i))
    return rows


def random_rows(rnd: random.Random, device: str, n: int, start_id: int):
    t = dt.datetime(2015, 5, 5)
    rows = []
    bias = rnd.choice([0.2, 0.5, 0.8])
    for i in range(n):
        t += dt.timedelta(seconds=rnd.choice([0, 30, 30, 30, 60, 1799, 1800, 3600]))
        c = rnd.choice([3.0, 0.0, -0.0]) if rnd.random() < bias else rnd.choice([-2.0, -7.0])
        rows.append(dict(line_id=start_id + i, device_id=device, ts=t, current=c, soc=float(rnd.randint(0, 100)),
                         max_temp=rnd.randint(10, 50), min_temp=rnd.randint(-5, 20)))
    return rows


def raw_line(row) -> str:
    """The uploaded CSV line of a made-up sample."""
    fields = ["x"] * 25
    ts = row["ts"]
    fields[0], fields[2], fields[3], fields[12], fields[15] = row["device_id"], repr(row["current"]), repr(row["soc"]), str(row["max_temp"]), str(row["min_temp"])
    fields[20] = f"{ts.year}/{ts.month}/{ts.day} {ts.hour}:{ts:%M:%S}"
    fields[22:25] = map(str, (ts.year, ts.month, ts.day))
    return ",".join(fields)
