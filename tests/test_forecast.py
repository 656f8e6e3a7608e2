import datetime as dt
import statistics

import pytest

from helpers import SAMPLE_SCHEMA, T0
from socwatch.operators.forecast import soc_forecast
from socwatch.plans import telemetry_jobs
from socwatch.plans.common import samples

CUT = T0 + dt.timedelta(hours=3)


def drive(device, hours, start_id, current, per_minute):
    """Made-up samples, two a minute, whose SOC changes by ``per_minute``."""
    return [
        dict(line_id=start_id + k, device_id=device, ts=T0 + dt.timedelta(seconds=30 * k), current=current, soc=round(50 + per_minute * (k // 2), 1), max_temp=30, min_temp=20)
        for k in range(120 * hours)
    ]


def forecasts(spark, rows):
    return {r.line_id: r.forecast_soc for r in soc_forecast(spark.createDataFrame(rows, SAMPLE_SCHEMA), CUT).collect()}


def test_learned_change_follows_the_current(spark):
    rows = drive("a", 4, 0, 20.0, -0.1) + drive("b", 4, 1000, -30.0, 0.2)
    want = {r["line_id"]: min(100.0, r["soc"] + (-3.0 if r["device_id"] == "a" else 6.0)) for r in rows if r["ts"] >= CUT}
    assert forecasts(spark, rows) == pytest.approx(want)


def test_later_samples_change_no_forecast(spark):
    rows = drive("a", 4, 0, 20.0, -0.1) + drive("b", 4, 1000, -30.0, 0.2)
    twin = dict(rows[400], line_id=5000, current=-30.0)  # the same second as sample 400, but after it
    changed = [dict(r, current=-150.0, soc=3.0) if r["device_id"] == "a" and r["line_id"] > 400 else r for r in rows]
    before, after = forecasts(spark, rows), forecasts(spark, [*changed, twin])
    assert {k: v for k, v in before.items() if k <= 400} == {k: v for k, v in after.items() if k <= 400}


def test_no_change_is_expected_where_nothing_was_learned(spark):
    late = [r for r in drive("a", 4, 0, 20.0, -0.1) if r["ts"] >= CUT]
    odd = dict(late[0], line_id=9000, soc=130.0, current=float("inf"))
    assert forecasts(spark, [*late, odd]) == {r["line_id"]: r["soc"] for r in [*late, odd]}
    assert soc_forecast(spark.createDataFrame([], SAMPLE_SCHEMA), CUT).count() == 0


def test_error_on_stored_telemetry_is_a_fraction_of_forecasting_no_change(spark, data_dir):
    found = {r.line_id: r for r in telemetry_jobs.soc_forecast(spark, f"{data_dir}/sf0.01").collect()}
    series = {}
    for r in samples(spark, f"{data_dir}/sf0.01").select("device_id", "ts", "line_id", "soc").collect():
        series.setdefault(r.device_id, []).append((r.ts, r.line_id, r.soc))
    assert len(found) == sum(ts >= telemetry_jobs.FORECAST_FROM for own in series.values() for ts, _, _ in own)
    errors, unchanged = [], []
    for own in map(sorted, series.values()):
        k = 0
        for ts, line_id, soc in own:
            while k < len(own) and own[k][0] < ts + dt.timedelta(seconds=1800):
                k += 1
            if line_id in found and k < len(own) and own[k][0] <= ts + dt.timedelta(seconds=1860):
                errors.append(abs(found[line_id].forecast_soc - own[k][2]))
                unchanged.append(abs(soc - own[k][2]))
    assert errors and statistics.median(errors) < 0.2 * statistics.median(unchanged)
