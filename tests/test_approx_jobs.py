"""Approximate jobs against exact answers on the test tables."""

import os

from pyspark.sql import functions as F

from socwatch.plans import session_jobs, telemetry_jobs, text_jobs
from socwatch.plans.common import samples


def test_distinct_devices_per_day_within_five_percent(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    got = {r.day: r for r in telemetry_jobs.approx_distinct_devices_daily(spark, d).collect()}
    exact = samples(spark, d).groupBy(F.to_date("ts").alias("day")).agg(
        F.count_distinct("device_id").alias("n"), F.count(F.lit(1)).alias("s")
    )
    for r in exact.collect():
        assert abs(got[r.day].approx_devices - r.n) <= 0.05 * r.n
        assert got[r.day].exact_samples == r.s


def test_duration_percentiles_rank_error(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    got = {r.type: r for r in session_jobs.approx_session_duration_percentiles(spark, d).collect()}
    s = session_jobs.gap_split_sessions(spark, d).select(
        "type", F.timestamp_diff("MINUTE", F.col("start_ts"), F.col("end_ts")).alias("m")
    )
    for t in ("charge", "discharge"):
        values = sorted(r.m for r in s.filter(F.col("type") == t).collect())
        n = len(values)
        assert got[t].n == n
        for q, v in ((0.5, got[t].p50), (0.9, got[t].p90), (0.99, got[t].p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_frequent_and_distinct_words(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    exact = {r["word"]: r["count"] for r in text_jobs.word_count(spark, d).collect()}
    n = sum(exact.values())
    got = {r.word: r.approx_count for r in text_jobs.approx_top_words(spark, d).collect()}
    for w, c in exact.items():
        if c >= 0.001 * n:
            assert w in got and abs(got[w] - c) <= 0.0001 * n
        if c < (0.001 - 0.0001) * n:
            assert w not in got
    r = text_jobs.approx_distinct_words(spark, d).first()
    assert r.tokens == n and abs(r.approx_distinct - len(exact)) <= 0.02 * len(exact)
