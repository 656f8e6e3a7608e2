import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import SAMPLE_SCHEMA, case_rows, random_rows
from session_oracle import simulate
from socwatch.operators import sessions as sx

# (signs, gaps before rows, k, gap rule, expected sessions as (type, start row, end row, closed_by))
CASES = {
    "C1": ("4+", None, 4, None, []),
    "C2": ("5+", None, 4, None, [("discharge", 0, 4, "end_of_data")]),
    "C3": ("5+ 8- 2+", None, 4, None, [("discharge", 0, 14, "end_of_data")]),
    "C4": ("5+ 9-", None, 4, None, [("discharge", 0, 5, "flip"), ("charge", 5, 13, "end_of_data")]),
    "C5": ("5+ 3- 1+ 7-", None, 4, None, [("discharge", 0, 9, "flip"), ("charge", 9, 15, "end_of_data")]),
    "C6": ("2- 7+", None, 4, None, [("discharge", 2, 8, "end_of_data")]),
    "C7": (" ".join(["1+ 1-"] * 10), None, 4, None, []),
    "C8": ("6+ 11- 11+", None, 5, 30,
           [("discharge", 0, 6, "flip"), ("charge", 6, 17, "flip"), ("discharge", 17, 27, "end_of_data")]),
    "C9": ("10+", {8: 1800}, 5, 30, [("discharge", 0, 7, "gap"), ("discharge", 8, 9, "end_of_data")]),
    "C10": ("10+", {8: 1799}, 5, 30, [("discharge", 0, 9, "end_of_data")]),
    "C11": ("10-", {8: 1800}, 5, 30, [("charge", 0, 9, "end_of_data")]),
    "C12": ("7+ 2- 1+", {7: 600, 8: 600, 9: 600}, 5, 30, [("discharge", 0, 6, "gap"), ("discharge", 9, 9, "end_of_data")]),
    "C13": ("8+", {2: 1800}, 5, 30, [("discharge", 0, 7, "end_of_data")]),
    "C14": ("7+ 11-", {7: 3600}, 5, 30, [("discharge", 0, 7, "flip"), ("charge", 7, 17, "end_of_data")]),
}


@pytest.mark.parametrize("rows_per_chunk", [1_000_000, 3])
@pytest.mark.parametrize("name", sorted(CASES))
def test_hand_traced_cases(spark, name, rows_per_chunk):
    signs, gaps, k, gap, expected = CASES[name]
    rows = case_rows(signs, gaps)
    df = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    got = sx.sessions(df, k=k, gap_minutes=gap, rows_per_chunk=rows_per_chunk).orderBy("start_line_id").collect()
    want = [(t, s + 1, e + 1, c) for t, s, e, c in expected]
    assert [(r.type, r.start_line_id, r.end_line_id, r.closed_by) for r in got] == want
    for r in got:
        e = r.end_line_id - 1
        # Temperatures identify rows: a session ending at row e has extremes 20+e and 20-e.
        assert (r.max_temp, r.min_temp) == (20 + e, 20 - e)
        assert r.end_soc == 100 - e
    if name == "C9":
        assert got[0].end_soc == 93 and got[0].resume_soc == 92


@settings(max_examples=12, deadline=None)
@given(seed=st.integers(0, 10_000), k=st.integers(1, 5), gap=st.sampled_from([None, 30]), chunk=st.sampled_from([2, 5, 1000]))
def test_sessions_equal_row_by_row_rules(spark, seed, k, gap, chunk):
    rnd = random.Random(seed)
    rows = []
    for j, dev in enumerate(["a", "b", "00000000"]):
        rows += random_rows(rnd, dev, rnd.randint(0, 80), 1000 * j + 1)
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, SAMPLE_SCHEMA) if rows else spark.createDataFrame([], SAMPLE_SCHEMA)
    got = sorted(tuple(r[c] for c in sx.SESSION_COLUMNS) for r in sx.sessions(df, k, gap, chunk).select(*sx.SESSION_COLUMNS).collect())
    want = []
    for dev in ["a", "b", "00000000"]:
        _, ss = simulate([r for r in rows if r["device_id"] == dev], k, None if gap is None else gap * 60)
        want += [tuple(dict(s, device_id=dev)[c] for c in sx.SESSION_COLUMNS) for s in ss]
    assert got == sorted(want)


@settings(max_examples=8, deadline=None)
@given(seed=st.integers(0, 10_000), k=st.integers(1, 5), chunk=st.sampled_from([3, 1000]))
def test_per_row_debouncer(spark, seed, k, chunk):
    rnd = random.Random(seed)
    rows = random_rows(rnd, "a", 120, 1)
    d = sx.debounce(spark.createDataFrame(rows, SAMPLE_SCHEMA), k, None, chunk)
    got = {r.line_id: (r.counter, r.confirms, r.mode, r.transition, r.run_no, r.anchor.line_id) for r in d.collect()}
    per_row, _ = simulate(rows, k)
    for p in per_row:
        assert got[p["line_id"]] == (p["counter"], p["confirms"], p["mode"], p["transition"], p["run_no"], p["anchor_line_id"])
