import random

from helpers import SAMPLE_SCHEMA, random_rows
from socwatch.operators import reports

FIELDS = ["ts", "line_id", "current", "soc", "max_temp", "min_temp"]


def test_history_is_whole_and_ordered_in_one_row_or_in_parts(spark):
    chance = random.Random(3)
    rows = [r for k, (device, n) in enumerate({"a": 400, "b": 30, "c": 1}.items()) for r in random_rows(chance, device, n, 1000 * k)]
    want = {d: sorted(tuple(r[f] for f in FIELDS) for r in rows if r["device_id"] == d) for d in "abc"}
    samples = spark.createDataFrame(random.Random(4).sample(rows, len(rows)), SAMPLE_SCHEMA)
    whole = reports.device_history(samples).collect()
    assert {r.device_id: list(map(tuple, r.samples)) for r in whole} == want
    assert all(r.n == len(r.samples) for r in whole)
    parts = sorted(reports.device_history_parts(samples, rows_per_part=20).collect(), key=lambda r: (r.device_id, r.part))
    for device, own in want.items():
        found = [r for r in parts if r.device_id == device]
        assert [r.part for r in found] == list(range(1, len(found) + 1))
        assert [tuple(s) for r in found for s in r.samples] == own
        assert all(r.n == len(r.samples) <= 60 for r in found)
    assert reports.device_history_parts(samples.limit(0)).count() == 0
