import os
import random

from helpers import random_rows, raw_line
from socwatch.operators.archives import damaged_stretches
from socwatch.sources.telemetry import parse_lines, read_raw_lines


def test_splits_do_not_change_numbers_or_damage(spark, scratch):
    """Made-up files with damaged, empty, repeated and long lines, read in splits smaller than a line and whole."""
    chance, files = random.Random(3), {}
    for name in ("b.csv", "a.csv", "empty.csv", "bad.csv"):
        rows = random_rows(chance, "d" + name, 0 if name == "empty.csv" else 60, 1)
        lines = [chance.choice(["", "cut,short", raw_line(r)[:-9], "," + raw_line(r)]) if chance.random() < 0.4 or name == "bad.csv" else raw_line(r) for r in rows]
        files[name] = [x + "," + "log" * 300 if chance.random() < 0.1 else x for x in lines for _ in range(chance.choice([1, 1, 2]))]
        with open(os.path.join(scratch, name), "w", newline="") as out:
            out.writelines(x + chance.choice(["\n", "\r\n"]) for x in files[name])
        os.utime(os.path.join(scratch, name), (1_400_000_000, 1_400_000_000))
    want = sorted((name, n, x) for name, lines in files.items() for n, x in enumerate(lines, 1))
    results = []
    for size in ("200b", "128m"):
        before = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", "1b")
        try:
            lines = read_raw_lines(spark, scratch)
            rows = lines.collect()
            results.append(sorted(map(str, damaged_stretches(lines, 7).collect())))
            usable = {r.line_id: (r.device_id, r.ts) for r in parse_lines(lines).collect()}
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before[0])
            spark.conf.set("spark.sql.files.openCostInBytes", before[1])
        assert sorted((os.path.basename(r.file_path), r.line_no, r.line) for r in rows) == want
        ordered = sorted(rows, key=lambda r: r.line_id)
        assert [r.line_id for r in ordered] == list(range(1, len(want) + 1))
        assert [(os.path.basename(r.file_path), r.line_no) for r in ordered] == [w[:2] for w in want]
    assert results[0] == results[1]

    stretches, n = [], 0
    for name in sorted(files):
        good = [usable.get(n + k) for k in range(1, len(files[name]) + 1)]
        n += len(good)
        at = 0
        while at < len(good):
            end = at
            while end < len(good) and good[end] is None:
                end += 1
            if end > at:
                stretches.append((name, at + 1, end, good[at - 1] if at else (None, None), good[end] if end < len(good) else (None, None)))
            at = end + 1
    found = damaged_stretches(read_raw_lines(spark, scratch)).collect()
    assert sorted((os.path.basename(r.file_path), r.first_line, r.last_line, (r.before_device, r.before_ts), (r.after_device, r.after_ts)) for r in found) == stretches
    assert all(r.reject_reasons == sorted(set(r.reject_reasons)) for r in found)
