"""Physical-plan properties of the batch jobs."""

import os

from socwatch.plans import session_jobs, telemetry_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_sessions_run_without_python(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    plan = _plan(session_jobs.gap_split_sessions(spark, d))
    for node in ("Python", "ArrowEval", "FlatMapGroupsInPandas", "MapInPandas", "BatchEvalPython"):
        assert node not in plan


def test_parse_reads_only_the_line_column_and_splits_once(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    df = telemetry_jobs.device_sample_counts(spark, d)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(line") == 1
    read = [ln for ln in _plan(df).splitlines() if "ReadSchema" in ln][0].split("ReadSchema:")[1]
    for unused in ("file_path", "received_at", "line_no"):
        assert unused not in read
