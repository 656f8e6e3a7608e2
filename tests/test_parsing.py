import datetime as dt

from socwatch.sources.telemetry import event_times, parse_lines, validate_lines

GOOD = "10001737,,12.5,69,,,,,,,,,35,,,27,,,,,2015/5/6 7:25:13,,2015,5,6"


def _lines(spark, texts):
    rows = [(i + 1, "landing/x.csv", i + 1, dt.datetime(2015, 5, 7), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id long, file_path string, line_no int, received_at timestamp_ntz, line string")


def _with(field: int, value: str) -> str:
    f = GOOD.split(",")
    f[field] = value
    return ",".join(f)


def test_reject_reasons(spark):
    cases = {
        GOOD: None,
        GOOD + ",x,y,z": None,
        ",".join(GOOD.split(",")[:24]): "too_few_fields",
        "": "too_few_fields",
        _with(0, ""): "missing_device",
        _with(20, "2015/5/6_7:25:13"): "bad_time",
        _with(24, "30").replace(",5,30", ",2,30"): "bad_time",
        _with(22, ""): "bad_time",
        _with(20, "2015/5/6 24:00:00"): "bad_time",
        "device_id,frame,current,soc,voltage,insulation,c6,c7,c8,c9,c10,c11,max_temp,max_probe,c14,min_temp,min_probe,c17,c18,c19,time,c21,year,month,day": "bad_time",
        _with(2, ""): "bad_number",
        _with(2, "err"): "bad_number",
        _with(3, "N/A"): "bad_number",
        _with(12, "35.0"): "bad_number",
        _with(15, "0x45"): "bad_number",
        _with(15, "99999999999"): "bad_number",
        _with(2, "1e-3"): None,
        _with(2, "-0"): None,
    }
    texts = list(cases)
    got = {r.line_id: r.reject_reason for r in validate_lines(_lines(spark, texts)).collect()}
    assert [got[i + 1] for i in range(len(texts))] == [cases[t] for t in texts]


def test_parse_values(spark):
    texts = [GOOD, _with(20, "2015/05/06 07:25:13").replace(",2015,5,6", ",2015,05,06"), _with(2, "-0"), _with(0, " 42")]
    got = parse_lines(_lines(spark, texts)).orderBy("line_id").collect()
    assert got[0].device_id == "10001737" and got[0].ts == dt.datetime(2015, 5, 6, 7, 25, 13)
    assert (got[0].current, got[0].soc, got[0].max_temp, got[0].min_temp) == (12.5, 69.0, 35, 27)
    assert got[1].ts == got[0].ts
    assert str(got[2].current) == "0.0"
    assert got[3].device_id == " 42"


def test_event_time_date_from_fields(spark):
    # The date of field 20 is ignored; fields 22-24 give the date.
    texts = [_with(20, "1999/1/1 7:25:13"), _with(24, "31").replace(",5,31", ",2,31"), "short,line"]
    got = {r.line_id: r for r in event_times(_lines(spark, texts)).collect()}
    assert got[1].ts == dt.datetime(2015, 5, 6, 7, 25, 13) and got[1].event_date == dt.date(2015, 5, 6)
    assert got[2].ts is None and got[2].event_date is None
    assert 3 not in got
