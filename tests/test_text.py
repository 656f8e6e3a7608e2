def _files(spark, bodies):
    return spark.createDataFrame(list(enumerate(bodies, 1)), "file_id long, body string")


def test_text_files_read_line_by_line(spark, scratch):
    import os

    from socwatch.sources.text import text_lines, word_count_files

    with open(os.path.join(scratch, "n1.txt"), "w", encoding="utf-8", newline="") as fh:
        fh.write("a b\r\nb\rc a\n\n")
    got = sorted(r.line for r in text_lines(spark, scratch).collect())
    assert got == ["", "a b", "b\rc a"]
    counts = {r["word"]: r["count"] for r in word_count_files(spark, scratch).collect()}
    assert counts == {"a": 2, "b": 1, "b\rc": 1, "": 1}


def test_raw_csv_lines(spark, scratch):
    import os

    from socwatch.sources.telemetry import parse_lines, read_raw_lines

    with open(os.path.join(scratch, "u.csv"), "w", newline="") as fh:
        fh.write("10001737,,12.5,69,,,,,,,,,35,,,27,,,,,2015/5/6 7:25:13,,2015,5,6\r\nbad\n")
    lines = read_raw_lines(spark, scratch)
    assert lines.count() == 2
    s = parse_lines(lines).collect()
    assert len(s) == 1 and s[0].soc == 69.0
