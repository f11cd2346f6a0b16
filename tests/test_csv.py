"""Typed parsing of headerless CSV lines, and the report of what it repairs.

The line texts below are made up for the test; some are deliberately broken.
"""

from __future__ import annotations

import math

from pyspark.sql import types as T

from clickforge.jobs import features
from clickforge.sources import csv as csv_source

SMALL_SCHEMA = T.StructType([T.StructField("a", T.IntegerType()),
                             T.StructField("b", T.StringType()),
                             T.StructField("c", T.DoubleType())])


def _lines(spark, texts):
    rows = [(i + 1, "f.csv", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")


def test_permissive_parse_pads_truncates_and_nulls(spark):
    df = _lines(spark, [",,", "x,b,3", "4,c", "5,d,6,extra"])
    out = csv_source.parse_lines(df, schema=SMALL_SCHEMA).orderBy("line_id").collect()
    assert [(r.a, r.b, r.c) for r in out] == [
        (None, None, None), (None, "b", 3.0), (4, "c", None), (5, "d", 6.0)]


def test_training_fields_follow_literal_rules(spark):
    texts = [
        '1,"ab c",3,4,5,6,7,8,9,1e3,NaN,10',
        "0.0, pad ,x,-,null,3.5,1e3,99999999999,2,3.5,-2,",
        "",
        "1,u,1,2",
        "0,u,1,2,3,4,5,6,7,8,9,10,11,12",
    ]
    out = csv_source.parse_lines(_lines(spark, texts)).orderBy("line_id").collect()
    assert [r.line_id for r in out] == [1, 2, 4, 5]
    first, second, short, extra = out
    assert first.uid == "ab c" and first.n1 == 1000.0 and math.isnan(first.n2)
    assert second.uid == " pad " and second.label == 0.0
    assert [second.hour, second.advertiser_id, second.campaign_id, second.ad_id,
            second.site_id, second.c1] == [None] * 6
    assert second.c2 == 2 and second.n1 == 3.5 and second.n2 == -2.0 and second.c3 is None
    assert (short.hour, short.advertiser_id, short.campaign_id) == (1, 2, None)
    assert extra.c3 == 10


def _reference_problems(line: str, n: int = 12):
    """Plain-Python statement of the line rules (fields never hold quoted commas here)."""
    if line == "":
        return {"empty_line"}
    fields = line.split(",")
    found = set()
    if len(fields) < n:
        found.add("short_line")
    if len(fields) > n:
        found.add("extra_fields")
    kinds = ["d", "s", "i", "i", "i", "i", "i", "i", "i", "d", "d", "i"]
    for raw, kind in zip(fields[:n], kinds):
        text = raw[1:-1] if len(raw) >= 2 and raw[0] == raw[-1] == '"' else raw
        if text == "" or kind == "s":
            continue
        if kind == "i":
            ok = text.lstrip("+-").isdigit() and -2**31 <= int(text) < 2**31
        else:
            try:
                float(text)
                ok = text.lower() not in ("inf", "-inf", "+inf", "infinity", "-infinity")
            except ValueError:
                ok = False
        if not ok:
            found.add("bad_value")
    return found


def test_line_problems_match_plain_rules(spark, medium):
    got = {}
    for r in features.csv_line_rejects(spark, medium).collect():
        got.setdefault(r.line_id, set()).add(r.problem)
    lines = {r.line_id: r.line for r in
             spark.read.parquet(f"{medium}/train_csv_lines.parquet").collect()}
    expected = {i: p for i, line in lines.items() if (p := _reference_problems(line))}
    assert got == expected


def test_scan_keeps_every_non_empty_line(spark, odd):
    parsed = features.csv_scan_typed(spark, odd)
    lines = spark.read.parquet(f"{odd}/train_csv_lines.parquet")
    assert parsed.count() == lines.where("line <> ''").count()
    assert parsed.columns[0] == "line_id" and len(parsed.columns) == 13


def test_csv_files_read_like_line_tables(spark, small, tmp_path):
    lines = spark.read.parquet(f"{small}/train_csv_lines.parquet").orderBy("line_id")
    texts = [r.line for r in lines.collect()]
    path = tmp_path / "train.csv"
    path.write_text("\n".join(texts) + "\n", encoding="utf-8")
    from_files = csv_source.read_csv_files(spark, str(path))
    from_lines = features.csv_scan_typed(spark, small).drop("line_id")
    assert sorted(map(tuple, from_files.collect()), key=repr) == sorted(
        map(tuple, from_lines.collect()), key=repr)
