"""Column helpers against Python and NumPy, including odd inputs."""

import datetime as dt

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from workplan.functions.cells import hours_state_sql, hours_sql
from workplan.functions.dates import working_days_from_sql, weekday_index_sql
from workplan.functions.text import clean_name_sql, object_key, round2_sql


def test_round2_matches_python(spark):
    values = [float(h) / wd for h in np.arange(0.1, 60.0, 0.37) for wd in range(1, 41)] + [1 / 8, 1 / 40, 3 / 40, 107 / 40, 2.675, 0.125]
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = [r[0] for r in df.select(F.expr(round2_sql("x"))).collect()]
    assert got == [round(v, 2) for v in values]


@settings(max_examples=30, deadline=None)
@given(st.dates(min_value=dt.date(2020, 1, 1), max_value=dt.date(2030, 1, 1)), st.integers(min_value=1, max_value=400))
def test_working_days_match_busday_count(spark, start, n):
    got = spark.range(1).select(F.expr(working_days_from_sql(f"DATE'{start.isoformat()}'", str(n)))).first()[0]
    assert got == int(np.busday_count(start, start + dt.timedelta(days=n)))


def test_weekday_index_is_consecutive(spark):
    days = [dt.date(2025, 3, 1) + dt.timedelta(days=i) for i in range(40)]
    weekdays = [d for d in days if d.weekday() < 5]
    df = spark.createDataFrame([(d,) for d in weekdays], "d date")
    idx = [r[0] for r in df.orderBy("d").select(F.expr(weekday_index_sql("d"))).collect()]
    assert idx == list(range(idx[0], idx[0] + len(weekdays)))


def test_clean_name_strips_like_python(spark):
    # Names padded with every kind of white space Python strips, plus odd ones.
    spaces = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
    raw = [f"{spaces}An{spaces}", "\tBình ", "none", " NoNe ", "", "  ", "an", "A n", "́x"]
    df = spark.createDataFrame([(s,) for s in raw], "s string")
    got = [r[0] for r in df.select(F.expr(clean_name_sql("s"))).collect()]
    expected = [None if s.strip() == "" or s.strip().lower() == "none" else s.strip() for s in raw]
    assert got == expected


def test_hours_cells(spark):
    cells = [
        ({"kind": "number", "text": None, "number": 8.5, "ts": None}, 8.5, "ok"),
        ({"kind": "text", "text": " 8 ", "number": None, "ts": None}, 8.0, "ok"),
        ({"kind": "text", "text": "8.5", "number": None, "ts": None}, 8.5, "ok"),
        ({"kind": "text", "text": "8,5", "number": None, "ts": None}, None, "bad"),
        ({"kind": "text", "text": "8h", "number": None, "ts": None}, None, "bad"),
        ({"kind": "text", "text": "8d", "number": None, "ts": None}, None, "bad"),
        ({"kind": "error", "text": "#VALUE!", "number": None, "ts": None}, None, "bad"),
        ({"kind": "number", "text": None, "number": float("nan"), "ts": None}, None, "blank"),
        ({"kind": "number", "text": None, "number": float("inf"), "ts": None}, None, "bad"),
        ({"kind": "blank", "text": None, "number": None, "ts": None}, None, "blank"),
        ({"kind": "text", "text": "", "number": None, "ts": None}, None, "blank"),
        (None, None, "blank"),
    ]
    schema = "c struct<kind:string,text:string,number:double,ts:timestamp_ntz>"
    df = spark.createDataFrame([(c,) for c, _, _ in cells], schema)
    got = df.select(F.expr(f"CASE WHEN NOT ({hours_state_sql('c')} = 'blank') THEN {hours_sql('c')} END"), F.expr(hours_state_sql("c"))).collect()
    assert [(r[0], r[1]) for r in got] == [(h, s) for _, h, s in cells]


def test_object_key(spark):
    paths = ["plans/a.xlsx", "plan-store/plans/a.xlsx", "x/plan-store/y/plan-store/plans/b.xlsx", None]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = [r[0] for r in df.select(object_key("p")).collect()]
    assert got == ["plans/a.xlsx", "plans/a.xlsx", "plans/b.xlsx", None]


def test_numbers_as_text_like_python(spark):
    from workplan.functions.cells import number_text_sql

    values = [0.0, 8.0, -3.0, 8.5, 0.1, 2.675, 12345678.5, 0.0005, 123456789012.25, 1e15 + 0.5, 5e-05, 1e20]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(F.expr(number_text_sql("x"))).collect()]
    expected = [str(int(v)) if v == int(v) and abs(v) < 1e15 else repr(v) for v in values]
    # Outside 1e-4..1e16 the JVM's exponent form is kept.
    assert got[:-2] == expected[:-2]
    assert got[-2:] == ["5.0E-5", "1.0E20"]
