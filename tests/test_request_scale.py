"""Label runs over block edges, and loads swept over time against counting day by day."""

import datetime as dt
import random

from pyspark.sql import functions as F

from workplan.operators.requests import REQUEST, daily_totals, label_runs, load_spans, span_days

AT = dt.datetime(2025, 4, 1)


def test_a_run_over_three_blocks_comes_back_as_one(spark):
    people = ["a", *["b"] * 11, "c", "d", None, None, *["e"] * 4]
    rows = [("r", AT, i, None, who, str(i // 5)) for i, who in enumerate(people, 1)]
    sheet = spark.createDataFrame(rows, "request_id string, received_at timestamp_ntz, row_no int, employee_no int, employee string, project_code string")
    runs = {b: {tuple(r)[2:] for r in label_runs(sheet, b).collect()} for b in (1, 4, 5, 10_000)}
    assert {r for r in runs[4] if r[0] == "employee"} == {("employee", 3, 13), ("employee", 16, 17), ("employee", 18, 21)}
    assert ("employee_no", 2, 21) in runs[4]
    assert runs[1] == runs[4] == runs[5] == runs[10_000]


def test_swept_loads_equal_day_by_day_totals(spark):
    rng = random.Random(6)
    day = dt.date(2025, 1, 1)
    rows = []
    for k in range(200):
        start = day + dt.timedelta(days=rng.randrange(60))
        rows.append(("r", AT, rng.choice("abc"), start, start + dt.timedelta(days=rng.randrange(20)), rng.choice([0.1, 2.35, 7.9, None, float("nan")])))
    lines = spark.createDataFrame(rows, "request_id string, received_at timestamp_ntz, employee string, start_date date, end_date date, daily_hours double")
    cells = lines.withColumn("work_date", F.explode(F.sequence("start_date", "end_date"))).withColumn(
        "hours", F.when(F.weekday("work_date") < 5, F.col("daily_hours")).otherwise(0.0))
    keys = [*REQUEST, "employee"]
    plain = daily_totals(cells, [*keys, "work_date"])
    swept = span_days(load_spans(lines, keys))
    assert sorted(map(tuple, swept.collect())) == sorted(map(tuple, plain.select(*swept.columns).collect()))


def test_a_task_of_ten_years_is_one_span(spark):
    lines = spark.sql("select 'a' as who, date'2020-01-01' as start_date, date'2030-01-01' as end_date, 9D as daily_hours")
    assert load_spans(lines, ["who"]).count() == 1
