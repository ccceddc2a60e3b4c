"""Long chains, clashing names, late and clean uploads, clock changes and very large hours."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.sheets import date, frame, plan_file, plan_rows, task, text
from workplan.functions.dates import span_days_sql
from workplan.operators import access as A
from workplan.operators.requests import daily_totals
from workplan.operators.summary import workbook_records
from workplan.operators.teams import connected_people
from workplan.plans.ingest import land, landing_report
from workplan.sinks.workbooks import workbook_name


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_long_descending_chain_is_one_team(spark):
    names = ["a", *(f"p{i:03d}" for i in range(299, 0, -1))]
    rows = [(1, i, n) for i, pair in enumerate(zip(names, names[1:])) for n in pair] + [(2, 1, "zz")]
    found = connected_people(spark.createDataFrame(rows, "file_id long, row_idx int, employee string")).collect()
    assert {(r.component, r["size"]) for r in found} == {("a", 300), ("zz", 1)} and len(found) == 301


def test_workbook_names_never_clash():
    at = dt.datetime(2025, 3, 1)
    ids = ["r/1", "r 1", "r_1", "r%2F1", "x" * 400, "x" * 401, "ü" * 60, "req-0000000000"]
    names = {workbook_name(i, at) for i in ids}
    assert len(names) == len(ids) and all(len(n.encode()) <= 255 and "/" not in n for n in names)
    assert "req-0000000000" in workbook_name("req-0000000000", at)


def test_clean_uploads_reruns_and_late_rows(spark, tmp_path):
    good = task("1", "build", "Ann", dt_cell(2025, 3, 3), dt_cell(2025, 3, 4), "HN", 8)
    footer = task("sum", None, None, None, None, None, None)
    files = frame(spark, "plan_files", [plan_file(1, "plans/a/x.xlsx"), plan_file(2, "plans/a/y.xlsx")])
    first = frame(spark, "sheet_rows", plan_rows(1, "P1", [good, footer]))
    both = first.unionByName(frame(spark, "sheet_rows", plan_rows(2, "P1", [good, footer])))
    out = str(tmp_path)

    def states(rows):
        return {r.file_id: (r.n_tasks, r.n_rejected, r.state) for r in landing_report(spark, files, rows, out).collect()}

    assert land(spark, files, first, out)
    assert states(first) == {1: (1, 0, "ok"), 2: (0, 0, "empty")}
    assert land(spark, files, both, out)
    assert states(both) == {1: (1, 0, "ok"), 2: (1, 0, "ok")}
    assert land(spark, files, both, out) is None


def dt_cell(*day):
    return {"kind": "date", "text": None, "number": None, "ts": dt.datetime(*day)}


def test_durations_and_expiry_ignore_the_time_zone(spark, new_york):
    # Clocks in New York went forward at 02:00 on 9 March 2025.
    events = spark.sql("""select * from values
        (1L, 'u', timestamp_ntz'2025-03-09 01:00:00', 'login', '/login'),
        (2L, 'u', timestamp_ntz'2025-03-09 05:00:00.5', 'logout', '/logout') as t(event_id, username, ts, action, route)""")
    assert [r.duration_s for r in A.session_durations(events).collect()] == [4 * 3600]
    sessions = spark.sql("select 's' as session_id, 'u' as user_id, timestamp_ntz'2025-03-09 12:00:00' as expires_at")
    assert A.expired_sessions(sessions, dt.datetime(2025, 3, 9, 12)).count() == 1
    assert A.expired_sessions(sessions, dt.datetime(2025, 3, 9, 11, 59)).count() == 0
    days = spark.sql("select timestamp_ntz'2025-03-08 12:00:00' a, timestamp_ntz'2025-03-09 12:00:00' b")
    assert days.select(F.expr(span_days_sql("a", "b")).alias("n")).first().n == 2


def test_very_large_hours_are_summed(spark):
    cells = spark.createDataFrame([("a", 1e13), ("a", 0.4), ("b", None)], "employee string, hours double")
    totals = {r.employee: float(r.total_hours) for r in daily_totals(cells, ["employee"]).collect()}
    assert totals == {"a": 1e13 + 0.4, "b": 0.0}


def test_log_filters_reach_the_scan(spark, sf001):
    events = A.distinct_events(spark.read.parquet(f"{sf001}/auth_events.parquet"))
    plan = A.login_session_fields(events)._jdf.queryExecution().toString()
    assert "EqualTo(action,login)" in plan and "SortAggregate" not in plan


def test_an_upload_that_arrives_in_two_halves_is_landed_whole(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = frame(spark, "plan_files", [plan_file(1, "plans/a.xlsx")])
    day = date(2025, 3, 3)
    rows = plan_rows(1, "P-A", [*[task(k, "Design", "An", day, day, "Site", k) for k in (1, 2, 3)], task("Total", None, None, None, None, None, 0)])
    for part, tasks in ((rows[:6], 1), (rows, 3)):
        sheet = frame(spark, "sheet_rows", part)
        assert land(spark, files, sheet, out)
        found = landing_report(spark, files, sheet, out).first()
        assert (found.n_rows, found.n_tasks, found.n_lines, found.state) == (len(part), tasks, tasks, "ok")
    assert land(spark, files, frame(spark, "sheet_rows", rows), out) is None


def test_every_record_key_is_given_once(spark):
    rows = [(1, 1, [text(h) for h in ("a", "a", "a.1", "a", "b")]), (1, 2, [text(str(i)) for i in range(5)])]
    found = workbook_records(frame(spark, "sheet_rows", rows), frame(spark, "plan_files", [plan_file(1, "outputs/t.xlsx")])).first()
    assert json.loads(found.record) == {"a": "0", "a.2": "1", "a.1": "2", "a.3": "3", "b": "4"}
