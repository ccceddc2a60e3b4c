"""Request, plan and capacity checks on small hand-built rows, odd ones included."""

import datetime as dt
from decimal import Decimal

from workplan.operators import audits as AU
from workplan.operators import capacity as C

REQUEST = "request_id string, username string, start_time timestamp_ntz, path_files array<string>, summary_file string, received_at timestamp_ntz"


def test_latency_ignores_clock_changes(spark):
    # The clocks of New York went forward at 2:00 on this day.
    start = dt.datetime(2025, 3, 9, 1, 30)
    rows = [("a", "u", start, ["p"], None, start + dt.timedelta(hours=1)), ("a", "u", start, ["p"], None, start + dt.timedelta(hours=1)),
            ("a", "u", start, [], None, start + dt.timedelta(seconds=3599, microseconds=999_999)),
            ("b", "u", start, [], None, start - dt.timedelta(microseconds=1))]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = sorted((r.latency_s, r.late) for r in AU.merge_latency(spark.createDataFrame(rows, REQUEST)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [(-1e-06, False), (3599.999999, False), (3600.0, True)]


def test_callers_are_matched_to_the_microsecond(spark):
    t = dt.datetime(2025, 5, 5, 9)
    soon = t + dt.timedelta(microseconds=1)
    requests = spark.createDataFrame([(str(k), u, t, [], None, at) for k, (u, at) in enumerate([("ann", t), ("bob", t), ("Ann", soon)])], REQUEST)
    log = spark.createDataFrame([("ann", t, "request", "/merge")] * 2 + [("cid", t, "request", "/merge"), ("bob", t, "request", "/upload")],
                                "username string, ts timestamp_ntz, action string, route string")
    got = {r.request_id: (r.logged_users, r.verdict) for r in AU.merge_callers(requests, log).collect()}
    assert got == {"0": (["ann", "cid"], "own"), "1": (["ann", "cid"], "other"), "2": ([], "unlogged")}


def test_revisions_pair_repeated_tasks_one_to_one(spark):
    t = dt.datetime(2025, 1, 1)
    uploads = spark.createDataFrame([(k, p, t) for k, p in ((1, "plans/a"), (2, "plans/a"), (3, "plans/a"), (4, "plans/b"))],
                                    "file_id long, path string, uploaded_at timestamp_ntz")
    tasks = spark.createDataFrame([(1, 9, "x"), (1, 10, "x"), (1, 11, None), (2, 12, "x"), (2, 13, None), (2, 14, "new")],
                                  "file_id long, row_idx int, description string")
    cells = spark.createDataFrame([(1, 4.0), (1, None), (2, 1.5), (4, 9.0)], "file_id long, hours double")
    got = {tuple(r) for r in AU.revision_changes(AU.replaced_uploads(uploads), tasks, cells).collect()}
    assert got == {(2, 1, "plans/a", 2, 1, 1, Decimal("-2.50")), (3, 2, "plans/a", 0, 0, 3, Decimal("-1.50"))}


def test_unclear_names_have_no_department_but_keep_their_hours(spark):
    monday = dt.date(2025, 3, 3)
    daily = spark.createDataFrame([(e, monday, Decimal(9)) for e in ("An", "Binh", "Chi", "Dung")], "employee string, work_date date, total_hours decimal(28,2)")
    users = spark.createDataFrame([("An", 1, True), ("An", 1, False), ("Binh", 1, True), ("Binh", 2, True), ("Chi", 2, True), ("Chi", None, True), (None, 1, True)],
                                  "full_name string, department_id int, is_active boolean")
    got = {(r.department_id, r.planned_hours, r.n_people, r.days_over, r.n_staff) for r in C.department_weekly_load(daily, users).collect()}
    assert got == {(1, Decimal("9.00"), 1, 1, 3), (None, Decimal("27.00"), 3, 3, None)}


def test_capacity_of_a_week_and_empty_plans(spark):
    monday = dt.date(2025, 3, 3)
    cells = spark.createDataFrame([("P", "An", monday), (None, "An", monday)], "project_code string, employee string, work_date date")
    daily = spark.createDataFrame([("An", monday, Decimal(10))], "employee string, work_date date, total_hours decimal(28,2)")
    got = {tuple(r) for r in C.capacity_balance(cells, daily).collect()}
    assert got == {(p, monday, 1, Decimal("2.00"), Decimal("32.00")) for p in ("P", None)}
    lines = spark.createDataFrame([], "employee string, start_date date, end_date date")
    assert C.overwork_calendar(lines, daily).count() == 0
