"""Hand-worked edge cases of the plan, merge and session rules."""

import datetime as dt

import pytest

from tests.sheets import date, frame, plan_file, plan_rows, request, task, text
from workplan.operators import access as A
from workplan.operators import plans as P
from workplan.operators import requests as R
from workplan.plans import merge as M


def pipeline(spark, tasks):
    rows = plan_rows(1, "P-X", tasks + [task("Total", None, None, None, None, None, 0)])
    files = frame(spark, "plan_files", [plan_file(1, "plans/x.xlsx")])
    return P.PlanPipeline(frame(spark, "sheet_rows", rows), files)


def reasons(pp):
    return {r.row_idx: r.reason for r in pp.rejects.collect()}


def test_rejection_reasons_in_order(spark):
    pp = pipeline(spark, [
        task(1, "Weekend", "An", date(2025, 3, 8), date(2025, 3, 9), None, 8),          # row 9
        task(2, "Weekend none", "none", date(2025, 3, 8), date(2025, 3, 9), None, 8),   # row 10
        task(3, "Weekend blank", None, date(2025, 3, 8), date(2025, 3, 9), None, 8),    # row 11: skipped
        task(4, "Reversed", "An", date(2025, 3, 7), date(2025, 3, 6), None, 8),         # row 12
        task(5, "Text date", "An", text("2025-03-06"), date(2025, 3, 6), None, 8),      # row 13
        task(6, "Comma hours", "An", date(2025, 3, 6), date(2025, 3, 6), None, "8,5"),  # row 14
        task(7, "Text hours", "An", date(2025, 3, 6), date(2025, 3, 6), None, "8.5"),   # row 15: fine
    ])
    assert reasons(pp) == {9: "no_working_days", 10: "no_working_days", 12: "reversed_range",
                           13: "bad_date", 14: "bad_hours"}
    assert [r.daily_hours for r in pp.allocated.where("row_idx = 15").collect()] == [8.5]


def test_time_of_day_counts_for_divisor_not_for_days(spark):
    pp = pipeline(spark, [task(1, "Night", "An", date(2025, 3, 3, 17), date(2025, 3, 4, 8), None, 6)])
    cells = sorted((c.work_date.day, c.hours) for c in pp.cells().collect())
    assert cells == [(3, 6.0), (4, 6.0)]


def test_repeated_names_count_twice_and_padding_is_stripped(spark):
    pp = pipeline(spark, [task(1, "Twice", "An,An", date(2025, 3, 6), date(2025, 3, 6), None, 5),
                          task(2, "Padded", "\tAn , an", date(2025, 3, 7), date(2025, 3, 7), None, 1)])
    lines = sorted((l.row_idx, l.member_pos, l.employee) for l in pp.lines.collect())
    assert lines == [(9, 0, "An"), (9, 1, "An"), (10, 0, "An"), (10, 1, "an")]


def merged(spark, tasks, paths=("plans/x.xlsx",)):
    rows = plan_rows(1, "P-X", tasks + [task("Total", None, None, None, None, None, 0)])
    files = frame(spark, "plan_files", [plan_file(1, "plans/x.xlsx")])
    reqs = frame(spark, "merge_requests", [request("r", list(paths))])
    return R.RequestPipeline(reqs, files, frame(spark, "sheet_rows", rows))


def test_twenty_times_point_four_is_exactly_eight(spark):
    rp = merged(spark, [task(i + 1, f"t{i}", "An", date(2025, 3, 6), date(2025, 3, 6), None, 0.4) for i in range(20)])
    load = rp.daily_load().collect()
    assert [str(r.total_hours) for r in load] == ["8.00"]
    assert rp.overwork().count() == 0
    docs = M.report_documents(rp, M.outcomes(rp).where("status = 'ok'").select(*R.REQUEST)).collect()
    assert [d.report for d in docs] == ["[]"]


def test_missing_file_and_empty_list_fail(spark):
    rp = merged(spark, [task(1, "a", "An", date(2025, 3, 6), date(2025, 3, 6), None, 4)], paths=("plans/nope.xlsx", "plans/x.xlsx"))
    out = M.outcomes(rp).collect()
    assert [(o.status, o.error_kind, o.n_lines) for o in out] == [("error", "missing_file", None)]
    rp2 = merged(spark, [task(1, "a", "An", date(2025, 3, 6), date(2025, 3, 6), None, 4)], paths=())
    assert [(o.status, o.error_kind) for o in M.outcomes(rp2).collect()] == [("error", "empty_list")]


def events(spark, rows):
    return frame(spark, "auth_events", [(i, u, t, a, "/x") for i, u, t, a in rows])


def test_session_boundaries(spark):
    t0 = dt.datetime(2025, 3, 3, 9, 0)
    h = dt.timedelta(hours=1)
    ev = events(spark, [
        (1, "u", t0, "login"),
        (2, "u", t0 + 8 * h - dt.timedelta(microseconds=1), "request"),  # just inside
        (3, "u", t0 + 8 * h, "request"),                                  # exactly 8 hours: invalid
        (4, "v", t0, "login"),
        (5, "v", t0 + h, "logout"),
        (6, "v", t0 + 2 * h, "request"),                                  # after logout
        (7, "w", t0, "request"),                                          # no login at all
        (8, "x", t0, "login"),
        (9, "x", t0 + 5 * h, "login"),                                    # relogin: the later one counts
        (10, "x", t0 + 12 * h, "request"),
        (10, "x", t0 + 12 * h, "request"),                                # delivered twice
    ])
    got = {r.event_id: r.valid for r in A.gate_requests(A.distinct_events(ev)).collect()}
    assert got == {2: True, 3: False, 6: False, 7: False, 10: True}
    sessions = {r.user_id: r.login_event_id for r in A.current_sessions(A.distinct_events(ev)).collect()}
    assert sessions == {"u": 1, "x": 9}
    ends = {r.event_id: (r.end_reason, r.duration_s, r.n_requests) for r in A.session_durations(A.distinct_events(ev)).collect()}
    assert ends == {1: ("expired", 8 * 3600, 1), 4: ("logout", 3600, 0), 8: ("relogin", 5 * 3600, 0),
                    9: ("expired", 8 * 3600, 1)}
