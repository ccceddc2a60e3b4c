"""Queries whose result SQL cannot state: checked against brute force, exact values or a round trip."""

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from workplan import jobs
from workplan.operators import plans as P
from workplan.operators import workload as W
from workplan.sources.tables import Tables


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_approx_distinct_people_within_bounds(spark, sf001):
    est = {(r.project_code, r.month): r.est_people for r in jobs.approx_distinct_assignees(spark, sf001).collect()}
    exact = {(r.project_code, r.month): r.n_people for r in jobs.project_planned_hours(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    small_groups = [k for k in exact if exact[k] <= 100]
    assert all(est[k] == exact[k] for k in small_groups)
    close = sum(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert close >= 0.95 * len(exact)


def test_approx_daily_active_users_within_bounds(spark, sf001):
    est = {r.day: r.est_users for r in jobs.approx_daily_active_users(spark, sf001).collect()}
    exact = {r.day: r.n_users for r in jobs.daily_access_activity(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    assert all(est[d] == exact[d] for d in exact if exact[d] <= 100)


def test_approx_quantiles_rank_error(spark, sf001):
    daily = jobs.employee_daily_load(spark, sf001).withColumn("month", F.trunc("work_date", "month"))
    values = {}
    for r in daily.select("month", F.col("total_hours").cast("double").alias("v")).collect():
        values.setdefault(r.month, []).append(r.v)
    for r in jobs.approx_daily_load_quantiles(spark, sf001).collect():
        vs = sorted(values[r.month])
        n = len(vs)
        assert r.n_days == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_frequent_assignees(spark, sf001):
    got = {r.employee: r.est_lines for r in jobs.approx_frequent_assignees(spark, sf001).collect()}
    lines = jobs.current_plan_lines(spark, sf001)
    n = lines.count()
    counts = {r.employee: r["count"] for r in lines.groupBy("employee").count().collect()}
    for e, c in counts.items():
        if c >= 0.01 * n:
            assert e in got
        if c < 0.005 * n:
            assert e not in got
    assert all(abs(got[e] - counts[e]) <= 0.001 * n for e in got)


def test_components_match_union_find(spark, small):
    lines = jobs.current_plan_lines(spark, small).select("file_id", "row_idx", "employee").collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_task = {}
    for r in lines:
        parent.setdefault(r.employee, r.employee)
        by_task.setdefault((r.file_id, r.row_idx), []).append(r.employee)
    for people in by_task.values():
        for p in people[1:]:
            a, b = find(people[0]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for e in parent:
        groups.setdefault(find(e), []).append(e)
    expected = {e: (min(g), len(g)) for g in groups.values() for e in g}
    got = {r.employee: (r.component, r.size) for r in jobs.coassignment_components(spark, small).collect()}
    assert got == expected


def test_report_documents_match_report_rows(spark, small):
    docs = {(r.request_id, r.received_at): json.loads(r.report) for r in jobs.export_overwork_reports(spark, small).collect()}
    rows = jobs.overwork_report(spark, small).orderBy("employee_rank").collect()
    expected = {}
    for r in rows:
        expected.setdefault((r.request_id, r.received_at), []).append(
            {"employee": r.employee, "overwork": [{"date_val": d.date_val, "hours": d.hours} for d in r.overwork]}
        )
    status = {(r.request_id, r.received_at): r.status for r in jobs.merge_plan_requests(spark, small).collect()}
    assert set(docs) == {k for k, s in status.items() if s == "ok"}
    for key, doc in docs.items():
        assert doc == expected.get(key, [])


def test_nest_then_flatten_gives_lines_back(spark, small):
    flat = jobs.flatten_assignments(spark, small).collect()
    t = Tables(spark, small)
    lines = P.PlanPipeline(t.sheet_rows, P.uploads_with_prefix(t.plan_files)).lines
    numbers = {(r.file_id, r.employee): r.employee_no for r in P.number_employees(lines).collect()}
    order = {}
    for r in sorted(lines.collect(), key=lambda r: (r.file_id, r.row_idx, r.member_pos)):
        order.setdefault((r.file_id, r.employee, r.project_code), []).append(
            (r.description, r.start_date.isoformat(), r.end_date.isoformat(), r.daily_hours))
    got = {}
    for r in sorted(flat, key=lambda r: r.task_pos):
        assert r.employee_no == numbers[(r.file_id, r.employee)]
        got.setdefault((r.file_id, r.employee, r.project_code), []).append(
            (r.description, r.start_date, r.end_date, r.daily_hours))
    assert got == order


def test_workbook_records_match_direct_rendering(spark, sf001):
    t = Tables(spark, sf001)
    outputs = P.uploads_with_prefix(t.plan_files, P.TIMESHEET_PREFIX).select("file_id")
    rows = t.sheet_rows.join(outputs, "file_id", "left_semi").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_id, {})[r.row_idx] = r.cells

    def blank(c):
        return c is None or c.kind in (None, "blank") or (c.kind == "text" and (c.text or "") == "")

    def value(c):
        if blank(c):
            return None
        if c.kind == "number":
            return None if (c.number is None or math.isnan(c.number) or math.isinf(c.number)) else c.number
        if c.kind == "date":
            return c.ts.isoformat()
        return c.text

    expected = {}
    for fid, sheet in by_file.items():
        last = max((i for i, cells in sheet.items() if any(not blank(c) for c in cells)), default=None)
        width = max(max((k + 1 for k, c in enumerate(cells) if not blank(c)), default=0) for cells in sheet.values())
        head = sheet.get(1, [])
        names = []
        for i in range(width):
            h = head[i] if i < len(head) else None
            names.append(f"Unnamed: {i}" if blank(h) else (h.text if h.kind == "text" else str(value(h))))
        keys = [n if names[:i].count(n) == 0 else f"{n}.{names[:i].count(n)}" for i, n in enumerate(names)]
        for row in range(2, (last or 0) + 1):
            cells = sheet.get(row, [])
            expected[(fid, row)] = {k: value(cells[i]) if i < len(cells) else None for i, k in enumerate(keys)}
    got = {(r.file_id, r.row_idx): json.loads(r.record) for r in jobs.read_workbook_records(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    for key in expected:
        assert {k: (float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else v)
                for k, v in got[key].items()} == expected[key]


def test_name_variants_match_python_fold(spark, sf001):
    import unicodedata

    lines = jobs.current_plan_lines(spark, sf001).groupBy("employee").count().collect()
    keys = {}
    for r in lines:
        keys.setdefault(unicodedata.normalize("NFC", r.employee).lower(), []).append((r.employee, r["count"]))
    expected = {(k, e, n, len(v)) for k, v in keys.items() if len(v) >= 2 for e, n in v}
    got = {(r.name_key, r.employee, r.n_lines, r.n_variants) for r in jobs.assignee_name_variants(spark, sf001).collect()}
    assert got == expected and got
