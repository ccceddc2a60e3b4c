"""Replaced and late uploads in the plan stream, new requests handed on, and workbooks at their limits."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tests.sheets import date, frame, plan_file, plan_rows, request, task
from workplan.operators import requests as R
from workplan.plans.dispatch import run_requests
from workplan.plans.merge import outcomes, write_request_workbooks
from workplan.sources.workbooks import decode_workbooks
from workplan.streaming import intake, plans

MONDAY = date(2025, 3, 3)


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


TOTAL = task("Total", None, None, None, None, None, 0)  # the last row of a plan is never a task


def one_day_plan(file_id, hours):
    return plan_rows(file_id, "P-A", [task(1, "Design", "An", MONDAY, MONDAY, "Site", hours), TOTAL])


def daily(spark, out):
    return [(r.employee, float(r.total_hours)) for r in plans.current_daily_load(spark, out).collect()]


def test_a_replaced_upload_is_taken_back(spark):
    out = folder()
    old, new = plan_file(1, "plans/a.xlsx"), plan_file(2, "plans/a.xlsx", dt.datetime(2025, 3, 2))
    listed = [old]
    batches = [(one_day_plan(1, 9), [old]), (one_day_plan(2, 6), [old, new])]
    for epoch, (rows, listed) in enumerate(batches):
        plans.process_batch(spark, frame(spark, "sheet_rows", rows), epoch, lambda: frame(spark, "plan_files", listed), out)
        assert daily(spark, out) == [("An", (9.0, 6.0)[epoch])]
        assert plans.open_alerts(spark, out).count() == (1, 0)[epoch]
    plans.process_batch(spark, frame(spark, "sheet_rows", batches[1][0]), 1, frame(spark, "plan_files", [old, new]), out)
    assert daily(spark, out) == [("An", 6.0)], "a replayed batch changes nothing"


def test_rows_may_come_before_their_upload_is_listed(spark):
    out = folder()
    other = plan_file(2, "plans/b.xlsx")
    plans.process_batch(spark, frame(spark, "sheet_rows", one_day_plan(1, 5)), 0, frame(spark, "plan_files", [other]), out)
    assert daily(spark, out) == []
    both = frame(spark, "plan_files", [other, plan_file(1, "plans/a.xlsx")])
    plans.process_batch(spark, frame(spark, "sheet_rows", one_day_plan(2, 2)), 1, both, out)
    assert daily(spark, out) == [("An", 7.0)]
    assert plans.current_lines(spark, out).count() == 2


def test_requests_differing_by_microseconds_are_handed_on_once(spark):
    out, handed = folder(), []
    at = dt.datetime(2025, 4, 1, 9, 0, 0, 100)
    first, second = request("r", ["plans/a.xlsx"], at=at), request("r", ["plans/a.xlsx"], at=at.replace(microsecond=900))
    for epoch, rows in enumerate([[first], [first, second, second], [second]]):
        intake.queue_batch(spark, frame(spark, "merge_requests", rows), epoch, out,
                           lambda new, n: handed.extend((n, r.received_at.microsecond) for r in new.collect()))
    assert handed == [(0, 100), (1, 900)]
    assert intake.queued(spark, out).count() == 2


@pytest.fixture(scope="module")
def pipeline(spark):
    files = [plan_file(1, "plans/a.xlsx"), plan_file(2, "plans/none.xlsx")]
    tasks = [task(k, "Design", "An", MONDAY, MONDAY, "Site", k) for k in range(1, 6)]
    rows = plan_rows(1, "P-A", [*tasks, TOTAL]) + plan_rows(2, "P-B", [TOTAL])
    requests = [request("full", ["plans/a.xlsx"]), request("bare", ["plans/none.xlsx"])]
    return R.RequestPipeline(frame(spark, "merge_requests", requests), frame(spark, "plan_files", files), frame(spark, "sheet_rows", rows))


def test_a_request_without_lines_gets_a_header_row(spark, pipeline):
    ok = outcomes(pipeline).where("status = 'ok'")
    written = {r.request_id: r for r in write_request_workbooks(pipeline, ok, folder()).collect()}
    assert {k: (r.n_rows, r.n_day_columns) for k, r in written.items()} == {"full": (6, 1), "bare": (1, 0)}
    assert all(os.path.exists(r.path) for r in written.values())


def test_lines_beyond_a_sheet_go_to_further_workbooks(spark, pipeline):
    from workplan.sinks.workbooks import sheet_heads, sheet_lines, write_workbooks

    sheet = pipeline.timesheet()
    heads = sheet_heads(pipeline.requests.where("request_id = 'full'"), pipeline.calendar(), R.label_runs(sheet))
    written = write_workbooks(sheet_lines(sheet, pipeline.calendar(), pipeline.daily_load()), heads, folder(), lines_per_sheet=2).collect()
    assert sorted(r.n_rows for r in written) == [2, 3, 3] and len({r.path for r in written}) == 3
    files = spark.createDataFrame([(i, r.path) for i, r in enumerate(written)], "file_id long, path string")
    rows = decode_workbooks(files).where("row_idx > 1").collect()
    assert sorted(r.cells[6].number for r in rows) == [1, 2, 3, 4, 5]
    assert all(r.cells[1].text == "An" for r in rows if r.row_idx == 2), "each workbook repeats the label"


def test_only_approved_requests_run(spark):
    data, out = folder(), folder()
    at = dt.datetime(2025, 4, 1, 9, 0)
    tables = {
        "plan_files": [plan_file(1, "plans/a.xlsx")], "sheet_rows": one_day_plan(1, 5),
        "auth_events": [(1, "tester", at - dt.timedelta(hours=1), "login", None)],
    }
    for name, rows in tables.items():
        pq.write_table(frame(spark, name, rows).toArrow(), os.path.join(data, f"{name}.parquet"))
    requests = [request("in", ["plans/a.xlsx"], at=at), request("out", ["plans/a.xlsx"], at=at, username="stranger")]
    run_requests(spark, data, frame(spark, "merge_requests", requests), out)
    assert [r.request_id for r in spark.read.parquet(f"{out}/merged/workbook_manifest").collect()] == ["in"]
