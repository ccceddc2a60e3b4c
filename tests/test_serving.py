"""Serving requests and merging stale ones again, on small tables made up for the test."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq

from tests.sheets import date, frame, plan_file, plan_rows, request, task
from workplan.jobs import notify_overwork_planners
from workplan.operators import requests
from workplan.operators.requests import rows_of_files
from workplan.plans.dispatch import serve_merge_requests
from workplan.plans.merge import run_dir, write_merges
from workplan.plans.refresh import refresh_requests

MONDAY = date(2025, 3, 3)
TOTAL = task("Total", None, None, None, None, None, 0)
AT = dt.datetime(2025, 4, 1, 9, 0)


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def one_day_plan(file_id, hours, who="An"):
    return plan_rows(file_id, "P-A", [task(1, "Design", who, MONDAY, MONDAY, "Site", hours), TOTAL])


def test_each_request_ends_once_and_refused_ones_write_nothing(spark):
    data, out = folder(), folder()
    tables = {
        "plan_files": [plan_file(1, "plans/a.xlsx"), plan_file(2, "plans/b.xlsx"), plan_file(3, "plans/bad.xlsx")],
        "sheet_rows": one_day_plan(1, 9) + one_day_plan(2, 9) + one_day_plan(3, "many"),
        "auth_events": [(1, "tester", AT - dt.timedelta(hours=1), "login", None)],
        "merge_requests": [request("ok", ["plans/a.xlsx"]), request("ok", ["plans/a.xlsx"]), request("no", ["plans/b.xlsx"], username="guest"),
                           request("bad", ["plans/a.xlsx", "plans/bad.xlsx", "plans/gone.xlsx"]), request("gone", [], summary="outputs/gone.xlsx"),
                           request("none", [])],
    }
    for name, rows in tables.items():
        pq.write_table(frame(spark, name, rows).toArrow(), os.path.join(data, f"{name}.parquet"))
    got = sorted((r.request_id, r.route, r.status, r.error_kind, r.n_overwork_days) for r in serve_merge_requests(spark, data, out).collect())
    assert got == [("bad", "merge", "failed", "rejected_task", None), ("gone", "append", "failed", "missing_file", None),
                   ("no", "merge", "refused", "no_session", None), ("none", "merge", "failed", "empty_list", None), ("ok", "merge", "ok", None, 1)]
    assert [r.request_id for r in spark.read.parquet(f"{out}/merged/workbook_manifest").collect()] == ["ok"]
    assert {r.request_id for r in spark.read.parquet(f"{out}/merged/errors").collect()} == {"bad"}


def test_the_load_of_requests_is_swept_once(spark, monkeypatch):
    sweeps, sweep = [], requests.load_spans
    monkeypatch.setattr(requests, "load_spans", lambda *a: sweeps.append(a) or sweep(*a))
    tables = [frame(spark, "merge_requests", [request("ok", ["plans/a.xlsx"])]), frame(spark, "plan_files", [plan_file(1, "plans/a.xlsx")]),
              frame(spark, "sheet_rows", one_day_plan(1, 9))]
    assert [r.n_overwork_days for r in write_merges(requests.RequestPipeline(*tables), folder()).collect()] == [1]
    assert len(sweeps) == 1


def test_each_planner_gets_one_notice_among_others(spark):
    data = folder()
    files = [(i, f"plans/{i}.xlsx", f"planner{i % 3}", AT, 1000) for i in range(6)]
    tables = {"plan_files": files, "sheet_rows": [r for i in range(6) for r in one_day_plan(i, 9, who=f"An {i}")]}
    for name, rows in tables.items():
        pq.write_table(frame(spark, name, rows).toArrow(), os.path.join(data, f"{name}.parquet"))
    assert notify_overwork_planners(spark, data).count() == 6
    out = run_dir(spark, data, "notify_overwork_planners").removeprefix("file://")
    notices = {r.planner: [d.employee for d in r.person_days] for r in spark.read.json(out).collect()}
    assert notices == {f"planner{k}": [f"An {k}", f"An {k + 3}"] for k in range(3)}
    assert not any(os.path.isdir(os.path.join(out, x)) for x in os.listdir(out))


def test_rows_of_other_files_stop_at_the_scan(spark):
    rows = frame(spark, "sheet_rows", one_day_plan(1, 9) + one_day_plan(2, 9) + one_day_plan(3, 9))
    path = folder() + "/rows"
    rows.write.parquet(path)
    kept = rows_of_files(spark.read.parquet(path), spark.createDataFrame([(1,), (3,)], "file_id long"))
    assert {r.file_id for r in kept.select("file_id").distinct().collect()} == {1, 3}
    plan = kept._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(file_id,1)" in plan and "BroadcastHashJoin" in plan


def test_only_stale_requests_are_merged_again(spark):
    later = AT + dt.timedelta(days=1)
    files = [plan_file(1, "plans/same.xlsx"), plan_file(2, "plans/same.xlsx", later), plan_file(3, "plans/new.xlsx"), plan_file(4, "plans/new.xlsx", later),
             plan_file(5, "plans/late.xlsx", later), plan_file(6, "plans/still.xlsx"), plan_file(7, "plans/broken.xlsx"), plan_file(8, "plans/broken.xlsx", later)]
    rows = [r for i, hours in enumerate([9, 9, 4, 5, 3, 2, 6, "many"], 1) for r in one_day_plan(i, hours)]
    requests = [request(n, [f"plans/{n}.xlsx"]) for n in ("same", "new", "late", "still", "broken")] + [request("both", ["plans/new.xlsx", "plans/late.xlsx", "plans/lost.xlsx"])]
    out = folder()
    found = refresh_requests(spark, frame(spark, "merge_requests", requests), frame(spark, "plan_files", files), frame(spark, "sheet_rows", rows), out)
    assert sorted(tuple(r)[:1] + tuple(r)[2:] for r in found.collect()) == [
        ("both", 2, False, False, 0), ("broken", 1, True, False, 1), ("late", 1, False, True, 1), ("new", 1, True, True, 1), ("same", 1, True, True, 0)]
    assert {r.request_id for r in spark.read.parquet(f"{out}/merged/workbook_manifest").collect()} == {"late", "new", "same"}
