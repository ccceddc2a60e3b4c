"""Properties: append equals merge; results do not depend on partitioning."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tests.helpers import spark_rows
from tests.sheets import date, frame, plan_file, plan_rows, request, task
from workplan.operators import plans as P
from workplan.operators import requests as R
from workplan.operators import workload as W
from workplan.plans import append as AP
from workplan.sinks.workbooks import sheet_heads, sheet_lines, write_workbooks
from workplan.sources.tables import Tables
from workplan.sources.workbooks import decode_workbooks


def d(day):
    return date(2025, 3, day)


def test_appending_to_a_written_summary_equals_merging(spark):
    file0 = plan_rows(1, "P-A", [
        task(1, "Design", "An, Binh", d(6), d(10), "Site", 12),
        task(2, None, "Binh", d(7), d(7), None, 9),
        task(4, "Wiring", "Chi, none,", d(7), d(11), "Office", 10),
        task("Total", None, None, None, None, None, 31),
    ])
    file1 = plan_rows(2, "P-B", [
        task(1, "Survey", "Chi", d(3), d(3), "Site", 8),
        task(2, "Review", "An", d(6), d(6), "Site", 4),
        task(3, "Commission", "Chi", d(10), d(10), "Site", 5),
        task("Total", None, None, None, None, None, 17),
    ])
    plans = [plan_file(1, "plans/a.xlsx"), plan_file(2, "plans/b.xlsx")]
    sheet = frame(spark, "sheet_rows", file0 + file1)
    # Merge file 0 alone and write its timesheet.
    first = R.RequestPipeline(frame(spark, "merge_requests", [request("one", ["plans/a.xlsx"])]),
                              frame(spark, "plan_files", plans), sheet)
    ts = first.timesheet()
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    heads = sheet_heads(first.requests, first.calendar(), R.label_runs(ts))
    written = write_workbooks(sheet_lines(ts, first.calendar(), first.daily_load()), heads, out).collect()[0]
    # Read it back as a stored timesheet upload, then append file 1 to it.
    stored = decode_workbooks(spark.createDataFrame([(9, written.path)], "file_id long, path string")).drop("decode_error")
    later = dt.datetime(2025, 4, 2)
    files = frame(spark, "plan_files", plans + [plan_file(9, "outputs/summary.xlsx", at=later - dt.timedelta(hours=1))])
    append_req = frame(spark, "merge_requests", [request("two", ["plans/b.xlsx"], summary="outputs/summary.xlsx", at=later)])
    rp = R.RequestPipeline(append_req, files, sheet.unionByName(stored))
    appended = AP.append_daily_load(AP.append_cells(rp, AP.append_requests(rp)))
    merged_req = frame(spark, "merge_requests", [request("two", ["plans/a.xlsx", "plans/b.xlsx"], at=later)])
    merged = R.RequestPipeline(merged_req, files, sheet).daily_load()
    cols = ["employee", "work_date", "total_hours"]
    assert spark_rows(appended.where(F.col("total_hours") != 0), cols) == spark_rows(merged.where(F.col("total_hours") != 0), cols)


def test_results_do_not_depend_on_partitioning(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    t = Tables(spark, small)
    base = W.employee_daily_load(P.PlanPipeline(t.sheet_rows, P.current_uploads(t.plan_files)).cells())
    for n in (1, 7):
        rows = t.sheet_rows.repartition(n)
        files = t.plan_files.repartition(n)
        again = W.employee_daily_load(P.PlanPipeline(rows, P.current_uploads(files)).cells())
        assert spark_rows(again) == spark_rows(base)
