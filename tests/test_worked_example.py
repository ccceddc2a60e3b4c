"""A two-file merge worked out by hand: lines, order, calendar, load, classes, runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.sheets import date, frame, plan_file, plan_rows, request, task
from workplan.operators import requests as R


def d(day):
    return date(2025, 3, day)


@pytest.fixture(scope="module")
def pipeline(spark):
    file0 = plan_rows(1, "P-A", [
        task(1, "Design", "An, Binh", d(6), d(10), "Site", 12),
        task(2, None, "Binh", d(7), d(7), None, 9),
        task(None, "Note", "An", d(6), d(6), None, 99),
        task(3, "Phase 2", None, None, None, None, None),
        task(4, "Wiring", "Chi, none,", d(7), d(11), "Office", 10),
        task("Total", None, None, None, None, None, 31),
    ])
    file1 = plan_rows(2, "P-B", [
        task(1, "Survey", "Chi", d(3), d(3), "Site", 8),
        task(2, "Review", "An", d(6), d(6), "Site", 4),
        task(3, "Commission", "Chi", d(10), d(10), "Site", 5),
        task("Total", None, None, None, None, None, 17),
    ])
    sheet_rows = frame(spark, "sheet_rows", file0 + file1)
    plan_files = frame(spark, "plan_files", [plan_file(1, "plans/P-A/a.xlsx"), plan_file(2, "plans/P-B/b.xlsx")])
    reqs = frame(spark, "merge_requests", [request("r1", ["plans/P-A/a.xlsx", "plan-store/plans/P-B/b.xlsx"])])
    return R.RequestPipeline(reqs, plan_files, sheet_rows)


def test_sheet_order(pipeline):
    rows = pipeline.timesheet().orderBy("row_no").collect()
    got = [(r.employee_no, r.employee, r.project_code, r.description) for r in rows]
    assert got == [
        (1, "An", "P-A", "Design"),
        (1, "Chi", "P-B", "Survey"),
        (1, "Chi", "P-B", "Commission"),
        (2, "An", "P-B", "Review"),
        (2, "Binh", "P-A", "Design"),
        (2, "Binh", "P-A", "Không có mô tả công việc"),
        (3, "Chi", "P-A", "Wiring"),
    ]
    assert [r.daily_hours for r in rows] == [4.0, 8.0, 5.0, 4.0, 4.0, 9.0, 3.33]


def test_calendar_goes_back(pipeline):
    cal = pipeline.calendar().orderBy("column_no").collect()
    assert [c.work_date.day for c in cal] == [6, 7, 8, 9, 10, 11, 3, 4, 5]
    assert [c.is_weekend for c in cal] == [False, False, True, True, False, False, False, False, False]


def test_overwork(pipeline):
    over = {(r.employee, r.work_date.day): float(r.total_hours) for r in pipeline.overwork().collect()}
    assert over == {("Binh", 7): 13.0, ("Chi", 10): 8.33}


def test_classes(pipeline):
    cls = R.classify_cells(pipeline.cells())
    sheet = pipeline.timesheet().select(*R.REQUEST, "file_idx", "row_idx", "member_pos", "row_no")
    got = {(r.row_no, r.work_date.day): (r.hours, r["class"]) for r in cls.join(sheet, [*R.REQUEST, "file_idx", "row_idx", "member_pos"]).collect()}
    n, w, o = "normal", "warning", "over"
    expected = {
        (1, 6): (4.0, n), (1, 7): (4.0, n), (1, 8): (0.0, n), (1, 9): (0.0, n), (1, 10): (4.0, n),
        (2, 3): (8.0, None),
        (3, 10): (5.0, w),
        (4, 6): (4.0, n),
        (5, 6): (4.0, n), (5, 7): (4.0, w), (5, 8): (0.0, n), (5, 9): (0.0, n), (5, 10): (4.0, n),
        (6, 7): (9.0, o),
        (7, 7): (3.33, n), (7, 8): (0.0, n), (7, 9): (0.0, n), (7, 10): (3.33, w), (7, 11): (3.33, n),
    }
    assert got == expected


def test_merged_ranges(pipeline):
    runs = R.label_runs(pipeline.timesheet()).collect()
    letter = {"employee_no": "A", "employee": "B", "project_code": "C"}
    got = sorted(f"{letter[r.column]}{r.first_row}:{letter[r.column]}{r.last_row}" for r in runs)
    assert got == sorted(["A2:A4", "A5:A7", "B3:B4", "B6:B7", "C3:C5", "C6:C8"])


def test_pivot_blank_is_not_zero(pipeline):
    rows = R.pivot_rows(pipeline.timesheet(), pipeline.calendar()).orderBy("row_no").collect()
    assert rows[0].hours == [4.0, 4.0, 0.0, 0.0, 4.0, None, None, None, None]
    assert rows[1].hours == [None, None, None, None, None, None, 8.0, None, None]


def test_report_lists_names_in_order(pipeline):
    rep = R.overwork_report(pipeline.overwork(), pipeline.calendar()).orderBy("employee_rank").collect()
    assert [(r.employee, [(x.date_val, x.hours) for x in r.overwork]) for r in rep] == [
        ("Binh", [("2025-03-07", 13.0)]),
        ("Chi", [("2025-03-10", 8.33)]),
    ]


def test_no_errors_and_files_resolved(pipeline):
    assert pipeline.errors().count() == 0
    res = {r.file_idx: (r.object_key, r.file_id) for r in pipeline.resolved.collect()}
    assert res == {0: ("plans/P-A/a.xlsx", 1), 1: ("plans/P-B/b.xlsx", 2)}
