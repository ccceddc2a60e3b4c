"""Written timesheet workbooks read back: styles, merges, and the summary readers."""

import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from tests.sheets import frame, plan_file, plan_rows, request, task, date, text
from workplan.operators import requests as R
from workplan.operators import summary as S
from workplan.sinks import xlsx
from workplan.sinks.workbooks import sheet_heads, sheet_lines, write_workbooks
from workplan.sources.workbooks import decode_workbooks


def d(day):
    return date(2025, 3, day)


@pytest.fixture(scope="module")
def written(spark):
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
    sheet_rows = frame(spark, "sheet_rows", file0 + file1)
    plan_files = frame(spark, "plan_files", [plan_file(1, "plans/P-A/a.xlsx"), plan_file(2, "plans/P-B/b.xlsx")])
    reqs = frame(spark, "merge_requests", [request("r/1 [x]", ["plans/P-A/a.xlsx", "plans/P-B/b.xlsx"])])
    rp = R.RequestPipeline(reqs, plan_files, sheet_rows)
    sheet = rp.timesheet()
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    heads = sheet_heads(rp.requests, rp.calendar(), R.label_runs(sheet))
    manifest = write_workbooks(sheet_lines(sheet, rp.calendar(), rp.daily_load()), heads, out).collect()
    return rp, manifest


def test_manifest(written):
    rp, manifest = written
    assert len(manifest) == 1
    m = manifest[0]
    assert m.n_rows == 8 and m.n_day_columns == 9
    assert "r%2F1%20%5Bx%5D" in os.path.basename(m.path) and os.path.exists(m.path)


def test_styles_and_merges(written):
    _, manifest = written
    with zipfile.ZipFile(manifest[0].path) as z:
        sheet = z.read("xl/worksheets/sheet1.xml").decode()
        styles = z.read("xl/styles.xml").decode()
    for rgb in ("D9EAF7", "FADADD", "E2F0CB", "F7DC6F", "FF6666"):
        assert rgb in styles
    for ref in ("A2:A4", "A5:A7", "B3:B4", "B6:B7", "C3:C5", "C6:C8"):
        assert f'<mergeCell ref="{ref}"/>' in sheet
    assert 'r="I1" s="2"' in sheet  # 2025-03-08, a Saturday: weekend header fill
    assert 'r="H7" s="6"' in sheet  # Binh, 9 hours on the 7th (column H): over


def test_read_back_as_summary(spark, written):
    rp, manifest = written
    files = spark.createDataFrame([(99, manifest[0].path)], "file_id long, path string")
    rows = decode_workbooks(files)
    assert rows.where(F.col("decode_error").isNotNull()).count() == 0
    sheet_rows = rows.drop("decode_error")
    labels = S.filled_labels(sheet_rows, files).orderBy("row_idx").collect()
    assert [r.employee for r in labels] == ["An", "Chi", "Chi", "An", "Binh", "Binh", "Chi"]
    assert [r.employee_no for r in labels] == ["1", "1", "1", "2", "2", "2", "3"]
    days = S.unpivot_days(S.filled_labels(sheet_rows, files))
    back = {(r.employee, r.work_date): float(r.total_hours)
            for r in R.daily_totals(days, ["employee", "work_date"]).collect()}
    direct = {(r.employee, r.work_date): float(r.total_hours) for r in rp.daily_load().collect()}
    assert back == direct


def test_corrupt_file_gives_error_row(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bad = os.path.join(folder, "_broken [1].xlsx")
    with open(bad, "wb") as f:
        f.write(b"not a zip")  # deliberately corrupted content, made up for the test
    files = spark.createDataFrame([(1, bad), (2, os.path.join(folder, "missing.xlsx"))], "file_id long, path string")
    got = {r.file_id: r.decode_error for r in decode_workbooks(files).collect()}
    assert set(got) == {1, 2} and all(got.values())


def test_codec_reads_dates_and_shared_strings():
    # A workbook written by another tool: shared strings, a date-formatted number, the 1904 epoch.
    sheet = ('<?xml version="1.0"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
             '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="C2" s="1"><v>0</v></c><c r="D2" t="e"><v>#REF!</v></c></row>'
             '</sheetData></worksheet>')
    styles = ('<?xml version="1.0"?><styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
              '<numFmts count="1"><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/></numFmts>'
              '<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="164"/></cellXfs></styleSheet>')
    wb = ('<?xml version="1.0"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
          'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><workbookPr date1904="1"/>'
          '<sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
    rels = ('<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="x"/></Relationships>')
    shared = ('<?xml version="1.0"?><sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
              '<si><r><t>Rich </t></r><r><t>text</t></r></si></sst>')
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "w.xlsx")
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/styles.xml", styles)
        z.writestr("xl/sharedStrings.xml", shared)
    with open(path, "rb") as f:
        rows = xlsx.read_sheet(f.read())
    assert rows[0][0] == 2
    cells = rows[0][1]
    assert cells[0]["text"] == "Rich text" and cells[1]["kind"] == "blank"
    assert cells[2]["kind"] == "date" and cells[2]["ts"].year == 1904
    assert cells[3] == {"kind": "error", "text": "#REF!", "number": None, "ts": None}


def test_appended_workbooks_read_back_to_their_totals(spark, sf001):
    from workplan.plans import append as AP

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    result = AP.append_summary_requests(spark, sf001, out_dir=out)
    manifest = spark.read.parquet(os.path.join(out, "workbook_manifest")).collect()
    assert manifest
    files = spark.createDataFrame([(i, m.path) for i, m in enumerate(manifest)], "file_id long, path string")
    rows = decode_workbooks(files).drop("decode_error")
    days = S.unpivot_days(S.filled_labels(rows, files))
    back = R.daily_totals(days.where(F.col("employee").isNotNull()), ["file_id", "employee", "work_date"]).collect()
    # Days made only of blank-hour cells total 0 but leave no cell in the sheet: compare non-zero totals.
    got = {(manifest[r.file_id].request_id, r.employee, r.work_date): float(r.total_hours) for r in back
           if r.total_hours != 0}
    want = {(r.request_id, r.employee, r.work_date): float(r.total_hours) for r in result.collect()
            if r.total_hours != 0 and any(m.request_id == r.request_id and m.received_at == r.received_at for m in manifest)}
    assert got == want


def test_a_sheet_is_written_without_being_held():
    """Twenty thousand lines of fifty days must not take more memory than a few of them."""
    import io
    import tracemalloc

    from workplan.sinks.workbooks import Workbook

    class Sink(io.RawIOBase):
        def write(self, data):
            return len(data)

    head = {"days": ["2025-03-03"] * 50, "weekend": [False] * 50, "merges": [{"column": "employee", "first_row": 2, "last_row": 9000}],
            "part": 0, "n_lines": 20_000}
    line = {"employee_no": 1, "employee": "An", "project_code": "P", "description": "Design", "start_date": "2025-03-03",
            "end_date": "2025-03-03", "hours": [9.0] * 50, "classes": ["over"] * 50}
    tracemalloc.start()
    book = Workbook(head, Sink(), 1_048_575)
    for _ in range(20_000):
        book.add(line)
    book.close()
    assert tracemalloc.get_traced_memory()[1] < 2_000_000
    tracemalloc.stop()


def test_lines_carry_only_the_days_they_fill(written):
    rp, _ = written
    lines = sheet_lines(rp.timesheet(), rp.calendar(), rp.daily_load()).collect()
    assert {(r.employee, r.start_date): len(r.cells) for r in lines if r.project_code == "P-B"} == {
        ("Chi", "2025-03-03"): 1, ("An", "2025-03-06"): 1, ("Chi", "2025-03-10"): 1}
    assert rp.calendar().count() == 9


def test_kept_lines_are_those_worked_out_anew(written):
    from workplan.operators.plans import number_employees

    rp, _ = written
    numbered = rp.lines.join(number_employees(rp.lines), ["file_id", "employee"])
    kept = R.RequestPipeline(rp.requests, rp.plans.files, rp.sheet_rows, rp.resolved, rp.plans)
    kept.keep_lines()
    assert "LogicalRDD" in kept.lines._jdf.queryExecution().analyzed().toString(), "read back, not decoded again"
    assert sorted(kept.numbered_lines().select(*numbered.columns).collect()) == sorted(numbered.collect())
