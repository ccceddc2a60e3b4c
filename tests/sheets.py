"""Small hand-built tables shaped like the service's, for exact tests."""

from __future__ import annotations

import datetime as dt

from workplan.sources.tables import SCHEMAS


def text(s):
    return {"kind": "text", "text": s, "number": None, "ts": None}


def num(x):
    return {"kind": "number", "text": None, "number": float(x), "ts": None}


def date(y, m, d, hh=0, mm=0):
    return {"kind": "date", "text": None, "number": None, "ts": dt.datetime(y, m, d, hh, mm)}


def blank():
    return {"kind": "blank", "text": None, "number": None, "ts": None}


def error(code="#REF!"):
    return {"kind": "error", "text": code, "number": None, "ts": None}


def plan_rows(file_id, project_code, tasks, header7=None, header8=None):
    """Sheet rows of a plan workbook: title, M2 code, headers 7/8, tasks from row 9.

    ``tasks`` are lists of cells for columns A.. (missing trailing cells omitted).
    """
    rows = [(file_id, 1, [text("Plan")])]
    code = project_code if isinstance(project_code, dict) or project_code is None else text(project_code)
    rows.append((file_id, 2, [blank()] * 12 + [code if code is not None else blank()]))
    rows.append((file_id, 7, header7 or [text("No"), text("Task"), text("Phase"), text("People"), blank(),
                                         text("Plan"), blank(), text("Place"), text("Hours")]))
    rows.append((file_id, 8, header8 or [blank(), blank(), blank(), blank(), blank(), text("From"), text("To")]))
    for i, cells in enumerate(tasks):
        rows.append((file_id, 9 + i, cells))
    return rows


def task(marker, desc, members, start, end, place, hours):
    """One task row: A marker, B description, D members, F/G dates, H place, I hours."""
    def c(v):
        if v is None:
            return blank()
        if isinstance(v, dict):
            return v
        if isinstance(v, (int, float)):
            return num(v)
        return text(v)
    return [c(marker), c(desc), blank(), c(members), blank(), c(start), c(end), c(place), c(hours)]


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def plan_file(file_id, path, at=dt.datetime(2025, 3, 1)):
    return (file_id, path, "tester", at, 1000)


def request(request_id, paths, summary=None, at=dt.datetime(2025, 4, 1, 9, 0), username="tester"):
    return (request_id, username, at, paths, summary, at)
