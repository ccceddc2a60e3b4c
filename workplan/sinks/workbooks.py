"""Colour-coded timesheet workbooks, one per merge request.

Lines are laid against the request's calendar with array expressions and
carry only the day cells they fill, with hours and load class. The calendar and the merged label ranges are
sent once per workbook, beside its lines. A request without lines gets a
workbook with the header row only. One with more lines than a sheet can hold
gets several workbooks. Lines are written as they arrive, so a worker never holds a sheet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from workplan.functions.dates import iso_date_sql
from workplan.operators.requests import DAILY_LIMIT, PIVOT_HOURS_SQL, REQUEST
from workplan.operators.summary import HEADER_TEXTS
from workplan.sinks import xlsx
from workplan.sinks.files import atomic_output

LINES_PER_SHEET = 1_048_575  # below the header row
RUN_LETTERS = {"employee_no": "A", "employee": "B", "project_code": "C"}

MANIFEST = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("path", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("n_day_columns", T.IntegerType()),
])

LINE_COLUMNS = [*REQUEST, "row_no", "employee_no", "employee", "project_code", "description", "start_date", "end_date",
                "cells"]

# The filled day cells of a line: position among the day columns, hours and load class.
DAY_CELLS_SQL = (
    "transform(filter(transform(hours, (h, i) -> named_struct('day', i, 'hours', h)), c -> c.hours IS NOT NULL), "
    "c -> named_struct('day', c.day, 'hours', c.hours, 'class', CASE WHEN c.hours > {limit} THEN 'over' "
    "WHEN coalesce(array_contains(full_days, days[c.day]), false) THEN 'warning' "
    "WHEN c.hours < {limit} THEN 'normal' END))"
)


def day_columns(calendar: DataFrame) -> DataFrame:
    """Per request: its days in column order, and which of them are weekend days."""
    ordered = "transform(array_sort(collect_list(struct(column_no, work_date, is_weekend))), c -> c.{})"
    return calendar.groupBy(*REQUEST).agg(
        F.expr(ordered.format("work_date")).alias("days"), F.expr(ordered.format("is_weekend")).alias("weekend"))


def sheet_heads(requests: DataFrame, calendar: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per request: day columns and merged label ranges, null where it has none."""
    merges = runs.groupBy(*REQUEST).agg(F.collect_list(F.struct("column", "first_row", "last_row")).alias("merges"))
    return requests.select(*REQUEST).join(day_columns(calendar), REQUEST, "left").join(merges, REQUEST, "left").select(
        *REQUEST, F.expr("transform(days, d -> date_format(d, 'yyyy-MM-dd'))").alias("days"), "weekend", "merges")


def with_day_cells(lines: DataFrame, daily_load: DataFrame, limit: float = DAILY_LIMIT) -> DataFrame:
    """Lines with ``hours`` for each of their ``days``, as they are written; of the load, only days above ``limit`` matter."""
    full = daily_load.where(F.col("total_hours") > F.lit(limit)).groupBy(*REQUEST, "employee").agg(
        F.collect_list("work_date").alias("full_days"))
    return lines.join(full, [*REQUEST, "employee"], "left").withColumn(
        "cells", F.expr(DAY_CELLS_SQL.format(limit=limit))).select(*LINE_COLUMNS)


def sheet_lines(timesheet: DataFrame, calendar: DataFrame, daily_load: DataFrame, limit: float = DAILY_LIMIT) -> DataFrame:
    """Per line: labels, and hours and class of the days it fills."""
    laid = timesheet.join(day_columns(calendar), REQUEST).withColumn("hours", F.expr(PIVOT_HOURS_SQL))
    dates = {c: F.expr(iso_date_sql(c)) for c in ("start_date", "end_date")}
    return with_day_cells(laid, daily_load, limit).withColumns(dates)


def _safe(name: str) -> str:
    """The id with special characters percent-encoded: different ids never share a name.

    File systems allow 255 bytes, so a longer one is cut and ends in a digest of the whole.
    """
    encoded = quote(name, safe="")
    return encoded if len(encoded) <= 180 else f"{encoded[:110]}-{hashlib.sha256(name.encode()).hexdigest()}"


def workbook_name(request_id: str, received_at, part: int = 0) -> str:
    """Deterministic per request, so a rerun replaces the same file; further parts are numbered from 2."""
    stamp = pd.Timestamp(received_at).strftime("%Y%m%d_%H%M%S_%f")
    return f"timesheet_{_safe(request_id)}_{stamp}{f'_{part + 1}' if part else ''}.xlsx"


def _ordinal(v):
    """An ordinal as a number when it reads as one (appended sheets carry it as text)."""
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    try:
        return int(v)
    except (TypeError, ValueError):
        return v


class MergedLabels:
    """Merged ranges of one label column, met from the top."""

    def __init__(self, runs: list[dict], skipped: int, n_lines: int) -> None:
        cut = ((max(r["first_row"] - skipped, 2), min(r["last_row"] - skipped, n_lines + 1)) for r in runs)
        self.ranges = sorted(r for r in cut if r[0] < r[1])
        self.next = 0

    def hides(self, row: int) -> bool:
        """Whether the label of ``row`` is shown by a row above; ask for rising rows."""
        while self.next < len(self.ranges) and self.ranges[self.next][1] < row:
            self.next += 1
        return self.next < len(self.ranges) and self.ranges[self.next][0] < row


class Workbook:
    """A workbook in the making: header row, then lines as they come."""

    def __init__(self, head: dict, stream, lines_per_sheet: int) -> None:
        self.head, days, weekend = head, head["days"] or [], head["weekend"] or []
        skipped = head["part"] * lines_per_sheet  # lines in earlier workbooks
        self.labels = {letter: MergedLabels([r for r in head["merges"] or [] if r["column"] == c], skipped, head["n_lines"])
                       for c, letter in RUN_LETTERS.items()}
        self.writer = xlsx.SheetWriter(stream)
        self.writer.add([(text, xlsx.STYLE_HEADER) for text in HEADER_TEXTS] + [
            (day, xlsx.STYLE_WEEKEND_HEADER if w else xlsx.STYLE_HEADER) for day, w in zip(days, weekend)])

    def add(self, line: dict) -> None:
        """The next line; ``filled`` tells which day columns its ``hours`` stand in, without it they start at the first."""
        row = self.writer.rows + 1
        merged = [None if labels.hides(row) else line[c] for c, labels in zip(RUN_LETTERS, self.labels.values())]
        labels = [_ordinal(merged[0]), *merged[1:], line["description"], line["start_date"], line["end_date"]]
        filled = line.get("filled", range(len(line["hours"])))
        self.writer.add([(label, xlsx.STYLE_LABEL) for label in labels], (
            (len(labels) + day + 1, hours, xlsx.CLASS_STYLE.get(load, xlsx.STYLE_PLAIN))
            for day, hours, load in zip(filled, line["hours"], line["classes"]) if hours is not None))

    def close(self) -> None:
        self.writer.close(f"{letter}{a}:{letter}{b}" for letter, labels in self.labels.items() for a, b in labels.ranges)


def _records(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch. Values are taken column by column, which costs far less than row by row."""
    cells = batch.column("cells")
    at = cells.offsets.to_pylist()
    days, hours, classes = (c.to_pylist() for c in cells.values.slice(at[0], at[-1] - at[0]).flatten())
    names = [n for n in batch.schema.names if n != "cells"]
    for k, values in enumerate(zip(*(batch.column(n).to_pylist() for n in names))):
        own = slice(at[k] - at[0], at[k + 1] - at[0])
        yield dict(zip(names, values), filled=days[own], hours=hours[own], classes=classes[own])


def write_workbooks(lines: DataFrame, heads: DataFrame, out_dir: str, lines_per_sheet: int = LINES_PER_SHEET) -> DataFrame:
    """Write the workbooks of every request in ``heads`` into ``out_dir``; returns where each went.

    Each workbook's head and lines come sorted to one task, which writes them out as it reads them.
    """
    parted = lines.withColumn("part", F.floor((F.col("row_no") - 1) / lines_per_sheet).cast("int"))
    sizes = parted.groupBy(*REQUEST, "part").agg(F.count(F.lit(1)).cast("int").alias("n_lines"))
    sizes = heads.select(*REQUEST).join(sizes, REQUEST, "left").fillna(0, ["part", "n_lines"])
    heads = heads.join(sizes, REQUEST).withColumn("row_no", F.lit(0))
    keys = [*REQUEST, "part"]
    rows = heads.unionByName(parted, allowMissingColumns=True).repartition(*keys).sortWithinPartitions(*keys, "row_no")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (r for batch in batches for k in range(0, batch.num_rows, 200) for r in _records(batch.slice(k, 200)))
        for _, own in groupby(records, lambda r: [r[k] for k in keys]):
            head = next(own)
            name = workbook_name(head["request_id"], head["received_at"], head["part"])
            with atomic_output(out_dir, name) as stream:
                book = Workbook(head, stream, lines_per_sheet)
                for line in own:
                    book.add(line)
                book.close()
            found = (head["request_id"], head["received_at"], f"{out_dir.rstrip('/')}/{name}", book.writer.rows, len(head["days"] or []))
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(found, schema)], schema=schema)

    schema = to_arrow_schema(MANIFEST)
    return rows.mapInArrow(write, MANIFEST)
