"""Stored timesheet workbooks read back as tables.

A timesheet sheet has a header row (six labels, then one ``yyyy-MM-dd`` text
per day column, maybe trailing notes) and one line per row from row 2. Label
cells of a run are merged in the workbook, so only the first row of a run
holds the value; reading back fills them downwards. Day cells are taken as
they stand, hand edits included.

Each file's header row travels to its data rows through a window on
``file_id``, so reading needs one exchange and no join. A sheet holds at most
1,048,576 rows, which bounds each window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workplan.functions.cells import blank_sql, cell_sql, number_text_sql, plain_decimal_sql, text_sql
from workplan.functions.dates import parse_iso_date_sql

LABELS = ("employee_no", "employee", "project_code", "description", "start_date", "end_date")
N_LABELS = len(LABELS)

# Header texts of a written timesheet, in column order.
HEADER_TEXTS = ("STT", "Tên nhân sự", "Mã dự án", "Mô tả công việc", "Thời gian bắt đầu", "Thời gian kết thúc")


def sheet_with_header(sheet_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct sheet rows of ``files`` with the file's row-1 cells as ``header_cells``.

    Rows are dealt out by file once; dropping copies and the window both work on that.
    """
    rows = sheet_rows.join(files.select("file_id").distinct(), "file_id", "left_semi").repartition("file_id").distinct()
    per_file = Window.partitionBy("file_id")
    return rows.withColumn(
        "header_cells", F.first(F.when(F.col("row_idx") == 1, F.col("cells")), ignorenulls=True).over(per_file)
    )


def summary_cells(sheet_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Every non-blank cell from row 2 with its position and header text."""
    rows = sheet_with_header(sheet_rows, files).where(F.col("row_idx") >= 2)
    exploded = rows.select("file_id", "row_idx", "header_cells", F.posexplode("cells").alias("pos", "c"))
    return exploded.where(F.expr(f"NOT {blank_sql('c')}")).select(
        "file_id", "row_idx",
        (F.col("pos") + 1).cast("int").alias("col_no"),
        F.expr(text_sql("get(header_cells, pos)")).alias("header"),
        F.col("c.kind").alias("kind"), F.col("c.text").alias("text"), F.col("c.number").alias("number"),
    )


def _label_text(i: int) -> str:
    c = cell_sql("cells", i + 1)
    return f"CASE WHEN {blank_sql(c)} THEN NULL WHEN {c}.kind = 'number' THEN {number_text_sql(c + '.number')} ELSE {text_sql(c)} END"


def filled_labels(sheet_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Data rows with the six label columns filled downwards (merged cells undone).

    Rows 2 and later that hold a non-blank cell; each label is the row's own
    value or the nearest earlier one in the same file. Also keeps ``cells``
    and ``header_cells`` for day-column readers.
    """
    rows = sheet_with_header(sheet_rows, files).where(
        (F.col("row_idx") >= 2) & F.expr(f"exists(cells, c -> NOT {blank_sql('c')})")
    )
    above = Window.partitionBy("file_id").orderBy("row_idx").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(
        "file_id", "row_idx", "cells", "header_cells",
        *(F.last(F.expr(_label_text(i)), ignorenulls=True).over(above).alias(name) for i, name in enumerate(LABELS)),
    )


DAY_VALUE_SQL = (
    "CASE WHEN c.kind = 'number' THEN c.number "
    f"WHEN c.kind = 'text' THEN {plain_decimal_sql('c.text')} END"
)


def day_cells(filled: DataFrame) -> DataFrame:
    """One row per data row and day column whose cell isn't blank; ``hours`` is null if it holds no number.

    Day columns are positions after the six labels whose header is an exact
    ``yyyy-MM-dd`` text naming a real date. A number gives itself, text
    holding a plain decimal gives that number.
    """
    exploded = filled.select(
        "file_id", "row_idx", "employee", "header_cells", F.posexplode("cells").alias("pos", "c")
    ).where((F.col("pos") >= N_LABELS) & F.expr(f"NOT {blank_sql('c')}"))
    head = "get(header_cells, pos)"
    with_day = exploded.select(
        "file_id", "row_idx", (F.col("pos") + 1).cast("int").alias("col_no"), "employee",
        F.expr(f"CASE WHEN {head}.kind = 'text' THEN {parse_iso_date_sql(head + '.text')} END").alias("work_date"),
        F.expr(DAY_VALUE_SQL).alias("hours"),
    )
    return with_day.where(F.col("work_date").isNotNull())


def unpivot_days(filled: DataFrame) -> DataFrame:
    """The day cells that hold a number."""
    return day_cells(filled).where(F.col("hours").isNotNull())


def header_days(sheet_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Row-1 positions whose header is an exact ``yyyy-MM-dd`` date: file_id, col_no, work_date."""
    head = sheet_rows.where(F.col("row_idx") == 1).join(files.select("file_id").distinct(), "file_id", "left_semi")
    cells = head.select("file_id", F.posexplode("cells").alias("pos", "c")).distinct()
    return cells.select(
        "file_id", (F.col("pos") + 1).cast("int").alias("col_no"),
        F.expr(f"CASE WHEN c.kind = 'text' THEN {parse_iso_date_sql('c.text')} END").alias("work_date"),
    ).where(F.col("work_date").isNotNull())


def weekend_columns(sheet_rows: DataFrame, files: DataFrame) -> DataFrame:
    return header_days(sheet_rows, files).where(F.weekday("work_date") >= 5)


def summary_overwork(days: DataFrame, limit: float = 8) -> DataFrame:
    """Per file, person and day: exact sum of day values above ``limit``."""
    from workplan.operators.requests import daily_totals

    return (
        daily_totals(days.where(F.col("employee").isNotNull()), ["file_id", "employee", "work_date"])
        .where(F.col("total_hours") > F.lit(limit))
    )


def weekend_edits(days: DataFrame) -> DataFrame:
    """Day values on Saturday or Sunday that are not 0."""
    return days.where((F.weekday("work_date") >= 5) & (F.col("hours") != 0)).select(
        "file_id", "row_idx", "col_no", "employee", "work_date", "hours"
    )


# ---------------------------------------------------------------- records

_KEY_SQL = (
    "transform(sequence(0, width - 1), i -> "
    "coalesce(CASE WHEN {blank} THEN NULL ELSE {text} END, concat('Unnamed: ', i)))"
)


def workbook_records(sheet_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Each data row as one JSON object keyed by the header row.

    Keys: header text, ``Unnamed: i`` when blank, ``.1``, ``.2`` appended to
    repeats, leaving out numbers that would give a key twice. Rows from 2 to the file's last non-empty row; an absent row gives
    all nulls. Text stays text, numbers are JSON numbers, dates ISO
    date-times; blanks, NaN and infinities are null; every key is present.
    """
    rows = sheet_rows.join(files.select("file_id").distinct(), "file_id", "left_semi").distinct()
    last_filled = F.expr(
        f"aggregate(sequence(0, size(cells) - 1), -1, (acc, i) -> CASE WHEN NOT {blank_sql('get(cells, i)')} THEN i ELSE acc END)"
    )
    marked = rows.withColumn("last_pos", last_filled)
    shape = marked.groupBy("file_id").agg(
        F.max(F.when(F.col("last_pos") >= 0, F.col("row_idx"))).alias("last_row"),
        (F.max("last_pos") + 1).alias("width"),
        F.first(F.when(F.col("row_idx") == 1, F.col("cells")), ignorenulls=True).alias("header_cells"),
    ).where(F.col("last_row").isNotNull())
    h = "get(header_cells, i)"
    names = shape.withColumn(
        "names", F.expr(_KEY_SQL.format(blank=blank_sql(h), text=text_sql(h)))
    ).withColumn(
        "keys",
        F.expr(
            "aggregate(names, cast(array() AS array<string>), (keys, n) -> concat(keys, array(CASE WHEN array_contains(keys, n) THEN "
            "concat(n, '.', filter(sequence(1, size(names)), k -> NOT array_contains(names, concat(n, '.', k)) "
            "AND NOT array_contains(keys, concat(n, '.', k)))[0]) ELSE n END)))"
        ),
    )
    grid = names.where(F.col("last_row") >= 2).select(
        "file_id", "keys", "width", F.explode(F.sequence(F.lit(2), F.col("last_row"))).alias("row_idx")
    )
    data = grid.join(rows.where(F.col("row_idx") >= 2).select("file_id", "row_idx", "cells"), ["file_id", "row_idx"], "left")
    c = "get(cells, i)"
    value = (
        f"CASE WHEN {blank_sql(c)} THEN 'null' "
        f"WHEN {c}.kind = 'number' THEN CASE WHEN {c}.number IS NULL OR isnan({c}.number) "
        f"OR abs({c}.number) = double('inf') THEN 'null' ELSE CAST({c}.number AS STRING) END "
        f"WHEN {c}.kind = 'date' THEN to_json(array(date_format({c}.ts, \"yyyy-MM-dd'T'HH:mm:ss\"))) "
        f"WHEN {c}.kind = 'bool' AND lower({c}.text) IN ('true', 'false') THEN lower({c}.text) "
        f"ELSE to_json(array({c}.text)) END"
    )
    pairs = (
        "concat('{', array_join(transform(sequence(0, width - 1), i -> concat("
        "substring(to_json(array(keys[i])), 2, length(to_json(array(keys[i]))) - 2), ':', "
        f"CASE WHEN ({value}) LIKE '[%' THEN substring(({value}), 2, length(({value})) - 2) ELSE ({value}) END"
        ")), ','), '}')"
    )
    return data.select("file_id", "row_idx", F.expr(pairs).alias("record"))
