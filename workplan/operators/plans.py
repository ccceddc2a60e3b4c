"""From plan workbook cells to typed tasks, timesheet lines and day cells.

A plan workbook keeps its project code in M2, a two-level header in rows 7
and 8 and one task per row from row 9: A marker, B description, D
comma-separated assignees, F start, G end (inclusive), H location, I total
hours. The last marked row is a footer and is dropped whatever it holds.

Partitioning: every step up to the lines keys on ``file_id``. The first
per-file window inserts one hash exchange on ``file_id`` and the later
de-duplication, aggregation and windows reuse it, so the whole per-file chain
costs one shuffle. A workbook sheet holds at most 1,048,576 rows, which bounds
every per-file group whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workplan.functions.cells import _lit, blank_sql, cell_sql, hours_sql, hours_state_sql, text_sql
from workplan.functions.dates import span_days_sql, working_days_from_sql
from workplan.functions.text import DEFAULT_DESCRIPTION, DEFAULT_LOCATION, clean_name_sql, round2_sql
from workplan.session import checkpoint_dir

PLAN_PREFIX = "plans/"
TIMESHEET_PREFIX = "outputs/"

FIRST_TASK_ROW = 9
PROJECT_CODE_ROW, PROJECT_CODE_COL = 2, 13
HEADER_ROW, SUB_HEADER_ROW, HEADER_COLUMNS = 7, 8, 13

# Rejection reasons in the order they are checked.
REASONS = ("bad_date", "reversed_range", "no_working_days", "bad_hours")

TASK_COLUMNS = [
    "file_id", "row_idx", "project_code", "description", "members", "start_ts", "end_ts",
    "location", "total_hours", "hours_state",
]

LINE_COLUMNS = [
    "file_id", "row_idx", "member_pos", "employee", "project_code", "description",
    "start_date", "end_date", "daily_hours", "location",
]


# ---------------------------------------------------------------- uploads

def uploads_with_prefix(plan_files: DataFrame, prefix: str = PLAN_PREFIX) -> DataFrame:
    """Uploads whose object path starts with ``prefix`` (all versions)."""
    return plan_files.where(F.col("path").startswith(prefix))


def latest_versions(plan_files: DataFrame) -> DataFrame:
    """Per object path: the current upload, how many uploads, first and last time.

    The current upload has the latest ``uploaded_at``, ties to the larger
    ``file_id``. One partial/final aggregation; no window over a hot path.
    """
    order = F.struct("uploaded_at", "file_id")
    return plan_files.groupBy("path").agg(
        F.max_by("file_id", order).alias("current_file_id"),
        F.count(F.lit(1)).alias("n_uploads"),
        F.min("uploaded_at").alias("first_at"),
        F.max("uploaded_at").alias("last_at"),
    )


def current_uploads(plan_files: DataFrame, prefix: str = PLAN_PREFIX) -> DataFrame:
    """The current upload of every path under ``prefix``: ``file_id, path``."""
    return latest_versions(uploads_with_prefix(plan_files, prefix)).select(
        F.col("current_file_id").alias("file_id"), "path"
    )


# ---------------------------------------------------------------- tasks

def _files_rows(sheet_rows: DataFrame, files: DataFrame, row_filter: Column | None = None) -> DataFrame:
    rows = sheet_rows if row_filter is None else sheet_rows.where(row_filter)
    return rows.join(files.select("file_id").distinct(), "file_id", "left_semi")


# Plan columns a task reads: (1-based column, name). A marks task rows, B is
# the description, D the assignees, F/G the dates, H the location, I the hours.
TASK_CELLS = ((1, "a"), (2, "b"), (4, "d"), (6, "f"), (7, "g"), (8, "h"), (9, "i"))


def task_rows(sheet_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Marked rows from row 9 without each file's footer, with the file's project code.

    Rows are narrowed to the cells a task reads before the per-file exchange,
    so the shuffle carries a few small structs instead of whole sheet rows.
    Copies of a sheet row (same ``file_id, row_idx``) count once: a hash
    ``distinct`` that reuses the ``file_id`` partitioning.
    """
    rows = _files_rows(
        sheet_rows, files, (F.col("row_idx") == PROJECT_CODE_ROW) | (F.col("row_idx") >= FIRST_TASK_ROW)
    )
    code = F.expr(f"CASE WHEN row_idx = {PROJECT_CODE_ROW} THEN {text_sql(cell_sql('cells', PROJECT_CODE_COL))} END")
    narrow = rows.select(
        "file_id", "row_idx", code.alias("m2"),
        *(F.expr(cell_sql("cells", n)).alias(name) for n, name in TASK_CELLS),
    ).withColumn("marked", F.expr(f"row_idx >= {FIRST_TASK_ROW} AND NOT {blank_sql('a')}"))
    per_file = Window.partitionBy("file_id")
    return (
        narrow.withColumns(
            {
                "project_code": F.max("m2").over(per_file),
                "footer_row": F.max(F.when(F.col("marked"), F.col("row_idx"))).over(per_file),
            }
        )
        .where(F.col("marked") & (F.col("row_idx") < F.col("footer_row")))
        .drop("footer_row", "marked", "m2")
        .distinct()
    )


def extract_tasks(sheet_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Typed tasks of the given plan uploads, unassigned rows dropped.

    Columns: file_id, row_idx, project_code, description, members, start_ts,
    end_ts, location, total_hours, hours_state.
    """
    rows = task_rows(sheet_rows, files).where(F.expr(f"NOT {blank_sql('d')}"))
    return rows.select(
        "file_id",
        "row_idx",
        "project_code",
        F.expr(
            f"CASE WHEN {blank_sql('b')} OR (b.kind = 'number' AND b.number = 0) "
            f"THEN {_lit(DEFAULT_DESCRIPTION)} ELSE {text_sql('b')} END"
        ).alias("description"),
        F.expr(text_sql("d")).alias("members"),
        F.expr("CASE WHEN f.kind = 'date' THEN f.ts END").alias("start_ts"),
        F.expr("CASE WHEN g.kind = 'date' THEN g.ts END").alias("end_ts"),
        F.expr(f"CASE WHEN {blank_sql('h')} THEN {_lit(DEFAULT_LOCATION)} ELSE {text_sql('h')} END").alias("location"),
        F.expr(f"CASE WHEN NOT {blank_sql('i')} THEN {hours_sql('i')} END").alias("total_hours"),
        F.expr(hours_state_sql("i")).alias("hours_state"),
    )


def with_working_days(tasks: DataFrame) -> DataFrame:
    """Adds span_days, weekend_days and working_days where both dates are in order."""
    ordered = "start_ts IS NOT NULL AND end_ts IS NOT NULL AND start_ts <= end_ts"
    return (
        tasks.withColumn("span_days", F.expr(f"CASE WHEN {ordered} THEN {span_days_sql('start_ts', 'end_ts')} END"))
        .withColumn("working_days", F.expr(working_days_from_sql("to_date(start_ts)", "span_days")))
        .withColumn("weekend_days", F.expr("CAST(span_days - working_days AS INT)"))
    )


REJECT_MESSAGE_SQL = (
    "format_string('Project %s, task ''%s'' (%s to %s): %s', "
    "coalesce(project_code, '(no code)'), description, "
    "coalesce(date_format(start_ts, 'yyyy-MM-dd'), 'no start'), "
    "coalesce(date_format(end_ts, 'yyyy-MM-dd'), 'no end'), "
    "CASE reason WHEN 'bad_date' THEN 'start or end is not a date' "
    "WHEN 'reversed_range' THEN 'start is after end' "
    "WHEN 'no_working_days' THEN 'falls only on Saturday or Sunday' "
    "ELSE 'total hours are not a number' END)"
)

REASON_SQL = (
    "CASE WHEN start_ts IS NULL OR end_ts IS NULL THEN 'bad_date' "
    "WHEN start_ts > end_ts THEN 'reversed_range' "
    "WHEN working_days = 0 THEN 'no_working_days' "
    "WHEN hours_state = 'bad' THEN 'bad_hours' END"
)


def validate_tasks(tasks: DataFrame) -> DataFrame:
    """Adds ``reason`` (null for valid tasks) and working-day counts.

    Reasons apply in order: bad_date, reversed_range, no_working_days,
    bad_hours. Tasks whose members would all be dropped are still checked.
    """
    return with_working_days(tasks).withColumn("reason", F.expr(REASON_SQL))


def rejected_tasks(validated: DataFrame) -> DataFrame:
    """The quarantine rows: one per rejected task with its reason and message."""
    return validated.where(F.col("reason").isNotNull()).select(
        "file_id", "row_idx", "project_code", "description", "reason", F.expr(REJECT_MESSAGE_SQL).alias("message"),
    )


def allocate_daily_hours(validated: DataFrame) -> DataFrame:
    """Valid tasks with ``daily_hours = round2(total_hours / working_days)``.

    Hours are not divided among assignees and no bound applies.
    """
    return validated.where(F.col("reason").isNull()).withColumn(
        "daily_hours", F.expr(round2_sql("total_hours / working_days"))
    )


def explode_members(allocated: DataFrame) -> DataFrame:
    """One line per kept assignee piece; repeats kept, names case-sensitive."""
    pieces = allocated.select(
        "*", F.posexplode(F.split(F.col("members"), ",", -1)).alias("member_pos", "piece")
    )
    return (
        pieces.withColumn("employee", F.expr(clean_name_sql("piece")))
        .where(F.col("employee").isNotNull())
        .withColumn("start_date", F.to_date("start_ts"))
        .withColumn("end_date", F.to_date("end_ts"))
        .select(*LINE_COLUMNS)
    )


def number_employees(lines: DataFrame) -> DataFrame:
    """Per file, people numbered 1..n by their first (row_idx, member_pos)."""
    first = lines.groupBy("file_id", "employee").agg(F.min(F.struct("row_idx", "member_pos")).alias("first_line"))
    return first.select(
        "file_id",
        "employee",
        F.row_number().over(Window.partitionBy("file_id").orderBy("first_line")).cast("int").alias("employee_no"),
    )


DAY_HOURS_SQL = "CASE WHEN weekday(work_date) < 5 THEN daily_hours ELSE CAST(0 AS DOUBLE) END"


def expand_days(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One cell per line and calendar day from start_date to end_date.

    Monday to Friday carry ``daily_hours``; Saturday and Sunday carry 0. The
    interval is expanded with a generator, so no join with a calendar table
    and no nested loop is needed.
    """
    cols = keep if keep is not None else ["file_id", "row_idx", "member_pos", "employee"]
    return lines.select(
        *cols,
        F.explode(F.sequence("start_date", "end_date")).alias("work_date"),
        "daily_hours",
    ).select(*cols, "work_date", F.expr(DAY_HOURS_SQL).alias("hours"))


# ---------------------------------------------------------------- headers

def flatten_headers(sheet_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Each file's thirteen column names from header rows 7 and 8.

    Row-7 labels fill rightwards from the empty string; a row-8 label that is
    blank, the number 0 or contains ``#REF`` is left off, else it is appended
    as ``top - sub``.
    """
    rows = _files_rows(sheet_rows, files, F.col("row_idx").isin(HEADER_ROW, SUB_HEADER_ROW))
    heads = rows.groupBy("file_id").agg(
        F.first(F.when(F.col("row_idx") == HEADER_ROW, F.col("cells")), ignorenulls=True).alias("top"),
        F.first(F.when(F.col("row_idx") == SUB_HEADER_ROW, F.col("cells")), ignorenulls=True).alias("sub"),
    )
    base = files.select("file_id").distinct().join(heads, "file_id", "left")
    idx = f"sequence(0, {HEADER_COLUMNS - 1})"
    tops = f"transform({idx}, i -> {text_sql('get(top, i)')})"
    sub_c = "get(sub, i)"
    subs = (
        f"transform({idx}, i -> CASE WHEN {blank_sql(sub_c)} OR ({sub_c}.kind = 'number' AND {sub_c}.number = 0) "
        f"OR coalesce(contains({text_sql(sub_c)}, '#REF'), false) THEN '' ELSE {text_sql(sub_c)} END)"
    )
    filled = f"transform({idx}, i -> coalesce(try_element_at(filter(slice(tops, 1, i + 1), x -> x IS NOT NULL), -1), ''))"
    named = (
        f"transform({idx}, i -> named_struct('col_no', i + 1, 'header', "
        "CASE WHEN subs[i] != '' THEN concat(filled[i], ' - ', subs[i]) ELSE filled[i] END))"
    )
    return (
        base.select("file_id", F.expr(tops).alias("tops"), F.expr(subs).alias("subs"))
        .withColumn("filled", F.expr(filled))
        .select("file_id", F.inline(F.expr(named)))
    )


# ---------------------------------------------------------------- bundles

class PlanPipeline:
    """The chain from sheet rows to lines for one set of plan uploads.

    Holds the intermediate DataFrames so that queries reuse one definition.
    With ``materialize=True`` the validated tasks (one row per task) are
    checkpointed into the cluster's checkpoint folder once, so queries that
    read lines, cells and rejects in several branches scan that table
    instead of decoding the sheet rows again in every branch.
    """

    def __init__(self, sheet_rows: DataFrame, files: DataFrame, materialize: bool = False):
        self.files = files
        validated = validate_tasks(extract_tasks(sheet_rows, files))
        if materialize:
            checkpoint_dir(validated.sparkSession)
            validated = validated.checkpoint()
        self.validated = validated
        self.tasks = validated.select(*TASK_COLUMNS)
        self.rejects = rejected_tasks(validated)
        self.allocated = allocate_daily_hours(validated)
        self.lines = explode_members(self.allocated)

    def cells(self, keep: list[str] | None = None) -> DataFrame:
        return expand_days(self.lines, keep)
