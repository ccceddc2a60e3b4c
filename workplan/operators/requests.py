"""Merge requests: resolve their files, assemble each request's timesheet,
and check daily load.

A request is a distinct ``merge_requests`` row, identified by
``(request_id, received_at)``; identical deliveries count once. Its files are
the listed paths in order (``file_idx`` 0, 1, ...); an earlier timesheet to
append to, when named, is ``file_idx = -1``.

Scale: rows are numbered and label runs found in parts, so no task needs a
whole request. Loads are swept over time per person, from one row for each day on which
something changes, and become days only at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workplan.functions.dates import iso_date_sql
from workplan.functions.text import exact_hours_sql, object_key
from workplan.operators import plans as P
from workplan.operators.asof import AT_OR_BEFORE, asof_latest
from workplan.operators.numbering import number_rows
from workplan.session import checkpoint_dir

REQUEST = ["request_id", "received_at"]
DAILY_LIMIT = 8


def distinct_requests(merge_requests: DataFrame) -> DataFrame:
    """Each request once: identical rows delivered twice are one request."""
    return merge_requests.dropDuplicates()


def listings(requests: DataFrame) -> DataFrame:
    """One row per request and listed position; the summary file gets -1."""
    listed = requests.select(
        *REQUEST, "summary_file", F.posexplode("path_files").alias("file_idx", "path")
    )
    summary = requests.where(F.col("summary_file").isNotNull()).select(
        *REQUEST, "summary_file", F.lit(-1).alias("file_idx"), F.col("summary_file").alias("path")
    )
    return listed.unionByName(summary).withColumn("file_idx", F.col("file_idx").cast("int"))


def resolve_files(merge_requests: DataFrame, plan_files: DataFrame, bucket_hours: int = 24 * 7) -> DataFrame:
    """Listed paths resolved to the upload current when the request arrived.

    ``object_key`` strips everything up to the last bucket prefix; the
    upload is the one at that exact path with the latest ``uploaded_at`` not
    after ``received_at``, ties to the larger ``file_id``.
    Columns: request_id, received_at, summary_file, file_idx, path,
    object_key, file_id, found.
    """
    lst = listings(distinct_requests(merge_requests)).withColumn("object_key", object_key("path"))
    left = lst.withColumn("_t", F.col("received_at")).withColumn("_seq", F.lit(AT_OR_BEFORE))
    right = plan_files.select(
        F.col("path").alias("object_key"), F.col("uploaded_at").alias("_t"), F.col("file_id").alias("_seq"), "file_id"
    )
    resolved = asof_latest(left, right, ["object_key"], "file_id", bucket_hours=bucket_hours, out="resolved_id")
    return resolved.select(
        *REQUEST, "summary_file", "file_idx", "path", "object_key",
        F.col("resolved_id").alias("file_id"), F.col("resolved_id").isNotNull().alias("found"),
    )


BROADCAST_FILES = 2_000_000  # upload ids that may be sent to every executor


def rows_of_files(sheet_rows: DataFrame, file_ids: DataFrame) -> DataFrame:
    """Sheet rows of the given uploads (distinct ``file_id``), dropped where they are scanned.

    The range of the ids goes down to the files' statistics, and the ids themselves
    are looked up in the scanning task, so rows of other uploads are never shuffled.
    """
    n, first, last = file_ids.agg(F.count(F.lit(1)), F.min("file_id"), F.max("file_id")).first()
    near = sheet_rows.where(F.col("file_id").between(first, last))
    return near.join(F.broadcast(file_ids) if n <= BROADCAST_FILES else file_ids, "file_id", "left_semi")


class RequestPipeline:
    """Lines, cells and load of every request's listed plan files.

    Only uploads that some request lists are read, which at scale is a small
    fraction of all plan uploads. ``resolved`` replaces the uploads that were current when the requests
    arrived, and ``plans`` takes over files that are decoded already.
    """

    def __init__(self, merge_requests: DataFrame, plan_files: DataFrame, sheet_rows: DataFrame,
                 resolved: DataFrame | None = None, plans: P.PlanPipeline | None = None):
        checkpoint_dir(merge_requests.sparkSession)
        # Listings are few (requests x listed paths) and feed every branch.
        self.requests = distinct_requests(merge_requests)
        self.resolved = resolve_files(merge_requests, plan_files).checkpoint() if resolved is None else resolved
        self.sheet_rows = sheet_rows
        if plans is None:
            used = self.resolved.where("found").select("file_id").distinct()
            self.sheet_rows = rows_of_files(sheet_rows, used)
            files = P.uploads_with_prefix(plan_files).join(used, "file_id", "left_semi")
            plans = P.PlanPipeline(self.sheet_rows, files, materialize=True)
        self.plans = plans
        self.rejects = self.plans.rejects
        self.lines = self.plans.lines
        self._numbered: DataFrame | None = None
        self._timesheet: DataFrame | None = None
        self._calendar: DataFrame | None = None
        self._spans: DataFrame | None = None
        self._summary_rows: DataFrame | None = None

    def numbered_lines(self) -> DataFrame:
        """Lines with each person's number in their file, by first appearance as in ``number_employees``.

        Both windows work on rows dealt out by file, so the lines are exchanged once and not joined to themselves.
        """
        if self._numbered is not None:
            return self._numbered
        first = F.min(F.struct("row_idx", "member_pos")).over(Window.partitionBy("file_id", "employee"))
        number = F.dense_rank().over(Window.partitionBy("file_id").orderBy("first_line", "employee"))
        dealt = self.lines.repartition("file_id")
        return dealt.withColumn("first_line", first).withColumn("employee_no", number).drop("first_line")

    def keep_lines(self) -> None:
        """Work the lines out once, for jobs that read them several times."""
        if self._numbered is None:
            self._numbered = self.numbered_lines().checkpoint()
            self.lines = self._numbered.select(*P.LINE_COLUMNS)

    def summary_rows(self) -> DataFrame:
        """Sheet rows of the earlier timesheets that requests name, read once for all that need them."""
        if self._summary_rows is None:
            named = self.resolved.where((F.col("file_idx") == -1) & F.col("found")).select("file_id").distinct()
            self._summary_rows = rows_of_files(self.sheet_rows, named).checkpoint()
        return self._summary_rows

    # ------------------------------------------------------------ merges

    def merge_listings(self) -> DataFrame:
        """Found listed files (file_idx >= 0) of requests without a summary."""
        return self.resolved.where(
            F.col("summary_file").isNull() & (F.col("file_idx") >= 0) & F.col("found")
        ).select(*REQUEST, "file_idx", "file_id")

    def timesheet(self) -> DataFrame:
        """Each merge request's lines in sheet order (``row_no`` 1..n), numbered once for all that read them."""
        if self._timesheet is None:
            rows = self.merge_listings().join(self.numbered_lines(), "file_id").select(
                *REQUEST, "file_idx", "row_idx", "member_pos", "employee_no", "employee", "project_code", "description",
                "start_date", "end_date", "daily_hours")
            order = [F.col(c).asc_nulls_last() for c in ("employee_no", "employee", "project_code", "start_date")]
            numbered = number_rows(rows, REQUEST, [*order, "file_idx", "row_idx", "member_pos"])
            self._timesheet = numbered.select(*REQUEST, F.col("row_no").cast("int").alias("row_no"), *rows.columns[2:])
        return self._timesheet

    def calendar(self) -> DataFrame:
        """Each merge request's day columns, file by file, first position kept."""
        if self._calendar is not None:
            return self._calendar
        spans = self.lines.groupBy("file_id").agg(
            F.min("start_date").alias("first_day"), F.max("end_date").alias("last_day")
        )
        days = self.merge_listings().join(spans, "file_id").select(
            *REQUEST, "file_idx", F.explode(F.sequence("first_day", "last_day")).alias("work_date")
        )
        placed = days.groupBy(*REQUEST, "work_date").agg(F.min("file_idx").alias("first_idx"))
        order = Window.partitionBy(*REQUEST).orderBy("first_idx", "work_date")
        return placed.select(
            *REQUEST, "work_date",
            F.row_number().over(order).cast("int").alias("column_no"),
            (F.weekday("work_date") >= 5).alias("is_weekend"),
        )

    def cells(self) -> DataFrame:
        """Day cells of each merge request's lines."""
        rows = self.merge_listings().join(self.lines, "file_id")
        return P.expand_days(rows, keep=[*REQUEST, "file_idx", "row_idx", "member_pos", "employee"])

    def load_spans(self) -> DataFrame:
        if self._spans is not None:
            return self._spans
        return load_spans(self.merge_listings().join(self.lines, "file_id"), [*REQUEST, "employee"])

    def keep_calendar(self) -> None:
        """Lay out the day columns once, for jobs that read them several times."""
        self._calendar = self.calendar().checkpoint()

    def keep_load(self) -> None:
        """Sweep the load once, for jobs that read it several times."""
        self._spans = self.load_spans().checkpoint()

    def daily_load(self) -> DataFrame:
        """Exact total of each person and day with a cell; weekends are 0."""
        return span_days(self.load_spans())

    def overwork(self, limit: float = DAILY_LIMIT) -> DataFrame:
        return span_days(self.load_spans().where(F.col("total_hours") > F.lit(limit))).where(F.col("total_hours") > F.lit(limit))

    # ------------------------------------------------------------ outcome

    def listing_checks(self) -> DataFrame:
        """Listed files (file_idx >= 0) with their reject counts."""
        stats = self.rejects.groupBy("file_id").agg(
            F.count(F.lit(1)).alias("n_rejects"),
            F.count(F.when(F.col("reason") == "no_working_days", 1)).alias("n_weekend_only"),
        )
        return (
            self.resolved.where(F.col("file_idx") >= 0)
            .join(stats, "file_id", "left")
            .withColumn("n_rejects", F.coalesce("n_rejects", F.lit(0)))
            .withColumn("fails", ~F.col("found") | (F.col("n_rejects") > 0))
        )

    def first_failure(self) -> DataFrame:
        """Per request, its first listed file that is missing or has rejects."""
        checks = self.listing_checks().where("fails")
        return checks.groupBy(*REQUEST).agg(
            F.min_by(F.struct("file_idx", "file_id", "found", "n_rejects", "n_weekend_only"), F.col("file_idx")).alias("f")
        ).select(*REQUEST, "f.*")

    def errors(self) -> DataFrame:
        """The errors a failing request reports: those of its first failing file.

        All of that file's weekend-only rejects in row order, unless it has a
        reject of another kind, in which case only the first such one.
        """
        fail = self.first_failure().where("found")
        rej = fail.join(self.rejects.select("file_id", "row_idx", "reason"), "file_id")
        all_weekend = F.col("n_rejects") == F.col("n_weekend_only")
        other = rej.where(~all_weekend & (F.col("reason") != "no_working_days"))
        first_other = other.groupBy(*REQUEST, "file_idx").agg(
            F.min(F.struct("row_idx", "reason")).alias("r")
        ).select(*REQUEST, "file_idx", "r.row_idx", "r.reason")
        kept = rej.where(all_weekend).select(*REQUEST, "file_idx", "row_idx", "reason").unionByName(first_other)
        order = Window.partitionBy(*REQUEST).orderBy("row_idx")
        return kept.select(*REQUEST, F.row_number().over(order).cast("int").alias("error_no"), "file_idx", "row_idx", "reason")


def daily_totals(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Exact decimal total of cell hours per key; null cells add nothing."""
    return cells.groupBy(*keys).agg(
        F.coalesce(F.sum(F.expr(exact_hours_sql("hours"))), F.lit(0)).cast("decimal(28,2)").alias("total_hours")
    )


def load_spans(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Spans of days over which the weekday load of ``keys`` stays the same: ``first_day``, ``last_day``, ``total_hours``.

    A sweep over time: a line's hours come in on its first day and go out after
    its last, so a line of ten years is two rows like any other. The changes of a day are
    added up before they meet, and the running sum is the load until the next change.
    """
    hours = F.coalesce(F.expr(exact_hours_sql("daily_hours")), F.lit(0))
    edges = lines.select(*keys, F.explode(F.array(
        F.struct(F.col("start_date").alias("first_day"), hours.alias("hours"), F.lit(1).alias("lines")),
        F.struct(F.date_add("end_date", 1).alias("first_day"), (-hours).alias("hours"), F.lit(-1).alias("lines")))).alias("e")).select(*keys, "e.*")
    steps = edges.groupBy(*keys, "first_day").agg(F.sum("hours").alias("hours"), F.sum("lines").alias("lines"))
    order = Window.partitionBy(*keys).orderBy("first_day")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return steps.select(
        *keys, "first_day", F.date_sub(F.lead("first_day").over(order), 1).alias("last_day"),
        F.sum("hours").over(so_far).cast("decimal(28,2)").alias("total_hours"), F.sum("lines").over(so_far).alias("lines"),
    ).where("lines > 0").drop("lines")


def span_days(spans: DataFrame) -> DataFrame:
    """The days of load spans, each with its total; nobody works on weekends."""
    days = spans.withColumn("work_date", F.explode(F.sequence("first_day", "last_day"))).drop("first_day", "last_day")
    total = F.when(F.weekday("work_date") < 5, F.col("total_hours")).otherwise(0).cast("decimal(28,2)")
    return days.select(*[c for c in days.columns if c != "total_hours"], total.alias("total_hours"))


def overwork_report(overwork: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per request and overworked person: days in column order, rank by name."""
    days = overwork.join(calendar.select(*REQUEST, "work_date", "column_no"), [*REQUEST, "work_date"])
    grouped = days.groupBy(*REQUEST, "employee").agg(
        F.array_sort(
            F.collect_list(F.struct("column_no", F.expr(iso_date_sql("work_date")).alias("date_val"),
                                    F.col("total_hours").cast("double").alias("hours")))
        ).alias("days")
    )
    rank = Window.partitionBy(*REQUEST).orderBy("employee")
    return grouped.select(
        *REQUEST, "employee",
        F.row_number().over(rank).cast("int").alias("employee_rank"),
        F.expr("transform(days, d -> named_struct('date_val', d.date_val, 'hours', d.hours))").alias("overwork"),
    )


def overwork_matrix(overwork: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every calendar day for every overworked person; hours only where over."""
    people = overwork.select(*REQUEST, "employee").distinct()
    grid = people.join(calendar.select(*REQUEST, "work_date", "column_no"), REQUEST)
    return grid.join(
        overwork.select(*REQUEST, "employee", "work_date", F.col("total_hours").cast("double").alias("hours")),
        [*REQUEST, "employee", "work_date"], "left",
    ).select(*REQUEST, "employee", "work_date", "column_no", "hours")


CLASS_SQL = (
    "CASE WHEN hours IS NULL THEN NULL WHEN hours > {limit} THEN 'over' "
    "WHEN overworked_day THEN 'warning' WHEN hours < {limit} THEN 'normal' END"
)


def classify_cells(cells: DataFrame, limit: float = DAILY_LIMIT) -> DataFrame:
    """Each cell's load class as the coloured workbook shows it.

    The person-day total is a window sum over (request, employee, day), so
    cells keep their identity without a join back to the totals.
    """
    day = Window.partitionBy(*REQUEST, "employee", "work_date")
    total = F.coalesce(F.sum(F.expr(exact_hours_sql("hours"))).over(day), F.lit(0))
    return cells.withColumn("overworked_day", total > F.lit(limit)).withColumn(
        "class", F.expr(CLASS_SQL.format(limit=limit))
    ).select(*REQUEST, "file_idx", "row_idx", "member_pos", "work_date", "hours", "overworked_day", "class")


RUN_COLUMNS = ("employee_no", "employee", "project_code")


RUN_ROWS = 10_000  # rows in which runs are found together


def join_neighbours(pieces: DataFrame, keys: list[str]) -> DataFrame:
    """``pieces`` (``first``, ``last``, ``value``) of ``keys``, with those joined that follow one another and have equal values."""
    order = Window.partitionBy(*keys).orderBy("first")
    goes_on = (F.lag("last").over(order) + 1).eqNullSafe(F.col("first")) & F.lag("value").over(order).eqNullSafe(F.col("value"))
    runs = pieces.withColumn("new", F.when(goes_on, 0).otherwise(1)).withColumn(
        "run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*keys, "run").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.first("value").alias("value")).drop("run")


def label_runs(timesheet: DataFrame, block: int = RUN_ROWS) -> DataFrame:
    """Runs of two or more equal neighbouring labels (the merged cells).

    Each label column is independent; two nulls are equal. Runs are found in blocks of
    ``block`` rows, and those that touch the edge of a block are stitched to their neighbours, so
    no task needs a whole timesheet.
    """
    stacked = timesheet.select(
        *REQUEST, F.col("row_no").alias("first"), F.col("row_no").alias("last"), F.expr(f"(row_no - 1) div {block}").alias("block"),
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in RUN_COLUMNS
        ])).alias("l"),
    ).select("*", "l.column", "l.value").drop("l")
    pieces = join_neighbours(stacked, [*REQUEST, "column", "block"])
    # Runs inside a block are done: each is a group of its own.
    inside = F.when(((F.col("first") - 1) % block != 0) & (F.col("last") % block != 0), F.col("first"))
    runs = join_neighbours(pieces.withColumn("inside", inside), [*REQUEST, "column", "inside"])
    return runs.where(F.col("last") > F.col("first")).select(
        *REQUEST, "column", (F.col("first") + 1).cast("int").alias("first_row"), (F.col("last") + 1).cast("int").alias("last_row")
    )


PIVOT_HOURS_SQL = (
    "transform(days, d -> CASE WHEN d >= start_date AND d <= end_date THEN "
    "CASE WHEN weekday(d) < 5 THEN daily_hours ELSE CAST(0 AS DOUBLE) END END)"
)


def pivot_rows(timesheet: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each line with one hours element per calendar column, blank as null.

    The calendar of a request is one small array; lines are laid against it
    with ``transform`` instead of a pivot, so no column list ever reaches the
    driver and the number of day columns is not limited.
    """
    cal = calendar.groupBy(*REQUEST).agg(
        F.expr("transform(array_sort(collect_list(struct(column_no, work_date))), c -> c.work_date)").alias("days")
    )
    return timesheet.join(cal, REQUEST).select(
        *REQUEST, "row_no", "employee_no", "employee", "project_code", "description",
        F.expr(iso_date_sql("start_date")).alias("start_date"),
        F.expr(iso_date_sql("end_date")).alias("end_date"),
        F.expr(PIVOT_HOURS_SQL).alias("hours"),
    )
