"""Named jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the service's tables as Parquet datasets (see
``workplan.sources.tables``). Jobs only assemble operators; nothing here
triggers an action unless the job's purpose is to write or validate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workplan.operators import access as A
from workplan.operators import assignments as AS
from workplan.operators import audits as AU
from workplan.operators import capacity as C
from workplan.operators import history as H
from workplan.operators import levelling as L
from workplan.operators import plans as P
from workplan.operators import requests as R
from workplan.operators import summary as S
from workplan.operators import teams as TM
from workplan.operators import workload as W
from workplan.plans import append as AP
from workplan.plans import dispatch
from workplan.plans import ingest as IN
from workplan.plans import merge as M
from workplan.plans import refresh
from workplan.session import fresh_dir
from workplan.sources import users as U
from workplan.streaming import jobs as ST
from workplan.sources.tables import Tables


def _plan_pipeline(t: Tables) -> P.PlanPipeline:
    """The plan chain over every plan upload (all versions)."""
    return P.PlanPipeline(t.sheet_rows, P.uploads_with_prefix(t.plan_files))


# ---------------------------------------------------------------- plan workbooks

def extract_plan_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed task rows of every plan upload (notes, footers and unassigned rows dropped)."""
    return _plan_pipeline(Tables(spark, data_dir)).tasks


def validate_plan_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected plan tasks, one reason each, written as the quarantine table and read back."""
    path = M.run_dir(spark, data_dir, "validate_plan_tasks")
    _plan_pipeline(Tables(spark, data_dir)).rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def task_working_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span, weekend and working days of every task with both dates in order."""
    v = P.with_working_days(_plan_pipeline(Tables(spark, data_dir)).tasks)
    return v.where(F.col("span_days").isNotNull()).select(
        "file_id", "row_idx", "span_days", "weekend_days", "working_days"
    )


def allocate_daily_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per working day of every valid task."""
    return _plan_pipeline(Tables(spark, data_dir)).allocated.select(
        "file_id", "row_idx", "working_days", "daily_hours"
    )


def explode_task_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """One timesheet line per named assignee of every valid task."""
    return _plan_pipeline(Tables(spark, data_dir)).lines


def number_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """People of each plan workbook numbered by first appearance."""
    return P.number_employees(_plan_pipeline(Tables(spark, data_dir)).lines)


def expand_task_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """One day cell per line and calendar day of its task, weekends at zero."""
    return _plan_pipeline(Tables(spark, data_dir)).cells()


def flatten_plan_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirteen column names per plan workbook from its two header rows."""
    t = Tables(spark, data_dir)
    return P.flatten_headers(t.sheet_rows, P.uploads_with_prefix(t.plan_files))


def latest_object_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored path: current upload, number of uploads, first and last time."""
    return P.latest_versions(Tables(spark, data_dir).plan_files)


def current_plan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timesheet lines of the current upload of every plan path, with the path."""
    t = Tables(spark, data_dir)
    files = P.current_uploads(t.plan_files)
    lines = P.PlanPipeline(t.sheet_rows, files).lines
    return lines.join(files, "file_id").select(
        "file_id", "row_idx", "member_pos", "path", "employee", "project_code", "description",
        "start_date", "end_date", "daily_hours", "location",
    )


# ---------------------------------------------------------------- merge requests


def _requests(t: Tables) -> R.RequestPipeline:
    return R.RequestPipeline(t.merge_requests, t.plan_files, t.sheet_rows)


def resolve_request_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's listed paths resolved to uploads, missing ones flagged."""
    return R.resolve_files(Tables(spark, data_dir).merge_requests, Tables(spark, data_dir).plan_files).drop("summary_file")


def sort_timesheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merge request's timesheet lines in sheet row order."""
    return _requests(Tables(spark, data_dir)).timesheet()


def build_request_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merge request's ordered day columns."""
    return _requests(Tables(spark, data_dir)).calendar()


def request_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned hours per request, person and day."""
    return _requests(Tables(spark, data_dir)).daily_load()


def detect_overwork(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person-days above eight hours in each merge request."""
    return _requests(Tables(spark, data_dir)).overwork()


def overwork_in_year(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Overwork restricted to days of one calendar year."""
    return _requests(Tables(spark, data_dir)).overwork().where(F.year("work_date") == year)


def overwork_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per overworked person per request, days in column order."""
    rp = _requests(Tables(spark, data_dir))
    return R.overwork_report(rp.overwork(), rp.calendar())


def overwork_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person-by-day overwork grid of each request, in long form."""
    rp = _requests(Tables(spark, data_dir))
    return R.overwork_matrix(rp.overwork(), rp.calendar())


def classify_cell_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load class of every timesheet day cell of every request."""
    return R.classify_cells(_requests(Tables(spark, data_dir)).cells())


def label_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of equal neighbouring labels shown as merged cells."""
    return R.label_runs(_requests(Tables(spark, data_dir)).timesheet())


def collect_request_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of each failing request: those of its first failing file."""
    return _requests(Tables(spark, data_dir)).errors()


def pivot_timesheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's timesheet as labels plus one hours value per day column."""
    rp = _requests(Tables(spark, data_dir))
    return R.pivot_rows(rp.timesheet(), rp.calendar())


# ---------------------------------------------------------------- stored timesheets


def _timesheet_files(t: Tables) -> DataFrame:
    return P.uploads_with_prefix(t.plan_files, P.TIMESHEET_PREFIX)


def read_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank cells of stored timesheets from row 2, with their header."""
    t = Tables(spark, data_dir)
    return S.summary_cells(t.sheet_rows, _timesheet_files(t))


def forward_fill_summary_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six label columns of stored timesheets, merged cells filled downwards."""
    t = Tables(spark, data_dir)
    return S.filled_labels(t.sheet_rows, _timesheet_files(t)).select("file_id", "row_idx", *S.LABELS)


def unpivot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day values of stored timesheets, one row per line and day column."""
    t = Tables(spark, data_dir)
    return S.unpivot_days(S.filled_labels(t.sheet_rows, _timesheet_files(t)))


def summary_weekend_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend day columns of each stored timesheet."""
    t = Tables(spark, data_dir)
    return S.weekend_columns(t.sheet_rows, _timesheet_files(t))


def summary_overwork_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """People above eight hours a day in each stored timesheet on its own."""
    t = Tables(spark, data_dir)
    return S.summary_overwork(S.unpivot_days(S.filled_labels(t.sheet_rows, _timesheet_files(t))))


def summary_weekend_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero hours typed into weekend columns of stored timesheets."""
    t = Tables(spark, data_dir)
    return S.weekend_edits(S.unpivot_days(S.filled_labels(t.sheet_rows, _timesheet_files(t))))


def read_workbook_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored timesheets as one JSON record per data row."""
    t = Tables(spark, data_dir)
    return S.workbook_records(t.sheet_rows, _timesheet_files(t))


# ---------------------------------------------------------------- workload across current plans


CELL_KEYS = ["file_id", "row_idx", "member_pos", "employee", "project_code"]


def _current(t: Tables, materialize: bool = False) -> P.PlanPipeline:
    return P.PlanPipeline(t.sheet_rows, P.current_uploads(t.plan_files), materialize=materialize)


def employee_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned hours per person and day across all current plans."""
    return W.employee_daily_load(_current(Tables(spark, data_dir)).cells())


def notify_overwork_planners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upload that pushed each person-day above eight hours, written as one notice (a JSON document) per planner."""
    t = Tables(spark, data_dir)
    uploads = P.current_uploads(t.plan_files).join(t.plan_files.select("file_id", "uploaded_by", "uploaded_at"), "file_id")
    causes = W.overwork_causes(_current(t).lines, uploads).checkpoint()
    W.planner_notices(causes).write.mode("overwrite").json(M.run_dir(spark, data_dir, "notify_overwork_planners"))
    return causes


def employee_weekly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly hours per person with the number of overloaded days."""
    return W.employee_weekly_load(employee_daily_load(spark, data_dir))


def project_planned_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours, lines and people per project and month."""
    return W.project_planned_hours(_current(Tables(spark, data_dir)).cells(CELL_KEYS))


def overwork_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive overworked weekdays per person."""
    return W.overwork_streaks(employee_daily_load(spark, data_dir))


def top_overworked_employees(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k people with the most hours above the daily limit."""
    return W.top_overworked(employee_daily_load(spark, data_dir), k=k)


def cross_project_double_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person-days planned on more than one project."""
    return W.double_booking(_current(Tables(spark, data_dir)).cells(CELL_KEYS))


def duplicate_task_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task rows entered more than once across current plans."""
    return W.duplicate_tasks(_current(Tables(spark, data_dir)).tasks)


def duplicate_workbook_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan uploads grouped by identical decoded content."""
    t = Tables(spark, data_dir)
    return W.duplicate_uploads(t.sheet_rows, P.uploads_with_prefix(t.plan_files))


def unmatched_assignees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignee names matching no staff account name, with their load."""
    t = Tables(spark, data_dir)
    return W.unmatched_assignees(_current(t).lines, t.users)


def plan_quality_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads, tasks and rejects by reason per project, over all plan uploads."""
    pp = _plan_pipeline(Tables(spark, data_dir))
    return W.plan_quality(pp.validated, pp.lines)


def request_file_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed object: requests using it, listings and missing listings."""
    t = Tables(spark, data_dir)
    return W.request_file_usage(R.resolve_files(t.merge_requests, t.plan_files))


def monthly_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned hours per person and month against weekday capacity."""
    return W.monthly_utilization(employee_daily_load(spark, data_dir))


def overwork_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects carrying the hours on overworked person-days."""
    cells = _current(Tables(spark, data_dir), materialize=True).cells(CELL_KEYS)
    return W.overwork_by_project(cells, W.employee_daily_load(cells))


def approx_distinct_assignees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct people per project and month."""
    return W.approx_distinct_people(_current(Tables(spark, data_dir)).cells(CELL_KEYS))


def approx_daily_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of person-day hours per month."""
    return W.approx_load_quantiles(employee_daily_load(spark, data_dir))


def approx_frequent_assignees(spark: SparkSession, data_dir: str) -> DataFrame:
    """People named on a large share of all current lines."""
    return W.frequent_assignees(_current(Tables(spark, data_dir)).lines)


def employee_overwork_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned hours of every person on every weekday of the plan span, flagged above the limit."""
    pp = _current(Tables(spark, data_dir), materialize=True)
    return C.overwork_calendar(pp.lines, W.employee_daily_load(pp.cells()))


def department_weekly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned hours per department and week beside its active headcount."""
    return C.department_weekly_load(employee_daily_load(spark, data_dir), Tables(spark, data_dir).users)


def project_capacity_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project and week, its people's overload against their free hours."""
    cells = _current(Tables(spark, data_dir), materialize=True).cells(CELL_KEYS)
    return C.capacity_balance(cells, W.employee_daily_load(cells))


def plan_revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each re-upload of a plan changed against the upload it replaced."""
    t = Tables(spark, data_dir)
    replaced = AU.replaced_uploads(P.uploads_with_prefix(t.plan_files))
    compared = replaced.select("file_id").unionAll(replaced.select("prev_file_id"))
    pp = P.PlanPipeline(t.sheet_rows, compared, materialize=True)
    return AU.revision_changes(replaced, pp.tasks, pp.cells())


def _plan_history(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All plan uploads, the times in which they were current, and the lines of those that ever were."""
    uploads = P.uploads_with_prefix(t.plan_files)
    periods = H.upload_periods(uploads)
    return uploads, periods, P.PlanPipeline(t.sheet_rows, periods).lines


def build_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a person's planned hours of a day with the period in which it held, written as a table."""
    _, periods, lines = _plan_history(Tables(spark, data_dir))
    path = fresh_dir(spark, "build_load_history")
    H.load_history(lines, periods).write.parquet(path)
    return spark.read.parquet(path)


def forecast_weekly_load(spark: SparkSession, data_dir: str, now: dt.date | None = None) -> DataFrame:
    """Hours to expect in the coming weeks; ``now`` is a Monday, by default that of the newest plan upload."""
    uploads, periods, lines = _plan_history(Tables(spark, data_dir))
    today = now or H.monday_of(uploads.agg(F.max("uploaded_at")).first()[0])
    return H.forecast_weeks(H.weekly_hours(lines), periods, today)


def level_workloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each person's overload goes away within their tasks' own dates; writes the levelled plan."""
    lines = _current(Tables(spark, data_dir)).lines.where("daily_hours > 0").checkpoint()
    windows = L.level_windows(lines).checkpoint()
    L.levelled_plan(lines, windows).write.parquet(fresh_dir(spark, "level_workloads"))
    return L.levelling_report(lines, windows)


def propose_reassignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours of overloaded people that colleagues on the same project could take over on the same day."""
    return L.propose_reassignments(_current(Tables(spark, data_dir), materialize=True).lines)


def summary_vs_plan_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored timesheet cells beside the hours that current plans give for the person and day."""
    t = Tables(spark, data_dir)
    stored = S.day_cells(S.filled_labels(t.sheet_rows, _timesheet_files(t)))
    return AU.stored_against_planned(stored, employee_daily_load(spark, data_dir))


def request_merge_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each merge request took to arrive, and which came hours late."""
    return AU.merge_latency(Tables(spark, data_dir).merge_requests)


def audit_merge_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge requests sent under another user's name."""
    t = Tables(spark, data_dir)
    return AU.merge_callers(t.merge_requests, t.auth_events)


def coassignment_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """People grouped into teams connected through shared tasks."""
    return TM.connected_people(_current(Tables(spark, data_dir)).lines)


# ---------------------------------------------------------------- accounts and sessions

def _events(t: Tables) -> DataFrame:
    return A.distinct_events(t.auth_events)


def first_user_per_username(spark: SparkSession, data_dir: str) -> DataFrame:
    """One account per username: the smallest user id."""
    return A.first_user_per_username(Tables(spark, data_dir).users).drop("is_active")


def attach_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login events with display name and avatar; unknown users marked."""
    t = Tables(spark, data_dir)
    return A.attach_user_profile(_events(t), t.users)


def login_session_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session id and expiry of every login."""
    return A.login_session_fields(_events(Tables(spark, data_dir)))


def current_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session table rebuilt from the log alone."""
    return A.current_sessions(Tables(spark, data_dir).auth_events)


def rebuild_session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored session table with the log applied, written as the new session table.

    The result is a function of the snapshot and the whole log, so running
    again after a stop rewrites the same table and applies no event twice.
    """
    t = Tables(spark, data_dir)
    path = M.run_dir(spark, data_dir, "rebuild_session_table")
    A.rebuild_session_table(t.sessions, t.auth_events).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def gate_access_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each logged request had a live session."""
    return A.gate_requests(Tables(spark, data_dir).auth_events)


def gate_merge_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each merge request had a live session when received; ``serve_merge_requests`` runs those that had."""
    t = Tables(spark, data_dir)
    return A.gate_merge_requests(R.distinct_requests(t.merge_requests), t.auth_events)


def session_table_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored session rows that break the table's rules."""
    return A.session_anomalies(Tables(spark, data_dir).sessions)


def expired_sessions(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Stored sessions expired by ``as_of`` (default: the newest session's creation time)."""
    sessions = Tables(spark, data_dir).sessions
    moment = as_of if as_of is not None else sessions.select(F.max("created_at")).scalar()
    return A.expired_sessions(sessions, moment)


def session_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, end reason and request count of every login's session."""
    return A.session_durations(_events(Tables(spark, data_dir)))


def peak_live_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest number of sessions live at one moment of each day, and when."""
    return A.peak_live_sessions(_events(Tables(spark, data_dir)))


def daily_access_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins, logouts, requests and users per day."""
    t = Tables(spark, data_dir)
    return A.daily_access_activity(_events(t), t.users)


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active users per day."""
    return A.approx_daily_active_users(Tables(spark, data_dir).auth_events)


def dormant_accounts(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """Accounts with no login in the last ``days`` days of the log."""
    t = Tables(spark, data_dir)
    return A.dormant_accounts(t.users, t.auth_events, days=days)


# ---------------------------------------------------------------- nested assignments


def nest_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plan workbook's lines grouped into person, project and task lists."""
    lines = _plan_pipeline(Tables(spark, data_dir)).lines
    return AS.nest_assignments(lines, P.number_employees(lines))


def flatten_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested person-project-task lists flattened back into rows, location dropped."""
    return AS.flatten_assignments(nest_assignments(spark, data_dir))


# ---------------------------------------------------------------- end-to-end merges


def merge_plan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every merge request without a summary run end to end; outputs written."""
    return M.merge_plan_requests(spark, data_dir)


def export_overwork_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each successful request's overwork report as one JSON document."""
    return M.export_overwork_reports(spark, data_dir)


def write_timesheet_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One colour-coded workbook per successful merge request."""
    return M.write_timesheet_workbooks(spark, data_dir)


def serve_merge_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every merge request served: refused without a session, else merged or appended, with how it ended."""
    return dispatch.serve_merge_requests(spark, data_dir)


def refresh_stale_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge requests whose files were replaced or arrived since, merged again, with the number of changed person-days."""
    return refresh.refresh_stale_merges(spark, data_dir)


def append_summary_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge requests naming an earlier timesheet: summary plus new files re-checked."""
    return AP.append_summary_requests(spark, data_dir)


# ---------------------------------------------------------------- landing and loading


def ingest_plan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land new plan uploads as task, quarantine, line and cell tables; report every upload."""
    return IN.ingest_plan_workbooks(spark, data_dir)


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed staff accounts without passwords, ids checked unique, written as a dimension table."""
    out = M.run_dir(spark, data_dir, "load_users")
    return U.load_users(Tables(spark, data_dir).users, out_path=out)


# ---------------------------------------------------------------- streaming


def stream_plan_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timesheet lines kept current while plan sheet rows stream in."""
    return ST.stream_plan_ingest(spark, data_dir)


def stream_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-person daily hours kept current while plans stream in (current uploads only)."""
    return ST.stream_daily_load(spark, data_dir)


def stream_overwork_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open overwork alerts after streaming plans: raised above eight hours, withdrawn below."""
    return ST.stream_overwork_alerts(spark, data_dir)


def stream_session_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session table maintained from the streamed access log."""
    return ST.stream_session_state(spark, data_dir)


def stream_request_gating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request verdicts from the streamed access log, corrected by late logins and logouts."""
    return ST.stream_request_gating(spark, data_dir)


def stream_merge_request_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct merge request queued once from the streamed request log."""
    return ST.stream_merge_request_intake(spark, data_dir)


def assignee_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of one assignee that differ only in Unicode composition or case, across current plans."""
    return W.assignee_name_variants(_current(Tables(spark, data_dir)).lines)
