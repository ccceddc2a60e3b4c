"""Every query with a DuckDB statement returns the same rows on the sf0.01 tables."""

import pytest

from tests.helpers import diff, duck_connect, duck_rows, spark_rows
from workplan import jobs
from workplan.operators import access_sql, audits_sql, capacity_sql, history_sql, plans_sql, requests_sql, summary_sql, workload_sql
from workplan.plans import merge_sql

CASES = {
    "extract_plan_tasks": plans_sql.EXTRACT_PLAN_TASKS_SQL,
    "validate_plan_tasks": plans_sql.VALIDATE_PLAN_TASKS_SQL,
    "task_working_days": plans_sql.TASK_WORKING_DAYS_SQL,
    "allocate_daily_hours": plans_sql.ALLOCATE_DAILY_HOURS_SQL,
    "explode_task_members": plans_sql.EXPLODE_TASK_MEMBERS_SQL,
    "number_employees": plans_sql.NUMBER_EMPLOYEES_SQL,
    "expand_task_days": plans_sql.EXPAND_TASK_DAYS_SQL,
    "current_plan_lines": plans_sql.CURRENT_PLAN_LINES_SQL,
    "latest_object_versions": plans_sql.LATEST_OBJECT_VERSIONS_SQL,
    "employee_daily_load": plans_sql.EMPLOYEE_DAILY_LOAD_SQL,
    "resolve_request_files": requests_sql.RESOLVE_REQUEST_FILES_SQL,
    "sort_timesheet": requests_sql.SORT_TIMESHEET_SQL,
    "build_request_calendar": requests_sql.BUILD_REQUEST_CALENDAR_SQL,
    "request_daily_load": requests_sql.REQUEST_DAILY_LOAD_SQL,
    "detect_overwork": requests_sql.DETECT_OVERWORK_SQL,
    "overwork_in_year": requests_sql.OVERWORK_IN_YEAR_SQL,
    "overwork_report": requests_sql.OVERWORK_REPORT_SQL,
    "overwork_matrix": requests_sql.OVERWORK_MATRIX_SQL,
    "classify_cell_load": requests_sql.CLASSIFY_CELL_LOAD_SQL,
    "label_runs": requests_sql.LABEL_RUNS_SQL,
    "collect_request_errors": requests_sql.COLLECT_REQUEST_ERRORS_SQL,
    "pivot_timesheet_rows": requests_sql.PIVOT_TIMESHEET_ROWS_SQL,
    "read_summary_table": summary_sql.READ_SUMMARY_TABLE_SQL,
    "forward_fill_summary_labels": summary_sql.FORWARD_FILL_SUMMARY_LABELS_SQL,
    "unpivot_summary": summary_sql.UNPIVOT_SUMMARY_SQL,
    "summary_weekend_columns": summary_sql.SUMMARY_WEEKEND_COLUMNS_SQL,
    "summary_overwork_recheck": summary_sql.SUMMARY_OVERWORK_RECHECK_SQL,
    "summary_weekend_edits": summary_sql.SUMMARY_WEEKEND_EDITS_SQL,
    "employee_weekly_load": workload_sql.EMPLOYEE_WEEKLY_LOAD_SQL,
    "project_planned_hours": workload_sql.PROJECT_PLANNED_HOURS_SQL,
    "overwork_streaks": workload_sql.OVERWORK_STREAKS_SQL,
    "top_overworked_employees": workload_sql.TOP_OVERWORKED_EMPLOYEES_SQL,
    "cross_project_double_booking": workload_sql.CROSS_PROJECT_DOUBLE_BOOKING_SQL,
    "duplicate_task_rows": workload_sql.DUPLICATE_TASK_ROWS_SQL,
    "duplicate_workbook_uploads": workload_sql.DUPLICATE_WORKBOOK_UPLOADS_SQL,
    "unmatched_assignees": workload_sql.UNMATCHED_ASSIGNEES_SQL,
    "plan_quality_by_project": workload_sql.PLAN_QUALITY_BY_PROJECT_SQL,
    "request_file_usage": workload_sql.REQUEST_FILE_USAGE_SQL,
    "monthly_utilization": workload_sql.MONTHLY_UTILIZATION_SQL,
    "overwork_by_project": workload_sql.OVERWORK_BY_PROJECT_SQL,
    "employee_overwork_calendar": capacity_sql.EMPLOYEE_OVERWORK_CALENDAR_SQL,
    "department_weekly_load": capacity_sql.DEPARTMENT_WEEKLY_LOAD_SQL,
    "project_capacity_balance": capacity_sql.PROJECT_CAPACITY_BALANCE_SQL,
    "build_load_history": history_sql.BUILD_LOAD_HISTORY_SQL,
    "forecast_weekly_load": history_sql.FORECAST_WEEKLY_LOAD_SQL,
    "plan_revision_changes": audits_sql.PLAN_REVISION_CHANGES_SQL,
    "summary_vs_plan_drift": audits_sql.SUMMARY_VS_PLAN_DRIFT_SQL,
    "request_merge_latency": audits_sql.REQUEST_MERGE_LATENCY_SQL,
    "audit_merge_callers": audits_sql.AUDIT_MERGE_CALLERS_SQL,
    "first_user_per_username": access_sql.FIRST_USER_PER_USERNAME_SQL,
    "attach_user_profile": access_sql.ATTACH_USER_PROFILE_SQL,
    "login_session_fields": access_sql.LOGIN_SESSION_FIELDS_SQL,
    "current_sessions": access_sql.CURRENT_SESSIONS_SQL,
    "rebuild_session_table": access_sql.REBUILD_SESSION_TABLE_SQL,
    "gate_access_requests": access_sql.GATE_ACCESS_REQUESTS_SQL,
    "gate_merge_requests": access_sql.GATE_MERGE_REQUESTS_SQL,
    "session_table_anomalies": access_sql.SESSION_TABLE_ANOMALIES_SQL,
    "expired_sessions": access_sql.EXPIRED_SESSIONS_SQL,
    "session_durations": access_sql.SESSION_DURATIONS_SQL,
    "peak_live_sessions": access_sql.PEAK_LIVE_SESSIONS_SQL,
    "notify_overwork_planners": plans_sql.NOTIFY_OVERWORK_PLANNERS_SQL,
    "daily_access_activity": access_sql.DAILY_ACCESS_ACTIVITY_SQL,
    "dormant_accounts": access_sql.DORMANT_ACCOUNTS_SQL,
    "merge_plan_requests": merge_sql.MERGE_PLAN_REQUESTS_SQL,
    "append_summary_requests": merge_sql.APPEND_SUMMARY_REQUESTS_SQL,
    "serve_merge_requests": merge_sql.SERVE_MERGE_REQUESTS_SQL,
    "refresh_stale_merges": merge_sql.REFRESH_STALE_MERGES_SQL,
    "ingest_plan_workbooks": plans_sql.INGEST_PLAN_WORKBOOKS_SQL,
    "flatten_plan_headers": plans_sql.FLATTEN_PLAN_HEADERS_SQL,
    "load_users": access_sql.LOAD_USERS_SQL,
    "stream_plan_ingest": plans_sql.STREAM_PLAN_INGEST_SQL,
    "stream_daily_load": plans_sql.STREAM_DAILY_LOAD_SQL,
    "stream_overwork_alerts": plans_sql.STREAM_OVERWORK_ALERTS_SQL,
    "stream_session_state": access_sql.STREAM_SESSION_STATE_SQL,
    "stream_request_gating": access_sql.STREAM_REQUEST_GATING_SQL,
    "stream_merge_request_intake": access_sql.STREAM_MERGE_REQUEST_INTAKE_SQL,
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck_connect(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, sf001, con, name):
    expected, cols = duck_rows(con, CASES[name])
    got = spark_rows(getattr(jobs, name)(spark, sf001), cols)
    assert got == expected, diff(got, expected)
