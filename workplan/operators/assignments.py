"""Nested person -> project -> task lists of a plan workbook, and back.

The service hands this nesting between its reader and its timesheet builder.
Here both directions are plain aggregations and generators per file, so one
workbook's lists are built in one task (a sheet bounds their size).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workplan.functions.dates import iso_date_sql

TASK_FIELDS = "named_struct('description', t.description, 'start_date', t.start_date, 'end_date', t.end_date, " \
              "'daily_hours', t.daily_hours, 'location', t.location)"


def nest_assignments(lines: DataFrame, numbers: DataFrame) -> DataFrame:
    """One row per file and person: projects in order of first line, tasks in row order."""
    per_project = lines.groupBy("file_id", "employee", "project_code").agg(
        F.min(F.struct("row_idx", "member_pos")).alias("first_line"),
        F.array_sort(F.collect_list(F.struct(
            "row_idx", "member_pos", "description",
            F.expr(iso_date_sql("start_date")).alias("start_date"),
            F.expr(iso_date_sql("end_date")).alias("end_date"),
            "daily_hours", "location",
        ))).alias("ordered"),
    ).withColumn("tasks", F.expr(f"transform(ordered, t -> {TASK_FIELDS})"))
    per_person = per_project.groupBy("file_id", "employee").agg(
        F.array_sort(F.collect_list(F.struct("first_line", "project_code", "tasks"))).alias("ordered")
    ).withColumn(
        "projects", F.expr("transform(ordered, p -> named_struct('project_code', p.project_code, 'tasks', p.tasks))")
    )
    return per_person.join(numbers, ["file_id", "employee"]).select("file_id", "employee_no", "employee", "projects")


def flatten_assignments(nested: DataFrame) -> DataFrame:
    """One row per task element, with its 0-based position in the project's list; location dropped."""
    projects = nested.select("file_id", "employee_no", "employee", F.explode("projects").alias("p"))
    tasks = projects.select(
        "file_id", "employee_no", "employee", F.col("p.project_code").alias("project_code"),
        F.posexplode("p.tasks").alias("task_pos", "t"),
    )
    return tasks.select(
        "file_id", "employee_no", "employee", "project_code", F.col("task_pos").cast("int").alias("task_pos"),
        "t.description", "t.start_date", "t.end_date", "t.daily_hours",
    )
