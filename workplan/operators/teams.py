"""Connected teams: people linked by shared tasks, links chaining.

Each task links its people to the first of them by name, so a task with many
assignees costs one edge per assignee and no person pairs are formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workplan.operators.components import connected_components


def connected_people(lines: DataFrame) -> DataFrame:
    """Every person with ``component`` (smallest name in it) and its ``size``."""
    named = lines.select("file_id", "row_idx", "employee").distinct()
    first = named.groupBy("file_id", "row_idx").agg(F.min("employee").alias("first"))
    found = connected_components(named.join(first, ["file_id", "row_idx"]), "employee", "first").withColumnRenamed("node", "employee")
    labels = named.select("employee").distinct().join(found, "employee", "left").select(
        "employee", F.coalesce("component", "employee").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("employee", "component", "size")
