"""The staff account table as a typed dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workplan.sources.tables import SCHEMAS

USER_COLUMNS = [f.name for f in SCHEMAS["users"].fields if f.name != "password"]


class DuplicateUserId(ValueError):
    """A non-null user id occurs more than once."""


def read_user_csv(spark: SparkSession, path: str) -> DataFrame:
    """A comma-separated account file with a header, typed as declared; ``password`` is never read into the result."""
    return spark.read.schema(SCHEMAS["users"]).option("header", True).option("mode", "FAILFAST").csv(path).select(
        *USER_COLUMNS
    )


def check_unique_ids(users: DataFrame) -> DataFrame:
    """Raise ``DuplicateUserId`` when a non-null ``user_id`` repeats; else return ``users``.

    The check is one aggregation; only a single offending id reaches the driver.
    """
    dup = users.where(F.col("user_id").isNotNull()).groupBy("user_id").count().where("count > 1").limit(1).collect()
    if dup:
        raise DuplicateUserId(f"user_id {dup[0]['user_id']!r} occurs {dup[0]['count']} times")
    return users


def load_users(users: DataFrame, out_path: str | None = None) -> DataFrame:
    """Typed accounts without passwords, checked for unique ids, optionally written as the dimension table."""
    typed = users.select(*(F.col(f.name).cast(f.dataType) for f in SCHEMAS["users"].fields if f.name != "password"))
    checked = check_unique_ids(typed)
    if out_path:
        checked.write.mode("overwrite").parquet(out_path)
    return checked
