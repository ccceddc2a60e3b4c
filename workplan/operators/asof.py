"""As-of lookup: for each left row, the latest right row at or before it.

Spark has no as-of join. A plain window over the join key would put a hot
key (one user, one object path) into a single task, so the lookup is split by
time bucket:

1. right rows are reduced to their latest value per (key, bucket);
2. a small window over the per-bucket summaries (one row per active bucket,
   bounded by the time span, not by the data volume) carries the latest value
   of all earlier buckets into each bucket;
3. left rows, right rows and the carried value meet in one window
   partitioned by (key, bucket) and ordered by time.

Every partition is bounded by one bucket of one key, so a key holding a third
of all rows still spreads over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workplan.functions.dates import hour_bucket_sql

# Sequence value that sorts after every real tie-breaker: "at or before".
AT_OR_BEFORE = 2**63 - 1


def asof_latest(
    left: DataFrame,
    right: DataFrame,
    by: list[str],
    value: str,
    bucket_hours: int = 24,
    out: str = "asof",
) -> DataFrame:
    """Attach to every ``left`` row the latest ``right.value`` strictly before it.

    Both sides carry the ``by`` columns, a timestamp ``_t`` and a long
    tie-breaker ``_seq``; order is ``(_t, _seq)``. A left row sees right rows
    whose ``(_t, _seq)`` is smaller than its own; give the left side
    ``_seq = AT_OR_BEFORE`` to include right rows at the same instant.
    ``right[value]`` may be any type, usually a struct. Rows with a null key
    or time find nothing. The result is ``left`` plus column ``out``.
    """
    bucket = F.expr(hour_bucket_sql("_t", bucket_hours))
    keys = [*by, "_b"]
    lft = left.select(*by, "_t", "_seq", F.struct(*left.columns).alias("_left")).withColumn("_b", bucket)
    rgt = (
        right.select(*by, "_t", "_seq", F.col(value).alias("_v"))
        .where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in [*by, "_t"])))
        .withColumn("_b", bucket)
    )
    v_type = rgt.schema["_v"].dataType
    l_type = lft.schema["_left"].dataType

    per_bucket = rgt.groupBy(*keys).agg(F.max_by("_v", F.struct("_t", "_seq")).alias("_last"))
    active = lft.select(*keys).distinct().join(per_bucket, keys, "full")
    earlier = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = active.select(*keys, F.last("_last", ignorenulls=True).over(earlier).alias("_v")).where(
        F.col("_v").isNotNull()
    )

    # _o puts the carried value first; on equal (_t, _seq) a left row comes
    # before a right row (_side), so only strictly earlier right rows count.
    no_left = F.lit(None).cast(l_type).alias("_left")
    stream = (
        carried.select(*keys, F.lit(0).alias("_o"), F.lit(None).cast("timestamp_ntz").alias("_t"),
                       F.lit(None).cast("long").alias("_seq"), F.lit(1).alias("_side"), "_v", no_left)
        .unionByName(rgt.select(*keys, F.lit(1).alias("_o"), "_t", "_seq", F.lit(1).alias("_side"), "_v", no_left))
        .unionByName(lft.select(*keys, F.lit(1).alias("_o"), "_t", "_seq", F.lit(0).alias("_side"),
                                F.lit(None).cast(v_type).alias("_v"), "_left"))
    )
    running = Window.partitionBy(*keys).orderBy("_o", "_t", "_seq", "_side").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        stream.withColumn(out, F.last("_v", ignorenulls=True).over(running))
        .where(F.col("_left").isNotNull())
        .select("_left.*", out)
    )
