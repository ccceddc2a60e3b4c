"""Plan rows streaming in: lines, rejects, daily load and overwork alerts kept current.

Sheet rows arrive in any order and split across micro-batches, also before
their upload is listed, so each micro-batch stages all its rows. The list of
uploads is read anew in each batch. Lines are rebuilt, from all staged rows,
for files that the batch touches and for files listed since the last one. A
small table remembers which files count towards daily load: a file counts
while it is the current upload of its path, and a replaced one is taken back.
Daily totals move by the exact decimal difference between the new and
previous cells of these files, with a cell count per person-day so a day left
without cells disappears; alerts are raised or withdrawn where a person-day
crosses the limit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workplan.operators import plans as P
from workplan.functions.text import exact_hours_sql
from workplan.streaming.versioned import read_all, read_latest, table_dir, write_version

DAILY_LIMIT = 8
# Staged rows are partitioned by a hash bucket of file_id so that a batch
# reads back only the buckets of the files it touched.
FILE_BUCKETS = 256
STAGED, FILES = "staged_rows", "counted_files"
LINES, REJECTS, DAILY, ALERTS = "lines", "rejects", "daily_load", "alert_events"

SHEET_SCHEMA = "file_id long, row_idx int, cells array<struct<kind:string,text:string,number:double,ts:timestamp_ntz>>"
LINE_SCHEMA = ("file_id long, row_idx int, member_pos int, employee string, project_code string, description string, "
               "start_date date, end_date date, daily_hours double, location string")
REJECT_SCHEMA = "file_id long, row_idx int, project_code string, description string, reason string, message string"
DAILY_SCHEMA = ("employee string, work_date date, total_hours decimal(28,2), exact_total decimal(38,6), "
                "n_cells long, _deleted boolean")


def process_batch(spark: SparkSession, batch: DataFrame, epoch: int, plan_files: DataFrame | Callable[[], DataFrame], out: str,
                  limit: float = DAILY_LIMIT) -> None:
    plan_files = plan_files() if callable(plan_files) else plan_files
    bucket = F.pmod(F.xxhash64("file_id"), F.lit(FILE_BUCKETS)).cast("int")
    write_version(batch.select("file_id", "row_idx", "cells").withColumn("_fb", bucket), table_dir(out, STAGED), epoch,
                  buckets=["_fb"])
    uploads = P.uploads_with_prefix(plan_files).select("file_id", "path")
    moved = _moved_files(spark, batch, epoch, plan_files, out).checkpoint()
    # At most FILE_BUCKETS small integers reach the driver: a bounded list for partition pruning.
    hit = [r[0] for r in moved.select(bucket.alias("b")).distinct().collect()]
    if not hit:
        return
    touched = moved.where("rebuild").select("file_id")

    # These files' lines as of the previous epoch, fixed before anything is written.
    before = _lines_before(spark, out, epoch, hit).join(moved, "file_id").checkpoint()

    # Lines of touched files, rebuilt from every staged row of those files.
    staged = read_all(spark, table_dir(out, STAGED), SHEET_SCHEMA + ", _fb int").where(F.col("_fb").isin(hit)).drop(
        "_epoch", "_fb"
    )
    pp = P.PlanPipeline(staged, uploads.join(touched, "file_id", "left_semi"), materialize=True)
    lines = pp.lines.checkpoint()
    # A file whose lines all disappear keeps a tombstone so its old version stops counting.
    tomb = touched.join(lines.select("file_id").distinct(), "file_id", "left_anti").select(
        "file_id", *[F.lit(None).cast(t).alias(c) for c, t in
                     (x.strip().split(" ", 1) for x in LINE_SCHEMA.split(",")[1:])]
    ).withColumn("_deleted", F.lit(True))
    write_version(lines.withColumn("_deleted", F.lit(False)).unionByName(tomb).withColumn("_fb", bucket),
                  table_dir(out, LINES), epoch, buckets=["_fb"])
    write_version(pp.rejects.join(touched, "file_id", "left_semi"), table_dir(out, REJECTS), epoch)
    write_version(moved.select("file_id", F.col("counts").alias("counted")), table_dir(out, FILES), epoch)

    # Daily totals move by the exact difference between these files' new and old
    # cells (current uploads only), so a batch costs what it touches.
    def signed(df: DataFrame, sign: int) -> DataFrame:
        cells = P.expand_days(df)
        return cells.select("employee", "work_date", F.expr(exact_hours_sql("hours")).alias("h"), F.lit(sign).alias("s"))

    added = lines.join(moved.where("counts"), "file_id", "left_semi")
    again = before.where("counts AND NOT rebuild")
    delta = signed(added, 1).unionByName(signed(again, 1)).unionByName(signed(before.where("counted"), -1)).groupBy("employee", "work_date").agg(
        F.sum(F.col("h") * F.col("s")).alias("d_hours"), F.sum("s").alias("d_cells")
    )
    old_daily = read_latest(spark, table_dir(out, DAILY), ["employee", "work_date"], DAILY_SCHEMA, before_epoch=epoch).join(
        delta.select("employee", "work_date"), ["employee", "work_date"], "left_semi"
    )
    moved = delta.join(old_daily, ["employee", "work_date"], "left").select(
        "employee", "work_date",
        (F.coalesce("exact_total", F.lit(0)) + F.coalesce("d_hours", F.lit(0))).cast("decimal(38,6)").alias("exact_total"),
        (F.coalesce("n_cells", F.lit(0)) + F.col("d_cells")).cast("long").alias("n_cells"),
        F.col("total_hours").alias("old_total"),
    ).checkpoint()
    update = moved.select(
        "employee", "work_date", F.col("exact_total").cast("decimal(28,2)").alias("total_hours"), "exact_total", "n_cells",
        (F.col("n_cells") <= 0).alias("_deleted"),
    )
    write_version(update, table_dir(out, DAILY), epoch)

    # Alert events where the over-limit state of a person-day flips.
    was_over = F.coalesce(F.col("old_total") > F.lit(limit), F.lit(False))
    is_over = (F.col("n_cells") > 0) & (F.col("exact_total") > F.lit(limit))
    flips = moved.where(is_over != was_over).select(
        "employee", "work_date",
        F.when(is_over, "raise").otherwise("withdraw").alias("event"),
        F.when(is_over, F.col("exact_total").cast("decimal(28,2)")).otherwise(F.col("old_total")).alias("total_hours"),
    )
    write_version(flips, table_dir(out, ALERTS), epoch)


def _moved_files(spark: SparkSession, batch: DataFrame, epoch: int, plan_files: DataFrame, out: str) -> DataFrame:
    """Files that this batch changes: whether each counted before, counts now, and needs its lines rebuilt."""
    listed = P.uploads_with_prefix(plan_files).select("file_id", F.lit(True).alias("listed")).distinct()
    current = P.current_uploads(plan_files).select("file_id", F.lit(True).alias("current")).distinct()
    earlier = read_latest(spark, table_dir(out, FILES), ["file_id"], "file_id long, counted boolean", before_epoch=epoch)
    arrived = batch.select("file_id", F.lit(True).alias("arrived")).distinct()
    files = listed.join(current, "file_id", "left").join(earlier, "file_id", "full").join(arrived, "file_id", "left")
    yes = lambda name: F.coalesce(F.col(name), F.lit(False))
    return files.select(
        "file_id", yes("counted").alias("counted"), yes("current").alias("counts"),
        (yes("listed") & (yes("arrived") | F.col("counted").isNull())).alias("rebuild"),
    ).where("rebuild OR counted <> counts")


def _lines_before(spark: SparkSession, out: str, epoch: int, buckets: list[int]) -> DataFrame:
    """Current lines as written by epochs before ``epoch`` (a replayed epoch ignores its own output)."""
    rows = read_all(spark, table_dir(out, LINES), LINE_SCHEMA + ", _deleted boolean, _fb int").where(
        F.col("_fb").isin(buckets) & (F.col("_epoch") < epoch))
    newest = rows.groupBy("file_id").agg(F.max("_epoch").alias("_epoch"))
    return rows.join(newest, ["file_id", "_epoch"], "left_semi").where(~F.col("_deleted")).drop("_epoch", "_deleted", "_fb")


def start(spark: SparkSession, sheet_stream: DataFrame, plan_files: DataFrame | Callable[[], DataFrame], out: str, checkpoint: str,
          available_now: bool = True):
    """Start the landing stream; ``plan_files`` is a table, or a function that reads it anew for each batch."""
    writer = sheet_stream.writeStream.foreachBatch(
        lambda batch, epoch: process_batch(spark, batch, epoch, plan_files, out)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_lines(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, table_dir(out, LINES), ["file_id"], LINE_SCHEMA + ", _deleted boolean, _fb int").select(
        *P.LINE_COLUMNS
    )


def current_daily_load(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, table_dir(out, DAILY), ["employee", "work_date"], DAILY_SCHEMA).select(
        "employee", "work_date", "total_hours"
    )


def alert_events(spark: SparkSession, out: str) -> DataFrame:
    """Every raise and withdrawal, with the epoch that emitted it."""
    return read_all(spark, table_dir(out, ALERTS), "employee string, work_date date, event string, total_hours decimal(28,2)")


def open_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Person-days whose latest alert event is a raise, with their current total."""
    events = read_latest(spark, table_dir(out, ALERTS), ["employee", "work_date"],
                         "employee string, work_date date, event string, total_hours decimal(28,2)")
    raised = events.where(F.col("event") == "raise").select("employee", "work_date")
    return raised.join(current_daily_load(spark, out), ["employee", "work_date"]).select(
        "employee", "work_date", "total_hours"
    )
