"""What was planned at which time: the history of daily hours, and a forecast from how plans grew before.

An upload counts from the moment it arrives until the next upload at its path
replaces it. Whatever was reported at an earlier moment can therefore be worked
out from the uploads alone, without stored copies of old reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workplan.functions.text import exact_hours_sql
from workplan.operators.plans import expand_days
from workplan.operators.requests import load_spans

HOURS = "decimal(28,2)"


def upload_periods(uploads: DataFrame) -> DataFrame:
    """``file_id``, ``valid_from`` and ``valid_to`` (null for current ones) of every upload that was ever current."""
    order = Window.partitionBy("path").orderBy("uploaded_at", "file_id")
    periods = uploads.select("file_id", F.col("uploaded_at").alias("valid_from"), F.lead("uploaded_at").over(order).alias("valid_to"))
    return periods.where("valid_to IS NULL OR valid_to > valid_from")


def load_history(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Every total that a person-day ever had, with the period in which it held.

    ``lines`` are those of all uploads in ``periods``. The hours of an upload come in when it arrives and
    go out when it is replaced. All changes of one moment count together, so an upload that repeats
    the hours of the one before changes nothing. They are added up where they are sorted: hardly two share
    a person, day and moment, so adding them up earlier would hold them all in memory. A person-day without any
    line has no row for that time.
    """
    hours = F.coalesce(F.expr(exact_hours_sql("hours")), F.lit(0)).cast(HOURS)
    cells = expand_days(lines.join(periods, "file_id"), ["employee", "valid_from", "valid_to"]).withColumn("hours", hours)
    edges = cells.select("employee", "work_date", F.explode(F.array(
        F.struct(F.col("valid_from").alias("at"), F.col("hours"), F.lit(1).alias("cells")),
        F.struct(F.col("valid_to").alias("at"), (-F.col("hours")).cast(HOURS).alias("hours"), F.lit(-1).alias("cells")))).alias("e"))
    changes = edges.select("employee", "work_date", "e.*").where("at IS NOT NULL")
    so_far = Window.partitionBy("employee", "work_date").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.when(F.sum("cells").over(so_far) > 0, F.sum("hours").over(so_far)).cast(HOURS)
    states = changes.select("employee", "work_date", F.col("at").alias("valid_from"), total.alias("total_hours"))
    changed = states.withColumn("before", F.lag("total_hours").over(Window.partitionBy("employee", "work_date").orderBy("valid_from")))
    changed = changed.where(~F.col("total_hours").eqNullSafe(F.col("before")))
    until = F.lead("valid_from").over(Window.partitionBy("employee", "work_date").orderBy("valid_from"))
    return changed.select("employee", "work_date", "valid_from", until.alias("valid_to"), "total_hours").where("total_hours IS NOT NULL")


def weekly_hours(lines: DataFrame) -> DataFrame:
    """Planned hours per upload and week (``week_start``, a Monday), from spans of equal load instead of days."""
    weeks = load_spans(lines, ["file_id"]).withColumn(
        "week_start", F.explode(F.expr("sequence(date_sub(first_day, weekday(first_day)), last_day, INTERVAL 7 DAY)")))
    worked = F.expr("greatest(0, datediff(least(last_day, date_add(week_start, 4)), greatest(first_day, week_start)) + 1)")
    return weeks.groupBy("file_id", "week_start").agg(F.sum(F.col("total_hours") * worked).cast(HOURS).alias("hours"))


def monday_of(moment: dt.datetime | None) -> dt.date | None:
    return moment.date() - dt.timedelta(days=moment.weekday()) if moment else None


def forecast_weeks(weekly: DataFrame, periods: DataFrame, now: dt.date | None) -> DataFrame:
    """Expected hours of each planned week from the Monday ``now`` on.

    Hours known so many weeks ahead are scaled by how much all earlier weeks
    grew from the same distance until ``now``. An upload was known so far
    ahead of a week for one range of distances, so its hours enter a running sum
    over the distance at one end and leave it at the other; what is
    left to add up has one row for each distance. Without uploads (``now`` is null) there is no row.
    """
    if now is not None and now.weekday():
        raise ValueError(f"{now} is not a Monday")
    today = F.lit(now).cast("date")
    # A Monday's 0:00 sees uploads from the day before or earlier, and those replaced on that day or later.
    first_seen, last_seen = F.date_add(F.to_date("valid_from"), 1), F.to_date("valid_to")
    seen_now = (first_seen <= today) & (last_seen.isNull() | (last_seen >= today))
    past = F.col("week_start") < today
    nearest = F.coalesce(F.greatest(F.lit(0), F.ceil(F.datediff("week_start", last_seen) / 7)), F.lit(0))
    farthest = F.floor(F.datediff("week_start", first_seen) / 7)
    seen_before = past & (nearest <= farthest)

    def entry(where: Column, lead: Column, column: str, sign: int = 1) -> Column:
        values = [(F.col("hours") * sign if c == column else F.lit(None)).cast(HOURS).alias(c) for c in ("known", "grown", "earlier")]
        return F.when(where, F.struct(lead.cast("int").alias("lead_weeks"), *values))

    entries = F.array(
        entry(~past & seen_now, F.datediff("week_start", today) / 7, "known"),
        entry(past & seen_now, F.lit(0), "grown"),
        entry(seen_before, nearest, "earlier"), entry(seen_before, farthest + 1, "earlier", -1))
    rows = weekly.join(periods, "file_id").select(F.explode(F.array_compact(entries)).alias("e")).select("e.*")
    leads = rows.groupBy("lead_weeks").agg(*[F.sum(c).alias(c) for c in ("known", "grown", "earlier")])
    grown = F.coalesce(F.sum("grown").over(Window.partitionBy()), F.lit(0)).cast("double")
    earlier = F.sum("earlier").over(Window.orderBy("lead_weeks")).cast("double")
    known = F.col("known").cast(HOURS)
    return leads.select("lead_weeks", known.alias("known_hours"), F.try_divide(grown, earlier).alias("growth")).where(
        "known_hours IS NOT NULL").select(
        F.date_add(today, F.col("lead_weeks") * 7).alias("week_start"), "lead_weeks", "known_hours", "growth",
        (F.col("known_hours").cast("double") * F.col("growth")).alias("expected_hours"))
