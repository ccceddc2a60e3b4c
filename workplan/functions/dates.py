"""Calendar arithmetic in closed form (Monday to Friday weeks, no holidays).

``*_sql`` helpers return Spark SQL expression text; the plain names wrap it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def span_days_sql(start_ts: str, end_ts: str) -> str:
    """Whole 24-hour periods from start to end, plus one."""
    return f"CAST(extract(DAY FROM {end_ts} - {start_ts}) + 1 AS INT)"


def seconds_between_sql(start_ts: str, end_ts: str) -> str:
    """Whole seconds from start to end on the wall clock, whatever the session's time zone."""
    gap = f"({end_ts} - {start_ts})"
    return (f"CAST(extract(DAY FROM {gap}) * 86400L + extract(HOUR FROM {gap}) * 3600 + extract(MINUTE FROM {gap}) * 60"
            f" + floor(extract(SECOND FROM {gap})) AS BIGINT)")


def working_days_from_sql(start_date: str, n_days: str) -> str:
    """Monday-to-Friday dates among ``start_date + k`` for ``k`` in ``0..n-1``.

    With ``w`` the weekday of the first date (Monday = 0), full weeks give
    five each and the partial week is counted by clipping at Friday.
    """
    w = f"weekday({start_date})"
    t = f"({w} + {n_days})"
    return f"CAST(5 * ({t} div 7) + least(pmod({t}, 7), 5) - least({w}, 5) AS INT)"


def weekday_index_sql(d: str) -> str:
    """Consecutive numbering of Monday-to-Friday dates, so Friday + 1 = Monday."""
    days = f"datediff({d}, DATE'1970-01-05')"  # 1970-01-05 is a Monday
    return f"CAST(5 * ({days} div 7) + least(pmod({days}, 7), 5) AS BIGINT)"


def weekdays_in_month_sql(month_first: str) -> str:
    n = f"datediff(add_months({month_first}, 1), {month_first})"
    return working_days_from_sql(month_first, n)


def iso_date_sql(d: str) -> str:
    return f"date_format({d}, 'yyyy-MM-dd')"


def parse_iso_date_sql(s: str) -> str:
    """``yyyy-MM-dd`` text naming a real date, else null."""
    return f"CASE WHEN coalesce({s} RLIKE '{ISO_DATE}', false) THEN try_to_date({s}, 'yyyy-MM-dd') END"


def hour_bucket_sql(ts: str, hours: int = 1) -> str:
    """Integer time bucket of ``hours`` width on naive local time."""
    return f"CAST((datediff(to_date({ts}), DATE'1970-01-01') * 24 + hour({ts})) div {int(hours)} AS BIGINT)"


# Column forms -------------------------------------------------------------

def is_weekend(d: str) -> Column:
    return F.expr(f"weekday({d}) >= 5")


def span_days(start_ts: str, end_ts: str) -> Column:
    return F.expr(span_days_sql(start_ts, end_ts))


def working_days_from(start_date: str, n_days: str) -> Column:
    return F.expr(working_days_from_sql(start_date, n_days))


def weekday_index(d: str) -> Column:
    return F.expr(weekday_index_sql(d))


def week_start(d: str) -> Column:
    return F.expr(f"date_sub({d}, weekday({d}))")


def month_start(d: str) -> Column:
    return F.expr(f"trunc({d}, 'month')")


def weekdays_in_month(month_first: str) -> Column:
    return F.expr(weekdays_in_month_sql(month_first))


def iso_date(d: str) -> Column:
    return F.expr(iso_date_sql(d))


def parse_iso_date(s: str) -> Column:
    return F.expr(parse_iso_date_sql(s))


def hour_bucket(ts: str, hours: int = 1) -> Column:
    return F.expr(hour_bucket_sql(ts, hours))
