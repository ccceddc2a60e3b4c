"""Accounts, sessions and the access log.

The access log has login, logout and request events. Session state is a
function of the log: a login replaces the user's session, a logout removes
it, sessions expire eight hours after login, and requests neither extend nor
renew them. Events can arrive twice (same ``event_id``) and late (by ``ts``).

Scale: one account (the service account) makes about a tenth of all events,
and any user may hold a third. Per-user state is therefore computed with
aggregates (partial aggregation splits a hot user over all map tasks) or by
spans of time, never with a window over a whole user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workplan.functions.dates import hour_bucket_sql, seconds_between_sql
from workplan.functions.text import session_id_for
from workplan.operators.asof import AT_OR_BEFORE, asof_latest

SESSION_HOURS = 8
SESSION_TTL = f"INTERVAL {SESSION_HOURS} HOURS"
STATE_ACTIONS = ("login", "logout")


def distinct_events(auth_events: DataFrame) -> DataFrame:
    """Each event once: rows sharing an ``event_id`` are identical copies.

    A plain distinct lets filters on any column through to the scan.
    """
    return auth_events.distinct()


def first_user_per_username(users: DataFrame) -> DataFrame:
    """One account per username: the smallest ``user_id``."""
    keep = users.where(F.col("username").isNotNull() & F.col("user_id").isNotNull())
    best = keep.groupBy("username").agg(
        F.min_by(F.struct("user_id", "full_name", "avatar", "is_active"), F.col("user_id")).alias("u")
    )
    return best.select("username", "u.user_id", "u.full_name", "u.avatar", "u.is_active")


def attach_user_profile(events: DataFrame, users: DataFrame) -> DataFrame:
    """Login events with the account's display name and avatar; unknown users marked."""
    accounts = first_user_per_username(users).select("username", "full_name", "avatar", F.lit(True).alias("known"))
    logins = events.where(F.col("action") == "login")
    return logins.join(accounts, "username", "left").select(
        "event_id", "username", "ts", "full_name", "avatar", F.coalesce("known", F.lit(False)).alias("known")
    )


def login_session_fields(events: DataFrame) -> DataFrame:
    """Every login with a repeatable session id and its expiry."""
    return events.where(F.col("action") == "login").select(
        "event_id", "username", F.col("ts").alias("created_at"),
        (F.col("ts") + F.expr(SESSION_TTL)).alias("expires_at"),
        session_id_for(F.col("event_id")).alias("session_id"),
    )


def last_state_event(events: DataFrame) -> DataFrame:
    """Per username, the latest login/logout by ``(ts, event_id)``."""
    state = events.where(F.col("action").isin(*STATE_ACTIONS))
    return state.groupBy("username").agg(
        F.max_by(F.struct("event_id", "ts", "action"), F.struct("ts", "event_id")).alias("e")
    ).select("username", "e.event_id", "e.ts", "e.action")


def current_sessions(events: DataFrame) -> DataFrame:
    """One row per user whose last login/logout is a login; expired ones stay."""
    last = last_state_event(events).where(F.col("action") == "login")
    return last.select(
        F.col("username").alias("user_id"), F.col("event_id").alias("login_event_id"),
        F.col("ts").alias("created_at"), (F.col("ts") + F.expr(SESSION_TTL)).alias("expires_at"),
    )


def rebuild_session_table(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Apply the log to a session snapshot: upsert on login, delete on logout.

    Users without login/logout events keep their snapshot rows unchanged.
    """
    last = last_state_event(events)
    untouched = sessions.join(last.select(F.col("username").alias("user_id")), "user_id", "left_anti")
    fresh = last.where(F.col("action") == "login").select(
        session_id_for(F.col("event_id")).alias("session_id"),
        F.col("username").alias("user_id"), F.col("ts").alias("created_at"),
        (F.col("ts") + F.expr(SESSION_TTL)).alias("expires_at"),
    )
    return untouched.select("session_id", "user_id", "created_at", "expires_at").unionByName(fresh)


def _judged(asked: DataFrame, events: DataFrame) -> DataFrame:
    """``asked`` (``username``, ``ts`` and ``seq``, among others) with ``valid``: whether the user had a live session then.

    Valid when the last login or logout before it (by ``(ts, seq)``) is a login that comes less than eight hours
    earlier. A login or logout therefore only matters in its own span of eight hours and the next, so both
    sides meet in one exchange, and a busy user spreads over as many tasks as there are spans.
    """
    span = F.expr(hour_bucket_sql("ts", SESSION_HOURS))
    live_until = F.when(F.col("action") == "login", F.col("ts") + F.expr(SESSION_TTL)).otherwise(F.col("ts"))
    states = events.where(F.col("action").isin(*STATE_ACTIONS) & F.col("username").isNotNull() & F.col("ts").isNotNull()).select(
        "username", "ts", F.col("event_id").alias("seq"), live_until.alias("live_until"), F.explode(F.array(span, span + 1)).alias("span"))
    both = asked.withColumn("span", span).unionByName(states, allowMissingColumns=True)
    so_far = Window.partitionBy("username", "span").orderBy("ts", "seq", F.col("live_until").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    valid = F.coalesce(F.col("ts") < F.last("live_until", ignorenulls=True).over(so_far), F.lit(False))
    return both.withColumn("valid", valid).where("live_until IS NULL").drop("live_until")


def gate_requests(events: DataFrame) -> DataFrame:
    """Every request event judged once against the user's session at that moment, however often it was delivered."""
    requests = events.where(F.col("action") == "request").select("username", "ts", F.col("event_id").alias("seq"))
    # Copies lie in one span, so dropping them needs no exchange of its own.
    return _judged(requests, events).distinct().select(F.col("seq").alias("event_id"), "username", "ts", "valid")


def gate_merge_requests(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Each distinct merge request judged at ``received_at`` (events at that instant count)."""
    asked = requests.select("username", F.col("received_at").alias("ts"), F.lit(AT_OR_BEFORE).alias("seq"), "request_id")
    return _judged(asked, events).select("request_id", F.col("ts").alias("received_at"), "username", "valid")


def session_durations(events: DataFrame, bucket_hours: int = 1) -> DataFrame:
    """How long each login's session lasted, how it ended, and its requests.

    One as-of pass gives every event the login or logout before it. Read from the
    other side, that is each login's next such event and the requests that it governs.
    """
    state = events.where(F.col("action").isin(*STATE_ACTIONS))
    order = F.when(F.col("action") == "request", F.lit(AT_OR_BEFORE)).otherwise(F.col("event_id"))
    after = events.where(F.col("action").isin("request", *STATE_ACTIONS)).select(
        "username", "ts", "action", F.col("ts").alias("_t"), order.alias("_seq"))
    before = state.select("username", F.col("ts").alias("_t"), F.col("event_id").alias("_seq"), F.struct("event_id", "ts", "action").alias("state"))
    placed = asof_latest(after, before, ["username"], "state", bucket_hours=bucket_hours, out="state").where("state.action = 'login'")
    in_time = F.col("ts") < F.col("state.ts") + F.expr(SESSION_TTL)
    followed = placed.where(in_time).groupBy(F.col("state.event_id").alias("event_id")).agg(
        F.max(F.when(F.col("action") != "request", F.struct("ts", "action"))).alias("next"),
        F.count(F.when(F.col("action") == "request", 1)).alias("n_requests"))
    ended = state.where(F.col("action") == "login").select("event_id", "username", "ts").join(followed, "event_id", "left").withColumn(
        "ended_at", F.coalesce("next.ts", F.col("ts") + F.expr(SESSION_TTL)))
    reason = F.when(F.col("next").isNull(), "expired").when(F.col("next.action") == "logout", "logout").otherwise("relogin")
    return ended.select(
        "event_id", "username", "ended_at", reason.alias("end_reason"), F.expr(seconds_between_sql("ts", "ended_at")).alias("duration_s"),
        F.coalesce("n_requests", F.lit(0)).alias("n_requests"))


def peak_live_sessions(events: DataFrame) -> DataFrame:
    """Per day, the largest number of sessions live at one moment, and the first such moment.

    Sessions are cut at midnight. Starts and ends of a minute are counted together with what the minutes before it left
    live, so no task needs a whole day of the log.
    """
    logins = events.where(F.col("action") == "login").select("event_id", "ts")
    live = session_durations(events).join(logins, "event_id").where(F.col("ts") < F.col("ended_at")).select("ts", "ended_at")
    day = live.select("*", F.explode(F.expr("sequence(to_date(ts), to_date(ended_at))")).alias("day")).select(
        "day", F.greatest("ts", F.col("day").cast("timestamp_ntz")).alias("ts"), "ended_at").where(F.col("ts") < F.col("ended_at"))
    changes = day.select("day", F.explode(F.array(
        F.struct("ts", F.lit(1).alias("change")), F.struct(F.col("ended_at").alias("ts"), F.lit(-1).alias("change")))).alias("c")).select("day", "c.*")
    moments = changes.where(F.to_date("ts") == F.col("day")).groupBy("day", "ts").agg(F.sum("change").alias("change")).withColumn(
        "minute", F.expr("hour(ts) * 60 + minute(ts)"))
    earlier = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    left = moments.groupBy("day", "minute").agg(F.sum("change").alias("n")).select(
        "day", "minute", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("left"))
    so_far = Window.partitionBy("day", "minute").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    counted = moments.join(left, ["day", "minute"]).select("day", "ts", (F.col("left") + F.sum("change").over(so_far)).alias("live"))
    per_count = counted.groupBy("day", "live").agg(F.min("ts").alias("ts"))
    return per_count.groupBy("day").agg(F.max("live").alias("peak"), F.max_by("ts", "live").alias("peak_at")).where("peak > 0")


def daily_access_activity(events: DataFrame, users: DataFrame) -> DataFrame:
    """Per day: logins, logouts, requests, distinct users, distinct unknown users.

    The log is summed up by day and user before it meets the staff accounts.
    """
    known = users.where(F.col("username").isNotNull()).select("username").distinct().withColumn("known", F.lit(True))
    actions = {"n_login": "login", "n_logout": "logout", "n_request": "request"}
    per_user = events.groupBy(F.to_date("ts").alias("day"), "username").agg(
        *[F.count(F.when(F.col("action") == a, 1)).alias(n) for n, a in actions.items()])
    return per_user.join(known, "username", "left").groupBy("day").agg(
        *[F.sum(n).alias(n) for n in actions], F.count("username").alias("n_users"),
        F.count(F.when(F.col("known").isNull(), F.col("username"))).alias("n_unknown_users"))


def approx_daily_active_users(events: DataFrame, lg_k: int = 12) -> DataFrame:
    """Approximate distinct users per day from mergeable HLL sketches."""
    return events.groupBy(F.to_date("ts").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("username", lg_k)).cast("double").alias("est_users")
    )


def session_anomalies(sessions: DataFrame) -> DataFrame:
    """Stored session rows breaking the table's rules, with a sorted problem list."""
    per_user = sessions.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    s = sessions.join(per_user, "user_id", "left")
    problems = F.array_compact(F.array(
        F.when(F.col("n") > 1, F.lit("duplicate_user")),
        F.when(F.col("expires_at").isNull(), F.lit("null_expiry")),
        F.when(F.col("expires_at").isNotNull() & (F.col("expires_at") != F.col("created_at") + F.expr(SESSION_TTL)), F.lit("bad_expiry")),
    ))
    return s.select("session_id", "user_id", F.array_sort(problems).alias("problems")).where(F.size("problems") > 0)


def expired_sessions(sessions: DataFrame, as_of) -> DataFrame:
    """Stored sessions expired at or before ``as_of`` (a timestamp or Column)."""
    moment = as_of if isinstance(as_of, Column) else F.lit(str(as_of)).cast("timestamp_ntz")
    return sessions.where(F.col("expires_at") <= moment).select("session_id", "user_id", "expires_at")


def dormant_accounts(users: DataFrame, events: DataFrame, days: int = 90) -> DataFrame:
    """Accounts whose last login is missing or older than ``days`` before the log's end."""
    reference = events.select(F.max("ts")).scalar()
    last_login = events.where(F.col("action") == "login").groupBy("username").agg(F.max("ts").alias("last_login"))
    accounts = first_user_per_username(users).join(last_login, "username", "left")
    cutoff = reference - F.expr(f"INTERVAL {int(days)} DAYS")
    return accounts.where(F.col("last_login").isNull() | (F.col("last_login") < cutoff)).select(
        "username", "user_id", "last_login", "is_active"
    )
