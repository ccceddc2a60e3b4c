"""Session state and request gating from the access log as a stream.

Session state is a streaming aggregation: per user, the latest login or
logout by ``(ts, event_id)``. ``max_by`` is order-insensitive and
idempotent, so repeated deliveries and late rows older than the user's
latest event change nothing, and partial aggregation keeps a busy account
from landing in a single task. The state store holds one row per user.

Gating keeps the logins and logouts of all batches and the verdicts given so
far. It re-judges, per micro-batch, only what the batch can change: its own
requests, and those of a user up to a session's length after a new login or
logout. Verdicts are versioned by event id, so a late login or logout corrects
verdicts emitted earlier. A session's length also limits how far back a batch
reads what earlier ones stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workplan.functions.dates import hour_bucket_sql
from workplan.operators import access as A
from workplan.streaming.versioned import read_all, read_latest, table_dir, write_version

STATE = "session_state"
STATES, VERDICTS = "state_events", "verdicts"
EVENT_SCHEMA = "event_id long, username string, ts timestamp_ntz, action string"
VERDICT_SCHEMA = "event_id long, username string, ts timestamp_ntz, valid boolean"


def session_state_stream(events: DataFrame) -> DataFrame:
    """Streaming aggregate: each user's latest login/logout."""
    state = events.where(F.col("action").isin(*A.STATE_ACTIONS))
    return state.groupBy("username").agg(
        F.max_by(F.struct("event_id", "ts", "action"), F.struct("ts", "event_id")).alias("e")
    )


def start_session_state(events: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    def sink(batch: DataFrame, epoch: int) -> None:
        write_version(batch.select("username", "e.event_id", "e.ts", "e.action"), table_dir(out, STATE), epoch)

    writer = session_state_stream(events).writeStream.outputMode("update").foreachBatch(sink).option(
        "checkpointLocation", checkpoint
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_sessions(spark: SparkSession, out: str) -> DataFrame:
    last = read_latest(spark, table_dir(out, STATE), ["username"], "username string, event_id long, ts timestamp_ntz, action string")
    return last.where(F.col("action") == "login").select(
        F.col("username").alias("user_id"), F.col("event_id").alias("login_event_id"),
        F.col("ts").alias("created_at"), (F.col("ts") + F.expr(A.SESSION_TTL)).alias("expires_at"),
    )


def gate_batch(spark: SparkSession, batch: DataFrame, epoch: int, out: str) -> None:
    events = batch.select("event_id", "username", "ts", "action")
    states = events.where(F.col("action").isin(*A.STATE_ACTIONS))
    write_version(states.distinct(), table_dir(out, STATES), epoch)
    first, last = (F.lit(t and str(t)).cast("timestamp_ntz") for t in batch.agg(F.min("ts"), F.max("ts")).first())
    ttl = F.expr(A.SESSION_TTL)

    def stored(name: str, schema: str, since: Column) -> DataFrame:
        """What earlier epochs stored from ``since`` until the batch's last session ends."""
        near = F.col("ts").between(since, last + ttl)
        return read_all(spark, table_dir(out, name), schema).where((F.col("_epoch") < epoch) & near).drop("_epoch")

    judged = stored(VERDICTS, VERDICT_SCHEMA, first).select("event_id", "username", "ts", F.lit("request").alias("action"))
    span = F.expr(hour_bucket_sql("ts", A.SESSION_HOURS))
    changed = states.select("username", F.explode(F.array(span, span + 1)).alias("span")).distinct()
    redo = judged.withColumn("span", span).join(changed, ["username", "span"], "left_semi").drop("span")
    known = events.unionByName(redo).unionByName(stored(STATES, EVENT_SCHEMA, first - ttl))
    write_version(A.gate_requests(known), table_dir(out, VERDICTS), epoch)


def start_request_gating(spark: SparkSession, events: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    writer = events.writeStream.foreachBatch(lambda b, e: gate_batch(spark, b, e, out)).option(
        "checkpointLocation", checkpoint
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def verdicts(spark: SparkSession, out: str) -> DataFrame:
    """The newest verdict on each request event."""
    given = read_all(spark, table_dir(out, VERDICTS), VERDICT_SCHEMA)
    return given.groupBy("event_id", "username", "ts").agg(F.max_by("valid", "_epoch").alias("valid"))
