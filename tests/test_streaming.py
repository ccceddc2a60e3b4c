"""Streams over shuffled, split, repeated input with a restart equal the batch results."""

import datetime as dt
import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import spark_rows
from workplan.operators import access as A
from workplan.operators import plans as P
from workplan.operators import workload as W
from workplan.sources.tables import SCHEMAS, Tables
from workplan.streaming import intake, plans, sessions
from workplan.streaming.versioned import read_all, write_version


def split_table(src, n_parts, seed, repeat=0.0):
    """Write ``src`` as ``n_parts`` files in random row order, some rows delivered twice."""
    table = pq.read_table(src)
    rnd = random.Random(seed)
    idx = list(range(table.num_rows))
    idx += [i for i in idx if rnd.random() < repeat]
    rnd.shuffle(idx)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    chunk = (len(idx) + n_parts - 1) // n_parts
    parts = []
    for k in range(n_parts):
        path = os.path.join(folder, f"part-{k:03d}.parquet")
        pq.write_table(table.take(idx[k * chunk:(k + 1) * chunk]), path)
        parts.append(path)
    return parts


def run_in_two_goes(spark, name, parts, start):
    """Stream the first half, stop, add the rest, resume from the same checkpoint."""
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ckpt = os.path.join(out, "_checkpoint")
    half = len(parts) // 2
    for goes in (parts[:half], parts[half:]):
        for p in goes:
            os.link(p, os.path.join(src, os.path.basename(p)))
        stream = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(src)
        start(stream, out, ckpt).awaitTermination()
    return out


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_plan_stream_equals_batch(spark, small):
    t = Tables(spark, small)
    parts = split_table(os.path.join(small, "sheet_rows.parquet"), 6, seed=3, repeat=0.05)
    out = run_in_two_goes(spark, "sheet_rows", parts,
                          lambda s, o, c: plans.start(spark, s, t.plan_files, o, c))
    batch_lines = P.PlanPipeline(t.sheet_rows, P.uploads_with_prefix(t.plan_files)).lines
    assert spark_rows(plans.current_lines(spark, out)) == spark_rows(batch_lines)
    daily = W.employee_daily_load(P.PlanPipeline(t.sheet_rows, P.current_uploads(t.plan_files)).cells())
    assert spark_rows(plans.current_daily_load(spark, out)) == spark_rows(daily)
    assert spark_rows(plans.open_alerts(spark, out)) == spark_rows(daily.where(F.col("total_hours") > 8))


def test_each_bucket_of_a_batch_is_one_file(spark, tmp_path):
    rows = spark.range(0, 100, 1, 10).withColumn("_b", F.col("id") % 4)
    write_version(rows, str(tmp_path), 0, buckets=["_b"])
    assert len(list(tmp_path.rglob("*.parquet"))) == 4
    assert read_all(spark, str(tmp_path), "id long, _b int").count() == 100


def test_session_stream_equals_batch(spark, small):
    t = Tables(spark, small)
    parts = split_table(os.path.join(small, "auth_events.parquet"), 5, seed=5, repeat=0.1)
    out = run_in_two_goes(spark, "auth_events", parts, lambda s, o, c: sessions.start_session_state(s, o, c))
    expected = A.current_sessions(A.distinct_events(t.auth_events))
    assert spark_rows(sessions.current_sessions(spark, out)) == spark_rows(expected)


def test_gating_stream_equals_batch(spark, small):
    t = Tables(spark, small)
    parts = split_table(os.path.join(small, "auth_events.parquet"), 5, seed=9, repeat=0.1)
    out = run_in_two_goes(spark, "auth_events", parts,
                          lambda s, o, c: sessions.start_request_gating(spark, s, o, c))
    expected = A.gate_requests(A.distinct_events(t.auth_events))
    assert spark_rows(sessions.verdicts(spark, out)) == spark_rows(expected)


def test_late_logins_and_logouts_correct_verdicts(spark, tmp_path):
    day = dt.datetime(2025, 3, 3)
    at = lambda hour: day + dt.timedelta(hours=hour)
    batches = [[(1, "an", at(1), "login"), (2, "an", at(8.5), "request"), (3, "an", at(10), "request"), (4, None, at(9), "request")],
               [(5, "an", at(9.5), "login"), (2, "an", at(8.5), "request"), (6, "an", at(17.4), "request"), (7, "an", at(17.5), "request")],
               [(8, "an", at(17), "logout"), (9, "binh", at(17), "request")]]
    seen = []
    for epoch, rows in enumerate(batches):
        batch = spark.createDataFrame([(*r, None) for r in rows], SCHEMAS["auth_events"])
        for _ in range(2):  # a replayed batch changes nothing
            sessions.gate_batch(spark, batch, epoch, str(tmp_path))
            seen.append({r.event_id: r.valid for r in sessions.verdicts(spark, str(tmp_path)).collect()})
    assert seen[0] == seen[1] == {2: True, 3: False, 4: False}
    assert seen[2] == seen[3] == {2: True, 3: True, 4: False, 6: True, 7: False}
    assert seen[4] == seen[5] == {2: True, 3: True, 4: False, 6: False, 7: False, 9: False}


def test_gating_moves_each_event_once(spark, small):
    plan = A.gate_requests(Tables(spark, small).auth_events)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_intake_queues_each_request_once(spark, small):
    t = Tables(spark, small)
    parts = split_table(os.path.join(small, "merge_requests.parquet"), 3, seed=1, repeat=0.5)
    out = run_in_two_goes(spark, "merge_requests", parts, lambda s, o, c: intake.start_intake(s, o, c))
    assert spark_rows(intake.queued(spark, out)) == spark_rows(t.merge_requests.dropDuplicates())
