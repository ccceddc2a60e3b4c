"""Merge requests as they arrive, each distinct request queued once.

Each micro-batch drops its own repeats, then every row already queued by an
earlier epoch (an anti join on all columns), and writes the rest into its own
epoch partition. Late rows are never discarded, whatever their timestamps, and
a batch replayed after a restart sees the same earlier epochs and rewrites the
same partition. New requests are then handed on, for example to
``workplan.plans.dispatch``; a replayed batch hands on the same ones under the
same batch number.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workplan.streaming.versioned import read_all, table_dir, write_version

HandOn = Callable[[DataFrame, int], None]
QUEUE = "queue"
REQUEST_COLUMNS = ["request_id", "username", "start_time", "path_files", "summary_file", "received_at"]
QUEUE_SCHEMA = ("request_id string, username string, start_time timestamp_ntz, path_files array<string>, "
                "summary_file string, received_at timestamp_ntz")


def queue_batch(spark: SparkSession, batch: DataFrame, epoch: int, out: str, hand_on: HandOn | None = None) -> None:
    fresh = batch.select(*REQUEST_COLUMNS).dropDuplicates()
    queue = read_all(spark, table_dir(out, QUEUE), QUEUE_SCHEMA)
    seen = queue.where(F.col("_epoch") < epoch).select(*[F.col(c).alias(f"_{c}") for c in REQUEST_COLUMNS])
    same = reduce(and_, [fresh[c].eqNullSafe(seen[f"_{c}"]) for c in REQUEST_COLUMNS])
    write_version(fresh.join(seen, same, "left_anti"), table_dir(out, QUEUE), epoch)
    if hand_on:
        new = read_all(spark, table_dir(out, QUEUE), QUEUE_SCHEMA).where(F.col("_epoch") == epoch).drop("_epoch")
        if not new.isEmpty():
            hand_on(new, epoch)


def start_intake(requests: DataFrame, out: str, checkpoint: str, available_now: bool = True, hand_on: HandOn | None = None):
    """Start the queue; ``hand_on`` is called with each batch's new requests and the number of the batch."""
    spark = requests.sparkSession
    writer = requests.writeStream.foreachBatch(lambda b, e: queue_batch(spark, b, e, out, hand_on)).option(
        "checkpointLocation", checkpoint
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def queued(spark: SparkSession, out: str) -> DataFrame:
    return read_all(spark, table_dir(out, QUEUE), QUEUE_SCHEMA).drop("_epoch")
