"""Distributed row numbers against plain counting, with groups over many partitions."""

import random

from pyspark.sql import functions as F

from workplan.operators.numbering import number_rows


def test_numbers_run_on_across_partitions(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["hot"] * 8 + ["a", None]), rng.randrange(10**6), i) for i in range(3000)] + [("b", 1, 1)]
    table = spark.createDataFrame(rows, "g string, k long, id long").repartition(5)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")  # so that these few rows stay in several partitions
    try:
        got = number_rows(table, ["g"], ["k", "id"], "no", "n").withColumn("p", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset(coalesce)
    assert len({r.p for r in got if r.g == "hot"}) > 1
    for g in ("hot", "a", "b", None):
        ordered = sorted((k, i) for h, k, i in rows if h == g)
        assert sorted((r.no, r.k, r.id, r.n) for r in got if r.g == g) == [(no, k, i, len(ordered)) for no, (k, i) in enumerate(ordered, 1)]


def test_whole_table_and_empty_table(spark):
    table = spark.range(100).select((-F.col("id")).alias("k"))
    assert [(r.k, r.row_no) for r in number_rows(table, [], ["k"]).orderBy("k").collect()] == [(k - 99, k + 1) for k in range(100)]
    assert number_rows(table.where("k > 0"), [], ["k"]).count() == 0
