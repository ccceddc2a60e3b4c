"""The bucketed as-of lookup against a brute-force scan, with a hot key."""

import datetime as dt
import random

from pyspark.sql import functions as F

from workplan.operators.asof import AT_OR_BEFORE, asof_latest


def brute(left, right):
    out = {}
    for lid, key, t, seq in left:
        best = None
        for rkey, rt, rseq, val in right:
            if key is not None and rkey == key and (rt, rseq) < (t, seq):
                if best is None or (rt, rseq) > best[0]:
                    best = ((rt, rseq), val)
        out[lid] = None if best is None else best[1]
    return out


def test_matches_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2025, 1, 1)
    keys = ["hot"] * 6 + ["a", "b", "c", None]
    def when():
        return base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 5))
    right = [(rnd.choice(keys), when(), i, f"v{i}") for i in range(400)]
    right += [("hot", right[0][1], 10_000, "tie")]  # same instant as another event
    left = [(i, rnd.choice(keys), when(), rnd.choice([rnd.randrange(0, 500), AT_OR_BEFORE])) for i in range(300)]
    left += [(999, "hot", right[0][1], right[0][2])]  # exactly at a right row: only earlier ones count
    ldf = spark.createDataFrame(left, "lid long, k string, _t timestamp_ntz, _seq long")
    rdf = spark.createDataFrame(right, "k string, _t timestamp_ntz, _seq long, v string")
    for hours in (1, 24):
        got = {r.lid: r.asof for r in asof_latest(ldf, rdf, ["k"], "v", bucket_hours=hours).collect()}
        assert got == brute(left, right)
        assert len(got) == len(left)
