"""Running aggregates over groups that are cut into parts, against plain loops."""

import random

from pyspark.sql import functions as F

from docmart.operators.running import MAX, SUM, XOR, in_parts, running, strictly_before


def test_running_aggregates_cross_the_borders_of_parts(spark, many_parts):
    rng = random.Random(2)
    rows = [(rng.choice([None, "hot", "hot", "hot", "a", "b"]), rng.randrange(40), rng.choice([None, 1, 2, 3, 9])) for _ in range(900)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id long, g string, t long, v long")
    parts = in_parts(df, ["g"], ["t"])
    assert parts.where("g = 'hot'").select("_part").distinct().count() > 2
    out = running(parts, ["g"], ["t"], {"most": F.col("v")}, MAX, strictly_before)
    out = running(out, ["g"], ["t", "id"], {"total": F.coalesce("v", F.lit(0)), "n": F.lit(1)}, SUM)
    out = running(out, ["g"], ["t", "id"], {"bits": F.coalesce("v", F.lit(0))}, XOR)
    got = {r.id: (r.most, r.total, r.n, r.bits) for r in out.collect()}
    for i, (g, t, _) in enumerate(rows):
        before = [(u, j, v or 0) for j, (h, u, v) in enumerate(rows) if h == g and (u, j) <= (t, i)]
        bits = 0
        for *_, v in before:
            bits ^= v
        most = max((v for h, u, v in rows if h == g and u < t and v), default=None)
        assert got[i] == (most, sum(v for *_, v in before), len(before), bits)
