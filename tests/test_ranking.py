"""Distributed ordering helpers against plain sorting."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from clickforge.operators.ranking import ordered_positions, prefix_sums
from clickforge.operators.sketches import frequent_values


def test_positions_follow_the_global_order(spark):
    rng = random.Random(7)
    rows = [(rng.choice("abc"), rng.randint(1, 5), f"v{i:04d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, c int, v string").repartition(13)
    out, sizes = ordered_positions(df, ["g"], [F.col("c").desc(), F.col("v").asc()], "i")
    got = {(r.g, r.v): r.i for r in out.collect()}
    for g in "abc":
        mine = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        assert [got[(g, r[2])] for r in mine] == list(range(len(mine)))
        assert sizes[(g,)] == len(mine)


def test_prefix_sums_match_cumulative_sums(spark):
    rng = random.Random(3)
    rows = [(float(x), rng.randint(0, 9)) for x in rng.sample(range(100000), 2000)]
    df = spark.createDataFrame(rows, "k double, n long")
    out = {r.k: r.n_before for r in prefix_sums(df, "k", ["n"], buckets=16).collect()}
    running = 0
    for k, n in sorted(rows):
        assert out[k] == running
        running += n


def test_heavy_hitter_counts_stay_within_the_bound(spark):
    rng = random.Random(11)
    values = ["hot"] * 900 + ["warm"] * 300 + [f"cold{rng.randint(0, 5000)}" for _ in range(4000)]
    rng.shuffle(values)
    df = spark.createDataFrame([("b", v) for v in values], "block string, value string")
    df = df.repartition(7)
    est = {r.value: r["count"] for r in frequent_values(df, 50, 1000).collect()}
    n = len(values)
    exact = {v: values.count(v) for v in ("hot", "warm")}
    for v, c in exact.items():
        assert abs(est[v] - c) <= 4 * n / 1000
