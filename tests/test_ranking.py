"""Distributed group ranks equal SQL rank() over a window, on skewed groups."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from coinfolio.operators.ranking import group_rank


def test_group_rank_matches_window_rank(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        g = "hot" if i % 3 else rnd.choice(["a", "b", None])  # one group holds two thirds
        v = None if rnd.random() < 0.02 else rnd.randint(-50, 50)  # repeats and nulls
        rows.append((g, rnd.choice([2019, 2020]), v, i))
    df = spark.createDataFrame(rows, "g string, y int, v int, id int")
    got = {r.id: r.rank for r in group_rank(df, ["g", "y"], "v", partitions=7).collect()}
    w = Window.partitionBy("g", "y").orderBy(F.col("v").desc_nulls_first())
    expected = {r.id: r.rank for r in df.withColumn("rank", F.rank().over(w)).collect()}
    assert got == expected
