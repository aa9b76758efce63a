"""Bucketed neighbours equal one window over the whole key."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.neighbours import neighbours

SCHEMA = T.StructType(
    [
        T.StructField("k", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("v", T.StringType()),
    ]
)


def _rows(seed: int, n: int):
    rnd = random.Random(seed)
    start = dt.datetime(2025, 9, 1)
    out = []
    for i in range(n):
        key = rnd.choice(["a", "a", "a", "b", "c", None])
        # Sparse and dense stretches, with repeated times.
        ts = start + dt.timedelta(minutes=rnd.choice([rnd.randint(0, 3000), rnd.randint(0, 40) * 7]))
        out.append((key, ts, i, rnd.choice(["x", "y", None])))
    return out


def test_neighbours_equal_whole_key_window(spark):
    for seed in range(4):
        df = spark.createDataFrame(_rows(seed, 400), SCHEMA)
        got = neighbours(df, ["k"], ["ts", "id"], ["v", "ts"], F.date_trunc("hour", "ts"), lags=3, leads=2)
        w = Window.partitionBy("k").orderBy("ts", "id")
        want = df
        for k in (1, 2, 3):
            want = want.withColumn(f"v_lag{k}", F.lag("v", k).over(w)).withColumn(f"ts_lag{k}", F.lag("ts", k).over(w))
        for k in (1, 2):
            want = want.withColumn(f"v_lead{k}", F.lead("v", k).over(w)).withColumn(f"ts_lead{k}", F.lead("ts", k).over(w))
        cols = sorted(want.columns)
        assert sorted(map(repr, got.select(*cols).collect())) == sorted(map(repr, want.select(*cols).collect()))
