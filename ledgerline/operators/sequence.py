"""Ordered neighbours within a key, split into time buckets so no key is one task.

Rules 3 and 4 compare a transaction with the ones just before it, but only
when those lie within a bounded look-back ``L``.  The rows of each key are cut
into buckets of ``split_seconds`` of transaction time; every row is also copied
into the next bucket when it lies within ``L`` of that bucket's start.  In a
bucket's set, a row's predecessors are then exactly its true predecessors
whenever they are within ``L`` of it, and missing otherwise, so every decision
is the same as over the key's whole sequence, while a key that carries a third
of all rows is spread over many tasks.  Only the bucket's own rows are judged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import at_midnight

ORDER = ["trans_date", "trans_id", "amt"]


def bucketed(rows: DataFrame, lookback_seconds: int, split_seconds: int = 6 * 3600) -> DataFrame:
    """Rows tagged with ``_bucket`` (bucket start) and ``_own`` (judged in this bucket)."""
    if split_seconds < lookback_seconds or 86400 % split_seconds:
        raise ValueError("split_seconds must divide a day and be at least the look-back")
    day0 = at_midnight(F.to_date("trans_date"))
    idx = F.floor(F.timestamp_diff("SECOND", day0, F.col("trans_date")) / F.lit(split_seconds)).cast("int")
    start = day0 + F.make_dt_interval(secs=(idx * F.lit(split_seconds)).cast("decimal(18,6)"))
    nxt = start + F.make_dt_interval(secs=F.lit(split_seconds))
    near_next = F.col("trans_date") >= nxt - F.make_dt_interval(secs=F.lit(lookback_seconds))
    tags = F.when(
        near_next,
        F.array(F.struct(start.alias("b"), F.lit(True).alias("own")), F.struct(nxt.alias("b"), F.lit(False).alias("own"))),
    ).otherwise(F.array(F.struct(start.alias("b"), F.lit(True).alias("own"))))
    return (
        rows.withColumn("_tag", F.explode(tags))
        .withColumn("_bucket", F.col("_tag.b"))
        .withColumn("_own", F.col("_tag.own"))
        .drop("_tag")
    )
