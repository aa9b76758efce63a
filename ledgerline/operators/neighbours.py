"""Previous and next rows within a key, without putting a whole key in one task.

``lag``/``lead`` over ``partitionBy(key)`` sorts each key's rows in a single
task, so one card or account that carries a large share of all rows becomes
one straggler.  Here rows are windowed per (key, time bucket) instead.  The
first rows of a bucket take their missing predecessors from a small table
holding, per (key, bucket), the last ``lags`` rows of the buckets before it;
the last rows take their successors from the first ``leads`` rows of the
buckets after it.  That table has one row per key and bucket, and only the
rows at bucket edges are joined to it, so the result equals the whole-key
window exactly while the heavy sort is spread over buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _join_null_safe(left: DataFrame, right: DataFrame, on: list[str], how: str) -> DataFrame:
    """Join on ``on`` treating nulls as equal, keeping one copy of each join column."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in on], *[c for c in right.columns if c not in on])
    cond = None
    for c in on:
        term = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, how)
    for c in on:
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.col(f"_r_{c}")) if how == "full" else F.col(c))
    return joined.drop(*[f"_r_{c}" for c in on])


def neighbours(df: DataFrame, keys: list[str], order: list[str], values: list[str], bucket: Column,
               lags: int = 0, leads: int = 0) -> DataFrame:
    """Add ``{v}_lag{k}`` (k = 1..lags) and ``{v}_lead{k}`` (k = 1..leads) for each value column.

    ``bucket`` must not decrease along ``order`` (for example the hour of the
    first order column).  Every key is split, whatever its size.  As in a
    window, rows with a null key form one sequence.
    """
    tagged = df.withColumn("_b", bucket)
    in_bucket = Window.partitionBy(*keys, "_b").orderBy(*order)
    b = (
        tagged
        .withColumn("_rn", F.row_number().over(in_bucket))
        .withColumn("_cnt", F.count(F.lit(1)).over(Window.partitionBy(*keys, "_b")).cast("int"))
    )
    for k in range(1, lags + 1):
        for v in values:
            b = b.withColumn(f"{v}_lag{k}", F.lag(v, k).over(in_bucket))
    for k in range(1, leads + 1):
        for v in values:
            b = b.withColumn(f"{v}_lead{k}", F.lead(v, k).over(in_bucket))

    edge = F.lit(False)
    per_bucket = None
    over_buckets = Window.partitionBy(*keys).orderBy("_b")
    if lags:
        edge = edge | (F.col("_rn") <= lags)
        tails = (
            b.where((F.col("_rn") > F.col("_cnt") - lags))
            .groupBy(*keys, "_b")
            .agg(F.sort_array(F.collect_list(F.struct("_rn", *values))).alias("_tail"))
        )
        before = F.array_sort(F.collect_list(F.struct("_b", "_tail")).over(over_buckets.rowsBetween(-lags, -1)))
        per_bucket = tails.withColumn("_prev", F.flatten(F.transform(before, lambda x: x["_tail"]))).drop("_tail")
    if leads:
        edge = edge | (F.col("_rn") > F.col("_cnt") - leads)
        heads = (
            b.where((F.col("_rn") <= leads))
            .groupBy(*keys, "_b")
            .agg(F.sort_array(F.collect_list(F.struct("_rn", *values))).alias("_head"))
        )
        after = F.array_sort(F.collect_list(F.struct("_b", "_head")).over(over_buckets.rowsBetween(1, leads)))
        nxt = heads.withColumn("_next", F.flatten(F.transform(after, lambda x: x["_head"]))).drop("_head")
        per_bucket = nxt if per_bucket is None else _join_null_safe(per_bucket, nxt, [*keys, "_b"], "full")

    if per_bucket is None:
        return b.drop("_b", "_rn", "_cnt")
    inner = b.where(~edge)
    outer = _join_null_safe(b.where(edge), per_bucket, [*keys, "_b"], "left")
    for k in range(1, lags + 1):
        for v in values:
            from_prev = F.try_element_at("_prev", (F.col("_rn") - F.lit(k) - 1).cast("int"))
            outer = outer.withColumn(f"{v}_lag{k}", F.when(F.col("_rn") > k, F.col(f"{v}_lag{k}")).otherwise(from_prev[v]))
    for k in range(1, leads + 1):
        for v in values:
            ahead = F.col("_cnt") - F.col("_rn")
            from_next = F.try_element_at("_next", (F.lit(k) - ahead).cast("int"))
            outer = outer.withColumn(f"{v}_lead{k}", F.when(ahead >= k, F.col(f"{v}_lead{k}")).otherwise(from_next[v]))
    outer = outer.drop(*[c for c in ("_prev", "_next") if c in outer.columns])
    return inner.unionByName(outer).drop("_b", "_rn", "_cnt")
