"""Connected components of a graph given as edges, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.month import materialize


def _smallest(edges: DataFrame) -> DataFrame:
    """Each node u with the smallest of itself and its neighbours v.

    Written out, so that the join with it reads two plain tables and a node with very many edges can be split.
    """
    return materialize(edges.sparkSession, edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "component_minima")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connect(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: ``id`` and ``component``, its smallest id.

    ``edges`` has two whole-number columns, in any order and direction; repeats and loops do no harm. Every
    turn ties larger neighbours, then smaller ones, to the smallest node in sight, until nothing changes. A
    long chain takes about as many turns as its length has binary digits.
    """
    a, b = edges.columns
    spark = edges.sparkSession
    now = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    now = materialize(spark, now, "component_edges")
    before, state = None, _state(now)
    while state != before:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = both.join(_smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        larger = materialize(spark, larger, "component_edges")
        least = _smallest(larger)
        smaller = larger.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = materialize(spark, smaller.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "component_edges")
        before, state = state, _state(now)
    return now.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(now.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
