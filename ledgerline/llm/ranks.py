"""Places of rows in a sorted order, counted without bringing an order into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.plans.month import materialize


def positions(rows: DataFrame, within: str, order: list[Column]) -> DataFrame:
    """The rows with ``position``, from 0 in each value of the column ``within``, and ``size``, how many share that value.

    The rows are sorted over all tasks at once, so one value with most of the rows is spread over many tasks. Only
    one row for each task and value is then added up. ``within`` has no nulls; rows equal in ``order`` stand in any order.
    """
    keys = [F.col(within), *order]
    # A number that grows from task to task and from row to row; written, so that it stays the same in later reads.
    numbered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_place", F.monotonically_increasing_id())
    numbered = materialize(rows.sparkSession, numbered, "sorted").withColumn("_task", F.shiftright("_place", 33))
    runs = numbered.groupBy(within, "_task").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(within).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        within,
        "_task",
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(Window.partitionBy(within)).alias("size"),
    )
    return numbered.join(runs, [within, "_task"]).select(*rows.columns, (F.col("_place") + F.col("_shift")).alias("position"), "size")
