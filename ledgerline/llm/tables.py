"""Reads of the document tables that the jobs of this package share."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def fold(key: str, n: int) -> Column:
    """A fixed fold from 0 to n-1 for each key, so that held-out rows stay held out in every run."""
    return F.crc32(F.col(key).cast("string")) % n


def together(names: Iterable[str]) -> Column:
    """Columns of the caller as one struct, so that none can be taken for a column of an operator's own."""
    return F.struct(*[F.col(f"`{n}`").alias(n) for n in names]).alias("kept")


def apart(rows: DataFrame, kept: Iterable[str], own: Iterable[str]) -> DataFrame:
    """The caller's columns as they were, then the operator's own; one whose name is taken gets an underscore at its end."""
    columns = {name: F.col("kept")[name] for name in kept}
    for name in own:
        free = name
        while free in columns:
            free += "_"
        columns[free] = F.col(name)
    return rows.select(*[column.alias(name) for name, column in columns.items()])


def lower_ascii(text: Column) -> Column:
    """A-Z as a-z, all else as it is; a null is an empty text.

    Texts in ASCII alone take ``lower``, which does the same to them in a fraction of the time.
    """
    text = F.coalesce(text, F.lit(""))
    replaced = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(replaced)
