"""The landing folder: which files arrived, which can be loaded, and their rows.

A workbook is loadable when its name ends in ``.xlsx``, is not an office lock
file (``~$`` prefix) and carries a valid ``DDMMYYYY`` business date.  Rows of a
loadable file that are dated on another day are dropped; a file with a blank
date, amount or expiry among its day rows is rejected whole.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import blank_to_empty, filename_date


#: In how many parts a day is written, so that no day is one task.
DAY_PARTS = 4


def discover(landed: DataFrame) -> DataFrame:
    """One row per distinct workbook name with its business date and load status.

    status is 'lock' for office lock files, 'no_date' when the name has no valid
    date, else 'ok'.  Names that are not ``.xlsx`` (partial uploads) are absent.
    """
    return (
        landed.where(F.col("file_name").endswith(".xlsx"))
        .groupBy("file_name")
        .agg(F.min("landed_ts").alias("first_landed"), F.count(F.lit(1)).alias("sightings"))
        .withColumn("business_date", filename_date("file_name"))
        .withColumn(
            "status",
            F.when(F.col("file_name").startswith("~$"), F.lit("lock"))
            .when(F.col("business_date").isNull(), F.lit("no_date"))
            .otherwise(F.lit("ok")),
        )
        .select("file_name", "business_date", "status", "first_landed", "sightings")
    )


def _typed_rows(feed: DataFrame, files: DataFrame) -> DataFrame:
    cols = [blank_to_empty(c).alias(c) if c in schemas.TEXT_COLUMNS else F.col(c) for c in schemas.FEED_COLUMNS]
    return feed.join(files, "file_name").select(*cols, *files.columns)


def typed_feed(feed: DataFrame, discovery: DataFrame, statuses=("ok",)) -> DataFrame:
    """Feed rows of files with one of ``statuses``, in the fixed schema, with blank text as ''.

    Text is otherwise kept exactly.  business_date is the file's date.
    """
    return _typed_rows(feed, discovery.where(F.col("status").isin(list(statuses))).select("file_name", "business_date", "status"))


def on_business_day(rows: DataFrame) -> DataFrame:
    """Rows dated on their file's business date (late and early rows dropped)."""
    return rows.where(F.to_date("date") == F.col("business_date"))


def refused_files(feed: DataFrame, discovery: DataFrame) -> DataFrame:
    """Names of loadable files with a blank in a blocking column of one of their day rows.

    The test for blanks reaches the scan, so that only the few rows that have one are joined.
    """
    blank = reduce(or_, [F.col(c).isNull() for c in schemas.BLOCKING_COLUMNS])
    rows = feed.where(blank).select("file_name", "date")
    files = discovery.where(F.col("status") == "ok").select("file_name", "business_date")
    return on_business_day(rows.join(files, "file_name")).select("file_name").distinct()


def accepted_files(feed: DataFrame, discovery: DataFrame) -> DataFrame:
    """Loadable files that are not refused, with their business date."""
    files = discovery.where(F.col("status") == "ok").select("file_name", "business_date")
    return files.join(refused_files(feed, discovery), "file_name", "left_anti")


def accepted_day_rows(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Day rows of the accepted ``files``, in the fixed schema."""
    return on_business_day(_typed_rows(feed, files))


def fact_rows(accepted: DataFrame, by_day: bool = False) -> DataFrame:
    """Distinct day rows per file over the seven fact columns, with trans_day.

    A row present in two files of one day stays twice, one trans_id with two
    amounts gives two rows.  With ``by_day``, the shuffle that finds the distinct
    rows also brings each day together, in ``DAY_PARTS`` parts, ready to be written.
    """
    rows = accepted.select("file_name", *[F.col(src).alias(dst) for src, dst in schemas.FACT_MAPPING])
    if not by_day:
        return rows.distinct().withColumn("trans_day", F.to_date("trans_date"))
    part = F.pmod(F.xxhash64("trans_id", "card_num", "trans_date"), F.lit(DAY_PARTS))
    dealt = rows.withColumn("trans_day", F.to_date("trans_date")).withColumn("_part", part).repartition("trans_day", "_part")
    return dealt.distinct().drop("_part")
