"""The daily process straight from landed workbook files, without a decoded feed."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import scd2
from ledgerline.plans.load import rejected_files
from ledgerline.plans.month import Month, materialize, work_dir
from ledgerline.plans.warehouse import DIMENSIONS, Store, bootstrap
from ledgerline.sources import landing, tables
from ledgerline.sources.workbook import read_workbooks


class WorkbookMonth(Month):
    """A month whose feed is read from the files in ``landed_workbooks``.

    A name that landed repeatedly counts once, as the file that came first. Files that can't be read count as
    discovered, with the reason as their status, and are never loaded.
    """

    @cached_property
    def landed(self) -> DataFrame:
        return tables.read_workbook_listing(self.spark, self.root)

    @cached_property
    def files(self) -> DataFrame:
        """The first file of every workbook name, spread over the tasks whatever the sizes."""
        first = self.landed.groupBy("file_name").agg(F.min(F.struct("landed_ts", "workbook_id"))["workbook_id"].alias("workbook_id"))
        named = landing.discover(self.landed).where("status <> 'lock'").select("file_name")
        chosen = first.join(named, "file_name", "left_semi").select("workbook_id")
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return self.landed.join(chosen, "workbook_id", "left_semi").select("file_name", "content").repartition(tasks, "file_name")

    @cached_property
    def decoded(self) -> DataFrame:
        return materialize(self.spark, read_workbooks(self.files), "workbook_rows")

    @cached_property
    def feed(self) -> DataFrame:
        return self.decoded.where("is_row").select(*schemas.FEED_COLUMNS, "file_name")

    @cached_property
    def discovery(self) -> DataFrame:
        problems = self.decoded.where(F.col("problem").isNotNull()).select("file_name", "problem")
        status = F.when(F.col("status") == "ok", F.coalesce("problem", "status")).otherwise(F.col("status"))
        found = super().discovery
        return found.join(problems, "file_name", "left").withColumn("status", status).select(*found.columns)

    def through(self, day) -> Month:
        month = super().through(day)
        month.decoded = self.decoded
        return month


def workbook_decode(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all workbooks that can be read, typed and with their file's name."""
    return WorkbookMonth(spark, root).feed


def workbook_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed workbook into the fact by day, with staging rows; returns the stored fact rows and their files.

    Files that can't be read, lack a column or have a blank that a load doesn't accept are recorded with the reason.
    """
    month, store = WorkbookMonth(spark, root), Store(spark, work_dir(spark, "workbook_load"))
    store.record_refused(rejected_files(month))
    accepted = materialize(spark, month.accepted, "accepted")
    for dimension in DIMENSIONS:
        store.write_staging(dimension, scd2.stage(accepted, schemas.DIMENSIONS[dimension]))
    store.write_fact_days(landing.fact_rows(accepted, by_day=True), by_day=True)
    store.archive(month.accepted_files)
    return store.fact_with_files()


def workbook_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Load the whole month from its workbooks: the fact, the four histories and each day's report, which is returned."""
    store = Store(spark, work_dir(spark, "workbook_backfill"))
    bootstrap(store, WorkbookMonth(spark, root))
    return store.report().select(*schemas.REPORT_COLUMNS, "business_date")
