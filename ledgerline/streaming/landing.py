"""The landing folder as a stream of file sightings driving the daily pipeline.

Each micro-batch lists newly seen files.  Loadable workbooks not seen before
(by name and checksum) join the pending set.  A pending day is released once
the newest sighting is ``hold`` past the day's end, so files that land a few
days late still join their day without extra work; released days run in date
order through the daily pipeline, which archives their files last.  A file that
comes after its day was loaded is recorded as set aside, and all days since the
newest snapshot before its day are loaded again with it, in order.  When
the input is exhausted, ``flush`` releases every pending day.

Progress lives in the stream checkpoint and in the warehouse logs (pending,
loads, archive), so a restart repeats nothing that finished and loses nothing
that did not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.plans.month import Month
from ledgerline.plans.warehouse import Store, advance
from ledgerline.sources import landing

PENDING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("checksum", T.StringType()),
        T.StructField("business_date", T.DateType()),
        T.StructField("landed_ts", T.TimestampNTZType()),
    ]
)


class LandingDriver:
    """Handles micro-batches of landing sightings for one warehouse."""

    def __init__(self, spark: SparkSession, month: Month, store: Store, hold: dt.timedelta = dt.timedelta(days=5)):
        self.spark = spark
        self.month = month
        self.store = store
        self.hold = hold

    def _read(self, sub: str, schema: T.StructType) -> DataFrame:
        if not self.store._exists(sub):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.store.path}/{sub}")

    def pending(self) -> DataFrame:
        return self._read("pending", PENDING_SCHEMA)

    def handle(self, batch: DataFrame, epoch: int) -> None:
        """Record new loadable files of a micro-batch, then release the days that are due."""
        found = (
            landing.discover(batch)
            .where(F.col("status") == "ok")
            .select("file_name", "business_date")
            .join(batch.select("file_name", "checksum", "landed_ts"), "file_name")
            .groupBy("file_name", "checksum", "business_date")
            .agg(F.min("landed_ts").alias("landed_ts"))
        )
        fresh = found.join(self.pending(), ["file_name", "checksum"], "left_anti")
        fresh.select(*PENDING_SCHEMA.fieldNames()).coalesce(1).write.mode("append").parquet(f"{self.store.path}/pending")
        newest = self.pending().agg(F.max("landed_ts")).collect()[0][0]
        if newest is not None:
            self.release(until=newest - self.hold)

    def release(self, until: dt.datetime | None = None) -> None:
        """Run every pending, not yet archived day whose end is before ``until`` (all when None)."""
        done = self.store.archived().select("file_name").unionByName(self.store.refused().select("file_name"))
        waiting = self.pending().join(done, "file_name", "left_anti")
        rows = waiting.select("file_name", "checksum", "business_date", "landed_ts").collect()
        days = sorted({r.business_date for r in rows})
        due = []
        for day in days:
            day_end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
            if until is not None and day_end > until:
                break
            due.append(day)
        if not due:
            return
        files = {day: {r.file_name for r in rows if r.business_date == day} for day in due}
        last = self.store.last_loaded_day()
        if last is not None and due[0] <= last:
            self._set_aside([r for r in rows if r.business_date <= last])
            snapshot = self.store.snapshot_before("terminals", due[0])
            again = self.store.archived().where(F.col("business_date") > F.lit(snapshot[1]))
            for r in again.collect():
                files.setdefault(r.business_date, set()).add(r.file_name)
        advance(self.store, self.month, {day: sorted(names) for day, names in files.items()})

    def _set_aside(self, late: list) -> None:
        """Record files that came after their day was loaded."""
        rows = self.spark.createDataFrame([tuple(r) for r in late], PENDING_SCHEMA)
        rows = rows.join(self._read("set_aside", PENDING_SCHEMA), ["file_name", "checksum"], "left_anti")
        rows.select(*PENDING_SCHEMA.fieldNames()).coalesce(1).write.mode("append").parquet(f"{self.store.path}/set_aside")

    def flush(self) -> None:
        self.release(until=None)


def landing_stream(spark: SparkSession, month: Month, source: str, store: Store, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Consume every sighting in ``source`` once, drive the daily runs, flush, and return the fact table."""
    driver = LandingDriver(spark, month, store)
    if not store._exists("history/terminals/_published"):
        for d in ["terminals", "cards", "accounts", "clients"]:
            store.publish_history(d, month.history(d), dt.date.min)
    reader = spark.readStream.schema(schemas.LANDED_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    q = reader.parquet(source).writeStream.foreachBatch(driver.handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    driver.flush()
    return store.fact()
