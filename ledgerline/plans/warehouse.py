"""The warehouse on storage and its daily pipeline.

Layout under one warehouse folder::

    fact/trans_day=YYYY-MM-DD/     fact rows, one partition per day
    staging/<dimension>/           the last batch's staged rows (one batch at a time)
    history/<dimension>/v=N/       complete history snapshots; v is the load sequence
    history/<dimension>/_published one row per finished snapshot; readers take the newest
    report/business_date=.../      the fraud report, one partition per business day
    report_rejects/                hits refused for a missing owner field
    loads/                         one row per finished daily run
    archive/                       files archived after their day was fully written
    rejected/                      files refused whole, and names that can never load
    withdrawn/                     files taken back after they were loaded
    erased/                        clients whose personal data was erased and must not come back
    set_aside/                     feed rows that a restatement could not place, with the reason

Every write either replaces a whole folder or appends a row after the data it
describes is complete, so a run that stops part-way can simply be run again:
the fact and report partitions of the day are replaced, and re-applying a batch
to a history that already holds it changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.functions import is_open, ntz
from ledgerline.operators import rules, scd2
from ledgerline.operators.rules import Warehouse
from ledgerline.plans.load import BLANK_CELL, read_fact, rejected_files, write_fact
from ledgerline.plans.month import Month, as_date, load_ts, materialize
from ledgerline.sources import landing

DIMENSIONS = ["terminals", "cards", "accounts", "clients"]
REPORT_PART_SCHEMA = T.StructType(schemas.REPORT_SCHEMA.fields + [T.StructField("business_date", T.DateType())])
#: The stored fact also keeps each row's file, so that a file is never appended twice.
STORED_FACT_SCHEMA = T.StructType(schemas.FACT_SCHEMA.fields + [T.StructField("file_name", T.StringType())])
LOADS_SCHEMA = T.StructType([T.StructField("business_date", T.DateType()), T.StructField("files", T.ArrayType(T.StringType()))])
ARCHIVE_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("business_date", T.DateType())])
PUBLISHED_SCHEMA = T.StructType([T.StructField("version", T.LongType()), T.StructField("business_date", T.DateType()), T.StructField("since", T.DateType())])


class DayRefused(RuntimeError):
    """A daily run for a day older than the last loaded one."""


class Store:
    """Reads and writes of one warehouse folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _exists(self, sub: str) -> bool:
        """Whether the folder holds data; any other storage error is raised, never taken for an empty folder."""
        try:
            self.spark.read.parquet(f"{self.path}/{sub}").limit(0).collect()
            return True
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return False
            raise

    # -- fact --------------------------------------------------------------
    def fact(self) -> DataFrame:
        if not self._exists("fact"):
            return self.spark.createDataFrame([], schemas.FACT_SCHEMA)
        return read_fact(self.spark, f"{self.path}/fact")

    def fact_with_files(self) -> DataFrame:
        if not self._exists("fact"):
            return self.spark.createDataFrame([], STORED_FACT_SCHEMA)
        return self.spark.read.schema(STORED_FACT_SCHEMA).parquet(f"{self.path}/fact").select(*STORED_FACT_SCHEMA.fieldNames())

    def write_fact_days(self, rows: DataFrame, by_day: bool = False) -> None:
        """Replace the fact partitions of the days present in ``rows``."""
        write_fact(rows.select(*STORED_FACT_SCHEMA.fieldNames()), f"{self.path}/fact", by_day=by_day)

    def write_fact_day(self, day, rows: DataFrame) -> None:
        """Replace one day's fact partition, also when ``rows`` is empty."""
        part = f"{self.path}/fact/trans_day={as_date(day).isoformat()}"
        rows.select(*STORED_FACT_SCHEMA.fieldNames()).drop("trans_day").hint("rebalance").write.mode("overwrite").parquet(part)

    def append_fact(self, rows: DataFrame) -> None:
        """Add the rows of files that the fact does not hold yet."""
        held = self.fact_with_files().select("trans_day", "file_name").distinct()
        fresh = rows.join(held, ["trans_day", "file_name"], "left_anti")
        write_fact(fresh.select(*STORED_FACT_SCHEMA.fieldNames()), f"{self.path}/fact", mode="append")

    # -- staging -----------------------------------------------------------
    def write_staging(self, dimension: str, staged: DataFrame) -> None:
        self.allowed(dimension, staged).write.mode("overwrite").parquet(f"{self.path}/staging/{dimension}")

    def staging(self, dimension: str) -> DataFrame:
        spec = schemas.DIMENSIONS[dimension]
        schema = T.StructType([T.StructField(c, t) for c, t in spec.types] + [T.StructField("start_dt", T.TimestampNTZType())])
        return self.spark.read.schema(schema).parquet(f"{self.path}/staging/{dimension}")

    # -- history -----------------------------------------------------------
    def _published(self, dimension: str) -> DataFrame:
        return self.spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{self.path}/history/{dimension}/_published")

    def latest_version(self, dimension: str) -> int | None:
        if not self._exists(f"history/{dimension}/_published"):
            return None
        return self._published(dimension).agg(F.max("version")).collect()[0][0]

    def history(self, dimension: str, before=None) -> DataFrame:
        """The newest snapshot, or the newest one dated before the day ``before`` if there is one.

        A load that starts from the state before its first day gives the same result when it is run again,
        whatever an earlier attempt has published.
        """
        spec = schemas.DIMENSIONS[dimension]
        v = self.latest_version(dimension)
        if v is None:
            raise FileNotFoundError(f"no published {dimension} history in {self.path}")
        if before is not None:
            v = (self.snapshot_before(dimension, before) or (v, None))[0]
        return self.allowed(dimension, self.spark.read.schema(spec.history_schema()).parquet(f"{self.path}/history/{dimension}/v={v}"))

    def snapshot_before(self, dimension: str, day) -> tuple[int, dt.date] | None:
        """Version and date of the newest snapshot that holds every load before ``day`` up to its date, and no later one.

        A snapshot no longer counts once days up to its date have been loaded again.
        """
        limit = as_date(day)
        for version, date, since in sorted(self._published(dimension).collect(), reverse=True):
            if date < limit:
                return version, date
            limit = min(limit, since)
        return None

    def publish_history(self, dimension: str, hist: DataFrame, day) -> None:
        """Write a complete snapshot as the next version, then publish it."""
        spec = schemas.DIMENSIONS[dimension]
        v = (self.latest_version(dimension) or 0) + 1
        scd2.history_columns(self.allowed(dimension, hist), spec).repartition(spec.key).write.mode("overwrite").parquet(
            f"{self.path}/history/{dimension}/v={v}"
        )
        self.publish(dimension, v, day)

    def publish(self, dimension: str, version: int, day, since=None) -> None:
        """Let readers see a finished snapshot: the state after ``day``, with the days from ``since`` on loaded by this run."""
        self.spark.createDataFrame([(version, as_date(day), as_date(since or day))], PUBLISHED_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.path}/history/{dimension}/_published"
        )

    # -- report ------------------------------------------------------------
    def write_report_day(self, day, hits: DataFrame) -> DataFrame:
        """Replace the report partition of ``day`` (also when there are no hits).

        Hits with a null column are refused into ``report_rejects``.
        """
        bad = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in schemas.REPORT_COLUMNS])
        hits = materialize(self.spark, hits.select(*schemas.REPORT_COLUMNS), "hits")
        d = as_date(day).isoformat()
        hits.where(~bad).write.mode("overwrite").parquet(f"{self.path}/report/business_date={d}")
        hits.where(bad).write.mode("overwrite").parquet(f"{self.path}/report_rejects/business_date={d}")
        return self.report_day(day)

    def write_report_days(self, hits: DataFrame) -> None:
        bad = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in schemas.REPORT_COLUMNS])
        cols = schemas.REPORT_COLUMNS + ["business_date"]
        for sub, cond in (("report", ~bad), ("report_rejects", bad)):
            (
                hits.where(cond).select(*cols).hint("rebalance", "business_date").write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic").partitionBy("business_date").parquet(f"{self.path}/{sub}")
            )

    def report(self) -> DataFrame:
        if not self._exists("report"):
            return self.spark.createDataFrame([], REPORT_PART_SCHEMA)
        return self.spark.read.schema(REPORT_PART_SCHEMA).parquet(f"{self.path}/report")

    def report_day(self, day) -> DataFrame:
        return self.report().where(F.col("business_date") == F.lit(as_date(day)))

    def clear_day(self, day) -> None:
        """Leave the fact and report partitions of ``day`` without rows."""
        self.write_fact_day(day, self.spark.createDataFrame([], STORED_FACT_SCHEMA))
        self.write_report_day(day, self.spark.createDataFrame([], schemas.REPORT_SCHEMA))

    # -- logs --------------------------------------------------------------
    def _append_new(self, sub: str, rows: DataFrame) -> None:
        """Append the rows that a log does not hold yet, so that a repeated run leaves one entry."""
        if self._exists(sub):
            rows = rows.join(self.spark.read.schema(rows.schema).parquet(f"{self.path}/{sub}"), rows.columns, "left_anti")
        rows.coalesce(1).write.mode("append").parquet(f"{self.path}/{sub}")

    def archive(self, files: DataFrame) -> None:
        """Mark files (file_name, business_date) as done."""
        self._append_new("archive", files.select(*ARCHIVE_SCHEMA.fieldNames()))

    def record_load(self, files: DataFrame) -> None:
        """Log the files of each loaded day."""
        self._append_new("loads", files.groupBy("business_date").agg(F.array_sort(F.collect_set("file_name")).alias("files")))

    def record_withdrawn(self, files: DataFrame) -> None:
        """Log files that were taken back, so that they aren't loaded again."""
        self._append_new("withdrawn", files.select("file_name"))

    def withdrawn(self) -> DataFrame:
        schema = "file_name string"
        return self.spark.read.schema(schema).parquet(f"{self.path}/withdrawn") if self._exists("withdrawn") else self.spark.createDataFrame([], schema)

    def record_erased(self, clients: DataFrame) -> None:
        """Log clients (client_id) whose data no later load may bring back."""
        self._append_new("erased", clients.select("client_id"))

    def allowed(self, dimension: str, rows: DataFrame) -> DataFrame:
        """Rows of a dimension without those of erased clients."""
        if dimension != "clients" or not self._exists("erased"):
            return rows
        return rows.join(self.spark.read.schema("client_id string").parquet(f"{self.path}/erased"), "client_id", "left_anti").select(*rows.columns)

    def record_set_aside(self, rows: DataFrame) -> None:
        """Write feed rows that belong to no loaded day, with the reason."""
        rows.write.mode("overwrite").parquet(f"{self.path}/set_aside")

    def record_refused(self, files: DataFrame) -> None:
        """Log files that were not loaded, with the reason."""
        self._append_new("rejected", files.select("file_name", "reason"))

    def refused(self) -> DataFrame:
        schema = "file_name string, reason string"
        return self.spark.read.schema(schema).parquet(f"{self.path}/rejected") if self._exists("rejected") else self.spark.createDataFrame([], schema)

    def last_loaded_day(self) -> dt.date | None:
        if not self._exists("loads"):
            return None
        return self.spark.read.schema(LOADS_SCHEMA).parquet(f"{self.path}/loads").agg(F.max("business_date")).collect()[0][0]

    def archived(self) -> DataFrame:
        if not self._exists("archive"):
            return self.spark.createDataFrame([], ARCHIVE_SCHEMA)
        return self.spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{self.path}/archive")

    def current(self) -> Warehouse:
        """Fact and published histories as the rules read them (open versions)."""
        return Warehouse(self.fact(), *[self.history(d) for d in DIMENSIONS])


def bootstrap(store: Store, month: Month, through=None) -> list[dt.date]:
    """Bring an empty warehouse to the state after every report day up to ``through``, in one pass.

    Writes the fact, the four histories (as version 1), each day's report
    partition, the load log, the archive list and the refused files.  Equal to
    running ``daily_run`` day by day, because each day's rules read the history
    as the loads left it right after that day (the activity columns of the
    one-pass rebuild, kept in the snapshot files beside the history columns).
    """
    days = [d for d in month.report_days() if through is None or d <= as_date(through)]
    if not days:
        for d in DIMENSIONS:
            store.publish_history(d, month.history(d), dt.date.min)
        return days
    m = month.through(days[-1])
    load_days(store, m.accepted, {d: month.history(d) for d in DIMENSIONS}, days)
    store.record_refused(rejected_files(m))
    store.archive(m.accepted_files)
    store.record_load(m.accepted_files)
    return days


def load_days(store: Store, accepted: DataFrame, opening: dict[str, DataFrame], days: list[dt.date]) -> None:
    """Write the fact, the histories that follow from ``opening``, and each day's report against its own state."""
    def left_over(held: DataFrame, column: str, written: DataFrame) -> list[dt.date]:
        """Days whose partition holds rows of an earlier load, as a partition is only replaced when it gets rows."""
        old = held.where(F.col(column).isin(days)).select(F.col(column).alias("business_date")).distinct()
        return [r[0] for r in old.join(written, "business_date", "left_anti").select("business_date").distinct().collect()]

    # Day rows are dated on their day, so this bound changes nothing but what the scans of the feed read.
    accepted = accepted.where((F.col("date") >= ntz(f"{days[0]} 00:00:00")) & (F.col("date") < ntz(load_ts(days[-1]))))
    for day in left_over(store.fact(), "trans_day", accepted):
        store.clear_day(day)
    store.write_fact_days(landing.fact_rows(accepted, by_day=True), by_day=True)
    versions = []
    for d in DIMENSIONS:
        spec = schemas.DIMENSIONS[d]
        path = f"{store.path}/history/{d}/v={(store.latest_version(d) or 0) + 1}"
        store.allowed(d, scd2.rebuild(opening[d], scd2.first_staged(accepted, spec), spec)).repartition(spec.key).write.mode("overwrite").parquet(path)
        versions.append((d, path))
    for d, path in versions:
        store.publish(d, int(path.rsplit("=", 1)[1]), days[-1], since=days[0])
    wh = Warehouse(store.fact(), *[store.spark.read.parquet(path) for _, path in versions])
    hits = materialize(store.spark, rules.all_rules(wh, days=days), "hits")
    for day in left_over(store.report(), "business_date", hits):
        store.write_report_day(day, store.spark.createDataFrame([], schemas.REPORT_SCHEMA))
    store.write_report_days(hits)


def advance(store: Store, month: Month, day_files: dict) -> None:
    """Apply several new days (each with its files) to a loaded warehouse in one pass.

    The histories are rebuilt over the new days' staged rows from the snapshots
    before the first of them, so that a stopped run can be repeated.  Each day's
    report is computed against the state right after that day, as ``daily_run``
    would leave it day by day.  Days must all be later than the last loaded one.
    """
    if not day_files:
        return
    days = sorted(day_files)
    listed = store.spark.createDataFrame([(f, d) for d in days for f in day_files[d]], ARCHIVE_SCHEMA)
    accepted = month.accepted.join(listed.select("file_name"), "file_name", "left_semi")
    load_days(store, accepted, {d: store.history(d, before=days[0]) for d in DIMENSIONS}, days)
    loaded = listed.join(month.accepted_files.select("file_name"), "file_name", "left_semi")
    store.record_refused(listed.join(loaded.select("file_name"), "file_name", "left_anti").withColumn("reason", F.lit(BLANK_CELL)))
    store.archive(loaded)
    store.record_load(listed)


def reload_days(store: Store, month: Month, days: list[dt.date]) -> None:
    """Load again what ``month`` still has from the first of ``days`` on, over what the warehouse holds for them.

    Days without rows or hits are left with empty partitions.
    """
    before = [store.snapshot_before(d, days[0]) for d in DIMENSIONS]
    loaded = min(date for _, date in before) if all(before) else dt.date.min
    opening = {d: store.history(d, before=days[0]) if all(before) else month.history(d) for d in DIMENSIONS}
    later = [d for d in month.report_days() if d > loaded]
    for day in sorted(set(days) - set(later)):
        store.clear_day(day)
    if later:
        load_days(store, month.accepted.where(F.col("business_date").isin(later)), opening, later)
    else:
        for d in DIMENSIONS:
            store.publish_history(d, opening[d], days[0])


STEPS = ["load", "merge:terminals", "merge:cards", "merge:accounts", "merge:clients", "report", "archive"]


def load_day(store: Store, month: Month, day, files: list[str] | None = None, mode: str = "replace") -> DataFrame | None:
    """Write one day's fact partition and staging, and record its refused files.

    Returns the day's accepted files, or None when the day has no file with a loadable name.
    """
    named = month.discovery_on(day).join(store.withdrawn(), "file_name", "left_anti")
    if files is not None:
        named = named.where(F.col("file_name").isin(files))
    if named.isEmpty():
        return None
    feed = month.feed_on(day)
    taken = materialize(store.spark, landing.accepted_files(feed, named), "accepted_files")
    refused = named.join(taken.select("file_name"), "file_name", "left_anti")
    store.record_refused(refused.withColumn("reason", F.lit(BLANK_CELL)))
    accepted = materialize(store.spark, landing.accepted_day_rows(feed, taken), "accepted")
    if mode == "append":
        store.append_fact(landing.fact_rows(accepted))
    else:
        store.write_fact_day(day, landing.fact_rows(accepted))
    for d in DIMENSIONS:
        store.write_staging(d, scd2.stage(accepted, schemas.DIMENSIONS[d], load_ts(day)))
    return taken


def daily_run(
    store: Store, month: Month, day, files: list[str] | None = None, mode: str = "replace", stop_after: str | None = None, rule_list: Sequence[rules.Rule] = rules.BUILT_IN
) -> DataFrame:
    """Load one business day, merge the four histories, then write the day's report.

    ``files`` restricts the load to some of the day's loadable files (all by
    default).  ``mode="append"`` adds the files' rows to an already loaded day
    instead of replacing its partition.  A day older than the last loaded one
    is refused; a day with no loadable file changes nothing.  ``stop_after``
    ends the run after the named step, the way a failure would.  The report
    holds the hits of ``rule_list``.
    """
    day = as_date(day)
    last = store.last_loaded_day()
    if last is not None and day < last:
        raise DayRefused(f"{day} is older than the last loaded day {last}")
    taken = load_day(store, month, day, files, mode)
    if taken is None or stop_after == "load":
        return store.report_day(day)

    # Merge: a replaced day starts from the state before it, an appended file from the newest one.
    for d in DIMENSIONS:
        opening = store.history(d, before=None if mode == "append" else day)
        store.publish_history(d, scd2.merge_batch(opening, store.staging(d), schemas.DIMENSIONS[d])[0], day)
        if stop_after == f"merge:{d}":
            return store.report_day(day)

    # Report: the rules against the state after this day.
    out = report_for(store, day, rule_list)
    if stop_after == "report":
        return out
    store.archive(taken)
    store.record_load(taken)
    return out


def report_for(store: Store, day, rule_list: Sequence[rules.Rule] = rules.BUILT_IN) -> DataFrame:
    """Rebuild the report partition of ``day`` from the warehouse as it stands, with the hits of every rule in the list."""
    day = as_date(day)
    wh = store.current()
    wh.fact = wh.fact.where(F.col("trans_day") <= F.lit(day))
    hits = [rule(wh, day).select(*schemas.REPORT_COLUMNS) for rule in rule_list]
    return store.write_report_day(day, reduce(DataFrame.unionByName, hits, store.spark.createDataFrame([], schemas.REPORT_SCHEMA)))


def _after_day(history: DataFrame, accepted: DataFrame, spec: schemas.DimensionSpec, day) -> DataFrame:
    """A history after one day's batch; ``step`` marks the versions that the day closed or inserted."""
    change_set = scd2.changes(scd2.stage(accepted, spec, load_ts(day)), history, spec)
    closes = change_set.groupBy(spec.key).agg(F.min("start_dt").alias("_closed_at"))
    closed = is_open("end_dt") & F.col("_closed_at").isNotNull()
    kept = history.join(closes, spec.key, "left").select(
        *spec.columns, "start_dt", F.when(closed, F.col("_closed_at")).otherwise(F.col("end_dt")).alias("end_dt"),
        F.when(closed, F.lit("closed")).alias("step"),
    )
    return kept.unionByName(change_set.select(*spec.columns, "start_dt", ntz(schemas.OPEN).alias("end_dt"), F.lit("inserted").alias("step")))


def replay_day_by_day(store: Store, month: Month) -> DataFrame:
    """Apply every day with an accepted file to the four histories, one day after the other.

    The accepted rows are stored once, by day.  Each day reads its own rows and the state that the day before
    left, and writes the four new states in one job, before the next day starts.  Returns, per business_date
    and dimension, the versions inserted and closed that day and the open and total ones after it.
    """
    spark = store.spark
    loaded, states = f"{store.path}/replay/accepted", f"{store.path}/replay/state"
    month.accepted.hint("rebalance", "business_date").write.mode("overwrite").partitionBy("business_date").parquet(loaded)
    fields = {name: kind for d in DIMENSIONS for name, kind in schemas.DIMENSIONS[d].types}
    schema = ", ".join(f"`{n}` {t.simpleString()}" for n, t in fields.items()) + ", start_dt timestamp_ntz, end_dt timestamp_ntz, step string, dimension string"
    current = {d: month.history(d) for d in DIMENSIONS}
    days = sorted(r[0] for r in month.accepted_files.select("business_date").distinct().collect())
    rows = spark.read.schema(month.accepted.schema).parquet(loaded)
    for day in days:
        accepted = rows.where(F.col("business_date") == F.lit(day))
        after = [_after_day(current[d], accepted, schemas.DIMENSIONS[d], day).withColumn("dimension", F.lit(d)) for d in DIMENSIONS]
        path = f"{states}/business_date={day.isoformat()}"
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), after).write.mode("overwrite").partitionBy("dimension").parquet(path)
        state = spark.read.schema(schema).parquet(path)
        current = {d: state.where(F.col("dimension") == d).select(*schemas.DIMENSIONS[d].columns, "start_dt", "end_dt") for d in DIMENSIONS}
    for d in DIMENSIONS:
        store.publish_history(d, current[d], days[-1] if days else dt.date.min)
    if not days:
        return spark.createDataFrame([], "business_date date, dimension string, inserted long, closed long, open_after long, total_after long")
    return spark.read.schema(schema + ", business_date date").parquet(states).groupBy("business_date", "dimension").agg(
        F.count_if(F.col("step") == "inserted").alias("inserted"),
        F.count_if(F.col("step") == "closed").alias("closed"),
        F.count_if(is_open("end_dt")).alias("open_after"),
        F.count(F.lit(1)).alias("total_after"),
    )
