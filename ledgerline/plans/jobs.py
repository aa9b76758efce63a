"""Pipeline jobs over a fresh warehouse folder: backfill, daily runs, reruns and appends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import rules
from ledgerline.plans import reports
from ledgerline.plans.month import DEFAULT_DAY, Month, as_date, work_dir
from ledgerline.plans.warehouse import Store, bootstrap, daily_run, load_day, replay_day_by_day

REPORT_OUT = schemas.REPORT_COLUMNS + ["business_date"]


def backfill_run(spark: SparkSession, root: str) -> DataFrame:
    """Every loadable day of the month in date order; writes fact, histories, report and refused files."""
    store = Store(spark, work_dir(spark, "backfill"))
    bootstrap(store, Month(spark, root))
    return store.report().select(*REPORT_OUT)


def _warehouse_before(spark: SparkSession, root: str, day, job: str) -> tuple[Store, Month]:
    """A warehouse holding the state after every loadable day before ``day``."""
    month = Month(spark, root)
    store = Store(spark, work_dir(spark, job))
    bootstrap(store, month, through=as_date(day) - dt.timedelta(days=1))
    return store, month


def daily_run_job(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """One business day's run on top of the days before it: the report rows written for the day."""
    store, month = _warehouse_before(spark, root, day, "daily_run")
    return daily_run(store, month, day).select(*REPORT_OUT)


def daily_fraud_report(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """The report partition of one business day after the daily runs up to it."""
    return daily_run_job(spark, root, day)


def report_with_rule_list(spark: SparkSession, root: str, day=DEFAULT_DAY, rule_list=(*rules.BUILT_IN, rules.large_amount_rule("20000.00"))) -> DataFrame:
    """The report of one business day from a list of rules; by default the four of every day and one for large amounts."""
    store, month = _warehouse_before(spark, root, day, "rule_list")
    return daily_run(store, month, day, rule_list=rule_list).select(*REPORT_OUT)


def daily_load(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """Load one day into the fact partition and the staging tables; returns the day's fact rows."""
    store = Store(spark, work_dir(spark, "daily_load"))
    loaded = load_day(store, Month(spark, root), day)
    if loaded is not None:
        store.archive(loaded)
    return store.fact().where(F.col("trans_day") == F.lit(as_date(day)))


def rerun_day(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """Run a day, stop part-way, run it again, then once more: the day's fact partition afterwards."""
    store, month = _warehouse_before(spark, root, day, "rerun_day")
    daily_run(store, month, day, stop_after="merge:cards")
    daily_run(store, month, day)
    daily_run(store, month, day)
    return store.fact().where(F.col("trans_day") == F.lit(as_date(day)))


def second_file_append(spark: SparkSession, root: str) -> DataFrame:
    """For days with an accepted second ('_2') file: the stored fact rows after that file was added to the day.

    All days are loaded without their second files, which are then appended in one write; the reports of the
    days that have grown are rebuilt from the stored fact.
    """
    month = Month(spark, root)
    store = Store(spark, work_dir(spark, "second_file"))
    files = month.accepted_files
    is_second = F.col("file_name").endswith("_2.xlsx")
    second = files.where(is_second).join(files.where(~is_second).select("business_date"), "business_date", "left_semi")
    wh = month.warehouse()
    fact = month.loaded_fact
    store.write_fact_days(fact.join(second.select("file_name"), "file_name", "left_anti"))
    store.append_fact(fact.join(second.select("file_name"), "file_name", "left_semi"))
    days = sorted(r[0] for r in second.select("business_date").distinct().collect())
    if days:
        wh.fact = store.fact()
        store.write_report_days(rules.all_rules(wh, days=days))
    grown = second.select(F.col("business_date").alias("trans_day")).distinct()
    return store.fact_with_files().join(grown, "trans_day", "left_semi").select(*schemas.FACT_SCHEMA.fieldNames(), "file_name")


def scd2_day_by_day_replay(spark: SparkSession, root: str) -> DataFrame:
    """Per business day and dimension, rows inserted and closed and the history size after the day."""
    store = Store(spark, work_dir(spark, "replay"))
    return replay_day_by_day(store, Month(spark, root))


def report_by_day_and_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_by_day_and_type(backfill_run(spark, root))


def client_fraud_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.client_fraud_profile(backfill_run(spark, root))


def rule_hit_confirmation(spark: SparkSession, root: str) -> DataFrame:
    month, store = Month(spark, root), Store(spark, work_dir(spark, "confirmation"))
    bootstrap(store, month)
    return reports.rule_hit_confirmation(store.report(), store.current(), month.disputes)
