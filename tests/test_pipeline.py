"""The set-based month equals the day-by-day pipeline, and reruns change nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import rules, scd2
from ledgerline.plans.month import Month, work_dir
from ledgerline.plans.warehouse import DayRefused, Store, bootstrap, daily_run
from tests.conftest import data_dir, rows_of_spark

DAYS = 4


def _hist_rows(df, spec):
    return rows_of_spark(df.select(*spec.columns, "start_dt", "end_dt"))


def test_backfill_equals_day_by_day(spark):
    root = data_dir("sf0.001")
    month = Month(spark, root)
    days = month.report_days()[:DAYS]
    one_pass = Store(spark, work_dir(spark, "test_one_pass"))
    bootstrap(one_pass, month, through=days[-1])
    stepwise = Store(spark, work_dir(spark, "test_stepwise"))
    bootstrap(stepwise, month, through=days[0] - dt.timedelta(days=1))
    for day in days:
        daily_run(stepwise, month, day)
    assert rows_of_spark(one_pass.fact()) == rows_of_spark(stepwise.fact())
    assert rows_of_spark(one_pass.report()) == rows_of_spark(stepwise.report())
    for d, spec in schemas.DIMENSIONS.items():
        assert _hist_rows(one_pass.history(d), spec) == _hist_rows(stepwise.history(d), spec)


def test_rerun_after_failure_equals_clean_run(spark):
    root = data_dir("sf0.001")
    month = Month(spark, root)
    day = month.report_days()[2]
    clean = Store(spark, work_dir(spark, "test_clean"))
    bootstrap(clean, month, through=day - dt.timedelta(days=1))
    daily_run(clean, month, day)
    broken = Store(spark, work_dir(spark, "test_broken"))
    bootstrap(broken, month, through=day - dt.timedelta(days=1))
    daily_run(broken, month, day, stop_after="merge:cards")
    daily_run(broken, month, day)
    daily_run(broken, month, day)
    assert rows_of_spark(clean.fact()) == rows_of_spark(broken.fact())
    assert rows_of_spark(clean.report()) == rows_of_spark(broken.report())
    for d, spec in schemas.DIMENSIONS.items():
        assert _hist_rows(clean.history(d), spec) == _hist_rows(broken.history(d), spec)


def test_older_day_is_refused(spark):
    root = data_dir("sf0.001")
    month = Month(spark, root)
    days = month.report_days()
    store = Store(spark, work_dir(spark, "test_refuse"))
    bootstrap(store, month, through=days[3])
    try:
        daily_run(store, month, days[1])
    except DayRefused:
        return
    raise AssertionError("an older day was loaded")


def test_rebuild_is_idempotent_on_replay(spark):
    root = data_dir("sf0.001")
    m = Month(spark, root)
    spec = schemas.CLIENTS
    rebuilt = scd2.history_columns(m.versions("clients"), spec)
    again = scd2.rebuild(rebuilt, m.staged_days("clients"), spec)
    assert _hist_rows(rebuilt, spec) == _hist_rows(again, spec)


def test_daily_scope_splits_do_not_change_rules(spark):
    root = data_dir("sf0.01")
    wh = Month(spark, root).warehouse()
    first, last = dt.date(2025, 9, 1), dt.date(2025, 9, 30)
    a = rules.city_hop(rules.range_scope(wh.fact, first, last, 3600), wh, split_seconds=3600)
    b = rules.city_hop(rules.range_scope(wh.fact, first, last, 3600), wh, split_seconds=86400)
    assert rows_of_spark(a) == rows_of_spark(b)
    c = rules.amount_probing(rules.range_scope(wh.fact, first, last, 1200), wh, split_seconds=1200)
    d = rules.amount_probing(rules.range_scope(wh.fact, first, last, 1200), wh, split_seconds=86400)
    assert rows_of_spark(c) == rows_of_spark(d)


def test_fact_is_partitioned_and_pruned(spark):
    from ledgerline.plans.load import fact_month

    fact = fact_month(spark, data_dir("sf0.001"))
    plan = fact.where(F.col("trans_day") == F.lit(dt.date(2025, 9, 15)))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(trans_day" in plan
