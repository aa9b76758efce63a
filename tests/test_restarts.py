"""Loads that are stopped, repeated, corrected or late leave the same warehouse as one clean run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.plans import jobs
from ledgerline.plans.month import Month, work_dir
from ledgerline.plans.warehouse import Store, advance, bootstrap, load_day
from ledgerline.sources import landing
from tests.conftest import data_dir, rows_of_spark


def _state(store):
    frames = [store.fact_with_files(), store.report(), store.archived(), store.refused()]
    return [rows_of_spark(f) for f in frames] + [rows_of_spark(store.history(d)) for d in schemas.DIMENSIONS]


def _day_files(month, days):
    rows = month.accepted_files.where(F.col("business_date").isin(days)).collect()
    return {d: sorted(r.file_name for r in rows if r.business_date == d) for d in days}


def test_repeated_and_late_days_equal_one_clean_load(spark):
    month = Month(spark, data_dir("sf0.001"))
    days = sorted({r.business_date for r in month.accepted_files.collect()})[:4]
    clean, other = (Store(spark, work_dir(spark, "test_restart")) for _ in range(2))
    for store in (clean, other):
        for d in schemas.DIMENSIONS:
            store.publish_history(d, month.history(d), dt.date.min)
    files = _day_files(month, days)
    advance(clean, month, files)
    # The second day is missing at first; then all days since the snapshot before it are loaded again, twice.
    advance(other, month, {d: files[d] for d in days if d != days[1]})
    assert other.snapshot_before("clients", days[1])[1] == dt.date.min
    advance(other, month, files)
    advance(other, month, files)
    assert clean.fact().count() > 0
    assert _state(clean) == _state(other)


def test_a_file_is_appended_once(spark):
    month = Month(spark, data_dir("sf0.001"))
    rows = landing.fact_rows(month.accepted)
    store = Store(spark, work_dir(spark, "test_append"))
    day = rows.agg(F.min("trans_day")).first()[0]
    rows = rows.where(F.col("trans_day") == F.lit(day))
    for _ in range(3):
        store.append_fact(rows)
    assert rows_of_spark(store.fact_with_files().select(*rows.columns)) == rows_of_spark(rows) != []


def test_refused_file_is_recorded_and_not_archived(spark):
    month = Month(spark, data_dir("sf0.01"))
    refused = month.discovery.where("status = 'ok'").join(month.accepted_files.select("file_name"), "file_name", "left_anti").first()
    store = Store(spark, work_dir(spark, "test_refused"))
    for _ in range(2):
        taken = load_day(store, month, refused.business_date)
        store.archive(taken)
    assert [r.file_name for r in store.refused().collect()] == [refused.file_name]
    assert refused.file_name not in [r.file_name for r in store.archived().collect()]
    assert store.fact_with_files().where(F.col("file_name") == refused.file_name).isEmpty()


def test_second_files_are_in_the_stored_fact(spark):
    root = data_dir("sf0.01")
    month = Month(spark, root)
    names = [(r.file_name, r.business_date) for r in month.accepted_files.collect()]
    days = {d for n, d in names if n.endswith("_2.xlsx")} & {d for n, d in names if not n.endswith("_2.xlsx")}
    found = jobs.second_file_append(spark, root)
    expected = month.fact_with_files.where(F.col("trans_day").isin(list(days))).select(*found.columns)
    assert rows_of_spark(found) == rows_of_spark(expected) != []


def test_replay_ends_in_the_rebuilt_history(spark):
    root = data_dir("sf0.001")
    month = Month(spark, root)
    rows = jobs.scd2_day_by_day_replay(spark, root).collect()
    assert {r.business_date for r in rows} == {r.business_date for r in month.accepted_files.collect()}
    for d in schemas.DIMENSIONS:
        steps = sorted((r for r in rows if r.dimension == d), key=lambda r: r.business_date)
        total = month.history(d).count()
        for step in steps:
            total += step.inserted
            assert step.total_after == total
        versions = month.versions(d)
        assert total == versions.count()
        assert steps[-1].open_after == versions.where(F.to_date("end_dt") == F.lit("9999-12-31").cast("date")).count()
