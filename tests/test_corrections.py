"""Withdrawn files, late rows, repaired histories, exports and rule lists, each against what it promises."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import rules
from ledgerline.plans import exports, reports
from ledgerline.plans.load import read_fact, write_fact
from ledgerline.plans.month import Month, work_dir
from ledgerline.plans.warehouse import Store, bootstrap, daily_run, report_for
from tests.conftest import data_dir, rows_of_spark


def test_any_text_survives_an_export(spark):
    odd = ["", " ", "\t", "\\", "\\t", "\\\t", "\t\\", "\\N", "\\\\n", "a\nb\r\nc", '"quoted"', "'", " \x85\x00é𝄞", "  end  ", None]
    at = dt.datetime(9999, 12, 31, 23, 59, 59, 1)
    rows = [(a, b, dt.datetime(2025, 9, 1), at) for a in odd for b in odd]
    schema = schemas.DIMENSIONS["cards"].history_schema()
    path = work_dir(spark, "test_export")
    exports.export_table(spark.createDataFrame(rows, schema), schema, path)
    assert sorted(map(tuple, exports.read_export(spark, path, schema).collect()), key=repr) == sorted(rows, key=repr)
    for line in ("a\tb", "a\tb\t2025-09-01 00:00:00\tnever"):
        wrong = work_dir(spark, "test_export")
        spark.createDataFrame([(line,)], "value string").write.text(wrong)
        with pytest.raises(Exception, match="not a row|is no"):
            exports.read_export(spark, wrong, schema).collect()


def test_restoring_twice_gives_the_same_tables(spark):
    month, path = Month(spark, data_dir("sf0.001")), work_dir(spark, "test_restore")
    given = {t: month.fact.drop("trans_day") if t == "transactions" else month.history(t) for t in exports.TABLES}
    for table, rows in given.items():
        exports.export_table(rows, exports.TABLES[table], f"{path}/{table}")
    for _ in range(2):
        for table, rows in exports.restore(spark, path).items():
            assert rows_of_spark(rows) == rows_of_spark(given[table]) != []


def test_pseudonyms_stand_for_one_value_each(spark):
    root = data_dir("sf0.001")
    found = reports.pseudonymised_extract(spark, root, "one").collect()
    cards = {(r.trans_id, r.trans_date, r.amt, r.terminal): r.card_num for r in Month(spark, root).fact.collect()}
    pairs = {(cards[r.trans_id, r.trans_date, r.amt, r.terminal], r.card_token) for r in found}
    assert len(pairs) == len({c for c, _ in pairs}) == len({t for _, t in pairs}) > 1 and any(r.client_token for r in found)
    other = {r.card_token for r in reports.pseudonymised_extract(spark, root, "two").collect()}
    assert not other & {t for _, t in pairs}


def test_rules_of_the_caller(spark):
    month, store = Month(spark, data_dir("sf0.01")), Store(spark, work_dir(spark, "test_rules"))
    day = dt.date(2025, 9, 4)
    bootstrap(store, month, through=day - dt.timedelta(days=1))
    usual = rows_of_spark(daily_run(store, month, day))
    wh = store.current()
    wh.fact = wh.fact.where(F.col("trans_day") <= F.lit(day))
    assert usual == rows_of_spark(rules.all_rules(wh, days=[day], as_of=None)) != []
    large = rules.large_amount_rule("20000.00")
    more = rows_of_spark(report_for(store, day, [large, *reversed(rules.BUILT_IN)]))
    assert [r for r in more if r[4] != "5"] == usual
    assert {r[0] for r in more if r[4] == "5"} == {r.trans_date for r in store.fact().where((F.col("trans_day") == F.lit(day)) & (F.col("amt") >= 20000)).collect()} != set()

    def without_phone(wh, day):
        return large(wh, day).withColumn("phone", F.lit(None).cast("string"))

    assert report_for(store, day, [without_phone]).isEmpty() and report_for(store, day, []).isEmpty()
