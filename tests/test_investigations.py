"""Case files of disputes against plain loops, and terminals of copied cards on a small case."""

from __future__ import annotations

import datetime as dt

from ledgerline.operators import rules
from ledgerline.plans import investigations, jobs, reports
from ledgerline.plans.month import Month
from ledgerline.schemas import FACT_COLUMNS
from tests.conftest import data_dir


def test_case_files_equal_a_plain_loop(spark):
    root = data_dir("sf0.001")
    fact = Month(spark, root).fact.select(*FACT_COLUMNS).collect()
    owners, hits = {}, {}
    for r in reports.transaction_enrichment(spark, root).collect():
        owners.setdefault((r.trans_id, r.trans_date, r.card_num), set()).add((r.client_id, r.passport_num))
    for r in jobs.backfill_run(spark, root).collect():
        hits.setdefault((r.fraud_dt, r.passport), set()).add(r.fraud_type)
    day = dt.timedelta(days=1)
    expected = []
    for d in Month(spark, root).disputes.collect():
        mine = {r for r in fact if r.trans_id == d.trans_id}
        for r in mine or [None]:
            clients, flags, around = [], [], []
            if r:
                known = owners[r.trans_id, r.trans_date, r.card_num]
                clients = sorted({c for c, _ in known if c is not None})
                flags = sorted({t for _, passport in known for t in hits.get((r.trans_date, passport), ())})
                near = [o for o in fact if o.card_num == r.card_num and abs(o.trans_date - r.trans_date) <= day] if r.card_num else [r]
                around = sorted(tuple(o[c] for c in investigations.OPERATION_COLUMNS) for o in near)
            columns = ("trans_date", "card_num", "amt", "oper_type", "oper_result", "terminal")
            expected.append((d.dispute_id, d.trans_id, d.opened_ts, d.reason_code, d.outcome, *[r and r[c] for c in columns], clients, flags, around))
    found = [(*r[:-1], [tuple(o) for o in r.card_operations]) for r in investigations.dispute_case_files(spark, root).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert any(r[-2] for r in found) and any(len(r[-1]) > 1 for r in found)


def test_exposure_is_use_before_the_first_fraud(spark):
    at = dt.datetime(2025, 9, 5)
    hour = dt.timedelta(hours=1)
    # Made-up transactions: cards a and b were used at terminal "copy" before their first fraud, c only at the same time.
    rows = [("1", "a", "copy", at), ("2", "a", "shop", at + hour), ("3", "b", "copy", at + hour), ("4", "b", "shop", at + 2 * hour),
            ("5", "c", "shop", at), ("6", "c", "copy", at), ("7", "d", "shop", at), ("8", "", "copy", at)]
    fact = spark.createDataFrame(rows + rows[:1], "trans_id string, card_num string, terminal string, trans_date timestamp_ntz")
    disputes = spark.createDataFrame([("2", "fraud"), ("2", "not_fraud"), ("4", "fraud"), ("5", "fraud"), ("7", None)], "trans_id string, outcome string")
    found = {r.terminal: tuple(r)[1:] for r in investigations.exposures(fact, disputes).collect()}
    assert found == {"copy": (3, 2, at, at + hour, (2 / 3) / (3 / 4)), "shop": (4, 0, None, None, 0.0)}
    none = investigations.exposures(fact, disputes.where("outcome is null")).collect()
    assert {r.lift for r in none} == {None}


def test_one_day_rule_reads_no_later_rows(spark):
    month = Month(spark, data_dir("sf0.001"))
    wh = month.warehouse_after("2025-09-15", rules.CITY_HOP_SECONDS)
    first, last = wh.fact.selectExpr("min(trans_date)", "max(trans_date)").first()
    assert dt.datetime(2025, 9, 14, 23) <= first and last < dt.datetime(2025, 9, 16)
    plan = wh.fact._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(date,2025-09-14T23:00" in plan and "LessThan(date,2025-09-16T00:00" in plan
