"""How often the hits of a rule are confirmed by disputes."""

from __future__ import annotations

import datetime as dt

from ledgerline import schemas
from ledgerline.operators.rules import Warehouse
from ledgerline.plans.reports import rule_hit_confirmation

START, OPEN = dt.datetime(2025, 1, 1), dt.datetime(9999, 12, 31)


def test_hits_are_confirmed_from_the_given_warehouse(spark):
    def history(name, *rows):
        return spark.createDataFrame([(*r, START, OPEN) for r in rows], schemas.DIMENSIONS[name].history_schema())

    at, later, day = dt.datetime(2025, 9, 2, 10), dt.datetime(2025, 9, 2, 11), dt.date(2025, 9, 2)
    fact = spark.createDataFrame([("1", at, "c1", day), ("2", later, "c1", day), ("3", later, "c2", day)], "trans_id string, trans_date timestamp_ntz, card_num string, trans_day date")
    # Made-up people.
    people = history("clients", ("p1", "L", "F", "P", day, "n1", day, "1"))
    wh = Warehouse(fact, None, history("cards", ("c1", "a1")), history("accounts", ("a1", day, "p1")), people)
    report = spark.createDataFrame([("1", at, "n1"), ("1", at, "n1"), ("1", later, "n1"), ("3", later, "n2")], "fraud_type string, fraud_dt timestamp_ntz, passport string")
    disputes = spark.createDataFrame([("1", "fraud"), ("1", "ok"), ("2", "ok"), ("3", None)], "trans_id string, outcome string")
    found = {r.fraud_type: (r.hits, r.disputed, r.confirmed) for r in rule_hit_confirmation(report, wh, disputes).collect()}
    assert found == {"1": (3, 3, 2), "3": (1, 0, 0)}
