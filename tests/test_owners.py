"""Rules for expired passports and accounts, with the owners as they stood after each day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators import rules
from ledgerline.operators.rules import Warehouse


def _versions(spark, columns, *rows):
    made = spark.createDataFrame(rows, f"{columns}, act_from string, act_to string")
    return made.select("*", F.col("act_to").cast("timestamp_ntz").alias("end_dt")).withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("act_from", "act_to")})


def test_both_rules_see_the_owners_after_each_day(spark):
    day, old, new = dt.date(2025, 9, 2), dt.date(2025, 1, 1), dt.date(2030, 1, 1)
    start, turn, end = "2025-08-01", "2025-09-03", "9999-12-31"
    columns = "trans_id string, card_num string, trans_date timestamp_ntz, trans_day date"
    fact = spark.createDataFrame([("1", "c1", dt.datetime(2025, 9, 2, 10), day), ("2", "c2", dt.datetime(2025, 9, 2, 11), day)], columns)
    cards = _versions(spark, "card_num string, account_num string", ("c1", "a2", start, turn), ("c1", "a1", turn, end), ("c2", "a2", start, end))
    accounts = _versions(spark, "account_num string, valid_to date, client string", ("a1", old, "p1", start, end), ("a2", new, "p2", start, end))
    people = "client_id string, last_name string, first_name string, patronymic string, passport_num string, passport_valid_to date, phone string"
    # Made-up people.
    clients = _versions(spark, people, ("p1", "L", "F", "P", "n1", old, "1", start, end), ("p2", "L", "F", "P", "n2", old, "2", start, turn), ("p2", "L", "F", "P", "n3", new, "2", turn, end))
    found = rules.expired(rules.daily_scope(fact, [day]), Warehouse(fact, None, cards, accounts, clients))
    # The states right after the day's load hold: card c1 had moved to a1, and p2 had a new passport.
    assert [(r.passport, r.fraud_type) for r in found.orderBy("fraud_type").collect()] == [("n1", "1"), ("n1", "2")]
