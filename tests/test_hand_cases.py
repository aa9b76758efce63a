"""Hand-made rows for the rule thresholds and the type 2 history cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import rules, scd2
from ledgerline.operators.rules import Warehouse
from ledgerline.plans import load
from ledgerline.sources import landing

OPEN = dt.datetime(9999, 12, 31)
T0 = dt.datetime(2020, 1, 1)
DAY = dt.date(2020, 5, 2)


def _fact(spark, rows):
    data = [
        (f"t{i}", ts, card, "Оплата", Decimal(str(amt)), res, term, ts.date())
        for i, (ts, card, amt, res, term) in enumerate(rows)
    ]
    return spark.createDataFrame(data, schemas.FACT_SCHEMA)


def _wh(spark, fact, terminals=(("X1", "X"), ("Y1", "Y")), passport_to=dt.date(2030, 1, 1), account_to=dt.date(2030, 1, 1)):
    # Made-up owner data for the test: one card, one account, one client.
    cards = spark.createDataFrame([("K1", "A1", T0, OPEN), ("K2", "A1", T0, OPEN)], schemas.CARDS.history_schema())
    accounts = spark.createDataFrame([("A1", account_to, "C1", T0, OPEN)], schemas.ACCOUNTS.history_schema())
    clients = spark.createDataFrame(
        [("C1", "Test", "Person", "", dt.date(1990, 1, 1), "0000 000000", passport_to, "+700", T0, OPEN)],
        schemas.CLIENTS.history_schema(),
    )
    terms = spark.createDataFrame([(t, "POS", c, "addr", T0, OPEN) for t, c in terminals], schemas.TERMINALS.history_schema())
    return Warehouse(fact, terms, cards, accounts, clients)


def _ts(text):
    day = DAY - dt.timedelta(days=1) if text.startswith("y") else DAY
    h, m, *s = text.lstrip("y").split(":")
    return dt.datetime.combine(day, dt.time(int(h), int(m), int(s[0]) if s else 0))


def _hops(spark, rows, clip=False):
    fact = _fact(spark, [(_ts(t), "K1", 10, "Успешно", term) for t, term in rows])
    wh = _wh(spark, fact)
    out = rules.city_hop(rules.daily_scope(fact, [DAY], 3600, inclusive=clip), wh, as_of=None)
    if clip:
        out = rules.on_report_day(out)
    return sorted(r.fraud_dt for r in out.collect())


def test_city_hop_cases(spark):
    assert _hops(spark, [("10:00", "X1"), ("10:59:59", "Y1")]) == [_ts("10:59:59")]
    assert _hops(spark, [("10:00", "X1"), ("11:00", "Y1")]) == []
    assert _hops(spark, [("10:00", "X1"), ("10:30", "X1")]) == []
    assert _hops(spark, [("10:00", "X1"), ("10:10", "Y1"), ("10:20", "X1")]) == [_ts("10:10"), _ts("10:20")]
    assert _hops(spark, [("10:00", "X1"), ("10:20", "X1"), ("10:40", "Y1")]) == [_ts("10:40")]
    assert _hops(spark, [("y23:30", "X1"), ("00:10", "Y1")]) == [_ts("00:10")]
    assert _hops(spark, [("y23:10", "X1"), ("y23:40", "Y1")]) == [_ts("y23:40")]
    assert _hops(spark, [("y23:10", "X1"), ("y23:40", "Y1")], clip=True) == []


def _probes(spark, rows, clip=False):
    fact = _fact(spark, [(_ts(t), "K1", amt, "Отказ" if kind == "D" else "Успешно", "X1") for t, kind, amt in rows])
    wh = _wh(spark, fact)
    out = rules.amount_probing(rules.daily_scope(fact, [DAY], 1200, inclusive=clip), wh, as_of=None)
    if clip:
        out = rules.on_report_day(out)
    return sorted(r.fraud_dt for r in out.collect())


def test_amount_probing_cases(spark):
    assert _probes(spark, [("10:00", "D", 400), ("10:05", "D", 300), ("10:10", "D", 200), ("10:20", "S", 100)]) == [_ts("10:20")]
    assert _probes(spark, [("10:00", "D", 400), ("10:05", "D", 300), ("10:10", "D", 200), ("10:20:01", "S", 100)]) == []
    assert _probes(spark, [("10:00", "D", 400), ("10:05", "D", 300), ("10:10", "D", 300), ("10:15", "S", 100)]) == []
    assert _probes(spark, [("10:00", "D", 100.04), ("10:05", "D", 100.03), ("10:10", "D", 100.02), ("10:15", "S", 100.01)]) == [_ts("10:15")]
    assert _probes(spark, [("10:00", "D", 300), ("10:05", "D", 200), ("10:10", "S", 100)]) == []
    assert _probes(spark, [("10:00", "D", 400), ("10:05", "D", 300), ("10:10", "D", 200), ("10:15", "D", 100)]) == []
    assert _probes(spark, [("10:00", "D", 500), ("10:02", "D", 400), ("10:04", "S", 350), ("10:06", "D", 200), ("10:08", "S", 100)]) == []
    assert _probes(spark, [("09:00", "D", 500), ("10:00", "D", 400), ("10:05", "D", 300), ("10:10", "D", 200), ("10:15", "S", 100)]) == [_ts("10:15")]
    assert _probes(spark, [("y23:50", "D", 400), ("y23:55", "D", 300), ("00:00", "D", 200), ("00:05", "S", 100)]) == [_ts("00:05")]
    chain = [("y23:40", "D", 400), ("y23:45", "D", 300), ("y23:50", "D", 200), ("00:00", "S", 100)]
    assert _probes(spark, chain) == []
    assert _probes(spark, chain, clip=True) == [_ts("00:00")]


def test_expiry_cases(spark):
    rows = [(_ts("10:00"), "K1", 1, "Отказ", "X1"), (_ts("00:00"), "K1", 1, "Успешно", "X1"), (_ts("00:00:01"), "K1", 1, "Успешно", "X1")]
    fact = _fact(spark, rows)
    scoped = rules.daily_scope(fact, [DAY])
    wh = _wh(spark, fact, passport_to=dt.date(2020, 5, 1))
    assert rules.expired_passport(scoped, wh, as_of=None).count() == 3
    wh = _wh(spark, fact, passport_to=DAY)
    hits = sorted(r.fraud_dt for r in rules.expired_passport(scoped, wh, as_of=None).collect())
    assert hits == [_ts("00:00:01"), _ts("10:00")]
    assert rules.expired_passport(scoped, wh, as_of=None, grace_days=1).count() == 0
    wh = _wh(spark, fact, passport_to=dt.date(2020, 5, 1), account_to=dt.date(2020, 5, 1))
    assert rules.all_rules(wh, days=[DAY], as_of=None).where(F.col("fraud_dt") == _ts("10:00")).count() == 2


def _stage(spark, spec, rows, load):
    schema = schemas.DIMENSIONS[spec.name].history_schema()
    fields = schema.fields[:-1]
    from pyspark.sql import types as T

    return spark.createDataFrame([tuple(r) + (load,) for r in rows], T.StructType(fields))


def test_scd2_cases(spark):
    spec = schemas.TERMINALS
    t1, t2, t3 = dt.datetime(2020, 5, 2), dt.datetime(2020, 5, 3), dt.datetime(2020, 5, 4)
    empty = spark.createDataFrame([], spec.history_schema())
    a, b = ("T", "POS", "X", "a"), ("T", "POS", "Y", "b")
    staged = _stage(spark, spec, [a], t1).unionByName(_stage(spark, spec, [b], t2)).unionByName(_stage(spark, spec, [a], t3))
    got = sorted((r.terminal_city, r.start_dt, r.end_dt) for r in scd2.rebuild(empty, staged, spec).collect())
    assert got == [("X", t1, t2), ("Y", t2, OPEN)]
    versions, conflicts = scd2.rebuild_current(empty, staged, schemas.corrected(spec))
    got = sorted((r.terminal_city, r.start_dt, r.end_dt) for r in versions.collect())
    assert got == [("X", t1, t2), ("X", t3, OPEN), ("Y", t2, t3)]
    both = _stage(spark, spec, [a, b], t1)
    got = sorted((r.terminal_city, r.end_dt) for r in scd2.rebuild(empty, both, spec).collect())
    assert got == [("X", OPEN), ("Y", OPEN)]
    versions, conflicts = scd2.rebuild_current(empty, both, schemas.corrected(spec))
    assert versions.count() == 0 and conflicts.count() == 1


def test_rows_alone_in_their_hour_hop_only_at_terminals_of_several_cities(spark):
    rows = [("10:00", "X1"), ("12:00", "Z1"), ("14:00", "Y1")]
    fact = _fact(spark, [(_ts(t), "K1", 10, "Успешно", term) for t, term in rows])
    wh = _wh(spark, fact, terminals=(("X1", "X"), ("Y1", "Y"), ("Z1", "P"), ("Z1", "Q")))
    assert [r.fraud_dt for r in rules.city_hop(rules.daily_scope(fact, [DAY], 3600), wh, as_of=None).collect()] == [_ts("12:00")]
    # The same from histories with the times at which versions were current.
    for name in ("terminals", "cards", "accounts", "clients"):
        setattr(wh, name, getattr(wh, name).withColumn("act_from", F.col("start_dt")).withColumn("act_to", F.col("end_dt")))
    assert [r.fraud_dt for r in rules.city_hop(rules.daily_scope(fact, [DAY], 3600), wh).collect()] == [_ts("12:00")]


def test_only_cards_with_enough_declines_are_put_in_order(spark):
    rows = [("10:00", 400), ("10:05", 300), ("10:10", 200)]
    fact = _fact(spark, [(_ts(t), card, amt, "Отказ", "X1") for card in ("K1", "K2") for t, amt in rows[: 3 if card == "K1" else 2]])
    fact = fact.unionByName(_fact(spark, [(_ts("10:15"), card, 100, "Успешно", "X1") for card in ("K1", "K2")]))
    chains = rules.probing_chains(rules.daily_scope(fact, [DAY], 1200))
    assert [r.card_num for r in chains.collect()] == ["K1"]
    assert "LeftSemi" in chains._jdf.queryExecution().optimizedPlan().toString()


def test_distinct_fact_rows_are_written_after_one_shuffle(spark, tmp_path):
    # Made-up feed rows for the test: one comes twice.
    day = dt.datetime(2025, 9, 1, 10)
    feed = spark.createDataFrame([("a.xlsx", "1", day), ("a.xlsx", "1", day), ("a.xlsx", "2", day)], "file_name string, trans_id string, date timestamp_ntz")
    missing = {source: F.lit(None).cast(schemas.FACT_SCHEMA[name].dataType) for source, name in schemas.FACT_MAPPING if source not in feed.columns}
    rows = landing.fact_rows(feed.withColumns(missing), by_day=True)
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    load.write_fact(rows, str(tmp_path), by_day=True)
    assert sorted(r.trans_id for r in load.read_fact(spark, str(tmp_path)).collect()) == ["1", "2"]
