"""Streams of several micro-batches: rows are judged with those of earlier batches, and none goes through Python."""

from __future__ import annotations

import datetime as dt
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasGroupedOpsMixin

from ledgerline.schemas import DECLINED, SUCCESS
from ledgerline.streaming import alerts

FIRST = dt.datetime(2025, 9, 1, 23, 50)


@pytest.fixture(autouse=True)
def without_python_groups(monkeypatch):
    monkeypatch.delattr(PandasGroupedOpsMixin, "applyInPandasWithState")


def _fact(spark, folder, *batches):
    """One file for each batch of (id, minutes after the first, card, amount, result, terminal)."""
    for n, rows in enumerate(batches):
        made = []
        for ident, minutes, card, amount, result, terminal in rows:
            at = FIRST + dt.timedelta(minutes=minutes)
            made.append((ident, at, card, "pay", Decimal(amount), result, terminal, at.date()))
        spark.createDataFrame(made, alerts.FACT_STREAM_SCHEMA).coalesce(1).write.parquet(f"{folder}/in/{n}")
        time.sleep(0.01)
    return f"{folder}/in/*/*.parquet", f"{folder}/ck", f"{folder}/out"


def test_city_hops_across_batches_work_out_cards_once(spark, tmp_path):
    source, checkpoint, sink = _fact(
        spark, tmp_path,
        [("1", 0, "c1", 5, SUCCESS, "t1"), ("2", 0, "c2", 5, SUCCESS, "t1")],
        [("3", 20, "c1", 5, SUCCESS, "t2"), ("4", 90, "c2", 5, SUCCESS, "t2")],
        [("5", 79, "c1", 5, SUCCESS, "t1")],
    )
    seen = spark.sparkContext.accumulator(0)

    def counted(account):
        seen.add(1)
        return account

    end = F.lit("9999-12-31").cast("timestamp_ntz").alias("end_dt")
    cards = spark.createDataFrame([("c1", "a1"), ("c2", "a2")], "card_num string, account_num string")
    cards = cards.select("card_num", F.udf(counted)("account_num").alias("account_num"), end)
    terminals = spark.createDataFrame([("t1", "X"), ("t2", "Y")], "terminal_id string, terminal_city string").select("*", end)
    for _ in range(2):  # a restart finds nothing new
        seen.value = 0
        got = alerts.city_hop_alerts(spark, source, cards, terminals, checkpoint, sink, max_files=1)
        assert sorted((r.account_num, r.trans_id, r.prev_city, r.city) for r in got.collect()) == [("a1", "3", "X", "Y"), ("a1", "5", "Y", "X")]
        assert seen.value == 2


def test_repeated_rows_across_batches(spark, tmp_path):
    names = alerts.FEED_ARRIVAL_SCHEMA.fieldNames()
    # Rows with a null card are equal, too.
    for n, rows in enumerate([[("1", None, "b"), ("1", None, "a"), ("2", "c", "b")], [("2", "c", "d"), ("2", None, "d"), ("1", None, "d")]]):
        made = [tuple({"trans_id": i, "date": FIRST, "card": c, "file_name": f, "landed_ts": FIRST + dt.timedelta(days=n)}.get(k) for k in names) for i, c, f in rows]
        spark.createDataFrame(made, alerts.FEED_ARRIVAL_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/in/{n}")
        time.sleep(0.01)
    for _ in range(2):
        got = alerts.feed_dedup(spark, f"{tmp_path}/in/*/*.parquet", f"{tmp_path}/ck", f"{tmp_path}/out", max_files=1)
        assert sorted((r.trans_id, r.card or "", r.first_file) for r in got.collect()) == [("1", "", "a"), ("2", "", "d"), ("2", "c", "b")]
    # The rows found are the state, too, and are written once.
    written = [f for f in tmp_path.rglob("batch=*/*.parquet") if spark.read.parquet(str(f)).count()]
    assert written and all(f.is_relative_to(tmp_path / "out") for f in written)


def test_probing_chain_across_batches(spark, tmp_path):
    source, checkpoint, sink = _fact(
        spark, tmp_path,
        [("1", 0, "c1", 9, DECLINED, "t1"), ("2", 2, "c1", 8, DECLINED, "t1"), ("1", 0, "c2", 9, DECLINED, "t1")],
        [("3", 11, "c1", 7, DECLINED, "t1"), ("4", 20, "c1", 6, SUCCESS, "t1"), ("5", 21, "c1", 5, SUCCESS, "t1")],
    )
    for _ in range(2):
        got = alerts.probing_alerts(spark, source, checkpoint, sink, max_files=1).collect()
        assert [(r.card_num, r.trans_id, r.amt, r.first_dt) for r in got] == [("c1", "4", 6, FIRST)]


def test_decline_session_across_batches(spark, tmp_path):
    source, checkpoint, sink = _fact(
        spark, tmp_path,
        [("0", -30, "c1", 1, DECLINED, "t1"), ("1", 0, "c1", 9, DECLINED, "t1")],
        [("2", 10, "c1", 4, DECLINED, "t2"), ("3", 21, "c1", 7, DECLINED, "t1"), ("4", 22, "c2", 7, DECLINED, "t1")],
        [("5", 31, "c1", 8, DECLINED, "t1")],
    )
    for _ in range(2):
        got = alerts.decline_sessions(spark, source, checkpoint, sink, max_files=1).collect()
        later = FIRST + dt.timedelta(minutes=21)
        assert sorted(tuple(r) for r in got) == [
            ("c1", FIRST, FIRST + dt.timedelta(minutes=10), 2, 4, 9, 2),
            ("c1", later, later + dt.timedelta(minutes=10), 2, 7, 8, 1),
        ]
