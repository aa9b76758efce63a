"""The four fraud rules, evaluated for one or many report days in one plan.

A rule reads *scoped* fact rows: each row carries ``report_day`` (the business
day the rule runs for) and ``report_dt`` (the report time, which is also the
moment whose dimension state the rule sees).  Scoping a row into several report
days lets a month of daily reports run as one job; see ``daily_scope`` and
``range_scope``.

Versions are taken at ``report_dt`` when ``as_of`` names that column (one-pass
histories with activity columns), or as currently open when ``as_of`` is None
(a published warehouse snapshot).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import at_midnight, full_name, ntz, shift_seconds
from ledgerline.operators.owners import link, owner_chain, owner_from_account, several_at_once
from ledgerline.operators.sequence import bucketed
from ledgerline.schemas import DECLINED, SUCCESS
from ledgerline.sources.storage import materialize

CITY_HOP_SECONDS = 3600
PROBING_SPAN_SECONDS = 20 * 60


@dataclass
class Warehouse:
    """The fact table and the four dimension histories the rules read."""

    fact: DataFrame
    terminals: DataFrame
    cards: DataFrame
    accounts: DataFrame
    clients: DataFrame


def _days(days) -> list[dt.date]:
    if isinstance(days, (dt.date, str)):
        days = [days]
    return [d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in days]


def daily_scope(fact: DataFrame, days, lookback_seconds: int = 0, inclusive: bool = False) -> DataFrame:
    """Rows each daily report sees: the day's rows, plus the previous day's tail.

    The tail is the rows after midnight minus ``lookback_seconds`` (at or after
    it when ``inclusive``).  There is no upper bound beyond the report day
    itself, since a day's warehouse holds no later rows.
    """
    days = _days(days)
    own = fact.where(F.col("trans_day").isin(days)).withColumn("report_day", F.col("trans_day"))
    if lookback_seconds:
        nxt = F.date_add("trans_day", 1)
        bound = shift_seconds(at_midnight(nxt), -lookback_seconds)
        after = F.col("trans_date") >= bound if inclusive else F.col("trans_date") > bound
        prev_days = [d - dt.timedelta(days=1) for d in days]
        tail = fact.where(F.col("trans_day").isin(prev_days) & nxt.isin(days) & after).withColumn("report_day", nxt)
        own = own.unionByName(tail)
    return own.withColumn("report_dt", at_midnight(F.date_add("report_day", 1)))


def range_scope(fact: DataFrame, first, last, lookback_seconds: int = 0) -> DataFrame:
    """Rows one range run sees: days first..last, or all rows after first minus the look-back."""
    first, last = _days(first)[0], _days(last)[0]
    if lookback_seconds:
        bound = shift_seconds(ntz(first), -lookback_seconds)
        rows = fact.where((F.col("trans_day") >= F.lit(first - dt.timedelta(days=1))) & (F.col("trans_date") > bound))
    else:
        rows = fact.where(F.col("trans_day").between(F.lit(first), F.lit(last)))
    return rows.withColumn("report_day", F.lit(first)).withColumn("report_dt", ntz(last + dt.timedelta(days=1)))


def report_shape(hits: DataFrame, fraud_type: str | Column) -> DataFrame:
    """A hit as a report row, with the report day it belongs to."""
    return hits.select(
        F.col("trans_date").alias("fraud_dt"),
        F.col("passport_num").alias("passport"),
        full_name("last_name", "first_name", "patronymic").alias("fio"),
        F.col("phone"),
        F.lit(fraud_type).alias("fraud_type"),
        F.col("report_dt"),
        F.col("report_day").alias("business_date"),
    )


def expired_passport(scoped: DataFrame, wh: Warehouse, as_of="report_dt", grace_days: int = 0) -> DataFrame:
    """Rule 1: a transaction later than its owner's passport expiry (midnight of valid_to + grace)."""
    owned = owner_chain(scoped, wh.cards, wh.accounts, wh.clients, as_of)
    limit = at_midnight(F.date_add("passport_valid_to", grace_days))
    return report_shape(owned.where(F.col("trans_date") > limit), "1")


def expired_account(scoped: DataFrame, wh: Warehouse, as_of="report_dt", grace_days: int = 0) -> DataFrame:
    """Rule 2: a transaction later than its account's expiry (midnight of valid_to + grace)."""
    owned = owner_chain(scoped, wh.cards, wh.accounts, wh.clients, as_of)
    limit = at_midnight(F.date_add("valid_to", grace_days))
    return report_shape(owned.where(F.col("trans_date") > limit), "2")


def expired(scoped: DataFrame, wh: Warehouse, as_of="report_dt") -> DataFrame:
    """Rules 1 and 2 together: the owners of all transactions are looked up once for both."""
    owned = owner_chain(scoped, wh.cards, wh.accounts, wh.clients, as_of)

    def after(day: str, fraud_type: str):
        return F.when(F.col("trans_date") > at_midnight(day), F.lit(fraud_type))

    found = F.array_compact(F.array(after("passport_valid_to", "1"), after("valid_to", "2")))
    return report_shape(owned.withColumn("_type", F.explode(found)), F.col("_type"))


def city_hop_pairs(scoped: DataFrame, wh: Warehouse, as_of="report_dt", max_gap_seconds=CITY_HOP_SECONDS, split_seconds=6 * 3600):
    """Consecutive transactions of one account in different cities less than ``max_gap`` apart.

    The account comes from the card's version and the city from the terminal's;
    rows without an account are dropped, a row without a terminal version has
    no city and never pairs.  Returns the later row of each pair with
    ``prev_city`` and ``prev_date``.
    """
    rows = bucketed(link(scoped, wh.cards, "card_num", "card_num", ["account_num"], as_of, how="inner"), max_gap_seconds, split_seconds)
    # Few rows have another of their account within the gap, and only those need a city. A terminal that has several
    # cities at a time gives several rows, which are near each other.
    w, gap = Window.partitionBy("report_day", "account_num", "_bucket").orderBy("trans_date"), F.make_dt_interval(secs=F.lit(max_gap_seconds))
    near = (F.col("trans_date") < F.lag("trans_date").over(w) + gap) | (F.lead("trans_date").over(w) < F.col("trans_date") + gap)
    several = materialize(scoped.sparkSession, several_at_once(wh.terminals, "terminal_id", as_of), "terminals_of_several_cities")
    rows = rows.withColumn("_near", near).join(several.select(F.col("terminal_id").alias("terminal"), F.lit(True).alias("_several")), "terminal", "left")
    rows = rows.where("_near or _several").drop("_near", "_several")
    return _hops(link(rows, wh.terminals, "terminal", "terminal_id", ["terminal_city"], as_of, how="left"), max_gap_seconds)


def hops(rows: DataFrame, max_gap_seconds=CITY_HOP_SECONDS, split_seconds=6 * 3600) -> DataFrame:
    """Of rows with an account and a city, those in another city less than ``max_gap`` after the account's row before."""
    return _hops(bucketed(rows, max_gap_seconds, split_seconds), max_gap_seconds)


def _hops(rows: DataFrame, max_gap_seconds: int) -> DataFrame:
    w = Window.partitionBy("report_day", "account_num", "_bucket").orderBy(
        "trans_date", "trans_id", "amt", "card_num", "terminal", "terminal_city", "oper_result", "oper_type"
    )
    seq = rows.withColumn("prev_city", F.lag("terminal_city").over(w)).withColumn("prev_date", F.lag("trans_date").over(w))
    gap = F.make_dt_interval(secs=F.lit(max_gap_seconds))
    return seq.where(
        F.col("_own")
        & F.col("terminal_city").isNotNull()
        & F.col("prev_city").isNotNull()
        & (F.col("terminal_city") != F.col("prev_city"))
        & (F.col("trans_date") < F.col("prev_date") + gap)
    ).drop("_bucket", "_own")


def city_hop(scoped: DataFrame, wh: Warehouse, as_of="report_dt", max_gap_seconds=CITY_HOP_SECONDS, split_seconds=6 * 3600):
    """Rule 3: the later transaction of a city-hopping pair, with the account's owner."""
    pairs = city_hop_pairs(scoped, wh, as_of, max_gap_seconds, split_seconds)
    return report_shape(owner_from_account(pairs, wh.accounts, wh.clients, as_of), "3")


def probing_chains(scoped: DataFrame, declines: int = 3, max_span_seconds=PROBING_SPAN_SECONDS, split_seconds=6 * 3600,
                   success=SUCCESS, declined=DECLINED, count_first: bool = True) -> DataFrame:
    """Successes preceded on their card by ``declines`` declines, amounts strictly falling.

    The first of the chain must be at most ``max_span`` before the success.
    Adds ``first_dt``, the time of the earliest row of the chain.  With ``count_first``, cards
    with enough declines in a stretch of time are found first, and only their rows are put in order.
    """
    rows = bucketed(scoped, max_span_seconds, split_seconds)
    if count_first:
        keys = ["report_day", "card_num", "_bucket"]
        counts = rows.where(F.col("oper_result") == declined).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        # Written, as Spark then knows how few they are when it plans the join.
        enough = materialize(rows.sparkSession, counts.where(F.col("n") >= declines).select(*[F.col(k).alias(f"_{k}") for k in keys]), "cards_with_declines")
        rows = rows.join(enough, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]), "left_semi")
    w = Window.partitionBy("report_day", "card_num", "_bucket").orderBy(
        "trans_date", "trans_id", "amt", "oper_result", "terminal", "oper_type"
    )
    before = (("_amt", "amt"), ("_res", "oper_result"), ("_dt", "trans_date"))
    seq = rows.withColumns({f"{name}{k}": F.lag(column, k).over(w) for k in range(1, declines + 1) for name, column in before})
    cond = F.col("_own") & (F.col("oper_result") == success)
    prev_amt = F.col("amt")
    for k in range(1, declines + 1):
        cond = cond & (F.col(f"_res{k}") == declined) & (F.col(f"_amt{k}") > prev_amt)
        prev_amt = F.col(f"_amt{k}")
    span = F.make_dt_interval(secs=F.lit(max_span_seconds))
    cond = cond & (F.col("trans_date") <= F.col(f"_dt{declines}") + span)
    hits = seq.where(cond).withColumn("first_dt", F.col(f"_dt{declines}"))
    drop = ["_bucket", "_own"] + [f"_{p}{k}" for k in range(1, declines + 1) for p in ("amt", "res", "dt")]
    return hits.drop(*drop)


def amount_probing(scoped: DataFrame, wh: Warehouse, as_of="report_dt", declines: int = 3,
                   max_span_seconds=PROBING_SPAN_SECONDS, split_seconds=6 * 3600) -> DataFrame:
    """Rule 4: the success ending a chain of falling declines, with the card's owner."""
    hits = probing_chains(scoped, declines, max_span_seconds, split_seconds)
    return report_shape(owner_chain(hits, wh.cards, wh.accounts, wh.clients, as_of), "4")


def on_report_day(report: DataFrame) -> DataFrame:
    """Only hits dated on their report day."""
    return report.where(F.to_date("fraud_dt") == F.col("business_date"))


#: A rule of a daily report: the hits of one business day, in the columns of the report, from a warehouse as that day left it.
Rule = Callable[[Warehouse, dt.date], DataFrame]


def passport_rule(wh: Warehouse, day: dt.date) -> DataFrame:
    return expired_passport(daily_scope(wh.fact, day), wh, as_of=None)


def account_rule(wh: Warehouse, day: dt.date) -> DataFrame:
    return expired_account(daily_scope(wh.fact, day), wh, as_of=None)


def city_hop_rule(wh: Warehouse, day: dt.date) -> DataFrame:
    return city_hop(daily_scope(wh.fact, day, CITY_HOP_SECONDS), wh, as_of=None)


def probing_rule(wh: Warehouse, day: dt.date) -> DataFrame:
    return amount_probing(daily_scope(wh.fact, day, PROBING_SPAN_SECONDS), wh, as_of=None)


BUILT_IN: tuple[Rule, ...] = (passport_rule, account_rule, city_hop_rule, probing_rule)


def large_amount_rule(least: str, fraud_type: str = "5") -> Rule:
    """A rule that reports every transaction of the day from the amount ``least`` on, whatever its type or result."""
    def rule(wh: Warehouse, day: dt.date) -> DataFrame:
        large = daily_scope(wh.fact, day).where(F.col("amt") >= F.lit(least).cast("decimal(18,2)"))
        return report_shape(owner_chain(large, wh.cards, wh.accounts, wh.clients), fraud_type)

    return rule


def all_rules(wh: Warehouse, days=None, first=None, last=None, as_of="report_dt", split_seconds=6 * 3600) -> DataFrame:
    """Bag union of the four rules, for daily reports over ``days`` or one range run first..last."""
    if days is not None:
        s1 = daily_scope(wh.fact, days)
        s3 = daily_scope(wh.fact, days, CITY_HOP_SECONDS)
        s4 = daily_scope(wh.fact, days, PROBING_SPAN_SECONDS)
    else:
        s1 = range_scope(wh.fact, first, last)
        s3 = range_scope(wh.fact, first, last, CITY_HOP_SECONDS)
        s4 = range_scope(wh.fact, first, last, PROBING_SPAN_SECONDS)
    return (
        expired(s1, wh, as_of)
        .unionByName(city_hop(s3, wh, as_of, split_seconds=split_seconds))
        .unionByName(amount_probing(s4, wh, as_of, split_seconds=split_seconds))
    )
