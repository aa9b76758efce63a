"""Resolving a transaction's card, account, client and terminal versions.

Versions are picked either as currently open (end on 9999-12-31), as current
right after a given load (``act_from <= t < act_to`` from a one-pass rebuild),
or as valid at a time by their own interval (``start_dt <= t < end_dt``).
Each matching combination gives a row, as a join does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import full_name, is_open

ACTIVITY = ("act_from", "act_to")
VALIDITY = ("start_dt", "end_dt")

CARD_COLS = ["account_num"]
ACCOUNT_COLS = ["valid_to", "client"]
CLIENT_COLS = ["client_id", "last_name", "first_name", "patronymic", "passport_num", "passport_valid_to", "phone"]
TERMINAL_COLS = ["terminal_type", "terminal_city"]


def link(rows: DataFrame, versions: DataFrame, left_key: str, right_key: str, keep, as_of=None, interval=ACTIVITY, how="inner"):
    """Join ``rows`` to the versions of ``right_key`` selected at ``as_of`` (or currently open).

    ``keep`` names the version columns to bring along; ``as_of`` names a
    timestamp column of ``rows``.
    """
    cols = [F.col(right_key).alias("_vk")]
    cols += [F.col(c) for c in keep if c != right_key or left_key != right_key]
    if as_of is None:
        v = versions.where(is_open("end_dt")).select(*cols)
        cond = rows[left_key] == v["_vk"]
    else:
        lo, hi = interval
        v = versions.select(*cols, F.col(lo).alias("_lo"), F.col(hi).alias("_hi"))
        t = rows[as_of]
        cond = (rows[left_key] == v["_vk"]) & (v["_lo"] <= t) & (t < v["_hi"])
    joined = rows.join(v, cond, how)
    return joined.drop("_vk", "_lo", "_hi") if as_of is not None else joined.drop("_vk")


def several_at_once(versions: DataFrame, key: str, as_of=None, interval=ACTIVITY) -> DataFrame:
    """Keys for which ``link`` can find more than one version at a time."""
    if as_of is None:
        return versions.where(is_open("end_dt")).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key)
    lo, hi = interval
    before = Window.partitionBy(key).orderBy(lo).rowsBetween(Window.unboundedPreceding, -1)
    held = versions.where(F.col(lo) < F.col(hi)).select(key, lo, F.max(hi).over(before).alias("_held_to"))
    return held.where(F.col(lo) < F.col("_held_to")).select(key).distinct()


def owner_from_account(rows: DataFrame, accounts: DataFrame, clients: DataFrame, as_of=None, interval=ACTIVITY, how="inner"):
    """account_num -> account version (valid_to, client) -> client version."""
    with_account = link(rows, accounts, "account_num", "account_num", ACCOUNT_COLS, as_of, interval, how)
    return link(with_account, clients, "client", "client_id", CLIENT_COLS, as_of, interval, how)


def card_owners(cards: DataFrame, accounts: DataFrame, clients: DataFrame, as_of=None, interval=ACTIVITY) -> DataFrame:
    """Every card version with the account and client versions that hold at the same time.

    With ``as_of``, ``_from`` and ``_to`` bound the time that all three have in common; otherwise all are open versions.
    """
    if as_of is None:
        return owner_from_account(cards.where(is_open("end_dt")).select("card_num", *CARD_COLS), accounts, clients)
    lo, hi = interval

    def known(versions: DataFrame, name: str, *cols) -> DataFrame:
        return versions.where(F.col(lo) < F.col(hi)).select(*cols, F.col(lo).alias(f"_from_{name}"), F.col(hi).alias(f"_to_{name}"))

    chain = known(cards, "card", "card_num", *CARD_COLS).join(known(accounts, "account", "account_num", *ACCOUNT_COLS), "account_num")
    chain = chain.join(known(clients, "client", F.col("client_id").alias("client"), *CLIENT_COLS), "client")
    names = ("card", "account", "client")
    chain = chain.withColumn("_from", F.greatest(*[f"_from_{n}" for n in names])).withColumn("_to", F.least(*[f"_to_{n}" for n in names]))
    return chain.where(F.col("_from") < F.col("_to")).select("card_num", *CARD_COLS, *ACCOUNT_COLS, *CLIENT_COLS, "_from", "_to")


def owner_chain(rows: DataFrame, cards: DataFrame, accounts: DataFrame, clients: DataFrame, as_of=None, interval=ACTIVITY):
    """card_num -> card version -> account version -> client version.

    The versions are joined with each other first, so that the many rows are dealt out by their card only, once.
    """
    owners = card_owners(cards, accounts, clients, as_of, interval).withColumnRenamed("card_num", "_vk")
    cond = rows["card_num"] == owners["_vk"]
    if as_of is not None:
        cond = cond & (owners["_from"] <= rows[as_of]) & (rows[as_of] < owners["_to"])
    return rows.join(owners, cond).drop("_vk", "_from", "_to")


def with_fio(rows: DataFrame) -> DataFrame:
    return rows.withColumn("fio", full_name("last_name", "first_name", "patronymic"))
