"""Fraud rule jobs and the analyses built on the fact table and the report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import elapsed_hours, full_name, is_open
from ledgerline.operators import rules
from ledgerline.operators.neighbours import neighbours
from ledgerline.operators.owners import VALIDITY, link, owner_chain, owner_from_account
from ledgerline.operators.rules import Warehouse
from ledgerline.operators.velocity import card_velocity
from ledgerline.plans.month import DEFAULT_DAY, FIRST_DAY, LAST_DAY, Month, as_date, materialize
from ledgerline.plans.oracle import MONTH_CTES, OPEN_CTES, rebuild_ctes
from ledgerline.schemas import DECLINED, REPORT_COLUMNS


def fraud_expired_passport(spark: SparkSession, root: str, day=DEFAULT_DAY, grace_days: int = 0) -> DataFrame:
    """Rule 1 for one business day."""
    wh = Month(spark, root).warehouse_after(day)
    return rules.expired_passport(rules.daily_scope(wh.fact, day), wh, as_of=None, grace_days=grace_days).select(*REPORT_COLUMNS)


def fraud_expired_passport_grace(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """Rule 1 honouring the expiry day itself."""
    return fraud_expired_passport(spark, root, day, grace_days=1)


def fraud_expired_account(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """Rule 2 for one business day."""
    wh = Month(spark, root).warehouse_after(day)
    return rules.expired_account(rules.daily_scope(wh.fact, day), wh, as_of=None).select(*REPORT_COLUMNS)


def fraud_city_hop(spark: SparkSession, root: str, day=DEFAULT_DAY, clip: bool = False) -> DataFrame:
    """Rule 3 for one business day; ``clip`` keeps only hits dated on the day, with an inclusive look-back."""
    wh = Month(spark, root).warehouse_after(day, rules.CITY_HOP_SECONDS)
    out = rules.city_hop(rules.daily_scope(wh.fact, day, rules.CITY_HOP_SECONDS, inclusive=clip), wh, as_of=None)
    return (rules.on_report_day(out) if clip else out).select(*REPORT_COLUMNS)


def fraud_city_hop_clipped(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return fraud_city_hop(spark, root, day, clip=True)


def fraud_amount_probing(spark: SparkSession, root: str, day=DEFAULT_DAY, clip: bool = False) -> DataFrame:
    """Rule 4 for one business day; ``clip`` keeps only successes dated on the day, with an inclusive look-back."""
    wh = Month(spark, root).warehouse_after(day, rules.PROBING_SPAN_SECONDS)
    out = rules.amount_probing(rules.daily_scope(wh.fact, day, rules.PROBING_SPAN_SECONDS, inclusive=clip), wh, as_of=None)
    return (rules.on_report_day(out) if clip else out).select(*REPORT_COLUMNS)


def fraud_amount_probing_clipped(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return fraud_amount_probing(spark, root, day, clip=True)


def fraud_report_range(spark: SparkSession, root: str, first=FIRST_DAY, last=LAST_DAY) -> DataFrame:
    """All four rules once over first..last against the final warehouse state."""
    m = Month(spark, root)
    return rules.all_rules(m.warehouse(), first=as_date(first), last=as_date(last)).select(*REPORT_COLUMNS)


def card_velocity_features(spark: SparkSession, root: str) -> DataFrame:
    """For each transaction, how often and for how much its card was used in the hour, day and week before."""
    return card_velocity(materialize(spark, Month(spark, root).fact, "fact"))


def pseudonymised_extract(spark: SparkSession, root: str, secret: str) -> DataFrame:
    """The month's transactions with their current owners, with keyed tokens in place of cards and clients.

    The same ``secret`` gives the same tokens in every extract; without it they can't be worked out. A transaction has
    one row for each complete owner, and one without client if it has none.
    """
    def token(kind: str, value: str) -> Column:
        inner = F.sha2(F.concat(F.lit(f"{secret}/{kind}/"), value), 256)
        return F.when(F.col(value).isNotNull(), F.sha2(F.concat(F.lit(f"{secret}/"), inner), 256)).alias(f"{kind}_token")

    wh = Month(spark, root).warehouse()
    cards = wh.cards.where(is_open("end_dt")).select("card_num", "account_num")
    owners = owner_from_account(cards, wh.accounts, wh.clients).select("card_num", "client_id")
    kept = ["trans_id", "trans_date", "oper_type", "amt", "oper_result", "terminal"]
    return wh.fact.join(owners, "card_num", "left").select(*kept, token("card", "card_num"), token("client", "client_id"))


def owner_as_of_transaction(spark: SparkSession, root: str) -> DataFrame:
    """Each fact row's card, account and client versions valid right after its day was loaded."""
    m = Month(spark, root)
    fact = m.fact.withColumn("_t", F.date_add("trans_day", 1).cast("timestamp_ntz"))
    rows = link(fact, m.versions("cards"), "card_num", "card_num", ["account_num"], "_t", VALIDITY, "left")
    rows = link(rows, m.versions("accounts"), "account_num", "account_num", ["valid_to", "client"], "_t", VALIDITY, "left")
    rows = link(
        rows, m.versions("clients"), "client", "client_id",
        ["client_id", "passport_num", "passport_valid_to", "phone", "last_name", "first_name", "patronymic"], "_t", VALIDITY, "left",
    )
    return rows


def owner_as_of_transaction_rows(spark: SparkSession, root: str) -> DataFrame:
    return owner_as_of_transaction(spark, root).select(
        "trans_id", "trans_date", "card_num", "amt", "account_num",
        F.col("valid_to").alias("account_valid_to"), "client_id", "passport_num", "passport_valid_to", "phone",
    )


def fraud_expired_passport_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Rule 1 over the month with the owner valid when each transaction's day was loaded."""
    rows = owner_as_of_transaction(spark, root)
    hits = rows.where(F.col("client_id").isNotNull() & F.col("passport_num").isNotNull()).where(
        F.col("trans_date") > F.col("passport_valid_to").cast("timestamp_ntz")
    )
    return hits.select(
        F.col("trans_date").alias("fraud_dt"),
        F.col("passport_num").alias("passport"),
        full_name("last_name", "first_name", "patronymic").alias("fio"),
        "phone",
        F.lit("1").alias("fraud_type"),
        F.date_add("trans_day", 1).cast("timestamp_ntz").alias("report_dt"),
        F.col("trans_day").alias("business_date"),
    )


def _final(m: Month) -> Warehouse:
    return m.warehouse()


def current_owners(wh: Warehouse) -> DataFrame:
    """Each current card with its current account and client; missing links stay null."""
    cards = wh.cards.where(is_open("end_dt")).select("card_num", "account_num")
    rows = link(cards, wh.accounts, "account_num", "account_num", ["client"], how="left")
    return link(rows, wh.clients, "client", "client_id", ["client_id", "passport_num"], how="left")


def transaction_enrichment_rows(m: Month, owners: DataFrame | None = None) -> DataFrame:
    """Fact rows with terminal city and type and the current owner; missing links stay null.

    ``owners`` has a row for each owner of a card, by default from ``current_owners``.
    """
    wh = _final(m)
    rows = link(wh.fact, wh.terminals, "terminal", "terminal_id", ["terminal_type", "terminal_city"], how="left")
    return rows.join(current_owners(wh) if owners is None else owners, "card_num", "left")


def transaction_enrichment(spark: SparkSession, root: str) -> DataFrame:
    return transaction_enrichment_rows(Month(spark, root)).select(
        "trans_id", "trans_date", "card_num", "amt", "oper_result", "terminal", "terminal_type", "terminal_city",
        "account_num", "client_id", "passport_num",
    )


def next_transaction_per_account(spark: SparkSession, root: str) -> DataFrame:
    """For each transaction with an account, the account's next transaction: city, time and gap in hours."""
    rows = materialize(spark, transaction_enrichment_rows(Month(spark, root)).where(F.col("account_num").isNotNull()), "account_rows")
    order = ["trans_date", "trans_id", "amt", "card_num", "terminal", "terminal_city"]
    seq = neighbours(rows, ["account_num"], order, ["terminal_city", "trans_date"], F.date_trunc("hour", "trans_date"), leads=1)
    return seq.select(
        "account_num", "trans_id", "trans_date", "terminal_city",
        F.col("terminal_city_lead1").alias("next_city"), F.col("trans_date_lead1").alias("next_date"),
        elapsed_hours("trans_date", "trans_date_lead1").alias("gap_hours"),
    )


def card_previous_operations(spark: SparkSession, root: str) -> DataFrame:
    """For each fact row, amount, result and time of the card's three previous rows."""
    fact = materialize(spark, Month(spark, root).fact, "fact")
    order = ["trans_date", "trans_id", "amt", "oper_result", "terminal", "oper_type"]
    seq = neighbours(fact, ["card_num"], order, ["amt", "oper_result", "trans_date"], F.date_trunc("hour", "trans_date"), lags=3)
    cols = ["card_num", "trans_id", "trans_date", "amt", "oper_result"]
    for k in (1, 2, 3):
        cols += [F.col(f"amt_lag{k}").alias(f"amt_{k}"), F.col(f"oper_result_lag{k}").alias(f"result_{k}"), F.col(f"trans_date_lag{k}").alias(f"date_{k}")]
    return seq.select(*cols)


def card_operation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per card: rows, declines, first and last time, and whether it has more than three rows."""
    fact = Month(spark, root).fact
    return (
        fact.groupBy("card_num")
        .agg(
            F.count(F.lit(1)).alias("trans_count"),
            F.count_if(F.col("oper_result") == DECLINED).alias("declined"),
            F.min("trans_date").alias("first_date"),
            F.max("trans_date").alias("last_date"),
        )
        .withColumn("over_three", F.col("trans_count") > 3)
    )


def conflicting_transaction_ids(spark: SparkSession, root: str) -> DataFrame:
    """trans_ids stored in rows that disagree on some fact column, with the columns that differ.

    Two aggregations, both combined map-side: first the distinct value tuples
    of each id with their row counts, then per id the tuple count and, per
    column, whether its smallest and largest non-null values differ.
    """
    fact = Month(spark, root).fact
    cols = ["trans_date", "card_num", "oper_type", "amt", "oper_result", "terminal"]
    variants = fact.groupBy("trans_id", *cols).agg(F.count(F.lit(1)).alias("_n"))
    per_id = variants.groupBy("trans_id").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("variants"),
        *[(F.min(c) != F.max(c)).alias(f"_d_{c}") for c in cols],
    )
    differing = F.array_compact(F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in cols]))
    return per_id.where(F.col("variants") > 1).select("trans_id", "rows", "variants", F.array_sort(differing).alias("differing"))


def orphan_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose card, account, client or terminal has no current version."""
    m = Month(spark, root)
    wh = _final(m)
    rows = wh.fact.join(current_owners(wh), "card_num", "left")
    terms = wh.terminals.where(F.to_date("end_dt") == F.lit("9999-12-31").cast("date")).select(F.col("terminal_id").alias("terminal")).distinct()
    rows = rows.join(terms.withColumn("_has_terminal", F.lit(True)), "terminal", "left")
    missing = (
        F.when(F.col("account_num").isNull(), F.lit("card"))
        .when(F.col("client").isNull(), F.lit("account"))
        .when(F.col("client_id").isNull(), F.lit("client"))
        .when(F.col("_has_terminal").isNull(), F.lit("terminal"))
    )
    return rows.withColumn("missing", missing).where(F.col("missing").isNotNull()).select(
        "trans_id", "trans_date", "card_num", "terminal", "missing"
    )


def declined_share_by_terminal(spark: SparkSession, root: str) -> DataFrame:
    """Per terminal and day: rows, declines, decline share and distinct declined cards.

    The aggregation combines map-side, so a terminal carrying a large share of
    all rows is reduced before the shuffle.
    """
    fact = Month(spark, root).fact
    declined = F.col("oper_result") == DECLINED
    return (
        fact.groupBy("terminal", "trans_day")
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(declined).alias("declined"),
            F.count_distinct(F.when(declined, F.col("card_num"))).alias("cards"),
        )
        .withColumn("share", F.col("declined") / F.col("total"))
        .select("terminal", "trans_day", "total", "declined", "share", "cards")
    )


def report_by_day_and_type(report: DataFrame) -> DataFrame:
    """Hits, distinct passports, first and last hit per business day and fraud type."""
    return report.groupBy("business_date", "fraud_type").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("passport").alias("passports"),
        F.min("fraud_dt").alias("first_hit"),
        F.max("fraud_dt").alias("last_hit"),
    )


def client_fraud_profile(report: DataFrame) -> DataFrame:
    """Per reported passport: hits per type, total, number of types, last hit and the latest hit's fio."""
    counts = [F.count_if(F.col("fraud_type") == str(t)).alias(f"type_{t}") for t in (1, 2, 3, 4)]
    # fio of the latest hit, ties by the smallest fio: the smallest (-fraud_dt, fio) pair.
    order_key = F.struct(F.timestamp_diff("MICROSECOND", F.col("fraud_dt"), F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")).alias("a"), F.col("fio").alias("b"))
    return report.groupBy("passport").agg(
        F.min_by("fio", order_key).alias("fio"),
        *counts,
        F.count(F.lit(1)).alias("total"),
        F.count_distinct("fraud_type").cast("int").alias("types"),
        F.max("fraud_dt").alias("last_hit"),
    )


def rule_hit_confirmation(report: DataFrame, wh: Warehouse, disputes: DataFrame) -> DataFrame:
    """Per fraud type: hits, hits with a resolved dispute, confirmed frauds and precision.

    A hit is matched to the fact rows at its time whose owner has its passport;
    the disputes of those rows resolve it, counting once, as fraud if any says so.
    Identical hits are counted together, so no per-row id is needed.  Owners are
    only looked up for disputed rows.
    """
    resolved = (
        disputes.where(F.col("outcome").isNotNull())
        .groupBy("trans_id")
        .agg(F.max(F.col("outcome") == "fraud").alias("_fraud"))
    )
    status = (
        wh.fact.join(resolved, "trans_id")
        .join(current_owners(wh), "card_num", "left")
        .groupBy(F.col("trans_date").alias("fraud_dt"), F.col("passport_num").alias("passport"))
        .agg(F.max("_fraud").alias("_confirmed"))
        .withColumn("_disputed", F.lit(True))
    )
    hits = report.groupBy("fraud_type", "fraud_dt", "passport").agg(F.count(F.lit(1)).alias("_n"))
    joined = hits.join(status, ["fraud_dt", "passport"], "left")
    return (
        joined.groupBy("fraud_type")
        .agg(
            F.sum("_n").alias("hits"),
            F.sum(F.when(F.col("_disputed"), F.col("_n")).otherwise(0)).alias("disputed"),
            F.sum(F.when(F.col("_confirmed"), F.col("_n")).otherwise(0)).alias("confirmed"),
        )
        .withColumn("precision", F.when(F.col("disputed") > 0, F.col("confirmed") / F.col("disputed")))
    )


def card_owner_current(spark: SparkSession, root: str) -> DataFrame:
    """Every open card version with its open account and client versions; missing links stay null."""
    m = Month(spark, root)
    cards = m.history("cards").where(F.to_date("end_dt") == F.lit("9999-12-31").cast("date")).select("card_num", "account_num")
    rows = link(cards, m.history("accounts"), "account_num", "account_num", ["valid_to", "client"], how="left")
    rows = link(rows, m.history("clients"), "client", "client_id",
                ["client_id", "last_name", "first_name", "patronymic", "passport_num", "passport_valid_to", "phone"], how="left")
    return rows.select(
        "card_num", "account_num", F.col("valid_to").alias("account_valid_to"), "client_id",
        full_name("last_name", "first_name", "patronymic").alias("fio"), "passport_num", "passport_valid_to", "phone",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the rule and analysis jobs, used by the tests.


def _rule_sql(upto: str | None) -> str:
    return MONTH_CTES + rebuild_ctes(upto) + OPEN_CTES


_OWNER = """
  JOIN cards_open c ON c.card_num = f.card_num
  JOIN accounts_open a ON a.account_num = c.account_num
  JOIN clients_open k ON k.client_id = a.client"""
_SHAPE = "trans_date AS fraud_dt, k.passport_num AS passport, k.last_name || ' ' || k.first_name || ' ' || k.patronymic AS fio, k.phone"


def _passport_sql(day: str, grace: int, report_dt: str, fact_where: str) -> str:
    return f"""SELECT f.{_SHAPE}, '1' AS fraud_type, TIMESTAMP '{report_dt}' AS report_dt
FROM fact f {_OWNER}
WHERE {fact_where} AND f.trans_date > CAST(k.passport_valid_to + INTERVAL {grace} DAY AS TIMESTAMP)"""


def _account_sql(day: str, report_dt: str, fact_where: str) -> str:
    return f"""SELECT f.{_SHAPE}, '2' AS fraud_type, TIMESTAMP '{report_dt}' AS report_dt
FROM fact f {_OWNER}
WHERE {fact_where} AND f.trans_date > CAST(a.valid_to AS TIMESTAMP)"""


def _city_hop_sql(rows_where: str, report_dt: str, hit_where: str = "TRUE") -> str:
    return f"""SELECT s.trans_date AS fraud_dt, k.passport_num AS passport,
       k.last_name || ' ' || k.first_name || ' ' || k.patronymic AS fio, k.phone, '3' AS fraud_type, TIMESTAMP '{report_dt}' AS report_dt
FROM (SELECT x.*, lag(terminal_city) OVER w AS prev_city, lag(trans_date) OVER w AS prev_date
      FROM (SELECT f.*, c.account_num, t.terminal_city FROM fact f
            JOIN cards_open c ON c.card_num = f.card_num
            LEFT JOIN terminals_open t ON t.terminal_id = f.terminal
            WHERE {rows_where}) x
      WINDOW w AS (PARTITION BY account_num ORDER BY trans_date, trans_id, amt, card_num, terminal, terminal_city, oper_result, oper_type)) s
JOIN accounts_open a ON a.account_num = s.account_num
JOIN clients_open k ON k.client_id = a.client
WHERE s.terminal_city IS NOT NULL AND s.prev_city IS NOT NULL AND s.terminal_city <> s.prev_city
  AND s.trans_date < s.prev_date + INTERVAL 1 HOUR AND {hit_where}"""


def _probing_sql(rows_where: str, report_dt: str, hit_where: str = "TRUE") -> str:
    return f"""SELECT s.trans_date AS fraud_dt, k.passport_num AS passport,
       k.last_name || ' ' || k.first_name || ' ' || k.patronymic AS fio, k.phone, '4' AS fraud_type, TIMESTAMP '{report_dt}' AS report_dt
FROM (SELECT f.*,
             lag(amt, 1) OVER w AS a1, lag(amt, 2) OVER w AS a2, lag(amt, 3) OVER w AS a3,
             lag(oper_result, 1) OVER w AS r1, lag(oper_result, 2) OVER w AS r2, lag(oper_result, 3) OVER w AS r3,
             lag(trans_date, 3) OVER w AS d3
      FROM fact f WHERE {rows_where}
      WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, trans_id, amt, oper_result, terminal, oper_type)) s
  JOIN cards_open c ON c.card_num = s.card_num
  JOIN accounts_open a ON a.account_num = c.account_num
  JOIN clients_open k ON k.client_id = a.client
WHERE s.oper_result = 'Успешно' AND s.r1 = 'Отказ' AND s.r2 = 'Отказ' AND s.r3 = 'Отказ'
  AND s.a3 > s.a2 AND s.a2 > s.a1 AND s.a1 > s.amt AND s.trans_date <= s.d3 + INTERVAL 20 MINUTE AND {hit_where}"""


_D = "2025-09-15"
_D_RDT = "2025-09-16 00:00:00"
_D_ROWS = "f.trans_day = DATE '2025-09-15'"

FRAUD_EXPIRED_PASSPORT_SQL = _rule_sql(_D) + "\n" + _passport_sql(_D, 0, _D_RDT, _D_ROWS)
FRAUD_EXPIRED_PASSPORT_GRACE_SQL = _rule_sql(_D) + "\n" + _passport_sql(_D, 1, _D_RDT, _D_ROWS)
FRAUD_EXPIRED_ACCOUNT_SQL = _rule_sql(_D) + "\n" + _account_sql(_D, _D_RDT, _D_ROWS)
FRAUD_CITY_HOP_SQL = _rule_sql(_D) + "\n" + _city_hop_sql(
    "f.trans_day <= DATE '2025-09-15' AND f.trans_date > TIMESTAMP '2025-09-14 23:00:00'", _D_RDT
)
FRAUD_CITY_HOP_CLIPPED_SQL = _rule_sql(_D) + "\n" + _city_hop_sql(
    "f.trans_day <= DATE '2025-09-15' AND f.trans_date >= TIMESTAMP '2025-09-14 23:00:00'", _D_RDT,
    "CAST(s.trans_date AS DATE) = DATE '2025-09-15'",
)
FRAUD_AMOUNT_PROBING_SQL = _rule_sql(_D) + "\n" + _probing_sql(
    "f.trans_day <= DATE '2025-09-15' AND f.trans_date > TIMESTAMP '2025-09-14 23:40:00'", _D_RDT
)
FRAUD_AMOUNT_PROBING_CLIPPED_SQL = _rule_sql(_D) + "\n" + _probing_sql(
    "f.trans_day <= DATE '2025-09-15' AND f.trans_date >= TIMESTAMP '2025-09-14 23:40:00'", _D_RDT,
    "CAST(s.trans_date AS DATE) = DATE '2025-09-15'",
)

_R_RDT = "2025-10-01 00:00:00"
_R_ROWS = "f.trans_day BETWEEN DATE '2025-09-01' AND DATE '2025-09-30'"
FRAUD_REPORT_RANGE_SQL = _rule_sql(None) + "\n" + "\nUNION ALL\n".join(
    [
        _passport_sql("", 0, _R_RDT, _R_ROWS),
        _account_sql("", _R_RDT, _R_ROWS),
        _city_hop_sql("f.trans_date > TIMESTAMP '2025-08-31 23:00:00'", _R_RDT),
        _probing_sql("f.trans_date > TIMESTAMP '2025-08-31 23:40:00'", _R_RDT),
    ]
)

CARD_OWNER_CURRENT_SQL = """
WITH c AS (SELECT * FROM card_hist WHERE CAST(end_dt AS DATE) = DATE '9999-12-31'),
     a AS (SELECT * FROM account_hist WHERE CAST(end_dt AS DATE) = DATE '9999-12-31'),
     k AS (SELECT * FROM client_hist WHERE CAST(end_dt AS DATE) = DATE '9999-12-31')
SELECT c.card_num, c.account_num, a.valid_to AS account_valid_to, k.client_id,
       k.last_name || ' ' || k.first_name || ' ' || k.patronymic AS fio, k.passport_num, k.passport_valid_to, k.phone
FROM c LEFT JOIN a ON a.account_num = c.account_num LEFT JOIN k ON k.client_id = a.client"""

_FINAL = _rule_sql(None)

TRANSACTION_ENRICHMENT_SQL = _FINAL + """
SELECT f.trans_id, f.trans_date, f.card_num, f.amt, f.oper_result, f.terminal, t.terminal_type, t.terminal_city,
       c.account_num, k.client_id, k.passport_num
FROM fact f
LEFT JOIN terminals_open t ON t.terminal_id = f.terminal
LEFT JOIN cards_open c ON c.card_num = f.card_num
LEFT JOIN accounts_open a ON a.account_num = c.account_num
LEFT JOIN clients_open k ON k.client_id = a.client"""

ORPHAN_FACT_ROWS_SQL = _FINAL + """
SELECT f.trans_id, f.trans_date, f.card_num, f.terminal,
       CASE WHEN c.account_num IS NULL THEN 'card' WHEN a.client IS NULL THEN 'account' WHEN k.client_id IS NULL THEN 'client'
            ELSE 'terminal' END AS missing
FROM fact f
LEFT JOIN cards_open c ON c.card_num = f.card_num
LEFT JOIN accounts_open a ON a.account_num = c.account_num
LEFT JOIN clients_open k ON k.client_id = a.client
WHERE c.account_num IS NULL OR a.client IS NULL OR k.client_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM terminals_open t WHERE t.terminal_id = f.terminal)"""

CARD_OPERATION_COUNTS_SQL = MONTH_CTES + """
SELECT card_num, count(*) AS trans_count, count(*) FILTER (WHERE oper_result = 'Отказ') AS declined,
       min(trans_date) AS first_date, max(trans_date) AS last_date, count(*) > 3 AS over_three
FROM fact GROUP BY card_num"""

DECLINED_SHARE_BY_TERMINAL_SQL = MONTH_CTES + """
SELECT terminal, trans_day, count(*) AS total, count(*) FILTER (WHERE oper_result = 'Отказ') AS declined,
       (count(*) FILTER (WHERE oper_result = 'Отказ'))::DOUBLE / count(*) AS share,
       count(DISTINCT card_num) FILTER (WHERE oper_result = 'Отказ') AS cards
FROM fact GROUP BY terminal, trans_day"""

CARD_PREVIOUS_OPERATIONS_SQL = MONTH_CTES + """
SELECT card_num, trans_id, trans_date, amt, oper_result,
       lag(amt, 1) OVER w AS amt_1, lag(oper_result, 1) OVER w AS result_1, lag(trans_date, 1) OVER w AS date_1,
       lag(amt, 2) OVER w AS amt_2, lag(oper_result, 2) OVER w AS result_2, lag(trans_date, 2) OVER w AS date_2,
       lag(amt, 3) OVER w AS amt_3, lag(oper_result, 3) OVER w AS result_3, lag(trans_date, 3) OVER w AS date_3
FROM fact WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, trans_id, amt, oper_result, terminal, oper_type)"""

NEXT_TRANSACTION_PER_ACCOUNT_SQL = (
    _FINAL
    + """,
enriched AS (
  SELECT f.trans_id, f.trans_date, f.card_num, f.amt, f.terminal, t.terminal_city, c.account_num
  FROM fact f
  LEFT JOIN terminals_open t ON t.terminal_id = f.terminal
  JOIN cards_open c ON c.card_num = f.card_num
)
SELECT account_num, trans_id, trans_date, terminal_city, next_city, next_date,
       date_diff('microsecond', trans_date, next_date) / 3.6e9 AS gap_hours
FROM (SELECT *, lead(terminal_city) OVER w AS next_city, lead(trans_date) OVER w AS next_date FROM enriched
      WINDOW w AS (PARTITION BY account_num ORDER BY trans_date, trans_id, amt, card_num, terminal, terminal_city)) x"""
)

CONFLICTING_TRANSACTION_IDS_SQL = MONTH_CTES + """
SELECT trans_id, count(*) AS rows,
       count(DISTINCT (trans_date, card_num, oper_type, amt, oper_result, terminal)) AS variants,
       list_sort(list_filter([
         CASE WHEN count(DISTINCT trans_date) > 1 THEN 'trans_date' END,
         CASE WHEN count(DISTINCT card_num) > 1 THEN 'card_num' END,
         CASE WHEN count(DISTINCT oper_type) > 1 THEN 'oper_type' END,
         CASE WHEN count(DISTINCT amt) > 1 THEN 'amt' END,
         CASE WHEN count(DISTINCT oper_result) > 1 THEN 'oper_result' END,
         CASE WHEN count(DISTINCT terminal) > 1 THEN 'terminal' END], lambda x: x IS NOT NULL)) AS differing
FROM fact GROUP BY trans_id
HAVING count(DISTINCT (trans_date, card_num, oper_type, amt, oper_result, terminal)) > 1"""

OWNER_AS_OF_TRANSACTION_SQL = _FINAL + """
SELECT f.trans_id, f.trans_date, f.card_num, f.amt, c.account_num, a.valid_to AS account_valid_to, k.client_id,
       k.passport_num, k.passport_valid_to, k.phone
FROM fact f
LEFT JOIN cards_hist c ON c.card_num = f.card_num
     AND c.start_dt <= CAST(f.trans_day + INTERVAL 1 DAY AS TIMESTAMP) AND CAST(f.trans_day + INTERVAL 1 DAY AS TIMESTAMP) < c.end_dt
LEFT JOIN accounts_hist a ON a.account_num = c.account_num
     AND a.start_dt <= CAST(f.trans_day + INTERVAL 1 DAY AS TIMESTAMP) AND CAST(f.trans_day + INTERVAL 1 DAY AS TIMESTAMP) < a.end_dt
LEFT JOIN clients_hist k ON k.client_id = a.client
     AND k.start_dt <= CAST(f.trans_day + INTERVAL 1 DAY AS TIMESTAMP) AND CAST(f.trans_day + INTERVAL 1 DAY AS TIMESTAMP) < k.end_dt"""
