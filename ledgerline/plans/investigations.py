"""Analyses of confirmed fraud: where cards were copied, how other limits would do, and the files of disputed transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import rules
from ledgerline.operators.owners import link
from ledgerline.plans.month import FIRST_DAY, LAST_DAY, Month, materialize
from ledgerline.plans.oracle import MONTH_CTES, OPEN_CTES, rebuild_ctes
from ledgerline.schemas import FACT_COLUMNS

HOP_MINUTES = (15, 30, 60, 120)
PROBING_DECLINES = (2, 3, 4)
PROBING_MINUTES = (10, 20, 40)
OPERATION_COLUMNS = ("trans_date", "trans_id", "amt", "oper_type", "oper_result", "terminal")


def resolved_disputes(disputes: DataFrame) -> DataFrame:
    """Each transaction id with a resolved dispute once, as ``fraud`` if any of its disputes says so."""
    return disputes.where(F.col("outcome").isNotNull()).groupBy("trans_id").agg(F.max(F.col("outcome") == "fraud").alias("fraud"))


def exposures(fact: DataFrame, disputes: DataFrame) -> DataFrame:
    """Per terminal, how many later defrauded cards had used it before their first fraud.

    A terminal where cards are copied sees far more of them than its share: ``lift`` is that share over the share of
    defrauded cards among all cards. Rows without a card number are left out. Visits are first reduced to one row for
    each card and terminal, so a terminal that sees a third of all rows is no larger group than its cards.
    """
    used = fact.where(F.col("card_num") != "").select("card_num", "terminal", "trans_id", "trans_date")
    fraud = resolved_disputes(disputes).where("fraud").select("trans_id")
    first = used.join(fraud, "trans_id", "left_semi").groupBy("card_num").agg(F.min("trans_date").alias("first_fraud"))
    before = F.when(F.col("trans_date") < F.col("first_fraud"), F.col("trans_date"))
    visits = used.join(first, "card_num", "left").groupBy("terminal", "card_num").agg(
        F.min(before).alias("since"), F.max(before).alias("until"), F.max(F.col("first_fraud").isNotNull()).alias("defrauded")
    )
    visits = materialize(fact.sparkSession, visits, "card_visits")
    cards = visits.groupBy("card_num").agg(F.max("defrauded").alias("defrauded"))
    usual = cards.agg(F.count_if("defrauded") / F.count(F.lit(1))).scalar()
    per_terminal = visits.groupBy("terminal").agg(
        F.count(F.lit(1)).alias("cards"), F.count("since").alias("exposed"), F.min("since").alias("exposed_from"), F.max("until").alias("exposed_to")
    )
    return per_terminal.withColumn("lift", F.try_divide(F.col("exposed") / F.col("cards"), usual))


def compromised_terminals(spark: SparkSession, root: str) -> DataFrame:
    """Terminals by how many later defrauded cards had used them before their first fraud."""
    month = Month(spark, root)
    return exposures(materialize(spark, month.fact, "fact"), month.disputes)


def rule_threshold_backtest(spark: SparkSession, root: str) -> DataFrame:
    """For stricter and looser limits of rules 3 and 4, the transactions flagged and the confirmed fraud among them.

    Each rule runs once with its loosest limit and keeps how much of it a hit needs; the other limits are read off that.
    """
    month = Month(spark, root)
    wh = month.warehouse()

    def scoped(minutes: int) -> DataFrame:
        return rules.range_scope(wh.fact, FIRST_DAY, LAST_DAY, 60 * minutes)

    def needed(hits: DataFrame, fraud_type: str, declines: int, since: str) -> DataFrame:
        seconds = F.timestamp_diff("SECOND", F.col(since), F.col("trans_date"))
        return hits.select(F.lit(fraud_type).alias("fraud_type"), F.lit(declines).alias("declines"), "trans_id", seconds.alias("seconds"))

    longest = max(HOP_MINUTES)
    hits = needed(rules.city_hop_pairs(scoped(longest), wh, max_gap_seconds=60 * longest), "3", 0, "prev_date")
    longest = max(PROBING_MINUTES)
    for declines in PROBING_DECLINES:
        chains = rules.probing_chains(scoped(longest), declines, 60 * longest)
        hits = hits.unionByName(needed(chains, "4", declines, "first_dt"))
    flagged = hits.groupBy("fraud_type", "declines", "trans_id").agg(F.min("seconds").alias("seconds"))

    resolved = resolved_disputes(month.disputes)
    confirmed = wh.fact.join(resolved.where("fraud"), "trans_id", "left_semi").agg(F.count_distinct("trans_id")).scalar()
    settings = [("3", 0, m) for m in HOP_MINUTES] + [("4", d, m) for d in PROBING_DECLINES for m in PROBING_MINUTES]
    settings = spark.createDataFrame(settings, "fraud_type string, declines int, minutes int")
    # A gap has to be shorter than the limit; a chain may take all of it.
    limit = 60 * F.col("minutes")
    within = F.when(F.col("fraud_type") == "3", F.col("seconds") < limit).otherwise(F.col("seconds") <= limit)
    counted = (
        flagged.join(resolved, "trans_id", "left")
        .join(settings, ["fraud_type", "declines"])
        .groupBy("fraud_type", "declines", "minutes")
        .agg(F.count_if(within).alias("flagged"), F.count_if(within & F.col("fraud").isNotNull()).alias("disputed"), F.count_if(within & F.col("fraud")).alias("confirmed"))
    )
    return (
        settings.join(counted, ["fraud_type", "declines", "minutes"], "left")
        .na.fill(0, ["flagged", "disputed", "confirmed"])
        .withColumn("precision", F.try_divide("confirmed", "disputed"))
        .withColumn("recall", F.try_divide(F.col("confirmed"), confirmed))
    )


def dispute_case_files(spark: SparkSession, root: str) -> DataFrame:
    """For each dispute its transaction, the clients behind it, the rules that flagged it, and the card's day before and after.

    A dispute of an id that stands on several different transactions has a row for each; one of an unknown id has one
    row with empty lists. A transaction without a card number is the only one in its list.
    """
    month = Month(spark, root)
    wh = month.warehouse()
    cases = wh.fact.join(month.disputes.select("trans_id"), "trans_id", "left_semi").select(*FACT_COLUMNS).distinct()
    cases = materialize(spark, cases.withColumn("case", F.monotonically_increasing_id()), "disputed_rows")

    owners = link(cases.select("case", "card_num", "trans_date"), wh.cards, "card_num", "card_num", ["account_num"])
    owners = link(owners, wh.accounts, "account_num", "account_num", ["client"])
    owners = link(owners, wh.clients, "client", "client_id", ["client_id", "passport_num"])
    owners = materialize(spark, owners.select("case", "client_id", "passport_num", "trans_date"), "disputed_owners")
    clients = owners.groupBy("case").agg(F.sort_array(F.collect_set("client_id")).alias("clients"))

    report = rules.all_rules(wh, days=month.report_days()).select(F.col("fraud_dt").alias("trans_date"), F.col("passport").alias("passport_num"), "fraud_type")
    flags = owners.join(report, ["trans_date", "passport_num"]).groupBy("case").agg(F.sort_array(F.collect_set("fraud_type")).alias("rule_hits"))

    # The rows around a transaction lie on its day or the days beside it, so card and day find them.
    around = cases.where(F.col("card_num") != "").select(
        "case", "card_num", F.col("trans_date").alias("at"), F.explode(F.array(*[F.date_add(F.to_date("trans_date"), k) for k in (-1, 0, 1)])).alias("trans_day")
    )
    day = F.make_dt_interval(days=F.lit(1))
    near = wh.fact.join(around, ["card_num", "trans_day"]).where(F.col("trans_date").between(F.col("at") - day, F.col("at") + day))
    operations = near.groupBy("case").agg(F.sort_array(F.collect_list(F.struct(*OPERATION_COLUMNS))).alias("card_operations"))

    files = cases.join(clients, "case", "left").join(flags, "case", "left").join(operations, "case", "left")
    alone = F.when(F.col("card_num") == "", F.array(F.struct(*OPERATION_COLUMNS)))
    files = files.withColumn("card_operations", F.coalesce("card_operations", alone))
    empty = F.array().cast("array<string>")
    out = month.disputes.join(files, "trans_id", "left")
    return out.select(
        "dispute_id", "trans_id", "opened_ts", "reason_code", "outcome", "trans_date", "card_num", "amt", "oper_type", "oper_result", "terminal",
        F.coalesce("clients", empty).alias("clients"), F.coalesce("rule_hits", empty).alias("rule_hits"),
        F.coalesce("card_operations", F.array().cast(out.schema["card_operations"].dataType)).alias("card_operations"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.

COMPROMISED_TERMINALS_SQL = MONTH_CTES + """,
used AS (SELECT * FROM fact WHERE card_num <> ''),
first_fraud AS (
  SELECT card_num, min(trans_date) AS at FROM used WHERE trans_id IN (SELECT trans_id FROM disputes WHERE outcome = 'fraud') GROUP BY card_num
),
seen AS (SELECT u.terminal, u.card_num, CASE WHEN u.trans_date < f.at THEN u.trans_date END AS before FROM used u LEFT JOIN first_fraud f USING (card_num))
SELECT terminal, count(DISTINCT card_num) AS cards, count(DISTINCT CASE WHEN before IS NOT NULL THEN card_num END) AS exposed,
       min(before) AS exposed_from, max(before) AS exposed_to,
       (count(DISTINCT CASE WHEN before IS NOT NULL THEN card_num END) / count(DISTINCT card_num))
         / nullif((SELECT count(*) FROM first_fraud) / (SELECT count(DISTINCT card_num) FROM used), 0) AS lift
FROM seen GROUP BY terminal"""


def _chain_sql(declines: int) -> str:
    """Successes after so many declines with falling amounts, with the time of the first decline."""
    amounts = ["amt"] + [f"lag(amt, {k}) OVER w" for k in range(1, declines + 1)]
    falling = " AND ".join(f"{later} < {earlier}" for later, earlier in zip(amounts, amounts[1:]))
    declined = " AND ".join(f"lag(oper_result, {k}) OVER w = 'Отказ'" for k in range(1, declines + 1))
    return f"""SELECT '4' AS fraud_type, {declines} AS declines, trans_id, trans_date - since AS took FROM (
  SELECT trans_id, trans_date, lag(trans_date, {declines}) OVER w AS since, oper_result = 'Успешно' AND {declined} AND {falling} AS hit
  FROM fact WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, trans_id, amt, oper_result, terminal, oper_type)) c WHERE hit"""


RULE_THRESHOLD_BACKTEST_SQL = MONTH_CTES + rebuild_ctes(None) + OPEN_CTES + f""",
hits AS (
  SELECT '3' AS fraud_type, 0 AS declines, trans_id, trans_date - prev_date AS took FROM (
    SELECT f.trans_id, f.trans_date, t.terminal_city, lag(t.terminal_city) OVER w AS prev_city, lag(f.trans_date) OVER w AS prev_date
    FROM fact f JOIN cards_open c ON c.card_num = f.card_num LEFT JOIN terminals_open t ON t.terminal_id = f.terminal
    WINDOW w AS (PARTITION BY c.account_num ORDER BY f.trans_date, f.trans_id, f.amt, f.card_num, f.terminal, t.terminal_city, f.oper_result, f.oper_type)) h
  WHERE terminal_city <> prev_city
  UNION ALL {" UNION ALL ".join(_chain_sql(d) for d in PROBING_DECLINES)}
),
settings AS (
  SELECT '3' AS fraud_type, 0 AS declines, unnest([15, 30, 60, 120]) AS minutes
  UNION ALL SELECT '4', d, m FROM (SELECT unnest([2, 3, 4]) AS d) a, (SELECT unnest([10, 20, 40]) AS m) b
),
counted AS (
  SELECT s.fraud_type, s.declines, s.minutes, count(DISTINCT h.trans_id) AS flagged,
         count(DISTINCT CASE WHEN h.trans_id IN (SELECT trans_id FROM disputes WHERE outcome IS NOT NULL) THEN h.trans_id END) AS disputed,
         count(DISTINCT CASE WHEN h.trans_id IN (SELECT trans_id FROM disputes WHERE outcome = 'fraud') THEN h.trans_id END) AS confirmed
  FROM settings s LEFT JOIN hits h ON h.fraud_type = s.fraud_type AND h.declines = s.declines
   AND (h.took < to_minutes(s.minutes) OR (s.fraud_type = '4' AND h.took = to_minutes(s.minutes)))
  GROUP BY ALL
)
SELECT *, confirmed / nullif(disputed, 0) AS precision,
       confirmed / nullif((SELECT count(DISTINCT trans_id) FROM fact WHERE trans_id IN (SELECT trans_id FROM disputes WHERE outcome = 'fraud')), 0) AS recall
FROM counted"""
