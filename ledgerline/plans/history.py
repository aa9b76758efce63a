"""History jobs: current snapshots, change sets, merges, rebuilds and checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import is_open
from ledgerline.operators import scd2
from ledgerline.plans.month import FIRST_DAY, Month, as_date, work_dir
from ledgerline.plans.oracle import MONTH_CTES, rebuild_ctes

DIMENSIONS = ["terminals", "cards", "accounts", "clients"]


def current(spark: SparkSession, root: str, dimension: str) -> DataFrame:
    """Open versions (end on 9999-12-31) of a given history, as stored."""
    return Month(spark, root).history(dimension).where(is_open("end_dt"))


def changes(spark: SparkSession, root: str, dimension: str, day=FIRST_DAY) -> DataFrame:
    """Staged rows of one day that no history version equals on the tracked columns."""
    m = Month(spark, root)
    spec = schemas.DIMENSIONS[dimension]
    return scd2.changes(m.staged_on(dimension, as_date(day)), m.history(dimension), spec)


def merge(spark: SparkSession, root: str, dimension: str, day=FIRST_DAY) -> DataFrame:
    """The given history after applying one day's staged batch, written as a complete snapshot."""
    m = Month(spark, root)
    spec = schemas.DIMENSIONS[dimension]
    new_hist, _ = scd2.merge_batch(m.history(dimension), m.staged_on(dimension, as_date(day)), spec)
    return write_snapshot(spark, new_hist, spec, f"scd2_merge_{dimension}")


def close_versions(spark: SparkSession, root: str, day=FIRST_DAY, dimension: str = "clients") -> DataFrame:
    """Open versions that one day's change set ends, with their new end time."""
    m = Month(spark, root)
    spec = schemas.DIMENSIONS[dimension]
    hist = m.history(dimension)
    return scd2.closed_versions(hist, scd2.changes(m.staged_on(dimension, as_date(day)), hist, spec), spec)


def conflict_check(spark: SparkSession, root: str, day=FIRST_DAY) -> DataFrame:
    """Keys a day's batch would leave with several open versions, per dimension."""
    parts = []
    for dimension in DIMENSIONS:
        spec = schemas.DIMENSIONS[dimension]
        change_set = changes(spark, root, dimension, day)
        parts.append(
            change_set.groupBy(F.col(spec.key).alias("business_key"))
            .agg(F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") >= 2)
            .select(F.lit(dimension).alias("dimension"), "business_key", "versions")
        )
    return reduce(DataFrame.unionByName, parts)


def write_snapshot(spark: SparkSession, hist: DataFrame, spec, job: str, path: str | None = None) -> DataFrame:
    """Write a history as one complete snapshot folder and read it back.

    Spark commits the folder as a whole (``_SUCCESS`` last), so readers of a
    finished path never see a partial snapshot.  Rows are spread by key.
    """
    path = path or work_dir(spark, job)
    scd2.history_columns(hist, spec).repartition(spec.key).write.mode("overwrite").parquet(path)
    return spark.read.schema(spec.history_schema()).parquet(path)


def rebuild(spark: SparkSession, root: str, dimension: str) -> DataFrame:
    """History after every business day of the month, in one pass, written as the final snapshot."""
    spec = schemas.DIMENSIONS[dimension]
    return write_snapshot(spark, Month(spark, root).versions(dimension), spec, f"history_rebuild_{dimension}")


def rebuild_corrected(spark: SparkSession, root: str, dimension: str) -> DataFrame:
    """History with every attribute tracked and changes compared with the open version only.

    Conflicting keys per day are written beside the snapshot, in ``<snapshot>_conflicts``.
    """
    m = Month(spark, root)
    spec = schemas.corrected(schemas.DIMENSIONS[dimension])
    versions, conflicts = scd2.rebuild_current(m.history(dimension), m.staged_days(dimension, spec), spec)
    path = work_dir(spark, f"corrected_{dimension}")
    conflicts.write.mode("overwrite").parquet(path + "_conflicts")
    return write_snapshot(spark, versions, spec, "", path=path)


def interval_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Keys of the given histories with several open versions, overlaps, gaps or inverted intervals."""
    m = Month(spark, root)
    parts = [scd2.interval_issues(m.history(d), schemas.DIMENSIONS[d], d) for d in DIMENSIONS]
    return reduce(DataFrame.unionByName, parts)


def terminal_relocations(spark: SparkSession, root: str) -> DataFrame:
    """Terminal moves the month's loads recorded: old and new city and address, and when."""
    v = Month(spark, root).versions("terminals")
    w = "partition by terminal_id order by start_dt, end_dt"
    seq = v.select(
        "terminal_id",
        "terminal_city",
        "terminal_adress",
        "start_dt",
        F.expr(f"lag(terminal_city) over ({w})").alias("old_city"),
        F.expr(f"lag(terminal_adress) over ({w})").alias("old_adress"),
        F.expr(f"count(1) over ({w} rows between unbounded preceding and 1 preceding)").alias("_earlier"),
    )
    in_month = F.col("start_dt").between(F.lit("2025-09-02 00:00:00").cast("timestamp_ntz"), F.lit("2025-10-01 00:00:00").cast("timestamp_ntz"))
    moved = (F.col("old_city") != F.col("terminal_city")) | (F.col("old_adress") != F.col("terminal_adress"))
    return seq.where(in_month & (F.col("_earlier") > 0) & moved).select(
        "terminal_id",
        "old_city",
        F.col("terminal_city").alias("new_city"),
        "old_adress",
        F.col("terminal_adress").alias("new_adress"),
        F.col("start_dt").alias("changed_at"),
    )


def card_relinks(spark: SparkSession, root: str) -> DataFrame:
    """Cards the month's loads moved to another account, and whether the owner stayed the same."""
    m = Month(spark, root)
    cards = m.versions("cards")
    w = "partition by card_num order by start_dt, end_dt"
    seq = cards.select("card_num", "account_num", "start_dt", F.expr(f"lag(account_num) over ({w})").alias("old_account"))
    in_month = F.col("start_dt").between(F.lit("2025-09-02 00:00:00").cast("timestamp_ntz"), F.lit("2025-10-01 00:00:00").cast("timestamp_ntz"))
    moves = seq.where(in_month & F.col("old_account").isNotNull() & (F.col("old_account") != F.col("account_num")))
    owners = m.versions("accounts").where(is_open("end_dt")).select("account_num", "client")
    old = owners.select(F.col("account_num").alias("old_account"), F.col("client").alias("_old_client"))
    new = owners.select(F.col("account_num").alias("new_account"), F.col("client").alias("_new_client"))
    out = moves.select("card_num", "old_account", F.col("account_num").alias("new_account"), F.col("start_dt").alias("changed_at"))
    return (
        out.join(old, "old_account", "left")
        .join(new, "new_account", "left")
        .select("card_num", "old_account", "new_account", "changed_at", (F.col("_old_client") == F.col("_new_client")).alias("same_owner"))
    )


def current_terminals(spark: SparkSession, root: str) -> DataFrame:
    """Open terminal versions as stored."""
    return current(spark, root, "terminals")


def current_cards(spark: SparkSession, root: str) -> DataFrame:
    """Open card versions as stored."""
    return current(spark, root, "cards")


def current_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Open account versions as stored."""
    return current(spark, root, "accounts")


def current_clients(spark: SparkSession, root: str) -> DataFrame:
    """Open client versions as stored."""
    return current(spark, root, "clients")


def changes_terminals(spark: SparkSession, root: str, day=FIRST_DAY) -> DataFrame:
    """New or changed terminals of one day against the whole terminal history."""
    return changes(spark, root, "terminals", day)


def changes_cards(spark: SparkSession, root: str, day=FIRST_DAY) -> DataFrame:
    """New or re-linked cards of one day."""
    return changes(spark, root, "cards", day)


def changes_accounts(spark: SparkSession, root: str, day=FIRST_DAY) -> DataFrame:
    """New accounts or new expiry dates of one day; owner changes ignored."""
    return changes(spark, root, "accounts", day)


def changes_clients(spark: SparkSession, root: str, day=FIRST_DAY) -> DataFrame:
    """New or changed clients of one day; phone changes ignored."""
    return changes(spark, root, "clients", day)


def scd2_merge_terminals(spark: SparkSession, root: str, day=FIRST_DAY) -> DataFrame:
    return merge(spark, root, "terminals", day)


def scd2_merge_cards(spark: SparkSession, root: str, day=FIRST_DAY) -> DataFrame:
    return merge(spark, root, "cards", day)


def scd2_merge_accounts(spark: SparkSession, root: str, day=FIRST_DAY) -> DataFrame:
    return merge(spark, root, "accounts", day)


def scd2_merge_clients(spark: SparkSession, root: str, day=FIRST_DAY) -> DataFrame:
    return merge(spark, root, "clients", day)


def history_rebuild_terminals(spark: SparkSession, root: str) -> DataFrame:
    return rebuild(spark, root, "terminals")


def history_rebuild_cards(spark: SparkSession, root: str) -> DataFrame:
    return rebuild(spark, root, "cards")


def history_rebuild_accounts(spark: SparkSession, root: str) -> DataFrame:
    return rebuild(spark, root, "accounts")


def history_rebuild_clients(spark: SparkSession, root: str) -> DataFrame:
    return rebuild(spark, root, "clients")


def scd2_merge_clients_corrected(spark: SparkSession, root: str) -> DataFrame:
    return rebuild_corrected(spark, root, "clients")


def scd2_merge_terminals_corrected(spark: SparkSession, root: str) -> DataFrame:
    return rebuild_corrected(spark, root, "terminals")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the history jobs, used by the tests.


def _current_sql(table: str) -> str:
    return f"SELECT * FROM {table} WHERE CAST(end_dt AS DATE) = DATE '9999-12-31'"


CURRENT_TERMINALS_SQL = _current_sql("terminal_hist")
CURRENT_CARDS_SQL = _current_sql("card_hist")
CURRENT_ACCOUNTS_SQL = _current_sql("account_hist")
CURRENT_CLIENTS_SQL = _current_sql("client_hist")

_REBUILT = MONTH_CTES + rebuild_ctes()
_DAY_ONE = MONTH_CTES + rebuild_ctes("2025-09-01")

HISTORY_REBUILD_TERMINALS_SQL = _REBUILT + "\nSELECT * FROM terminals_hist"
HISTORY_REBUILD_CARDS_SQL = _REBUILT + "\nSELECT * FROM cards_hist"
HISTORY_REBUILD_ACCOUNTS_SQL = _REBUILT + "\nSELECT * FROM accounts_hist"
HISTORY_REBUILD_CLIENTS_SQL = _REBUILT + "\nSELECT * FROM clients_hist"

# Merging the first business day into the given history is the rebuild over that day alone.
SCD2_MERGE_TERMINALS_SQL = _DAY_ONE + "\nSELECT * FROM terminals_hist"
SCD2_MERGE_CARDS_SQL = _DAY_ONE + "\nSELECT * FROM cards_hist"
SCD2_MERGE_ACCOUNTS_SQL = _DAY_ONE + "\nSELECT * FROM accounts_hist"
SCD2_MERGE_CLIENTS_SQL = _DAY_ONE + "\nSELECT * FROM clients_hist"

CHANGES_TERMINALS_SQL = _DAY_ONE + "\nSELECT * FROM terminals_new"
CHANGES_CARDS_SQL = _DAY_ONE + "\nSELECT * FROM cards_new"
CHANGES_ACCOUNTS_SQL = _DAY_ONE + "\nSELECT * FROM accounts_new"
CHANGES_CLIENTS_SQL = _DAY_ONE + "\nSELECT * FROM clients_new"

SCD2_CLOSE_VERSIONS_SQL = _DAY_ONE + """
SELECT h.client_id, h.last_name, h.first_name, h.patronymic, h.date_of_birth, h.passport_num, h.passport_valid_to, h.phone,
       h.start_dt, (SELECT min(c.start_dt) FROM clients_new c WHERE c.client_id = h.client_id) AS end_dt
FROM client_hist h
WHERE CAST(h.end_dt AS DATE) = DATE '9999-12-31' AND EXISTS (SELECT 1 FROM clients_new c WHERE c.client_id = h.client_id)"""

TERMINAL_RELOCATIONS_SQL = _REBUILT + """
SELECT terminal_id, old_city, terminal_city AS new_city, old_adress, terminal_adress AS new_adress, start_dt AS changed_at
FROM (SELECT *, lag(terminal_city) OVER w AS old_city, lag(terminal_adress) OVER w AS old_adress,
             row_number() OVER w AS rn
      FROM terminals_hist WINDOW w AS (PARTITION BY terminal_id ORDER BY start_dt, end_dt)) x
WHERE rn > 1 AND start_dt BETWEEN TIMESTAMP '2025-09-02 00:00:00' AND TIMESTAMP '2025-10-01 00:00:00'
  AND (old_city <> terminal_city OR old_adress <> terminal_adress)"""

INTERVAL_INTEGRITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{dim}' AS dimension, business_key, issue, rows_affected FROM (
  SELECT business_key,
         count(*) FILTER (WHERE CAST(end_dt AS DATE) = DATE '9999-12-31') AS multiple_open,
         count(*) FILTER (WHERE coalesce(end_dt > nxt, false) OR coalesce(prev_end > start_dt, false)) AS overlap,
         count(*) FILTER (WHERE coalesce(end_dt < nxt, false) OR coalesce(prev_end < start_dt, false)) AS gap,
         count(*) FILTER (WHERE end_dt < start_dt) AS inverted
  FROM (SELECT {key} AS business_key, start_dt, end_dt,
               lead(start_dt) OVER w AS nxt, lag(end_dt) OVER w AS prev_end
        FROM {table} WINDOW w AS (PARTITION BY {key} ORDER BY start_dt, end_dt)) s
  GROUP BY business_key) k
UNPIVOT (rows_affected FOR issue IN (multiple_open, overlap, gap, inverted))
WHERE (issue = 'multiple_open' AND rows_affected >= 2) OR (issue <> 'multiple_open' AND rows_affected > 0)"""
    for dim, key, table in (
        ("terminals", "terminal_id", "terminal_hist"),
        ("cards", "card_num", "card_hist"),
        ("accounts", "account_num", "account_hist"),
        ("clients", "client_id", "client_hist"),
    )
)

SCD2_CONFLICT_CHECK_SQL = _DAY_ONE + """
SELECT 'terminals' AS dimension, terminal_id AS business_key, count(*) AS versions FROM terminals_new GROUP BY 1, 2 HAVING count(*) >= 2
UNION ALL SELECT 'cards', card_num, count(*) FROM cards_new GROUP BY 1, 2 HAVING count(*) >= 2
UNION ALL SELECT 'accounts', account_num, count(*) FROM accounts_new GROUP BY 1, 2 HAVING count(*) >= 2
UNION ALL SELECT 'clients', client_id, count(*) FROM clients_new GROUP BY 1, 2 HAVING count(*) >= 2"""

CARD_RELINKS_SQL = _REBUILT + """
SELECT x.card_num, x.old_account, x.account_num AS new_account, x.start_dt AS changed_at,
       oa.client = na.client AS same_owner
FROM (SELECT *, lag(account_num) OVER (PARTITION BY card_num ORDER BY start_dt, end_dt) AS old_account FROM cards_hist) x
LEFT JOIN (SELECT * FROM accounts_hist WHERE CAST(end_dt AS DATE) = DATE '9999-12-31') oa ON oa.account_num = x.old_account
LEFT JOIN (SELECT * FROM accounts_hist WHERE CAST(end_dt AS DATE) = DATE '9999-12-31') na ON na.account_num = x.account_num
WHERE x.start_dt BETWEEN TIMESTAMP '2025-09-02 00:00:00' AND TIMESTAMP '2025-10-01 00:00:00'
  AND x.old_account IS NOT NULL AND x.old_account <> x.account_num"""
