"""Loading jobs: landing discovery, typed reads, day filtering, staging and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.plans.month import DEFAULT_DAY, Month, as_date, work_dir
from ledgerline.plans.oracle import MONTH_CTES
from ledgerline.sources import landing


#: Why a file with a loadable name was refused.
BLANK_CELL = "blank_blocking_cell"


def landed_file_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Workbooks in the landing listing with their business date and load status."""
    return Month(spark, root).discovery


def feed_typed_read(spark: SparkSession, root: str) -> DataFrame:
    """Rows of loadable workbooks in the fixed feed schema, blank text as '', with business_date."""
    return Month(spark, root).typed.drop("status")


def feed_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Per loadable file and column, the blank cells among its day rows; blocking marks rejecting columns."""
    m = Month(spark, root)
    ok = m.discovery.where(F.col("status") == "ok").select("file_name", "business_date")
    day = m.feed.join(ok, "file_name").where(F.to_date("date") == F.col("business_date"))
    counts = day.groupBy("file_name").agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in schemas.FEED_COLUMNS])
    pairs = ", ".join(f"'{c}', `{c}`" for c in schemas.FEED_COLUMNS)
    stacked = counts.select("file_name", F.expr(f"stack({len(schemas.FEED_COLUMNS)}, {pairs}) as (column_name, nulls)"))
    return stacked.where(F.col("nulls") > 0).withColumn(
        "blocking", F.col("column_name").isin(schemas.BLOCKING_COLUMNS)
    )


def late_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows a loadable file drops because they are dated on another day (or undated)."""
    m = Month(spark, root)
    typed = m.typed
    off = typed.where(F.col("date").isNull() | (F.to_date("date") != F.col("business_date")))
    key = ["trans_id", "date", "card", "amount", "oper_result", "terminal"]
    day_elsewhere = landing.on_business_day(typed).select(*key, F.col("file_name").alias("_other_file")).distinct()
    # A row is loaded elsewhere when another ok file holds it as a day row.
    found = (
        off.select("file_name", *key)
        .distinct()
        .join(day_elsewhere, key)
        .where(F.col("_other_file") != F.col("file_name"))
        .select("file_name", *key)
        .distinct()
        .withColumn("loaded_elsewhere", F.lit(True))
    )
    return (
        off.join(found, ["file_name"] + key, "left")
        .select(
            "file_name",
            "business_date",
            "trans_id",
            F.col("date").alias("trans_date"),
            F.datediff(F.to_date("date"), F.col("business_date")).alias("days_off"),
            F.coalesce(F.col("loaded_elsewhere"), F.lit(False)).alias("loaded_elsewhere"),
        )
    )


def _stage(spark, root, dimension, day):
    return Month(spark, root).staged_on(dimension, as_date(day))


def stage_terminals(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """Distinct staged terminal rows of one day, stamped with the load time."""
    return _stage(spark, root, "terminals", day)


def stage_cards(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """Distinct staged card rows of one day, stamped with the load time."""
    return _stage(spark, root, "cards", day)


def stage_accounts(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """Distinct staged account rows of one day, stamped with the load time."""
    return _stage(spark, root, "accounts", day)


def stage_clients(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """Distinct staged client rows of one day, stamped with the load time."""
    return _stage(spark, root, "clients", day)


def write_fact(fact: DataFrame, path: str, mode: str = "overwrite", by_day: bool = False) -> None:
    """Write fact rows partitioned by trans_day; an overwrite replaces only the days written.

    The rebalance brings small days into one file each and splits large ones; rows that come ``by_day`` need none.
    """
    (
        (fact if by_day else fact.hint("rebalance", "trans_day"))
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("trans_day")
        .parquet(path)
    )


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.FACT_SCHEMA).parquet(path).select(*schemas.FACT_SCHEMA.fieldNames())


def fact_month(spark: SparkSession, root: str) -> DataFrame:
    """The month's fact table from all accepted files, written partitioned by trans_day."""
    path = work_dir(spark, "fact_month")
    write_fact(landing.fact_rows(Month(spark, root).accepted, by_day=True).drop("file_name"), path, by_day=True)
    return read_fact(spark, path)


def load_audit_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Per workbook: rows read, dated elsewhere, duplicated and loaded, and whether it was rejected."""
    m = Month(spark, root)
    typed = landing.typed_feed(m.feed, m.discovery, statuses=("ok", "no_date"))
    is_day = F.coalesce(F.to_date("date") == F.col("business_date"), F.lit(False))
    block = F.lit(False)
    for c in schemas.BLOCKING_COLUMNS:
        block = block | F.col(c).isNull()
    per_file = typed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~is_day).alias("rows_other_day"),
        F.count_if(is_day).alias("_day_rows"),
        F.max(is_day & block).alias("_blocked"),
    )
    fact_cols = [src for src, _ in schemas.FACT_MAPPING]
    distinct_day = (
        landing.on_business_day(typed).select("file_name", *fact_cols).distinct().groupBy("file_name").agg(F.count(F.lit(1)).alias("_distinct"))
    )
    files = m.discovery.where(F.col("status").isin("ok", "no_date")).select("file_name", "business_date", "status")
    out = files.join(per_file, "file_name", "left").join(distinct_day, "file_name", "left")
    distinct_rows = F.coalesce(F.col("_distinct"), F.lit(0)).cast("long")
    rejected = F.coalesce(F.col("_blocked"), F.lit(False)) | (F.col("status") == "no_date")
    return out.select(
        "file_name",
        "business_date",
        F.coalesce(F.col("rows_read"), F.lit(0)).cast("long").alias("rows_read"),
        F.coalesce(F.col("rows_other_day"), F.lit(0)).cast("long").alias("rows_other_day"),
        (F.coalesce(F.col("_day_rows"), F.lit(0)) - distinct_rows).cast("long").alias("rows_duplicate"),
        F.when(rejected, F.lit(0)).otherwise(distinct_rows).cast("long").alias("rows_loaded"),
        F.coalesce(rejected, F.lit(False)).alias("rejected"),
    )


def redelivered_files(spark: SparkSession, root: str) -> DataFrame:
    """(file_name, checksum) pairs landed more than once, and whether the name also came with other content."""
    landed = Month(spark, root).landed
    pairs = landed.groupBy("file_name", "checksum").agg(
        F.count(F.lit(1)).alias("sightings"), F.min("landed_ts").alias("first_landed"), F.max("landed_ts").alias("last_landed")
    )
    contents = landed.groupBy("file_name").agg(F.count_distinct("checksum").alias("_contents"))
    return (
        pairs.where(F.col("sightings") > 1)
        .join(contents, "file_name")
        .select("file_name", "checksum", "sightings", "first_landed", "last_landed", (F.col("_contents") > 1).alias("same_name_other_content"))
    )


def rejected_files(m: Month) -> DataFrame:
    """Loadable files refused for blank blocking cells, and names that can never load."""
    refused = landing.refused_files(m.feed, m.discovery).withColumn("reason", F.lit(BLANK_CELL))
    named = F.col("status").isin("lock", "no_date")
    unloadable = m.discovery.where(F.col("status") != "ok").select(
        "file_name", F.when(named, F.concat(F.lit("name_"), F.col("status"))).otherwise(F.col("status")).alias("reason")
    )
    return refused.unionByName(unloadable)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the loading jobs, used by the tests.

_FEED_OUT = ", ".join(schemas.FEED_COLUMNS)

LANDED_FILE_DISCOVERY_SQL = MONTH_CTES + "\nSELECT file_name, business_date, status, first_landed, sightings FROM disc"

FEED_TYPED_READ_SQL = MONTH_CTES + f"\nSELECT {_FEED_OUT}, file_name, business_date FROM typed"

FACT_MONTH_SQL = MONTH_CTES + "\nSELECT * FROM fact"

STAGE_TERMINALS_SQL = MONTH_CTES + """
SELECT DISTINCT terminal AS terminal_id, terminal_type, city AS terminal_city, address AS terminal_adress,
       TIMESTAMP '2025-09-16 00:00:00' AS start_dt
FROM accepted WHERE business_date = DATE '2025-09-15'"""

STAGE_CARDS_SQL = MONTH_CTES + """
SELECT DISTINCT card AS card_num, account AS account_num, TIMESTAMP '2025-09-16 00:00:00' AS start_dt
FROM accepted WHERE business_date = DATE '2025-09-15'"""

STAGE_ACCOUNTS_SQL = MONTH_CTES + """
SELECT DISTINCT account AS account_num, account_valid_to AS valid_to, client, TIMESTAMP '2025-09-16 00:00:00' AS start_dt
FROM accepted WHERE business_date = DATE '2025-09-15'"""

STAGE_CLIENTS_SQL = MONTH_CTES + """
SELECT DISTINCT client AS client_id, last_name, first_name, patronymic, date_of_birth, passport AS passport_num,
       passport_valid_to, phone, TIMESTAMP '2025-09-16 00:00:00' AS start_dt
FROM accepted WHERE business_date = DATE '2025-09-15'"""

REDELIVERED_FILES_SQL = """
SELECT file_name, checksum, count(*) AS sightings, min(landed_ts) AS first_landed, max(landed_ts) AS last_landed,
       (SELECT count(DISTINCT l2.checksum) FROM landed_files l2 WHERE l2.file_name = l.file_name) > 1 AS same_name_other_content
FROM landed_files l GROUP BY file_name, checksum HAVING count(*) > 1"""

LOAD_AUDIT_PER_FILE_SQL = MONTH_CTES + f""",
audit_rows AS (
  SELECT {", ".join(f"coalesce(f.{c}, '') AS {c}" if c in schemas.TEXT_COLUMNS else "f." + c for c in schemas.FEED_COLUMNS)},
         f.file_name, d.business_date, d.status
  FROM card_feed f JOIN disc d ON f.file_name = d.file_name WHERE d.status IN ('ok', 'no_date')
),
audit_day AS (SELECT * FROM audit_rows WHERE CAST(date AS DATE) = business_date),
audit_distinct AS (
  SELECT file_name, count(*) AS n FROM (SELECT DISTINCT file_name, trans_id, date, card, oper_type, amount, oper_result, terminal FROM audit_day) x
  GROUP BY file_name
),
audit_block AS (
  SELECT DISTINCT file_name FROM audit_day
  WHERE date IS NULL OR amount IS NULL OR account_valid_to IS NULL OR date_of_birth IS NULL OR passport_valid_to IS NULL
)
SELECT d.file_name, d.business_date,
       (SELECT count(*) FROM audit_rows r WHERE r.file_name = d.file_name) AS rows_read,
       (SELECT count(*) FROM audit_rows r WHERE r.file_name = d.file_name
          AND (r.date IS NULL OR r.business_date IS NULL OR CAST(r.date AS DATE) <> r.business_date)) AS rows_other_day,
       (SELECT count(*) FROM audit_day r WHERE r.file_name = d.file_name) - coalesce(ad.n, 0) AS rows_duplicate,
       CASE WHEN d.status = 'no_date' OR d.file_name IN (SELECT file_name FROM audit_block) THEN 0 ELSE coalesce(ad.n, 0) END AS rows_loaded,
       (d.status = 'no_date' OR d.file_name IN (SELECT file_name FROM audit_block)) AS rejected
FROM disc d LEFT JOIN audit_distinct ad ON ad.file_name = d.file_name
WHERE d.status IN ('ok', 'no_date')"""

LATE_FEED_ROWS_SQL = MONTH_CTES + """
SELECT t.file_name, t.business_date, t.trans_id, t.date AS trans_date,
       CAST(date_diff('day', t.business_date, CAST(t.date AS DATE)) AS INTEGER) AS days_off,
       EXISTS (SELECT 1 FROM dayrows o WHERE o.file_name <> t.file_name AND o.trans_id = t.trans_id AND o.date = t.date
               AND o.card = t.card AND o.amount = t.amount AND o.oper_result = t.oper_result AND o.terminal = t.terminal) AS loaded_elsewhere
FROM typed t WHERE t.date IS NULL OR CAST(t.date AS DATE) <> t.business_date"""

FEED_NULL_VIOLATIONS_SQL = MONTH_CTES + f""",
raw_day AS (
  SELECT f.* FROM card_feed f JOIN disc d ON f.file_name = d.file_name
  WHERE d.status = 'ok' AND CAST(f.date AS DATE) = d.business_date
),
counts AS (
  SELECT file_name, {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in schemas.FEED_COLUMNS)}
  FROM raw_day GROUP BY file_name
)
SELECT file_name, column_name, nulls,
       column_name IN ({", ".join(f"'{c}'" for c in schemas.BLOCKING_COLUMNS)}) AS blocking
FROM counts UNPIVOT (nulls FOR column_name IN ({", ".join(schemas.FEED_COLUMNS)}))
WHERE nulls > 0"""
