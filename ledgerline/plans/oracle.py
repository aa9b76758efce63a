"""Reference SQL (DuckDB dialect) stating what the month's derived tables hold.

These are test oracles over the input tables registered as views under their
own names.  They restate the loading and history rules declaratively, without
sharing code with the Spark jobs, so the tests can compare the two.
"""

from __future__ import annotations

from ledgerline import schemas

FEED_TEXT = schemas.TEXT_COLUMNS


def _typed_cols() -> str:
    cols = []
    for c in schemas.FEED_COLUMNS:
        cols.append(f"coalesce(f.{c}, '') AS {c}" if c in FEED_TEXT else f"f.{c}")
    return ", ".join(cols)


# Landing discovery, typed rows of loadable files, day rows, refused files, accepted rows and the fact.
MONTH_CTES = rf"""
WITH disc AS (
  SELECT file_name, business_date,
         CASE WHEN starts_with(file_name, '~$') THEN 'lock' WHEN business_date IS NULL THEN 'no_date' ELSE 'ok' END AS status,
         first_landed, sightings
  FROM (SELECT file_name,
               CAST(try_strptime(NULLIF(regexp_extract(file_name, '(\d{{8}})', 1), ''), '%d%m%Y') AS DATE) AS business_date,
               min(landed_ts) AS first_landed, count(*) AS sightings
        FROM landed_files WHERE ends_with(file_name, '.xlsx') GROUP BY file_name) d
),
typed AS (
  SELECT {_typed_cols()}, f.file_name, d.business_date
  FROM card_feed f JOIN disc d ON f.file_name = d.file_name WHERE d.status = 'ok'
),
dayrows AS (SELECT * FROM typed WHERE CAST(date AS DATE) = business_date),
refused AS (
  SELECT DISTINCT file_name FROM dayrows
  WHERE date IS NULL OR amount IS NULL OR account_valid_to IS NULL OR date_of_birth IS NULL OR passport_valid_to IS NULL
),
accepted AS (SELECT * FROM dayrows WHERE file_name NOT IN (SELECT file_name FROM refused)),
fact_files AS (
  SELECT DISTINCT file_name, trans_id, date AS trans_date, card AS card_num, oper_type, amount AS amt, oper_result, terminal
  FROM accepted
),
fact AS (
  SELECT trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal, CAST(trans_date AS DATE) AS trans_day
  FROM fact_files
)"""


def _rebuild_ctes(spec, upto: str | None = None) -> str:
    """CTEs ``<name>_hist`` for one dimension: history after the staged days (up to ``upto``)."""
    n = spec.name
    src = dict(spec.mapping)
    inv = {dst: s for s, dst in spec.mapping}
    cols = ", ".join(f"{inv[c]} AS {c}" for c in spec.columns)
    where = f"WHERE business_date <= DATE '{upto}'" if upto else ""
    eq = " AND ".join(f"h.{c} = s.{c}" for c in spec.tracked)
    part = ", ".join(spec.tracked)
    key = spec.key
    allc = ", ".join(spec.columns)
    hist = schemas.HISTORY_TABLES[n]
    del src
    return f""",
{n}_staged AS (
  SELECT DISTINCT {cols}, CAST(business_date + INTERVAL 1 DAY AS TIMESTAMP) AS start_dt FROM accepted {where}
),
{n}_new AS (
  SELECT * FROM {n}_staged s WHERE NOT EXISTS (SELECT 1 FROM {hist} h WHERE {eq})
),
{n}_changes AS (
  SELECT {allc}, start_dt FROM (
    SELECT *, min(start_dt) OVER (PARTITION BY {part}) AS first_dt FROM {n}_new) x
  WHERE start_dt = first_dt
),
{n}_hist AS (
  SELECT {", ".join("h." + c for c in spec.columns)}, h.start_dt,
         CASE WHEN CAST(h.end_dt AS DATE) = DATE '9999-12-31'
                   AND (SELECT min(c.start_dt) FROM {n}_changes c WHERE c.{key} = h.{key}) IS NOT NULL
              THEN (SELECT min(c.start_dt) FROM {n}_changes c WHERE c.{key} = h.{key}) ELSE h.end_dt END AS end_dt
  FROM {hist} h
  UNION ALL
  SELECT {", ".join("c." + col for col in spec.columns)}, c.start_dt,
         coalesce((SELECT min(c2.start_dt) FROM {n}_changes c2 WHERE c2.{key} = c.{key} AND c2.start_dt > c.start_dt),
                  TIMESTAMP '9999-12-31 00:00:00') AS end_dt
  FROM {n}_changes c
)"""


def rebuild_ctes(upto: str | None = None) -> str:
    return "".join(_rebuild_ctes(schemas.DIMENSIONS[d], upto) for d in ("terminals", "cards", "accounts", "clients"))


# Open versions of the rebuilt histories as views named like the query outputs use them.
OPEN_CTES = """,
cards_open AS (SELECT * FROM cards_hist WHERE CAST(end_dt AS DATE) = DATE '9999-12-31'),
accounts_open AS (SELECT * FROM accounts_hist WHERE CAST(end_dt AS DATE) = DATE '9999-12-31'),
clients_open AS (SELECT * FROM clients_hist WHERE CAST(end_dt AS DATE) = DATE '9999-12-31'),
terminals_open AS (SELECT * FROM terminals_hist WHERE CAST(end_dt AS DATE) = DATE '9999-12-31')"""
