"""The stream of hourly totals counts every row, however late it arrives."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerline.schemas import DECLINED, FACT_SCHEMA, SUCCESS
from ledgerline.streaming.alerts import terminal_hourly


def test_a_row_a_month_late_is_counted(spark, tmp_path):
    def arrive(*rows):
        # Made-up transactions.
        table = [("1", at, "c", "o", Decimal("2.50"), result, "t", at.date()) for at, result in rows]
        spark.createDataFrame(table, FACT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/source")
        found = terminal_hourly(spark, f"{tmp_path}/source", f"{tmp_path}/checkpoint", f"{tmp_path}/sink", max_files=1)
        return {r.hour_start: (r.total, r.declined, float(r.amount)) for r in found.collect()}

    early, late = dt.datetime(2025, 9, 1, 5), dt.datetime(2025, 9, 30, 22)
    assert arrive((late, SUCCESS), (late.replace(minute=59), DECLINED)) == {late: (2, 1, 5.0)}
    assert arrive((early.replace(minute=1), SUCCESS), (late, SUCCESS)) == {early: (1, 0, 2.5), late: (3, 1, 7.5)}
    assert arrive((early, DECLINED))[early] == (2, 1, 5.0)
