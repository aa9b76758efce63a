"""Rows of a dimension as loads stage them."""

from __future__ import annotations

import datetime as dt

from ledgerline import schemas
from ledgerline.operators import scd2


def test_a_row_staged_every_day_goes_into_the_history_once(spark):
    days = [dt.date(2025, 9, d) for d in (3, 1, 2)]
    columns = "terminal string, terminal_type string, city string, address string, business_date date"
    rows = [("t1", "POS", "A", None, day) for day in days] + [("t1", "POS", "B", "x", days[0])]
    feed, spec = spark.createDataFrame(rows, columns), schemas.TERMINALS
    staged = scd2.first_staged(feed, spec)
    first = {(r.terminal_city, r.terminal_adress): r.start_dt for r in staged.collect()}
    assert staged.count() == 2 and first == {("A", ""): dt.datetime(2025, 9, 2), ("B", "x"): dt.datetime(2025, 9, 4)}
    empty = spark.createDataFrame([], spec.history_schema())
    every, once = (sorted(map(tuple, scd2.rebuild(empty, s, spec).collect())) for s in (scd2.stage(feed, spec), staged))
    assert once == every and len(once) == 2
