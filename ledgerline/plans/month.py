"""Shared building blocks for jobs over a month of landed files.

``Month`` names the derived datasets every job starts from (file discovery,
accepted day rows, the fact table, staged dimension rows and rebuilt
histories) as lazy DataFrames, so one plan can reuse them.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import ntz
from ledgerline.operators import scd2
from ledgerline.operators.rules import Warehouse
from ledgerline.sources import landing, tables
from ledgerline.sources.storage import materialize, work_dir  # jobs import both from here

DEFAULT_DAY = dt.date(2025, 9, 15)
FIRST_DAY = dt.date(2025, 9, 1)
LAST_DAY = dt.date(2025, 9, 30)


def as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def load_ts(day) -> str:
    """Load time of a business day's batch: the following midnight."""
    return (as_date(day) + dt.timedelta(days=1)).isoformat() + " 00:00:00"


class Month:
    """Lazy derived datasets over the input tables in ``root``."""

    def __init__(self, spark: SparkSession, root: str, last_day=None):
        self.spark = spark
        self.root = root
        self.last_day = as_date(last_day) if last_day is not None else None
        self.left_out: DataFrame | None = None

    def through(self, day) -> Month:
        """The month as it was known after ``day``: files of later days are left out."""
        month = type(self)(self.spark, self.root, last_day=day)
        month.left_out = self.left_out
        return month

    def without(self, files: DataFrame) -> Month:
        """The month as if the files named in ``file_name`` had never landed."""
        month = type(self)(self.spark, self.root, last_day=self.last_day)
        month.left_out = files.select("file_name")
        return month

    # -- inputs ------------------------------------------------------------
    @cached_property
    def feed(self) -> DataFrame:
        return tables.read_feed(self.spark, self.root)

    @cached_property
    def landed(self) -> DataFrame:
        return tables.read_landed(self.spark, self.root)

    @cached_property
    def disputes(self) -> DataFrame:
        return tables.read_disputes(self.spark, self.root)

    def history(self, dimension: str) -> DataFrame:
        return tables.read_history(self.spark, self.root, dimension)

    # -- loading -----------------------------------------------------------
    @property
    def loaded_feed(self) -> DataFrame:
        """Feed rows that loads up to the last day can hold; the bound reaches the scan."""
        return self.feed if self.last_day is None else self.feed.where(F.col("date") < ntz(load_ts(self.last_day)))

    @cached_property
    def discovery(self) -> DataFrame:
        found = landing.discover(self.landed)
        if self.left_out is not None:
            found = found.join(self.left_out, "file_name", "left_anti")
        if self.last_day is not None:
            found = found.where(F.col("business_date").isNull() | (F.col("business_date") <= F.lit(self.last_day)))
        return found

    @cached_property
    def typed(self) -> DataFrame:
        return landing.typed_feed(self.feed, self.discovery)

    @cached_property
    def accepted_files(self) -> DataFrame:
        """Loadable files that are not refused; found once and written, as every load starts from this short list."""
        return materialize(self.spark, landing.accepted_files(self.loaded_feed, self.discovery), "accepted_files")

    @cached_property
    def accepted(self) -> DataFrame:
        """Accepted day rows (a plan; jobs that reuse them go through ``warehouse``)."""
        return landing.accepted_day_rows(self.loaded_feed, self.accepted_files)

    @cached_property
    def fact_with_files(self) -> DataFrame:
        return landing.fact_rows(self.accepted)

    @cached_property
    def fact(self) -> DataFrame:
        return self.fact_with_files.drop("file_name")

    def report_days(self) -> list[dt.date]:
        """Business days that have a loadable file (one row per calendar day, collected)."""
        rows = self.discovery.where(F.col("status") == "ok").select("business_date").distinct().collect()
        return sorted(r[0] for r in rows)

    def feed_on(self, day) -> DataFrame:
        """Feed rows dated on ``day``, as a range that reaches the scan."""
        day = as_date(day)
        return self.feed.where((F.col("date") >= ntz(f"{day} 00:00:00")) & (F.col("date") < ntz(load_ts(day))))

    def discovery_on(self, day) -> DataFrame:
        """Loadable names of one business day."""
        return self.discovery.where((F.col("status") == "ok") & (F.col("business_date") == F.lit(as_date(day))))

    def accepted_on(self, day) -> DataFrame:
        """One day's accepted rows; nothing else of the feed is read."""
        feed = self.feed_on(day)
        return landing.accepted_day_rows(feed, landing.accepted_files(feed, self.discovery_on(day)))

    # -- history -----------------------------------------------------------
    def staged_on(self, dimension: str, day) -> DataFrame:
        return scd2.stage(self.accepted_on(day), schemas.DIMENSIONS[dimension], load_ts(day))

    def staged_days(self, dimension: str, spec=None) -> DataFrame:
        return scd2.stage(self.accepted, spec or schemas.DIMENSIONS[dimension])

    def versions(self, dimension: str) -> DataFrame:
        """History after all days, with activity columns."""
        spec = schemas.DIMENSIONS[dimension]
        return scd2.rebuild(self.history(dimension), scd2.first_staged(self.accepted, spec), spec)

    @cached_property
    def _warehouse(self) -> Warehouse:
        # Each rule joins the same histories; checkpointing them once keeps every rule's plan short.
        # The fact and each history read their own columns of the feed, which is less than writing all of it once more.
        s = self.spark
        versions = {d: materialize(s, self.versions(d), d) for d in ("terminals", "cards", "accounts", "clients")}
        self.loaded_fact = materialize(s, self.fact_with_files, "fact")
        return Warehouse(
            fact=self.loaded_fact.drop("file_name"),
            terminals=versions["terminals"],
            cards=versions["cards"],
            accounts=versions["accounts"],
            clients=versions["clients"],
        )

    def warehouse_after(self, day, lookback_seconds: int = 0) -> Warehouse:
        """What the loads up to ``day`` leave, for a report of that day alone.

        The fact holds the day and the given time before it. Histories are plans: only those that a report joins are
        built, from their own columns of the feed up to the day. Current versions are the open ones.
        """
        month = self.through(day)
        start = dt.datetime.combine(as_date(day), dt.time()) - dt.timedelta(seconds=lookback_seconds)
        rows = landing.accepted_day_rows(month.loaded_feed.where(F.col("date") >= ntz(start)), month.accepted_files)
        return Warehouse(landing.fact_rows(rows).drop("file_name"), *map(month.versions, ("terminals", "cards", "accounts", "clients")))

    def warehouse(self) -> Warehouse:
        """The fact and the rebuilt histories (with activity columns), as a fresh holder."""
        w = self._warehouse
        return Warehouse(w.fact, w.terminals, w.cards, w.accounts, w.clients)
