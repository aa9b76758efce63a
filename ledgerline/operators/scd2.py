"""Type 2 slowly changing dimensions.

A staged row is a *change* when no history row, open or closed, equals it on
the spec's tracked columns.  Applying a batch closes every open version of a
changed key at the batch's load time and inserts each change as a new open
version.  Because a change is judged against the whole history, applying many
batches in load order collapses to one set-based pass:

1. a staged tuple is a change exactly on the first load that stages it, unless
   the opening history already holds it;
2. a change's version ends at the key's next strictly later change, or stays
   open; an opening open version ends at its key's first change.

The one-pass form also keeps, per version, when the loads made it current
(``act_from``) and when they ended it (``act_to``), so the state right after
any day's load can be read back without replaying it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import at_midnight, blank_to_empty, is_open, ntz
from ledgerline.schemas import OPEN, DimensionSpec

# Start of activity for versions that were already current before the first load.
BEFORE_LOADS = "0001-01-01 00:00:00"


def _attributes(spec: DimensionSpec) -> list[Column]:
    """A dimension's columns from those of the feed."""
    return [
        (blank_to_empty(src) if dict(spec.types)[dst] == T.StringType() else F.col(src)).alias(dst)
        for src, dst in spec.mapping
    ]


def stage(rows: DataFrame, spec: DimensionSpec, load_ts=None) -> DataFrame:
    """Distinct staged rows of a dimension from feed rows, stamped with the load time.

    With ``load_ts`` given, all rows belong to one batch.  Without it, rows carry
    their ``business_date`` and each day's batch is stamped at the next midnight.
    """
    cols = _attributes(spec)
    if load_ts is not None:
        return rows.select(*cols).distinct().withColumn("start_dt", ntz(load_ts))
    return (
        rows.select(*cols, F.date_add("business_date", 1).alias("_next_day"))
        .distinct()
        .withColumn("start_dt", at_midnight("_next_day"))
        .drop("_next_day")
    )


def first_staged(rows: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Distinct staged rows of all days, each stamped with the first load that stages it.

    This is all that ``rebuild`` needs, and a row that comes again every day is shuffled once instead of once a day.
    """
    first = at_midnight(F.date_add(F.min("business_date"), 1)).alias("start_dt")
    return rows.select(*_attributes(spec), "business_date").groupBy(*spec.columns).agg(first)


def changes(staged: DataFrame, hist: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Staged rows with no history row, open or closed, equal on the tracked columns."""
    known = hist.select(*spec.tracked).distinct()
    return staged.join(known, list(spec.tracked), "left_anti")


def close(hist: DataFrame, change_set: DataFrame, spec: DimensionSpec) -> DataFrame:
    """History with each changed key's open versions ended at the change's start.

    Changes are reduced to one row per key first, so the join cannot fan out.
    """
    closes = change_set.groupBy(spec.key).agg(F.min("start_dt").alias("_closed_at"))
    return (
        hist.join(closes, spec.key, "left")
        .withColumn(
            "end_dt",
            F.when(is_open("end_dt") & F.col("_closed_at").isNotNull(), F.col("_closed_at")).otherwise(F.col("end_dt")),
        )
        .select(*spec.columns, "start_dt", "end_dt")
    )


def insert(closed: DataFrame, change_set: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Append each change as an open version."""
    return closed.unionByName(change_set.select(*spec.columns, "start_dt").withColumn("end_dt", ntz(OPEN)))


def merge_batch(hist: DataFrame, staged: DataFrame, spec: DimensionSpec) -> tuple[DataFrame, DataFrame]:
    """Apply one staged batch; returns (new history, change set)."""
    change_set = changes(staged, hist, spec)
    return insert(close(hist, change_set, spec), change_set, spec), change_set


def closed_versions(hist: DataFrame, change_set: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The open versions a change set ends, with their new end time."""
    closes = change_set.groupBy(spec.key).agg(F.min("start_dt").alias("end_dt"))
    return hist.where(is_open("end_dt")).drop("end_dt").join(closes, spec.key).select(*spec.columns, "start_dt", "end_dt")


def _finish(hist: DataFrame, change_set: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Versions of the opening history and of all changes, with end_dt and activity.

    Both go through one pass over each key: an open version ends at the key's first change, and a change at the
    key's next strictly later one.
    """
    opening = hist.select(*spec.columns, "start_dt", "end_dt", F.lit(None).cast("timestamp_ntz").alias("_change"))
    changed = change_set.select(*spec.columns, "start_dt", ntz(OPEN).alias("end_dt"), F.col("start_dt").alias("_change"))
    key = f"partition by `{spec.key}`"
    later = f"min(_change) over ({key} order by _change range between interval 1 microsecond following and unbounded following)"
    rows = opening.unionByName(changed).withColumn("_first", F.expr(f"min(_change) over ({key})")).withColumn("_later", F.expr(later))
    inserted, was_open = F.col("_change").isNotNull(), is_open("end_dt")
    ends = F.when(inserted, F.coalesce("_later", "end_dt")).when(was_open, F.coalesce("_first", "end_dt")).otherwise(F.col("end_dt"))
    return rows.select(
        *spec.columns,
        "start_dt",
        ends.alias("end_dt"),
        F.when(inserted, F.col("start_dt")).when(was_open, ntz(BEFORE_LOADS)).alias("act_from"),
        F.when(inserted | was_open, ends).alias("act_to"),
    )


def rebuild(hist: DataFrame, staged_days: DataFrame, spec: DimensionSpec) -> DataFrame:
    """History after loading every staged day in start_dt order, in one pass.

    ``staged_days`` holds the distinct staged rows of all days with their
    start_dt, or only the first of each (``first_staged``).  The result has the history columns plus ``act_from``/``act_to``:
    a version is current right after the load at time t when
    ``act_from <= t < act_to`` (both null for versions closed before the loads).
    """
    fresh = changes(staged_days, hist, spec)
    tracked = ", ".join(f"`{c}`" for c in spec.tracked)
    first_seen = F.expr(f"min(start_dt) over (partition by {tracked})")
    change_set = fresh.withColumn("_first", first_seen).where(F.col("start_dt") == F.col("_first")).drop("_first")
    return _finish(hist, change_set, spec)


def history_columns(versions: DataFrame, spec: DimensionSpec) -> DataFrame:
    return versions.select(*spec.columns, "start_dt", "end_dt")


# ---------------------------------------------------------------------------
# Compared with the current version only, refusing conflicting batches.


def _folded(days: Column, current: Column, spec: DimensionSpec) -> Column:
    """A key's days, in order, as the changes they make: each with its ``start_dt`` and the rows that were new.

    ``days`` holds structs of ``start_dt`` and that day's distinct rows, ``current`` the tracked values of the open
    versions. A day with one new row makes it the only current one; a day with several changes nothing.
    """
    def tracked(row: Column) -> Column:
        return F.struct(*[row[c].alias(c) for c in spec.tracked])

    def step(state: Column, day: Column) -> Column:
        new = F.filter(day["rows"], lambda row: ~F.exists(state["current"], lambda known: known.eqNullSafe(tracked(row))))
        seen = F.struct(day["start_dt"].alias("start_dt"), new.alias("rows"))
        return F.struct(
            F.when(F.size(new) == 1, F.transform(new, tracked)).otherwise(state["current"]).alias("current"),
            F.when(F.size(new) > 0, F.concat(state["found"], F.array(seen))).otherwise(state["found"]).alias("found"),
        )

    nothing = F.filter(days, lambda day: F.lit(False))
    return F.aggregate(days, F.struct(current.alias("current"), nothing.alias("found")), step, lambda state: state["found"])


def rebuild_current(hist: DataFrame, staged_days: DataFrame, spec: DimensionSpec) -> tuple[DataFrame, DataFrame]:
    """History after all days, where a staged row is a change if it differs from every open version.

    A return to an earlier value is a new version.  A day that stages two or more
    changes for one key is refused for that key and recorded as a conflict.  Each
    day depends on the one before, so a key's distinct staged rows, a few for each
    day, are gathered in one sorted array and folded there.
    Returns (versions with activity columns, conflicts).
    """
    opening = hist.where(is_open("end_dt")).groupBy(spec.key).agg(F.collect_set(F.struct(*spec.tracked)).alias("current"))
    days = staged_days.groupBy(spec.key, "start_dt").agg(F.collect_set(F.struct(*spec.columns)).alias("rows"))
    days = days.groupBy(spec.key).agg(F.sort_array(F.collect_list(F.struct("start_dt", "rows"))).alias("days"))
    none = F.transform(F.filter(F.col("days")[0]["rows"], lambda row: F.lit(False)), lambda row: F.struct(*[row[c].alias(c) for c in spec.tracked]))
    found = days.join(opening, spec.key, "left").select(
        spec.key, F.explode(_folded(F.col("days"), F.coalesce("current", none), spec)).alias("day")
    )
    one = F.size("day.rows") == 1
    change_set = found.where(one).select(F.col("day.rows")[0].alias("row"), "day.start_dt").select("row.*", "start_dt")
    conflicts = found.where(~one).select(
        F.col(spec.key).alias("business_key"),
        F.to_date(F.col("day.start_dt") - F.expr("interval 1 day")).alias("business_date"),
        F.size("day.rows").cast("long").alias("versions"),
    )
    return _finish(hist, change_set, spec), conflicts


# ---------------------------------------------------------------------------
# Checks.


def interval_issues(hist: DataFrame, spec: DimensionSpec, dimension: str) -> DataFrame:
    """Keys with several open versions, overlapping, gapped or inverted intervals."""
    w = "partition by business_key order by start_dt, end_dt"
    seq = (
        hist.select(F.col(spec.key).alias("business_key"), "start_dt", "end_dt")
        .withColumn("_next_start", F.expr(f"lead(start_dt) over ({w})"))
        .withColumn("_ov", F.coalesce(F.col("end_dt") > F.col("_next_start"), F.lit(False)))
        .withColumn("_gap", F.coalesce(F.col("end_dt") < F.col("_next_start"), F.lit(False)))
        .withColumn("_prev_ov", F.expr(f"coalesce(lag(_ov) over ({w}), false)"))
        .withColumn("_prev_gap", F.expr(f"coalesce(lag(_gap) over ({w}), false)"))
    )
    per_key = seq.groupBy("business_key").agg(
        F.count_if(is_open("end_dt")).alias("multiple_open"),
        F.count_if(F.col("_ov") | F.col("_prev_ov")).alias("overlap"),
        F.count_if(F.col("_gap") | F.col("_prev_gap")).alias("gap"),
        F.count_if(F.col("end_dt") < F.col("start_dt")).alias("inverted"),
    )
    stacked = per_key.select(
        "business_key",
        F.expr(
            "stack(4, 'multiple_open', multiple_open, 'overlap', overlap, 'gap', gap, 'inverted', inverted) as (issue, rows_affected)"
        ),
    )
    keep = F.when(F.col("issue") == "multiple_open", F.col("rows_affected") >= 2).otherwise(F.col("rows_affected") > 0)
    return stacked.where(keep).select(F.lit(dimension).alias("dimension"), "business_key", "issue", "rows_affected")
