"""Streaming rules and aggregates: feed de-duplication, rule 3 and 4 alerts, hourly terminal totals, decline bursts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.functions import is_open
from ledgerline.operators import rules
from ledgerline.plans.month import materialize
from ledgerline.schemas import DECLINED

FEED_ARRIVAL_SCHEMA = T.StructType(
    schemas.FEED_SCHEMA.fields + [T.StructField("file_name", T.StringType()), T.StructField("landed_ts", T.TimestampNTZType())]
)
FACT_STREAM_SCHEMA = T.StructType([f for f in schemas.FACT_SCHEMA.fields])
DEDUP_KEY = ["trans_id", "date", "card", "oper_type", "amount", "oper_result", "terminal"]


def _run(query_writer, checkpoint: str):
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def read_stream(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _with_state(rows: DataFrame, checkpoint: str, sink: str, state: T.StructType, out: T.StructType,
                step: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]], adds: bool = False) -> DataFrame:
    """Run ``step`` on each micro-batch and the state before it; it returns the batch's results and the state after it.

    The state is a table in the stream's checkpoint. It and the results are written under the batch's number and replace
    what a stopped attempt left, so a restart repeats and loses nothing. With ``adds``, the results of all batches before
    are the state, and nothing else is written. Returns the results of all batches.
    """
    spark, kept = rows.sparkSession, sink if adds else f"{checkpoint}/kept"

    def write(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        before = [f"{kept}/batch={n}" for n in range(-1 if adds else epoch - 1, epoch)]
        found, after = step(batch, session.read.schema(state).parquet(*before))
        if not adds:
            after.select(*state.fieldNames()).write.mode("overwrite").parquet(f"{kept}/batch={epoch}")
        found.select(*out.fieldNames()).write.mode("overwrite").parquet(f"{sink}/batch={epoch}")

    # A first, empty batch gives the first one a state, and a stream without rows its columns.
    spark.createDataFrame([], state).write.mode("overwrite").parquet(f"{kept}/batch=-1")
    spark.createDataFrame([], out).write.mode("overwrite").parquet(f"{sink}/batch=-1")
    _run(rows.writeStream.foreachBatch(write), checkpoint)
    return spark.read.schema(out).parquet(f"{sink}/batch=*")


def _fields(schema: T.StructType, *names: str) -> T.StructType:
    return T.StructType([schema[name] for name in names])


def _last_rows(rows: DataFrame, key: str, order: list[str], n: int) -> DataFrame:
    """The last ``n`` rows of each key."""
    latest = Window.partitionBy(key).orderBy(*[F.desc(c) for c in order])
    return rows.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") <= n)


def _marked(batch: DataFrame, kept: DataFrame) -> DataFrame:
    """Kept rows and those of the batch, which alone are judged, as one run."""
    rows = kept.withColumn("_new", F.lit(False)).unionByName(batch.select(*kept.columns, F.lit(True).alias("_new")))
    return rows.withColumn("report_day", F.lit(0))


# ---------------------------------------------------------------------------
# De-duplication.

DEDUP_OUT = T.StructType([*_fields(FEED_ARRIVAL_SCHEMA, *DEDUP_KEY), T.StructField("first_file", T.StringType())])


def _not_seen(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """The batch's distinct rows that no batch before had, each with its earliest-landed file."""
    # A repeated row has the same date, so only rows of the batch's own days can be repeated in it.
    days = [r[0] for r in batch.select(F.to_date("date")).distinct().collect()]
    seen = seen.where(F.to_date("date").isin(days)).select(*DEDUP_KEY, F.lit(True).alias("_seen"))
    # Old and new rows are grouped together, which takes one shuffle and treats nulls as equal.
    rows = batch.select(*DEDUP_KEY, "landed_ts", "file_name", F.lit(False).alias("_seen")).unionByName(seen, allowMissingColumns=True)
    first = F.min(F.struct("landed_ts", "file_name"))["file_name"].alias("first_file")
    return rows.groupBy(*DEDUP_KEY).agg(first, F.max("_seen").alias("_seen")).where("not _seen").drop("_seen")


def feed_dedup(spark: SparkSession, source: str, checkpoint: str, sink: str, max_files: int | None = None) -> DataFrame:
    """Emit each distinct transaction row once, with the earliest-landed file holding it.

    The stream holds feed rows with their file's ``landed_ts``; files arrive in
    landing order.  The state has each distinct row once.
    """
    rows = read_stream(spark, source, FEED_ARRIVAL_SCHEMA, max_files).where(F.col("trans_id").isNotNull() & F.col("date").isNotNull())

    def step(batch: DataFrame, seen: DataFrame) -> tuple[DataFrame, DataFrame]:
        found = _not_seen(batch, seen)
        return found, found

    return _with_state(rows, checkpoint, sink, DEDUP_OUT, DEDUP_OUT, step, adds=True)


# ---------------------------------------------------------------------------
# Rule 3 and rule 4 alerts: the state holds the last rows of each account or card.

HOP_OUT = T.StructType(
    [
        T.StructField("account_num", T.StringType()),
        T.StructField("trans_id", T.StringType()),
        T.StructField("alert_dt", T.TimestampNTZType()),
        T.StructField("prev_city", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)
HOP_ORDER = ["trans_date", "trans_id", "amt", "card_num", "terminal", "terminal_city", "oper_result", "oper_type"]
HOP_STATE = T.StructType(
    [T.StructField("account_num", T.StringType()), T.StructField("terminal_city", T.StringType())]
    + [FACT_STREAM_SCHEMA[c] for c in HOP_ORDER if c != "terminal_city"]
)


def city_hop_alerts(spark: SparkSession, source: str, cards: DataFrame, terminals: DataFrame, checkpoint: str, sink: str,
                    max_files: int | None = None) -> DataFrame:
    """Rule 3 as a stream: consecutive transactions of an account in different cities under an hour apart.

    Fact rows are joined to the open card and terminal versions (static
    tables, worked out once); per account the state keeps the last row, so each
    alert is emitted once, when its later transaction arrives.
    """
    open_cards = materialize(spark, cards.where(is_open("end_dt")).select("card_num", "account_num"), "open_cards")
    open_terms = terminals.where(is_open("end_dt")).select(F.col("terminal_id").alias("terminal"), "terminal_city")
    open_terms = materialize(spark, open_terms, "open_terminals")

    def step(batch: DataFrame, kept: DataFrame) -> tuple[DataFrame, DataFrame]:
        placed = batch.join(open_cards, "card_num").join(open_terms, "terminal", "left").select(*HOP_STATE.fieldNames())
        rows = _marked(materialize(spark, placed, "placed_rows"), kept)
        hits = rules.hops(rows).where("_new").select("*", F.col("trans_date").alias("alert_dt"), F.col("terminal_city").alias("city"))
        return hits, _last_rows(rows, "account_num", HOP_ORDER, 1)

    return _with_state(read_stream(spark, source, FACT_STREAM_SCHEMA, max_files), checkpoint, sink, HOP_STATE, HOP_OUT, step)


PROBE_OUT = T.StructType(
    [
        T.StructField("card_num", T.StringType()),
        T.StructField("trans_id", T.StringType()),
        T.StructField("alert_dt", T.TimestampNTZType()),
        T.StructField("amt", T.DecimalType(18, 2)),
        T.StructField("first_dt", T.TimestampNTZType()),
    ]
)
PROBE_ORDER = ["trans_date", "trans_id", "amt", "oper_result", "terminal", "oper_type"]
PROBE_STATE = _fields(FACT_STREAM_SCHEMA, "card_num", *PROBE_ORDER)


def probing_alerts(spark: SparkSession, source: str, checkpoint: str, sink: str, max_files: int | None = None) -> DataFrame:
    """Rule 4 as a stream: per card the state keeps the last three rows; a hit is emitted on its success."""
    def step(batch: DataFrame, kept: DataFrame) -> tuple[DataFrame, DataFrame]:
        rows = _marked(batch, kept)
        hits = rules.probing_chains(rows, count_first=False).where("_new").withColumn("alert_dt", F.col("trans_date"))
        return hits, _last_rows(rows, "card_num", PROBE_ORDER, 3)

    return _with_state(read_stream(spark, source, FACT_STREAM_SCHEMA, max_files), checkpoint, sink, PROBE_STATE, PROBE_OUT, step)


# ---------------------------------------------------------------------------
# Hourly terminal totals: a built-in event-time aggregation in update mode.

HOURLY_OUT = T.StructType(
    [
        T.StructField("terminal", T.StringType()),
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("total", T.LongType()),
        T.StructField("declined", T.LongType()),
        T.StructField("amount", T.DecimalType(28, 2)),
    ]
)


def terminal_hourly(spark: SparkSession, source: str, checkpoint: str, sink: str, max_files: int | None = None) -> DataFrame:
    """Per terminal and clock hour: rows, declines and amount, of all rows that have arrived, however late.

    Each micro-batch writes its own sums under its epoch, replacing them when it is repeated; the result adds them up.
    So the stream keeps no state, and no row is too late to count.
    """
    def write(batch: DataFrame, epoch: int) -> None:
        sums = batch.groupBy("terminal", F.window("trans_date", "1 hour")["start"].cast("timestamp_ntz").alias("hour_start")).agg(
            F.count(F.lit(1)).alias("total"), F.count_if(F.col("oper_result") == DECLINED).alias("declined"), F.sum("amt").cast("decimal(28,2)").alias("amount")
        )
        sums.write.mode("overwrite").parquet(f"{sink}/epoch={epoch}")

    # A first, empty batch gives a stream without rows its columns.
    spark.createDataFrame([], HOURLY_OUT).write.mode("overwrite").parquet(f"{sink}/epoch=-1")
    _run(read_stream(spark, source, FACT_STREAM_SCHEMA, max_files).writeStream.foreachBatch(write), checkpoint)
    sums = spark.read.schema(HOURLY_OUT).parquet(f"{sink}/epoch=*").groupBy("terminal", "hour_start")
    return sums.agg(F.sum("total").alias("total"), F.sum("declined").alias("declined"), F.sum("amount").cast("decimal(28,2)").alias("amount"))


# ---------------------------------------------------------------------------
# Decline bursts: the state holds the rows of each card's last session.

SESSION_OUT = T.StructType(
    [
        T.StructField("card_num", T.StringType()),
        T.StructField("session_start", T.TimestampNTZType()),
        T.StructField("session_end", T.TimestampNTZType()),
        T.StructField("declines", T.LongType()),
        T.StructField("min_amt", T.DecimalType(18, 2)),
        T.StructField("max_amt", T.DecimalType(18, 2)),
        T.StructField("terminals", T.LongType()),
    ]
)
SESSION_STATE = _fields(FACT_STREAM_SCHEMA, "card_num", "trans_date", "amt", "terminal")


def decline_sessions(spark: SparkSession, source: str, checkpoint: str, sink: str, gap_seconds: int = 600,
                     max_files: int | None = None) -> DataFrame:
    """Bursts of a card's declines, each at most ``gap_seconds`` after the previous one.

    Every micro-batch appends a snapshot of each card's last session and those
    after it; sessions only grow, so the result keeps each session's largest
    snapshot and drops single declines.
    """
    fact = read_stream(spark, source, FACT_STREAM_SCHEMA, max_files).where(F.col("oper_result") == DECLINED)
    by_time, gap = Window.partitionBy("card_num").orderBy("trans_date"), F.make_dt_interval(secs=F.lit(gap_seconds))

    def step(batch: DataFrame, kept: DataFrame) -> tuple[DataFrame, DataFrame]:
        rows = kept.unionByName(batch.select(*kept.columns)).withColumn("_last", F.lag("trans_date").over(by_time))
        begins = F.when(F.col("_last").isNull() | (F.col("trans_date") > F.col("_last") + gap), F.col("trans_date"))
        rows = rows.withColumn("_begins", begins).withColumn("session_start", F.max("_begins").over(by_time))
        rows = materialize(spark, rows.select(*kept.columns, "session_start"), "declines")
        sessions = rows.groupBy("card_num", "session_start").agg(
            F.max("trans_date").alias("session_end"), F.count(F.lit(1)).alias("declines"), F.min("amt").alias("min_amt"),
            F.max("amt").alias("max_amt"), F.count_distinct("terminal").alias("terminals"),
        )
        newest = rows.groupBy("card_num").agg(F.max("session_start").alias("session_start"))
        return sessions, rows.join(newest, ["card_num", "session_start"], "left_semi")

    snaps = _with_state(fact, checkpoint, sink, SESSION_STATE, SESSION_OUT, step)
    cols = ["session_end", "declines", "min_amt", "max_amt", "terminals"]
    final = snaps.groupBy("card_num", "session_start").agg(F.max_by(F.struct(*cols), "declines").alias("v"))
    return final.select("card_num", "session_start", *[F.col(f"v.{c}").alias(c) for c in cols]).where(F.col("declines") >= 2)
