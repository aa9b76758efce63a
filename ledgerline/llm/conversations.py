"""Conversations from reply trees, as chat-formatted training text.

Messages form trees by their parents. Self-joins that double their reach each time find every message's root,
depth and total score; the best branches of a tree are chosen by mean score; further doublings collect just the
messages on the chosen paths. Each path becomes one text, with the spans that a model should learn from.

Format of a message: ``<|im_start|>role``, a line break, its text, ``<|im_end|>``, a line break. Inside roles and
texts, ``<|`` gets a backslash after the ``<`` (and ``<\\|`` another one), so no text can end or begin a message,
and reading it back restores it exactly. A line break in a role is written ``<|line|>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.plans.month import materialize

START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|line|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def restored(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def chosen_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the best root-to-leaf paths: ``tree``, ``leaf``, ``depth``, ``role`` and ``text``.

    ``messages`` has ``tree``, ``node``, ``parent`` (null or unknown: a root), ``role``, ``text`` and ``score``;
    ``node`` is unique in its tree. Of each tree the ``branches`` leaves with the highest mean score are kept, ties
    going to the deeper and then the smaller leaf. Messages in a circle of parents have no root and are left out.
    """
    spark = messages.sparkSession
    nodes = messages.select("tree", "node", "parent", "role", "text", F.coalesce(F.col("score"), F.lit(0.0)).cast("double").alias("score"))
    nodes = materialize(spark, nodes, "chat_nodes")
    known = nodes.select("tree", F.col("node").alias("up"))
    steps = nodes.select("tree", "node", F.col("parent").alias("up"), "score").join(known.withColumn("there", F.lit(True)), ["tree", "up"], "left")
    steps = steps.select("tree", "node", F.when(F.col("there"), F.col("up")).alias("up"), F.when(F.col("there"), 1).otherwise(0).alias("depth"), "score")
    jumps = [materialize(spark, steps, "chat_jumps")]
    left = jumps[0].where("up IS NOT NULL").count()
    while left:
        above = jumps[-1].select("tree", F.col("node").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("score").alias("gain"))
        step = jumps[-1].join(above, ["tree", "up"], "left").select("tree", "node", F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), (F.col("score") + F.coalesce("gain", F.lit(0.0))).alias("score"))
        jumps.append(materialize(spark, step, "chat_jumps"))
        before, left = left, jumps[-1].where("up IS NOT NULL").count()
        if left == before and 2 ** len(jumps) > nodes.count():
            break  # what is still under way after so many steps runs in circles
    parents = jumps[0].where("up IS NOT NULL").select("tree", F.col("up").alias("node"))
    leaves = jumps[-1].where("up IS NULL").join(parents, ["tree", "node"], "left_anti")
    best = Window.partitionBy("tree").orderBy(F.desc(F.col("score") / (F.col("depth") + 1)), F.desc("depth"), "node")
    leaves = leaves.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
    paths = materialize(spark, leaves.select("tree", F.col("node").alias("leaf"), "node"), "chat_paths")
    for jump in jumps:
        further = paths.join(jump.where("up IS NOT NULL").select("tree", "node", "up"), ["tree", "node"]).select("tree", "leaf", F.col("up").alias("node"))
        paths = materialize(spark, paths.unionByName(further), "chat_paths")
    depth = jumps[-1].select("tree", "node", "depth")
    return paths.join(depth, ["tree", "node"]).join(nodes.select("tree", "node", "role", "text"), ["tree", "node"]).select("tree", "leaf", "depth", "role", "text")


def format_paths(paths: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per path: ``tree``, ``leaf``, ``formatted``, and ``loss_spans`` with the start (from 0) and length,
    in characters, of each text of ``learned_role``."""
    role = F.replace(escaped(F.col("role")), F.lit("\n"), F.lit(LINE))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    turn = F.struct("depth", head.alias("head"), escaped(F.col("text")).alias("body"), F.coalesce(F.col("role") == learned_role, F.lit(False)).alias("learned"))
    turns = F.sort_array(F.collect_list(turn))
    whole = F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END)))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def advance(state: Column, t: Column) -> Column:
        span = F.struct((state["at"] + F.length(t["head"])).alias("start"), F.length(t["body"]).alias("length"))
        spans = F.when(t["learned"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((state["at"] + F.length(t["head"]) + F.length(t["body"]) + len(END)).alias("at"), spans.alias("spans"))

    rows = paths.groupBy("tree", "leaf").agg(turns.alias("turns"))
    return rows.select("tree", "leaf", F.array_join(whole, "").alias("formatted"), F.aggregate("turns", empty, advance)["spans"].alias("loss_spans"))


def read_back(formatted: Column) -> Column:
    """The turns of a formatted text: an array of role and text, as they were before formatting."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")

    def turn(part: Column) -> Column:
        body = F.substr(part, F.lit(len(START) + 1))
        line = F.instr(body, "\n")
        role = F.replace(F.substr(body, F.lit(1), line - 1), F.lit(LINE), F.lit("\n"))
        return F.struct(restored(role).alias("role"), restored(F.substr(body, line + 1)).alias("text"))

    return F.transform(parts, turn)


def format_turns(turns: DataFrame) -> DataFrame:
    """Format plain conversations, in which each turn answers the one before.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are in the order of ``turn``; repeated and null
    ones are ordered by role and text, nulls first. Returns ``conv_id``, ``formatted`` and ``loss_spans``.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    tree = F.coalesce(F.col("conv_id").cast("string"), F.lit(""))
    rows = turns.select("conv_id", "turn", "role", "text").withColumn("node", F.row_number().over(order).cast("long"))
    rows = rows.select(tree.alias("tree"), "node", (F.col("node") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))
    kind = dict(turns.dtypes)["conv_id"]
    formatted = format_paths(chosen_paths(rows))
    return formatted.select(F.when(F.col("tree") != "", F.col("tree")).cast(kind).alias("conv_id"), "formatted", "loss_spans")


def digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from the text alone: turns, and the text under the loss mask."""
    turns = read_back(F.col("formatted"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("loss_spans", lambda s: restored(F.substr(F.col("formatted"), s["start"] + 1, s["length"]))), "")
    rows = formatted.withColumn("turns", turns).withColumn("learned", learned)
    return rows.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
