"""A Merkle manifest of a dataset: one digest that stands for all rows, and for each row the proof that it is part of it.

Every row is a leaf. The leaves of a group (say, a source) form a tree: runs of ``width`` neighbouring nodes become
one parent, until one node is left. The groups' last nodes form a tree of their own, whose last node is the root.

Trees are built level by level with joins. A node finds its siblings by their computed indices: its place in the run,
shifted by one, two and so on, with a wrap at the run's end. The nodes in the first place then give the parents. A
second walk, from the root down, hands every node the digests that stand beside its own way up. All joins go by a
node's group and index, which only one node has, so a group with most of the rows is no heavier for any task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.ranks import positions
from ledgerline.plans.month import materialize


def text_of(digests: Column) -> Column:
    """Binary digests, one after the other, as lowercase hex."""
    return F.lower(F.hex(digests))


def digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def leaf_digest(fields: Iterable[Column]) -> Column:
    """The digest of a row's fields, each written with its length in bytes, so that no two rows read the same."""
    written = [F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")) for f in fields]
    return digest(F.concat(*[F.coalesce(w, F.lit("-")) for w in written]))


def _with_siblings(nodes: DataFrame, width: int) -> DataFrame:
    """Each node with the digests of its run to its left and to its right."""
    slot, nothing = F.col("position") % width, F.lit(b"")
    out = nodes
    for shift in range(1, width):
        other = nodes.select("tree", F.col("position").alias(f"_at{shift}"), F.col("digest").alias(f"_digest{shift}"))
        sibling = F.col("position") - slot + (slot + shift) % width
        out = out.withColumn(f"_at{shift}", sibling).join(other, ["tree", f"_at{shift}"], "left")

    def side(is_left: bool) -> Column:
        there = [F.when((slot + k >= width) == F.lit(is_left), F.col(f"_digest{k}")) for k in range(1, width)]
        return F.concat(nothing, *[F.coalesce(d, nothing) for d in there])

    return out.select("tree", "position", "size", "digest", side(True).alias("left"), side(False).alias("right"))


def _grow(leaves: DataFrame, width: int) -> tuple[list[DataFrame], DataFrame]:
    """The levels of all trees, from the leaves up, and the last node of every tree with the level it stands on."""
    spark = leaves.sparkSession
    largest = leaves.agg(F.max("size")).first()[0] or 1
    nodes, levels, tops = leaves, [], leaves.where("size = 1").withColumn("level", F.lit(0))
    while largest > 1:
        levels.append(materialize(spark, _with_siblings(nodes.where("size > 1"), width), "manifest_level"))
        nodes = levels[-1].where(F.col("position") % width == 0).select(
            "tree",
            F.expr(f"position div {width}").alias("position"),
            F.expr(f"(size + {width - 1}) div {width}").alias("size"),
            digest(text_of(F.concat("digest", "right"))).alias("digest"),
        )
        largest = -(-largest // width)
        tops = tops.unionByName(nodes.where("size = 1").withColumn("level", F.lit(len(levels))))
    return levels, tops.select("tree", "level", "digest")


def _walk_down(levels: list[DataFrame], tops: DataFrame, width: int) -> DataFrame:
    """For each leaf the siblings on its way up, followed by the ``path`` of its tree's last node; ``top`` is that node's digest."""
    spark = tops.sparkSession

    def ends(level: int) -> DataFrame:
        return tops.where(F.col("level") == level).select("tree", F.lit(0).cast("long").alias("position"), F.col("digest").alias("top"), "path")

    paths = ends(len(levels))
    for level in range(len(levels) - 1, -1, -1):
        above = paths.withColumnRenamed("position", "_above")
        nodes = levels[level].select("tree", "position", "left", "right", F.expr(f"position div {width}").alias("_above"))
        step = F.array(F.struct("left", "right"))
        paths = nodes.join(above, ["tree", "_above"]).select("tree", "position", "top", F.concat(step, "path").alias("path")).unionByName(ends(level))
        if level:
            paths = materialize(spark, paths, "manifest_paths")
    return paths


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings in ``path``."""
    return F.aggregate(path, leaf, lambda node, step: digest(text_of(F.concat(step["left"], node, step["right"]))))


def manifest(rows: DataFrame, ident: str, group: str, fields: list[str], received: dict[str, str] | None = None, width: int = 3) -> DataFrame:
    """The manifest of ``rows``, and whether a second copy of each row agrees with it.

    ``fields`` are the columns that the digests cover. Groups are ordered by ``group`` and rows by ``ident``, nulls
    first; rows with the same id are ordered by their digests. ``received`` names, for fields that have arrived a
    second time, the column with the value that arrived.

    Returns one row per input row, repeated ones too: the id, ``leaf``, ``subroot`` (of the group), ``root``,
    ``proof_sha256`` (of the siblings on the way to the root), ``folded_root`` (from what was received and the
    siblings) and ``verified``. Digests are lowercase hex. An empty table gives an empty result.
    """
    spark = rows.sparkSession
    # A group's name with a mark before it, so that no group is a null, which joins would lose; nulls still sort first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    arrived = [F.col((received or {}).get(f, f)) for f in fields]
    leaves = rows.select(
        tree.alias("tree"),
        F.col(ident).alias("id"),
        F.monotonically_increasing_id().alias("row"),
        leaf_digest(map(F.col, fields)).alias("digest"),
        leaf_digest(arrived).alias("received") if received else F.lit(None).cast("binary").alias("received"),
    )
    leaves = materialize(spark, leaves, "manifest_leaves")
    order = [F.col("id").asc_nulls_first(), F.col("digest"), F.col("row")]
    leaves = materialize(spark, positions(leaves, "tree", order), "manifest_leaves")
    levels, subroots = _grow(leaves.select("tree", "position", "size", "digest"), width)

    subroots = materialize(spark, subroots, "manifest_subroots")
    ranked = positions(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "tree", [F.col("name")])
    ranked = materialize(spark, ranked, "manifest_subroots")
    upper, root = _grow(ranked.drop("name"), width)
    up = _walk_down(upper, root.withColumn("path", F.array().cast("array<struct<left:binary,right:binary>>")), width)
    above = ranked.select("position", F.col("name").alias("tree")).join(up.select("position", "path"), "position")
    tops = materialize(spark, subroots.join(above, "tree"), "manifest_subroots")

    last = root.first()
    siblings = F.array_join(F.transform("path", lambda step: text_of(F.concat(step["left"], step["right"]))), "")
    out = leaves.join(_walk_down(levels, tops, width), ["tree", "position"]).select(
        F.col("id").alias(ident),
        text_of(F.col("digest")).alias("leaf"),
        text_of(F.col("top")).alias("subroot"),
        text_of(F.lit(bytes(last["digest"]) if last else b"")).alias("root"),
        F.sha2(siblings, 256).alias("proof_sha256"),
        text_of(fold(F.coalesce("received", "digest"), F.col("path"))).alias("folded_root"),
    )
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))
