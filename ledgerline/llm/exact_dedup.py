"""Exact duplicates by full text, found in compressed radix tries.

Two passes, neither of which needs the copies of one text in one place:

1. Each task puts its own texts into a trie. Of equal texts one row goes on with the text; the others only
   name that row. A text that fills a third of the table so leaves one text per task.
2. The texts that went on are partitioned by length and content hash, sorted by both, and inserted into one
   trie per task. Its terminal nodes hold the row to keep. As the input is sorted, every subtree but the
   newest is complete; when the trie holds more than ``held_bytes`` of text, complete subtrees are written
   out and dropped, while Spark's sort spills what is still to come.

Hashes only place a text; equality is always decided on all its bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import tables
from ledgerline.llm.words import pieces
from ledgerline.plans.month import materialize

HELD_BYTES = 16 << 20
WRITTEN_BYTES = 4 << 20
_LAST = (1 << 63) - 1


class Leaf:
    """A terminal node: one full text with its smallest identifier and the rows that have it."""

    __slots__ = ("key", "owner", "rows", "size")

    def __init__(self, key: bytes):
        self.key, self.owner, self.rows, self.size = key, (_LAST, _LAST), [], 0

    def add(self, owner: tuple[int, int], row, size: int) -> None:
        self.owner = min(self.owner, owner)
        self.rows.append(row)
        self.size += size


class Fork:
    """An inner node: the first byte position where the texts below differ, and a child for each byte there."""

    __slots__ = ("at", "children")

    def __init__(self, at: int, children: dict):
        self.at, self.children = at, children


def first_difference(a: bytes, b: bytes) -> int:
    """The first position where two byte strings differ; their common length if one begins the other."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class Trie:
    """A radix trie with compressed edges over whole byte strings."""

    def __init__(self) -> None:
        self.root: Leaf | Fork | None = None
        self.held = 0

    @staticmethod
    def _byte(key: bytes, at: int) -> int:
        return key[at] if at < len(key) else -1

    def leaf(self, key: bytes) -> Leaf:
        """The terminal node of ``key``, made if it is new."""
        node = self.root
        while isinstance(node, Fork):
            node = node.children.get(self._byte(key, node.at)) or next(iter(node.children.values()))
        if node is not None and node.key == key:
            return node
        new = Leaf(key)
        self.held += len(key)
        if node is None:
            self.root = new
            return new
        at = first_difference(key, node.key)
        above, node = None, self.root
        while isinstance(node, Fork) and node.at < at:
            above, node = node, node.children[self._byte(key, node.at)]
        if isinstance(node, Fork) and node.at == at:
            node.children[self._byte(key, at)] = new
            return new
        known = node
        while isinstance(known, Fork):
            known = next(iter(known.children.values()))
        fork = Fork(at, {self._byte(known.key, at): node, self._byte(key, at): new})
        if above is None:
            self.root = fork
        else:
            above.children[self._byte(key, above.at)] = fork
        return new

    def take(self) -> Iterator[Leaf]:
        """Every terminal node; the trie is empty afterwards."""
        left, self.root, self.held = [self.root] if self.root else [], None, 0
        while left:
            node = left.pop()
            if isinstance(node, Fork):
                left += node.children.values()
            else:
                yield node


LOCAL = "order long, id long, row long, rep long, length long, digest binary, text binary, size long"
_LOCAL = pa.schema([("order", pa.int64()), ("id", pa.int64()), ("row", pa.int64()), ("rep", pa.int64()), ("length", pa.int64()), ("digest", pa.binary()), ("text", pa.binary()), ("size", pa.int64())])


def _written(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _within_task(batches: Iterator[pa.RecordBatch], held_bytes: int) -> Iterator[pa.RecordBatch]:
    """Group a task's own equal texts; the first row of each group carries the text."""

    def groups():
        out, size = [], 0
        for leaf in trie.take():
            rep = leaf.owner[1]
            digest = hashlib.sha256(leaf.key).digest()
            for order, ident, row in leaf.rows:
                if row == rep:
                    out.append((order, ident, row, rep, len(leaf.key), digest, leaf.key, leaf.size))
                else:
                    out.append((order, ident, row, rep, None, None, None, None))
            size += len(leaf.key)
            if size > WRITTEN_BYTES:
                yield _written(out, _LOCAL)
                out, size = [], 0
        yield _written(out, _LOCAL)

    trie, rows = Trie(), 0
    for batch in batches:
        # Only a small part of a batch is held a second time, as the keys of its texts.
        for part, data, at in pieces(batch):
            lowered, ends = data.tobytes().lower(), at.tolist()
            ids = zip(*(part.column(c).to_pylist() for c in ("order", "id", "row")))
            for (order, ident, row), start, end in zip(ids, ends[:-1], ends[1:]):
                trie.leaf(lowered[start:end]).add((order, row), (order, ident, row), 1)
                rows += 1
            if trie.held > held_bytes or rows >= 100_000:
                yield from groups()
                rows = 0
    yield from groups()


OWNERS = "rep long, keep_row long, keep_order long, group_size long, text_sha256 string"
_OWNERS = pa.schema([("rep", pa.int64()), ("keep_row", pa.int64()), ("keep_order", pa.int64()), ("group_size", pa.int64()), ("text_sha256", pa.string())])


def _across_tasks(batches: Iterator[pa.RecordBatch], held_bytes: int) -> Iterator[pa.RecordBatch]:
    """Insert sorted texts; name for each the row to keep and how many rows have the text."""

    def done(leaves):
        return _written([(rep, leaf.owner[1], leaf.owner[0], leaf.size, leaf.key[8:40].hex()) for leaf in leaves for rep in leaf.rows], _OWNERS)

    trie = Trie()
    for batch in batches:
        for order, row, length, digest, text, size in zip(*(batch.column(c).to_pylist() for c in ("order", "row", "length", "digest", "text", "size"))):
            key = length.to_bytes(8, "big") + digest + text
            if trie.held > held_bytes:
                leaves = list(trie.take())
                yield done(leaf for leaf in leaves if leaf.key[:40] != key[:40])
                for old in leaves:
                    if old.key[:40] == key[:40]:
                        same = trie.leaf(old.key)
                        same.owner, same.rows, same.size = old.owner, old.rows, old.size
            trie.leaf(key).add((order, row), row, size)
    yield done(trie.take())


def exact_duplicates(docs: DataFrame, ident: str = "doc_id", text: str = "text", keep: str = "smallest", held_bytes: int = HELD_BYTES) -> DataFrame:
    """For each row, which row of those with an equal text stays.

    Texts are equal when they are the same after A-Z became a-z; a null text is an empty one, and all empty
    texts are equal. ``keep`` says whether the smallest or the largest id stays; a null id stays only among
    null ids, and of rows that repeat an id one stays. Ids are whole numbers.

    Returns one row per input row: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the
    text as compared). An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    number = F.col(ident).cast("long")
    order = F.coalesce(number if keep == "smallest" else F.bitwise_not(number), F.lit(_LAST))
    rows = docs.select(order.alias("order"), number.alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    local = materialize(docs.sparkSession, rows.mapInArrow(partial(_within_task, held_bytes=held_bytes), LOCAL), "exact_texts")
    owners = (
        local.where(F.col("text").isNotNull())
        .repartition("length", "digest")
        .sortWithinPartitions("length", "digest")
        .select("order", "row", "length", "digest", "text", "size")
        .mapInArrow(partial(_across_tasks, held_bytes=held_bytes), OWNERS)
    )
    kept_id = F.col("keep_order") if keep == "smallest" else F.bitwise_not("keep_order")
    return local.select("id", "row", "rep").join(owners, "rep").select(
        F.col("id").alias(ident),
        F.when(F.col("keep_order") != _LAST, kept_id).alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies over all documents; of equal texts the newest document, with the largest id, stays."""
    return exact_duplicates(tables.read(spark, root, "documents"), keep="largest")
