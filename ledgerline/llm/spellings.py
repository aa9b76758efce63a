"""Spelling variants: words that differ by one inserted, deleted or replaced character, and the usual form of each.

Of two such words, the beginning or the end that they share is at least half as long as the longer one. Words are
therefore brought together by the first half and by the last half of their characters. What lies together is compared
in tiles: blocks of words as padded matrices of code points, every word of one block against every word of the other.
The lengths of the common beginning and the common end add up to the longer word's length less one exactly when one
edit parts the two.

A half that very many words share is dealt out as pairs of parts, so that no task holds more than two parts of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.month import materialize

PART = 20_000
BLOCK = 128
CELLS = 1 << 20

PAIRS = "word string, other string, other_n long"


def _aligned(words: list[str], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words' code points, one row each, from the left and from the right; what is left over is 0."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    row = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(codes)) - np.repeat(first, lengths)
    left, right = (np.zeros((int(lengths.max(initial=0)), len(words)), np.uint32) for _ in range(2))
    left[place, row] = codes
    right[np.repeat(lengths, lengths) - 1 - place, row] = codes
    return left, right


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many characters each word of one block shares with each of the other from the start on."""
    same = np.ones((a.shape[1], b.shape[1]), bool)
    count = np.zeros(same.shape, np.int32)
    for x, y in zip(a, b):
        same &= (x[:, None] == y[None, :]) & (x[:, None] != 0)
        if not same.any():
            break
        count += same
    return count


def _blocks(lengths: np.ndarray) -> list[tuple[int, int]]:
    """Runs of rows for one matrix each: ``BLOCK`` words, or fewer if they are very long."""
    out, start = [], 0
    while start < len(lengths):
        widest = np.maximum.accumulate(lengths[start : start + BLOCK]) * np.arange(1, len(lengths[start : start + BLOCK]) + 1)
        stop = start + max(1, int(np.searchsorted(widest, CELLS, side="right")))
        out.append((start, stop))
        start = stop
    return out


def _near(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """All pairs of words, both ways, that one edit parts, among rows sorted by what the words share."""
    words, counts = rows.column("word").to_pylist(), rows.column("n").to_numpy()
    longer, back, part = (rows.column(c).to_numpy() for c in ("longer", "back", "part"))
    shared = rows.column("shared").combine_chunks().dictionary_encode()
    group = shared.indices.to_numpy() if isinstance(shared, pa.DictionaryArray) else np.zeros(0, np.int32)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    blocks = _blocks(lengths)
    held = {}

    def matrices(k: int) -> tuple[np.ndarray, np.ndarray]:
        if k not in held:
            start, stop = blocks[k]
            held[k] = _aligned(words[start:stop], lengths[start:stop])
        return held[k]

    for k, (a, b) in enumerate(blocks):
        ones, twos = [], []
        for m in range(k, len(blocks)):
            c, d = blocks[m]
            if group[c] > group[b - 1]:
                break
            # A pair counts where its longer word has the length of the group, and in a split group between the two parts.
            due = (group[a:b, None] == group[None, c:d]) & (np.maximum(lengths[a:b, None], lengths[None, c:d]) == longer[a:b, None])
            due &= (part[a:b, None] != part[None, c:d]) | (part[a:b, None] < 0)
            if k == m:
                due = np.triu(due, 1)
            if not due.any():
                continue
            (left, right), (other_left, other_right) = matrices(k), matrices(m)
            ahead = _common(left, other_left)
            due &= ahead + _common(right, other_right) >= longer[a:b, None] - 1
            # Words that share both halves meet twice; the second time doesn't count.
            due &= ~back[a:b, None].astype(bool) | (ahead < longer[a:b, None] // 2)
            i, j = np.nonzero(due)
            ones.append(i + a)
            twos.append(j + c)
        held.pop(k, None)
        if ones:
            one, two = np.concatenate(ones), np.concatenate(twos)
            first, second = np.concatenate([one, two]), np.concatenate([two, one])
            names = rows.column("word").combine_chunks()
            yield pa.record_batch([names.take(pa.array(first)), names.take(pa.array(second)), pa.array(counts[second])], names=["word", "other", "other_n"])


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Work off sorted rows group by group; a group that goes on in the next batch waits for it."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        shared = batch.column("shared")
        last = shared[batch.num_rows - 1]
        start = shared.index(last).as_py()
        if start or (waiting and waiting[-1].column("shared")[0] != last):
            yield from _near(pa.Table.from_batches([*waiting, batch.slice(0, start)]))
            waiting = []
        waiting.append(batch.slice(start))
    if waiting:
        yield from _near(pa.Table.from_batches(waiting))


def near_words(words: DataFrame, part: int = PART) -> DataFrame:
    """Every pair of different words, both ways, that one edit parts, with the other word's ``n``."""
    length = F.length("word")
    shares = []
    for longer in (length, length + 1):
        half = F.floor(longer / 2).cast("int")
        ends = {False: F.substring("word", F.lit(1), half), True: F.substring("word", length - half + 1, half)}
        shares += [F.struct(longer.alias("longer"), F.lit(back).cast("int").alias("back"), end.alias("end")) for back, end in ends.items()]
    rows = words.select("word", "n", F.explode(F.array(*shares)).alias("s")).select("word", "n", "s.*")
    key = ["longer", "back", "end"]
    crowded = materialize(words.sparkSession, rows.groupBy(*key).count().where(F.col("count") > part), "crowded_halves")
    parts = F.coalesce(F.ceil(F.col("count") / part), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("word"), parts).cast("int")
    rows = rows.join(crowded, key, "left").select("word", "n", *key, own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    tile = F.concat_ws(":", "longer", "back", F.least("own", "other"), F.greatest("own", "other"), "end")
    # A word meets its own part in the tile of that part alone, and every other part in a tile of the two.
    rows = rows.select("word", "n", "longer", "back", F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")).alias("part"), tile.alias("shared"))
    return rows.repartition("shared").sortWithinPartitions("shared").mapInArrow(_tiles, PAIRS)


def _roots(forms: DataFrame) -> DataFrame:
    """For each word with a form, the last word that forms lead to. Every round doubles the steps taken."""
    found, moving = forms.select("word", F.col("form").alias("root")), True
    while moving:
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = found.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        found = materialize(forms.sparkSession, found, "spelling_roots")
        moving = not found.where("moved").isEmpty()
        found = found.drop("moved")
    return found


def variants(words: DataFrame, word: str = "word", n: str = "n", times: float = 2, part: int = PART) -> DataFrame:
    """For each different word its ``form``: the most frequent word one edit away, if it is ``times`` as frequent or more.

    Of equally frequent words the first in code-point order is taken. ``words`` has words with their counts; the counts
    of repeated rows are added up, and null words are left out. Returns ``word``, ``n``, ``n_near`` (words one edit
    away), ``form``, ``form_n`` and ``root``, where following the forms ends: the word itself if it has none.
    """
    spark = words.sparkSession
    rows = words.where(F.col(word).isNotNull()).groupBy(F.col(word).alias("word")).agg(F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("n"))
    rows = materialize(spark, rows, "spellings")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("other")))
    near = near_words(rows, part).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    out = rows.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.other")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n"),
    )
    out = materialize(spark, out, "spelling_forms")
    roots = _roots(out.where(F.col("form").isNotNull()))
    return out.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
