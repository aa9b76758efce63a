"""Log-probability of texts under a smoothed bigram model of the corpus, read as a backoff automaton.

The automaton's root holds the words, smoothed by adding one; every word is also a state. A state has an arc
for each word that followed it in training, and a failure arc to the root for all others. A text is read from
left to right, one arc a word, and the logarithms of the arcs' weights add up.

The counts are of the whole corpus and as large as it, so no task and no broadcast holds them. Documents are
dealt into blocks of bounded size. A block sends its distinct words and pairs, once each and packed, to the
tasks that add up their counts, and gets back the corpus counts of just these, in the same order.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import tables
from ledgerline.llm.words import find_words, mix, pieces
from ledgerline.plans.month import materialize

BLOCK_ROWS = 1000
#: Weight of the failure arc, as so many further occurrences of a state.
BACKOFF = 50.0
_END, _START = np.uint64(1), np.uint64(2)
#: Pairs are told apart by 48 bits, which saves a third of what is sent; words by all 64.
_PAIR_BITS = 48

COUNTED = "block long, kind int, bucket int, keys binary, counts binary, size int"
TOTALLED = "block long, kind int, bucket int, counts binary, size int, tokens long, words long"


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as byte planes, so that the zero bytes of small ones compress to nothing."""
    return values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes, size: int) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, size).T).view(np.uint64)[:, 0]


def events(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all tokens (the words of each text and one end) and of each with the one before; tokens per text."""
    parts = [find_words(data, at) for _, data, at in pieces(pa.table([texts], names=["text"]).combine_chunks().to_batches()[0])]
    n = np.concatenate([part.counts for part in parts]) + 1
    last = np.cumsum(n) - 1
    tokens = np.full(int(n.sum()), _END, np.uint64)
    inner = np.ones(len(tokens), bool)
    inner[last] = False
    tokens[inner] = np.concatenate([part.hashes for part in parts])
    del parts
    before = np.concatenate([[_START], tokens[:-1]]).astype(np.uint64)
    before[last - n + 1] = _START
    return tokens, mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens) >> np.uint64(64 - _PAIR_BITS), n


def _buckets(keys: np.ndarray, kind: int, buckets: int) -> np.ndarray:
    """Where each bucket of sorted keys begins; a bucket is an equal share of the key range."""
    top = keys >> np.uint64((_PAIR_BITS if kind else 64) - 24)
    return np.searchsorted(top, (np.arange(buckets + 1, dtype=np.uint64) << np.uint64(24)) // np.uint64(buckets))


def _count(table: pa.Table, buckets: int) -> pa.Table:
    """A block's distinct words (kind 0) and pairs (kind 1) with their counts in its training texts."""
    words, pairs, n = events(table.column("text"))
    training = np.repeat(table.column("training").to_numpy(), n)
    rows = []
    for kind, keys in enumerate((words, pairs)):
        found, place = np.unique(keys, return_inverse=True)
        counts = np.bincount(place, weights=training, minlength=len(found)).astype(np.uint64)
        at = _buckets(found, kind, buckets)
        for k, (a, b) in enumerate(zip(at[:-1], at[1:])):
            if b > a:
                rows.append((table.column("block")[0].as_py(), kind, k, pack(np.diff(found[a:b], prepend=np.uint64(0))), pack(counts[a:b]), int(b - a)))
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.int32()]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=["block", "kind", "bucket", "keys", "counts", "size"])


def _total(table: pa.Table) -> pa.Table:
    """Add up one bucket's counts over all blocks and answer each block in the order of its keys."""
    sizes = table.column("size").to_pylist()
    keys = np.concatenate([np.cumsum(unpack(k.as_py(), n), dtype=np.uint64) for k, n in zip(table.column("keys"), sizes)])
    counts = np.concatenate([unpack(c.as_py(), n) for c, n in zip(table.column("counts"), sizes)])
    found, place = np.unique(keys, return_inverse=True)
    total = np.bincount(place, weights=counts, minlength=len(found)).astype(np.uint64)
    answers = [pack(x) for x in np.split(total[place], np.cumsum(sizes)[:-1])]
    words = table.column("kind")[0].as_py() == 0
    first = np.arange(len(sizes)) == 0
    sums = [pa.array(np.where(first & words, int(x), 0).astype(np.int64)) for x in (total.sum(), (total > 0).sum())]
    return pa.table([table.column("block"), table.column("kind"), table.column("bucket"), pa.array(answers, pa.binary()), table.column("size"), *sums], names=["block", "kind", "bucket", "counts", "size", "tokens", "words"])


def _read(docs: pa.Table, answers: pa.Table, tokens: int, words: int, backoff: float) -> pa.Table:
    """Run a block's texts through the automaton."""
    keys, pairs, n = events(docs.column("text"))
    order = sorted(zip(*(answers.column(c).to_pylist() for c in ("kind", "bucket", "counts", "size"))), key=lambda r: r[:2])
    corpus = []
    for kind, own in enumerate((keys, pairs)):
        counts = np.concatenate([unpack(c, size) for k, _, c, size in order if k == kind])
        corpus.append(counts[np.unique(own, return_inverse=True)[1]].astype(float))
    count, together = corpus
    first = np.cumsum(n) - n
    texts = count[first + n - 1][0]  # every training text has one end, and one start
    state = np.concatenate([[texts], count[:-1]])
    state[first] = texts
    root = (count + 1) / (tokens + words + 1)
    arc = (together + backoff * root) / (state + backoff)
    failure = backoff / (state + backoff)
    weight = np.where(together > 0, arc, failure * root)
    add = partial(np.add.reduceat, indices=first)
    out = docs.drop_columns(["block", "text", "training"])
    for name, column in (("n_tokens", n.astype(np.int64)), ("n_known", add((count > 0).astype(np.int64))), ("train_tokens", np.full(len(n), tokens, np.int64)), ("base_score", add(np.log10(root))), ("score", add(np.log10(weight)))):
        out = out.append_column(name, pa.array(column))
    return out


def score_texts(docs: DataFrame, training: Column, text: str = "text", keep: tuple[str, ...] = ("doc_id",), backoff: float = BACKOFF) -> DataFrame:
    """Learn a model from the rows that ``training`` picks, and score every row by it.

    Words are cut at white space, with A-Z as a-z; every text ends with an end token, so an empty or null text
    is that token alone. Returns the ``keep`` columns with ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (by words alone) and ``score``, both as log10. An empty table gives an
    empty result; without training rows all words are new.
    """
    spark = docs.sparkSession
    blocks = max(1, -(-docs.count() // BLOCK_ROWS))
    buckets = max(4, blocks // 3)
    block = F.pmod(F.xxhash64(*keep, F.length(text), F.substr(F.col(text), F.lit(1), F.lit(200))), F.lit(blocks))
    rows = docs.select(*keep, F.col(text).alias("text"), F.coalesce(training, F.lit(False)).cast("double").alias("training"), block.alias("block"))

    def count(table: pa.Table) -> pa.Table:
        return _count(table, buckets)

    counted = rows.select("block", "text", "training").groupBy("block").applyInArrow(count, COUNTED)
    totalled = materialize(spark, counted.groupBy("kind", "bucket").applyInArrow(_total, TOTALLED), "model_counts")
    tokens, words = totalled.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    schema = ", ".join([*(f"`{c}` {t}" for c, t in docs.select(*keep).dtypes), "n_tokens long, n_known long, train_tokens long, base_score double, score double"])

    def read(texts: pa.Table, answers: pa.Table) -> pa.Table:
        return _read(texts, answers, tokens, words, backoff)

    return rows.groupBy("block").cogroup(totalled.groupBy("block")).applyInArrow(read, schema)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents by a model of those outside the held-out seventh."""
    docs = tables.read(spark, root, "documents").withColumn("held_out", tables.fold("doc_id", 7) == 2)
    return score_texts(docs, ~F.col("held_out"), keep=("doc_id", "held_out"))
