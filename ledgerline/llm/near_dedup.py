"""Near-duplicate documents by a multi-index Hamming join over MinHash signatures.

A signature has ``CHUNKS * SYMBOLS`` MinHash symbols. Two signatures that differ in fewer than
``2 * CHUNKS`` symbols differ, by the pigeonhole principle, in at most one symbol of some chunk. So every
chunk is indexed once for each symbol left out, and all pairs under that distance meet under some key.
(A pair of Jaccard similarity 0.8 misses every key with a chance of about one in a million.) Every link is
then confirmed on the full shingle sets of the whole texts.

Equal shingle sets are one node from the start. Within a key, pairs are not spelled out:

1. every document is compared with the smallest id of its keys, the one it shares most keys with;
2. what this links becomes a component; only keys that still hold documents of different components are
   looked at again, and there only pairs across components that can still be similar: the number of bits in
   which two parity sketches differ is never above the number of runs that only one of the sets has.

So a group of n near copies costs n comparisons, and a link that joins two components is never passed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import tables
from ledgerline.llm.components import connect
from ledgerline.llm.words import find_words, mix, pieces, shingles
from ledgerline.plans.month import materialize

CHUNKS, SYMBOLS = 10, 5
#: Of 64 signature bits, a pair at similarity 0.8 differs in 6.4 on average, and in more than 20 once in a million.
BIT_DISTANCE = 20
#: 64-bit words of a parity sketch. Sets of up to some 1,500 runs are told apart well; of larger ones more pairs are confirmed in full.
PARITY_WORDS = 16
_draw = np.random.default_rng(7)
_FACTORS = _draw.integers(0, 1 << 31, 64, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _draw.integers(0, 1 << 32, 64, dtype=np.uint32)

SKETCH = "id long, n_shingles long, set_low long, set_high long, bits long, parity array<long>, keys array<long>"


def shingle_sets(data: np.ndarray, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, one after the other, and how many each has."""
    runs, first = shingles(find_words(data, at), width)
    sets = [np.unique(runs[a:b]) for a, b in zip(first[:-1], first[1:])]
    return np.concatenate(sets) if sets else runs, np.array([len(s) for s in sets], np.int64)


def signature_keys(symbols: np.ndarray) -> np.ndarray:
    """Index keys of signatures (documents x symbols): each chunk with each of its symbols left out."""
    chunks = symbols[:, : CHUNKS * SYMBOLS].reshape(-1, CHUNKS, SYMBOLS).astype(np.uint64)
    place = np.arange(1, CHUNKS * SYMBOLS + 1, dtype=np.uint64).reshape(CHUNKS, SYMBOLS)
    keys = []
    for left_out in range(SYMBOLS):
        key = np.broadcast_to(mix(place[:, left_out]), chunks.shape[:2])
        for k in range(SYMBOLS):
            if k != left_out:
                key = mix(key + chunks[:, :, k])
        keys.append(key)
    return np.concatenate(keys, axis=1)


def parity_sketches(sets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One row of ``PARITY_WORDS`` words for each set, in which every member has flipped one bit."""
    words = np.zeros(len(sizes) * PARITY_WORDS, np.uint64)
    spread = mix(sets ^ np.uint64(0x2545F4914F6CDD1D))
    word = np.repeat(np.arange(len(sizes)) * PARITY_WORDS, sizes) + (spread % np.uint64(PARITY_WORDS)).astype(np.int64)
    np.bitwise_xor.at(words, word, np.uint64(1) << (spread >> np.uint64(58)))
    return words.reshape(-1, PARITY_WORDS)


def _lists(rows: np.ndarray) -> pa.ListArray:
    """A table of 64-bit values as one list for each row."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.view(np.int64).ravel()))


def _sketches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, at in pieces(batch):
            sets, sizes = shingle_sets(data, at, width)
            full = np.flatnonzero(sizes)
            begins = (np.cumsum(sizes) - sizes)[full]
            symbols = np.zeros((len(sizes), 64), np.uint32)
            low = np.zeros(len(sizes), np.uint64)
            high = np.zeros(len(sizes), np.uint64)
            if len(full):
                short = (sets >> np.uint64(32)).astype(np.uint32)
                for k in range(64):
                    symbols[full, k] = np.minimum.reduceat(short * _FACTORS[k] + _SHIFTS[k], begins)
                low[full] = np.add.reduceat(mix(sets), begins)
                high[full] = np.add.reduceat(mix(sets ^ np.uint64(0x5851F42D4C957F2D)), begins)
            # The lowest bits of a minimum are as good as random; the highest are mostly zero.
            bits = np.packbits(((symbols * np.uint32(0x9E3779B1)) >> np.uint32(31)).astype(np.uint8), axis=1).view(np.int64)[:, 0]
            columns = {
                "id": part.column("id"),
                "n_shingles": pa.array(sizes),
                "set_low": pa.array(low.view(np.int64)),
                "set_high": pa.array(high.view(np.int64)),
                "bits": pa.array(bits),
                "parity": _lists(parity_sketches(sets, sizes)),
                "keys": _lists(signature_keys(symbols)),
            }
            yield pa.record_batch(columns)


def _confirmed(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose full shingle sets are similar enough."""

    def sets_of(batch: pa.RecordBatch, text: str) -> Iterator[np.ndarray]:
        for _, data, at in pieces(batch, text):
            sets, sizes = shingle_sets(data, at, width)
            yield from np.split(sets, np.cumsum(sizes)[:-1])

    for batch in batches:
        good = []
        for a, b in zip(sets_of(batch, "text_a"), sets_of(batch, "text_b")):
            common = len(np.intersect1d(a, b, assume_unique=True))
            good.append(100 * common >= percent * (len(a) + len(b) - common))
        yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))


def _links(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of ids that the whole texts confirm."""
    for name in ("b", "a"):
        pairs = pairs.join(texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}")), name)
    confirm = partial(_confirmed, width=width, percent=percent)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long")


def _can_be_linked(percent: int) -> Column:
    """Whether the sketches of two sets allow enough common runs.

    At ``percent`` similarity, sets of m and n runs differ in at most (m + n) * (100 - percent) / (100 + percent).
    """
    differing = sum((F.bit_count(F.col(f"p{k}").bitwiseXOR(F.col(f"q{k}"))) for k in range(PARITY_WORDS)), F.lit(0))
    near = F.bit_count(F.col("bits").bitwiseXOR(F.col("bits_b"))) <= BIT_DISTANCE
    return near & (differing * (100 + percent) <= (F.col("n_shingles") + F.col("n_b")) * (100 - percent))


def near_duplicates(docs: DataFrame, ident: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose word shingles overlap.

    Words are cut at white space, with A-Z as a-z. A document's set has its distinct runs of ``width`` words;
    a shorter text is one run. Two documents are linked when their common runs are at least ``percent`` of all
    their runs, and a component holds what links connect. Documents without words are linked with nothing.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the smallest id in the component)
    and ``kept``, true for that smallest one. Rows that repeat an id count as one document with several texts.
    A null id is in no component and is kept. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(ident).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = materialize(spark, rows.mapInArrow(partial(_sketches, width=width), SKETCH), "near_sketches")
    nodes = sketches.where("n_shingles > 0 AND id IS NOT NULL").groupBy("set_low", "set_high")
    same = [F.first(name).alias(name) for name in ("n_shingles", "bits", "parity", "keys")]
    nodes = materialize(spark, nodes.agg(F.min("id").alias("id"), *same), "near_nodes")

    index = nodes.select("id", F.explode("keys").alias("key"))
    shared = index.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("last")).where("least < last")
    shared = materialize(spark, shared.select("key", "least"), "near_keys")
    members = materialize(spark, index.join(shared, "key"), "near_members")
    texts = materialize(spark, rows.join(members.select("id").distinct(), "id", "left_semi"), "near_texts")

    met = members.where("id > least").groupBy("id", "least").count()
    first = met.groupBy("id").agg(F.max_by("least", F.struct("count", -F.col("least"))).alias("b")).withColumnRenamed("id", "a")
    first = materialize(spark, first.select("a", "b"), "near_first_pairs")
    links = materialize(spark, _links(first, texts, width, percent), "near_links")
    labels = connect(links)

    members = members.join(labels, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    members = materialize(spark, members, "near_members")
    mixed = members.groupBy("key").agg(F.min("component").alias("c"), F.max("component").alias("d")).where("c < d").select("key")
    mixed = members.join(materialize(spark, mixed, "near_keys"), "key")
    parity = [F.col("parity")[k].alias(f"p{k}") for k in range(PARITY_WORDS)]
    mixed = materialize(spark, mixed.join(nodes.select("id", "n_shingles", "bits", *parity), "id"), "near_members")
    names = {"key": "key_b", "id": "b", "component": "component_b", "n_shingles": "n_b", "bits": "bits_b"} | {f"p{k}": f"q{k}" for k in range(PARITY_WORDS)}
    other = mixed.withColumnsRenamed(names)
    across = mixed.join(other, (F.col("key") == F.col("key_b")) & (F.col("component") < F.col("component_b")) & _can_be_linked(percent))
    across = across.select(F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b")).distinct().join(first, ["a", "b"], "left_anti")
    labels = connect(links.unionByName(_links(across, texts, width, percent)))

    found = sketches.select("id", "n_shingles", "set_low", "set_high").join(nodes.select("set_low", "set_high", F.col("id").alias("node")), ["set_low", "set_high"], "left")
    found = found.join(labels.withColumnRenamed("id", "node"), "node", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).otherwise(F.col("id"))
    return found.select(F.col("id").alias(ident), "n_shingles", F.when(F.col("id").isNotNull(), component).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col(ident) == F.col("component_id"), F.lit(True))
    )


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near copies over all documents, by runs of two words."""
    return near_duplicates(tables.read(spark, root, "documents"), width=2)
