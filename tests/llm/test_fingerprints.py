"""Fingerprints equal those of a plain loop, use built-in functions only, and miss no passage that is long enough."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from ledgerline.llm.fingerprints import WIDTH, WINDOW, fingerprint, fingerprints, hashes, likeness, places

UNSPACED = "฀-႟ក-៿⺀-\U0010ffff"


def by_loop(text: str | None) -> str:
    words = re.findall(rf"[^ \t\n\x0b\f\r{UNSPACED}]+|[{UNSPACED}]", (text or "").lower())
    each = [xxhash.xxh64(w.encode(), seed=42).intdigest() for w in words]
    each += [0] * (WIDTH - len(each) if each else 0)
    runs = []
    for i in range(len(each) - WIDTH + 1):
        value = 0
        for h in each[i : i + WIDTH]:
            value = (value << 1 ^ h) % (1 << 64)
        runs.append(value >> 33)
    kept = []
    for a in range(max(len(runs) - WINDOW + 1, min(len(runs), 1))):
        window = range(a, min(a + WINDOW, len(runs)))
        best = min(window, key=lambda i: (runs[i], -i))
        kept += [best] if best not in kept[-1:] else []
    return " ".join(f"{runs[i]:x}@{i:x}" for i in kept)


def texts() -> list[str | None]:
    draw = random.Random(5)
    some = [" ".join(draw.choice("ab cd Ef gh ij kl".split()) for _ in range(n)) for n in (1, 3, 4, 5, 6, 9, 10, 11, 40, 300)]
    return [None, "", "  \n ", "a " * 50, "漢字かな交じり文 with words", "x" * 50_000, " ".join(map(str, range(20_000))), *some, some[-1]]


def test_equals_a_plain_loop(spark):
    rows = spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string").withColumn("fingerprint", F.lit("of the caller"))
    found = fingerprints(rows)
    assert "Python" not in found._jdf.queryExecution().toString() and "Arrow" not in found._jdf.queryExecution().toString()
    assert {r.doc_id: r.fingerprint for r in found.collect()} == {i: by_loop(t) for i, t in enumerate(texts())}
    assert fingerprints(rows.limit(0)).count() == 0


def test_a_long_passage_is_always_found(spark):
    draw = random.Random(7)
    pairs = []
    for n in range(200):
        shared = [f"s{draw.random()}" for _ in range(WIDTH + WINDOW - 1)]
        a, b = ([f"{side}{draw.random()}" for _ in range(draw.randrange(30))] for side in "ab")
        cut, other = draw.randrange(len(a) + 1), draw.randrange(len(b) + 1)
        pairs.append((" ".join(a[:cut] + shared + a[cut:]), " ".join(b[:other] + shared + b[other:]), cut - other))
    rows = spark.createDataFrame(pairs, "a string, b string, moved int").select("moved", *[fingerprint(F.col(c)).alias(c) for c in "ab"])
    rows = rows.select("moved", *[hashes(F.col(c)).alias(c) for c in "ab"], places(F.col("a")).alias("at_a"), places(F.col("b")).alias("at_b"))
    for row in rows.collect():
        both = set(row.a) & set(row.b)
        assert both
        assert all(row.at_a[row.a.index(h)] - row.at_b[row.b.index(h)] == row.moved for h in both)


def test_likeness(spark):
    cases = [([1, 2, 3], [2, 3, 4], 0.5), ([1], [1], 1.0), ([1], [], 0.0), ([], [], 1.0)]
    rows = spark.createDataFrame(cases, "a array<int>, b array<int>, expected double")
    assert all(r[0] == r[1] for r in rows.select("expected", likeness(F.col("a"), F.col("b"))).collect())
