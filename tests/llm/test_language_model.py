"""Model scores against the same model worked out with dictionaries."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.language_model import BACKOFF, score_texts


def by_hand(rows):
    cut = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "\n"] for i, t, _ in rows}
    train = [cut[i] for i, _, training in rows if training]
    one = Counter(w for t in train for w in t)
    two = Counter(p for t in train for p in zip(["\t", *t], t))
    n, v = sum(one.values()), len(one)
    out = {}
    for i, tokens in cut.items():
        root = [(one[w] + 1) / (n + v + 1) for w in tokens]
        state = [len(train) if h == "\t" else one[h] for h in ["\t", *tokens[:-1]]]
        full = [(two[p] + BACKOFF * r) / (s + BACKOFF) for p, r, s in zip(zip(["\t", *tokens], tokens), root, state)]
        out[i] = (len(tokens), sum(one[w] > 0 for w in tokens), n, sum(map(math.log10, root)), sum(map(math.log10, full)))
    return out


def test_equals_dictionaries(spark):
    pick = random.Random(6)
    words = ["the", "The", "é", "É", "cat", "sat", "x" * 3000, *(f"w{i}" for i in range(50))]
    rows = [(i, " ".join(pick.choices(words, k=pick.choice([0, 1, 5, 300]))), i % 7 != 2) for i in range(200)]
    rows += [(900, None, True), (901, "", False), (902, " \n ", True), (903, "the end", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, training boolean").repartition(5)
    expected = by_hand(rows)
    found = score_texts(docs, F.col("training")).collect()
    assert len(found) == len(rows)
    for row in found:
        assert tuple(row)[1:] == pytest.approx(expected[row.doc_id], rel=1e-9)


def test_odd_tables(spark):
    schema = "doc_id long, text string, block string, score int"
    assert score_texts(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    rows = [(1, "a b", "x", 1), (1, "a b", "x", 1), (None, None, None, None)]
    found = score_texts(spark.createDataFrame(rows, schema), F.lit(False)).collect()
    assert sorted(r.n_tokens for r in found) == [1, 3, 3] and all(r.n_known == 0 and r.base_score == 0 for r in found)
