"""Exact duplicates against a plain grouping of the texts."""

import hashlib
import random

import pytest

from ledgerline.llm.exact_dedup import Trie, exact_duplicates, first_difference


def expected(rows, keep):
    groups = {}
    for ident, text in rows:
        groups.setdefault((text or "").encode().lower(), []).append(ident)
    best = min if keep == "smallest" else max
    return sorted((i, best(g), len(g), i == best(g), hashlib.sha256(k).hexdigest()) for k, g in groups.items() for i in g)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
@pytest.mark.parametrize("held", [16, 1 << 20])
def test_equals_plain_grouping(spark, keep, held):
    pick = random.Random(3)
    texts = [None, "", " ", "Abc", "aBC", "abcd", "É", "é", "ab\0c", "x" * 50_000, "x" * 49_999 + "y", "X" * 50_000]
    rows = [(i, pick.choice(texts)) for i in range(-50, 150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    assert sorted(map(tuple, exact_duplicates(docs, keep=keep, held_bytes=held).collect())) == expected(rows, keep)


def test_odd_tables(spark):
    schema = "doc_id long, text string, row long, rep string, size int, id int"
    assert exact_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a", 5, "q", 1, 9), (1, "a", 5, "q", 1, 9), (None, "a", None, None, None, None), (None, "b", 0, "", 0, 0)]
    found = [tuple(r)[:4] for r in exact_duplicates(spark.createDataFrame(rows, schema)).collect()]
    assert sorted(found, key=repr) == sorted([(1, 1, 3, True), (1, 1, 3, False), (None, 1, 3, False), (None, None, 1, True)], key=repr)


def test_trie_keeps_every_string_apart():
    pick = random.Random(5)
    strings = {bytes(pick.choice(b"ab") for _ in range(pick.randrange(9))) for _ in range(400)}
    trie = Trie()
    for s in [*strings, *strings]:
        trie.leaf(s).add((len(s), 0), s, 1)
    leaves = list(trie.take())
    assert {x.key for x in leaves} == strings and all(x.size == 2 for x in leaves)
    assert first_difference(b"abc", b"abd") == 2 and first_difference(b"ab", b"abc") == 2
