"""Spelling variants equal those found by trying every edit."""

from __future__ import annotations

import random

import pytest

from ledgerline.llm.spellings import variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_loop(counts: dict[str, int]) -> list[tuple]:
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = [w for w in counts if one_edit(w, word)]
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best is not None and counts[best] >= 2 * n else None
    out = []
    for word, n in counts.items():
        root = word
        while forms[root] is not None:
            root = forms[root]
        out.append((word, n, len(near[word]), forms[word], counts.get(forms[word]), root))
    return sorted(out, key=repr)


def found(spark, rows, part=20_000):
    table = spark.createDataFrame([(*r, "of the caller") for r in rows], "word string, n long, form string")
    return sorted((tuple(r) for r in variants(table, part=part).select("word", "n", "n_near", "form", "form_n", "root").collect()), key=repr)


@pytest.mark.parametrize("part", [20_000, 40])
def test_equals_trying_every_pair(spark, part):
    draw = random.Random(3)
    counts = {"".join(draw.choice("abé𝄞") for _ in range(draw.randrange(9))): draw.choice([1, 1, 2, 5, 11, 40, 90]) for _ in range(700)}
    counts |= {"y" * 30_000: 1, "y" * 30_001: 2, "hello": 8, "helo": 4, "hallo": 8, "helio": 3}
    assert found(spark, list(counts.items()), part) == by_loop(counts)


def test_odd_rows(spark):
    assert found(spark, []) == []
    rows = [(None, 5), ("word", 2), ("word", 3), ("ward", None), ("", 1), ("a", 2)]
    assert found(spark, rows) == by_loop({"word": 5, "ward": 0, "": 1, "a": 2})
