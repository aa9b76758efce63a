"""Near duplicates against a comparison of every pair."""

import random
import re

import numpy as np
import pytest

from ledgerline.llm.components import connect
from ledgerline.llm.near_dedup import near_duplicates, parity_sketches


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def every_pair(rows, width):
    sets = {i: shingle_set(t, width) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return sorted((i, len(sets[i]), root(i), root(i) == i) for i in sets)


@pytest.mark.parametrize("width", [2, 5])
def test_equals_every_pair(spark, width):
    pick = random.Random(width)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t", "one", "One", "one two", "two one", "É é", "one two three four"]
    for _ in range(12):
        text = pick.choices(vocabulary, k=pick.choice([12, 40, 200]))
        for _ in range(14):  # a drifting series of versions: far ones are linked only through those between
            text = list(text)
            for _ in range(pick.choice([0, 1, 1, 2])):
                text[pick.randrange(len(text))] = pick.choice(vocabulary)
            texts.append(" ".join(text))
    pick.shuffle(texts)
    rows = list(enumerate(texts, start=-20))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), width=width)
    assert sorted(map(tuple, found.collect())) == every_pair(rows, width)


def test_odd_tables(spark):
    schema = "doc_id long, text string, node string, id int, component long, keys string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b", "x", 1, 2, "k"), (4, "a b", None, None, None, None), (4, "a b", None, None, None, None), (7, None, "", 0, 0, "")]
    found = sorted(map(tuple, near_duplicates(spark.createDataFrame(rows, schema)).collect()), key=repr)
    assert found == sorted([(None, 1, None, True), (4, 1, 4, True), (4, 1, 4, True), (7, 0, 7, True)], key=repr)


def test_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (901, 900), (5, 5)], "x long, y long").repartition(4)
    assert {tuple(r) for r in connect(chain).collect()} == {(i, 0) for i in range(301)} | {(900, 900), (901, 900)}


def test_parity_sketches_never_overstate_a_difference():
    draw = np.random.default_rng(1)
    runs = draw.integers(0, 1 << 63, 900, dtype=np.uint64)
    sets = [np.unique(draw.choice(runs, n)) for n in (0, 1, 5, 60, 400, 2000) for _ in range(4)]
    sketches = parity_sketches(np.concatenate(sets), np.array([len(s) for s in sets]))
    for a, one in zip(sets, sketches):
        for b, two in zip(sets, sketches):
            assert np.bitwise_count(one ^ two).sum() <= len(np.setxor1d(a, b))
