"""The manifest equals one built by a plain loop, for binary and wider trees and for odd rows."""

from __future__ import annotations

import hashlib

import pytest

from ledgerline.llm.manifest import manifest

FIELDS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, arrived string, leaf string, size long"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str], width: int) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The last node, and for each first node the siblings to its left and right on every level."""
    ways = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + width, len(nodes))) for a in range(0, len(nodes), width)]
        for run in runs:
            for i in run:
                for first in below[i]:
                    ways[first].append(([nodes[k] for k in run if k < i], [nodes[k] for k in run if k > i]))
        below = [[first for i in run for first in below[i]] for run in runs]
        nodes = [sha(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], ways


def by_loop(rows: list[tuple], width: int) -> list[tuple]:
    groups: dict = {}
    for doc_id, source, text, arrived in rows:
        groups.setdefault(source, []).append((doc_id, leaf(doc_id, source, text), leaf(doc_id, source, arrived)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, bytes.fromhex(r[1])))
        trees[name] = climb([r[1] for r in groups[name]], width)
    root, upper = climb([trees[name][0] for name in names], width)
    out = []
    for name, above in zip(names, upper):
        for (doc_id, own, received), way in zip(groups[name], trees[name][1]):
            node = received
            for left, right in way + above:
                node = sha(*left, node, *right)
            proof = sha(*(d for left, right in way + above for d in left + right))
            out.append((doc_id, own, trees[name][0], root, proof, node, node == root))
    return sorted(out, key=repr)


def found(spark, rows: list[tuple], width: int) -> list[tuple]:
    table = spark.createDataFrame([(*r, "of the caller", -1) for r in rows], SCHEMA)
    return sorted((tuple(r) for r in manifest(table, "doc_id", "source", FIELDS, {"text": "arrived"}, width).collect()), key=repr)


@pytest.mark.parametrize("width", [2, 3, 5])
def test_equals_a_plain_loop(spark, width):
    long = "Ein langer Text.\n" * 20_000
    rows = [(i * 7 % 101, "hot", f"line {i}\nend", f"line {i}end" if i % 2 else f"line {i}\nend") for i in range(60)]
    rows += [(200 + i, f"s{i}", "", "") for i in range(11)] + [(300, None, "a", "a"), (301, "", None, None), (302, "é", long, long)]
    assert found(spark, rows, width) == by_loop(rows, width)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a", "x", "x")] * 4 + [(None, "a", "y", "z"), (None, None, None, None), (1, "a", "other", "other")]
    assert found(spark, rows, 3) == by_loop(rows, 3)


def test_one_row_is_its_own_root_and_no_rows_give_none(spark):
    (row,) = found(spark, [(1, "a", "x", "x")], 3)
    assert row[1] == row[2] == row[3] == leaf(1, "a", "x") and row[4] == sha() and row[6]
    assert found(spark, [], 3) == []
