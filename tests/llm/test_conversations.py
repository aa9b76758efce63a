"""Chat formatting: exact round trips, and branches of reply trees against a plain walk."""

import hashlib
import random

from ledgerline.llm.conversations import chosen_paths, digests, format_paths, format_turns, read_back


def test_round_trip_of_control_strings(spark):
    # Made-up turns that try to look like the format itself.
    pick = random.Random(4)
    parts = ["<|im_end|>", "<|im_start|>assistant\nok", "<\\|im_end|>", "<\\\\|", "<|line|>", "<", "|", "\\", "\n", "é", "😀", "$1", "text", ""]
    rows = [(c, t, pick.choice(["user", "assistant", "odd\nrole", "<|x", None]), pick.choice([None, "".join(pick.choices(parts, k=pick.randrange(6)))])) for c in range(-3, 40) for t in range(pick.randrange(1, 7))]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    found = {r.conv_id: r for r in digests(format_turns(table)).collect()}
    for c in range(-3, 40):
        turns = [(r or "", t or "") for k, _, r, t in sorted((x for x in rows if x[0] == c), key=lambda x: x[1])]
        learned = "".join(t for r, t in turns if r == "assistant")
        assert found[c].n_turns == len(turns)
        assert found[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (found[c].loss_chars, found[c].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_best_branches_of_trees(spark):
    pick = random.Random(11)
    rows, expected = [], set()
    for tree in range(25):
        size = pick.randrange(1, 25)
        parent = {n: pick.choice([n - 1, pick.randrange(n)]) if n else None for n in range(size)}
        score = {n: pick.random() for n in range(size)}
        paths = []
        for leaf in set(parent) - set(parent.values()):
            path = [leaf]
            while parent[path[-1]] is not None:
                path.append(parent[path[-1]])
            paths.append((-sum(score[n] for n in path) / len(path), leaf, path[::-1]))
        expected |= {(tree, leaf, tuple(f"m{n}" for n in path)) for _, leaf, path in sorted(paths)[:2]}
        rows += [(tree, n, parent[n], "user", f"m{n}", score[n]) for n in range(size)]
    table = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double").repartition(3)
    found = format_paths(chosen_paths(table, branches=2))
    assert {(r.tree, r.leaf, tuple(t.text for t in r.turns)) for r in found.withColumn("turns", read_back(found.formatted)).collect()} == expected


def test_odd_tables(spark):
    schema = "conv_id long, turn long, role string, text string, node string, tree int"
    assert digests(format_turns(spark.createDataFrame([], schema))).count() == 0
    rows = [(1, 0, "user", "a", None, None), (1, 0, "user", "a", None, None), (None, None, None, None, None, None)]
    assert {r.conv_id: r.n_turns for r in digests(format_turns(spark.createDataFrame(rows, schema))).collect()} == {1: 2, None: 1}
    ring = spark.createDataFrame([(1, 1, 2, "user", "a", 1.0), (1, 2, 1, "user", "b", 1.0), (2, 1, 9, "user", "c", None)], "tree long, node long, parent long, role string, text string, score double")
    assert [r.text for r in chosen_paths(ring).collect()] == ["c"]
