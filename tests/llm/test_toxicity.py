"""The toxicity grammar: composition, held-out labels and odd rows."""

import random

from pyspark.sql import functions as F

from ledgerline.llm.toxicity import AIM, GRAMMAR, NEGATE, REPORT, fit_toxicity, score_toxicity


def run(transducer, symbols):
    state, out = "", []
    for s in symbols:
        written, state = transducer.get((state, s), (s, state))
        out.append(written)
    return out


def test_composition_equals_one_after_the_other():
    pick = random.Random(9)
    for _ in range(300):
        symbols = pick.choices(["insult", "threat", "target", "negation", "report", "end"], k=8)
        assert run(GRAMMAR, symbols) == run(REPORT, run(NEGATE, run(AIM, symbols)))


def test_held_out_labels_and_clauses(spark):
    # Made-up texts: plain words, some with words that the labels mark as insults.
    pick = random.Random(3)
    plain = [f"word{i}" for i in range(80)]
    rows = []
    for i in range(900):
        words = pick.choices(plain, k=pick.choice([5, 60, 500]))
        toxic = int(pick.random() < 0.2)
        if toxic:
            words[pick.randrange(len(words))] = pick.choice(["Blurgh", "snarfel" + pick.choice("abcdefgh") * 3])
        rows.append((i, " ".join(words), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table, table.where("doc_id % 3 > 0").select("doc_id", "toxic"))
    odd = spark.createDataFrame([(1000, None, None), (1001, "", None), (1002, "You idiot.", None), (1003, "He said you idiot.", None), (1004, "He said. You idiot.", None)], table.schema)
    score = {r.doc_id: r.score for r in score_toxicity(table.union(odd), model).collect()}
    held_out = [r for r in rows if r[0] % 3 == 0]
    assert all((score[i] >= 0.3) == bool(toxic) for i, _, toxic in held_out)
    assert score[1000] == score[1001] < 0.3 < score[1002]
    assert score[1003] < score[1002] == score[1004]


def test_rare_insults_are_learned_and_clauses_count_once(spark):
    # Made-up texts: twelve toxic ones share a word that no list has, and twelve others words that begin alike.
    pick = random.Random(5)
    rows = [(i, " ".join(pick.choices([f"word{k}" for k in range(200)], k=30)), 0) for i in range(6000)]
    for i in range(1200):
        rare = "Grubnik" if i < 12 else "vexmorra" + pick.choice("abcdefgh") * 3 if i < 24 else "idiot"
        rows.append((10_000 + i, " ".join(pick.choices([f"word{k}" for k in range(200)], k=30)) + f" {rare}.", 1))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table, table.select("doc_id", "toxic"))
    texts = ["Some word1 grubnik here.", "Vexmorrazz!", "Some word1 here.", "You idiot.", "You idiot, idiot, idiot.", "You idiot. Idiot."]
    found = score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    score = [r.score for r in sorted(found)]
    assert min(score[0], score[1]) >= 0.3 > score[2]
    assert score[3] == score[4] < score[5]


def test_without_labels(spark):
    table = spark.createDataFrame([(1, "you moron", "x"), (1, "you moron", "x"), (None, "fine day", "x")], "doc_id long, text string, weight string")
    model = fit_toxicity(table, spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_toxicity(table, model).where(F.col("score") > 0.2).count() == 2
    assert score_toxicity(table.limit(0), model).count() == 0
