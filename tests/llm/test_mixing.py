"""Mixing: sums meet the targets, rates stay in their range, and odd rows."""

import random

import numpy as np
import pytest

from ledgerline.llm.mixing import document_rates, fit_domains, mix


def made_up(spark):
    pick = random.Random(21)
    kinds = {"prose": "the house of a man is in the town and it is old".split(), "table": "12 | 40 | 7 | x9 |".split()}
    rows = []
    for i in range(600):
        kind = "prose" if pick.random() < 0.5 else "table"
        rows.append((i, " ".join(pick.choices(kinds[kind], k=pick.choice([8, 50, 300]))), kind, 1))
    return spark.createDataFrame(rows, "doc_id long, text string, domain string, rate int").repartition(4)


def test_rates_meet_targets(spark):
    docs = made_up(spark)
    model = fit_domains(docs.drop("domain"), docs.where("doc_id % 3 = 0"))
    rows = document_rates(docs, model, {"prose": 3, "table": 1}).collect()
    assert np.mean([model.domains[int(np.argmax(r.shares))] == r.domain for r in rows]) > 0.98
    shares, tokens, rate = (np.array([r[c] for r in rows], float) for c in ("shares", "tokens", "rate_"))
    assert all(r.rate == 1 for r in rows)  # the table's own column
    total = (tokens * rate) @ shares
    assert len(rows) == 600 and rate.min() >= 0 and rate.max() <= 4
    assert total / total.sum() == pytest.approx([0.75, 0.25], abs=0.01) and total.sum() == pytest.approx(tokens.sum(), rel=0.01)


def test_mix_keeps_what_is_short(spark):
    docs = made_up(spark)
    left = mix(docs.select("doc_id", "text", "rate"), docs.select("doc_id", "domain"), {"prose": 0.9, "table": 0.1}).join(docs.select("doc_id", "domain"), "doc_id")
    counts = {r.domain: r["count"] for r in left.groupBy("domain").count().collect()}
    assert counts["prose"] == docs.where("domain = 'prose'").count() and 0 < counts["table"] < 100


def test_only_labels_of_present_rows_count(spark):
    docs = made_up(spark).drop("rate")
    gone = spark.range(1000, 9000).selectExpr("id AS doc_id", "'table' AS domain")
    labels = docs.select("doc_id", "domain")
    own, more = fit_domains(docs, labels), fit_domains(docs, labels.union(gone))
    assert own.domains == more.domains and np.allclose(own.weights, more.weights)
    assert mix(docs, gone).count() == 600 and mix(docs.limit(0), labels).count() == 0


def test_odd_tables(spark):
    docs = made_up(spark)
    model = fit_domains(docs, docs.select("doc_id", "domain"))
    odd = spark.createDataFrame([(1, None, "a"), (1, "", "a"), (None, "the old house", None)], "doc_id long, text string, shares string")
    assert sorted(r.tokens for r in document_rates(odd, model, {"prose": 1}).collect()) == [0, 0, 3]
    assert document_rates(odd.limit(0), model, {"prose": 1}).count() == 0
