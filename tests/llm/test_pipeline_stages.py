"""The corpus pipeline from documents to ids, on small made-up tables."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_near_copies_of_one_id_on_two_texts(spark, tmp_path):
    one, two = (" ".join(f"{w}{i}" for i in range(60)) for w in ("a", "b"))
    rows = [(9, one + " changed"), (5, one), (9, two), (None, one + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path)).collect()
    assert {tuple(r) for r in left} == {(5, one), (9, two), (None, one + " end")} and len(left) == 3


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary file")
def test_stages(spark, tmp_path):
    pick = random.Random(5)
    words = {"en": ["the", "house", "thing", "was", "with"], "fr": ["été", "où", "être", "la", "que"]}
    rows = []
    for i in range(120):
        lang = pick.choice(["en", "fr"])
        rows.append((i, " ".join(pick.choice(words[lang]) + pick.choice(["", "er", "on", "es"]) for _ in range(60)), lang, "s", 0))
    near = " ".join([*rows[3][1].split()[:-1], "changed"])
    shouted = re.sub("[a-z]", lambda m: m[0].upper(), rows[0][1])
    rows += [(200, shouted, "en", "s", 0), (201, near, None, None, None), (202, "1 2 3", "en", "s", 0), (203, None, None, None, None), rows[7], (None, rows[9][1] + " of its own kind " * 9, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    # Columns of the caller, named like those that the stages work with.
    extra = ("score", "lang_pred", "lettered", "tokens", "rate", "shares", "_row", "row", "kept", "own", "id")
    docs = docs.select("*", *[F.concat(F.lit(f"{c} "), F.col("doc_id")).alias(c) for c in extra])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 120, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, str(tmp_path))
        assert left.columns == docs.columns
        assert all(r[c] == (None if r.doc_id is None else f"{c} {r.doc_id}") for r in left.collect() for c in extra)
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = [r.doc_id for r in out]
    assert len(ids) == len(set(ids)) and set(range(120)) <= set(ids) and None in ids and not {200, 201, 202, 203} & set(ids)
    assert all(r.restored and r.n_ids == len(r.ids) for r in out)
    empty = docs.limit(0)
    assert all(stage(spark, empty, str(tmp_path)).count() == 0 for _, stage in corpus_pipeline.STAGES)
