"""Subword ids against the vocabulary's own library, and exact round trips."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from ledgerline.llm.pieces import Encoder, Vocabulary, _encode, _encoder, decode_ids, encode_documents, encode_texts

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="needs the vocabulary file")


def odd_texts(n):
    pick = random.Random(12)
    parts = ["  ", " ", "a", "the", "\n", "é", "😀", "日", "tion", "ing", "1", "00", ".", "\t", "aa", "\r\n", "<s>", "<0x0A>"]
    return ["".join(pick.choices(parts, k=pick.choice([1, 5, 30, 400]))) for _ in range(n)]


def test_same_ids_as_the_library():
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    encoder = Encoder(Vocabulary.load(MODEL))
    pick = random.Random(13)
    long_words = ["".join(pick.choices("abcdeinorst", k=3000)), "x" * 500, "é" * 300]
    for text in [*odd_texts(300), *long_words]:
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == library.encode(text)


def test_ids_leave_the_window_before_the_end():
    encoder = Encoder(Vocabulary.load(MODEL))
    seen = []

    class Counted(str):
        def __getitem__(self, at):
            seen.append(at.stop)
            return str(self)[at]

    next(iter(encoder.segments(Counted("determination" * 200))))
    assert max(seen) < 200


def test_round_trip(spark):
    texts = [None, "", *odd_texts(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    vocabulary = Vocabulary.load(MODEL)
    back = decode_ids(encode_texts(docs, vocabulary), vocabulary)
    assert {r.doc_id: r.decoded for r in back.collect()} == {i: t or "" for i, t in enumerate(texts)}
    odd = spark.createDataFrame([(1, "a", "x", None), (1, "a", "x", 3), (None, None, None, None)], "doc_id long, text string, ids string, n_ids int")
    assert all(r.restored for r in encode_documents(odd, MODEL).collect())
    assert encode_documents(odd.limit(0), MODEL).count() == 0
    # Every step of this kind takes a Python process of its own in each running task.
    assert encode_documents(odd, MODEL)._jdf.queryExecution().analyzed().toString().count("MapInArrow") == 1


def small_vocabulary():
    names = {"abcdefgh": 256, "xy": 257, "x": 258, "y": 259}
    return Vocabulary(names, {p: float(len(p)) for p in names}, list(range(256)))


def test_only_pieces_with_the_same_ending_are_tried():
    tried = []

    class Counted(str):
        def __getitem__(self, at):
            tried.append(at.stop - at.start)
            return str(self)[at]

    assert list(Encoder(small_vocabulary()).segments(Counted("xy" * 20))) == ["xy"] * 20
    assert max(tried) == 3


def test_only_places_on_the_path_of_a_short_stretch_are_worked_out():
    ends = set()

    class Counted(str):
        def __getitem__(self, at):
            ends.add(at.stop)
            return str(self)[at]

    assert list(Encoder(small_vocabulary()).segments(Counted("abcdefgh"))) == ["abcdefgh"]
    assert ends == {8}


def test_a_finished_task_leaves_half_of_the_cache():
    encoder = _encoder(small_vocabulary())
    encoder.older = {"xy": b"1"}
    assert list(_encode(iter([]), small_vocabulary())) == [] and encoder.older == {}
