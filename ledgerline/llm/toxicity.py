"""Toxicity of texts by a weighted finite-state pattern grammar.

A lexicon turns words into the symbols of a small grammar: insults, threats, targets, negations, verbs of
reported speech, and clause ends. Three transducers then read each clause from left to right and are composed
into one: aimed insults weigh more than loose ones, negated and reported ones less. A clause weighs as much as its
strongest match, however many words of it insult; what a text's clauses weigh together becomes a probability.

The word lists for targets, negation and speech are fixed. Common insults are given; which further words and word
beginnings insult is learned from labelled texts, and so is the curve from weight to probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import tables
from ledgerline.llm.words import BY_SYMBOL, Words, find_words, mix, phrase_hashes, pieces
from ledgerline.plans.month import materialize

#: English, German, French and Spanish words of the grammar.
LISTS = {
    "target": "you your he she they them him her people du ihr sie er tu vous il elle ils usted ellos él ella",
    "negation": "not no never isn aren nicht kein keine nie pas jamais non nunca",
    "report": "said says called wrote quoted reported sagte nannte dit appelé dijo llamó",
    "threat": "kill hurt destroy beat töten schlagen tuer frapper matar golpear",
}
#: Insults known before any label is read.
INSULTS = "idiot moron stupid loser scum trash pathetic disgusting worthless clown idioten dummkopf abschaum connard imbécile idiota estúpido basura"
#: Bytes of a word's beginning that can insult whatever follows.
SHORTEST, LONGEST = 4, 12
#: How surely a word stands in toxic texts more often than by chance, as a log-likelihood ratio. It leaves less than one
#: accident among ten million words, and with the sample in full is reached by a word in ten toxic texts and no other.
SURE = 17.0
#: How many times as frequent in toxic texts an insult has to be.
RATIO = 100.0
OTHERS = 5  # other texts in the sample for each toxic one

#: A transducer: in a state, a symbol is written as another one, and the next state follows.
#: What is not listed is copied and leaves the state as it is.
Transducer = dict[tuple[str, str], tuple[str, str]]
AIM: Transducer = {("", "target"): ("target", "aimed"), ("aimed", "insult"): ("aimed insult", "aimed"), ("aimed", "threat"): ("aimed threat", "aimed"), ("aimed", "end"): ("end", "")}
SYMBOLS = ("insult", "threat", "target", "negation", "report", "end", "aimed insult", "aimed threat")
SOFTEN = {s: f"weak {s}" for s in ("insult", "threat", "aimed insult", "aimed threat")}
NEGATE: Transducer = {("", "negation"): ("negation", "negated"), ("negated", "end"): ("end", "")} | {("negated", a): (b, "negated") for a, b in SOFTEN.items()}
REPORT: Transducer = {("", "report"): ("report", "reported"), ("reported", "end"): ("end", "")} | {("reported", a): (b, "reported") for a, b in SOFTEN.items()}
WEIGHTS = {"insult": 1.0, "aimed insult": 1.3, "aimed threat": 1.0, "threat": 0.0, "weak insult": 0.7, "weak aimed insult": 0.8}


def compose(first: dict, second: dict) -> dict:
    """One transducer that does what ``second`` does with the output of ``first``; its states are pairs."""
    states = [sorted({""} | {s for s, _ in t} | {n for _, n in t.values()}, key=str) for t in (first, second)]
    symbols = {*SYMBOLS, *SOFTEN.values(), *(s for _, s in (*first, *second))}
    out = {}
    for a in states[0]:
        for b in states[1]:
            for symbol in symbols:
                middle, next_a = first.get((a, symbol), (symbol, a))
                written, next_b = second.get((b, middle), (middle, b))
                out[(a, b) if a or b else "", symbol] = (written, (next_a, next_b) if next_a or next_b else "")
    return out


GRAMMAR = compose(compose(AIM, NEGATE), REPORT)


@dataclass
class ToxicityModel:
    """Learned insults (hashes of words and of word beginnings) with their weights, and the curve."""

    words: dict[int, float]
    beginnings: dict[int, float]
    slope: float = 1.0
    offset: float = -2.0
    symbols: dict[int, str] = field(default_factory=lambda: {int(h): kind for kind, text in LISTS.items() for h in phrase_hashes(text)})


def beginnings(words: Words) -> Iterator[np.ndarray]:
    """For each length a hash of every word's beginning, with A-Z as a-z; 0 for words that aren't longer."""
    padded = np.concatenate([words.data, np.zeros(LONGEST, np.uint8)])
    length = words.ends - words.starts
    out = np.zeros(len(words.starts), np.uint64)
    for k in range(LONGEST):
        byte = padded[words.starts + k]
        out = mix(out + np.where((byte >= 65) & (byte <= 90), byte + 32, byte).astype(np.uint64) + np.uint64(1))
        if k + 1 >= SHORTEST:
            yield np.where(length > k + 1, out, np.uint64(0))


def _known(keys: np.ndarray, sought: np.ndarray) -> np.ndarray:
    place = np.minimum(np.searchsorted(sought, keys), max(len(sought) - 1, 0))
    return sought[place] == keys if len(sought) else np.zeros(len(keys), bool)


def _weigh(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    """For each text what its clauses weigh, and how many matched."""
    insults = np.array(sorted(model.words), np.uint64)
    starts = np.array(sorted(model.beginnings), np.uint64)
    others = np.array(sorted(model.symbols), np.uint64)
    for batch in batches:
        for part, data, at in pieces(batch):
            words = find_words(data, at, BY_SYMBOL)
            bad = _known(words.hashes, insults)
            own = {int(i): model.words[int(words.hashes[i])] for i in np.flatnonzero(bad)}
            for keys in beginnings(words) if len(starts) else ():
                begun = _known(keys, starts)
                own |= {int(i): max(own.get(int(i), 0.0), model.beginnings[int(keys[i])]) for i in np.flatnonzero(begun)}
                bad |= begun
            threats = np.array([h for h, kind in model.symbols.items() if kind == "threat"], np.uint64)
            strong = bad | np.isin(words.hashes, threats)
            owner = np.searchsorted(words.first, np.flatnonzero(strong), side="right") - 1
            weight, clauses = np.zeros(part.num_rows), np.zeros(part.num_rows, np.int64)
            for doc in np.unique(owner):  # only texts with an insult or threat have anything to match
                a, b = words.first[doc], words.first[doc + 1]
                begin, end = at[doc], at[doc + 1]
                ends = begin + np.flatnonzero(np.isin(data[begin:end], np.frombuffer(b".!?;\n", np.uint8)))
                marked = a + np.flatnonzero(bad[a:b] | _known(words.hashes[a:b], others))
                state, clause, strongest = "", -1, {}
                for i, stop in zip(marked.tolist(), np.searchsorted(ends, words.starts[marked]).tolist()):
                    if stop != clause:
                        state, clause = GRAMMAR.get((state, "end"), ("end", state))[1], stop
                    symbol = "insult" if bad[i] else model.symbols[int(words.hashes[i])]
                    written, state = GRAMMAR.get((state, symbol), (symbol, state))
                    if gain := WEIGHTS.get(written, 0.0):
                        strongest[clause] = max(strongest.get(clause, 0.0), gain * own.get(i, 1.0))
                weight[doc], clauses[doc] = sum(strongest.values()), len(strongest)
            keep = [c for c in part.schema.names if c != "text"]
            yield pa.record_batch([*(part.column(c) for c in keep), pa.array(weight), pa.array(clauses)], names=[*keep, "weight", "n_clauses"])


def _count(batches: Iterator[pa.RecordBatch], known: np.ndarray | None, among: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """In how many texts of a batch each word stands, or each beginning of words that aren't ``known``, if these are given.

    ``among`` limits the answer to these keys. Both are sorted.
    """
    for batch in batches:
        for part, data, at in pieces(batch, size=1 << 21):
            words = find_words(data, at, BY_SYMBOL)
            owner = np.repeat(np.arange(part.num_rows), words.counts)
            fresh = None if known is None else ~_known(words.hashes, known)
            for keys in [words.hashes] if known is None else beginnings(words):
                here = np.ones(len(keys), bool) if known is None else fresh & (keys != 0)
                if among is not None:
                    here &= _known(keys, among)
                k, o = keys[here], owner[here]
                order = np.lexsort((o, k))
                k, o = k[order], o[order]
                new = np.ones(len(k), bool)
                new[1:] = (k[1:] != k[:-1]) | (o[1:] != o[:-1])
                found, n = np.unique(k[new], return_counts=True)
                yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))], names=["key", "n"])


def _learned(sample: DataFrame, texts: dict[int, int], known: np.ndarray | None) -> dict[int, float]:
    """Words, or beginnings of words that aren't ``known``, that mark toxic texts, with their weights; ``texts`` of each kind."""
    def counted(kind: int, among: np.ndarray | None = None) -> dict[int, int]:
        counts = sample.where(F.col("toxic") == kind).select("text").mapInArrow(partial(_count, known=known, among=among), "key long, n long")
        enough = F.col("n") * float(-np.log(chance)) > (SURE if among is None else 0.0)
        return {r.key: r.n for r in counts.groupBy("key").agg(F.sum("n").alias("n")).where(enough).collect()}

    # Few words stand in enough toxic texts; only these are looked for in the others.
    chance = texts[1] / (texts[0] + texts[1])
    bad = counted(1)
    good = counted(0, np.sort(np.array(list(bad), np.int64).view(np.uint64)))
    out = {}
    for key, b in bad.items():
        g = good.get(key, 0)
        sure = b * np.log(b / (b + g) / chance) + (g * np.log(g / (b + g) / (1 - chance)) if g else 0.0)
        weight = np.log(b / texts[1] / ((g + 0.5) / texts[0]))
        if sure > SURE and weight > np.log(RATIO):
            out[key & (1 << 64) - 1] = float(weight)
    return out


def fit_toxicity(texts: DataFrame, labels: DataFrame, ident: str = "doc_id", text: str = "text", toxic: str = "toxic", per_class: int = 4000) -> ToxicityModel:
    """Learn insults and the curve from up to ``per_class`` toxic and five times as many other labelled texts.

    The sample is the same in every run, and equal texts in it count once. A word, or a beginning of words, counts as an
    insult when it is at least a hundred times as frequent in toxic texts, and surely not by chance: ten toxic texts with
    it are enough if no other has it. Without labels of both kinds only common insults count.
    """
    spark = texts.sparkSession
    known = labels.where(F.col(toxic).isNotNull() & F.col(ident).isNotNull()).select(F.col(ident).alias("id"), (F.col(toxic) > 0).cast("int").alias("toxic"))
    picked = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("id"), "id").limit(per_class * (1 if k else OTHERS)) for k in (0, 1)]
    rows = [tuple(r) for part in picked for r in part.collect()]
    insults = {int(h): 3.0 for h in phrase_hashes(INSULTS)}
    if len({t for _, t in rows}) < 2:
        return ToxicityModel(insults, {})
    share_toxic = known.agg(F.avg("toxic")).first()[0]
    sample = spark.createDataFrame(rows, "id long, toxic int")  # of bounded size, so it may be broadcast
    sample = texts.select(F.col(ident).alias("id"), F.col(text).alias("text")).join(F.broadcast(sample), "id")
    sample = materialize(spark, sample.select("text", "toxic").dropDuplicates(), "toxicity_sample")
    n = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return ToxicityModel(insults, {})

    # Common insults say nothing about other words that begin alike, as "trash" and "trashcan" do.
    model = ToxicityModel(insults | _learned(sample, n, None), _learned(sample, n, np.array(sorted(insults), np.uint64)))
    weighed = sample.mapInArrow(partial(_weigh, model=model), "toxic int, weight double, n_clauses long").select("toxic", "weight").collect()
    x, y = np.log1p([r.weight for r in weighed]), np.array([r.toxic for r in weighed], float)
    share = np.where(y == 1, share_toxic / max(y.sum(), 1), (1 - share_toxic) / max((1 - y).sum(), 1))
    slope, offset = 1.0, -2.0
    for _ in range(2000):
        error = share * (1 / (1 + np.exp(-(slope * x + offset))) - y)
        slope, offset = slope - 4.0 * (error @ x + 1e-3 * slope), offset - 4.0 * error.sum()
    model.slope, model.offset = float(slope), float(offset)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``score`` (0 to 1), ``weight`` and ``n_clauses``; a null text is an empty one."""
    schema = ", ".join([*(f"`{c}` {t}" for c, t in docs.select(*keep).dtypes), "weight double, n_clauses long"])
    weighed = docs.select(*keep, F.col(text).alias("text")).mapInArrow(partial(_weigh, model=model), schema)
    return weighed.select(*keep, (1 / (1 + F.exp(-(model.slope * F.log1p("weight") + model.offset)))).alias("score"), "weight", "n_clauses")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learned from labels outside the held-out quarter."""
    docs = tables.read(spark, root, "documents").withColumn("held_out", tables.fold("doc_id", 4) == 2)
    labels = tables.read(spark, root, "labels").where(tables.fold("doc_id", 4) != 2)
    scored = score_toxicity(docs, fit_toxicity(docs, labels), keep=("doc_id", "held_out"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "n_clauses")
