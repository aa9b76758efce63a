"""Rates for documents that bring the corpus to target weights of its domains.

A document needn't belong to one domain. A classifier trained on a labelled table gives it a probability for
each, and its tokens count for every domain by that share. Rates are fitted by projected-gradient least squares:
they stay between zero and a largest rate, and the expected tokens of all domains come as near to the targets
as that allows. Only sums over all documents, a few numbers for each domain, ever leave the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import tables
from ledgerline.llm.toxicity import INSULTS
from ledgerline.llm.words import find_words, phrase_hashes, pieces
from ledgerline.plans.month import materialize

#: Characters whose share of a text tells prose from tables, code, spam and noise.
MARKS = [b" ", b"\n", b".,", b"!", b"|", b"#$%&*", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"<>{}=/"]
COMMON = "the of and to in is la le les de des et der die das und en el los que"


@dataclass
class DomainModel:
    """A softmax over standardised features of a text."""

    domains: list[str]
    weights: np.ndarray
    center: np.ndarray
    scale: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        if not self.domains:
            return np.zeros((len(features), 0))
        x = np.clip((features - self.center) / self.scale, -8, 8)
        z = np.concatenate([x, np.ones((len(x), 1))], axis=1) @ self.weights
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def features(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of each text (texts x features) and its number of words."""
    words = find_words(data, at)
    n = words.counts
    size = np.maximum(np.diff(at), 1)

    def total(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[edges])

    columns = [total(np.isin(data, np.frombuffer(marks, np.uint8)), at) / size for marks in MARKS]
    columns += [total(np.isin(words.hashes, phrase_hashes(listed)), words.first) / np.maximum(n, 1) for listed in (COMMON,)]
    columns.append(np.minimum(total(np.isin(words.hashes, phrase_hashes(INSULTS)), words.first), 2))
    again = np.concatenate([[False], words.hashes[1:] == words.hashes[:-1]]) if len(words.hashes) else np.zeros(0, bool)
    columns += [total(again, words.first) / np.maximum(n, 1), np.log1p(n), size / np.maximum(n, 1)]
    return np.stack(columns, axis=1), n


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, at in pieces(batch):
            yield pa.record_batch([part.column("domain"), pa.array(list(features(data, at)[0]))], names=["domain", "x"])


def fit_domains(docs: DataFrame, labels: DataFrame, ident: str = "doc_id", text: str = "text", domain: str = "domain", per_domain: int = 3000) -> DomainModel:
    """Train on up to ``per_domain`` labelled texts of each domain; the classes weigh as much as their labels are many.

    Only labels of rows in ``docs`` count. Where there are none, the model has no domains.
    """
    spark = docs.sparkSession
    known = labels.where(F.col(domain).isNotNull() & F.col(ident).isNotNull()).select(F.col(ident).cast("long").alias("id"), F.col(domain).alias("domain"))
    known = materialize(spark, known.join(docs.select(F.col(ident).cast("long").alias("id")), "id", "left_semi"), "mixing_labels")
    sizes = {r.domain: r["count"] for r in known.groupBy("domain").count().collect()}
    rows = [tuple(r) for d in sorted(sizes) for r in known.where(F.col("domain") == d).orderBy(F.xxhash64("id"), "id").limit(per_domain).collect()]
    if not rows:
        return DomainModel([], np.zeros((0, 0)), np.zeros(0), np.ones(0))
    sample = spark.createDataFrame(rows, "id long, domain string")  # of bounded size, so it may be broadcast
    texts = docs.select(F.col(ident).cast("long").alias("id"), F.col(text).alias("text")).join(F.broadcast(sample), "id").select("domain", "text")
    found = texts.mapInArrow(_features, "domain string, x array<double>").orderBy("domain", "x").collect()
    domains = sorted({r.domain for r in found})
    x = np.array([r.x for r in found])
    y = np.array([domains.index(r.domain) for r in found])
    center, scale = x.mean(0), x.std(0) + 1e-3
    weight = np.array([sizes[d] for d in domains])[y] / np.bincount(y)[y]
    weight = weight / weight.sum()
    model = DomainModel(domains, np.zeros((x.shape[1] + 1, len(domains))), center, scale)
    inputs = np.concatenate([np.clip((x - center) / scale, -8, 8), np.ones((len(x), 1))], axis=1)
    speed = np.zeros_like(model.weights)
    for _ in range(1500):
        error = model.probabilities(x)
        error[np.arange(len(y)), y] -= 1
        speed = 0.9 * speed - 0.1 * (inputs.T @ (error * weight[:, None]) + 1e-5 * model.weights)
        model.weights = model.weights + speed
    return model


def _posteriors(batches: Iterator[pa.RecordBatch], model: DomainModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, at in pieces(batch):
            x, n = features(data, at)
            yield pa.record_batch([part.column("row"), pa.array(n.astype(np.int64)), pa.array(list(model.probabilities(x)))], names=["row", "tokens", "shares"])


def rates_after(shares: np.ndarray, steps: list[np.ndarray], largest: float) -> np.ndarray:
    """Each document's rate after some gradient steps, every one followed by the projection into the allowed range."""
    rate = np.ones(len(shares))
    for step in steps:
        rate = np.clip(rate - shares @ step, 0, largest)
    return rate


def _sums(batches: Iterator[pa.RecordBatch], steps: list[np.ndarray], largest: float, k: int) -> Iterator[pa.RecordBatch]:
    """Expected tokens of each domain, then the products of shares that scale the steps."""
    total = np.zeros(k + k * k)
    for batch in batches:
        if batch.num_rows:
            shares = np.array(batch.column("shares").to_pylist())
            tokens = batch.column("tokens").to_numpy().astype(float)
            total[:k] += (tokens * rates_after(shares, steps, largest)) @ shares
            total[k:] += ((shares * tokens[:, None]).T @ shares).ravel()
    yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "total"])


def _rates(batches: Iterator[pa.RecordBatch], steps: list[np.ndarray], largest: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shares = np.array(batch.column("shares").to_pylist()).reshape(batch.num_rows, -1)
        yield batch.append_column("rate", pa.array(rates_after(shares, steps, largest) if batch.num_rows else np.zeros(0)))


def document_rates(docs: DataFrame, model: DomainModel, weights: dict[str, float], text: str = "text", largest: float = 4.0, growth: float = 1.0) -> DataFrame:
    """The rows with ``tokens``, ``shares`` (by ``model.domains``) and ``rate``, how often each should be taken.

    ``weights`` are the target shares of the domains; those not named get none. The targets add up to ``growth``
    times the tokens of the table. Steps go on until the expected tokens change by less than a thousandth. A text without
    words has no tokens, and its rate changes nothing. An empty table gives an empty result. Under a model
    without domains every rate is one. A new column whose name the table already has gets an underscore at its end.
    """
    spark, k = docs.sparkSession, len(model.domains)
    rows = materialize(spark, docs.select(tables.together(docs.columns), F.monotonically_increasing_id().alias("row")), "mixing_rows")
    known = rows.select("row", F.col("kept")[text].alias("text")).mapInArrow(partial(_posteriors, model=model), "row long, tokens long, shares array<double>")
    known = materialize(spark, known, "mixing_shares")
    goal = np.array([weights.get(d, 0.0) for d in model.domains]) / (sum(weights.values()) or 1)
    steps: list[np.ndarray] = []
    before = None
    while True:
        summed = known.mapInArrow(partial(_sums, steps=steps, largest=largest, k=k), "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
        total = np.array([r.total for r in summed.orderBy("place").collect()]) if k else np.zeros(0)
        if not len(total) or not total[k:].any():
            break
        now, products = total[:k], total[k:].reshape(k, k)
        if before is None:
            target = goal * growth * now.sum()
        elif np.abs(now - before).sum() < 1e-3 * target.sum():
            break
        steps.append(np.linalg.pinv(products) @ (now - target))
        before = now
    rated = known.mapInArrow(partial(_rates, steps=steps, largest=largest), "row long, tokens long, shares array<double>, rate double")
    return tables.apart(rows.join(rated, "row"), docs.columns, ("tokens", "shares", "rate"))


def labelled_domains(labels: DataFrame) -> DataFrame:
    """Domains by the label table: junk, toxic, or clean."""
    domain = F.when(F.col("quality") == 0, "junk").when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", domain.alias("domain"))


TARGETS = {"clean": 0.96, "junk": 0.03, "toxic": 0.01}


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rates of all documents for a corpus of the same size at the target weights."""
    docs = tables.read(spark, root, "documents").select("doc_id", "text")
    model = fit_domains(docs, labelled_domains(tables.read(spark, root, "labels")))
    rated = document_rates(docs, model, TARGETS)
    shares = F.map_from_arrays(F.array(*map(F.lit, model.domains)).cast("array<string>"), F.col("shares"))
    return rated.select("doc_id", "tokens", shares.alias("domains"), "rate")


def mix(docs: DataFrame, labels: DataFrame, weights: dict[str, float] = TARGETS, growth: float = 1.05) -> DataFrame:
    """Thin out the domains that are above their weight; a document is taken once or not at all.

    The targets are a little above what there is, so documents of a domain that is short keep the full rate. Which
    others stay is drawn from a hash of text and id, the same in every run. Without labelled documents all stay.
    """
    rated = document_rates(docs, fit_domains(docs, labels), weights, largest=1.0, growth=growth)
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) / 1_000_000
    return rated.where(F.col(rated.columns[-1]) > draw).select(*[f"`{c}`" for c in docs.columns])
