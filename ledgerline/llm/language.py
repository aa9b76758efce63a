"""Language of a text by a small convolutional network over its bytes.

Filters of two, three and four bytes slide over windows of fixed length; each keeps its largest answer in a
window, and a softmax over those gives the window's languages. A text is cut into windows from end to end, and
its languages are the mean over all of them. The network is trained here with numpy on labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm import tables
from ledgerline.llm.words import pieces

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 8
UNKNOWN = "und"

#: Symbols of bytes: a-z whatever the case, each byte of other scripts for itself, and one for the rest.
SYMBOL = np.zeros(256, np.int64)
for _b in range(256):
    SYMBOL[_b] = _b - 0x80 + 27 if _b >= 0x80 else ord(chr(_b).lower()) - 96 if chr(_b).isalpha() else 0
N_SYMBOLS = int(SYMBOL.max()) + 1


@dataclass
class LanguageModel:
    """``tables[w][j]`` has what the symbol at place j adds to the filters of width w."""

    languages: list[str]
    tables: dict[int, np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def pairs(self) -> dict[int, list[np.ndarray]]:
        """The same filters as lookups of two neighbouring symbols at once."""
        def both(t: np.ndarray) -> np.ndarray:
            return (t[0][:, None, :] + t[1][None, :, :]).reshape(-1, FILTERS).astype(np.float32)

        return {2: [both(self.tables[2])], 3: [both(self.tables[3][:2]), self.tables[3][2].astype(np.float32)], 4: [both(self.tables[4][:2]), both(self.tables[4][2:])]}


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def windows_of(text: bytes) -> np.ndarray:
    """A text's symbols in rows of ``WINDOW``, the last filled up with the symbol for no letter."""
    symbols = SYMBOL[np.frombuffer(text, np.uint8)]
    return np.pad(symbols, (0, -len(symbols) % WINDOW or (0 if len(symbols) else WINDOW))).reshape(-1, WINDOW)


def train(samples: list[tuple[str, str]], steps: int = 400, batch: int = 128, seed: int = 1) -> LanguageModel:
    """Fit the network to (text, language) samples by stochastic gradient descent with momentum estimates."""
    languages = sorted({lang for _, lang in samples})
    draw = np.random.default_rng(seed)
    x = np.concatenate([windows_of(text.encode()) for text, _ in samples])
    y = np.repeat([languages.index(lang) for _, lang in samples], [len(windows_of(text.encode())) for text, _ in samples])
    model = {w: draw.normal(0, 0.3, (w, N_SYMBOLS, FILTERS)) for w in WIDTHS}
    model |= {"weights": draw.normal(0, 0.3, (len(WIDTHS) * FILTERS, len(languages))), "bias": np.zeros(len(languages))}
    mean, square = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    by_language = [np.flatnonzero(y == k) for k in range(len(languages))]
    for step in range(1, steps + 1):
        pick = np.array([draw.choice(by_language[k]) for k in draw.integers(0, len(languages), batch)])
        seen = x[pick].copy()
        for row in np.flatnonzero(draw.random(batch) < 0.3):  # short texts are mostly filling
            seen[row, draw.integers(8, WINDOW) :] = 0
        pooled, places = [], {}
        for w in WIDTHS:
            out = sum(model[w][j][seen[:, j : WINDOW - w + 1 + j]] for j in range(w))
            places[w] = out.argmax(axis=1)
            pooled.append(np.take_along_axis(out, places[w][:, None], 1)[:, 0])
        pooled = np.concatenate(pooled, axis=1)
        active = np.maximum(pooled, 0)
        error = softmax(active @ model["weights"] + model["bias"])
        error[np.arange(batch), y[pick]] -= 1
        error /= batch
        slope = {"weights": active.T @ error, "bias": error.sum(0)}
        back = (error @ model["weights"].T) * (pooled > 0)
        for n, w in enumerate(WIDTHS):
            slope[w] = np.zeros_like(model[w])
            for j in range(w):
                symbols = np.take_along_axis(seen, places[w] + j, 1)
                np.add.at(slope[w][j], (symbols, np.arange(FILTERS)), back[:, n * FILTERS : (n + 1) * FILTERS])
        for k, g in slope.items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            model[k] = model[k] - 0.03 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return LanguageModel(languages, {w: model[w] for w in WIDTHS}, model["weights"], model["bias"])


def probabilities(data: np.ndarray, at: np.ndarray, model: LanguageModel, lookup: dict[int, list[np.ndarray]]) -> np.ndarray:
    """The mean language probabilities of each text (texts x languages), over all its windows."""
    sizes = np.diff(at)
    n = np.maximum(1, -(-sizes // WINDOW))
    first = np.concatenate([[0], np.cumsum(n)])
    symbols = np.zeros(first[-1] * WINDOW, np.int64)
    symbols[np.arange(len(data)) + np.repeat(first[:-1] * WINDOW - at[:-1], sizes)] = SYMBOL[data]
    found = np.empty((first[-1], len(model.languages)))
    look = partial(np.take, axis=0, mode="clip")
    for a in range(0, len(found), 256):  # few enough for the processor's cache; places come first, windows second
        seen = np.ascontiguousarray(symbols[a * WINDOW : (a + 256) * WINDOW].reshape(-1, WINDOW).T)
        two = seen[:-1] * N_SYMBOLS + seen[1:]
        answers = [look(lookup[2][0], two), look(lookup[3][0], two[:-1]) + look(lookup[3][1], seen[2:]), look(lookup[4][0], two[:-2]) + look(lookup[4][1], two[2:])]
        pooled = [x.reshape(len(x), -1).max(axis=0).reshape(-1, FILTERS) for x in answers]
        found[a : a + 256] = softmax(np.maximum(np.concatenate(pooled, axis=1), 0) @ model.weights + model.bias)
    return np.add.reduceat(found, first[:-1]) / n[:, None]


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel, place: int | None) -> Iterator[pa.RecordBatch]:
    """``place`` is the text's among the kept columns, if it is one of them."""
    lookup = model.pairs()
    for batch in batches:
        if place is not None:
            batch = batch.append_column("text", pc.struct_field(batch.column("kept"), [place]))
        for part, data, at in pieces(batch):
            chance = probabilities(data, at, model, lookup)
            best = chance.argmax(axis=1)
            lettered = part.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
            lang = np.where(lettered, np.array(model.languages, object)[best], UNKNOWN)
            score = np.where(lettered, chance[np.arange(len(best)), best], 0.0)
            yield pa.record_batch([part.column("kept"), pa.array(lang, pa.string()), pa.array(np.clip(score, 0, 1))], names=["kept", "lang_pred", "score"])


def fit_language(docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 400, windows: int = 3) -> LanguageModel | None:
    """Train on a fixed sample: of each language about ``per_language`` different texts, with ``windows`` windows of each.

    Copies of a text count once. Rows without letters or label are passed over; without any other there is no model.
    """
    size = F.length(text)

    def start(i):
        return 1 + F.pmod(F.xxhash64(F.col(text), i), F.greatest(size - WINDOW, F.lit(1)))

    cuts = F.transform(F.sequence(F.lit(1), F.lit(windows)), lambda i: F.substr(F.col(text), start(i).cast("int"), F.lit(WINDOW)))
    known = docs.where(F.col(text).rlike(r"\p{L}") & F.col(lang).isNotNull())
    sizes = {r[0]: max(r[1], 1) for r in known.groupBy(lang).agg(F.approx_count_distinct(F.xxhash64(text))).collect()}
    if not sizes:
        return None
    # A text is drawn by its hash, so no language has to be sorted or brought together.
    chance = F.element_at(F.create_map(*[F.lit(x) for g, n in sizes.items() for x in (g, per_language / n)]), F.col(lang))
    drawn = known.where(F.pmod(F.xxhash64(text), F.lit(1 << 40)) < chance * (1 << 40))
    samples = [(cut, row.lang) for row in drawn.select(F.col(lang).alias("lang"), cuts.alias("cuts")).distinct().orderBy("lang", "cuts").collect() for cut in row.cuts]
    return train(samples) if samples else None


def predict_language(docs: DataFrame, model: LanguageModel | None, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``lang_pred`` and ``score``, the mean probability of that language.

    A text that is null or has no letter gets ``und`` and 0, and so does every text without a model. Kept columns
    may have any names; an own column whose name is taken gets an underscore at its end.
    """
    kept, own = tables.together(keep), ("lang_pred", "score")
    if model is None:
        return tables.apart(docs.select(kept, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score")), keep, own)
    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    # A text that is kept goes to Python once, as a part of what is kept.
    place = keep.index(text) if text in keep else None
    rows = docs.select(kept, lettered, *([] if text in keep else [F.col(text).alias("text")]))
    schema = T.StructType([rows.schema["kept"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return tables.apart(rows.mapInArrow(partial(_predict, model=model, place=place), schema), keep, own)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all documents, learned from those outside the held-out third."""
    docs = tables.read(spark, root, "documents").withColumn("held_out", tables.fold("doc_id", 3) == 1)
    return predict_language(docs, fit_language(docs.where("NOT held_out")), keep=("doc_id", "held_out"))
