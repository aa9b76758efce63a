"""Subword ids of whole texts by a streaming Viterbi search, and texts from ids.

The search goes through a text once. For every place it keeps the last piece of the one surviving path that
ends there; a path goes on with a piece only if the two may stand side by side. Pieces have a longest length, so
only places within that length can still matter, and as soon as the paths to all of these share a boundary,
the ids before it are final and leave the window. A stretch shorter than the window is followed from its end, as most
of its places lie on no path that matters.

Two pieces may stand side by side when merging their characters by the vocabulary's own priorities gives these
two again. That makes the path the same segmentation as that of the vocabulary's merge rules.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from sys import getsizeof

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import tables

SPACE = "▁"
CACHED_BYTES = 48 << 20
CACHED_PAIRS = 200_000
WINDOW = 64


@dataclass
class Vocabulary:
    """Pieces with their ids and priorities (higher merges first), and the ids of the 256 bytes."""

    ids: dict[str, int]
    priority: dict[str, float]
    byte_ids: list[int]

    @staticmethod
    def load(path: str) -> Vocabulary:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        usual = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        names = {model.id_to_piece(i): i for i in usual}
        return Vocabulary(names, {p: model.get_score(i) for p, i in names.items()}, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])


class Encoder(dict):
    """Ids, as 32-bit numbers in bytes, of stretches that no piece reaches beyond; worked out once per process."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.longest = max(map(len, vocabulary.ids), default=1)
        # The lengths, longest first, of pieces with the same last three characters; most endings in a text have few.
        lengths: dict[str, set[int]] = {}
        for piece in vocabulary.ids:
            if len(piece) > 2:
                lengths.setdefault(piece[-3:], {2, 1}).add(len(piece))
        self.lengths = {ending: tuple(sorted(found, reverse=True)) for ending, found in lengths.items()}
        self.beside: dict[tuple[str, str], bool] = {}
        # What is worked out is kept in two halves. A full one takes the place of the older, so frequent stretches stay.
        self.older: dict[str, bytes] = {}
        self.held = 0
        # Where no piece of the vocabulary reaches across, all paths meet, and what lies between is worked out once:
        # before a space mark, around a line break, and mostly between letters and other characters.
        whole = [p.lstrip(SPACE) for p in vocabulary.ids]
        figures = re.escape("_" + "".join(sorted({c for p in whole for c in p if c.isalnum() and not c.isalpha()})))
        letter = rf"[^\W\d{figures}]"
        if any(SPACE in p or "\n" in p for p in whole):
            self.stretches = re.compile(r"(?s).+")
        elif any(re.search(letter, p) and not re.fullmatch(f"{letter}+", p) for p in whole):
            self.stretches = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
        else:
            self.stretches = re.compile(rf"\n|{SPACE}*{letter}+|{SPACE}*(?:[^\w{SPACE}\n]|[\d{figures}])+|{SPACE}+")

    def merged(self, text: str, edge: int = 0) -> list[str]:
        """A short text merged pair by pair: the highest priority first, then the leftmost. Nothing if a merge goes across ``edge``."""
        parts, priority = list(text), self.vocabulary.priority.get
        pairs = [priority(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        while pairs and (most := max(pairs)) != -np.inf:
            at = pairs.index(most)
            if at == edge - 1:
                return []
            edge -= at < edge
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = priority(parts[at - 1] + parts[at], -np.inf)
            if at < len(pairs):
                pairs[at] = priority(parts[at] + parts[at + 1], -np.inf)
        return parts

    def fits(self, left: str, right: str) -> bool:
        if (left, right) not in self.beside:
            self.beside[left, right] = self.merged(left + right, len(left)) == [left, right]
        return self.beside[left, right]

    def _last_piece(self, text: str, end: int, last: dict[int, str]) -> str:
        """The last piece of the path to a place of a short stretch; only the places that it depends on are worked out."""
        known = self.vocabulary.ids
        for length in self.lengths.get(text[end - 3 : end], (2, 1)) if end > 2 else (2, 1):
            start = end - length
            if start < 0:
                continue
            piece = text[start:end]
            if piece in known or length == 1:
                if start:
                    before = last.get(start) or self._last_piece(text, start, last)
                    fits = self.beside.get((before, piece))
                    if not (self.fits(before, piece) if fits is None else fits):
                        continue
                last[end] = piece
                return piece
        raise ValueError(f"no path through {text!r}")

    def _short(self, text: str) -> list[str]:
        """The pieces of a stretch shorter than the window."""
        last: dict[int, str] = {}
        self._last_piece(text, len(text), last)
        return self._pieces(last, len(text), 0)

    def segments(self, text: str) -> Iterator[str]:
        """The pieces of a stretch, given out as soon as no later character can change them."""
        if len(text) < WINDOW:
            yield from self._short(text)
            return
        last: dict[int, str] = {0: ""}  # the last piece of the path to each place in the window
        done, known, beside, lengths = 0, self.vocabulary.ids, self.beside, self.lengths
        for end in range(1, len(text) + 1):
            for length in lengths.get(text[end - 3 : end], (2, 1)) if end > 2 else (2, 1):
                start = end - length
                if start < done:
                    continue
                piece = text[start:end]
                if piece in known or length == 1:
                    before = last[start]
                    fits = start == 0 or beside.get((before, piece))
                    if fits or (fits is None and self.fits(before, piece)):
                        last[end] = piece
                        break
            if end % WINDOW == 0:
                live = [p for p in range(max(done, end - self.longest) + 1, end + 1) if p in last]
                boundary = max(set.intersection(*(set(self._path(last, p, done)) for p in live)))
                yield from self._pieces(last, boundary, done)
                last = {p: piece for p, piece in last.items() if p >= boundary}
                done = boundary
        yield from self._pieces(last, len(text), done)

    @staticmethod
    def _path(last: dict[int, str], place: int, done: int) -> Iterator[int]:
        """The boundaries of the path to a place, backwards."""
        while place > done:
            yield place
            place -= len(last[place])
        yield done

    @staticmethod
    def _pieces(last: dict[int, str], place: int, done: int) -> list[str]:
        out = []
        while place > done:
            out.append(last[place])
            place -= len(last[place])
        return out[::-1]

    def __missing__(self, stretch: str) -> bytes:
        found = self.older.get(stretch)
        if found is None:
            ids, known = array("i"), self.vocabulary.ids
            for piece in self._short(stretch) if len(stretch) < WINDOW else self.segments(stretch):
                if piece in known:
                    ids.append(known[piece])
                else:
                    ids.extend([self.vocabulary.byte_ids[b] for b in piece.encode()])
            found = ids.tobytes()
        if self.held > CACHED_BYTES:
            self.older, self.held = dict(self), 0
            self.clear()
        if len(self.beside) > CACHED_PAIRS:
            self.beside.clear()
        self.held += getsizeof(stretch) + len(found) + 100
        self[stretch] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """All ids of a text; a space goes before it, as before every other word."""
        if not text:
            return b""
        return b"".join(map(self.__getitem__, self.stretches.findall(SPACE + text.replace(" ", SPACE))))


_encoders: dict[int, Encoder] = {}


def _encoder(vocabulary: Vocabulary) -> Encoder:
    """The encoder of this Python process, with what earlier tasks have worked out."""
    key = hash((len(vocabulary.ids), tuple(vocabulary.priority.items())))
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(vocabulary)
    return _encoders[key]


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(vocabulary)
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            found = [encoder.encode(t.as_py()) for t in part.column("text")]
            at = np.concatenate([[0], np.cumsum([len(x) // 4 for x in found])]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(at), pa.array(np.frombuffer(b"".join(found), np.int32)))
            keep = [c for c in part.schema.names if c != "text"]
            yield pa.record_batch([*(part.column(c) for c in keep), ids], names=[*keep, "ids"])
    # The process may wait for long or serve other jobs next, so it keeps only the newer half of its cache.
    encoder.older = {}


def _decode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    pieces = {i: p.replace(SPACE, " ").encode() for p, i in vocabulary.ids.items()} | {i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}
    table = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            ids = part.column("ids")
            values, at = ids.flatten().to_pylist(), np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())]).tolist()
            texts = [b"".join(map(table.__getitem__, values[a:b])).decode(errors="replace")[1:] for a, b in zip(at[:-1], at[1:])]
            keep = [c for c in part.schema.names if c != "ids"]
            yield pa.record_batch([*(part.column(c) for c in keep), pa.array(texts, pa.string())], names=[*keep, "decoded"])


def _there_and_back(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Texts as ids, with the text that these decode to; a task needs one Python process for both."""
    encoded = _encode(batches, vocabulary)
    return _decode((batch.append_column("kept_ids", batch.column("ids")) for batch in encoded), vocabulary)


def _schema(rows: DataFrame, keep: tuple[str, ...], more: str) -> str:
    return ", ".join([*(f"`{c}` {t}" for c, t in rows.select(*keep).dtypes), more])


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``ids``. An empty or null text has no ids."""
    return docs.select(*keep, F.col(text).alias("text")).mapInArrow(partial(_encode, vocabulary=vocabulary), _schema(docs, keep, "ids array<int>"))


def decode_ids(rows: DataFrame, vocabulary: Vocabulary, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``decoded``: the very text that was encoded, but for U+2581, which reads as a space."""
    return rows.select(*keep, "ids").mapInArrow(partial(_decode, vocabulary=vocabulary), _schema(rows, keep, "decoded string"))


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Ids of all documents, how many, and a hash of the text that they decode to, for comparing with the original.

    ``model`` is the path of a vocabulary file, by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.
    """
    vocabulary = Vocabulary.load(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), "text")
    schema = _schema(rows, ("doc_id", "text_hash"), "kept_ids array<int>, decoded string")
    back = rows.mapInArrow(partial(_there_and_back, vocabulary=vocabulary), schema)
    return back.select("doc_id", F.col("kept_ids").alias("ids"), F.size("kept_ids").cast("long").alias("n_ids"), (F.xxhash64("decoded") == F.col("text_hash")).alias("restored"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Subword ids of all documents."""
    return encode_documents(tables.read(spark, root, "documents"))
