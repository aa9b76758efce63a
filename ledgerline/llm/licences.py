"""Licence notices in texts, found by an exact set-similarity join of text blocks with licence templates.

A block matches a template when it has at least ``share`` of the template's distinct words. Blocks are all lines,
and all runs of words up to ``1 / share`` times as long as the template, wherever lines break in them: notices are
mostly wrapped. The templates' words are ordered by how often the whole corpus uses them, rarest first. Three
filters, none of which can lose a match, leave few blocks to compare:

- prefix: a matching block has one of the template's rarest words, so many that the rest alone is too few;
- length: a matching block has at least as many of the template's words as have to match;
- position: from each place in a block on, the template's words that still follow must be enough.

Short phrases that name a licence are looked for as well, wherever their words follow each other.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import tables
from ledgerline.llm.words import BY_SYMBOL, find_words, phrase_hashes, pieces

#: Phrases that name a licence, and opening words of licences and of notices that refer to one.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
TEMPLATES = (
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
)
SHARE = 0.8

FOUND = "n_words long, phrases struct<n:long,first:long,last:long,labels:array<string>>, notices array<struct<label:string,line:long,share:double>>"


def template_words(templates) -> np.ndarray:
    return np.unique(np.concatenate([phrase_hashes(text) for _, text in templates]))


def _count(batches: Iterator[pa.RecordBatch], words: np.ndarray) -> Iterator[pa.RecordBatch]:
    total = np.zeros(len(words), np.int64)
    for batch in batches:
        for _, data, at in pieces(batch):
            seen = find_words(data, at, BY_SYMBOL).hashes
            place = np.minimum(np.searchsorted(words, seen), len(words) - 1)
            total += np.bincount(place[words[place] == seen], minlength=len(words))
    yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(total)], names=["word", "n"])


def word_frequencies(docs: DataFrame, text: str, templates) -> dict[int, int]:
    """How often all texts together use each word of the templates; as many numbers as the templates have words."""
    counts = docs.select(F.col(text).alias("text")).mapInArrow(partial(_count, words=template_words(templates)), "word long, n long")
    return {r.word & (1 << 64) - 1: r.n for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def _phrases(words, phrases: dict[str, str]) -> list[tuple[int, int, str]]:
    """(text, place of the first word, label) of each phrase."""
    hits = []
    owner = np.repeat(np.arange(len(words.counts)), words.counts)
    for phrase, label in phrases.items():
        parts = phrase_hashes(phrase)
        size = max(0, len(words.hashes) - len(parts) + 1)
        good = np.ones(size, bool)
        for k, part in enumerate(parts):
            good &= words.hashes[k : k + size] == part
        at = np.flatnonzero(good)
        at = at[owner[at] == owner[at + len(parts) - 1]]
        hits += [(int(owner[i]), int(i - words.first[owner[i]]), label) for i in at]
    return hits


def _notices(hashes: np.ndarray, lines: np.ndarray, near: np.ndarray, own: np.ndarray, needed: int, longest: int) -> list[tuple[int, int]]:
    """(first word, number of words in common) of each notice of one template in one text.

    ``lines`` has the line of each word, ``near`` the places of the template's rarest words, and ``own`` its sorted
    words. Of blocks that overlap, the one with most in common counts, then the shortest, then the first. A run over
    several lines that match by themselves is none, so each of those keeps its notice.
    """
    at = np.flatnonzero(np.isin(hashes, own))
    kind = np.searchsorted(own, hashes[at]).tolist()
    blocks, matching = [], []
    seen_in = np.unique(lines[near])
    begin, end = (np.searchsorted(lines[at], seen_in, side=side) for side in ("left", "right"))
    for k in np.flatnonzero(end - begin >= needed).tolist():
        common = len(set(kind[begin[k] : end[k]]))
        if common >= needed:
            matching.append(int(seen_in[k]))
            blocks.append((-common, int(at[end[k] - 1] - at[begin[k]]) + 1, int(at[begin[k]])))
    reach = np.searchsorted(at, at + longest)
    following = np.append(near, len(hashes) + longest)[np.searchsorted(near, at)]
    for a in np.flatnonzero((following < at + longest) & (reach - np.arange(len(at)) >= needed)).tolist():
        seen: set[int] = set()
        for b in range(a, int(reach[a])):
            if len(seen) + reach[a] - b < needed:
                break
            if kind[b] in seen:
                continue
            seen.add(kind[b])
            if len(seen) >= needed and bisect_right(matching, lines[at[b]]) - bisect_left(matching, lines[at[a]]) < 2:
                blocks.append((-len(seen), int(at[b] - at[a]) + 1, int(at[a])))
    taken = np.zeros(len(hashes) if blocks else 0, bool)
    out = []
    for common, size, first in sorted(blocks):
        if not taken[first : first + size].any():
            taken[first : first + size] = True
            out.append((first, -common))
    return sorted(out)


def _scan(batches: Iterator[pa.RecordBatch], frequency: dict[int, int], templates, phrases: dict[str, str], share: float) -> Iterator[pa.RecordBatch]:
    ordered = [(label, sorted({int(h) for h in phrase_hashes(text)}, key=lambda h: (frequency.get(h, 0), h))) for label, text in templates]
    needed = [math.ceil(share * len(words) - 1e-9) for _, words in ordered]
    longest = [int(len(phrase_hashes(text)) / share + 1e-9) for _, text in templates]
    sets = [np.array(sorted(words), np.uint64) for _, words in ordered]
    prefixes: dict[int, list[int]] = {}
    for number, (_, words) in enumerate(ordered):
        for word in words[: len(words) - needed[number] + 1]:
            prefixes.setdefault(word, []).append(number)
    rare = np.array(sorted(prefixes), np.uint64)
    for batch in batches:
        for part, data, at in pieces(batch):
            words = find_words(data, at, BY_SYMBOL)
            found = [{"n": 0, "first": None, "last": None, "labels": set()} for _ in range(part.num_rows)]
            for doc, place, label in _phrases(words, phrases):
                one = found[doc]
                one["n"] += 1
                one["first"] = place if one["first"] is None else min(one["first"], place)
                one["last"] = max(one["last"] or 0, place)
                one["labels"].add(label)
            notices: list[list[dict]] = [[] for _ in range(part.num_rows)]
            lines = np.cumsum(data == 10)[words.starts]
            place = np.minimum(np.searchsorted(rare, words.hashes), len(rare) - 1)
            near: dict[tuple[int, int], list[int]] = {}
            hits = np.flatnonzero(rare[place] == words.hashes)
            for i, doc in zip(hits.tolist(), (np.searchsorted(words.first, hits, side="right") - 1).tolist()):
                for number in prefixes[int(words.hashes[i])]:
                    near.setdefault((doc, number), []).append(i - int(words.first[doc]))
            for (doc, number), places in sorted(near.items()):
                a, b = words.first[doc], words.first[doc + 1]
                label, own = ordered[number]
                for first, common in _notices(words.hashes[a:b], lines[a:b], np.array(places), sets[number], needed[number], longest[number]):
                    line = int(np.count_nonzero(data[at[doc] : words.starts[a + first]] == 10))
                    notices[doc].append({"label": label, "line": line, "share": common / len(own)})
            for one in found:
                one["labels"] = sorted(one["labels"])
            keep = [c for c in part.schema.names if c != "text"]
            kinds = pa.struct([("n", pa.int64()), ("first", pa.int64()), ("last", pa.int64()), ("labels", pa.list_(pa.string()))])
            notice = pa.list_(pa.struct([("label", pa.string()), ("line", pa.int64()), ("share", pa.float64())]))
            columns = [pa.array(words.counts.astype(np.int64)), pa.array(found, kinds), pa.array(notices, notice)]
            yield pa.record_batch([*(part.column(c) for c in keep), *columns], names=[*keep, "n_words", "phrases", "notices"])


def find_licences(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), templates=TEMPLATES, phrases=PHRASES, share: float = SHARE) -> DataFrame:
    """Licence phrases and notices of every text.

    Words are runs of letters and digits, with A-Z as a-z; all of Unicode beyond ASCII counts as letters. Returns
    the ``keep`` columns, ``n_words``, ``phrases`` (how many, the first and last word where one begins, their
    labels) and ``notices`` (label, line from 0 where it begins, and share of the template's words). A null text has none.
    """
    scan = partial(_scan, frequency=word_frequencies(docs, text, templates), templates=templates, phrases=phrases, share=share)
    schema = ", ".join([*(f"`{c}` {t}" for c, t in docs.select(*keep).dtypes), FOUND])
    return docs.select(*keep, F.col(text).alias("text")).mapInArrow(scan, schema)


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of all documents. A named licence scores 1, else the best template's share of words counts."""
    found = find_licences(tables.read(spark, root, "documents"))
    labels = F.array_sort(F.array_union("phrases.labels", "notices.label"))
    return found.select(
        "doc_id",
        "n_words",
        F.col("phrases.n").alias("n_base"),
        F.col("phrases.first").alias("first_word"),
        F.col("phrases.last").alias("last_word"),
        F.array_join("phrases.labels", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.col("phrases.n") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"),
        "notices",
    )
