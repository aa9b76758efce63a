"""Fingerprints of texts by winnowing, in built-in functions only.

Every run of ``WIDTH`` words gets a rolling hash. From each window of ``WINDOW`` neighbouring runs the smallest hash is
kept, the rightmost one if several are smallest, together with its place. Two texts that share a passage of at least
``WIDTH + WINDOW - 1`` words so share a kept hash, wherever the passage stands; shorter than ``WIDTH``, none is noticed.

A kept run is one number: 31 bits of its hash, then 31 bits that fall as its place grows, so that the least number of a
window is the least hash and, of equal ones, the rightmost.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 5
WINDOW = 6
PLACES = (1 << 31) - 1

#: Thai, Chinese, Japanese and other scripts that don't part words with spaces; there every character counts as a word.
UNSPACED = r"\u0E00-\u109F\u1780-\u17FF\u2E80-\x{10FFFF}"
WORD = rf"[^\s{UNSPACED}]+|[{UNSPACED}]"


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is worked out once, however often ``then`` looks at it."""
    return F.transform(F.array(value), then)[0]


def _counted(n: Column, each: Callable[[Column], Column]) -> Column:
    """``each`` of 0 to n-1."""
    return F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1), each)).otherwise(F.array().cast("array<bigint>"))


def _runs(words: Column, width: int) -> Column:
    """The rolling hash of each run of words, as a number that also holds its place. A shorter text is one run.

    The hash is a polynomial in binary: each word's own hash is moved up by one bit for every word after it.
    """
    def run(i: Column) -> Column:
        terms = [F.shiftleft(F.get(words, i + k), width - 1 - k) for k in range(width)]
        mixed = reduce(lambda a, b: a.bitwiseXOR(b), terms)
        return F.shiftleft(F.shiftrightunsigned(mixed, 33), 31).bitwiseOR(F.lit(PLACES) - i)

    return _counted(F.size(words) - (width - 1), run)


def _least(runs: Column, window: int) -> Column:
    """The least number of each window; a text with fewer runs is one window."""
    def least(i: Column) -> Column:
        return F.least(F.get(runs, i), *[F.get(runs, i + k) for k in range(1, window)])

    return _counted(F.greatest(F.size(runs) - (window - 1), F.least(F.size(runs), F.lit(1))), least)


def fingerprint(text: Column, width: int = WIDTH, window: int = WINDOW) -> Column:
    """The kept runs of a text, in order of their places. Case does not count; a null text, or one without words, has none."""
    words = F.transform(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))

    def filled(w: Column) -> Column:
        short = (F.size(w) > 0) & (F.size(w) < width)
        return F.when(short, F.concat(w, F.array_repeat(F.lit(0).cast("bigint"), width - F.size(w)))).otherwise(w)

    return F.array_distinct(_let(_let(words, filled), lambda w: _let(_runs(w, width), lambda runs: _least(runs, window))))


def hashes(kept: Column) -> Column:
    """The different hashes of a fingerprint, without their places."""
    return F.array_distinct(F.transform(kept, lambda run: F.shiftright(run, 31).cast("int")))


def places(kept: Column) -> Column:
    """Where each kept run begins, in words from 0."""
    return F.transform(kept, lambda run: F.lit(PLACES) - run.bitwiseAND(PLACES))


def as_text(kept: Column) -> Column:
    """A fingerprint as text: ``hash@place`` for each kept run, in hexadecimal."""
    return F.lower(F.array_join(F.transform(kept, lambda run: F.concat(F.hex(F.shiftright(run, 31)), F.lit("@"), F.hex(F.lit(PLACES) - run.bitwiseAND(PLACES)))), " "))


def likeness(a: Column, b: Column) -> Column:
    """Of the hashes in either of two sets, the share that is in both; 1 if both are empty."""
    def share(both: Column) -> Column:
        return F.coalesce(F.try_divide(both, F.size(a) + F.size(b) - both), F.lit(1.0))

    return _let(F.size(F.array_intersect(a, b)), share)


def fingerprints(docs: DataFrame, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row its id and ``fingerprint``, as text. Rows without words have an empty one; an empty table has no rows."""
    return docs.select(F.col(ident), as_text(fingerprint(F.col(text))).alias("fingerprint"))
