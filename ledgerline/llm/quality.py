"""Quality rules for texts: a table of thresholds compiled into one Spark projection, without user functions.

A rule names a measure of a text and the range it has to be in. Every measure is a column expression, so the
verdict on a text needs no shuffle and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import tables

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
RUN = 5  # words in a window that is looked for again

#: Frequent short words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was with as be on are by this "
    "le la les de des et un une en est que pour dans au "
    "der die das und ein eine in den von zu mit ist "
    "el la los las de y un una en es que por con"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes when the measure is at least ``least`` and at most ``most``."""

    measure: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("n_words", least=10),
    Rule("mean_word_length", least=2, most=15),
    Rule("symbols_per_word", most=0.1),
    Rule("stop_word_share", least=0.03),
    Rule("duplicate_line_share", most=0.3),
    Rule("repeated_word_share", most=0.2),
)


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows with the measures that rules can name, and the counts behind them.

    Words are runs of anything but white space. A null text is measured as an empty one.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    names = ("_words", "_hashes", "_windows", "_sorted", "_again", "_lines")
    out = docs.withColumn("_words", F.filter(F.split(body, SPACES), lambda w: w != ""))
    out = out.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    starts = F.when(F.size("_hashes") >= RUN, F.sequence(F.lit(0), F.size("_hashes") - RUN)).otherwise(F.array().cast("array<int>"))
    out = out.withColumn("_windows", F.transform(starts, lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(RUN)])))
    # A text without repeats, as most are, is done after this comparison; only others sort windows with their places.
    ordered = F.sort_array(F.transform("_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    out = out.withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), ordered))

    def same(i: Column, k: int) -> Column:
        return F.coalesce(F.get("_sorted", i + k)["w"] == F.get("_sorted", i)["w"], F.lit(False))

    again = F.filter("_sorted", lambda x, i: same(i, 1) | F.when(i > 0, same(i, -1)).otherwise(False))
    out = out.withColumn("_again", F.sort_array(F.transform(again, lambda x: x["i"])))
    covered = F.aggregate(F.transform("_again", lambda at, i: F.least(F.lit(RUN), F.coalesce(F.get("_again", i + 1) - at, F.lit(RUN)))), F.lit(0).cast("long"), lambda a, b: a + b)
    out = out.withColumn("_lines", F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD)))
    words = F.size("_words").cast("long")
    stops = [F.xxhash64(F.lit(form)) for w in STOP_WORDS for form in (w, w.capitalize())]

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    return (
        out.withColumn("n_words", words)
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long"))
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))
        .withColumn("mean_word_length", share(F.col("word_chars"), F.col("n_words")))
        .withColumn("symbols_per_word", share(F.col("n_symbols"), F.col("n_words")))
        .withColumn("duplicate_line_share", share(F.col("n_dup_lines"), F.col("n_lines")))
        .withColumn("repeated_word_share", share(F.col("n_repeat_words"), F.col("n_words")))
        .withColumn("stop_word_share", share(F.size(F.filter("_hashes", lambda h: h.isin(*stops))), F.col("n_words")))
        .drop(*names)
    )


def failures(rules: tuple[Rule, ...] = RULES) -> Column:
    """The table of rules as one column: the measures by which a measured row fails."""

    def outside(rule: Rule) -> Column:
        low = F.lit(False) if rule.least is None else F.col(rule.measure) < rule.least
        high = F.lit(False) if rule.most is None else F.col(rule.measure) > rule.most
        return low | high

    return F.array_compact(F.array(*[F.when(outside(rule), F.lit(rule.measure)) for rule in rules]))


def judge(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows with their measures, ``passed`` and ``failed_by``. An empty or null text has no words and fails."""
    return measured(docs, text).withColumn("failed_by", failures(rules)).withColumn("passed", F.size("failed_by") == 0)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents. Very short and very repetitive texts fail whatever the other rules say."""
    judged = judge(tables.read(spark, root, "documents").select("doc_id", "text"))
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counts, base.alias("base_failed"), (~base & F.col("passed")).alias("kept"), "failed_by")
