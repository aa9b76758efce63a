"""Quality measures against plain Python over the same texts."""

import random
import re
from collections import Counter

from ledgerline.llm.quality import RULES, Rule, failures, judge


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_measures(spark):
    pick = random.Random(8)
    texts = [None, "", " \n\t ", "a b c d", "a b c d e", "a a a a a a", "x\ny\nx\n x\n\n \n", "é ü €5 | <b> *#%&$", "one two " * 3000]
    texts += [" ".join(pick.choices("ab", k=pick.randrange(40))) for _ in range(60)]
    texts += ["\n".join(pick.choices(["a line", "another", ""], k=9)) for _ in range(10)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in judge(docs).collect():
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == by_hand(row.text), row.text


def test_rules(spark):
    # Made-up prose: plain sentences pass, shouting and symbols fail by the rule meant for them.
    plain = "The cat sat by the door of the old house and it was waiting for the rain to end."
    rows = [(1, plain, 0), (2, plain.upper(), 0), (3, plain.replace(" ", " # "), 0), (4, None, None)]
    judged = {r.doc_id: r for r in judge(spark.createDataFrame(rows, "doc_id int, text string, n_words int")).collect()}
    assert judged[1].passed and "stop_word_share" in judged[2].failed_by and "symbols_per_word" in judged[3].failed_by and not judged[4].passed
    assert judge(spark.createDataFrame(rows[:1], "doc_id int, text string, n_words int"), rules=(Rule("n_words", most=3), *RULES)).first().failed_by == ["n_words"]
    assert judge(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_long_texts_are_judged_by_their_shares(spark):
    shares = {"mean_word_length": 5.0, "symbols_per_word": 0.0, "stop_word_share": 0.3, "duplicate_line_share": 0.0, "repeated_word_share": 0.0}
    measures = spark.createDataFrame([(5_000_000, *shares.values())], ["n_words", *shares])
    assert measures.select(failures()).first()[0] == []
