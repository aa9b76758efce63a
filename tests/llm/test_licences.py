"""Licence notices against a comparison of every line and every run of words with every template."""

import random
import re

from ledgerline.llm.licences import PHRASES, SHARE, TEMPLATES, find_licences


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text):
    words = words_of(text)
    places = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    lines = [words_of(line) for line in (text or "").split("\n")]
    line_of = [n for n, line in enumerate(lines) for _ in line]
    notices = []
    for label, template in TEMPLATES:
        own = set(words_of(template))
        if len(own & set(words)) / len(own) < SHARE:
            continue
        whole = {n for n, line in enumerate(lines) if len(own & set(line)) / len(own) >= SHARE}
        runs = [[i for i, n in enumerate(line_of) if n == w and words[i] in own] for w in whole]
        blocks = [(run[0], run[-1] + 1) for run in runs]
        longest = int(len(words_of(template)) / SHARE + 1e-9)
        for i in range(len(words)):
            for j in range(i + 1, min(len(words), i + longest) + 1):
                if len(whole & set(line_of[i:j])) < 2:
                    blocks.append((i, j))
        rated = sorted((-len(own & set(words[i:j])) / len(own), j - i, i) for i, j in blocks)
        taken = set()
        for share, size, i in rated:
            if -share >= SHARE and not taken & set(range(i, i + size)):
                taken |= set(range(i, i + size))
                notices.append((label, line_of[i], -share))
        assert sum(x[0] == label for x in notices) >= len(whole)
    at = [i for i, _ in places]
    return len(words), (len(at), min(at, default=None), max(at, default=None), sorted({x for _, x in places})), sorted(notices)


def test_equals_every_line_with_every_template(spark):
    pick = random.Random(1)
    texts = [None, "", "\n\n", "MIT-License mit license", "cc\nby", "Cc by cc BY", "é mit", "mit"]
    for _ in range(150):  # made-up texts of notices with words left out, doubled and mixed up
        lines = []
        for _ in range(pick.randrange(1, 6)):
            words = pick.choice(TEMPLATES)[1].split()
            words = [w for w in words if pick.random() > 0.12] + pick.choices(["the", "of", "cat", "license"], k=pick.randrange(4))
            lines.append(" ".join(pick.sample(words, len(words)) if pick.random() < 0.3 else words))
        texts.append("\n".join(lines))
        texts.append("".join(x if x != " " or pick.random() > 0.15 else "\n" for x in texts[-1]))  # wrapped anywhere
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    hits = 0
    for row in find_licences(docs, keep=("doc_id",)).collect():
        n, phrases, notices = by_hand(texts[row.doc_id])
        assert (row.n_words, tuple(row.phrases)) == (n, phrases), texts[row.doc_id]
        assert sorted(map(tuple, row.notices)) == notices, texts[row.doc_id]
        hits += len(notices)
    assert hits > 100


def test_wrapped_notices(spark):
    wrapped = {
        "mit": "// Permission is hereby granted, free of charge, to any person obtaining a copy\n// of this software and associated documentation files (the \"Software\"), to deal",
        "bsd": " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following conditions\n *\n * are met:",
        "gpl": "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by",
    }
    docs = spark.createDataFrame([(label, f"A file.\n\n{text}\nmore text") for label, text in wrapped.items()], "doc_id string, text string")
    for row in find_licences(docs).collect():
        assert [tuple(n) for n in row.notices if n.label == row.doc_id] == [(row.doc_id, 2, 1.0)]


def test_odd_tables(spark):
    schema = "doc_id long, text string, phrases int, n_words string"
    assert find_licences(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "mit license", 1, "a"), (1, "mit license", 1, "a"), (None, None, None, None)]
    assert sorted(r.phrases.n for r in find_licences(spark.createDataFrame(rows, schema)).collect()) == [0, 1, 1]
