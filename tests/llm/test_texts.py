"""Operators that judge or score each text."""

import math
import random
import re
import textwrap
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentiflow.llm import contamination, context_tree, language, licenses, scoring
from sentiflow.llm.tables import read

PROSE = " ".join(f"Subject{i} follows part{i}, and matter{i} ends." for i in range(12))


def test_languages_of_held_out_documents(spark, mid_dir):
    docs = read(spark, mid_dir, "documents").select("doc_id", "lang")
    found = language.document_languages(spark, mid_dir).join(docs, "doc_id").filter("held_out").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in found)


def test_languages_by_the_definition_of_out_of_place(spark, make_docs, mixed_rows):
    size = 60

    def ranks(texts):
        counts = Counter()
        for text in texts:
            runs = groupby(f"\n{text or ''}\n", str.isalpha)
            letters = "".join("".join(c.lower()[0] for c in run) if is_word else "\x01" for is_word, run in runs)
            if len(letters) > 1:
                counts.update(letters[i:i + n] for n in (1, 2, 3) for i in range(len(letters) - n + 1))
        return {g: rank for rank, g in enumerate(sorted(counts, key=lambda g: (-counts[g], len(g), g))[:size])}

    labelled = [("aa", t) for _, t in mixed_rows[:20]] + [("bb", t) for _, t in mixed_rows[20:40]] + [("cc", "Thé wheel, the wheel.")]
    known = {lang: ranks(t for own, t in labelled if own == lang) for lang in ("aa", "bb", "cc")}
    profiles = language.fit_profiles(spark.createDataFrame(labelled, "lang string, text string"), size=size)
    docs = make_docs(mixed_rows)
    for r in docs.withColumn("found", language.identify(docs["text"], profiles, size)).collect():
        own = ranks([r["text"]])
        distances = [(sum(abs(profile[g] - rank) if g in profile else size for g, rank in own.items()), lang)
                     for lang, profile in known.items()]
        expected = (min(distances)[1], 1 - min(distances)[0] / (size * len(own))) if own else ("und", 0)
        assert (r["found"]["lang"], r["found"]["score"]) == (expected[0], pytest.approx(expected[1]))


def test_languages_of_odd_texts(spark, make_docs):
    labelled = spark.createDataFrame([("aa", "abab abba baab"), ("zz", "zyzy yzzy"), ("aa", None), (None, "zz")],
                                     "lang string, text string")
    docs = make_docs([(1, "ABBA!"), (2, "zyz 12"), (3, None), (4, "12 + 3"), (5, ""), (6, "baba " * 20000)])
    for learned, expected in ((labelled, {1: "aa", 2: "zz", 3: "und", 4: "und", 5: "und", 6: "aa"}),
                              (labelled.limit(0), dict.fromkeys(range(1, 7), "und"))):
        found = docs.withColumn("found", language.identify(docs["text"], language.fit_profiles(learned)))
        assert {r["doc_id"]: r["found"]["lang"] for r in found.collect()} == expected


def hits_by_definition(text, items):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    doc, hit, found = words(text), set(), set()
    for item, passage in items:
        passage = words(passage)
        n = min(10, len(passage))
        windows = {tuple(passage[i:i + n]) for i in range(len(passage) - n + 1)} if n else set()
        for i in range(len(doc) - n + 1):
            if n and tuple(doc[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(item))
    return len(doc), len(hit), sorted(found)


@pytest.mark.parametrize("words_per_pass", [contamination.WORDS_PER_PASS, 10])
def test_benchmark_passages(spark, make_docs, mixed_rows, words_per_pass):
    texts = [t for _, t in mixed_rows if t]
    items = [(10, texts[0]), (9, texts[4][30:200]), (8, "thére"), (7, "of and"), (6, None), (5, "!"), (10, texts[0]), (4, texts[9])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.mark_passages(make_docs(mixed_rows), benchmark, words_per_pass=words_per_pass).collect()
    got = sorted((r["text"] or "", r["found"]["n_words"], sum(s["end"] - s["start"] for s in r["found"]["spans"]),
                  r["found"]["items"]) for r in found)
    assert got == sorted((t or "", *hits_by_definition(t, items)) for _, t in mixed_rows)


def test_no_benchmark_leaves_all_documents(spark, make_docs):
    docs = make_docs([(1, "a b c"), (2, None)])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert contamination.keep_uncontaminated(docs, benchmark).count() == 2


def coded_by_definition(bits, depth=0):
    """Probability of bits, given as (context from the nearest byte on, bit), under the weighted tree below a context."""
    zeros, ones = (sum(bit == side for _, bit in bits) for side in (0, 1))
    own = math.exp(math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1)) / math.pi
    if depth == context_tree.DEPTH or not bits:
        return own
    below = {context[depth] for context, _ in bits}
    return own / 2 + math.prod(coded_by_definition([b for b in bits if b[0][depth] == byte], depth + 1) for byte in below) / 2


def test_tree_scores_by_the_recursive_definition(spark, monkeypatch):
    # Texts made up for the test.
    learned, others = ["the thin thing", "Then a thén", None, "the thin"], ["this thing thé", "", "xyz thin", None]
    depth = context_tree.DEPTH

    def bits(text):
        data = bytes([254] * depth) + text.lower().encode() + b"\xff"
        for i in range(depth, len(data)):
            for k in range(8):
                yield (k, data[i] >> (8 - k)), (data[i - depth:i][::-1], data[i] >> (7 - k) & 1)

    trees = defaultdict(list)
    for text in learned:
        for tree, bit in bits(text or ""):
            trees[tree].append(bit)
    docs = spark.createDataFrame([(t, k < len(learned)) for k, t in enumerate(learned + others)], "text string, learn boolean")
    docs = docs.withColumn("copy", F.col("text")).repartition(3)
    monkeypatch.setattr(scoring, "EVENTS_AT_ONCE", 5)
    for frequent in (0, 20, 1000):
        for r in scoring.score_texts(docs, F.col("learn"), frequent=frequent).collect():
            expected = sum(math.log10(coded_by_definition(trees[tree] + [bit]) / coded_by_definition(trees[tree]))
                           for tree, bit in bits(r["copy"] or ""))
            assert r["score"] == pytest.approx(expected, rel=1e-6)


def test_more_texts_give_more_contexts(spark, small_dir):
    docs = read(spark, small_dir, "documents").select("text", F.lit(True).alias("learn"))
    few, all_of_them = (scoring.count_keys(d).filter("key >= 0").count() for d in (docs.limit(20), docs))
    assert all_of_them > 2 * few


def test_tree_beats_words_on_held_out_texts(spark, mid_dir):
    found = scoring.document_scores(spark, mid_dir).filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert found[0] > found[1]


@pytest.mark.parametrize("frequent", [100_000, 300])
def test_word_scores_by_definition(make_docs, mixed_rows, frequent):
    docs = make_docs(mixed_rows)
    clashing = docs.select("doc_id", "quality", "text", *[F.lit(n).alias(n) for n in ("_row", "_own", "_more", "known", "log", "key", "score")])
    found = scoring.score_texts(clashing, F.col("doc_id") % 2 == 0, frequent=frequent)

    def tokens(text):
        return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]

    seen = Counter(w for i, t in mixed_rows if i is not None and i % 2 == 0 for w in tokens(t))
    total = sum(seen.values())
    for r in found.collect():
        words = tokens(mixed_rows[r["quality"]][1])
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in seen for w in words), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in words))
        assert r["score"] < 0


def test_scores_without_training_texts(make_docs):
    docs = make_docs([(1, "ab"), (2, None)])
    found = scoring.score_texts(docs, F.lit(False))
    assert {r["doc_id"]: round(r["score"] / math.log10(2)) for r in found.collect()} == {1: -24, 2: -8}


def test_license_notices(make_docs):
    docs = make_docs([(1, "Some text.\nReleased under the MIT License."), (2, "Licensed under CC BY-NC 4.0."),
                      (3, "My driving licence was lost on the way to town."), (4, None), (5, ""), (6, "No notice here."),
                      (7, "This work is licensed under the GNU General Public License, version 3.\nAll rights reserved.")])
    found = {(r["doc_id"], r["paragraph"]): r["family"] for r in licenses.find_notices(docs).collect()}
    assert found == {(1, 1): "MIT", (2, 0): "CC-BY-NC", (3, 0): "unknown", (7, 0): "GPL", (7, 1): "proprietary"}


# Common headers, and sentences that name a licence without granting it.
HEADERS = {
    "LGPL": "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\n"
            "License as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.",
    "AGPL": "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU Affero General Public License as\n"
            "published by the Free Software Foundation, either version 3 of the\nLicense, or (at your option) any later version.",
    "GPL": "This program is free software; you can redistribute it and/or modify it\nunder the terms of the GNU General Public License as published by the\n"
           "Free Software Foundation; either version 2 of the License, or (at your\noption) any later version.",
    "BSD": "Copyright (c) 2019, The Example Authors\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with or without\n"
           "modification, are permitted provided that the following conditions are met:",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\n"
           "copyright notice and this permission notice appear in all copies.",
    "EPL": "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\nwhich is available at"
           " https://www.eclipse.org/legal/epl-2.0/",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "CC-BY-ND": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    "CC-BY-NC-SA": "This article is licensed under CC BY-NC-SA 4.0.",
    "proprietary": "Copyright 2020 Example Press. All rights reserved.",
}
DENIED = ["This file is not licensed under the Apache License, Version 2.0.", "The library is no longer released under the MIT License.",
          "She lost her fishing license and had to pay a fine."]


def test_license_headers(make_docs):
    rows = [*enumerate([*HEADERS.values(), *DENIED])]
    found = {}
    for r in licenses.find_notices(make_docs(rows)).collect():
        found.setdefault(r["doc_id"], set()).add(r["family"])
    assert [found[i] for i, _ in rows] == [{family} for family in HEADERS] + [{"unknown"}] * len(DENIED)
    assert licenses.find_notices(make_docs(rows).limit(0)).collect() == []


def test_wrapped_license_notices(make_docs):
    gpl = ("This program is free software: you can redistribute it and/or modify\n"
           "it under the terms of the GNU General Public License as published by\n"
           "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without\n"
           "modification, are permitted provided that the following conditions are\nmet:")
    mpl = ("This Source Code Form is subject to the terms of the Mozilla Public\n"
           "License, v. 2.0. If a copy of the MPL was not distributed with this\n"
           "file, You can obtain one at https://mozilla.org/MPL/2.0/.")
    prose = "\n".join(f"subject{i} follows part{i} and matter{i}" for i in range(40))
    docs = make_docs([(1, f"A program.\n\n{gpl}\n\nIt runs."), (2, "/*\n * " + bsd.replace("\n", "\n * ") + "\n */"),
                      (3, "-- " + mpl.replace("\n", "\n-- ")), (4, f"{prose}\nReleased under the MIT License.\n{prose}"),
                      (5, f"{prose}\n{bsd}\n{prose}")])
    found = [(r["doc_id"], r["paragraph"], r["family"]) for r in licenses.find_notices(docs).collect()]
    assert sorted(f for f in found if f[0] < 5) == [(1, 2, "GPL"), (2, 1, "BSD"), (3, 0, "MPL-2.0"), (4, 40, "MIT")]
    assert {f[2] for f in found if f[0] == 5} == {"BSD"}
