"""Licence notices in documents: a trained paragraph classifier, confirmed by templates.

Paragraphs that speak of licences are turned into hashed word n-grams, and a
sparse logistic regression gives each licence family and ``unknown`` a
probability.  A family counts only if its probability beats what paragraphs
without a notice reach, and if the paragraph holds enough of one of the
family's template notices.  Notices are often wrapped, so lines are joined up to
the end of a sentence or a blank line first.
"""

from __future__ import annotations

import json

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.tables import read

UNKNOWN = "unknown"

# Typical notices of each licence family.
TEMPLATES = {
    "AGPL": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero"
        " General Public License as published by the Free Software Foundation",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance"
        " with the License.",
    ],
    "BSD": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0"
              " International License."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons"
                 " Attribution-NonCommercial 4.0 International License."],
    "CC-BY-NC-ND": ["Licensed under CC BY-NC-ND 4.0.", "This work is licensed under a Creative Commons"
                    " Attribution-NonCommercial-NoDerivatives 4.0 International License."],
    "CC-BY-NC-SA": ["Licensed under CC BY-NC-SA 4.0.", "This work is licensed under a Creative Commons"
                    " Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "CC-BY-ND": ["Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons"
                 " Attribution-NoDerivatives 4.0 International License."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons"
                 " Attribution-ShareAlike 4.0 International License."],
    "CC0": ["Dedicated to the public domain under CC0 1.0.", "To the extent possible under law, the author has waived"
            " all copyright and related rights to this work."],
    "EPL": ["Licensed under the Eclipse Public License 2.0.", "This program and the accompanying materials are made"
            " available under the terms of the Eclipse Public License"],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
    ],
    "ISC": ["Released under the ISC License.", "Permission to use, copy, modify, and/or distribute this software for any"
            " purpose with or without fee is hereby granted"],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser"
        " General Public License as published by the Free Software Foundation",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files",
    ],
    "MPL-2.0": ["Licensed under the Mozilla Public License 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["Released under the Unlicense.",
                  "This is free and unencumbered software released into the public domain."],
    "proprietary": ["All rights reserved.", "Copyright by the publisher. All rights reserved. No part of this text may"
                    " be reproduced without written permission."],
}

# Sentences that speak of licences, rights or permissions without granting any.
OTHER = [
    "He lost his driving licence after the accident.",
    "A fishing license costs forty dollars in this state.",
    "The minister said that the licence fee would rise next year.",
    "Their copyright dispute went to court in March.",
    "Workers demanded equal rights and better pay.",
    "The council granted permission for the new bridge.",
    "Open source software is used by many companies.",
    "The version of the story that he told was different.",
    "The general public was not allowed to enter the building.",
    "A warranty covers repairs for two years.",
    "She works for the foundation and writes free software reviews.",
    "The venue needs an alcohol license from the city.",
    "Doctors may lose their license to practise if they break this rule.",
    "The band sold the copyright of its early songs in 1988.",
    "Voting rights were extended to all adults that year.",
    "You need written permission from a parent to join the trip.",
    "After his death the painting passed into the public domain.",
    "The redistribution of land was the main demand of the farmers.",
    "A pilot licence takes two years and a lot of money.",
    "The magazine explains how authors can choose a license for their work.",
    "The clause about copyright was removed from the treaty.",
    "Her driving license had expired, and the officer sent her home.",
    "The company paid for a license to make the toys in Asia.",
    "With the permission of the owner they dug up the garden.",
]
# What a notice may not be preceded by, as the terms then do not hold.
DENIALS = ["This file is not", "The software is no longer", "Nothing here is", "This text has never been"]

# What a paragraph must mention to be classified at all; every template does.
CUES = (r"licen[cs]e|copyright|rights[\s*#/;%-]+reserved|redistribution|permission|public[\s*#/;%-]+domain"
        r"|\bcc[\s*#/;%-]*(?:by|0)\b")

COMMENT_MARKS = r"^[\s*#/;%-]+"  # what comments put before each line
SENTENCE_END = r"[\p{L}\p{N})\"”]{2}[.!?。]+[\s)\"”'*/]*$"
# Longer runs of lines without a sentence end are read in pieces, each half in the next one too.
LINES_PER_PIECE = 12

BUCKETS = 4096
MIN_TEMPLATE_SHARE = 0.6


def words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.+-]+|[.](?!\d)"), lambda w: w != "")


def ngrams(words: Column) -> Column:
    """Words, pairs and triples of words."""
    pairs = F.zip_with(words, F.slice(words, 2, 2**30), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, pairs, triples(words))


def triples(words: Column) -> Column:
    later = F.zip_with(F.slice(words, 2, 2**30), F.slice(words, 3, 2**30), lambda b, c: F.when(
        b.isNotNull() & c.isNotNull(), F.concat_ws(" ", b, c)))
    both = F.zip_with(words, later, lambda a, bc: F.when(bc.isNotNull(), F.concat_ws(" ", a, bc)))
    return F.filter(both, lambda t: t.isNotNull())


def _examples() -> list[tuple[str, str, bool]]:
    """(text, family, held out): each sentence whole, in company, and with each word left out in turn.

    Every fourth sentence without a notice is held out with all its variants,
    and so is one in four denials of each family's terms.
    """
    rows = []
    for family, texts in [*sorted(TEMPLATES.items()), (UNKNOWN, OTHER)]:
        for k, text in enumerate(texts):
            parts = text.split()
            variants = [text, f"{text} {OTHER[len(parts) % len(OTHER)]}", f"© 2024 The authors. {text}"]
            variants += [" ".join(parts[:i] + parts[i + 1:]) for i in range(len(parts)) if len(parts) > 4]
            rows += [(v, family, family == UNKNOWN and k % 4 == 3) for v in variants]
    granted = [text for _, texts in sorted(TEMPLATES.items()) for text in texts if text.split()[0] in ("Licensed", "Released")]
    rows += [(f"{denial} {text[0].lower()}{text[1:]}", UNKNOWN, (k + i) % len(DENIALS) == 0)
             for k, text in enumerate(granted) for i, denial in enumerate(DENIALS)]
    return rows


def fit_classifier(spark: SparkSession) -> tuple[LogisticRegressionModel, list[str], float]:
    """The model, its families in order, and the least probability at which a family is believed.

    That bound is what no sentence without a notice reaches among those that the model never saw.
    """
    families = [UNKNOWN, *sorted(TEMPLATES)]
    rows = json.dumps([{"text": t, "label": families.index(f), "held_out": h} for t, f, h in _examples()])
    examples = (spark.range(0, 1, 1, 1).select(F.inline(F.from_json(F.lit(rows), "array<struct<text string, label double, held_out boolean>>")))
                .withColumn("ngrams", ngrams(words(F.col("text")))))
    examples = HashingTF(inputCol="ngrams", outputCol="features", numFeatures=BUCKETS, binary=True).transform(examples)
    model = LogisticRegression(maxIter=60, regParam=0.002, elasticNetParam=0.2).fit(examples.filter("not held_out"))
    best = F.array_max(F.slice(vector_to_array("probability"), 2, len(families)))
    reached = model.transform(examples.filter("held_out and label = 0")).agg(F.max(best)).first()[0]
    return model, families, max(0.5, min(0.9, reached))


def paragraphs(text: Column) -> Column:
    """The paragraphs of a text as structs (paragraph, lines, inner).

    ``paragraph`` is the number of the first line.  A paragraph ends with a
    sentence at a line's end, or before a line without letters and digits.  The
    lines of longer ones are also given one by one, as ``inner``.
    """
    def cut(s: Column) -> Column:
        lines, kinds = s["lines"], s["kinds"]  # 0: blank, 1: goes on, 2: ends a sentence
        numbers = F.sequence(F.lit(0), F.size(lines) - 1)
        kind = lambda i: F.coalesce(F.get(kinds, i), F.lit(0))
        firsts = F.filter(numbers, lambda i: (kind(i) > 0) & (kind(i - 1) != 1))
        lasts = F.filter(numbers, lambda i: (kind(i) > 0) & ((kind(i) == 2) | (kind(i + 1) == 0)))

        def pieces(first: Column, last: Column) -> Column:
            half = LINES_PER_PIECE // 2
            joined = F.transform(F.sequence(first, F.greatest(first, last - half), F.lit(half)), lambda i: F.struct(
                i.alias("paragraph"), F.slice(lines, i + 1, F.least(F.lit(LINES_PER_PIECE), last - i + 1)).alias("lines"),
                F.lit(False).alias("inner")))
            single = F.transform(F.sequence(first, last), lambda i: F.struct(
                i.alias("paragraph"), F.slice(lines, i + 1, 1).alias("lines"), F.lit(True).alias("inner")))
            return F.when(last > first, F.concat(joined, single)).otherwise(joined)

        return F.flatten(F.zip_with(firsts, lasts, pieces))

    def with_kinds(lines: Column) -> Column:
        return F.struct(lines.alias("lines"), F.transform(lines, lambda x: F.when(~x.rlike(r"[\p{L}\p{N}]"), 0).when(
            x.rlike(SENTENCE_END), 2).otherwise(1)).alias("kinds"))

    # Arrays of one keep the lines from being split and judged again for each use.
    return F.flatten(F.transform(F.transform(F.array(F.split(text, "\n")), with_kinds), cut))


def joined_lines(lines: Column) -> Column:
    return F.array_join(F.transform(lines, lambda x: F.regexp_replace(x, COMMENT_MARKS, "")), " ")


def cued_paragraphs(text: Column) -> Column:
    """The ``paragraphs`` that speak of licences or rights, with their ``joined`` lines."""
    joined = F.transform(paragraphs(text), lambda p: F.struct(
        p["paragraph"].alias("paragraph"), p["lines"].alias("lines"), p["inner"].alias("inner"), joined_lines(p["lines"]).alias("joined")))
    return F.filter(joined, lambda p: F.lower(p["joined"]).rlike(CUES))


def with_next(cued: str) -> Column:
    """Each of the cued paragraphs with the text of the ``next`` one, which may grant what this one reserves."""
    def add(p: Column, i: Column) -> Column:
        # Single lines of the same paragraph may lie in between.
        later = F.filter(F.slice(cued, i + 2, 2 * LINES_PER_PIECE), lambda q: ~q["inner"] & (q["paragraph"] > p["paragraph"]))
        return p.withField("next", F.coalesce(F.get(later, 0)["joined"], F.lit("")))

    return F.transform(cued, add)


def _template_triples() -> Column:
    return F.create_map(*[c for family, texts in sorted(TEMPLATES.items()) for c in (
        F.lit(family), F.array(*[triples(words(F.lit(t))) for t in texts]))])


def _held_share(templates: Column, text_triples: Column) -> Column:
    """The largest share of a template's triples that a text holds."""
    return F.array_max(F.transform(templates, lambda t: F.size(F.array_intersect(t, text_triples)) / F.greatest(F.size(t), F.lit(1))))


def find_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each paragraph that speaks of licences or rights.

    Columns: doc_id, paragraph (the number of its first line in the text, from 0),
    family (``unknown`` if none is confirmed), probability of the most likely
    family, template_share (how much of a template notice the paragraph holds) and
    notice (its text).  A line that holds a notice by itself is reported too, and
    instead of the paragraph around it if that holds no more of the notice.  Rights
    that are reserved right before a licence are not reported, as the licence
    grants them.  Null and empty texts have no paragraphs, an empty table gives
    no rows, and columns other than the two named are not read.  Repeated rows
    and lines are reported each time, and a notice in two pieces of a very long
    paragraph may be reported for both.
    """
    model, families, least = fit_classifier(docs.sparkSession)
    rows = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .filter(F.lower("text").rlike(CUES))
            .select("doc_id", cued_paragraphs(F.col("text")).alias("cued")).select("doc_id", F.inline(with_next("cued")))
            .withColumn("words", words(F.col("joined")))
            .withColumn("ngrams", ngrams(F.col("words"))))
    features = HashingTF(inputCol="ngrams", outputCol="features", numFeatures=BUCKETS, binary=True).transform(rows)
    scored = (model.transform(features)
              .withColumn("known", F.slice(vector_to_array("probability"), 2, len(families)))
              .withColumn("probability", F.array_max("known"))
              .withColumn("likely", F.get(F.lit(families[1:]), (F.array_position("known", F.col("probability")) - 1).cast("int"))))
    own = F.element_at(_template_triples(), F.col("likely"))
    every = F.flatten(F.map_values(_template_triples()))
    by_line = F.exists("lines", lambda x: F.lower(x).rlike(CUES) & (
        _held_share(own, triples(words(joined_lines(F.array(x))))) >= F.col("template_share")))
    told = F.when(F.col("inner"), _held_share(every, triples(F.col("words"))) >= MIN_TEMPLATE_SHARE).when(
        (F.size("lines") > 1) & (F.col("template_share") >= MIN_TEMPLATE_SHARE), ~by_line).otherwise(True)
    licences = F.flatten(F.map_values(F.map_filter(_template_triples(), lambda family, _: family != "proprietary")))
    granted = (F.col("likely") == "proprietary") & (F.col("next") != "") & (
        _held_share(licences, triples(words(F.col("next")))) >= MIN_TEMPLATE_SHARE)
    return (scored.withColumn("template_share", _held_share(own, triples(F.col("words")))).filter(told & ~granted)
            .select("doc_id", "paragraph", F.when((F.col("probability") >= least) & (
                F.col("template_share") >= MIN_TEMPLATE_SHARE), F.col("likely")).otherwise(UNKNOWN).alias("family"),
                "probability", "template_share", F.array_join("lines", "\n").alias("notice")))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of all documents."""
    return find_notices(read(spark, data_dir, "documents"))
