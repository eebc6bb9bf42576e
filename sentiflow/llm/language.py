"""Language identification with rank-order n-gram profiles.

A profile lists the most frequent letter n-grams (runs of one to three letters
and word edges) of a language in order of frequency.  A document gets the same
kind of list, and the language whose profile has the smallest out-of-place
distance wins: each n-gram adds the difference of its two ranks, or the profile
size if the language does not list it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.llm.tables import id_remainder, read

PROFILE_SIZE = 400
UNKNOWN = "und"
FOLDS, HELD_OUT_FOLD = 4, 2

_EDGE = 1  # stands for everything between two words
_BITS = np.uint64(21)  # of a code point


@cache
def _letters() -> np.ndarray:
    """Each code point's lower-case letter, or ``_EDGE`` where it is not a letter."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else _EDGE for i in range(0x110000)], np.uint32)


def ngrams(text: str) -> np.ndarray:
    """Codes of all runs of one to three letters and word edges; empty if the text has no letter."""
    s = _letters().take(np.frombuffer(f"\n{text}\n".encode("utf-32-le", "replace"), np.uint32))
    edge = s == _EDGE
    if edge.all():
        return np.empty(0, np.uint64)
    s = s[np.flatnonzero(~(edge & np.append(edge[1:], False)))].astype(np.uint64)
    pairs = s[:-1] << _BITS | s[1:]
    return np.concatenate((s, pairs, pairs[:-1] << _BITS | s[2:]))


def most_frequent(codes: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent codes, most frequent first; equal counts in order of code."""
    found, counts = np.unique(codes, return_counts=True)
    return found[np.argsort(-counts, kind="stable")[:size]]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (lang, text) rows: the n-grams of each language with their counts in this partition."""
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    waiting: dict[str, list[np.ndarray]] = {}

    def settle(lang: str) -> None:
        codes, counts = np.unique(np.concatenate(waiting.pop(lang)), return_counts=True)
        if lang in totals:
            merged, at = np.unique(np.concatenate((totals[lang][0], codes)), return_inverse=True)
            counts = np.bincount(at, np.concatenate((totals[lang][1], counts))).astype(np.int64)
            codes = merged
        totals[lang] = codes, counts

    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            held = waiting.setdefault(lang.as_py(), [])
            held.append(ngrams(text.as_py()))
            if len(held) >= 256 or len(held[-1]) > 1_000_000:
                settle(lang.as_py())
    for lang in list(waiting):
        settle(lang)
    for lang, (codes, counts) in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(codes), pa.string()), pa.array(codes.astype(np.int64)), pa.array(counts)],
            ["lang", "ngram", "n"])


def fit_profiles(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text",
                 size: int = PROFILE_SIZE) -> DataFrame:
    """Profiles (lang, ngram, rank) of each language in ``labelled``; rows without text or language teach nothing."""
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    counts = (rows.mapInArrow(_count_ngrams, "lang string, ngram long, n long")
              .groupBy("lang", "ngram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    return (counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)
            .select("lang", "ngram", (F.col("rank") - 1).alias("rank")))


def identify(text: Column, profiles: DataFrame, size: int = PROFILE_SIZE) -> Column:
    """A struct (lang, score) for each text, by the smallest out-of-place distance.

    ``profiles`` holds at most ``size`` rows per language, so it is sent to
    every task.  The score is 1 for a perfect match of ranks and 0 if no n-gram
    is known.  Texts that are null or have no letter, and all texts if nothing
    was learned, are ``und`` with score 0.  Equal distances go to the language
    that sorts first.  Texts of any length are read whole, and each is judged by
    itself, so repeated rows get equal results; no other column is read.
    """
    rows = profiles.toPandas().sort_values(["lang", "ngram"])
    known = [(lang, g["ngram"].to_numpy(np.uint64), g["rank"].to_numpy(np.int64)) for lang, g in rows.groupby("lang")]

    def one(text: str | None) -> dict:
        own = most_frequent(ngrams(text or ""), size)
        if not len(own) or not known:
            return {"lang": UNKNOWN, "score": 0.0}
        place = np.arange(len(own))
        distances = []
        for lang, codes, ranks in known:
            at = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
            distances.append((int(np.where(codes[at] == own, abs(ranks[at] - place), size).sum()), lang))
        distance, lang = min(distances)
        return {"lang": lang, "score": max(0.0, 1 - distance / (size * len(own)))}

    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    def texts(column: pa.Array) -> pa.Array:
        return pa.array((one(t.as_py()) for t in column), kind)

    return F.arrow_udf(texts, "lang string, score double")(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; one fold of the ids is held out of learning to measure accuracy."""
    docs = read(spark, data_dir, "documents")
    held_out = id_remainder("doc_id", FOLDS) == HELD_OUT_FOLD
    found = identify(F.col("text"), fit_profiles(docs.filter(~held_out)))
    return (docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
