"""Language-model scores of documents by context-tree weighting.

The model predicts a text byte by byte, and each byte bit by bit, from the
bytes before it (see ``context_tree``).  Its contexts are rows of a table that
grows with the texts.  Tasks work out the parts of the trees below the last two
bytes; the small rest above them is shared by all.  The most frequent events
then go to every task that scores texts, and all others are joined.

A word model (each word's share of the training words, smoothed) gives a
second score to compare with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm import context_tree as tree
from sentiflow.llm.counting import Counts, key_slots, places
from sentiflow.llm.tables import byte_views, free_name, groups_of_bytes, id_remainder, read
from sentiflow.llm.words import END, START, joined, word_keys
from sentiflow.session import cut_lineage

FOLDS, HELD_OUT_FOLD = 10, 0
WORD_SMOOTHING = 0.1
# Byte events and words that every task holds; rarer ones are joined.
FREQUENT = 1_500_000
# Events whose trees a task works out at once, if their last two context bytes do not have more.
EVENTS_AT_ONCE = 500_000


def _keys(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The byte events of a buffer and their places, then its words and theirs.  Words are negative, events are not."""
    at = np.flatnonzero(data != START)
    words, begins = word_keys(data)
    return tree.byte_events(data)[at], at, words | np.int64(-2**63), begins


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    learned, others = Counts(), Counts()
    for batch in batches:
        learn = batch.column(1).to_numpy(zero_copy_only=False)
        views = byte_views(batch.column(0))
        for counts, side in ((learned, learn), (others, ~learn)):
            chosen = [view for view, use in zip(views, side) if use]
            for first, beyond in groups_of_bytes(chosen):
                events, _, words, _ = _keys(joined(chosen[first:beyond], tree.DEPTH)[0])
                counts.add(events)
                counts.add(words)
    for counts, share in ((learned, 1), (others, 0)):
        keys, n = counts.merge()
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n * share), pa.array(n)], ["key", "n", "seen"])


def count_keys(texts: DataFrame) -> DataFrame:
    """Count (key, n, seen) the byte events and words of (text, learn) rows: ``n`` in texts to learn from, ``seen`` in all."""
    return cut_lineage(texts.mapInArrow(_count_keys, "key long, n long, seen long")
                       .groupBy("key").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen")))


def _whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Regroup the columns of sorted events so that no part of the trees is divided."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append([column.to_numpy() for column in batch.columns])
        size += len(waiting[-1][0])
        if size >= EVENTS_AT_ONCE:
            columns = [np.concatenate(c) for c in zip(*waiting)]
            parts = columns[0] >> tree.PART_SHIFT
            cut = np.searchsorted(parts, parts[-1])  # the last part may go on
            if cut:
                yield [c[:cut] for c in columns]
            waiting, size = [[c[cut:] for c in columns]], len(parts) - cut
    if size:
        yield [np.concatenate(c) for c in zip(*waiting)]


def _top_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for events, n, _ in _whole_parts(batches):
        for top, *_ in tree.bit_trees(events, n):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in top], list(top._fields))


def event_scores(counts: DataFrame) -> DataFrame:
    """The log10 probability (key, seen, log) of each counted byte event under the tree of those to learn from."""
    events = counts.filter("key >= 0")
    # Checkpoints keep partitions and their order, so both passes find whole parts.
    events = cut_lineage(events.repartition(F.shiftright("key", tree.PART_SHIFT)).sortWithinPartitions("key"))
    tops = events.mapInArrow(_top_contexts, "node long, zeros double, ones double, coded double").toArrow().sort_by("node")
    tops = tree.Contexts(*(tops[name].to_numpy() for name in tree.Contexts._fields))
    _, _, fixed, share = tree.climb(tops, tree.TOP)
    above = counts.sparkSession.sparkContext.broadcast((tops.node, fixed, share))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n, seen in _whole_parts(batches):
            log = tree.log_probabilities(keys, n, *above.value)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(seen), pa.array(log)], ["key", "seen", "log"])

    return events.mapInArrow(scores, "key long, seen long, log double")


def _most_seen(logs: DataFrame, most: int) -> pa.Table:
    """The keys seen most often, ``most`` at most, in order; keys seen equally often are taken together or not at all."""
    held, least = 0, None
    for row in logs.groupBy("seen").agg(F.count("*").alias("keys")).orderBy(F.desc("seen")).toLocalIterator():
        held += row["keys"]
        if held > most:
            break
        least = row["seen"]
    chosen = logs.filter(F.col("seen") >= least) if least else logs.limit(0)
    return chosen.toArrow().sort_by("key")


SCORES = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("score", pa.float64()),
                    ("rare", pa.list_(pa.int64()))])
SCORES_DDL = "n_tokens long, n_known long, base double, score double, rare array<long>"


def score_texts(docs: DataFrame, learn: Column, text_col: str = "text", frequent: int = FREQUENT) -> DataFrame:
    """Add n_tokens, n_known, train_tokens, base_score and score to ``docs``, having learned from its rows where ``learn`` is true.

    ``score`` is the context-tree model's log10 probability of the lower-cased
    text and its end; a null text is empty.  ``base_score`` is the word model's.
    Each row is scored by itself, so repeated rows get equal scores, and columns
    named like the five are replaced.  Without texts to learn from all bits are
    even and no word is known; an empty table gives an empty one.
    """
    counts = count_keys(docs.select(F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn")))
    is_word, is_end = F.col("key") < 0, (F.col("key") >= 0) & (F.col("key") % 256 == END)
    n_words, n_different, n_texts = (x or 0 for x in counts.agg(
        F.sum(F.when(is_word, F.col("n"))), F.count_if(is_word & (F.col("n") > 0)), F.sum(F.when(is_end, F.col("n")))).first())
    train_tokens, vocabulary = n_words + n_texts, n_different + (n_texts > 0)
    floor = train_tokens + WORD_SMOOTHING * (vocabulary + 1)
    end_log = float(np.log10((n_texts + WORD_SMOOTHING) / floor))
    words = counts.filter(is_word).select("key", "seen", (F.col("n") > 0).cast("long").alias("known"),
                                          F.log10((F.col("n") + WORD_SMOOTHING) / floor).alias("log"))
    logs = cut_lineage(words.unionByName(event_scores(counts).withColumn("known", F.lit(0).cast("long"))))
    held = _most_seen(logs, frequent)
    # The last place is for keys that would stand after all others.
    keys, seen, known, log = (np.append(held[name].to_numpy(), last) for name, last in (
        ("key", 2**63 - 1), ("seen", 0), ("known", 0), ("log", 0.0)))
    model = docs.sparkSession.sparkContext.broadcast((keys, key_slots(keys, seen), known, log))

    def one_group(views: list[np.ndarray]) -> Iterator[dict]:
        table, slots, known, log = model.value
        data, starts = joined(views, tree.DEPTH)
        owner = np.repeat(np.arange(len(views)), np.diff(np.append(starts, len(data))))
        events, event_at, words, word_at = _keys(data)
        sums, rare = [], []
        for keys, at in ((events, event_at), (words, word_at)):
            doc, place = owner[at], places(keys, table, slots)
            found = table[place] == keys
            sums.append([np.bincount(doc, x, len(views)) for x in (np.ones(len(doc)), known[place] * found, log[place] * found)])
            rare.append((doc[~found], keys[~found]))
        (_, _, score), (n_words, n_known, base) = sums
        doc, keys = (np.concatenate(c) for c in zip(*rare))
        keys = np.split(keys[np.argsort(doc, kind="stable")], np.cumsum(np.bincount(doc, minlength=len(views)))[:-1])
        for i in range(len(views)):
            yield {"n_tokens": int(n_words[i]) + 1, "n_known": int(n_known[i]) + (n_texts > 0), "base": base[i] + end_log,
                   "score": score[i], "rare": keys[i]}

    def texts(column: pa.Array) -> pa.Array:
        views = byte_views(column)
        return pa.array((r for a, b in groups_of_bytes(views) for r in one_group(views[a:b])), SCORES)

    row, own, more = (free_name(docs, n) for n in ("_row", "_own", "_more"))
    scored = cut_lineage(docs.select(*[c for c in docs.columns if c != text_col],
                                     F.monotonically_increasing_id().alias(row),
                                     F.arrow_udf(texts, SCORES_DDL)(F.col(text_col)).alias(own)))
    is_word = F.col("key") < 0
    rare = (scored.select(F.col(row).alias("row"), F.explode(f"{own}.rare").alias("key")).groupBy("row", "key")
            .agg(F.count("*").alias("times")).join(logs, "key").groupBy(F.col("row").alias(row))
            .agg(F.struct(F.sum(F.col("times") * F.col("known")).alias("known"),
                          F.sum(F.when(is_word, F.col("times") * F.col("log"))).alias("base"),
                          F.sum(F.when(~is_word, F.col("times") * F.col("log"))).alias("score")).alias(more)))

    def total(first: str, second: str) -> Column:
        return F.col(f"{own}.{first}") + F.coalesce(F.col(f"{more}.{second}"), F.lit(0))

    return (scored.join(rare, row, "left")
            .withColumns({"n_tokens": F.col(f"{own}.n_tokens"), "n_known": total("n_known", "known"),
                          "train_tokens": F.lit(train_tokens).cast("long"),
                          "base_score": total("base", "base"), "score": total("score", "score")})
            .drop(row, own, more))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under models of the documents outside the held-out fold."""
    held_out = id_remainder("doc_id", FOLDS) == HELD_OUT_FOLD
    docs = read(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return score_texts(docs, ~F.col("held_out"))
