"""Score posts with naive Bayes models of folds, whose number does not grow with the posts.

All models together are a few megabytes, so every task has them as arrays and
takes each post's sums from there, instead of joining each post with a row
that holds a whole model.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow import CLASSES
from sentiflow.operators.naive_bayes import wide_model

# Executors get this module's code with the task, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FoldModels:
    """The models of each width and fold one behind the other, in one array for each smoothing and class."""

    def __init__(self, idf: list, models: list, smoothings: tuple[float, ...]):
        self.place = {(r["width"], r["fold"]): i for i, r in enumerate(idf)}
        self.starts = np.cumsum([0, *(r["width"] for r in idf)])
        self.idf = np.concatenate([np.array(r["idf"]) for r in idf] or [np.zeros(0)])
        # A class that a model lacks has no score: NaN, which is null outside.
        self.log_theta = {(a, c): np.full(len(self.idf), np.nan) for a in smoothings for c in CLASSES}
        self.log_prior = {(a, c): np.full(len(idf), np.nan) for a in smoothings for c in CLASSES}
        for r in models:
            i = self.place[r["width"], r["fold"]]
            for c in CLASSES:
                if r[f"lt{c}"] is not None:
                    self.log_theta[r["smoothing"], c][self.starts[i]:self.starts[i + 1]] = r[f"lt{c}"]
                    self.log_prior[r["smoothing"], c][i] = r[f"lp{c}"]

    def scores(self, width: np.ndarray, fold: np.ndarray, lengths: np.ndarray, idx: np.ndarray, tf: np.ndarray):
        """For each smoothing and class the log scores of all posts; a post has the next ``lengths`` entries of ``idx`` and ``tf``."""
        place = np.full(len(width), -1)
        for (w, f), i in self.place.items():
            place[(width == w) & (fold == f)] = i
        row_of = np.repeat(np.arange(len(width)), lengths)
        known = place[row_of] >= 0
        row_of, at = row_of[known], self.starts[place[row_of[known]]] + idx[known]
        val = tf[known] * self.idf[at]
        for key, log_theta in self.log_theta.items():
            prior = np.append(self.log_prior[key], np.nan)[place]
            # Terms are added one after the other, in order of their buckets.
            yield key, prior + np.bincount(row_of, weights=val * log_theta[at], minlength=len(width))


def _score(models: FoldModels, smoothings: tuple[float, ...], columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            lengths = rows["idx"].value_lengths().to_numpy(zero_copy_only=False)
            found = dict(models.scores(rows["width"].to_numpy(), rows["fold"].to_numpy(), lengths,
                                       rows["idx"].flatten().to_numpy(), rows["tf"].flatten().to_numpy()))
            for a in smoothings:
                scores = [pa.array(found[a, c], mask=np.isnan(found[a, c])) for c in CLASSES]
                yield pa.RecordBatch.from_arrays([*(rows[c] for c in columns), pa.array(np.full(len(lengths), a)), *scores],
                                                 [*columns, "smoothing", *(f"score_{c}" for c in CLASSES)])

    return run


def fold_scores(counts: DataFrame, idf: DataFrame, model: DataFrame, smoothings: tuple[float, ...], keep: tuple[str, ...]) -> DataFrame:
    """``keep``, smoothing, score_0, score_4 of all rows of ``counts`` (width, fold, idx, tf), once for each smoothing.

    ``idf`` has a row for each width and fold, ``model`` one for each class and
    smoothing of these.  Scores are null for a class that the model lacks, and without a model.
    """
    smoothings = tuple(map(float, smoothings))
    # Their size is set by the widths, folds and smoothings only.
    models = FoldModels(idf.collect(), wide_model(model, ["width", "fold", "smoothing"]).collect(), smoothings)
    kept = counts.select(*keep).schema
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", smoothing double, score_0 double, score_4 double"
    needed = counts.select(*dict.fromkeys([*keep, "width", "fold", "idx", "tf"]))
    return needed.mapInArrow(_score(models, smoothings, list(keep)), ddl)
