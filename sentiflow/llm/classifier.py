"""Quality scores from a kernel classifier over document statistics.

Each text becomes a few statistics (lengths, shares of symbols, capitals and
repeats, ...).  Random Fourier features turn them into a vector whose dot
products approximate a Gaussian kernel.  Ridge regression on these features
needs only the sums of a small matrix and vector over the labelled rows, which
every partition adds up by itself.  Isotonic regression then turns its output
into the share of good documents among those with a like output.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.tables import id_remainder, read, stored

FOLDS, HELD_OUT_FOLD = 3, 1

N_FEATURES = 256
WIDTH = 4.0  # of the kernel, in standard deviations of the statistics
RIDGE = 1e-3  # per labelled row
PARTS = 5  # of the labelled rows; each is calibrated with a model that did not see it
STEPS = 2000  # to which the ridge output is rounded for the calibration
SUMS_TASKS = 8  # the driver adds up as many partial sums at most

STATISTICS = ("log_chars", "log_words", "chars_per_word", "log_words_per_line", "capitals", "digits", "non_ascii", "symbols",
              "separators", "punctuation", "sentence_ends", "exclamations", "distinct_words", "distinct_runs",
              "commonest_word", "repeated_lines")

BLANKS = b" \t\n\v\f\r"


def _byte_kinds() -> np.ndarray:
    """For each byte, the kinds it counts for: a column for every entry of ``kinds``."""
    kinds = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", bytes(range(128, 256)), b"#*$%&<>{}=_~^\\@+", b"|\xbb\xab\xb7", b",;:.!?", b".!?", b"!"]
    return np.array([[byte in kind for kind in kinds] for byte in range(256)], np.float64)


BYTE_KINDS = _byte_kinds()


def statistics(text: str | None) -> np.ndarray:
    """The numbers of ``STATISTICS`` for one text; null counts as empty."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    n = max(1, len(words))
    chars = max(1, sum(map(len, words)))
    capitals, digits, non_ascii, symbols, separators, punctuation, ends, exclamations = (
        np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ BYTE_KINDS)
    lines = [line for line in data.split(b"\n") if line.strip(BLANKS)]
    runs = set(zip(words, words[1:], words[2:]))
    return np.array([
        np.log1p(chars), np.log1p(len(words)), chars / n, np.log(n / max(1, len(lines))), capitals / chars, digits / chars,
        non_ascii / chars, symbols / n, separators / n, punctuation / n, ends / n, exclamations / n, len(set(words)) / n,
        (len(runs) + 1) / max(1, len(words) - 1), max(Counter(words).values(), default=0) / n,
        1 - len(set(lines)) / max(1, len(lines))])


def text_statistics(text: Column) -> Column:
    """``statistics`` of a text column, as an array."""
    def arrays(texts: pa.Array) -> pa.Array:
        return pa.array((statistics(t.as_py()) for t in texts), pa.list_(pa.float64()))

    return F.arrow_udf(arrays, "array<double>")(text)


class FourierFeatures:
    """Cosines of random projections; their dot products approximate exp(-distance^2 / (2 width^2))."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray, n: int = N_FEATURES, width: float = WIDTH, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.mean, self.deviation = mean, np.where(deviation > 1e-9, deviation, 1.0)
        self.directions = rng.standard_normal((len(mean), n)) / width
        self.phases = rng.uniform(0, 2 * np.pi, n)

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        """One row of features for each row of statistics, with a 1 at its end."""
        # Far outliers would only add noise, as the kernel is 0 there.
        scaled = np.clip((rows - self.mean) / self.deviation, -10, 10)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack((waves, np.ones(len(rows))))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64).reshape(len(column), len(STATISTICS))


def _normal_equations(features: FourierFeatures):
    """A function for ``mapInArrow``: the sums Z'Z and Z'y of each part of a partition's (part, statistics, label) rows."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros((PARTS, N_FEATURES + 1, N_FEATURES + 2)), False
        for batch in batches:
            seen = True
            z, part = features(_matrix(batch.column(1))), batch.column(0).to_numpy()
            both = np.column_stack((z, batch.column(2).to_numpy()))
            for k in range(PARTS):
                total[k] += z[part == k].T @ both[part == k]
        if seen:
            yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    return sums


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The total of a partition's partial sums."""
    total = 0.0
    for batch in batches:
        for one in batch.column(0):
            total = total + np.frombuffer(one.as_py())
    if not isinstance(total, float):
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` in weighted squares: neighbours out of order are pooled."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            value, weight, n = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + value * weight) / (last[1] + weight)
            last[1] += weight
            last[2] += n
    return np.repeat([p[0] for p in pools], [p[2] for p in pools])


class QualityModel:
    """Ridge weights over Fourier features, and the calibration of their output."""

    def __init__(self, features: FourierFeatures, weights: np.ndarray, outputs: np.ndarray, shares: np.ndarray):
        self.features, self.weights, self.outputs, self.shares = features, weights, outputs, shares

    def score(self, statistics_col: Column) -> Column:
        """The share of good documents to expect, from 0 to 1."""
        def scores(rows: pa.Array) -> pa.Array:
            found = np.interp(self.features(_matrix(rows)) @ self.weights, self.outputs, self.shares)
            return pa.array(np.clip(found, 0.0, 1.0))

        return F.arrow_udf(scores, "double")(statistics_col)


def fit_quality(labelled: DataFrame, key_col: str, statistics_col: str, label_col: str) -> QualityModel | None:
    """A model of ``label_col`` (0 to 1), or None if no row has a label.

    Every labelled row counts.  Rows are divided into ``PARTS`` by their key;
    the sums of all parts but one give the model whose output on that part is
    used for the calibration.  The driver receives sums and counts of fixed
    size only.  Rows without a label teach nothing.
    """
    rows = labelled.select(
        F.pmod(F.xxhash64(key_col), F.lit(PARTS)).cast("int").alias("part"), F.col(statistics_col).alias("statistics"),
        F.col(label_col).cast("double").alias("label")).dropna(subset=["label"])
    rows = stored(rows)
    one = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    found = rows.agg(F.count("*"), *map(F.avg, one), *map(F.stddev_pop, one)).first()
    if not found[0]:
        return None
    mean, deviation = np.array(found[1:], np.float64).reshape(2, -1)
    features = FourierFeatures(mean, deviation)
    partial = rows.mapInArrow(_normal_equations(features), "sums binary").repartition(SUMS_TASKS).mapInArrow(_added, "sums binary")
    sums = sum(np.frombuffer(row["sums"]) for row in partial.collect()).reshape(PARTS, N_FEATURES + 1, N_FEATURES + 2)

    def ridge(total: np.ndarray) -> np.ndarray:
        n_rows = total[-1, -2]  # the last feature is always 1
        return np.linalg.solve(total[:, :-1] + np.eye(len(total)) * (RIDGE * n_rows + 1e-6), total[:, -1])

    unseen = np.array([ridge(sums.sum(0) - own) for own in sums])

    def outputs(part: pa.Array, statistics: pa.Array) -> pa.Array:
        return pa.array((features(_matrix(statistics)) * unseen[part.to_numpy()]).sum(1))

    step = F.round(F.least(F.greatest(F.arrow_udf(outputs, "double")("part", "statistics"), F.lit(-0.5)), F.lit(1.5)) * STEPS)
    seen = (rows.select(step.cast("int").alias("step"), "label").groupBy("step")
            .agg(F.avg("label").alias("share"), F.count("*").alias("n")).toPandas().sort_values("step"))
    shares = isotonic(seen["share"].to_numpy(), seen["n"].to_numpy())
    return QualityModel(features, ridge(sums.sum(0)), seen["step"].to_numpy() / STEPS, shares)


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column, key_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> DataFrame:
    """(``key_col``, learned, score) for each row of ``docs``, with a model learned from ``labels`` where ``learn`` holds.

    Texts of any length are used whole, and a null text counts as empty.
    Repeated rows are scored alike, and each counts when learning; several
    labels of one key count as their mean.  Labels that are null or belong to
    no row teach nothing, and without any label all scores are 0.5.  An empty
    table gives an empty one.  Columns other than the key and the text are not
    read.
    """
    rows = stored(docs.select(F.col(key_col).alias("key"), learn.alias("learned"), text_statistics(F.col(text_col)).alias("statistics")))
    means = labels.groupBy(F.col(key_col).alias("key")).agg(F.avg(label_col).alias("label"))
    model = fit_quality(rows.filter("learned").join(means, "key"), "key", "statistics", "label")
    score = model.score(F.col("statistics")) if model else F.lit(0.5)
    return rows.select(F.col("key").alias(key_col), "learned", score.alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document; one fold of the ids is held out of learning to measure accuracy."""
    found = score_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"),
                          id_remainder("doc_id", FOLDS) != HELD_OUT_FOLD)
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"))
