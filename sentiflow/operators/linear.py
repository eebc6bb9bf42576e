"""SGD logistic regression and passive-aggressive (PA-I) models, one pass per batch.

Both learners are sequential: each update depends on the previous one, and
the row order (ascending row_id) is part of the definition.  The plan
therefore shuffles training rows by batch key once, sorts within partitions
(a spillable external sort), and streams every partition through
``mapInPandas``.  The Python side keeps only the current batch's 512 weights,
never a whole batch, so memory stays constant however large a batch is; both
models come out of the same sorted pass.  Batches are spread over tasks; one
batch is one task, which the exact sequential definition requires.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow import FEATURE_WIDTH
from sentiflow.operators.features import DEFAULT_KEYS
from sentiflow.operators.naive_bayes import dot_sparse

# The pass runs in executor Python workers: ship this module's code with the
# task instead of requiring the package to be installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SGD_ALPHA = 1e-4
SGD_T0 = 1000.0
PA_C = 0.7
MAX_MARGIN = 700.0


def sparse_dot(w: np.ndarray, idx: np.ndarray, val: np.ndarray) -> float:
    """w . x summed one term at a time in bucket order, so the result never
    depends on how a vector library groups the additions."""
    total = 0.0
    for weight, v in zip(w[idx].tolist(), val.tolist()):
        total += weight * v
    return total


class LinearState:
    """Weights, bias and step count of both learners for one batch."""

    def __init__(self, width: int, start: dict | None = None):
        start = start or {}
        sgd = start.get("sgd")
        pa = start.get("pa")
        self.sgd_w = np.array(sgd["weights"], dtype=float) if sgd else np.zeros(width)
        self.sgd_b = float(sgd["bias"]) if sgd else 0.0
        self.sgd_t = int(sgd["steps"]) if sgd else 0
        self.pa_w = np.array(pa["weights"], dtype=float) if pa else np.zeros(width)
        self.pa_b = float(pa["bias"]) if pa else 0.0
        self.pa_steps = int(pa["steps"]) if pa else 0
        self.n_rows = 0

    def update(self, label: int, idx: np.ndarray, val: np.ndarray) -> None:
        y = 1.0 if label == 4 else -1.0
        self.n_rows += 1
        # SGD, logistic loss, L2 with the "optimal" schedule.
        eta = 1.0 / (SGD_ALPHA * (SGD_T0 + self.sgd_t))
        z = y * (sparse_dot(self.sgd_w, idx, val) + self.sgd_b)
        # exp(z) overflows past z ~ 709; beyond MAX_MARGIN the step is below 1e-300 and taken as 0.
        u = 0.0 if z > MAX_MARGIN else eta * y / (1.0 + math.exp(z))
        self.sgd_w *= 1.0 - SGD_ALPHA * eta
        self.sgd_w[idx] += u * val
        self.sgd_b += u
        self.sgd_t += 1
        # PA-I; an all-zero row carries no direction and is skipped.
        sq = sparse_dot(val, np.arange(len(val)), val)
        if sq > 0.0:
            loss = max(0.0, 1.0 - y * (sparse_dot(self.pa_w, idx, val) + self.pa_b))
            tau = min(PA_C, loss / sq)
            self.pa_w[idx] += tau * y * val
            self.pa_b += tau * y
        self.pa_steps += 1

    def rows(self, key: tuple) -> list[tuple]:
        return [(*key, "sgd", self.n_rows, self.sgd_b, self.sgd_w.tolist(), self.sgd_t),
                (*key, "pa", self.n_rows, self.pa_b, self.pa_w.tolist(), self.pa_steps)]


def _pass(keys: list[str], width: int, start: dict | None):
    columns = [*keys, "model", "n_rows", "bias", "weights", "steps"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = None
        state = None
        for pdf in batches:
            out: list[tuple] = []
            kcols = [pdf[k].to_numpy() for k in keys]
            labels = pdf["label"].to_numpy()
            idxs = pdf["idx"].to_numpy()
            vals = pdf["val"].to_numpy()
            for r in range(len(pdf)):
                rkey = tuple(kc[r].item() if hasattr(kc[r], "item") else kc[r] for kc in kcols)
                if rkey != key:
                    if state is not None:
                        out.extend(state.rows(key))
                    key = rkey
                    state = LinearState(width, (start or {}).get(rkey))
                state.update(int(labels[r]), np.asarray(idxs[r], dtype=np.int64),
                             np.asarray(vals[r], dtype=float))
            if out:
                yield pd.DataFrame(out, columns=columns)
        if state is not None:
            yield pd.DataFrame(state.rows(key), columns=columns)

    return run


def linear_schema(feats: DataFrame, keys) -> str:
    types = {f.name: f.dataType.simpleString() for f in feats.schema.fields}
    kdecl = ", ".join(f"{k} {types[k]}" for k in keys)
    return f"{kdecl}, model string, n_rows bigint, bias double, weights array<double>, steps bigint"


def fit_linear(feats: DataFrame, keys=DEFAULT_KEYS, width: int = FEATURE_WIDTH,
               start: dict | None = None) -> DataFrame:
    """keys, model ('sgd' | 'pa'), n_rows, bias, weights, steps from training rows by row_id.

    ``start`` optionally maps a batch key tuple to the models to continue from
    ({"sgd": {...}, "pa": {...}} with weights, bias and steps).
    """
    keys = list(keys)
    train = (feats.where("is_train").select(*keys, "row_id", "label", "idx", "val")
             .repartition(*keys)
             .sortWithinPartitions(*keys, "row_id"))
    return train.mapInPandas(_pass(keys, width, start), linear_schema(feats, keys))


def predict_linear(rows: DataFrame, models: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Add ``model`` and ``prediction`` (4 when weights . x + bias > 0, else 0) per linear model."""
    m = models.select(*keys, "model", F.col("weights").alias("_w"), F.col("bias").alias("_b"))
    margin = dot_sparse(F.col("_w")) + F.col("_b")
    return (rows.join(m, list(keys))
            .withColumn("prediction", F.when(margin > 0, F.lit(4)).otherwise(F.lit(0)))
            .drop("_w", "_b"))
