"""Multinomial naive Bayes fitted per batch by grouped sums.

The model of a batch is, per class, the training row count and the
per-bucket feature sums S.  Both are plain sums, so fitting is one grouped
aggregate with map-side combining, models of several batches add up, and no
training row ever leaves its executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiflow import FEATURE_WIDTH
from sentiflow.operators.features import DEFAULT_KEYS, dense, long_counts

ALPHA = 0.4


def dense_from_long(long_df: DataFrame, group_cols, value_col: str, out_col: str,
                    width: int = FEATURE_WIDTH, fill: float = 0.0) -> DataFrame:
    """Collapse (group, bucket, value) rows into one dense array per group.

    Only the buckets that a group has are shuffled and sorted; the others are
    filled in afterwards, in the group's own row.
    """
    group_cols = list(group_cols)
    entry = F.struct(F.col("bucket").cast("int").alias("bucket"), F.coalesce(F.col(value_col).cast("double"), F.lit(fill)).alias("_v"))
    return (long_df.groupBy(*group_cols).agg(F.sort_array(F.collect_list(entry)).alias("_e"))
            .select(*group_cols, dense(F.col("_e.bucket"), F.col("_e._v"), width, fill).alias(out_col)))


def theta_from_sums(sums, alpha: float = ALPHA, width: int = FEATURE_WIDTH):
    """(S_j + alpha) / (sum of S + alpha * width).

    The denominator is evaluated once per row and paired with every element,
    rather than re-summed inside the per-element function.
    """
    den = F.aggregate(sums, F.lit(0.0), lambda a, s: a + s) + F.lit(alpha * width)
    return F.zip_with(sums, F.array_repeat(den, F.size(sums)), lambda s, d: (s + alpha) / d)


def class_sums(train: DataFrame, keys=DEFAULT_KEYS, width: int = FEATURE_WIDTH) -> DataFrame:
    """keys, label, n_rows, sums ARRAY<DOUBLE>: per class training rows and feature sums."""
    gkeys = [*keys, "label"]
    counts = train.groupBy(*gkeys).agg(F.count("*").alias("n_rows"))
    s_long = (long_counts(train, gkeys, value_col="val", out_col="v")
              .groupBy(*gkeys, "bucket").agg(F.sum("v").alias("s")))
    sums = dense_from_long(s_long, gkeys, "s", "sums", width)
    zeros = F.array_repeat(F.lit(0.0), width)
    return (counts.join(sums, gkeys, "left")
            .select(*gkeys, "n_rows", F.coalesce("sums", zeros).alias("sums")))


def fit_naive_bayes(feats: DataFrame, keys=DEFAULT_KEYS, alpha: float = ALPHA,
                    width: int = FEATURE_WIDTH) -> DataFrame:
    """keys, label, n_rows, prior, theta (and the raw ``sums``) from the training rows."""
    cs = class_sums(feats.where("is_train"), keys, width)
    total = F.sum("n_rows").over(Window.partitionBy(*keys))
    return cs.select(*keys, "label", "n_rows", (F.col("n_rows") / total).alias("prior"),
                     theta_from_sums(F.col("sums"), alpha, width).alias("theta"), "sums")


def dot_sparse(dense_col, idx="idx", val="val"):
    """x . w for sparse x (idx, val) and a dense array w, summed in bucket order."""
    return F.aggregate(F.zip_with(idx, val, lambda i, v: v * F.get(dense_col, i)),
                       F.lit(0.0), lambda a, b: a + b)


def wide_model(model: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """One row per batch with log prior and log theta of classes 0 and 4 (null when absent)."""
    def pick(c, col):
        return F.max(F.when(F.col("label") == c, col))
    lt = F.transform("theta", lambda t: F.log(t))
    return model.groupBy(*keys).agg(
        pick(0, F.log("prior")).alias("lp0"), pick(0, lt).alias("lt0"),
        pick(4, F.log("prior")).alias("lp4"), pick(4, lt).alias("lt4"))


MODEL_PARTS = ("lp0", "lt0", "lp4", "lt4")


def log_score(label: int):
    """The log score of one class for a row joined with its ``wide_model``."""
    return F.col(f"lp{label}") + dot_sparse(F.col(f"lt{label}"))


def predict_naive_bayes(rows: DataFrame, model: DataFrame, keys=DEFAULT_KEYS, few_models: bool = False) -> DataFrame:
    """Add ``prediction``: the class with the higher log score; ties go to 0, and a lone class wins.

    Only batches with a model are scored, and each score is computed once.  A
    ``few_models`` are sent to all rows, so that those of one batch need not meet in one task.
    """
    pred = (F.when(F.col("lt4").isNull(), F.lit(0)).when(F.col("lt0").isNull(), F.lit(4))
            .when(log_score(4) > log_score(0), F.lit(4)).otherwise(F.lit(0)))
    wide = wide_model(model, keys)
    return rows.join(F.broadcast(wide) if few_models else wide, list(keys)).withColumn("prediction", pred).drop(*MODEL_PARTS)
