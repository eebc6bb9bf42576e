"""How far the classifiers can be trusted: later batches, cross-validation, doubtful labels, chance.

Cross-validation fits no model twice.  Term counts of posts add up, so the
counts of all folds but one are the total less that fold, and they give that
fold's IDF and naive Bayes model.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow import CLASSES, FEATURE_WIDTH
from sentiflow.functions import text as T
from sentiflow.operators import features as feat
from sentiflow.operators import linear as lin
from sentiflow.operators import models as M
from sentiflow.operators import naive_bayes as nb
from sentiflow.operators.asof import last_before
from sentiflow.operators.fold_scores import fold_scores
from sentiflow.operators.metrics import confusion_counts, scores_from_counts
from sentiflow.operators.posts import key_hash, valid_posts
from sentiflow.plans.pipeline import (MODEL_ORDER, all_predictions, english_stop_words, features_for, labelled_posts, linear_rows,
                                      naive_bayes_rows, term_counts)
from sentiflow.session import new_work_dir, stored
from sentiflow.sources.tables import read_table

FOLDS = 5


def next_batch_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_id: int = 0) -> DataFrame:
    """batch_id, model, model_batch_id, n_posts, accuracy, f1_swapped, precision_swapped.

    Every batch's models are saved with their IDF.  Each batch's posts are then
    scored with the saved models of the last batch before it that could train,
    which shows whether models hold on posts that arrive later.
    """
    out_dir = out_dir or new_work_dir(spark, "next-batch")
    counts = stored(term_counts(labelled_posts(spark, data_dir), english_stop_words(spark, data_dir)))
    idf = stored(feat.idf_vectors(counts))
    feats = feat.apply_idf(counts, idf)
    rows = (naive_bayes_rows(nb.fit_naive_bayes(feats)).unionByName(linear_rows(lin.fit_linear(feats)))
            .unionByName(M.idf_row(idf, ["batch_id"])))
    M.save_run(rows.withColumn("run_id", F.lit(run_id).cast("long")), f"{out_dir}/models")

    batches = counts.groupBy("batch_id").agg(F.max("is_train").alias("trains"))
    pairs = last_before(batches, "batch_id", "trains", "model_batch_id").where("model_batch_id IS NOT NULL")
    keys = ["model_batch_id"]
    saved = (M.read_models(spark, f"{out_dir}/models").where(F.col("run_id") == run_id)
             .withColumnRenamed("batch_id", "model_batch_id"))
    posts = feat.apply_idf(counts.join(pairs.select("batch_id", *keys), "batch_id"), M.idf_from_rows(saved, keys), keys)
    by_bayes = nb.predict_naive_bayes(posts, M.nb_from_rows(saved, keys), keys).withColumn("model", F.lit("nb"))
    by_line = lin.predict_linear(posts, M.linear_from_rows(saved, keys).drop("n_rows"), keys)
    by = ["batch_id", "model", "model_batch_id"]
    predicted = by_bayes.select(*by, "label", "prediction").unionByName(by_line.select(*by, "label", "prediction"))
    return scores_from_counts(confusion_counts(predicted, by), by).select(
        *by, F.col("n_test").alias("n_posts"), "accuracy", "f1_swapped", "precision_swapped")


def fold() -> Column:
    """A post's fold; the last one is the test side of the usual split."""
    return F.floor(key_hash(3500) % 100 / (100 // FOLDS)).cast("int")


def _other_folds(rows: DataFrame, *by: str) -> DataFrame:
    """``n``, summed for each fold over all folds but that one: a row counts for every fold except its own."""
    others = F.filter(F.sequence(F.lit(0), F.lit(FOLDS - 1)), lambda k: k != F.col("fold"))
    return rows.withColumn("fold", F.explode(others)).groupBy("fold", *by).agg(F.sum("n").alias("n"))


def cross_validated(posts: DataFrame, stop_words: list[str], widths: tuple[int, ...] = (FEATURE_WIDTH,),
                    smoothings: tuple[float, ...] = (nb.ALPHA,), keep: tuple[str, ...] = ()) -> DataFrame:
    """row_id, label, width, smoothing, score_0, score_4 of posts, by models that never saw the post's fold.

    The score of a class that the model lacks is null, as are both without a
    model.  ``keep`` names further columns of ``posts`` to return.
    """
    # All widths take their buckets from one pass over the text.
    terms = feat.with_terms(posts.withColumn("fold", fold()), stop_words)
    for width in widths:
        terms = feat.with_hashed_counts(terms, width=width).withColumnsRenamed({"idx": f"idx_{width}", "tf": f"tf_{width}"})
    sets = F.array(*[F.struct(F.lit(w).alias("width"), F.col(f"idx_{w}").alias("idx"), F.col(f"tf_{w}").alias("tf")) for w in widths])
    counts = stored(terms.select("row_id", "label", "fold", *keep, F.explode(sets).alias("s")).select(
        "row_id", "label", "fold", *keep, "s.*"))

    # From here on, tables of a size set by the widths only.
    sizes = stored(counts.groupBy("width", "fold", "label").agg(F.count("*").alias("n")))
    used = F.explode(F.arrays_zip(F.col("idx").alias("bucket"), F.col("tf").alias("tf"))).alias("u")
    buckets = stored(counts.select("width", "fold", "label", used).groupBy("width", "fold", "label", "u.bucket").agg(
        F.sum("u.tf").alias("tf"), F.count("*").alias("df")))
    n_posts = _other_folds(sizes, "width").withColumnRenamed("n", "n_posts")
    idfs, models = [], []
    for width in widths:
        here = buckets.where(F.col("width") == width)
        df = _other_folds(here.select("fold", "bucket", F.col("df").alias("n")), "bucket")
        df = nb.dense_from_long(df, ["fold"], "n", "df", width)
        idf = n_posts.where(F.col("width") == width).join(df, "fold", "left").select(
            "width", "fold", F.transform(F.coalesce("df", F.array_repeat(F.lit(0).cast("long"), width)),
                                         lambda d: F.log((F.col("n_posts") + 1) / (d + 1))).alias("idf"))
        tf = _other_folds(here.select("fold", "label", "bucket", F.col("tf").alias("n")), "label", "bucket")
        tf = nb.dense_from_long(tf, ["fold", "label"], "n", "tf", width)
        sums = F.zip_with(F.coalesce("tf", F.array_repeat(F.lit(0.0), width)), "idf", lambda t, i: t * i)
        model = (_other_folds(sizes.where(F.col("width") == width), "label").join(tf, ["fold", "label"], "left").join(idf, "fold")
                 .select("width", "fold", "label", "n", sums.alias("sums"),
                         (F.col("n") / F.sum("n").over(Window.partitionBy("fold"))).alias("prior")))
        idfs.append(idf)
        models += [model.select("width", "fold", "label", "prior", F.lit(a).alias("smoothing"),
                                nb.theta_from_sums(F.col("sums"), a, width).alias("theta")) for a in smoothings]
    idf, model = stored(_union(idfs)), stored(_union(models))
    return fold_scores(counts, idf, model, smoothings, ("row_id", "label", *keep, "width"))


def _union(parts: list[DataFrame]) -> DataFrame:
    first, *rest = parts
    for part in rest:
        first = first.unionByName(part)
    return first


def _right() -> Column:
    """Whether the higher score is the label's; ties go to 0, and a lone class wins.  Without scores nothing is right."""
    says_4 = F.col("score_0").isNull() | (F.col("score_4") > F.col("score_0"))
    scored = F.col("score_0").isNotNull() | F.col("score_4").isNotNull()
    return scored & (F.coalesce(says_4, F.lit(False)) == (F.col("label") == 4))


def tune_naive_bayes(spark: SparkSession, data_dir: str, widths: tuple[int, ...] = (256, 512, 1024),
                     smoothings: tuple[float, ...] = (0.1, 0.4, 1.0)) -> DataFrame:
    """width, smoothing, n_posts, accuracy, is_best: which feature width and smoothing to use.

    Accuracy comes from five-fold cross-validation over all valid posts.  The
    best setting has the highest accuracy, then the smaller width and smoothing.
    """
    posts = valid_posts(read_table(spark, data_dir, "tweet_posts"))
    scores = cross_validated(posts, english_stop_words(spark, data_dir), widths, smoothings)
    found = scores.groupBy("width", "smoothing").agg(F.count("*").alias("n_posts"), F.count_if(_right()).alias("hits"))
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.desc("accuracy"), "width", "smoothing"))
    return found.select("width", "smoothing", "n_posts", (F.col("hits") / F.col("n_posts")).alias("accuracy")).withColumn(
        "is_best", rank == 1)


def suspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """row_id, label, text, margin of posts whose label is probably wrong, for a second look.

    A model that never saw the post scores the other label higher, by ``margin``.
    """
    posts = valid_posts(read_table(spark, data_dir, "tweet_posts"))
    other_less_own = F.when(F.col("label") == 0, F.col("score_4") - F.col("score_0")).otherwise(F.col("score_0") - F.col("score_4"))
    scores = cross_validated(posts, english_stop_words(spark, data_dir), keep=("text",))
    return scores.select("row_id", "label", "text", other_less_own.alias("margin")).where("margin > 0")


def seen_text_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """seen, n_posts, accuracy: does naive Bayes do better on posts whose words it met in training?

    A post is seen if a post of another fold has the same words in the same
    order, as retweets do.
    """
    posts = valid_posts(read_table(spark, data_dir, "tweet_posts"))
    words = F.filter(T.tokenize(T.clean_text("text")), lambda t: t != "")
    # 256 bits stand for the words; lengths keep joined words apart.
    digest = F.sha2(F.array_join(F.transform(words, lambda t: F.concat(F.length(t), F.lit(":"), t)), ""), 256)
    posts = posts.withColumn("words", digest)
    scores = cross_validated(posts, english_stop_words(spark, data_dir), keep=("words",))
    judged = scores.select("words", fold().alias("fold"), _right().alias("hit"))
    # Counts per words and fold come first, so that words of very many posts meet in a few rows.
    counts = stored(judged.groupBy("words", "fold").agg(F.count("*").alias("n"), F.count_if("hit").alias("hits")))
    elsewhere = counts.groupBy("words").agg((F.count("*") > 1).alias("seen"))
    return counts.join(elsewhere, "words").groupBy("seen").agg(
        F.sum("n").alias("n_posts"), (F.sum("hits") / F.sum("n")).alias("accuracy"))


def two_sided_p(fewer: int, total: int) -> float:
    """The chance that ``total`` throws of a fair coin come out at least as uneven as ``fewer`` to the rest."""
    if not total:
        return 1.0
    at_fewer = math.lgamma(total + 1) - math.lgamma(fewer + 1) - math.lgamma(total - fewer + 1) - total * math.log(2)
    # The chances of fewer heads still, relative to that of ``fewer``; they fall fast.
    term = together = 1.0
    for heads in range(fewer, 0, -1):
        term *= heads / (total - heads + 1)
        together += term
        if term < 1e-18 * together:
            break
    return min(1.0, 2 * math.exp(at_fewer) * together)


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """model_a, model_b, n_both, n_only_a, n_only_b, n_neither, p_value: is one model better, or only luckier?

    Compares the three classifiers and their majority vote on the same test
    posts.  ``p_value`` is the chance of so uneven a result if both were equally good.
    """
    predicted = all_predictions(features_for(spark, data_dir))
    right = predicted.groupBy("batch_id", "row_id").agg(*[
        F.max(F.when(F.col("model") == m, F.col("label") == F.col("prediction"))).alias(m) for m in MODEL_ORDER])
    votes = sum(F.col(m).cast("int") for m in MODEL_ORDER)
    right = right.dropna().withColumn("vote", votes >= 2)  # with two classes, two right models are the majority
    # At most 16 rows: how often each combination of right and wrong models occurs.
    models = sorted([*MODEL_ORDER, "vote"])
    combinations = right.groupBy(*models).agg(F.count("*").alias("n")).collect()
    rows = []
    for a, b in itertools.combinations(models, 2) if combinations else ():
        n = {pair: sum(r["n"] for r in combinations if (r[a], r[b]) == pair) for pair in itertools.product((True, False), repeat=2)}
        only_a, only_b = n[True, False], n[False, True]
        rows.append((a, b, n[True, True], only_a, only_b, n[False, False], two_sided_p(min(only_a, only_b), only_a + only_b)))
    return spark.createDataFrame(rows, "model_a string, model_b string, n_both bigint, n_only_a bigint, n_only_b bigint, "
                                       "n_neither bigint, p_value double")
