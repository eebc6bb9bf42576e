"""The shared classification pipeline: valid posts to features, models and predictions.

``post_features`` is the per-post TF-IDF table every learner reads; the
learners add grouped aggregates (naive Bayes, k-means) or one sorted pass
(SGD, PA) per batch.  Keys default to ``batch_id`` and can be any columns that
identify a batch (experiments use run_id and batch_seq).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.operators import features as feat
from sentiflow.operators import kmeans as km
from sentiflow.operators import linear as lin
from sentiflow.operators import naive_bayes as nb
from sentiflow.operators.metrics import confusion_counts, scores_from_counts
from sentiflow.operators.posts import valid_posts, with_split
from sentiflow.session import cut_lineage
from sentiflow.sources.tables import read_table

MODEL_ORDER = ("sgd", "nb", "pa")


def english_stop_words(spark: SparkSession, data_dir: str, list_name: str | None = "english") -> list[str]:
    return feat.stop_word_list(read_table(spark, data_dir, "stop_words"), list_name)


def labelled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid posts with their split side: row_id, batch_id, label, text, is_train."""
    return with_split(valid_posts(read_table(spark, data_dir, "tweet_posts")))


def term_counts(posts: DataFrame, stop_words: list[str] | None) -> DataFrame:
    """Posts with sparse raw counts (idx, tf); the text column is dropped."""
    return feat.term_count_rows(posts, stop_words).drop("text")


def post_features(tf_rows: DataFrame, keys=feat.DEFAULT_KEYS, idf_scope: str = "all") -> DataFrame:
    """Sparse TF-IDF per post (idx, tf, val) with the batch IDF.

    ``idf_scope="all"`` fits IDF over train and test posts of the batch;
    ``"train"`` over training posts only, so test posts cannot leak into it.
    """
    fit_rows = tf_rows if idf_scope == "all" else tf_rows.where("is_train")
    return feat.apply_idf(tf_rows, feat.idf_vectors(fit_rows, keys), keys)


def features_for(spark: SparkSession, data_dir: str, idf_scope: str = "all",
                 materialise: bool = True) -> DataFrame:
    """Sparse TF-IDF rows of the valid posts, split marked.

    The expensive part — scan, de-duplication, cleaning, tokenizing, hashing —
    feeds the IDF fit and every learner and scorer, so by default its output
    (sparse counts) is written once to the shared checkpoint folder, as is the
    one-row-per-batch IDF table; consumers then only re-run the cheap join of
    the two.
    """
    stops = english_stop_words(spark, data_dir)
    tf = term_counts(labelled_posts(spark, data_dir), stops)
    if materialise:
        tf = cut_lineage(tf)
    fit_rows = tf if idf_scope == "all" else tf.where("is_train")
    idf = feat.idf_vectors(fit_rows)
    if materialise:
        idf = cut_lineage(idf)
    return feat.apply_idf(tf, idf)


def all_predictions(feats: DataFrame, keys=feat.DEFAULT_KEYS,
                    nb_model: DataFrame | None = None, linear: DataFrame | None = None) -> DataFrame:
    """keys, row_id, model, label, prediction for the test posts of every batch with models."""
    keys = list(keys)
    test = feats.where(~F.col("is_train")).select(*keys, "row_id", "label", "idx", "val")
    nb_model = nb.fit_naive_bayes(feats, keys) if nb_model is None else nb_model
    linear = lin.fit_linear(feats, keys) if linear is None else linear
    p_nb = (nb.predict_naive_bayes(test, nb_model, keys)
            .select(*keys, "row_id", F.lit("nb").alias("model"), "label", "prediction"))
    p_lin = (lin.predict_linear(test, linear, keys)
             .select(*keys, "row_id", "model", "label", "prediction"))
    return p_lin.unionByName(p_nb)


def batch_scores(feats: DataFrame, keys=feat.DEFAULT_KEYS, predictions: DataFrame | None = None) -> DataFrame:
    """keys, model, n_train, n_test, accuracy, f1, precision, f1_swapped, precision_swapped."""
    keys = list(keys)
    preds = all_predictions(feats, keys) if predictions is None else predictions
    scores = scores_from_counts(confusion_counts(preds, [*keys, "model"]), [*keys, "model"])
    n_train = feats.where("is_train").groupBy(*keys).agg(F.count("*").alias("n_train"))
    return scores.join(n_train, keys).select(
        *keys, "model", "n_train", "n_test", "accuracy", "f1", "precision", "f1_swapped", "precision_swapped")


def nine_scores(scores: DataFrame, keys=("batch_id",)) -> DataFrame:
    """One wide row per batch: rounded accuracy, swapped F1 and swapped precision per model."""
    from sentiflow.operators.metrics import round_score
    keys = list(keys)
    wide = scores.groupBy(*keys).pivot("model", list(MODEL_ORDER)).agg(
        F.first("accuracy").alias("acc"), F.first("f1_swapped").alias("f1"),
        F.first("precision_swapped").alias("prec"))
    cols = []
    for metric in ("acc", "f1", "prec"):
        for m in MODEL_ORDER:
            cols.append(round_score(F.col(f"{m}_{metric}")).alias(f"{metric}_{m}"))
    out = wide.select(*keys, *cols)
    return out.na.drop(subset=out.columns[len(keys):])


def naive_bayes_rows(nb_model: DataFrame, keys=feat.DEFAULT_KEYS) -> DataFrame:
    """Naive Bayes models as rows of a model table."""
    return nb_model.select(*keys, F.lit("nb").alias("model"), F.col("label").alias("component"), "n_rows",
                           F.lit(None).cast("double").alias("bias"), F.col("sums").alias("weights"))


def linear_rows(linear: DataFrame, keys=feat.DEFAULT_KEYS) -> DataFrame:
    """SGD and PA models as rows of a model table."""
    return linear.select(*keys, "model", F.lit(0).alias("component"), "n_rows", "bias", "weights")


def model_rows(nb_model: DataFrame, linear: DataFrame, centroids: DataFrame, keys=feat.DEFAULT_KEYS) -> DataFrame:
    """All four models as rows: keys, model, component, n_rows, bias, weights."""
    keys = list(keys)
    rows_km = centroids.select(*keys, F.lit("kmeans").alias("model"), F.col("cluster").alias("component"),
                               "n_rows", F.lit(None).cast("double").alias("bias"), F.col("centroid").alias("weights"))
    return linear_rows(linear, keys).unionByName(naive_bayes_rows(nb_model, keys)).unionByName(rows_km)


def fit_all(feats: DataFrame, keys=feat.DEFAULT_KEYS):
    """(naive Bayes, linear, k-means) model DataFrames for every batch."""
    return nb.fit_naive_bayes(feats, keys), lin.fit_linear(feats, keys), km.fit_minibatch_kmeans(feats, keys)
