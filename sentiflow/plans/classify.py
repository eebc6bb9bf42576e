"""Per-batch learners, predictions and scores over the labelled posts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions.text import clean_text as clean_col
from sentiflow.operators import kmeans as km
from sentiflow.operators import linear as lin
from sentiflow.operators import naive_bayes as nb
from sentiflow.operators.metrics import confusion_counts as count_pairs
from sentiflow.operators.metrics import scores_from_counts
from sentiflow.plans.pipeline import (all_predictions, batch_scores, features_for, labelled_posts,
                                      nine_scores)
from sentiflow.plans import text_jobs
from sentiflow.plans.score_job import save_scores, score_log_lines
from sentiflow.session import new_work_dir

_KEYS = ["batch_id"]


def fit_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """batch_id, label, n_rows, prior, theta of every batch's naive Bayes model."""
    return nb.fit_naive_bayes(features_for(spark, data_dir)).drop("sums")


def predict_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """batch_id, row_id, label, prediction for test posts of batches with a model."""
    feats = features_for(spark, data_dir)
    test = feats.where(~F.col("is_train"))
    return nb.predict_naive_bayes(test, nb.fit_naive_bayes(feats)).select(
        "batch_id", "row_id", "label", "prediction")


def _linear(spark, data_dir, model):
    return (lin.fit_linear(features_for(spark, data_dir)).where(F.col("model") == model)
            .select("batch_id", "n_rows", "bias", "weights"))


def fit_passive_aggressive(spark: SparkSession, data_dir: str) -> DataFrame:
    """batch_id, n_rows, bias, weights of the PA-I model (C = 0.7), one pass by row_id."""
    return _linear(spark, data_dir, "pa")


def fit_sgd_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """batch_id, n_rows, bias, weights of one SGD pass on logistic loss."""
    return _linear(spark, data_dir, "sgd")


def predict_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """batch_id, row_id, model, label, prediction of the SGD and PA models on test posts."""
    feats = features_for(spark, data_dir)
    test = feats.where(~F.col("is_train"))
    return lin.predict_linear(test, lin.fit_linear(feats)).select(
        "batch_id", "row_id", "model", "label", "prediction")


def fit_minibatch_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """batch_id, cluster, n_rows, centroid of the two-cluster model of each batch."""
    return km.fit_minibatch_kmeans(features_for(spark, data_dir))


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """batch_id, row_id, cluster of each test post (nearest centre, ties to 0)."""
    feats = features_for(spark, data_dir)
    return km.assign_clusters(feats.where(~F.col("is_train")), km.fit_minibatch_kmeans(feats)).select(
        "batch_id", "row_id", "cluster")


def centroid_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """batch_id, cluster, bucket, value: every centre in long form."""
    return km.centroid_table(km.fit_minibatch_kmeans(features_for(spark, data_dir)))


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """batch_id, row_id, cluster, x0, x1 for training posts, clustered by the final centres."""
    feats = features_for(spark, data_dir)
    assigned = km.assign_clusters(feats.where("is_train"), km.fit_minibatch_kmeans(feats))
    return assigned.select("batch_id", "row_id", "cluster",
                           _coordinate(0).alias("x0"), _coordinate(1).alias("x1"))


def _coordinate(j: int):
    """A sparse row's feature value at bucket ``j`` (0 when absent)."""
    return F.coalesce(F.get(F.col("val"), F.array_position("idx", j).cast("int") - 1), F.lit(0.0))


def kmeans_batch_clusters(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """batch_id, cluster, n_train, n_test, n_test_4: cluster sizes for both split sides.

    The centres are saved as a table in ``out_dir/centres`` (by default in a fresh
    folder of the checkpoint root), and posts are assigned to the saved ones.
    """
    out_dir = out_dir or new_work_dir(spark, "batch-clusters")
    feats = features_for(spark, data_dir)
    km.fit_minibatch_kmeans(feats).write.parquet(f"{out_dir}/centres")
    cents = spark.read.parquet(f"{out_dir}/centres")
    test = km.assign_clusters(feats.where(~F.col("is_train")), cents)
    sizes = test.groupBy("batch_id", "cluster").agg(
        F.count("*").alias("n_test"),
        F.sum(F.when(F.col("label") == 4, 1).otherwise(0)).cast("long").alias("n_test_4"))
    return (cents.select("batch_id", "cluster", F.col("n_rows").alias("n_train"))
            .join(sizes, ["batch_id", "cluster"], "left")
            .select("batch_id", "cluster", "n_train",
                    F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"),
                    F.coalesce("n_test_4", F.lit(0)).cast("long").alias("n_test_4")))


def _predictions(spark, data_dir):
    return all_predictions(features_for(spark, data_dir))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """batch_id, model, label, prediction, n over test posts."""
    return count_pairs(_predictions(spark, data_dir))


def _scores(spark, data_dir):
    preds = _predictions(spark, data_dir)
    return scores_from_counts(count_pairs(preds))


def accuracy_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """batch_id, model, n_test, accuracy."""
    return _scores(spark, data_dir).select("batch_id", "model", "n_test", "accuracy")


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """batch_id, model, f1 (standard) and f1_swapped (truth and prediction exchanged)."""
    return _scores(spark, data_dir).select("batch_id", "model", "f1", "f1_swapped")


def weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """batch_id, model, precision (standard) and precision_swapped (the logged form)."""
    return _scores(spark, data_dir).select("batch_id", "model", "precision", "precision_swapped")


def table_scores(spark: SparkSession, data_dir: str, idf_scope: str = "all") -> DataFrame:
    """Per batch and model: n_train, n_test and the five scores (no side effects)."""
    return batch_scores(features_for(spark, data_dir, idf_scope))


def nine_score_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """batch_id and the nine rounded logged scores, in log order."""
    return nine_scores(table_scores(spark, data_dir))


def write_score_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """batch_id, line: the line of each batch in the score log.

    Writes the score table to ``out_dir/scores`` and the text log, in order of
    batch_id, to ``out_dir/score_log`` (by default in a fresh folder of the
    checkpoint root).
    """
    out_dir = out_dir or new_work_dir(spark, "score-log")
    return score_log_lines(nine_scores(save_scores(table_scores(spark, data_dir), out_dir)))


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """batch_id, row_id, text (cleaned), label, prediction of naive Bayes on test posts."""
    feats = features_for(spark, data_dir)
    preds = nb.predict_naive_bayes(feats.where(~F.col("is_train")), nb.fit_naive_bayes(feats))
    texts = labelled_posts(spark, data_dir).where("NOT is_train").select("row_id", clean_col("text").alias("text"))
    return preds.join(texts, "row_id").select("batch_id", "row_id", "text", "label", "prediction")


def nb_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """batch_id, n_train, n_test, accuracy of naive Bayes on held-out posts."""
    feats = features_for(spark, data_dir)
    test = feats.where(~F.col("is_train"))
    preds = nb.predict_naive_bayes(test, nb.fit_naive_bayes(feats))
    acc = preds.groupBy("batch_id").agg(
        F.count("*").alias("n_test"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
    n_train = feats.where("is_train").groupBy("batch_id").agg(F.count("*").alias("n_train"))
    return acc.join(n_train, "batch_id").select("batch_id", "n_train", "n_test", "accuracy")


def train_idf_batch_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the table job's scores, with IDF fitted on training posts only."""
    return table_scores(spark, data_dir, idf_scope="train")


# Reference SQL (DuckDB dialect) for the naive Bayes jobs, built on the
# feature SQL of the text jobs.
_SPLIT = ("(('0x' || substr(md5('3500:' || CAST(row_id AS VARCHAR)), 1, 8))::BIGINT % 100) < 80")

FIT_NAIVE_BAYES_SQL = f"""
WITH f AS ({text_jobs.TFIDF_FEATURES_SQL}),
tr AS (SELECT row_id, batch_id, label FROM ({text_jobs.VALID_POSTS_SQL}) WHERE {_SPLIT}),
cnt AS (SELECT batch_id, label, count(*) AS n_rows FROM tr GROUP BY batch_id, label),
tot AS (SELECT batch_id, sum(n_rows) AS n FROM cnt GROUP BY batch_id),
s AS (SELECT tr.batch_id, tr.label, f.bucket, sum(f.value) AS s
      FROM f JOIN tr ON f.row_id = tr.row_id GROUP BY tr.batch_id, tr.label, f.bucket),
g AS (SELECT c.batch_id, c.label, b.bucket, coalesce(s.s, 0) AS s
      FROM cnt c CROSS JOIN range(512) AS b(bucket)
      LEFT JOIN s ON s.batch_id = c.batch_id AND s.label = c.label AND s.bucket = b.bucket),
th AS (SELECT batch_id, label, list(s ORDER BY bucket) AS sums FROM g GROUP BY batch_id, label)
SELECT c.batch_id, c.label, c.n_rows, c.n_rows / t.n AS prior,
       list_transform(th.sums, lambda x: (x + 0.4) / (list_sum(th.sums) + 0.4 * 512)) AS theta
FROM cnt c JOIN tot t ON c.batch_id = t.batch_id JOIN th ON th.batch_id = c.batch_id AND th.label = c.label
"""

PREDICT_NAIVE_BAYES_SQL = f"""
WITH f AS ({text_jobs.TFIDF_FEATURES_SQL}),
m AS ({FIT_NAIVE_BAYES_SQL}),
lt AS (SELECT batch_id, label, unnest(theta) AS t, generate_subscripts(theta, 1) - 1 AS bucket FROM m),
te AS (SELECT row_id, batch_id, label FROM ({text_jobs.VALID_POSTS_SQL})
       WHERE NOT ({_SPLIT}) AND batch_id IN (SELECT batch_id FROM m)),
sc AS (SELECT te.row_id, te.batch_id, te.label, m.label AS cls,
              ln(m.prior) + coalesce(sum(f.value * ln(lt.t)), 0) AS score
       FROM te JOIN m ON te.batch_id = m.batch_id
       LEFT JOIN f ON f.row_id = te.row_id
       LEFT JOIN lt ON lt.batch_id = te.batch_id AND lt.label = m.label AND lt.bucket = f.bucket
       GROUP BY te.row_id, te.batch_id, te.label, m.label, m.prior)
SELECT batch_id, row_id, label,
       CASE WHEN max(score) FILTER (WHERE cls = 4) > max(score) FILTER (WHERE cls = 0)
              OR max(score) FILTER (WHERE cls = 0) IS NULL THEN 4 ELSE 0 END AS prediction
FROM sc GROUP BY batch_id, row_id, label
"""

NB_HOLDOUT_ACCURACY_SQL = f"""
WITH p AS ({PREDICT_NAIVE_BAYES_SQL}),
tr AS (SELECT batch_id, count(*) AS n_train FROM ({text_jobs.VALID_POSTS_SQL}) WHERE {_SPLIT} GROUP BY batch_id)
SELECT p.batch_id, tr.n_train, count(*) AS n_test, avg(CASE WHEN p.prediction = p.label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM p JOIN tr ON p.batch_id = tr.batch_id GROUP BY p.batch_id, tr.n_train
"""


def _sq_dist_sql(a: str, b: str) -> str:
    return f"list_sum(list_transform(range(1, 513), lambda i: ({a}[i] - {b}[i]) * ({a}[i] - {b}[i])))"


_DENSE_POSTS_SQL = f"""
f AS ({text_jobs.TFIDF_FEATURES_SQL}),
vp AS (SELECT row_id, batch_id, label, {_SPLIT} AS is_train FROM ({text_jobs.VALID_POSTS_SQL})),
g AS (SELECT vp.row_id, vp.batch_id, vp.label, vp.is_train, b.bucket, coalesce(f.value, 0) AS x
      FROM vp CROSS JOIN range(512) AS b(bucket)
      LEFT JOIN f ON f.row_id = vp.row_id AND f.bucket = b.bucket),
x AS (SELECT row_id, batch_id, label, is_train, list(x ORDER BY bucket) AS v
      FROM g GROUP BY row_id, batch_id, label, is_train)"""

_KMEANS_CTES = f"""{_DENSE_POSTS_SQL},
u AS (SELECT row_id, batch_id, v,
             (CAST('0x' || substr(md5('100:' || CAST(row_id AS VARCHAR)), 1, 8) AS UBIGINT) + 0.5) / 4294967296 AS u
      FROM x WHERE is_train),
s0 AS (SELECT batch_id, arg_min(v, (u, row_id)) AS s0 FROM u GROUP BY batch_id),
dd AS (SELECT u.*, s0.s0, {_sq_dist_sql('u.v', 's0.s0')} AS d2 FROM u JOIN s0 ON u.batch_id = s0.batch_id),
s1 AS (SELECT batch_id, arg_min(v, (-ln(u) / d2, row_id)) AS s1 FROM dd WHERE d2 > 0 GROUP BY batch_id),
a AS (SELECT dd.row_id, dd.batch_id, dd.v,
             CASE WHEN {_sq_dist_sql('dd.v', 's1.s1')} < {_sq_dist_sql('dd.v', 'dd.s0')} THEN 1 ELSE 0 END AS cluster
      FROM dd JOIN s1 ON dd.batch_id = s1.batch_id),
el AS (SELECT batch_id, cluster, i, sum(xv) AS s
       FROM (SELECT batch_id, cluster, unnest(v) AS xv, generate_subscripts(v, 1) AS i FROM a)
       GROUP BY batch_id, cluster, i),
cn AS (SELECT batch_id, cluster, count(*) AS n_rows FROM a GROUP BY batch_id, cluster),
km AS (SELECT el.batch_id, el.cluster, cn.n_rows, list(el.s / cn.n_rows ORDER BY el.i) AS centroid
       FROM el JOIN cn ON el.batch_id = cn.batch_id AND el.cluster = cn.cluster
       GROUP BY el.batch_id, el.cluster, cn.n_rows),
pair AS (SELECT batch_id, max(centroid) FILTER (WHERE cluster = 0) AS c0,
                max(centroid) FILTER (WHERE cluster = 1) AS c1 FROM km GROUP BY batch_id),
near AS (SELECT x.row_id, x.batch_id, x.label, x.is_train, x.v,
                CASE WHEN {_sq_dist_sql('x.v', 'pair.c1')} < {_sq_dist_sql('x.v', 'pair.c0')} THEN 1 ELSE 0 END AS cluster
         FROM x JOIN pair ON x.batch_id = pair.batch_id)"""

FIT_MINIBATCH_KMEANS_SQL = f"WITH {_KMEANS_CTES}\nSELECT batch_id, cluster, n_rows, centroid FROM km"

CENTROID_TABLE_SQL = (f"WITH {_KMEANS_CTES}\nSELECT batch_id, cluster, CAST(generate_subscripts(centroid, 1) - 1 AS INTEGER)"
                      " AS bucket, unnest(centroid) AS value FROM km")

ASSIGN_CLUSTERS_SQL = f"WITH {_KMEANS_CTES}\nSELECT batch_id, row_id, cluster FROM near WHERE NOT is_train"

CLUSTER_MEMBERS_SQL = (f"WITH {_KMEANS_CTES}\nSELECT batch_id, row_id, cluster, v[1] AS x0, v[2] AS x1"
                       " FROM near WHERE is_train")

KMEANS_BATCH_CLUSTERS_SQL = f"""WITH {_KMEANS_CTES},
t AS (SELECT batch_id, cluster, count(*) AS n_test, count(*) FILTER (WHERE label = 4) AS n_test_4
      FROM near WHERE NOT is_train GROUP BY batch_id, cluster)
SELECT km.batch_id, km.cluster, km.n_rows AS n_train, coalesce(t.n_test, 0) AS n_test,
       coalesce(t.n_test_4, 0) AS n_test_4
FROM km LEFT JOIN t ON km.batch_id = t.batch_id AND km.cluster = t.cluster
"""

TRAINING_COLUMNS_SQL = f"WITH {_DENSE_POSTS_SQL}\nSELECT row_id, batch_id, is_train, label, v AS features FROM x"

PREDICTION_TABLE_SQL = f"""
WITH p AS ({PREDICT_NAIVE_BAYES_SQL}), c AS ({text_jobs.CLEAN_TEXT_SQL})
SELECT p.batch_id, p.row_id, c.clean AS text, p.label, p.prediction FROM p JOIN c ON p.row_id = c.row_id
"""


# Reference SQL for the one-pass linear learners: a recursive CTE visits each
# batch's training posts in row_id order, one step per post, carrying both
# models' 512 weights and bias.
_LINEAR_CTES = f"""{_DENSE_POSTS_SQL},
tr AS (SELECT batch_id, row_id, CASE WHEN label = 4 THEN 1.0 ELSE -1.0 END AS y, v,
              row_number() OVER (PARTITION BY batch_id ORDER BY row_id) AS t FROM x WHERE is_train),
nt AS (SELECT batch_id, count(*) AS n FROM tr GROUP BY batch_id),
step AS (
  SELECT batch_id, CAST(0 AS BIGINT) AS t, list_transform(range(512), lambda i: CAST(0 AS DOUBLE)) AS w,
         CAST(0 AS DOUBLE) AS b, list_transform(range(512), lambda i: CAST(0 AS DOUBLE)) AS wp,
         CAST(0 AS DOUBLE) AS bp
  FROM nt
  UNION ALL
  SELECT batch_id, t,
         list_transform(range(1, 513), lambda i: (1 - 0.0001 * eta) * w[i] + u * v[i]) AS w, b + u AS b,
         list_transform(range(1, 513), lambda i: wp[i] + (tau * y) * v[i]) AS wp, bp + tau * y AS bp
  FROM (SELECT *, CASE WHEN y * m > 700 THEN 0.0 ELSE eta * y / (1 + exp(y * m)) END AS u,
               CASE WHEN sq > 0 THEN least(0.7, greatest(0.0, 1 - y * mp) / sq) ELSE 0.0 END AS tau
        FROM (SELECT s.batch_id, s.t + 1 AS t, s.w, s.b, s.wp, s.bp, tr.v, tr.y,
                     1.0 / (0.0001 * (1000 + s.t)) AS eta,
                     list_inner_product(s.w, tr.v) + s.b AS m,
                     list_inner_product(s.wp, tr.v) + s.bp AS mp,
                     list_inner_product(tr.v, tr.v) AS sq
              FROM step s JOIN tr ON tr.batch_id = s.batch_id AND tr.t = s.t + 1))
),
lin AS (SELECT step.batch_id, nt.n, step.b, step.w, step.bp, step.wp
        FROM step JOIN nt ON step.batch_id = nt.batch_id AND step.t = nt.n)"""

FIT_PASSIVE_AGGRESSIVE_SQL = (f"WITH RECURSIVE {_LINEAR_CTES}\n"
                              "SELECT batch_id, n AS n_rows, bp AS bias, wp AS weights FROM lin")

_LINEAR_PREDICTIONS = f"""
lp AS (SELECT x.batch_id, x.row_id, 'sgd' AS model, x.label,
              CASE WHEN list_inner_product(lin.w, x.v) + lin.b > 0 THEN 4 ELSE 0 END AS prediction
       FROM x JOIN lin ON x.batch_id = lin.batch_id WHERE NOT x.is_train
       UNION ALL
       SELECT x.batch_id, x.row_id, 'pa', x.label,
              CASE WHEN list_inner_product(lin.wp, x.v) + lin.bp > 0 THEN 4 ELSE 0 END
       FROM x JOIN lin ON x.batch_id = lin.batch_id WHERE NOT x.is_train)"""

PREDICT_LINEAR_SQL = (f"WITH RECURSIVE {_LINEAR_CTES},{_LINEAR_PREDICTIONS}\n"
                      "SELECT batch_id, row_id, model, label, prediction FROM lp")

# Scores per batch and model from a CTE `preds` (batch_id, row_id, model, label, prediction).
_METRIC_CTES = """cc AS (SELECT batch_id, model, label, prediction, count(*) AS n FROM preds
       GROUP BY batch_id, model, label, prediction),
ag AS (SELECT batch_id, model, CAST(sum(n) AS DOUBLE) AS nt,
              CAST(coalesce(sum(n) FILTER (WHERE label = prediction), 0) AS DOUBLE) AS hits,
              CAST(coalesce(sum(n) FILTER (WHERE label = 0), 0) AS DOUBLE) AS t0,
              CAST(coalesce(sum(n) FILTER (WHERE prediction = 0), 0) AS DOUBLE) AS p0,
              CAST(coalesce(sum(n) FILTER (WHERE label = 0 AND prediction = 0), 0) AS DOUBLE) AS h0,
              CAST(coalesce(sum(n) FILTER (WHERE label = 4), 0) AS DOUBLE) AS t4,
              CAST(coalesce(sum(n) FILTER (WHERE prediction = 4), 0) AS DOUBLE) AS p4,
              CAST(coalesce(sum(n) FILTER (WHERE label = 4 AND prediction = 4), 0) AS DOUBLE) AS h4
       FROM cc GROUP BY batch_id, model),
sc AS (SELECT batch_id, model, CAST(nt AS BIGINT) AS n_test,
              CASE WHEN nt = 0 THEN 0 ELSE hits / nt END AS accuracy,
              (CASE WHEN nt = 0 THEN 0 ELSE t0 / nt END) * (CASE WHEN t0 + p0 = 0 THEN 0 ELSE 2 * h0 / (t0 + p0) END)
            + (CASE WHEN nt = 0 THEN 0 ELSE t4 / nt END) * (CASE WHEN t4 + p4 = 0 THEN 0 ELSE 2 * h4 / (t4 + p4) END) AS f1,
              (CASE WHEN nt = 0 THEN 0 ELSE t0 / nt END) * (CASE WHEN p0 = 0 THEN 0 ELSE h0 / p0 END)
            + (CASE WHEN nt = 0 THEN 0 ELSE t4 / nt END) * (CASE WHEN p4 = 0 THEN 0 ELSE h4 / p4 END) AS precision,
              (CASE WHEN nt = 0 THEN 0 ELSE p0 / nt END) * (CASE WHEN t0 + p0 = 0 THEN 0 ELSE 2 * h0 / (t0 + p0) END)
            + (CASE WHEN nt = 0 THEN 0 ELSE p4 / nt END) * (CASE WHEN t4 + p4 = 0 THEN 0 ELSE 2 * h4 / (t4 + p4) END)
              AS f1_swapped,
              (CASE WHEN nt = 0 THEN 0 ELSE p0 / nt END) * (CASE WHEN t0 = 0 THEN 0 ELSE h0 / t0 END)
            + (CASE WHEN nt = 0 THEN 0 ELSE p4 / nt END) * (CASE WHEN t4 = 0 THEN 0 ELSE h4 / t4 END)
              AS precision_swapped
       FROM ag)"""

_ALL_PREDICTIONS = f"""{_LINEAR_PREDICTIONS},
nbp AS ({PREDICT_NAIVE_BAYES_SQL}),
preds AS (SELECT batch_id, row_id, model, label, prediction FROM lp
          UNION ALL SELECT batch_id, row_id, 'nb', label, prediction FROM nbp),
{_METRIC_CTES},
ntr AS (SELECT batch_id, count(*) AS n_train FROM x WHERE is_train GROUP BY batch_id),
nine AS (SELECT batch_id,
                {", ".join(f"round_even(max({metric}) FILTER (WHERE model = '{m}') * 1000, 0) / 1000 AS {short}_{m}"
                           for metric, short in (("accuracy", "acc"), ("f1_swapped", "f1"),
                                                 ("precision_swapped", "prec"))
                           for m in ("sgd", "nb", "pa"))}
         FROM sc GROUP BY batch_id)"""

_WITH_ALL = f"WITH RECURSIVE {_LINEAR_CTES},{_ALL_PREDICTIONS}\n"

CONFUSION_COUNTS_SQL = _WITH_ALL + "SELECT batch_id, model, label, prediction, n FROM cc"
ACCURACY_PER_BATCH_SQL = _WITH_ALL + "SELECT batch_id, model, n_test, accuracy FROM sc"
WEIGHTED_F1_SQL = _WITH_ALL + "SELECT batch_id, model, f1, f1_swapped FROM sc"
WEIGHTED_PRECISION_SQL = _WITH_ALL + "SELECT batch_id, model, precision, precision_swapped FROM sc"
TABLE_BATCH_SCORES_SQL = _WITH_ALL + """SELECT sc.batch_id, sc.model, ntr.n_train, sc.n_test, sc.accuracy, sc.f1,
       sc.precision, sc.f1_swapped, sc.precision_swapped
FROM sc JOIN ntr ON sc.batch_id = ntr.batch_id"""
NINE_SCORE_RECORD_SQL = _WITH_ALL + """SELECT batch_id, acc_sgd, acc_nb, acc_pa, f1_sgd, f1_nb, f1_pa, prec_sgd, prec_nb, prec_pa
FROM nine WHERE acc_sgd IS NOT NULL AND acc_nb IS NOT NULL AND acc_pa IS NOT NULL"""
WRITE_SCORE_LOG_SQL = _WITH_ALL + """SELECT batch_id, concat_ws(' ', CAST(acc_sgd AS VARCHAR), CAST(acc_nb AS VARCHAR),
       CAST(acc_pa AS VARCHAR), CAST(f1_sgd AS VARCHAR), CAST(f1_nb AS VARCHAR), CAST(f1_pa AS VARCHAR),
       CAST(prec_sgd AS VARCHAR), CAST(prec_nb AS VARCHAR), CAST(prec_pa AS VARCHAR)) AS line
FROM nine WHERE acc_sgd IS NOT NULL AND acc_nb IS NOT NULL AND acc_pa IS NOT NULL"""

# IDF fitted on training posts only; buckets no training post uses get ln(n + 1).
TRAIN_IDF_FEATURES_SQL = f"""
WITH t AS ({text_jobs.HASHED_TF_SQL}),
tr AS (SELECT row_id, batch_id FROM ({text_jobs.VALID_POSTS_SQL}) WHERE {_SPLIT}),
n AS (SELECT batch_id, count(*) AS n FROM tr GROUP BY batch_id),
d AS (SELECT t.batch_id, t.bucket, count(*) AS df FROM t JOIN tr ON t.row_id = tr.row_id
      GROUP BY t.batch_id, t.bucket)
SELECT t.row_id, t.batch_id, t.bucket, t.tf, t.tf * ln((n.n + 1) / (coalesce(d.df, 0) + 1)) AS value
FROM t JOIN n ON t.batch_id = n.batch_id LEFT JOIN d ON d.batch_id = t.batch_id AND d.bucket = t.bucket
"""

# The same scores over those features: every use of the batch TF-IDF is swapped.
TRAIN_IDF_BATCH_SCORES_SQL = TABLE_BATCH_SCORES_SQL.replace(text_jobs.TFIDF_FEATURES_SQL, TRAIN_IDF_FEATURES_SQL)
