"""One naive Bayes model over all labelled posts: what its terms say, and how later texts fare.

The model and its IDF are saved as rows of a model table and read back by
those who use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.operators import features as feat
from sentiflow.operators import models as M
from sentiflow.operators import naive_bayes as nb
from sentiflow.plans.pipeline import english_stop_words, naive_bayes_rows
from sentiflow.plans import text_jobs
from sentiflow.operators.posts import valid_posts
from sentiflow.session import new_work_dir, stored
from sentiflow.sources.tables import read_table

KEYS = ["batch_id"]


def train_overall_model(spark: SparkSession, data_dir: str, path: str, run_id: int = 0) -> DataFrame:
    """Fit naive Bayes on all valid posts as a single batch, save it with its IDF in ``path`` and read it back."""
    posts = valid_posts(read_table(spark, data_dir, "tweet_posts")).withColumns({"batch_id": F.lit(0).cast("long"), "is_train": F.lit(True)})
    counts = stored(feat.term_count_rows(posts, english_stop_words(spark, data_dir)).drop("text"))
    # One row, and all posts have its key: a join by key would gather them in one task.
    idf = F.broadcast(feat.idf_vectors(counts, KEYS))
    model = nb.fit_naive_bayes(feat.apply_idf(counts, idf, KEYS), KEYS)
    rows = naive_bayes_rows(model, KEYS).unionByName(M.idf_row(idf, KEYS))
    M.save_models(rows.withColumn("run_id", F.lit(run_id).cast("long")), path)
    return M.read_models(spark, path)


def term_influence(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """term, bucket, n_posts_0, n_posts_4, n_bucket_terms, push: what each term says to the classifier.

    ``push`` is what one occurrence adds to the score of class 4 over class 0.
    Terms of one bucket share it, so ``n_bucket_terms`` tells how far to trust it.
    """
    saved = train_overall_model(spark, data_dir, out_dir or new_work_dir(spark, "overall-model"))
    posts = feat.with_terms(valid_posts(read_table(spark, data_dir, "tweet_posts")), english_stop_words(spark, data_dir))
    # Counts are added up before the shuffle, so that a term of most posts does not meet in one task.
    terms = (posts.select("label", F.explode(F.array_distinct("terms")).alias("term")).groupBy("term")
             .agg(F.count_if(F.col("label") == 0).alias("n_posts_0"), F.count_if(F.col("label") == 4).alias("n_posts_4")))
    terms = stored(feat.with_hashed_counts(terms.withColumn("terms", F.array("term")))
                   .select("term", F.col("idx")[0].alias("bucket"), "n_posts_0", "n_posts_4"))
    wide = nb.wide_model(M.nb_from_rows(saved, KEYS), KEYS).join(M.idf_from_rows(saved, KEYS), KEYS)
    # A class without posts has no sums, and so the same chance for every bucket.
    even = F.array_repeat(-F.log(F.lit(float(feat.FEATURE_WIDTH))), feat.FEATURE_WIDTH)
    push = F.zip_with("idf", F.zip_with(F.coalesce("lt4", even), F.coalesce("lt0", even), lambda a, b: a - b), lambda i, d: i * d)
    buckets = wide.select(F.posexplode(push).alias("bucket", "push"))
    sizes = terms.groupBy("bucket").agg(F.count("*").alias("n_bucket_terms"))
    # One row for each of the buckets, whose number is fixed.
    return terms.join(F.broadcast(buckets.join(sizes, "bucket")), "bucket").select(
        "term", "bucket", "n_posts_0", "n_posts_4", "n_bucket_terms", "push")


# Reference SQL (DuckDB dialect): the model over all posts as one batch.
OVERALL_POSTS_SQL = "SELECT DISTINCT row_id, 0 AS batch_id, label, text FROM tweet_posts WHERE label IN (0, 4) AND text IS NOT NULL"

OVERALL_MODEL_SQL = f"""
op AS ({OVERALL_POSTS_SQL}),
ot AS ({text_jobs.term_counts_sql("SELECT row_id, text FROM op", "row_id")}),
onn AS (SELECT count(*) AS n FROM op),
oidf AS (SELECT b.bucket, ln((onn.n + 1) / (count(ot.bucket) + 1)) AS idf
         FROM range(512) AS b(bucket) CROSS JOIN onn LEFT JOIN ot ON ot.bucket = b.bucket GROUP BY b.bucket, onn.n),
osum AS (SELECT c.label, i.bucket, coalesce(sum(ot.tf) * any_value(i.idf), 0) AS s
         FROM (SELECT unnest([0, 4]) AS label) c CROSS JOIN oidf i
         LEFT JOIN (SELECT ot.*, op.label FROM ot JOIN op ON ot.row_id = op.row_id) ot
                ON ot.bucket = i.bucket AND ot.label = c.label GROUP BY c.label, i.bucket),
otot AS (SELECT label, sum(s) AS total FROM osum GROUP BY label),
otheta AS (SELECT osum.label, bucket, (s + 0.4) / (total + 0.4 * 512) AS theta FROM osum JOIN otot ON osum.label = otot.label)"""
