"""Streams whose models learn from all batches so far: naive Bayes, and k-means with moving centres.

Each trigger stores the term counts of its new posts; a post that was stored
before, by an earlier delivery or a replayed trigger, is left out.  Only the
batches from the trigger's first one on can change.  For them the models are
taken up from the batch before, whose sums are kept as state, and every result
is stored with its trigger, the newest of a batch being the one that counts.
So it makes no difference in which files and in what order posts arrive.

Features use the IDF of the first batch, so that a model keeps seeing the same
scale.  If posts of that batch arrive later, everything is computed again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow import CLASSES, FEATURE_WIDTH
from sentiflow.operators import features as feat
from sentiflow.operators import kmeans as km
from sentiflow.operators import naive_bayes as nb
from sentiflow.operators.metrics import confusion_counts, scores_from_counts
from sentiflow.operators.posts import valid_posts, with_split
from sentiflow.plans.pipeline import english_stop_words
from sentiflow.session import new_work_dir, stored
from sentiflow.sources.tables import FILES_PER_TRIGGER, read_stream_table
from sentiflow.streaming.common import newest_of_each, read_triggers, run, write_trigger

COUNTS_DDL = "row_id bigint, batch_id bigint, label int, is_train boolean, idx array<int>, tf array<double>"
SUMS_DDL = "batch_id bigint, component int, n_rows bigint, sums array<double>"
BAYES_DDL = "batch_id bigint, n_train_total bigint, n_test bigint, accuracy double"
SEEDS_DDL = "batch_id bigint, s0 array<double>, n0 double, s1 array<double>, n1 double"
CLUSTERS_DDL = "batch_id bigint, cluster int, n_new bigint, n_total bigint, n_test bigint, n_test_4 bigint, centroid array<double>"


def store_new_posts(posts: DataFrame, epoch_id: int, out_dir: str, stops: list[str]) -> int | None:
    """Store the term counts of one trigger's new valid posts; return their first batch, if there are any."""
    spark, path = posts.sparkSession, f"{out_dir}/posts"
    rows = feat.term_count_rows(with_split(valid_posts(posts)), stops).drop("text")
    # Copies of a post have its batch, so only those batches are read again.
    first, last = posts.agg(F.min("batch_id"), F.max("batch_id")).first()
    earlier = (read_triggers(spark, path, COUNTS_DDL)
               .where((F.col("epoch") < epoch_id) & F.col("batch_id").between(first, last)).select("batch_id", "row_id"))
    new = rows.join(earlier, ["batch_id", "row_id"], "left_anti").select(*[c.split()[0] for c in COUNTS_DDL.split(", ")])
    write_trigger(new.sortWithinPartitions("batch_id"), path, epoch_id)
    return read_triggers(spark, path, COUNTS_DDL).where(F.col("epoch") == epoch_id).agg(F.min("batch_id")).first()[0]


def stored_posts(spark: SparkSession, out_dir: str, epoch_id: int) -> DataFrame:
    return read_triggers(spark, f"{out_dir}/posts", COUNTS_DDL).where(F.col("epoch") <= epoch_id).drop("epoch")


def first_batch(posts: DataFrame) -> int:
    return posts.agg(F.min("batch_id")).first()[0]


def idf_of(posts: DataFrame, batch_id: int) -> Column:
    """The IDF of one batch, which plans carry as 512 numbers."""
    return F.array(*map(F.lit, feat.idf_vectors(posts.where(F.col("batch_id") == batch_id)).first()["idf"]))


def weighted(posts: DataFrame, idf: Column) -> DataFrame:
    """Add ``val``, the term counts times ``idf``."""
    return posts.withColumn("val", F.zip_with("idx", "tf", lambda i, t: t * F.get(idf, i)))


def running_sums(rows: DataFrame, batches: DataFrame, components: tuple[int, ...], state: DataFrame) -> DataFrame:
    """batch_id, component, n_new, n_rows, sums: what all ``rows`` up to each batch add up to.

    ``rows`` (batch_id, component, idx, val) are those of ``batches``.  ``state``
    has the sums of earlier batches, of which the last is carried on.
    """
    own = rows.groupBy("batch_id", "component").agg(F.count("*").alias("n"))
    values = (rows.select("batch_id", "component", F.explode(F.arrays_zip("idx", "val")).alias("z"))
              .groupBy("batch_id", "component", F.col("z.idx").alias("bucket")).agg(F.sum("z.val").alias("s")))
    dense = nb.dense_from_long(values, ["batch_id", "component"], "s", "sums")
    none = F.array_repeat(F.lit(0.0), FEATURE_WIDTH)
    grid = batches.withColumn("component", F.explode(F.array(*map(F.lit, components))))
    new = (grid.join(own, ["batch_id", "component"], "left").join(dense, ["batch_id", "component"], "left")
           .select("batch_id", "component", F.coalesce("n", F.lit(0)).alias("n_new"), F.coalesce("sums", none).alias("sums")))
    last = state.agg(F.max("batch_id").alias("batch_id"))
    carried = state.join(last, "batch_id", "left_semi").select("batch_id", "component", F.col("n_rows").alias("n_new"), "sums")
    # One window for each component and bucket, with a row for each batch.
    so_far = Window.partitionBy("component", "bucket").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    running = (carried.unionByName(new).select("batch_id", "component", "n_new", F.posexplode("sums").alias("bucket", "s"))
               .withColumns({"s": F.sum("s").over(so_far), "n_rows": F.sum("n_new").over(so_far)}).join(batches, "batch_id", "left_semi"))
    entries = F.sort_array(F.collect_list(F.struct("bucket", "s")))
    return running.groupBy("batch_id", "component", "n_new", "n_rows").agg(F.transform(entries, lambda e: e["s"]).alias("sums"))


def _before(table: DataFrame, batch_id: int, epoch_id: int) -> DataFrame:
    """State of the batches before one, as it was before a trigger."""
    return newest_of_each(table.where((F.col("batch_id") < batch_id) & (F.col("epoch") < epoch_id)), "batch_id")


def learn_bayes(posts: DataFrame, epoch_id: int, out_dir: str, stops: list[str]) -> None:
    """Take up naive Bayes at a trigger's first batch, and score that batch and all after it.

    The state holds sums of plain term counts, so it stays right whatever the IDF.
    """
    spark = posts.sparkSession
    start = store_new_posts(posts, epoch_id, out_dir, stops)
    if start is None:
        return
    known = stored_posts(spark, out_dir, epoch_id)
    first = first_batch(known)
    changed = first if start == first else start
    rows = stored(known.where(F.col("batch_id") >= changed))
    state = _before(read_triggers(spark, f"{out_dir}/sums", SUMS_DDL), changed, epoch_id)
    trained = rows.where("is_train").select("batch_id", F.col("label").alias("component"), "idx", F.col("tf").alias("val"))
    sums = running_sums(trained, rows.select("batch_id").distinct(), CLASSES, state)
    write_trigger(sums.select("batch_id", "component", "n_rows", "sums"), f"{out_dir}/sums", epoch_id)
    sums = read_triggers(spark, f"{out_dir}/sums", SUMS_DDL).where(F.col("epoch") == epoch_id).where("n_rows > 0")

    idf = idf_of(known, first)
    total = F.sum("n_rows").over(Window.partitionBy("batch_id"))
    model = stored(sums.withColumn("sums", F.zip_with("sums", idf, lambda s, i: s * i)).select(
        "batch_id", F.col("component").alias("label"), "n_rows", (F.col("n_rows") / total).alias("prior"),
        nb.theta_from_sums(F.col("sums")).alias("theta")))
    predicted = nb.predict_naive_bayes(weighted(rows.where("NOT is_train"), idf), model).withColumn("model", F.lit("nb"))
    totals = model.groupBy("batch_id").agg(F.sum("n_rows").alias("n_train_total"))
    scores = scores_from_counts(confusion_counts(predicted)).join(totals, "batch_id")
    write_trigger(scores.select("batch_id", "n_train_total", "n_test", "accuracy"), f"{out_dir}/scores", epoch_id)


def cumulative_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """batch_id, n_train_total, n_test, accuracy of naive Bayes after each batch so far."""
    return newest_of_each(read_triggers(spark, f"{out_dir}/scores", BAYES_DDL), "batch_id")


def cumulative_naive_bayes_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  trigger: str | None = None, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Scores of naive Bayes trained on all batches so far, from the stream of tweet_posts."""
    return _carried(spark, data_dir, out_dir or new_work_dir(spark, "cumulative-nb"), trigger, max_files_per_trigger, learn_bayes,
                    cumulative_scores)


def _carried(spark, data_dir, out_dir, trigger, max_files_per_trigger, learn, results) -> DataFrame:
    stops = english_stop_words(spark, data_dir)
    posts = read_stream_table(spark, data_dir, "tweet_posts", max_files_per_trigger)
    run(posts.writeStream.foreachBatch(lambda df, epoch: learn(df, epoch, out_dir, stops)), f"{out_dir}/_checkpoints/learn", trigger)
    return results(spark, out_dir)


def find_seeds(feats: DataFrame) -> DataFrame:
    """The two seeds of the first batch whose training posts have two different vectors; no row if there is none."""
    vector = F.struct("idx", "val")
    able = (feats.where("is_train").groupBy("batch_id").agg((F.min(vector) < F.max(vector)).alias("able")).where("able")
            .agg(F.min("batch_id").alias("batch_id")))
    return km.seeds(feats.where("is_train").join(able, "batch_id", "left_semi"))


def move_centres(posts: DataFrame, epoch_id: int, out_dir: str, stops: list[str]) -> None:
    """Take up k-means at a trigger's first batch: add its training posts to their clusters, then place its test posts."""
    spark = posts.sparkSession
    start = store_new_posts(posts, epoch_id, out_dir, stops)
    if start is None:
        return
    known = stored_posts(spark, out_dir, epoch_id)
    first = first_batch(known)
    idf = idf_of(known, first)
    seeds = read_triggers(spark, f"{out_dir}/seeds", SEEDS_DDL).where(F.col("epoch") < epoch_id)
    seeds = seeds.join(seeds.agg(F.max("epoch").alias("epoch")), "epoch", "left_semi").drop("epoch")
    seeded_at = seeds.agg(F.min("batch_id")).first()[0]
    if seeded_at is None or start <= seeded_at:
        # Posts of the batches that decide the IDF or the seeds: begin anew.
        write_trigger(find_seeds(weighted(known, idf)), f"{out_dir}/seeds", epoch_id)
        seeds = read_triggers(spark, f"{out_dir}/seeds", SEEDS_DDL).where(F.col("epoch") == epoch_id).drop("epoch")
        start = seeded_at = seeds.agg(F.min("batch_id")).first()[0]
        if seeded_at is None:
            return
    rows = stored(weighted(known.where(F.col("batch_id") >= start), idf))
    seeds = F.broadcast(seeds.drop("batch_id"))  # one row
    joined = rows.where("is_train").join(seeds).withColumn("component", km.nearest_sparse("s0", "n0", "s1", "n1"))
    state = _before(read_triggers(spark, f"{out_dir}/sums", SUMS_DDL), start, epoch_id).where(F.col("batch_id") >= seeded_at)
    moved = stored(running_sums(joined.select("batch_id", "component", "idx", "val"), rows.select("batch_id").distinct(), (0, 1), state))
    write_trigger(moved.select("batch_id", "component", "n_rows", "sums"), f"{out_dir}/sums", epoch_id)
    centres = moved.select("batch_id", F.col("component").alias("cluster"), "n_new", F.col("n_rows").alias("n_total"),
                           F.transform("sums", lambda s: s / F.col("n_rows")).alias("centroid"))
    placed = km.assign_clusters(rows.where("NOT is_train"), centres).groupBy("batch_id", "cluster").agg(
        F.count("*").alias("n_test"), F.count_if(F.col("label") == 4).alias("n_test_4"))
    found = centres.join(placed, ["batch_id", "cluster"], "left").fillna(0, ["n_test", "n_test_4"])
    write_trigger(found.select(*[c.split()[0] for c in CLUSTERS_DDL.split(", ")]), f"{out_dir}/clusters", epoch_id)


def carried_clusters(spark: SparkSession, out_dir: str) -> DataFrame:
    """Sizes and centres of both clusters after each batch so far, from the batch that gave the seeds on."""
    found = newest_of_each(read_triggers(spark, f"{out_dir}/clusters", CLUSTERS_DDL), "batch_id")
    seeds = read_triggers(spark, f"{out_dir}/seeds", SEEDS_DDL)
    return found.join(F.broadcast(seeds.agg(F.max_by("batch_id", "epoch").alias("seeded_at")))).where("batch_id >= seeded_at").drop("seeded_at")


def carried_kmeans_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          trigger: str | None = None, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """How each batch's posts, and their labels, fall on two centres that keep moving from batch to batch."""
    return _carried(spark, data_dir, out_dir or new_work_dir(spark, "carried-kmeans"), trigger, max_files_per_trigger, move_centres,
                    carried_clusters)


# Reference SQL (DuckDB dialect): what the cumulative naive Bayes stream
# computes, stated over the whole table at once.
def _cumulative_nb_sql() -> str:
    from sentiflow.plans import text_jobs
    split = "(('0x' || substr(md5('3500:' || CAST(row_id AS VARCHAR)), 1, 8))::BIGINT % 100) < 80"
    return f"""
WITH t AS ({text_jobs.HASHED_TF_SQL}),
vp AS (SELECT row_id, batch_id, label, {split} AS is_train FROM ({text_jobs.VALID_POSTS_SQL})),
b0 AS (SELECT min(batch_id) AS b FROM vp),
n1 AS (SELECT count(*) AS n FROM vp JOIN b0 ON vp.batch_id = b0.b),
d1 AS (SELECT t.bucket, count(*) AS df FROM t JOIN b0 ON t.batch_id = b0.b GROUP BY t.bucket),
f AS (SELECT t.row_id, t.batch_id, t.bucket, t.tf * ln((n1.n + 1) / (coalesce(d1.df, 0) + 1)) AS value
      FROM t CROSS JOIN n1 LEFT JOIN d1 ON d1.bucket = t.bucket),
cnt AS (SELECT batch_id, label, count(*) AS c FROM vp WHERE is_train GROUP BY batch_id, label),
s AS (SELECT vp.batch_id, vp.label, f.bucket, sum(f.value) AS s
      FROM f JOIN vp ON f.row_id = vp.row_id WHERE vp.is_train GROUP BY vp.batch_id, vp.label, f.bucket),
bs AS (SELECT DISTINCT batch_id FROM vp),
cum_n AS (SELECT bs.batch_id, cnt.label, sum(cnt.c) AS n_rows
       FROM bs JOIN cnt ON cnt.batch_id <= bs.batch_id GROUP BY bs.batch_id, cnt.label),
cs AS (SELECT bs.batch_id, s.label, s.bucket, sum(s.s) AS s
       FROM bs JOIN s ON s.batch_id <= bs.batch_id GROUP BY bs.batch_id, s.label, s.bucket),
g AS (SELECT cum_n.batch_id, cum_n.label, cum_n.n_rows, b.bucket, coalesce(cs.s, 0) AS s
      FROM cum_n CROSS JOIN range(512) AS b(bucket)
      LEFT JOIN cs ON cs.batch_id = cum_n.batch_id AND cs.label = cum_n.label AND cs.bucket = b.bucket),
tot AS (SELECT batch_id, label, n_rows, sum(s) AS total FROM g GROUP BY batch_id, label, n_rows),
m AS (SELECT tot.batch_id, tot.label, tot.n_rows / sum(tot.n_rows) OVER (PARTITION BY tot.batch_id) AS prior,
             tot.total FROM tot),
lt AS (SELECT g.batch_id, g.label, g.bucket, ln((g.s + 0.4) / (tot.total + 0.4 * 512)) AS lt
       FROM g JOIN tot ON g.batch_id = tot.batch_id AND g.label = tot.label),
te AS (SELECT row_id, batch_id, label FROM vp WHERE NOT is_train),
nbsc AS (SELECT te.row_id, te.batch_id, te.label, m.label AS cls,
              ln(m.prior) + coalesce(sum(f.value * lt.lt), 0) AS score
       FROM te JOIN m ON te.batch_id = m.batch_id
       LEFT JOIN f ON f.row_id = te.row_id
       LEFT JOIN lt ON lt.batch_id = te.batch_id AND lt.label = m.label AND lt.bucket = f.bucket
       GROUP BY te.row_id, te.batch_id, te.label, m.label, m.prior),
pr AS (SELECT batch_id, row_id, label,
              CASE WHEN max(score) FILTER (WHERE cls = 4) > max(score) FILTER (WHERE cls = 0)
                     OR max(score) FILTER (WHERE cls = 0) IS NULL THEN 4 ELSE 0 END AS prediction
       FROM nbsc GROUP BY batch_id, row_id, label),
nt AS (SELECT batch_id, CAST(sum(n_rows) AS BIGINT) AS n_train_total FROM cum_n GROUP BY batch_id)
SELECT pr.batch_id, nt.n_train_total, count(*) AS n_test,
       avg(CASE WHEN pr.prediction = pr.label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM pr JOIN nt ON pr.batch_id = nt.batch_id GROUP BY pr.batch_id, nt.n_train_total
"""


CUMULATIVE_NAIVE_BAYES_SQL = _cumulative_nb_sql()
