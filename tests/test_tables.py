"""Invariants of the jobs over the smallest given tables."""

import os
from pyspark.sql import functions as F
from sentiflow.plans import classify, text_jobs
from sentiflow.sources.tables import read_table


def test_valid_posts_unique_and_labelled(spark, small_dir):
    df = text_jobs.drop_incomplete(spark, small_dir)
    assert df.count() == df.select("row_id").distinct().count()
    assert df.where(~F.col("label").isin(0, 4) | F.col("text").isNull()).count() == 0


def test_batch_inventory_adds_up(spark, small_dir):
    inv = text_jobs.batch_inventory(spark, small_dir)
    assert inv.where("n_train + n_test != n_valid OR n_valid > n_rows").count() == 0
    assert inv.where("scored != (n_train > 0 AND n_test > 0)").count() == 0


def test_hashed_tf_sums_to_terms(spark, small_dir):
    tf = text_jobs.hashed_tf(spark, small_dir).groupBy("row_id").agg(F.sum("tf").alias("s"))
    kept = text_jobs.remove_stopwords(spark, small_dir).select("row_id", F.size("kept").alias("n"))
    assert tf.join(kept, "row_id").where("s != n").count() == 0


def test_nb_theta_sums_to_one(spark, small_dir):
    nb = classify.fit_naive_bayes(spark, small_dir)
    sums = [sum(r.theta) for r in nb.collect()]
    assert sums and all(abs(s - 1) < 1e-9 for s in sums)


def test_scores_consistent(spark, small_dir):
    scores = classify.table_scores(spark, small_dir).collect()
    assert scores
    for r in scores:
        for v in (r.accuracy, r.f1, r.precision, r.f1_swapped, r.precision_swapped):
            assert 0.0 <= v <= 1.0 + 1e-12
    counts = classify.confusion_counts(spark, small_dir).groupBy("batch_id", "model").agg(F.sum("n").alias("n"))
    n_test = {(r.batch_id, r.model): r.n_test for r in scores}
    assert {(r.batch_id, r.model): r.n for r in counts.collect()} == n_test


def test_holdout_accuracy_above_chance(spark, mid_dir):
    acc = classify.nb_holdout_accuracy(spark, mid_dir)
    total = acc.agg((F.sum(F.col("accuracy") * F.col("n_test")) / F.sum("n_test")).alias("a")).first().a
    assert total > 0.6


def test_author_batch_share_brute_force(spark, mid_dir):
    from collections import Counter
    import os
    import pyarrow.parquet as pq
    t = pq.read_table(os.path.join(mid_dir, "tweet_posts.parquet")).to_pylist()
    seen = {}
    for r in t:
        if r["label"] in (0, 4) and r["text"] is not None:
            seen[r["row_id"]] = (r["batch_id"], r["author"])
    per_batch = {}
    for b, a in seen.values():
        per_batch.setdefault(b, Counter())[a] += 1
    got = {r.batch_id: r for r in text_jobs.author_batch_share(spark, mid_dir).collect()}
    assert set(got) == set(per_batch)
    for b, c in per_batch.items():
        best = min(c.items(), key=lambda kv: (-kv[1], kv[0]))
        assert (got[b].top_author, got[b].top_posts, got[b].n_valid) == (best[0], best[1], sum(c.values()))


def test_scores_do_not_depend_on_partitioning(spark, small_dir):
    def run(parts):
        old = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            rows = classify.table_scores(spark, small_dir).collect()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", old)
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)

    assert run(3) == run(11)


def test_counting_jobs_shuffle_no_text(spark, small_dir):
    for job in (text_jobs.batch_inventory, text_jobs.split_train_test, text_jobs.index_labels, text_jobs.late_post_report):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert not [line for line in plan.split("\n") if "HashAggregate" in line and "text#" in line]
