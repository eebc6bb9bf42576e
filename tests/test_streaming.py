"""Streaming jobs: trigger grouping, restart and replay leave results unchanged."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from sentiflow.streaming import carry


def _split_copy(src_dir, dst_dir, name, key, parts):
    """Write the table as ``parts`` files (by the key's low bits) so a stream sees several triggers.

    ``parts`` is a power of two.
    """
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    for k in range(parts):
        mask = pc.equal(pc.bit_wise_and(table[key], parts - 1), k)
        pq.write_table(table.filter(mask), os.path.join(dst_dir, f"{name}-{k}.parquet"))


def _copy(src_dir, dst_dir, name):
    pq.write_table(pq.read_table(os.path.join(src_dir, f"{name}.parquet")), os.path.join(dst_dir, f"{name}.parquet"))


def _rounded(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_cumulative_scores_do_not_depend_on_files(spark, small_dir, tmp_path):
    whole = _rounded(carry.cumulative_naive_bayes_stream(spark, small_dir, out_dir=str(tmp_path / "whole")))
    src = tmp_path / "src"
    src.mkdir()
    posts = spark.read.parquet(os.path.join(small_dir, "tweet_posts.parquet"))
    posts.repartition(4, "row_id").write.parquet(str(src / "tweet_posts.parquet"))
    spark.read.parquet(os.path.join(small_dir, "stop_words.parquet")).write.parquet(str(src / "stop_words.parquet"))
    out = str(tmp_path / "parts")
    assert _rounded(carry.cumulative_naive_bayes_stream(spark, str(src), out_dir=out, max_files_per_trigger=1)) == whole
    # A restart finds nothing new and changes nothing.
    assert _rounded(carry.cumulative_naive_bayes_stream(spark, str(src), out_dir=out, max_files_per_trigger=1)) == whole


def test_cumulative_first_batch_equals_fresh_model(spark, small_dir, tmp_path):
    from sentiflow.plans import classify
    cum = {r.batch_id: r for r in carry.cumulative_naive_bayes_stream(spark, small_dir, out_dir=str(tmp_path / "c")).collect()}
    fresh = {r.batch_id: r for r in classify.nb_holdout_accuracy(spark, small_dir).collect()}
    first = min(fresh)
    assert min(cum) == first
    assert abs(cum[first].accuracy - fresh[first].accuracy) < 1e-12
    totals = [cum[b].n_train_total for b in sorted(cum)]
    assert totals == sorted(totals)
