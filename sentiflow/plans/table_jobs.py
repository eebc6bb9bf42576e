"""Side-effecting jobs over the labelled posts table: scores, models, score log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.operators import models as M
from sentiflow.plans.pipeline import features_for, fit_all, model_rows
from sentiflow.plans.score_job import train_score_save
from sentiflow.session import new_work_dir


def table_batch_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean, tokenize, hash, IDF, split, train, save and score every batch of tweet_posts.

    Writes the score table, the model table and the score log under
    ``out_dir`` (a fresh folder of the checkpoint root by default) and returns
    the score table.
    """
    out_dir = out_dir or new_work_dir(spark, "table-batch-scores")
    return train_score_save(features_for(spark, data_dir), out_dir)


def save_models(spark: SparkSession, data_dir: str, run_id: int = 0, out_dir: str | None = None) -> DataFrame:
    """Fit every batch's four models and write them as rows partitioned by run and batch."""
    out_dir = out_dir or new_work_dir(spark, "saved-models")
    nb_m, lin_m, km_m = fit_all(features_for(spark, data_dir))
    rows = model_rows(nb_m, lin_m, km_m).withColumn("run_id", F.lit(run_id).cast("long"))
    M.save_models(rows, out_dir)
    return M.read_models(spark, out_dir)
