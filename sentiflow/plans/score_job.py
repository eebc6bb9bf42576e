"""Train, save, reload and score: the side-effecting form of the batch scores.

Features are stored once in the shared folder, as four learners and the scorer
read them.  Every batch's models are written to a model table, predictions are
made with the models read back from it, and the score log is a text log in
order of the batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions.scores import format_score
from sentiflow.operators import models as M
from sentiflow.plans.pipeline import all_predictions, batch_scores, fit_all, model_rows, nine_scores
from sentiflow.session import stored

SCORES_DDL = ("batch_id bigint, model string, n_train bigint, n_test bigint, accuracy double, f1 double, precision double, "
              "f1_swapped double, precision_swapped double")
SCORE_COLUMNS = [column.split()[0] for column in SCORES_DDL.split(", ")]
LOG_PART = 1000  # batches in one folder of the score log


def score_log_lines(record: DataFrame, keys=("batch_id",)) -> DataFrame:
    cols = [c for c in record.columns if c not in keys]
    return record.select(*keys, F.concat_ws(" ", *[format_score(F.col(c)) for c in cols]).alias("line"))


def log_part(batch_id: str) -> Column:
    """The folder of the score log that holds a batch's line; names sort like the batches."""
    return F.lpad(F.floor(F.col(batch_id) / LOG_PART).cast("string"), 19, "0")


def write_score_log(lines: DataFrame, path: str) -> None:
    """Write (batch_id, line) rows as a text log in order of batch_id.

    The log is a folder whose files, in order of their names, hold one line per
    batch.  Batches are grouped in parts of ``LOG_PART``; parts found in
    ``lines`` are replaced and others stay, so a log grows at its end.
    """
    (lines.withColumn("part", log_part("batch_id")).repartitionByRange("batch_id").sortWithinPartitions("part", "batch_id")
     .select("part", "line").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").text(path))


def train_and_score(feats: DataFrame, save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The scores of all batches of ``feats``, made with models that ``save`` has written and read back."""
    feats = stored(feats)
    saved = save(model_rows(*fit_all(feats)))
    predictions = all_predictions(feats, nb_model=M.nb_from_rows(saved, ["batch_id"]),
                                  linear=M.linear_from_rows(saved, ["batch_id"]))
    return batch_scores(feats, predictions=predictions)


def train_score_save(feats: DataFrame, out_dir: str, run_id: int = 0) -> DataFrame:
    """Write the ``models``, ``scores`` and ``score_log`` of a run under ``out_dir``; return the scores as written."""
    spark = feats.sparkSession

    def save(rows: DataFrame) -> DataFrame:
        M.save_run(rows.withColumn("run_id", F.lit(run_id).cast("long")), f"{out_dir}/models")
        return M.read_models(spark, f"{out_dir}/models").where(F.col("run_id") == run_id)

    return save_scores(train_and_score(feats, save), out_dir)


def save_scores(scores: DataFrame, out_dir: str) -> DataFrame:
    """Write ``scores`` as a table and as a score log; return them as written."""
    scores.write.mode("overwrite").parquet(f"{out_dir}/scores")
    written = read_scores(scores.sparkSession, f"{out_dir}/scores")
    write_score_log(score_log_lines(nine_scores(written)), f"{out_dir}/score_log")
    return written


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCORES_DDL).parquet(path)
