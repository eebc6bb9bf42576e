"""Scoring of requests with many saved models."""
from sentiflow.plans import overall
from sentiflow.sources.tables import read_table
from sentiflow.streaming import trend


def test_requests_are_predicted_where_they_are(spark, small_dir, table_dir):
    model = overall.train_overall_model(spark, small_dir, table_dir)
    # With this setting no table counts as small, as is the case with much larger ones.
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, "-1")
    plan = trend.predicted_requests(read_table(spark, small_dir, "score_requests"), model, [])._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset(threshold)
    joins = [line for line in plan.split("\n") if "Join" in line]
    assert len(joins) == 2 and all("Broadcast" in line for line in joins)
