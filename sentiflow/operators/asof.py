"""As-of joins: what held last before a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.session import cut_lineage


def last_before(rows: DataFrame, order: str, usable: str, out: str) -> DataFrame:
    """Add ``out``: the largest ``order`` below a row's own among the rows with ``usable``; null if there is none.

    ``order`` has no value twice.  Rows are divided by ranges of ``order``; each
    range looks among its own rows first, and then at the last usable row of
    the ranges before it, so no task reads more than its range.
    """
    rows = cut_lineage(rows.repartitionByRange(order).withColumn("_range", F.spark_partition_id()))
    found = F.max(F.when(F.col(usable), F.col(order)))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    # One row per range.
    ranges = rows.groupBy("_range").agg(found.alias("_last")).select(
        "_range", F.max("_last").over(before(Window.partitionBy(F.lit(0)).orderBy("_range"))).alias("_last"))
    own = found.over(before(Window.partitionBy("_range").orderBy(order)))
    return rows.join(ranges, "_range").withColumn(out, F.coalesce(own, "_last")).drop("_range", "_last")
