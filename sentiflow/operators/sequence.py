"""Dense 1-based sequence numbers within groups, without a single-task window.

``row_number()`` over a window puts a whole group in one task; a group may
hold a large share of all rows.  Here rows are range-partitioned and sorted
on (group, order) so every task holds a contiguous slice, each slice counts
its rows per group, and a row's number is the count of its group in earlier
slices plus its position inside its own slice.  Only the small per-slice
count table is combined; the numbered frame is materialised so its numbers
cannot change if a task is re-run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.session import cut_lineage


def sequence_number(df: DataFrame, group_cols, order_cols, out: str = "seq",
                    materialise: bool = True) -> DataFrame:
    """Add ``out``: 1, 2, ... per group of ``group_cols`` in ``order_cols`` order (keys must be unique)."""
    group_cols, order_cols = list(group_cols), list(order_cols)
    keys = group_cols + order_cols
    s = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
         .withColumn("_pid", F.spark_partition_id())
         .withColumn("_i", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33)))
    if materialise:
        s = cut_lineage(s)
    slices = s.groupBy("_pid", *group_cols).agg(F.min("_i").alias("_first"), F.count("*").alias("_n"))
    w = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    if not group_cols:  # one row per slice, so the rows stay where they are
        slices = F.broadcast(slices)
    return (s.join(slices, ["_pid", *group_cols])
            .withColumn(out, (F.col("_before") + F.col("_i") - F.col("_first") + 1).cast("long"))
            .drop("_pid", "_i", "_first", "_n", "_before"))
