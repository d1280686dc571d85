"""Number rows 0, 1, 2, ... in a total order without one global task.

The rows are range-partitioned and sorted by the order columns, each
partition counts its rows, and a running sum over the partition counts
(one small row per partition) gives every partition its first number. This
is the classic zip-with-index, expressed with DataFrames. The sorted frame
is staged (written once) first, so the partition boundaries are fixed once and the
counts and the numbers agree even when a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tolltally.session import checkpoint_root, staged


def number_rows(df: DataFrame, order_by: Sequence[str], name: str = "n") -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order_by`` order.

    The order columns must identify rows uniquely for the numbers to be
    deterministic.
    """
    checkpoint_root(df.sparkSession)
    ordered = (df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_mono", F.monotonically_increasing_id())
               .transform(staged))
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"),
                                         F.min("_mono").alias("_first_mono"))
    offsets = counts.select(
        "_part", "_first_mono",
        (F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    offsets = F.broadcast(offsets.fillna(0, ["_offset"]))
    return (ordered.join(offsets, "_part")
            .withColumn(name, (F.col("_offset") + F.col("_mono") - F.col("_first_mono")).cast("long"))
            .drop("_part", "_mono", "_first_mono", "_offset"))
