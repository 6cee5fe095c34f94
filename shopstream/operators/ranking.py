"""Global ranks without gathering all rows in one task.

A window with ``orderBy`` and no ``partitionBy`` sorts every row in a single
task.  ``global_rank`` instead sorts with a range-partitioned exchange, numbers
rows inside each sorted partition, and adds the row counts of the partitions
before it.  Those counts are one row per partition, a table whose size is
bounded by the number of partitions and not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.session import checkpoint_root


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Adds a 1-based ``rank_col`` in ``order`` (a total order gives unique ranks).

    The sorted, partition-tagged rows are checkpointed so that the partition
    counts and the numbering read the same materialised partitions, also when
    a task is retried on another executor.
    """
    checkpoint_root(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    within = Window.partitionBy("_part").orderBy(*order)
    numbered = tagged.withColumn("_n", F.row_number().over(within))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_off"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, (F.col("_off") + F.col("_n")).cast("bigint"))
            .drop("_part", "_n", "_off"))
