"""Global ranking without a single-task window.

``Window.orderBy`` with no partition moves every row into one task.
``global_row_number`` ranks a DataFrame in three distributed steps:
range-partition and sort it, materialise it with ``checkpoint()`` (in
the shared ``spark.checkpoint.dir``) so that partition contents are
fixed, then add to each row's position within its partition the number
of rows in all earlier partitions.  The only data that meets in one
place is one count per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..session import checkpoint_root


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` plus a 1-based position in ``order``, which must be a total order."""
    spark = df.sparkSession
    checkpoint_root(spark)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    fixed = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    ).checkpoint(eager=True)
    local = fixed.withColumn("_local", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("int"))
        .drop("_part", "_mono", "_local", "_offset")
    )
