"""Exact row positions inside groups, without sorting any group in a single task.

``Window.partitionBy(group).orderBy(...)`` puts a whole group in one task, so a key that holds a
third of the rows becomes one huge sort. Here the rows are range-partitioned on the full sort key
(group first), which spreads a hot group over many slices in order, and are stored together with the
number of their slice. Positions are then counted within a slice and moved on by the rows of the
group's earlier slices. Both counts read the stored slices: a range partitioning that is computed
twice may cut the rows at different places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import work_dir


def positions_within_groups(df: DataFrame, group: str, order: list[Column],
                            out: str = "position", kind: str = "int") -> DataFrame:
    """``df`` plus ``out``: the 1-based position of each row inside its ``group`` by ``order``.

    ``order`` must be a total order within a group (end it with a unique column). ``kind`` is the
    type of ``out``; groups of over two billion rows need ``bigint``.
    """
    path = work_dir(df.sparkSession, "slices")
    (df.repartitionByRange(F.col(group), *order).withColumn("_slice", F.spark_partition_id())
     .write.parquet(path))
    rows = df.sparkSession.read.parquet(path)
    within = Window.partitionBy("_slice", group).orderBy(*order)
    numbered = rows.withColumn("_local", F.row_number().over(within))
    # one row per slice and group: bounded by the number of slices a group spans
    slices = rows.groupBy("_slice", group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return (numbered.join(offsets, ["_slice", group])
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast(kind))
            .drop("_slice", "_local", "_offset"))
