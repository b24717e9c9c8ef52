"""Numbering rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import shuffle_partitions, written


def places_in_groups(rows: DataFrame, group: str, order: list[str], out: str = "place") -> DataFrame:
    """Add ``out``, the number of earlier rows of the same ``group`` in the order of the columns ``order`` (NULL first).

    Every range of rows is numbered by itself, so a group that holds most rows is spread like any other. Rows that are equal in
    ``order`` are numbered in any order. The names ``range``, ``start`` and ``inner``, also with an underscore, must be free.
    """
    # Written once: a range shuffle planned twice may cut at other places.
    ranged = written(rows.repartitionByRange(shuffle_partitions(rows.sparkSession), group, *order).withColumn("range", F.spark_partition_id()), "ranges")
    counts = ranged.groupBy("range", group).agg(F.count("*").alias("size"))
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col("range").alias("_range"), F.col(group).alias("_group"), F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("range", group).orderBy(*order)
    return ranged.withColumn("inner", F.row_number().over(inside) - 1) \
        .join(starts, (F.col("range") == F.col("_range")) & F.col(group).eqNullSafe(F.col("_group"))) \
        .withColumn(out, F.col("start") + F.col("inner")).drop("range", "_range", "_group", "start", "inner")
