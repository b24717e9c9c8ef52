"""Cut a table into contiguous shards of nearly equal bytes.

Rows are put in one global order. Each range partition adds up its own sizes; the running total of those few
sums tells every partition where it starts, so each row knows how many bytes lie before it without any task
seeing more than its range. Cuts lie at equal targets of that running total.

Edge cases: NULL counts as size 0 plus ``row_bytes``; rows whose order columns are equal are ordered by their size and
checksum, and rows equal in those too are interchangeable; an empty table gives no rows; a row larger
than a target leaves the shards it covers empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import read_table, shuffle_partitions, written


def byte_balanced_shards(rows: DataFrame, n_shards: int, size: Column, order: list[str]) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1), ``slot`` (0, 1, ... within the shard) and ``byte_offset``.

    ``size`` gives a row's bytes and ``order`` the columns that fix the global order. All columns of ``rows`` are
    carried along, so pass only those that the shards should hold. Existing columns of the three names are replaced.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot", "byte_offset")
    keys = [F.col(c) for c in order]
    ranged = rows.withColumn("_size", size.cast("long")).repartitionByRange(shuffle_partitions(spark), *keys, "_size") \
        .withColumn("_part", F.spark_partition_id())
    # Written once: a range shuffle planned twice may cut at other places.
    ranged = written(ranged, "shard-ranges")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("_part").agg(F.sum("_size").alias("_bytes"), F.count("*").alias("_count"))
    # One row per partition, so an unpartitioned window and a broadcast are both bounded.
    starts = parts.select("_part", F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_byte_start"),
                          F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_row_start"),
                          F.sum("_bytes").over(Window.partitionBy()).alias("_total"))
    inside = Window.partitionBy("_part").orderBy(*keys, "_size")
    placed = ranged.withColumns({
        "_inner": F.sum("_size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size"),
        "_inner_row": F.row_number().over(inside) - 1,
    }).join(F.broadcast(starts), "_part")
    placed = placed.withColumn("byte_offset", F.col("_byte_start") + F.col("_inner"))
    # The middle of a row decides, so no cut is further from its target than half a row.
    target = (2 * F.col("byte_offset") + F.col("_size")).cast("decimal(38,0)") * n_shards / (2 * F.greatest(F.col("_total"), F.lit(1)))
    placed = placed.withColumns({"shard": F.least(F.floor(target), F.lit(n_shards - 1)).cast("int"), "_row": F.col("_row_start") + F.col("_inner_row")})
    placed = written(placed.drop("_inner", "_inner_row", "_byte_start", "_row_start", "_total", "_part", "_size"), "shard-places")
    first = placed.groupBy("shard").agg(F.min("_row").alias("_first"))
    return placed.join(F.broadcast(first), "shard").withColumn("slot", (F.col("_row") - F.col("_first")).cast("long")).drop("_row", "_first")


def run_byte_sharding(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Which of eight shards each document goes to, with its size and a checksum of its text."""
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    shards = byte_balanced_shards(rows, n_shards, F.col("size"), ["doc_id", "text_crc32"])
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "byte_offset")
