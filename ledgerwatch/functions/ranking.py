"""Global row numbers and prefix sums without a single-task window.

An un-partitioned window sends every row to one task. Instead the rows are
range-partitioned on the full sort key (so even a hot value is split by the
tie-breaking columns), numbered or summed inside each partition, and shifted by
the totals of all earlier partitions. The per-partition totals table has one row
per partition and is broadcast.

The range boundaries come from a sample whose seed depends on the plan, so the
numbered partitions are checkpointed once and both the totals and the final rows
are read from that one copy; two separately planned shuffles could otherwise cut
the rows at different boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _parts(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _ordered(df: DataFrame, order: Sequence[Column | str], num_partitions: int | None) -> DataFrame:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return df.repartitionByRange(_parts(df, num_partitions), *cols).sortWithinPartitions(*cols)


def _offsets(totals: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Exclusive running totals over partitions (one row per partition)."""
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("_pid", *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"_off_{c}") for c in value_cols])


def global_row_number(df: DataFrame, order: Sequence[Column | str], out: str,
                      num_partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based position of each row in ``order`` (which must be a total order)."""
    ranged = _ordered(df, order, num_partitions).withColumns({
        "_pid": F.spark_partition_id(),
        "_mid": F.monotonically_increasing_id(),
    })
    # Position inside the partition from the id's low 33 bits (row index within the partition).
    local = ranged.withColumn("_lr", (F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)) + 1).checkpoint()
    totals = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offs = _offsets(totals, ["_cnt"])
    return (local.join(F.broadcast(offs), "_pid")
            .withColumn(out, (F.col("_lr") + F.col("_off__cnt")).cast("long"))
            .drop("_pid", "_mid", "_lr", "_off__cnt"))


def prefix_sums(df: DataFrame, order: Sequence[Column | str], value_cols: Sequence[str],
                num_partitions: int | None = None, prefix: str = "cum_") -> DataFrame:
    """Add inclusive running sums ``<prefix><col>`` of numeric ``value_cols`` along ``order``.

    Inside each range partition the running sum is a pandas ``cumsum`` over Arrow
    batches; partition offsets come from a broadcast table of partition totals.
    """
    ranged = _ordered(df, order, num_partitions).withColumn("_pid", F.spark_partition_id())
    cum_fields = [T.StructField(f"_loc_{c}", T.DoubleType()) for c in value_cols]
    schema = T.StructType(ranged.schema.fields + cum_fields)
    cols = list(value_cols)

    def run(batches):
        running = {c: 0.0 for c in cols}
        for pdf in batches:
            for c in cols:
                vals = pd.to_numeric(pdf[c], errors="coerce").fillna(0.0).astype("float64")
                cs = vals.cumsum() + running[c]
                if len(cs):
                    running[c] = float(cs.iloc[-1])
                pdf[f"_loc_{c}"] = cs
            yield pdf

    local = ranged.mapInPandas(run, schema).checkpoint()
    totals = local.groupBy("_pid").agg(*[F.sum(F.col(c).cast("double")).alias(c) for c in cols])
    offs = _offsets(totals, cols)
    out = local.join(F.broadcast(offs), "_pid")
    return out.withColumns({f"{prefix}{c}": F.col(f"_loc_{c}") + F.col(f"_off_{c}") for c in cols}) \
        .drop("_pid", *[f"_loc_{c}" for c in cols], *[f"_off_{c}" for c in cols])


def grouped_prefix_sums(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str],
                        value_cols: Sequence[str], prefix: str = "cum_",
                        num_partitions: int | None = None) -> DataFrame:
    """Running sums that restart in every group, without a window partition per group.

    One global running sum along (groups, order) is shifted by the totals of all
    earlier groups, taken from a small table with one row per group.
    """
    if not group_cols:
        return prefix_sums(df, list(order), value_cols, num_partitions, prefix)
    glob = prefix_sums(df, [*group_cols, *order], value_cols, num_partitions, prefix="_g_")
    totals = glob.groupBy(*group_cols).agg(*[F.sum(F.col(c).cast("double")).alias(f"_t_{c}") for c in value_cols])
    w = Window.orderBy(*group_cols).rowsBetween(Window.unboundedPreceding, -1)
    offs = totals.select(*group_cols, *[F.coalesce(F.sum(f"_t_{c}").over(w), F.lit(0.0)).alias(f"_go_{c}")
                                        for c in value_cols])
    # Groups are joined null-safely so a NULL group key keeps its own offset.
    cond = None
    for g in group_cols:
        offs = offs.withColumnRenamed(g, f"_gk_{g}")
        c = glob[g].eqNullSafe(F.col(f"_gk_{g}"))
        cond = c if cond is None else cond & c
    out = glob.join(F.broadcast(offs), cond)
    return out.withColumns({f"{prefix}{c}": F.col(f"_g_{c}") - F.col(f"_go_{c}") for c in value_cols}) \
        .drop(*[f"_g_{c}" for c in value_cols], *[f"_go_{c}" for c in value_cols],
              *[f"_gk_{g}" for g in group_cols])
