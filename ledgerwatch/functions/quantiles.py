"""Exact percentiles without holding a group's values in one buffer.

Spark's ``percentile`` and ``median`` keep every distinct value of a group in
one aggregation buffer, and a whole-table statistic merges all of them in one
task. Here the values are first counted per (group, value), which combines
map-side and removes repeats. The counts are then summed in a running total
along (group, value) by a range-partitioned prefix sum, so no window partition
is tied to one group. Each count row then knows the span of sorted positions it
covers. Only the rows covering the floor and ceiling of each wanted position
(n - 1) * p are kept, at most two per group and percentage, and one small
aggregation interpolates between them as Spark's ``percentile`` does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.ranking import prefix_sums


def _covers(lo: Column, hi: Column, k: Column) -> Column:
    return (lo <= k) & (k < hi)


def exact_percentiles(df: DataFrame, value: str | Column, probs: Sequence[float], names: Sequence[str],
                      group_cols: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Exact linear-interpolation percentiles of ``value`` (as double), NULLs ignored.

    Returns ``group_cols`` plus one double column per name in ``names``. Without
    groups the result is one row (NULLs when there is no value); with groups it
    has one row per group holding at least one non-NULL value.
    """
    if len(probs) != len(names):
        raise ValueError("probs and names differ in length")
    g = list(group_cols)
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    freq = df.select(*g, v.alias("_v")).where(F.col("_v").isNotNull()) \
        .groupBy(*g, "_v").agg(F.count(F.lit(1)).cast("double").alias("_c"))
    cum = prefix_sums(freq, [*[F.col(c) for c in g], F.col("_v")], ["_c"], num_partitions, prefix="_cum")
    if g:
        stats = cum.groupBy(*g).agg(F.min(F.col("_cum_c") - F.col("_c")).alias("_start"),
                                    F.sum("_c").alias("_n"))
        stats = stats.select(*[F.col(c).alias(f"_gk_{c}") for c in g], "_start", "_n")
        cond = None
        for c in g:
            e = cum[c].eqNullSafe(F.col(f"_gk_{c}"))
            cond = e if cond is None else cond & e
        # One row per group: adaptive execution broadcasts it when its measured size is small.
        joined = cum.join(stats, cond).drop(*[f"_gk_{c}" for c in g])
    else:
        stats = cum.agg(F.lit(0.0).alias("_start"), F.sum("_c").alias("_n"))
        joined = cum.crossJoin(F.broadcast(stats))
    # Zero-based positions [lo, hi) held by this value inside its group.
    hi = F.col("_cum_c") - F.col("_start")
    lo = hi - F.col("_c")
    pos = [F.lit(float(p)) * (F.col("_n") - 1) for p in probs]
    k0 = [F.floor(x) for x in pos]
    k1 = [F.ceil(x) for x in pos]
    keep = None
    for a, b in zip(k0, k1):
        e = _covers(lo, hi, a) | _covers(lo, hi, b)
        keep = e if keep is None else keep | e
    picked = joined.where(keep)
    aggs = [F.max("_n").alias("_n")]
    for i, (a, b) in enumerate(zip(k0, k1)):
        aggs += [F.max(F.when(_covers(lo, hi, a), F.col("_v"))).alias(f"_lo{i}"),
                 F.max(F.when(_covers(lo, hi, b), F.col("_v"))).alias(f"_hi{i}")]
    out = picked.groupBy(*g).agg(*aggs) if g else picked.agg(*aggs)
    res = []
    for i, (p, name) in enumerate(zip(probs, names)):
        x = F.lit(float(p)) * (F.col("_n") - 1)
        f0, f1 = F.floor(x), F.ceil(x)
        a, b = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        res.append(F.when((f0 == f1) | (a == b), a).otherwise((f1 - x) * a + (x - f0) * b).alias(name))
    return out.select(*g, *res)


def column_percentiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                       names: Sequence[str]) -> DataFrame:
    """Exact percentiles of several columns in one pass: one row per column, keyed ``column_name``.

    The columns are stacked into (column name, value) rows, so one count and one
    prefix sum serve all of them. Columns without any value are absent.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("_x")) for c in columns
    ])).alias("_s")).select("_s.column_name", "_s._x")
    return exact_percentiles(stacked, "_x", probs, names, ["column_name"])


def percentile_row(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                   prefixes: Sequence[str]) -> DataFrame:
    """One row with ``<prefix><column>`` = exact percentile p of each column (NULL for an empty column)."""
    names = [f"_q{i}" for i in range(len(probs))]
    long = column_percentiles(df, columns, probs, names)
    return long.agg(*[F.max(F.when(F.col("column_name") == c, F.col(n))).alias(f"{pre}{c}")
                      for c in columns for n, pre in zip(names, prefixes)])
