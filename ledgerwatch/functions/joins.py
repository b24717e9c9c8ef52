"""Join helpers that broadcast only a side whose size has been checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is hinted for broadcast after counting it.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint ``df`` for broadcast only after counting it; otherwise leave the choice to the planner.

    The count is one small job over the side being tested. Larger sides fall back to a
    shuffle join, where adaptive execution can still split skewed partitions.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def scalar_row(df: DataFrame) -> DataFrame:
    """Broadcast a one-row statistics frame (its size is one row by construction)."""
    return F.broadcast(df)


def mark_members(df: DataFrame, column: str, members: DataFrame, member_column: str,
                 out: str, checked: DataFrame | None = None) -> DataFrame:
    """Add ``out`` = 1 when ``df[column]`` is one of ``members[member_column]``, else 0.

    ``members`` is made distinct first so the join never multiplies rows. Pass
    ``checked`` to reuse an already size-checked distinct frame.
    """
    side = checked if checked is not None else broadcast_if_small(
        members.select(F.col(member_column).alias("_member")).where(F.col("_member").isNotNull()).distinct())
    hit = side.select(F.col("_member"), F.lit(1).alias("_hit"))
    joined = df.join(hit, df[column] == hit["_member"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_hit"), F.lit(0)).cast("int")).drop("_member", "_hit")


def distinct_members(members: DataFrame, member_column: str) -> DataFrame:
    """Distinct non-NULL member keys as column ``_member``, size-checked for broadcast."""
    return broadcast_if_small(
        members.select(F.col(member_column).alias("_member")).where(F.col("_member").isNotNull()).distinct())


def with_scalars(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach a one-row statistics frame to every row."""
    return df.crossJoin(scalar_row(stats))


def eq_null_safe(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)
