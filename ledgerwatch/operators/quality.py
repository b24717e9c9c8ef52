"""Data quality: the bronze-to-silver cleaning, NULL and duplicate counts, profiles, imputation and outlier capping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.config import MONEY_COLUMNS, NUMERIC_COLUMNS
from ledgerwatch.functions.columns import flag, ratio
from ledgerwatch.functions.joins import with_scalars
from ledgerwatch.functions.quantiles import column_percentiles, percentile_row

# Columns that identify a re-sent copy: everything except the arrival key and arrival time.
SOURCE_COLUMNS = ("step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig", "nameDest",
                  "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud", "event_time")

SILVER_DERIVED = ("balance_change_orig", "balance_change_dest", "amount_to_balance_ratio",
                  "error_balance_orig", "error_balance_dest")


def drop_resent(payments: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """Keep the earliest arrival (smallest txn_id) among rows equal in ``columns`` (NULLs equal).

    A grouped ``min`` of (txn_id, ingested_at) combines map-side, so only one row per
    distinct payment crosses the shuffle.
    """
    others = [c for c in payments.columns if c not in columns]
    keep = F.min(F.struct(*[F.col(c) for c in ["txn_id"] + [o for o in others if o != "txn_id"]])).alias("_k")
    grouped = payments.groupBy(*columns).agg(keep)
    return grouped.select(*[F.col(f"_k.{c}").alias(c) if c in others else F.col(c) for c in payments.columns])


def silver_columns(df: DataFrame) -> DataFrame:
    """Derived balance columns of the silver table (exact comparisons, NULL comparison gives 0)."""
    return df.withColumns({
        "balance_change_orig": F.col("newbalanceOrig") - F.col("oldbalanceOrg"),
        "balance_change_dest": F.col("newbalanceDest") - F.col("oldbalanceDest"),
        "amount_to_balance_ratio": ratio(F.col("amount"), F.col("oldbalanceOrg") + F.lit(1.0), zero=None),
        "error_balance_orig": flag(F.col("newbalanceOrig") != F.col("oldbalanceOrg") - F.col("amount")),
        "error_balance_dest": flag(F.col("newbalanceDest") != F.col("oldbalanceDest") + F.col("amount")),
    })


def silver(payments: DataFrame, with_date: bool = False) -> DataFrame:
    """Silver payments: valid amounts and opening balances, re-sent copies removed, balance columns added.

    The filter runs before the de-duplication so it reaches the Parquet scan;
    copies share amount and balance, so the order does not change the result.
    """
    valid = payments.where((F.col("amount") >= 0) & (F.col("oldbalanceOrg") >= 0))
    out = silver_columns(drop_resent(valid))
    if with_date:
        out = out.withColumn("ingestion_date", F.current_date())
    return out


def null_counts(payments: DataFrame) -> DataFrame:
    """One row per column: how many rows hold NULL there, beside the row total (single pass)."""
    cols = payments.columns
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
    wide = payments.agg(*aggs)
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, null_count)",
                           "_total AS total_rows")


def duplicate_count(payments: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """Rows, distinct rows over the source columns, and their difference."""
    per_row = payments.groupBy(*columns).count()
    return (per_row.agg(F.sum("count").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.coalesce(F.col("total_rows"), F.lit(0)).cast("long").alias("total_rows"),
                    F.col("distinct_rows").cast("long"),
                    (F.coalesce(F.col("total_rows"), F.lit(0)) - F.col("distinct_rows")).cast("long")
                    .alias("duplicate_rows")))


def column_profile(payments: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each numeric column.

    The moments come from one aggregation pass; the quartiles are exact and come
    from one stacked, distributed percentile pass over all columns.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"sd{i}"),
                 F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}")]
    wide = payments.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(i).alias("_pos"), F.lit(c).alias("column_name"), F.col(f"n{i}").cast("long").alias("n"),
                 F.col(f"mean{i}").alias("mean"), F.col(f"sd{i}").alias("stddev"),
                 F.col(f"min{i}").alias("min"), F.col(f"max{i}").alias("max"))
        for i, c in enumerate(columns)])
    moments = wide.select(F.inline(rows))
    quartiles = column_percentiles(payments, columns, [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
    out = moments.join(F.broadcast(quartiles), "column_name", "left")
    return out.orderBy("_pos").select("column_name", "n", "mean", "stddev", "min", "p25", "p50", "p75", "max")


def ingestion_metrics(raw: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Silver row count, distinct senders, fraud fraction, mean amount and a quality score."""
    s = silver_df.agg(F.count(F.lit(1)).alias("silver_rows"),
                      F.count_distinct("nameOrig").alias("distinct_senders"),
                      F.avg(F.col("isFraud").cast("double")).alias("fraud_fraction"),
                      F.avg("amount").alias("mean_amount"))
    r = raw.agg(F.count_if(F.col("step").isNull()).alias("null_steps"))
    return with_scalars(s, r).select(
        F.col("silver_rows").cast("long"), F.col("distinct_senders").cast("long"),
        "fraud_fraction", "mean_amount",
        (F.lit(1.0) - ratio(F.col("null_steps"), F.col("silver_rows"), zero=None)).alias("quality_score"))


def impute_missing(payments: DataFrame, columns: Sequence[str] = MONEY_COLUMNS) -> DataFrame:
    """Fill NULL money values with the column median and a NULL type with its most frequent value."""
    medians = percentile_row(payments, columns, [0.5], ["_med_"])
    stats = with_scalars(payments.agg(F.mode("type", True).alias("_mode_type")), medians)
    out = with_scalars(payments, stats)
    fills = {c: F.coalesce(F.col(c), F.col(f"_med_{c}")) for c in columns}
    fills["type"] = F.coalesce(F.col("type"), F.col("_mode_type"))
    return out.withColumns(fills).drop(*[f"_med_{c}" for c in columns], "_mode_type")


def outlier_bounds(df: DataFrame, columns: Sequence[str] = MONEY_COLUMNS, k: float = 3.0) -> DataFrame:
    """One row of lower/upper bounds p25 - k IQR and p75 + k IQR per column."""
    q = percentile_row(df, columns, [0.25, 0.75], ["_p25_", "_p75_"])
    cols = []
    for c in columns:
        p25, p75 = F.col(f"_p25_{c}"), F.col(f"_p75_{c}")
        cols += [(p25 - F.lit(k) * (p75 - p25)).alias(f"_lo_{c}"), (p75 + F.lit(k) * (p75 - p25)).alias(f"_hi_{c}")]
    return q.select(*cols)


def cap_outliers(df: DataFrame, columns: Sequence[str] = MONEY_COLUMNS, k: float = 3.0,
                 replace: bool = False) -> DataFrame:
    """Mark values outside k interquartile ranges and clamp them; NULL stays NULL.

    With ``replace`` the clamped value overwrites the column (as the detection job
    does); otherwise ``<col>_outlier`` and ``<col>_capped`` are added.
    """
    out = with_scalars(df, outlier_bounds(df, columns, k))
    new = {}
    for c in columns:
        lo, hi, x = F.col(f"_lo_{c}"), F.col(f"_hi_{c}"), F.col(c)
        capped = F.when(x < lo, lo).when(x > hi, hi).otherwise(x)
        if replace:
            new[c] = capped
        else:
            new[f"{c}_outlier"] = flag((x < lo) | (x > hi))
            new[f"{c}_capped"] = capped
    return out.withColumns(new).drop(*[f"_lo_{c}" for c in columns], *[f"_hi_{c}" for c in columns])
