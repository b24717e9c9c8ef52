"""Periodic reports over scored payments, computed for every period in one pass.

Each report returns a dict of named DataFrames; ``"summary"`` holds one row per period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import hour_of_day, pct, step_date, week_monday
from ledgerwatch.functions.joins import with_scalars
from ledgerwatch.functions.quantiles import exact_percentiles
from ledgerwatch.operators import metrics


def _rows(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("step").isNotNull()).withColumn("day", step_date(F.col("step")))


def _top_k(df: DataFrame, part: list[str], order: list, k: int) -> DataFrame:
    """Top k rows per period; ``row_number() <= k`` lets Spark keep only k rows per group before the sort."""
    w = Window.partitionBy(*part).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def daily_report(scored: DataFrame) -> dict[str, DataFrame]:
    rows = _rows(scored)
    hourly = rows.groupBy("day", hour_of_day(F.col("step")).alias("hour")).agg(
        F.count(F.lit(1)).alias("_hc"), F.sum("amount").alias("_hs"))
    peaks = hourly.groupBy("day").agg(
        F.max_by("hour", F.struct(F.col("_hc"), -F.col("hour"))).alias("peak_hour"),
        F.max("_hs").alias("peak_volume"))
    per = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").alias("total_volume"),
        F.avg("amount").alias("avg_amount"), F.count_if(F.col("fraud") == 1).alias("fraud_count"),
        F.count_if(F.col("alert") == 1).alias("high_risk_count"), F.count_distinct("nameDest").alias("merchants"))
    summary = per.join(peaks, "day", "left").select(
        "day", "transaction_count", "total_volume", "avg_amount", "fraud_count",
        pct(F.col("fraud_count"), F.col("transaction_count")).alias("fraud_pct"), "high_risk_count",
        pct(F.col("high_risk_count"), F.col("transaction_count")).alias("high_risk_pct"),
        F.col("merchants").cast("long"), F.col("peak_hour").cast("int"), "peak_volume")
    types = rows.groupBy("day", "type").agg(F.count(F.lit(1)).alias("count"))
    merch = rows.where(F.col("nameDest").isNotNull()).groupBy("day", "nameDest").agg(
        F.sum("amount").alias("volume"), F.count(F.lit(1)).alias("count"))
    top = _top_k(merch, ["day"], [F.col("volume").desc(), F.col("nameDest")], 10)
    return {"summary": summary, "type_counts": types, "top_merchants": top}


def weekly_report(scored: DataFrame) -> dict[str, DataFrame]:
    rows = _rows(scored).withColumn("week_start", week_monday(F.col("day")))
    daily = rows.groupBy("week_start", "day").agg(F.count(F.lit(1)).alias("count"),
                                                 F.sum("amount").alias("volume"))
    busiest = daily.groupBy("week_start").agg(
        F.max_by("day", F.struct(F.col("count"), F.datediff(F.lit("2100-01-01").cast("date"), F.col("day"))))
        .alias("busiest_day"))
    per = rows.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").alias("total_volume"),
        F.count_if(F.col("fraud") == 1).alias("fraud_count"))
    summary = per.join(busiest, "week_start").select(
        "week_start", "transaction_count", "total_volume",
        (F.col("transaction_count") / 7.0).alias("daily_avg_count"),
        (F.col("total_volume") / 7.0).alias("daily_avg_volume"), "fraud_count",
        pct(F.col("fraud_count"), F.col("transaction_count")).alias("fraud_pct"), "busiest_day")
    types = rows.groupBy("week_start", "type").agg(
        F.count(F.lit(1)).alias("count"), F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"), F.count_if(F.col("fraud") == 1).alias("fraud_count"))
    merch = rows.where(F.col("nameDest").isNotNull()).groupBy("week_start", "nameDest").agg(
        F.avg("risk_score").alias("avg_risk_score"), F.count(F.lit(1)).alias("count"))
    top = _top_k(merch, ["week_start"], [F.col("avg_risk_score").desc(), F.col("nameDest")], 20)
    return {"summary": summary, "daily": daily, "types": types, "top_merchants": top}


def monthly_report(scored: DataFrame) -> dict[str, DataFrame]:
    rows = _rows(scored).withColumn("month_start", F.trunc(F.col("day"), "month"))
    cats = metrics.merchant_risk_distribution(rows, extra_group=["month_start"]) \
        .groupBy("month_start").agg(F.count_if(F.col("risk_category") == "HIGH").alias("high_merchants"))
    per = rows.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").alias("total_volume"),
        F.count_if(F.col("fraud") == 1).alias("fraud_count"), F.count_distinct("nameDest").alias("merchants"),
        F.count_distinct("nameOrig").alias("users"))
    days = F.dayofmonth(F.last_day(F.col("month_start")))
    summary = per.join(cats, "month_start", "left").select(
        "month_start", "transaction_count", "total_volume",
        (F.col("transaction_count") / days).alias("daily_avg_count"),
        (F.col("total_volume") / days).alias("daily_avg_volume"), "fraud_count",
        pct(F.col("fraud_count"), F.col("transaction_count")).alias("fraud_pct"),
        F.col("merchants").cast("long"), F.coalesce(F.col("high_merchants"), F.lit(0)).cast("long").alias("high_merchants"),
        F.col("users").cast("long"),
        (F.col("transaction_count") / F.col("users")).alias("avg_txn_per_user"))
    weekly = rows.withColumn("week_start", week_monday(F.col("day"))).groupBy("month_start", "week_start").agg(
        F.count(F.lit(1)).alias("count"), F.sum("amount").alias("volume"))
    merch = rows.where(F.col("nameDest").isNotNull()).groupBy("month_start", "nameDest").agg(
        F.avg("risk_score").alias("avg_risk_score"), F.count(F.lit(1)).alias("count"))
    users = rows.where(F.col("nameOrig").isNotNull()).groupBy("month_start", "nameOrig").agg(
        F.count(F.lit(1)).alias("count"), F.sum("amount").alias("volume"))
    return {"summary": summary, "weekly": weekly,
            "top_merchants": _top_k(merch, ["month_start"], [F.col("avg_risk_score").desc(), F.col("nameDest")], 30),
            "top_users": _top_k(users, ["month_start"], [F.col("count").desc(), F.col("nameOrig")], 10)}


def business_summary(scored: DataFrame, recent_days: int = 30) -> dict[str, DataFrame]:
    """Detection, efficiency, amount statistics, merchant risk and the recent daily trend."""
    detection = metrics.fraud_detection_rate(scored)
    efficiency = metrics.detection_efficiency(scored)
    med = exact_percentiles(scored, "amount", [0.5], ["median_amount"])
    amounts = with_scalars(scored.agg(F.sum("amount").alias("total_amount"), F.avg("amount").alias("avg_amount"),
                                      F.count_if(F.col("alert") == 1).alias("high_risk_count"),
                                      F.count(F.lit(1)).alias("_rows")), med) \
        .select("total_amount", "avg_amount", "median_amount", "high_risk_count",
                pct(F.col("high_risk_count"), F.col("_rows")).alias("high_risk_pct"))
    merchants = metrics.merchant_risk_distribution(scored)
    merchant_totals = merchants.agg(
        F.count(F.lit(1)).alias("total_merchants"),
        F.count_if(F.col("risk_category").isin("HIGH", "CRITICAL")).alias("high_risk_merchants"))
    trend = metrics.volume_trends(scored, "day")
    period = trend.agg(F.count(F.lit(1)).alias("periods"), F.avg("transaction_count").alias("avg_daily_transactions"))
    last = trend.agg(F.max("day").alias("_last"))
    recent = trend.crossJoin(F.broadcast(last)).where(F.col("day") > F.date_sub(F.col("_last"), recent_days)).drop("_last")
    headline = detection.crossJoin(efficiency).crossJoin(amounts).crossJoin(merchant_totals).crossJoin(period)
    return {"summary": headline, "top_merchants": merchants.limit(10), "recent_trend": recent}


def product_insights(scored: DataFrame) -> dict[str, DataFrame]:
    """Type distribution, hourly insights, feature adoption, user totals and the top users."""
    users = metrics.user_patterns(scored)
    totals = users.agg(F.count(F.lit(1)).alias("total_users"),
                       F.count_if(F.col("transaction_count") > 1).alias("active_users"),
                       F.avg("transaction_count").alias("avg_transactions_per_user"))
    adoption = metrics.feature_adoption(scored).drop("total_users")
    return {"summary": totals.crossJoin(adoption), "types": metrics.type_distribution(scored),
            "hours": metrics.hourly_insights(scored), "top_users": users.limit(10)}
