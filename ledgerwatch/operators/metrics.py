"""Business, product and BI aggregations over scored payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import flag, hour_of_day, pct, ratio, step_date, step_timestamp


def fraud_detection_rate(scored: DataFrame) -> DataFrame:
    """Detection rate, false positives as a share of all rows (by design) and precision, in percent."""
    s = scored.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col("fraud") == 1).alias("total_fraud"),
        F.count_if((F.col("fraud") == 1) & (F.col("alert") == 1)).alias("detected_fraud"),
        F.count_if((F.col("fraud") == 0) & (F.col("alert") == 1)).alias("false_positives"),
        F.count_if(F.col("alert") == 1).alias("_alerts"),
    )
    return s.select("total_transactions", "total_fraud", "detected_fraud", "false_positives",
                    pct(F.col("detected_fraud"), F.col("total_fraud"), 2).alias("detection_rate_pct"),
                    pct(F.col("false_positives"), F.col("total_transactions"), 2).alias("false_positive_rate_pct"),
                    pct(F.col("detected_fraud"), F.col("_alerts"), 2).alias("precision_pct"))


def merchant_category(avg_score):
    """LOW (0,2], MEDIUM (2,5], HIGH (5,8], CRITICAL (8,10]; 0 or out of range gives NULL."""
    return (F.when((avg_score > 0) & (avg_score <= 2), F.lit("LOW"))
            .when((avg_score > 2) & (avg_score <= 5), F.lit("MEDIUM"))
            .when((avg_score > 5) & (avg_score <= 8), F.lit("HIGH"))
            .when((avg_score > 8) & (avg_score <= 10), F.lit("CRITICAL")))


def merchant_risk_distribution(scored: DataFrame, extra_group: list[str] | None = None) -> DataFrame:
    """Per receiver: risk, volume and alert figures with a risk category, riskiest first."""
    keys = (extra_group or []) + ["nameDest"]
    per = scored.where(F.col("nameDest").isNotNull()).groupBy(*keys).agg(
        F.avg("risk_score").alias("avg_risk_score"), F.max("risk_score").alias("max_risk_score"),
        F.count(F.lit(1)).alias("transaction_count"), F.count_if(F.col("alert") == 1).alias("high_risk_count"),
        F.sum("amount").alias("total_amount"), F.avg("amount").alias("avg_amount"))
    return per.select(*keys, "avg_risk_score", "max_risk_score", "transaction_count", "high_risk_count",
                      "total_amount", "avg_amount", F.col("transaction_count").alias("unique_transactions"),
                      pct(F.col("high_risk_count"), F.col("transaction_count")).alias("high_risk_rate"),
                      merchant_category(F.col("avg_risk_score")).alias("risk_category")) \
        .orderBy(F.col("avg_risk_score").desc(), F.col("nameDest"))


def _day_rows(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("step").isNotNull()).withColumn("day", step_date(F.col("step")))


def volume_trends(scored: DataFrame, frequency: str = "day") -> DataFrame:
    """Per hour, day, week ending Sunday or month from first to last period, empty periods as zeros.

    The calendar spine is a ``sequence`` between the first and last period,
    exploded on the executors; it has one row per period.
    """
    rows = _day_rows(scored)
    if frequency == "day":
        rows = rows.withColumn("period", F.col("day"))
        stride = F.expr("INTERVAL 1 DAY")
    elif frequency == "week":
        rows = rows.withColumn("period", F.next_day(F.date_sub(F.col("day"), 1), "SUN"))
        stride = F.expr("INTERVAL 7 DAY")
    elif frequency == "hour":
        rows = rows.withColumn("period", step_timestamp(F.col("step")))
        stride = F.expr("INTERVAL 1 HOUR")
    elif frequency == "month":
        rows = rows.withColumn("period", F.trunc("day", "month"))
        stride = F.expr("INTERVAL 1 MONTH")
    else:
        raise ValueError(f"unknown frequency: {frequency}")
    per = rows.groupBy("period").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"), F.count_if(F.col("alert") == 1).alias("high_risk_count"))
    bounds = per.agg(F.min("period").alias("_lo"), F.max("period").alias("_hi"))
    spine = bounds.select(F.explode(F.sequence("_lo", "_hi", stride)).alias("period"))
    j = spine.join(per, "period", "left")
    label = {"day": "day", "week": "week_end", "hour": "hour", "month": "month_end"}[frequency]
    return j.select(
        (F.last_day("period") if frequency == "month" else F.col("period")).alias(label),
        F.coalesce(F.col("transaction_count"), F.lit(0)).cast("long").alias("transaction_count"),
        F.coalesce(F.col("total_amount"), F.lit(0.0)).alias("total_amount"),
        F.coalesce(F.col("avg_amount"), F.lit(0.0)).alias("avg_amount"),
        F.coalesce(F.col("high_risk_count"), F.lit(0)).cast("long").alias("high_risk_count"),
        F.coalesce(pct(F.col("high_risk_count"), F.col("transaction_count")), F.lit(0.0)).alias("high_risk_pct"),
    )


def hourly_monthly_trends(scored: DataFrame) -> DataFrame:
    """Volume trends per hour and per month in one table; a month is named by the start of its last day."""
    hours = volume_trends(scored, "hour").withColumnRenamed("hour", "period")
    months = volume_trends(scored, "month").withColumn("period", F.timestamp_seconds(F.unix_date("month_end").cast("long") * 86_400)).drop("month_end")
    return hours.select(F.lit("hour").alias("frequency"), "period", *hours.columns[1:]).unionByName(months.withColumn("frequency", F.lit("month")))


def user_patterns(scored: DataFrame) -> DataFrame:
    """Per sender: counts, amounts, modal type (smallest on tie) and high-risk share, busiest first."""
    per = scored.where(F.col("nameOrig").isNotNull()).groupBy("nameOrig").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"), F.stddev_samp("amount").alias("std_amount"),
        F.mode("type", True).alias("most_common_type"), F.count_if(F.col("alert") == 1).alias("high_risk_count"))
    return per.select("nameOrig", "transaction_count", "total_amount", "avg_amount", "std_amount",
                      "most_common_type", "high_risk_count",
                      pct(F.col("high_risk_count"), F.col("transaction_count")).alias("high_risk_pct")) \
        .orderBy(F.col("transaction_count").desc(), F.col("nameOrig"))


def type_distribution(scored: DataFrame) -> DataFrame:
    per = scored.groupBy("type").agg(
        F.count(F.lit(1)).alias("count"), F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"), F.count_if(F.col("alert") == 1).alias("high_risk_count"))
    total = per.agg(F.sum("count").alias("_all"))
    return per.crossJoin(F.broadcast(total)).select(
        "type", "count", "total_amount", "avg_amount", "high_risk_count",
        pct(F.col("count"), F.col("_all"), 2).alias("share_pct"),
        pct(F.col("high_risk_count"), F.col("count"), 2).alias("high_risk_pct"))


def hourly_insights(scored: DataFrame) -> DataFrame:
    """Per hour of day: count, amount and alerts, with the peak and quietest hour (earliest on ties)."""
    per = scored.where(F.col("step").isNotNull()).groupBy(hour_of_day(F.col("step")).alias("hour")).agg(
        F.count(F.lit(1)).alias("count"), F.sum("amount").alias("total_amount"),
        F.count_if(F.col("alert") == 1).alias("high_risk_count"))
    # At most 24 rows remain, so the un-partitioned windows below are cheap.
    peak = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("hour")))
    quiet = F.row_number().over(Window.orderBy(F.col("count").asc(), F.col("hour")))
    return per.select("hour", "count", "total_amount", "high_risk_count",
                      flag(peak == 1).alias("is_peak"), flag(quiet == 1).alias("is_quiet"))


def bi_transaction_fact(scored: DataFrame) -> DataFrame:
    return scored.select(
        "txn_id", step_timestamp(F.col("step")).alias("transaction_date"), "type", "amount", "nameOrig",
        "nameDest", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest",
        "risk_score", "alert", "isFraud")


def bi_detection_performance(scored: DataFrame) -> DataFrame:
    s = scored.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col("fraud") == 1).alias("total_fraud"),
        F.count_if((F.col("fraud") == 1) & (F.col("alert") == 1)).alias("detected_fraud"),
        F.count_if((F.col("fraud") == 0) & (F.col("alert") == 1)).alias("false_positives"),
        F.count_if((F.col("fraud") == 1) & (F.col("alert") == 0)).alias("false_negatives"),
        F.count_if(F.col("alert") == 1).alias("_alerts"))
    s = s.select("*",
                 pct(F.col("detected_fraud"), F.col("total_fraud")).alias("detection_rate"),
                 pct(F.col("false_positives"), F.col("total_transactions")).alias("false_positive_rate"),
                 pct(F.col("detected_fraud"), F.col("_alerts")).alias("precision"),
                 pct(F.col("detected_fraud"), F.col("total_fraud")).alias("recall"))
    names = ["total_transactions", "total_fraud", "detected_fraud", "false_positives", "true_positives",
             "false_negatives", "detection_rate", "false_positive_rate", "precision", "recall"]
    src = {"true_positives": "detected_fraud"}
    pairs = ", ".join(f"'{n}', CAST({src.get(n, n)} AS DOUBLE)" for n in names)
    return s.selectExpr(f"stack({len(names)}, {pairs}) AS (metric, value)")


def unscored_rollups(payments: DataFrame) -> DataFrame:
    """Receiver, step and day roll-ups for data without risk columns."""
    recv = payments.where(F.col("nameDest").isNotNull()).groupBy("nameDest").agg(
        F.count(F.lit(1)).alias("count"), F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"), F.count_distinct("nameOrig").alias("distinct_senders")) \
        .select(F.lit("receiver").alias("level"), F.col("nameDest").alias("key"), "count", "total_amount",
                "avg_amount", F.col("distinct_senders").cast("long"))
    steps = payments.where(F.col("step").isNotNull())

    def per(level, key):
        return steps.groupBy(key.alias("_k")).agg(
            F.count(F.lit(1)).alias("count"), F.sum("amount").alias("total_amount"),
            F.avg("amount").alias("avg_amount")).select(
            F.lit(level).alias("level"), F.col("_k").cast("string").alias("key"), "count", "total_amount",
            "avg_amount", F.lit(None).cast("long").alias("distinct_senders"))

    day = F.floor(F.col("step") / 24).cast("long")
    return recv.unionByName(per("step", F.col("step"))).unionByName(per("day", day))


def feature_adoption(scored: DataFrame) -> DataFrame:
    """Distinct users, mean risk, share of users with any score >= 7 and rows carrying a model score."""
    s = scored.agg(F.count_distinct("nameOrig").alias("total_users"),
                   F.avg("risk_score").alias("avg_risk_score"),
                   F.count_distinct(F.when(F.col("risk_score") >= 7, F.col("nameOrig"))).alias("_hi_users"),
                   F.count(F.col("risk_score")).alias("scored_rows"), F.count(F.lit(1)).alias("_rows"))
    return s.select("total_users", "avg_risk_score",
                    pct(F.col("_hi_users"), F.col("total_users")).alias("high_risk_user_pct"),
                    "scored_rows", pct(F.col("scored_rows"), F.col("_rows")).alias("scored_row_pct"))


def detection_efficiency(scored: DataFrame, review_cost: float = 10.0) -> DataFrame:
    s = scored.agg(F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("alert") == 1).alias("total_alerts"))
    return s.select("total_alerts", pct(F.col("total_alerts"), F.col("_rows")).alias("alert_rate_pct"),
                    (F.col("total_alerts") * review_cost).alias("review_cost"),
                    F.round(ratio(F.col("total_alerts") * review_cost, F.col("_rows")), 4).alias("cost_per_transaction"))
