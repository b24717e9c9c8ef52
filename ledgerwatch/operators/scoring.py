"""The scored-payments view, the fused risk score, alerts and the fixed online scoring heuristics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.config import FusionConfig
from ledgerwatch.functions.columns import flag, level_at_least, str_array, empty_str_array
from ledgerwatch.functions.joins import with_scalars
from ledgerwatch.functions.ranking import global_row_number

SCORED_COLUMNS = ("txn_id", "step", "type", "amount", "nameOrig", "nameDest", "isFraud", "event_time",
                  "risk_score", "alert", "fraud")


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """Latest prediction per payment: largest scored_at, then largest prediction_id.

    ``max`` of a struct combines map-side, so the shuffle carries one row per
    payment and partition.
    """
    latest = predictions.where(F.col("txn_id").isNotNull()).groupBy("txn_id").agg(
        F.max(F.struct("scored_at", "prediction_id", "score", "prediction", "model_version", "batch_id"))
        .alias("_p"))
    return latest.select("txn_id", F.col("_p.score").alias("score"), F.col("_p.prediction").alias("prediction"),
                         F.col("_p.model_version").alias("model_version"), F.col("_p.batch_id").alias("batch_id"),
                         F.col("_p.scored_at").alias("scored_at"))


def scored_payments(payments: DataFrame, predictions: DataFrame) -> DataFrame:
    """Every scored payment with all its columns, risk_score = 10 x latest score, alert and fraud (NULL as 0)."""
    latest = latest_predictions(predictions)
    return payments.join(latest, "txn_id", "inner").withColumns({
        "risk_score": F.col("score") * F.lit(10.0),
        "alert": F.col("prediction").cast("int"),
        "fraud": F.coalesce(F.col("isFraud"), F.lit(0)).cast("int"),
    })


def scored_view(payments: DataFrame, predictions: DataFrame) -> DataFrame:
    return scored_payments(payments, predictions).select(*SCORED_COLUMNS)


def ml_flags_from_predictions(payments: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per payment: the deployed model's latest alert (0 if never scored) and its 0-10 risk score (0 if unscored)."""
    latest = latest_predictions(predictions).select("txn_id", "prediction", "score")
    return payments.select("txn_id").join(latest, "txn_id", "left").select(
        "txn_id", F.coalesce(F.col("prediction"), F.lit(0)).cast("int").alias("ml_flag"),
        F.coalesce(F.col("score") * 10.0, F.lit(0.0)).alias("ml_risk_score"))


def weighted_risk_score(flags: DataFrame, cfg: FusionConfig = FusionConfig()) -> DataFrame:
    """Fuse rule, model and network flags and apply the adaptive high-risk cut max(2, median + 1.5 std)."""
    scored = flags.withColumn(
        "final_risk_score",
        (F.lit(cfg.weight_rule) * F.col("rule_based_flag") + F.lit(cfg.weight_ml) * F.col("ml_flag")
         + F.lit(cfg.weight_network) * F.col("network_flag")).cast("double"))
    # The fused score is a weighted sum of three 0/1 flags (at most eight values), so the median buffer is tiny.
    stats = scored.agg(F.median("final_risk_score").alias("_m"), F.stddev_samp("final_risk_score").alias("_s"))
    cut = F.greatest(F.lit(cfg.min_threshold),
                     F.col("_m") + F.lit(cfg.std_multiplier) * F.coalesce(F.col("_s"), F.lit(0.0)))
    return with_scalars(scored, stats).withColumn(
        "high_risk_flag", flag(F.col("final_risk_score") >= cut)).drop("_m", "_s")


def detection_statistics(fused: DataFrame) -> DataFrame:
    return fused.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col("rule_based_flag") == 1).alias("rule_flagged"),
        F.count_if(F.col("ml_flag") == 1).alias("ml_flagged"),
        F.count_if(F.col("network_flag") == 1).alias("network_flagged"),
        F.count_if(F.col("high_risk_flag") == 1).alias("high_risk"),
    ).select("*", F.when(F.col("total_transactions") > 0,
                         F.col("high_risk") * 100.0 / F.col("total_transactions")).otherwise(0.0)
             .alias("high_risk_percentage"))


def alert_id(rank):
    """ALERT- and the rank with at least six digits; longer ranks keep all of theirs."""
    digits = rank.cast("string")
    return F.concat(F.lit("ALERT-"), F.when(F.length(digits) < 6, F.lpad(digits, 6, "0")).otherwise(digits))


def alert_report(scored: DataFrame, run_time=None) -> DataFrame:
    """Alerted payments ranked by risk descending (ties by txn_id) with ids ALERT-000001 onwards."""
    alerts = scored.where(F.col("alert") == 1).select("txn_id", "risk_score", "amount", "nameOrig", "nameDest")
    ranked = global_row_number(alerts, [F.col("risk_score").desc_nulls_last(), F.col("txn_id")], "_rank")
    ts = F.current_timestamp() if run_time is None else F.lit(run_time).cast("timestamp")
    return ranked.select(
        alert_id(F.col("_rank")).alias("alert_id"),
        "txn_id", ts.alias("alert_timestamp"), "risk_score", "amount", "nameOrig", "nameDest")


RECOMMEND_ON_FRAUD = ("Review transaction history", "Verify customer identity")


def heuristic_columns(amount, old_balance, type_col):
    """Fixed online heuristic: min(1, 0.4 amount/10000 + 0.3 ratio + 0.3 t) and its bands."""
    ratio = F.when(old_balance > 0, amount / (old_balance + F.lit(1.0))).otherwise(F.lit(0.0))
    t = F.when(type_col.isin("TRANSFER", "CASH_OUT"), F.lit(1.0)).otherwise(F.lit(0.3))
    valid = amount.isNotNull() & old_balance.isNotNull()
    score = F.least(F.lit(1.0), F.lit(0.4) * amount / F.lit(10000.0) + F.lit(0.3) * ratio + F.lit(0.3) * t)
    score = F.when(valid, score)
    is_fraud = F.when(valid, flag(score > 0.7))
    level = F.when(valid, level_at_least(score, [(0.75, "CRITICAL"), (0.5, "HIGH"), (0.25, "MEDIUM")], "LOW"))
    confidence = F.when(valid, F.lit(0.85))
    recs = F.when(valid, F.when(score > 0.7, str_array(RECOMMEND_ON_FRAUD)).otherwise(empty_str_array()))
    return score, is_fraud, level, confidence, recs


def heuristic_score(payments: DataFrame) -> DataFrame:
    score, is_fraud, level, confidence, recs = heuristic_columns(F.col("amount"), F.col("oldbalanceOrg"), F.col("type"))
    return payments.select("txn_id", score.alias("risk_score"), is_fraud.alias("is_fraud"),
                           level.alias("risk_level"), confidence.alias("confidence"),
                           recs.alias("recommendations"))


def amount_triage_columns(amount):
    """Request triage: min(1, amount/10000) with CRITICAL > 0.8, HIGH > 0.6, MEDIUM > 0.3."""
    score = F.least(F.lit(1.0), amount / F.lit(10000.0))
    level = (F.when(score > 0.8, F.lit("CRITICAL")).when(score > 0.6, F.lit("HIGH"))
             .when(score > 0.3, F.lit("MEDIUM")).otherwise(F.lit("LOW")))
    anomalies = F.when(score > 0.8, str_array(["amount_unusually_high"])).otherwise(empty_str_array())
    status = F.when(level.isin("HIGH", "CRITICAL"), F.lit("FLAGGED")).otherwise(F.lit("APPROVED"))
    return score, level, anomalies, status
