"""Jobs over a folder of tables: each takes (spark, data_dir) and returns the result DataFrame.

``data_dir`` holds one Parquet file per table (payments.parquet, model_predictions.parquet,
watchlist.parquet, ...). Jobs that write tables put them below the session's shared
folder (``spark.checkpoint.dir``) and return what they read back. Reports that
produce several tables return their headline table; the operator functions in
``ledgerwatch.operators`` return all parts.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.config import GraphConfig, ModelConfig
from ledgerwatch.operators import (compliance, distributions, evaluation, features, graph, leafwise, merchants, metrics,
                                   models, monitoring, narratives, quality, reports, requests, rules, scoring,
                                   similarity, trees)
from ledgerwatch.functions.quantiles import exact_percentiles
from ledgerwatch.plans import analyst_sql
from ledgerwatch.session import job_dir
from ledgerwatch.sources import layers
from ledgerwatch.sources.tables import read_payments, read_predictions, read_table

AUDIT_SALT = "ledgerwatch-audit"


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_payments(spark, data_dir)


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.scored_payments(read_payments(spark, data_dir), read_predictions(spark, data_dir))


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.silver(read_payments(spark, data_dir))


def _labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_predictions(spark, data_dir).where(F.col("label").isNotNull())


def _halves(spark: SparkSession, data_dir: str, cut: int = 360):
    p = _payments(spark, data_dir)
    return p.where(F.col("step") < cut), p.where(F.col("step") >= cut)


# ---- data quality ------------------------------------------------------------------------------------

def run_null_counts(spark, data_dir):
    return quality.null_counts(_payments(spark, data_dir))


def run_duplicate_count(spark, data_dir):
    return quality.duplicate_count(_payments(spark, data_dir))


def run_column_profile(spark, data_dir):
    return quality.column_profile(_payments(spark, data_dir))


def run_ingestion_metrics(spark, data_dir):
    p = _payments(spark, data_dir)
    return quality.ingestion_metrics(p, quality.silver(p))


def run_impute_missing(spark, data_dir):
    return quality.impute_missing(_payments(spark, data_dir)).select(
        "txn_id", "type", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")


def run_cap_outliers(spark, data_dir):
    out = quality.cap_outliers(_payments(spark, data_dir))
    cols = []
    for c in ("amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"):
        cols += [f"{c}_outlier", f"{c}_capped"]
    return out.select("txn_id", *cols)


def run_bronze_to_silver(spark, data_dir):
    """Daily bronze-to-silver job: typed read, quality log, cleaning, partitioned overwrite, read-back."""
    raw = _payments(spark, data_dir)
    base = job_dir(spark, "layers")
    layers.write_layer(quality.null_counts(raw), f"{base}/quality_log/null_counts")
    layers.write_layer(quality.duplicate_count(raw), f"{base}/quality_log/duplicate_count")
    silver = quality.silver(raw, with_date=True)
    return layers.write_layer(silver, f"{base}/silver_transactions", ["ingestion_date", "type"],
                              table="silver_transactions", schema=silver.schema)


def run_gold_account_metrics(spark, data_dir):
    silver = _silver(spark, data_dir)
    gold = silver.groupBy("nameOrig", "type").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"), F.max("amount").alias("max_amount"),
        F.coalesce(F.sum("isFraud"), F.lit(0)).cast("long").alias("fraud_count"))
    gold = gold.withColumn("fraud_rate", F.col("fraud_count") / F.col("transaction_count"))
    return layers.write_layer(gold, f"{job_dir(spark, 'layers')}/gold_account_metrics", table="gold_account_metrics")


def run_write_clustered(spark, data_dir):
    silver = _silver(spark, data_dir).select("txn_id", "nameOrig", "nameDest", "amount", "step", "type")
    out, _ = layers.write_clustered(silver, f"{job_dir(spark, 'layers')}/silver_clustered")
    return out


# ---- features --------------------------------------------------------------------------------------------

def run_balance_features(spark, data_dir):
    return features.balance_features(_payments(spark, data_dir))


def run_step_velocity(spark, data_dir):
    return features.step_velocity(_payments(spark, data_dir))


def run_serving_features(spark, data_dir):
    return features.serving_features(_payments(spark, data_dir))


def run_indicator_features(spark, data_dir):
    return features.indicator_features(_silver(spark, data_dir))


def run_rolling_features(spark, data_dir):
    return features.rolling_features(_silver(spark, data_dir))


def run_prior_history_features(spark, data_dir):
    return features.prior_history_features(_payments(spark, data_dir))


def run_account_features(spark, data_dir):
    return features.account_features(_silver(spark, data_dir))


def run_type_count_pivot(spark, data_dir):
    return features.type_count_pivot(_silver(spark, data_dir))


def run_batch_features(spark, data_dir):
    return features.batch_features(_payments(spark, data_dir))


def run_one_hot_encode(spark, data_dir):
    p = _payments(spark, data_dir)
    return features.one_hot_encode(p, p.where(F.col("step") < 360))


def run_standard_scale(spark, data_dir):
    p = _payments(spark, data_dir)
    return features.standard_scale(p, p.where(F.col("step") < 360))


def run_balanced_sample(spark, data_dir):
    return features.balanced_sample(_payments(spark, data_dir))


def run_stratified_split(spark, data_dir):
    return features.stratified_split(_payments(spark, data_dir))


def offline_feature_table(silver: DataFrame) -> DataFrame:
    """The 30-column offline feature table: silver columns with indicator, rolling and account features."""
    ind = features.indicator_features(silver)
    roll = features.rolling_features(silver)
    acc = features.account_features(silver)
    base = silver.select("txn_id", "step", "type", "amount", "nameOrig", "nameDest", "oldbalanceOrg",
                         "newbalanceOrig", "oldbalanceDest", "newbalanceDest", "isFraud")
    j = base.join(ind, "txn_id", "left").join(roll, "txn_id", "left").join(
        acc.select("txn_id", "account_txn_count", "account_fraud_rate", "account_fan_out"), "txn_id", "left")
    cols = ["txn_id", "step", "type", "amount", "nameOrig", "nameDest", "isFraud",
            "is_large_transaction", "is_cash_transaction", "orig_balance_ratio", "dest_balance_ratio",
            "balance_mismatch", "is_zero_orig_before", "is_zero_orig_after", "is_zero_dest_before",
            "is_zero_dest_after", "cnt_1h", "sum_1h", "avg_1h", "max_1h", "cnt_24h", "sum_24h", "avg_24h",
            "std_24h", "cnt_168h", "sum_168h", "dest_168h", "account_txn_count", "account_fraud_rate",
            "account_fan_out"]
    # An unknown label stays unknown; 0 would call the payment legitimate.
    numeric = [c for c in cols if c not in ("txn_id", "type", "nameOrig", "nameDest", "isFraud")]
    return j.select(*cols).fillna(0, subset=numeric)


def run_offline_feature_table(spark, data_dir):
    table = offline_feature_table(_silver(spark, data_dir)).withColumn("ingestion_date", F.current_date())
    return layers.write_layer(table, f"{job_dir(spark, 'layers')}/feature_store_transactions", ["ingestion_date"],
                              table="feature_store_transactions", schema=table.schema)


def run_feature_set_roundtrip(spark, data_dir, name: str = "serving_v1"):
    feats = features.serving_features(_payments(spark, data_dir)).select(
        "txn_id", "amount", "type", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")
    meta = {
        "txn_id": {"description": "payment key", "tags": ["key"], "group": "identity"},
        "amount": {"description": "payment amount, 0 when missing", "tags": ["money"], "group": "payment"},
        "type": {"description": "payment type as stored, UNKNOWN when missing", "tags": ["category"],
                 "group": "payment"},
        "oldbalanceOrg": {"description": "sender balance before", "tags": ["money", "balance"], "group": "sender"},
        "newbalanceOrig": {"description": "sender balance after", "tags": ["money", "balance"], "group": "sender"},
        "oldbalanceDest": {"description": "receiver balance before", "tags": ["money", "balance"], "group": "receiver"},
        "newbalanceDest": {"description": "receiver balance after", "tags": ["money", "balance"], "group": "receiver"},
    }
    root = job_dir(spark, "feature_sets")
    layers.save_feature_set(feats, root, name, meta)
    return layers.load_feature_set(spark, root, name)


# ---- rules -----------------------------------------------------------------------------------------------

def run_aml_risk_score(spark, data_dir):
    return rules.aml_risk_score(_payments(spark, data_dir), read_table(spark, data_dir, "watchlist"))


def run_suspicious_payments(spark, data_dir):
    """Payments that break at least one AML rule, riskiest first."""
    flags = rules.aml_flags(_payments(spark, data_dir), read_table(spark, data_dir, "watchlist"))
    return (flags.where("is_suspicious = 1")
            .select("txn_id", "nameOrig", "nameDest", "amount", *rules.RULE_FLAGS, "aml_score")
            .orderBy(F.col("aml_score").desc(), F.col("txn_id")))


def run_rule_structuring(spark, data_dir):
    return rules.rule_structuring(_payments(spark, data_dir))


def run_rule_rapid_movement(spark, data_dir):
    return rules.rule_rapid_movement(_payments(spark, data_dir))


def run_scenario_summary(spark, data_dir):
    return rules.scenario_summary(rules.aml_risk_score(_payments(spark, data_dir),
                                                       read_table(spark, data_dir, "watchlist")))


def run_high_risk_accounts(spark, data_dir):
    return rules.high_risk_accounts(_payments(spark, data_dir))


def run_adaptive_thresholds(spark, data_dir):
    return rules.adaptive_thresholds(_payments(spark, data_dir))


# ---- graph -----------------------------------------------------------------------------------------------

def run_graph_edges(spark, data_dir):
    return graph.graph_edges(_payments(spark, data_dir))


def run_graph_fan_patterns(spark, data_dir):
    return graph.graph_fan_patterns(graph.graph_edges(_payments(spark, data_dir)))


def run_graph_cycles(spark, data_dir):
    return graph.graph_cycles(graph.graph_edges(_payments(spark, data_dir)).checkpoint())


def run_graph_betweenness(spark, data_dir):
    return graph.graph_betweenness(graph.graph_edges(_payments(spark, data_dir)).checkpoint())


def run_graph_communities(spark, data_dir):
    return graph.graph_communities(graph.graph_edges(_payments(spark, data_dir)).checkpoint())


def network_analysis(payments: DataFrame, cfg: GraphConfig = GraphConfig()) -> dict[str, DataFrame]:
    """Edges, cycles, fan patterns, betweenness and suspicious accounts, each computed once."""
    edges = graph.graph_edges(payments).checkpoint()
    cycles = graph.graph_cycles(edges, cfg).checkpoint()
    fans = graph.graph_fan_patterns(edges, cfg.fan_threshold).checkpoint()
    btw = graph.graph_betweenness(edges).checkpoint()
    n = btw.count()
    susp = graph.suspicious_accounts(cycles, fans, btw, n, cfg).checkpoint()
    return {"edges": edges, "cycles": cycles, "fans": fans, "betweenness": btw, "suspicious": susp}


def _network_flags(spark, payments):
    net = network_analysis(payments)
    layers.write_layer(net["suspicious"], f"{job_dir(spark, 'graph')}/suspicious_accounts",
                       table="suspicious_accounts")
    return graph.network_flags(payments, net["suspicious"]), net


def run_network_flags(spark, data_dir):
    flags, _ = _network_flags(spark, _payments(spark, data_dir))
    return flags


def run_network_summary(spark, data_dir):
    net = network_analysis(_payments(spark, data_dir))
    comm = graph.graph_communities(net["edges"])
    return graph.network_summary(graph.graph_vertices(net["edges"]), net["edges"], net["cycles"], net["fans"],
                                 comm, net["suspicious"])


def run_case_summaries(spark, data_dir):
    p = _payments(spark, data_dir)
    edges = graph.graph_edges(p).checkpoint()
    cyc = graph.cycle_members(graph.graph_cycles(edges))
    fans = graph.graph_fan_patterns(edges)
    return narratives.case_summaries(p, cyc, fans)


# ---- fusion and alerts -----------------------------------------------------------------------------------

def fused_scores(spark, data_dir) -> DataFrame:
    """Per payment: rule, model and network flags fused into the weighted score and high-risk flag."""
    p = _payments(spark, data_dir)
    rule = rules.aml_risk_score(p, read_table(spark, data_dir, "watchlist"))
    ml = scoring.ml_flags_from_predictions(p, read_predictions(spark, data_dir))
    net, _ = _network_flags(spark, p)
    flags = rule.select("txn_id", F.col("is_suspicious").alias("rule_based_flag"), "aml_score") \
        .join(ml, "txn_id").join(net, "txn_id")
    return scoring.weighted_risk_score(flags)


def run_weighted_risk_score(spark, data_dir):
    fused = fused_scores(spark, data_dir).checkpoint()
    out = fused.select("txn_id", "rule_based_flag", "ml_flag", "network_flag", "final_risk_score", "high_risk_flag")
    return layers.write_layer(out, f"{job_dir(spark, 'detection')}/combined_results", table="combined_flags")


def run_detection_statistics(spark, data_dir):
    return scoring.detection_statistics(fused_scores(spark, data_dir))


def run_evaluate_detectors(spark, data_dir):
    fused = fused_scores(spark, data_dir)
    labels = _payments(spark, data_dir).where(F.col("isFraud").isNotNull()).select(
        "txn_id", F.col("isFraud").alias("label"))
    return evaluation.evaluate_detectors(fused.join(labels, "txn_id"))


def run_sql_method_comparison(spark, data_dir):
    fused = fused_scores(spark, data_dir)
    p = _payments(spark, data_dir)
    fused.join(p.select("txn_id", "isFraud"), "txn_id").createOrReplaceTempView("combined_results_flags")
    return spark.sql(analyst_sql.METHOD_COMPARISON)


def run_scored_view(spark, data_dir):
    view = scoring.scored_view(_payments(spark, data_dir), read_predictions(spark, data_dir))
    view.createOrReplaceTempView("combined_results")
    return view


def run_alert_report(spark, data_dir):
    return scoring.alert_report(_scored(spark, data_dir))


def run_heuristic_score(spark, data_dir):
    return scoring.heuristic_score(_payments(spark, data_dir))


def run_prioritize_alerts(spark, data_dir):
    p = _payments(spark, data_dir)
    rule = rules.aml_risk_score(p, read_table(spark, data_dir, "watchlist"))
    net, _ = _network_flags(spark, p)
    return merchants.prioritize_alerts(scoring.scored_payments(p, read_predictions(spark, data_dir)), rule, net)


# ---- payment requests ------------------------------------------------------------------------------------

def _validated(spark, data_dir):
    return requests.validate_payloads(read_table(spark, data_dir, "payment_requests"))


def run_validate_payloads(spark, data_dir):
    v = _validated(spark, data_dir).checkpoint()
    base = job_dir(spark, "intake")
    layers.write_layer(v.where("valid = 1").select(*requests.VALIDATED_COLUMNS), f"{base}/accepted")
    layers.write_layer(requests.rejected_requests(v), f"{base}/quarantine")
    return v.select(*requests.VALIDATED_COLUMNS)


def run_amount_triage(spark, data_dir):
    return requests.amount_triage(_validated(spark, data_dir))


def run_latest_records(spark, data_dir):
    return requests.latest_records(requests.amount_triage(_validated(spark, data_dir)))


def run_latest_workflows(spark, data_dir):
    return requests.latest_workflows(read_table(spark, data_dir, "workflow_runs"))


def run_workflow_summary(spark, data_dir):
    return requests.workflow_summary(read_table(spark, data_dir, "workflow_runs"),
                                     requests.amount_triage(_validated(spark, data_dir)))


# ---- business metrics and reports ------------------------------------------------------------------------

def run_fraud_detection_rate(spark, data_dir):
    return metrics.fraud_detection_rate(_scored(spark, data_dir))


def run_merchant_risk_distribution(spark, data_dir):
    return metrics.merchant_risk_distribution(_scored(spark, data_dir))


def run_volume_trends(spark, data_dir):
    return metrics.volume_trends(_scored(spark, data_dir), "day")


def run_hourly_monthly_trends(spark, data_dir):
    return metrics.hourly_monthly_trends(_scored(spark, data_dir))


def run_user_patterns(spark, data_dir):
    return metrics.user_patterns(_scored(spark, data_dir))


def run_type_distribution(spark, data_dir):
    return metrics.type_distribution(_scored(spark, data_dir))


def run_hourly_insights(spark, data_dir):
    return metrics.hourly_insights(_scored(spark, data_dir))


def run_bi_transaction_fact(spark, data_dir):
    return metrics.bi_transaction_fact(_scored(spark, data_dir))


def run_bi_detection_performance(spark, data_dir):
    return metrics.bi_detection_performance(_scored(spark, data_dir))


def run_unscored_rollups(spark, data_dir):
    return metrics.unscored_rollups(_payments(spark, data_dir))


def _delivered(spark, name: str, parts: dict[str, DataFrame]) -> DataFrame:
    """Write every part of a report as a table of its own and return the summary."""
    folder = job_dir(spark, f"reports/{name}", fresh=True)
    for part, rows in parts.items():
        rows.write.parquet(f"{folder}/{part}")
    return spark.read.parquet(f"{folder}/summary")


def run_daily_report(spark, data_dir):
    return _delivered(spark, "daily_report", reports.daily_report(_scored(spark, data_dir)))


def run_weekly_report(spark, data_dir):
    return _delivered(spark, "weekly_report", reports.weekly_report(_scored(spark, data_dir)))


def run_monthly_report(spark, data_dir):
    return _delivered(spark, "monthly_report", reports.monthly_report(_scored(spark, data_dir)))


def run_business_summary(spark, data_dir):
    return _delivered(spark, "business_summary", reports.business_summary(_scored(spark, data_dir)))


def run_product_insights(spark, data_dir):
    return _delivered(spark, "product_insights", reports.product_insights(_scored(spark, data_dir)))


def run_export_bi_views(spark, data_dir, formats=("parquet", "csv")):
    """Write the five BI views in every requested format; one row per (view, format) with rows read back."""
    layers.check_formats(formats)
    scored = _scored(spark, data_dir).checkpoint()
    views = {
        "bi_transaction_fact": metrics.bi_transaction_fact(scored),
        "merchant_risk_distribution": metrics.merchant_risk_distribution(scored),
        "volume_trends_daily": metrics.volume_trends(scored, "day"),
        "volume_trends_weekly": metrics.volume_trends(scored, "week"),
        "bi_detection_performance": metrics.bi_detection_performance(scored),
    }
    base = job_dir(spark, "bi_export", fresh=True)
    rows = []
    for name, df in views.items():
        for fmt in formats:
            rows.append((name, fmt, layers.write_view(df, f"{base}/{name}/{fmt}", fmt)))
    return spark.createDataFrame(rows, "view string, file_format string, rows long")


# ---- merchants ---------------------------------------------------------------------------------------------

def run_merchant_profiles(spark, data_dir):
    return merchants.merchant_profiles(_scored(spark, data_dir))


def run_merchant_health_report(spark, data_dir):
    return merchants.merchant_health_report(merchants.merchant_profiles(_scored(spark, data_dir)))


def run_merchant_benchmark(spark, data_dir):
    return merchants.merchant_benchmark(merchants.merchant_profiles(_scored(spark, data_dir)))


def run_onboarding_checks(spark, data_dir):
    return merchants.onboarding_checks(read_table(spark, data_dir, "merchant_applications"))


def run_onboarding_assessment(spark, data_dir):
    return merchants.onboarding_assessment(read_table(spark, data_dir, "merchant_applications"))


# ---- compliance ---------------------------------------------------------------------------------------------

def run_mask_identifiers(spark, data_dir, salt: str = AUDIT_SALT, width: int = 4):
    return compliance.mask_identifiers(_payments(spark, data_dir), salt, width).select(
        "txn_id", "nameOrig", "nameDest", "amount", "type")


def _source_key(data_dir: str) -> str:
    """A folder name for what is kept about one input, so that histories of several inputs never mix."""
    return hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]


def _audit_folder(spark, data_dir: str) -> str:
    return f"{job_dir(spark, 'compliance')}/audit_log/{_source_key(data_dir)}"


def run_audit_log(spark, data_dir):
    rec = compliance.audit_records(_scored(spark, data_dir), AUDIT_SALT)
    folder = _audit_folder(spark, data_dir)
    compliance.append_audit_log(rec, folder)
    return compliance.query_audit_log(spark, folder).select(
        "txn_id", "decision_time", "prediction", "confidence", "model_version", "masked_orig", "masked_dest",
        "user_action")


def run_query_audit_log(spark, data_dir, start=None, end=None, txn_id=None):
    run_audit_log(spark, data_dir)
    return compliance.query_audit_log(spark, _audit_folder(spark, data_dir), start, end, txn_id).select(
        "txn_id", "decision_time", "prediction", "confidence", "model_version")


def run_aml_report(spark, data_dir):
    return _delivered(spark, "aml_report", compliance.aml_report(_scored(spark, data_dir)))


def run_risk_score_distribution(spark, data_dir):
    return compliance.risk_score_distribution(_scored(spark, data_dir))


def run_top_risk_accounts(spark, data_dir):
    return compliance.top_risk_accounts(_scored(spark, data_dir))


def run_suspicious_patterns(spark, data_dir):
    return compliance.suspicious_patterns(_scored(spark, data_dir))


# ---- distributions ------------------------------------------------------------------------------------------

def run_histograms(spark, data_dir):
    return distributions.histograms(_payments(spark, data_dir))


def run_risk_histograms(spark, data_dir):
    return distributions.risk_histograms(_payments(spark, data_dir), _scored(spark, data_dir))


def run_amount_box_stats(spark, data_dir):
    return distributions.amount_box_stats(_payments(spark, data_dir))


def run_correlation_matrix(spark, data_dir):
    return distributions.correlation_matrix(_payments(spark, data_dir))


def run_top_account_flows(spark, data_dir):
    return distributions.top_account_flows(_payments(spark, data_dir))


# ---- evaluation and monitoring ------------------------------------------------------------------------------

def run_classifier_metrics(spark, data_dir):
    return evaluation.classifier_metrics(_labelled_predictions(spark, data_dir))


def run_classification_report(spark, data_dir):
    return evaluation.classification_report(_labelled_predictions(spark, data_dir))


def run_confusion_matrix(spark, data_dir):
    return evaluation.confusion_matrix(_labelled_predictions(spark, data_dir))


def run_roc_curve_auc(spark, data_dir):
    return evaluation.roc_curve_auc(_labelled_predictions(spark, data_dir))


def run_pr_curve_ap(spark, data_dir):
    return evaluation.pr_curve_ap(_labelled_predictions(spark, data_dir))


def run_drift_ks(spark, data_dir):
    base, cur = _halves(spark, data_dir)
    return monitoring.drift_ks(base, cur)


def run_drift_psi(spark, data_dir):
    base, cur = _halves(spark, data_dir)
    return monitoring.drift_psi(base, cur)


def run_drift_report(spark, data_dir):
    base, cur = _halves(spark, data_dir)
    return monitoring.drift_report(base, cur)


def run_performance_log(spark, data_dir):
    log = monitoring.performance_log(read_predictions(spark, data_dir))
    layers.append_once(log, f"{job_dir(spark, 'monitoring')}/metric_history/{_source_key(data_dir)}", ["batch_id"])
    return log


def run_metric_gate(spark, data_dir):
    return monitoring.metric_gate(monitoring.performance_log(read_predictions(spark, data_dir)))


def run_performance_trend(spark, data_dir):
    return monitoring.performance_trend(monitoring.performance_log(read_predictions(spark, data_dir)))


def run_prediction_window_stats(spark, data_dir):
    return monitoring.prediction_window_stats(read_predictions(spark, data_dir))


def run_prediction_rate_anomaly(spark, data_dir):
    pred = read_predictions(spark, data_dir)
    return monitoring.prediction_rate_anomaly(pred, monitoring.prediction_window_stats(pred))


def run_model_health(spark, data_dir):
    return monitoring.model_health(_payments(spark, data_dir), read_predictions(spark, data_dir))


# ---- models ---------------------------------------------------------------------------------------------------

def model_inputs(spark, data_dir, cfg: ModelConfig = ModelConfig()):
    """Feature rows of all payments with their split, the feature spec and the training rows."""
    p = _payments(spark, data_dir)
    split = features.stratified_split(p, cfg.test_fraction, cfg.seed)
    train_rows = p.join(split.where("split = 'train'").select("txn_id"), "txn_id", "left_semi")
    vocab = models.fitted_vocabulary(train_rows)
    fx, spec = models.feature_frame(p, vocab)
    fx = fx.join(split.select("txn_id", "split"), "txn_id", "left").checkpoint()
    return fx, spec


def _fit(kind: str, train: DataFrame, spec, cfg: ModelConfig):
    if kind == "boosted_trees":
        return models.fit_boosted_trees(train, spec, cfg)
    if kind == "random_forest":
        return models.fit_random_forest(train, spec, cfg)
    raise ValueError(kind)


def _save(spark, model, spec, name: str) -> None:
    base = f"{job_dir(spark, 'models')}/{name}"
    model.write().overwrite().save(base)
    spark.createDataFrame([(i, n, lab) for i, (n, lab) in enumerate(zip(spec.names, spec.labels))],
                          "position int, feature string, label string") \
        .write.mode("overwrite").parquet(f"{base}_features")


def _train_and_test(spark, data_dir, kind: str, cfg: ModelConfig = ModelConfig()):
    fx, spec = model_inputs(spark, data_dir, cfg)
    train = fx.where("split = 'train'")
    model = _fit(kind, train, spec, cfg)
    _save(spark, model, spec, kind)
    test = models.score(model, fx.where("split = 'test'"))
    return test.select("txn_id", F.col("isFraud").cast("int"), "score", F.col("prediction").cast("int"))


def run_train_boosted_trees(spark, data_dir):
    return _train_and_test(spark, data_dir, "boosted_trees")


def run_train_random_forest(spark, data_dir):
    return _train_and_test(spark, data_dir, "random_forest")


def run_train_logistic(spark, data_dir, cfg: ModelConfig = ModelConfig()):
    fx, spec = model_inputs(spark, data_dir, cfg)
    train = fx.where("split = 'train'")
    scaled = models.standardise_money(fx, train).checkpoint()
    model = models.fit_logistic(scaled.where("split = 'train'"), spec, cfg)
    _save(spark, model, spec, "logistic")
    test = models.score(model, scaled.where("split = 'test'"))
    return test.select("txn_id", F.col("isFraud").cast("int"), "score", F.col("prediction").cast("int"))


def _trained_pair(spark, data_dir, cfg: ModelConfig = ModelConfig()):
    fx, spec = model_inputs(spark, data_dir, cfg)
    train = fx.where("split = 'train'")
    fitted = {k: _fit(k, train, spec, cfg) for k in ("boosted_trees", "random_forest")}
    return fx, spec, fitted


def run_ensemble_scores(spark, data_dir, cfg: ModelConfig = ModelConfig()):
    fx, spec = model_inputs(spark, data_dir, cfg)
    stats = fx.agg(F.count_if(F.col("isFraud") == 1).alias("pos"), F.count_if(F.col("isFraud") == 0).alias("neg")).first()
    if stats["pos"] < 2 or stats["neg"] < 2:
        ifo = models.isolation_forest(fx, spec.numeric + spec.type_columns, cfg)
        return ifo.select("txn_id", F.col("anomaly_score").alias("ml_score"), "ml_flag")
    train = fx.where("split = 'train'")
    out = fx.select("txn_id")
    score_cols = []
    for k in ("boosted_trees", "random_forest"):
        m = _fit(k, train, spec, cfg)
        _save(spark, m, spec, k)
        s = models.score(m, fx).select("txn_id", F.col("score").alias(f"_s_{k}"))
        out = out.join(s, "txn_id")
        score_cols.append(F.col(f"_s_{k}"))
    ml = sum(score_cols[1:], score_cols[0]) / len(score_cols)
    return out.select("txn_id", ml.alias("ml_score"), (ml > 0.5).cast("int").alias("ml_flag"))


MODEL_KINDS = {"boosted_depth_6": "boosted_trees", "random_forest": "random_forest"}


def _candidate_settings(cfg: ModelConfig) -> dict[str, dict]:
    return {
        "boosted_depth_6": {"trees": cfg.gbt_trees, "depth": cfg.gbt_depth, "rate": cfg.gbt_step, "seed": cfg.seed},
        "random_forest": {"trees": cfg.rf_trees, "depth": cfg.rf_depth, "seed": cfg.seed},
        "boosted_31_leaves": {"trees": cfg.leafwise_trees, "leaves": cfg.leafwise_leaves, "rate": cfg.leafwise_step, "seed": cfg.seed},
    }


def _current_model_folder(spark, data_dir: str) -> str:
    return f"{job_dir(spark, 'models')}/current/{_source_key(data_dir)}"


def run_select_best_model(spark, data_dir, cfg: ModelConfig = ModelConfig()):
    """Train three tree models, measure all on the held-out payments and keep the best as the current model."""
    fx, spec = model_inputs(spark, data_dir, cfg)
    train, test = fx.where("split = 'train'"), fx.where("split = 'test'")
    fitted = {name: _fit(kind, train, spec, cfg) for name, kind in MODEL_KINDS.items()}
    fitted["boosted_31_leaves"] = leafwise.fit_leafwise(models.class_weights(train), spec.names, cfg)
    scored = None
    for name, model in fitted.items():
        rows = leafwise.score(model, test, spec.names) if isinstance(model, list) else models.score(model, test)
        rows = rows.select(F.lit(name).alias("model"), F.col("isFraud").alias("label"), "prediction", "score")
        scored = rows if scored is None else scored.unionByName(rows)
    scored = scored.checkpoint()
    auc = evaluation.auc_with_default(scored, ["model"])
    metrics = evaluation.classifier_metrics(scored, ["model"]).join(auc, "model", "left").select("model", "precision", "recall", "f1", "auc").collect()  # three rows
    best = min(metrics, key=lambda m: (m["auc"] is None, -(m["auc"] or 0.0), m["model"]))["model"]
    folder, settings = f"{_current_model_folder(spark, data_dir)}/{uuid.uuid4().hex}", _candidate_settings(cfg)
    if isinstance(fitted[best], list):
        trees.node_table(spark, fitted[best]).write.parquet(f"{folder}/model")
    else:
        fitted[best].write().save(f"{folder}/model")
    rows = [(m["model"], m["precision"], m["recall"], m["f1"], m["auc"], int(m["model"] == best)) for m in metrics]
    result = spark.createDataFrame(rows, "model string, precision double, recall double, f1 double, auc double, selected int")
    kept = spark.createDataFrame([(k, json.dumps(v), spec.numeric, spec.types, spec.extras, folder) for k, v in settings.items()],
                                 "model string, settings string, numeric array<string>, types array<string>, extras array<string>, folder string")
    # Written last: a reader always finds a complete model behind the newest entry.
    result.join(kept, "model").withColumn("trained_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{_current_model_folder(spark, data_dir)}/history")
    return result


def score_with_current_model(spark, data_dir, payments: DataFrame) -> DataFrame:
    """Probability and prediction of the model that ``run_select_best_model`` last kept for this input."""
    history = spark.read.parquet(f"{_current_model_folder(spark, data_dir)}/history")
    last = history.where("selected = 1").orderBy(F.desc("trained_at")).first()
    rows, spec = models.feature_frame(payments, last["types"], last["extras"])
    if last["model"] in MODEL_KINDS:
        return models.score(PipelineModel.load(f"{last['folder']}/model"), rows).select("txn_id", "isFraud", "score", "prediction")
    return leafwise.score(trees.collected_trees(spark.read.parquet(f"{last['folder']}/model")), rows, spec.names)


def run_feature_importance(spark, data_dir):
    _, spec, fitted = _trained_pair(spark, data_dir)
    rows = []
    for k, m in fitted.items():
        rows += models.feature_importance(m, spec, k)
    return spark.createDataFrame(rows, "model string, feature string, importance double, rank int")


def run_overfit_diagnostics(spark, data_dir):
    fx, spec, fitted = _trained_pair(spark, data_dir)
    parts = None
    for k, m in fitted.items():
        s = models.score(m, fx.where(F.col("split").isNotNull())).select(
            F.lit(k).alias("model"), "split", "isFraud", "score")
        parts = s if parts is None else parts.unionByName(s)
    auc = models.split_auc(parts, ["model", "split"])
    wide = auc.groupBy("model").pivot("split", ["train", "test"]).agg(F.first("auc"))
    gap = F.col("train") - F.col("test")
    return wide.select("model", F.col("train").alias("train_auc"), F.col("test").alias("test_auc"),
                       gap.alias("gap"), models.overfit_verdict(gap).alias("verdict"))


def run_isolation_forest(spark, data_dir):
    fx, spec = model_inputs(spark, data_dir)
    return models.isolation_forest(fx, spec.numeric + spec.type_columns).select(
        "txn_id", "anomaly_score", "ml_flag")


def run_autoencoder_scores(spark, data_dir, cfg: ModelConfig = ModelConfig()):
    fx, spec = model_inputs(spark, data_dir, cfg)
    names = spec.numeric + spec.type_columns
    train = fx.where("split = 'train'")
    std = models.standardised_features(fx, train, spec.numeric).checkpoint()
    params = models.autoencoder_train(std.where("split = 'train'"), names, cfg)
    err = models.autoencoder_errors(std, names, params).join(std.select("txn_id", "split"), "txn_id").checkpoint()
    st = err.agg(F.min("recon_error").alias("_lo"), F.max("recon_error").alias("_hi"))
    th = exact_percentiles(err.where("split = 'test'"), "recon_error", [0.99], ["_th"])
    j = err.crossJoin(F.broadcast(st)).crossJoin(F.broadcast(th))
    score = F.when(F.col("_hi") > F.col("_lo"), (F.col("recon_error") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))) \
        .otherwise(F.lit(0.0))
    return j.select("txn_id", "recon_error", score.alias("ae_score"),
                    F.coalesce((F.col("recon_error") > F.col("_th")).cast("int"), F.lit(0)).alias("ae_flag"))


def explained_payments(spark, data_dir, cfg: ModelConfig = ModelConfig()):
    """Every payment's score by the boosted trees taken apart, with the model, its inputs and the feature spec."""
    fx, spec = model_inputs(spark, data_dir, cfg)
    model = _fit("boosted_trees", fx.where("split = 'train'"), spec, cfg)
    _save(spark, model, spec, "boosted_trees")
    forest = trees.collected_trees(trees.boosted_nodes(spark, f"{job_dir(spark, 'models')}/boosted_trees", model))
    return trees.explained(fx, forest, spec.names, spec.labels), model, fx, spec


def _explained_folder(spark, data_dir: str) -> str:
    return f"{job_dir(spark, 'compliance')}/explained/{_source_key(data_dir)}"


def run_explain_tree_scores(spark, data_dir, cfg: ModelConfig = ModelConfig()):
    """Contributions and reasons of every payment's score; audit records and the ranking of all features are written too."""
    rows, _, _, _ = explained_payments(spark, data_dir, cfg)
    folder = _explained_folder(spark, data_dir)
    rows.write.mode("overwrite").parquet(f"{folder}/scores")
    rows = spark.read.parquet(f"{folder}/scores")
    trees.mean_contributions(rows).write.mode("overwrite").parquet(f"{folder}/features")
    # A raw score r stands for the probability 1 / (1 + exp(-2 r)).
    chance = 1 / (1 + F.exp(-2 * F.col("raw_score")))
    decided = _payments(spark, data_dir).select("txn_id", "nameOrig", "nameDest").join(rows.select("txn_id", chance.alias("chance"), "top_reasons"), "txn_id")
    records = compliance.audit_records(decided.select("txn_id", "nameOrig", "nameDest", (F.col("chance") > 0.5).alias("alert"), (10 * F.col("chance")).alias("risk_score"),
                                                      F.lit("boosted_trees").alias("model_version")), AUDIT_SALT, decided.withColumnRenamed("top_reasons", "reasons"))
    compliance.append_audit_log(records, f"{folder}/audit_log")
    return rows


def explained_audit_log(spark, data_dir, start=None, end=None, txn_id=None):
    """Audit records of the explained scores, each with its three strongest reasons."""
    return compliance.query_audit_log(spark, f"{_explained_folder(spark, data_dir)}/audit_log", start, end, txn_id)


def _contribution_columns(spark, data_dir):
    rows, _, _, spec = explained_payments(spark, data_dir)
    return rows.select("txn_id", "raw_score", "base_value", *[F.get("contributions", F.lit(i)).alias(f"shap_{n}") for i, n in enumerate(spec.names)]), spec


def run_shap_contributions(spark, data_dir):
    contrib, _ = _contribution_columns(spark, data_dir)
    return contrib


def run_top_reasons(spark, data_dir):
    contrib, spec = _contribution_columns(spark, data_dir)
    return models.top_reasons(contrib, spec.names, spec.labels)


# ---- similarity and narratives ----------------------------------------------------------------------------

def run_transaction_text(spark, data_dir):
    return narratives.transaction_text(_payments(spark, data_dir))


def run_embed_transactions(spark, data_dir):
    emb = similarity.embed_transactions(_payments(spark, data_dir))
    return layers.write_layer(emb, f"{job_dir(spark, 'vectors')}/transaction_vectors", table="transaction_vectors")


def run_similar_transactions(spark, data_dir):
    return similarity.similar_transactions(read_table(spark, data_dir, "embeddings"))


def run_neighbour_fraud_context(spark, data_dir):
    emb = read_table(spark, data_dir, "embeddings")
    return similarity.neighbour_fraud_context(similarity.similar_transactions(emb, k=20))


def run_context_adjusted_score(spark, data_dir, k: int = 20):
    """Scored payments' risk moved by the fraud rate of the most similar labelled payments that arrived before them."""
    p = _payments(spark, data_dir)
    scored = scoring.scored_payments(p, read_predictions(spark, data_dir)).select("txn_id", "risk_score")
    emb = similarity.embed_transactions(p).select(F.col("txn_id").alias("vec_id"), "embedding", "label").checkpoint()
    vec = similarity.usable_vectors(emb)
    queries = vec.join(scored.select(F.col("txn_id").alias("id")), "id", "left_semi")
    # Ids rise with arrival, so a smaller id is an earlier payment.
    nb = similarity.earlier_neighbours(queries, vec.where(F.col("label").isNotNull()), k)
    ctx = similarity.neighbour_fraud_context(nb, fraud_label=1)
    return similarity.context_adjusted_score(scored, ctx)


def run_risk_explanations(spark, data_dir):
    return narratives.risk_explanations(_scored(spark, data_dir))


def run_parse_review_responses(spark, data_dir):
    return narratives.parse_review_responses(read_table(spark, data_dir, "review_replies"))


def run_merchant_alert_messages(spark, data_dir):
    return narratives.merchant_alert_messages(_scored(spark, data_dir))


def run_review_prompts(spark, data_dir):
    p = _payments(spark, data_dir)
    rule = rules.aml_risk_score(p, read_table(spark, data_dir, "watchlist"))
    fired = rule.select("txn_id", F.array_compact(F.array(
        F.when(F.col("large_flag") == 1, F.lit("large_transaction")),
        F.when(F.col("structuring_flag") == 1, F.lit("structuring")),
        F.when(F.col("rapid_flag") == 1, F.lit("rapid_movement")),
        F.when(F.col("watchlist_flag") == 1, F.lit("watchlist")))).alias("fired_detectors"))
    scored = scoring.scored_payments(p, read_predictions(spark, data_dir))
    return narratives.review_prompts(scored, fired)


# ---- analyst SQL ---------------------------------------------------------------------------------------------

def run_sql_risk_bands(spark, data_dir):
    return analyst_sql.run(spark, data_dir, analyst_sql.RISK_BANDS)


def run_sql_amount_bands(spark, data_dir):
    return analyst_sql.run(spark, data_dir, analyst_sql.AMOUNT_BANDS)


def run_sql_top_risky_merchants(spark, data_dir):
    return analyst_sql.run(spark, data_dir, analyst_sql.TOP_RISKY_MERCHANTS)


def run_sql_recent_transactions(spark, data_dir, as_of: str | None = None):
    """Payments that arrived in the seven days up to ``as_of``, by default the day of the newest arrival."""
    newest = F.coalesce(F.max(F.to_date("ingested_at")), F.current_date()).cast("string")
    day = as_of or _payments(spark, data_dir).agg(newest).first()[0]
    return analyst_sql.run(spark, data_dir, analyst_sql.RECENT_TRANSACTIONS, as_of=day)


def run_sql_volume_by_type(spark, data_dir):
    return analyst_sql.run(spark, data_dir, analyst_sql.VOLUME_BY_TYPE)


def run_sql_detection_rate(spark, data_dir):
    return analyst_sql.run(spark, data_dir, analyst_sql.DETECTION_RATE)


def run_sql_false_positives_by_type(spark, data_dir):
    return analyst_sql.run(spark, data_dir, analyst_sql.FALSE_POSITIVES_BY_TYPE)


def run_sql_merchant_type_patterns(spark, data_dir):
    return analyst_sql.run(spark, data_dir, analyst_sql.MERCHANT_TYPE_PATTERNS)


def run_sql_daily_volume(spark, data_dir):
    return analyst_sql.run(spark, data_dir, analyst_sql.DAILY_VOLUME)


def run_sql_hourly_patterns(spark, data_dir):
    return analyst_sql.run(spark, data_dir, analyst_sql.HOURLY_PATTERNS)


def run_sql_risky_merchant_dimension(spark, data_dir):
    return analyst_sql.run(spark, data_dir, analyst_sql.RISKY_MERCHANT_DIMENSION)


def run_sql_merchant_fraud_ranking(spark, data_dir):
    return analyst_sql.run(spark, data_dir, analyst_sql.MERCHANT_FRAUD_RANKING)


# ---- single rules, encodings and summary figures ---------------------------------------------------------

def run_rule_large_transaction(spark, data_dir, threshold: float = 10_000.0):
    from ledgerwatch.functions.columns import flag

    return _payments(spark, data_dir).select("txn_id", flag(F.col("amount") >= threshold).alias("large_flag"))


def run_rule_watchlist(spark, data_dir):
    p = _payments(spark, data_dir).select("txn_id", "nameOrig", "nameDest")
    return rules.with_watchlist_flag(p, read_table(spark, data_dir, "watchlist")).select("txn_id", "watchlist_flag")


def run_suspicious_accounts(spark, data_dir):
    return network_analysis(_payments(spark, data_dir))["suspicious"]


def run_label_encode(spark, data_dir, columns=("type", "nameOrig", "nameDest")):
    """Every string column of the payments as an index, fitted on the first half of the month."""
    p = _payments(spark, data_dir)
    return features.label_encode(p.select("txn_id", *columns), p.where(F.col("step") < 360), columns)


def run_time_buckets(spark, data_dir, window_size: int = 10):
    p = _payments(spark, data_dir)
    return p.select("txn_id", "step", F.floor(F.col("step") / window_size).cast("int").alias("time_window"))


def run_detection_efficiency(spark, data_dir):
    return metrics.detection_efficiency(_scored(spark, data_dir))


def run_feature_adoption(spark, data_dir):
    return metrics.feature_adoption(_scored(spark, data_dir))


def run_overview_kpis(spark, data_dir):
    """Headline figures of the overview screen: rows, volume, fraud and alert counts and shares, merchants per category."""
    scored = _scored(spark, data_dir)
    head = scored.agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("volume"),
                      F.count_if(F.col("fraud") == 1).alias("frauds"), F.count_if(F.col("alert") == 1).alias("alerts"))
    head = head.select("*", (F.col("frauds") * 100.0 / F.col("transactions")).alias("fraud_pct"),
                       (F.col("alerts") * 100.0 / F.col("transactions")).alias("alert_pct"))
    cats = metrics.merchant_risk_distribution(scored).groupBy("risk_category").count()
    wide = cats.groupBy().pivot("risk_category", ["LOW", "MEDIUM", "HIGH", "CRITICAL"]).sum("count")
    return head.crossJoin(wide.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(f"merchants_{c.lower()}")
                                        for c in ("LOW", "MEDIUM", "HIGH", "CRITICAL")]))


def run_write_results(spark, data_dir):
    """Result table as CSV, metrics as JSON and a report's scalars as (metric, value) CSV, read back."""
    base = job_dir(spark, "results", fresh=True)
    scored = _scored(spark, data_dir)
    alerts = scoring.alert_report(scored)
    stats = metrics.bi_detection_performance(scored)
    report = compliance.aml_report(scored)["summary"]
    scalars = report.selectExpr("stack(6, 'total_transactions', CAST(total_transactions AS DOUBLE), "
                                "'flagged_count', CAST(flagged_count AS DOUBLE), 'flagged_pct', flagged_pct, "
                                "'flagged_amount', flagged_amount, 'large_count', CAST(large_count AS DOUBLE), "
                                "'large_senders', CAST(large_senders AS DOUBLE)) AS (metric, value)")
    alerts.write.mode("overwrite").option("header", True).csv(f"{base}/alerts")
    stats.write.mode("overwrite").json(f"{base}/metrics")
    scalars.write.mode("overwrite").option("header", True).csv(f"{base}/report")
    from ledgerwatch.sources.tables import read_csv_inferred

    rows = [("alerts", read_csv_inferred(spark, f"{base}/alerts").count()),
            ("metrics", spark.read.json(f"{base}/metrics").count()),
            ("report", read_csv_inferred(spark, f"{base}/report").count())]
    return spark.createDataFrame(rows, "artifact string, rows long")
