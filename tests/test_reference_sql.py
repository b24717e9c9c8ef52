"""Every job that has reference SQL must return exactly what the SQL returns, on clean and odd data."""

import pytest

from ledgerwatch.operators import reference_sql
from ledgerwatch.plans import jobs
from oracle import assert_frames_match, duck

KEYS = {
    "null_counts": ["column_name"], "duplicate_count": [], "column_profile": ["column_name"], "ingestion_metrics": [],
    "type_count_pivot": ["nameOrig"], "gold_account_metrics": ["nameOrig", "type"], "high_risk_accounts": ["account"],
    "adaptive_thresholds": ["segment"], "scenario_summary": ["scenario"], "graph_edges": ["src", "dst"],
    "graph_fan_patterns": ["account"], "graph_cycles": ["members"], "merchant_risk_distribution": ["nameDest"],
    "volume_trends": ["day"], "user_patterns": ["nameOrig"], "type_distribution": ["type"], "hourly_insights": ["hour"],
    "bi_detection_performance": ["metric"], "daily_report": ["day"], "weekly_report": ["week_start"],
    "monthly_report": ["month_start"], "top_risk_accounts": ["nameOrig"], "merchant_profiles": ["nameDest"],
    "sql_risk_bands": ["risk_band"], "sql_amount_bands": ["amount_band"], "sql_top_risky_merchants": ["nameDest"],
    "fraud_detection_rate": [], "risk_score_distribution": [], "suspicious_patterns": [], "aml_report": [],
    "classifier_metrics": [], "confusion_matrix": ["label", "prediction"], "classification_report": ["label_class"],
    "roc_curve_auc": ["threshold"], "pr_curve_ap": ["threshold"], "performance_log": ["batch_id"],
    "metric_gate": ["batch_id", "metric"], "performance_trend": ["metric"], "prediction_window_stats": ["batch_id"],
    "prediction_rate_anomaly": ["batch_id"], "drift_ks": ["feature"], "drift_psi": ["feature"],
    "drift_report": ["feature"], "merchant_health_report": ["nameDest"], "merchant_benchmark": ["nameDest"],
    "onboarding_assessment": ["application_id"], "unscored_rollups": ["level", "key"], "correlation_matrix": ["x", "y"],
    "amount_box_stats": ["type", "isFraud"], "top_account_flows": ["nameOrig", "nameDest"],
    "histograms": ["variable", "bin", "isFraud"], "similar_transactions": ["query_id", "rank"],
    "neighbour_fraud_context": ["query_id"], "validate_payloads": ["request_id"], "amount_triage": ["request_id"],
    "hourly_monthly_trends": ["frequency", "period"], "onboarding_checks": ["application_id"], "risk_histograms": ["variable", "bin", "isFraud"],
    "workflow_summary": ["workflow_id"], "latest_records": ["request_id"],
}


@pytest.mark.parametrize("name", reference_sql.names())
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, name, folder, request):
    data_dir = request.getfixturevalue(folder)
    got = getattr(jobs, f"run_{name}")(spark, data_dir).toPandas()
    exp = duck(data_dir, reference_sql.load(name))
    key = KEYS.get(name, ["txn_id"] if "txn_id" in exp.columns else list(exp.columns[:1]))
    assert_frames_match(got, exp, key)
