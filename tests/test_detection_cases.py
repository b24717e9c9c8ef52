"""Detection, ranking and evaluation formulas on rows worked out by hand; all values are made up for the test."""

import pytest
from pyspark.sql import functions as F
from ledgerwatch.operators import evaluation, metrics, scoring
from ledgerwatch.plans import jobs
from ledgerwatch.sources.tables import read_payments

FLAGS = "txn_id long, rule_based_flag int, ml_flag int, network_flag int"


def test_fused_score_and_adaptive_cut(spark):
    flags = [(i, 0, 0, 0) for i in range(8)] + [(8, 1, 0, 0), (9, 0, 0, 1), (10, 0, 1, 0), (11, 1, 1, 1)]
    fused = scoring.weighted_risk_score(spark.createDataFrame(flags, FLAGS)).checkpoint()
    rows = {r["txn_id"]: (r["final_risk_score"], r["high_risk_flag"]) for r in fused.collect()}
    # Median 0 and standard deviation 1.86 put the cut at 2.79.
    assert [rows[i] for i in (0, 8, 9, 10, 11)] == [(0.0, 0), (1.0, 0), (2.0, 0), (3.0, 1), (6.0, 1)]
    stats = scoring.detection_statistics(fused).first()
    assert tuple(stats) == (12, 2, 2, 2, 2, pytest.approx(100 * 2 / 12))


def test_detectors_side_by_side(spark):
    rows = spark.createDataFrame([(1, 1, 1, 1, 1, 3.0, 0.9, 6.0), (0, 1, 0, 0, 0, 3.0, 0.1, 1.0), (1, 0, 1, 0, 1, 0.0, 0.8, 3.0), (0, 0, 1, 0, 0, 0.0, 0.7, 3.0)],
                                 "label int, rule_based_flag int, ml_flag int, network_flag int, high_risk_flag int, aml_score double, ml_risk_score double, final_risk_score double")
    found = {r["detector"]: r for r in evaluation.evaluate_detectors(rows).collect()}
    assert {d: (r["tp"], r["fp"], r["tn"], r["fn"]) for d, r in found.items()} == {
        "rule": (1, 1, 1, 1), "ml": (2, 1, 1, 0), "network": (1, 0, 2, 1), "combined": (2, 0, 2, 0)}
    # Share of (fraud, other) pairs in the right order, ties counting one half.
    assert {d: r["auc"] for d, r in found.items()} == {"rule": 0.5, "ml": 1.0, "network": None, "combined": 0.875}


def test_efficiency_and_adoption(spark):
    scored = spark.createDataFrame([("u", 8.0, 1), ("u", 1.0, 0), ("v", None, 0), ("w", 3.0, 0)], "nameOrig string, risk_score double, alert int")
    assert tuple(metrics.detection_efficiency(scored, review_cost=10.0).first()) == (1, 25.0, 10.0, 2.5)
    assert tuple(metrics.feature_adoption(scored).first()) == (3, 4.0, pytest.approx(100 / 3), 3, 75.0)


def test_without_frauds_the_ensemble_is_the_isolation_forest(spark, sf0001, tmp_path):
    read_payments(spark, sf0001).withColumn("isFraud", F.lit(0)).write.parquet(str(tmp_path / "payments.parquet"))
    expected = {r["txn_id"]: (r["anomaly_score"], r["ml_flag"]) for r in jobs.run_isolation_forest(spark, str(tmp_path)).collect()}
    assert {r["txn_id"]: (r["ml_score"], r["ml_flag"]) for r in jobs.run_ensemble_scores(spark, str(tmp_path)).collect()} == expected
