"""Model quality bounds and explanation invariants on the sf0.01 tables."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import evaluation
from ledgerwatch.plans import jobs


def auc(df):
    rows = df.select(F.col("isFraud").alias("label"), "score")
    return evaluation.roc_curve_auc(rows.withColumn("prediction", F.lit(0))).first()["auc"]


@pytest.mark.parametrize("name,floor", [("boosted_trees", 0.80), ("random_forest", 0.80), ("logistic", 0.70)])
def test_supervised_models_rank_fraud(spark, sf001, name, floor):
    out = getattr(jobs, f"run_train_{name}")(spark, sf001)
    assert out.count() > 0
    assert out.where("score < 0 OR score > 1").count() == 0
    assert auc(out) >= floor


def test_isolation_forest_flags_about_one_percent(spark, sf001):
    out = jobs.run_isolation_forest(spark, sf001)
    share = out.agg(F.avg("ml_flag")).first()[0]
    assert 0.005 <= share <= 0.015
    labels = jobs._payments(spark, sf001).select("txn_id", "isFraud")
    means = {r["isFraud"]: r["m"] for r in out.join(labels, "txn_id").groupBy("isFraud").agg(F.avg("anomaly_score").alias("m")).collect()}
    assert means[1] > means[0]


def test_reasons_name_the_strongest_contributions(spark, sf0001):
    row = jobs.run_top_reasons(spark, sf0001).first()
    assert len(row["reasons"]) == 3 and "the score by" in row["explanation"]
