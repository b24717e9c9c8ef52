"""End-to-end jobs: the batch detection pipeline and the scheduled layered chain.

Batch detection: impute, derive, cap outliers, AML rules, models, payment graph,
fusion into scored rows with alerts, and evaluation of every detector.
Layered chain: bronze to silver, gold account metrics and offline features, then a
boosted classifier trained on the feature table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.config import ModelConfig
from ledgerwatch.operators import evaluation, features, graph, models, quality, rules, scoring
from ledgerwatch.plans import jobs
from ledgerwatch.session import job_dir
from ledgerwatch.sources import layers
from ledgerwatch.sources.tables import read_payments, read_table


def detection_pipeline(payments: DataFrame, watchlist: DataFrame | None, out_dir: str,
                       cfg: ModelConfig = ModelConfig(), cap_before_rules: bool = True) -> dict[str, DataFrame]:
    """Run every detector over ``payments`` and fuse them; returns the scored table and the evaluation.

    With ``cap_before_rules`` the rules and graph see amounts clamped to three
    interquartile ranges, as the original pipeline does; turn it off to screen raw
    amounts.
    """
    base = quality.impute_missing(payments)
    derived = base.join(features.balance_features(base), "txn_id").join(features.step_velocity(base), "txn_id")
    capped = quality.cap_outliers(derived, replace=True) if cap_before_rules else derived
    capped = capped.checkpoint()
    rule = rules.aml_risk_score(capped, watchlist)

    labelled = capped.where(F.col("isFraud").isNotNull())
    counts = labelled.agg(F.count_if(F.col("isFraud") == 1).alias("p"), F.count_if(F.col("isFraud") == 0).alias("n")).first()
    sample = features.balanced_sample(capped)
    train_ids = features.stratified_split(capped.join(sample.select("txn_id"), "txn_id", "left_semi"),
                                          cfg.test_fraction, cfg.seed).where("split = 'train'").select("txn_id")
    train_rows = capped.join(train_ids, "txn_id", "left_semi")
    vocab = models.fitted_vocabulary(train_rows)
    fx, spec = models.feature_frame(capped, vocab)
    fx = fx.checkpoint()
    if counts["p"] >= 2 and counts["n"] >= 2:
        train = fx.join(train_ids, "txn_id", "left_semi")
        scores = []
        for fit in (models.fit_boosted_trees, models.fit_random_forest):
            m = fit(train, spec, cfg)
            scores.append(models.score(m, fx).select("txn_id", F.col("score").alias(f"s{len(scores)}")))
        ml = scores[0].join(scores[1], "txn_id").select(
            "txn_id", ((F.col("s0") + F.col("s1")) / 2).alias("ml_score"))
        ml = ml.withColumn("ml_flag", (F.col("ml_score") > 0.5).cast("int"))
    else:
        ifo = models.isolation_forest(fx, spec.numeric + spec.type_columns, cfg)
        ml = ifo.select("txn_id", F.col("anomaly_score").alias("ml_score"), "ml_flag")

    net = jobs.network_analysis(capped)
    netflags = graph.network_flags(capped, net["suspicious"])
    flags = rule.select("txn_id", F.col("is_suspicious").alias("rule_based_flag"), "aml_score") \
        .join(ml, "txn_id").join(netflags, "txn_id")
    fused = scoring.weighted_risk_score(flags).checkpoint()
    combined = capped.select("txn_id", "step", "type", "amount", "nameOrig", "nameDest", "isFraud") \
        .join(fused, "txn_id")
    combined = layers.write_layer(combined, f"{out_dir}/combined_results", table="combined_results_detection")
    # Payments that the models learnt from would flatter them.
    evaluated = evaluation.evaluate_detectors(
        combined.join(train_ids, "txn_id", "left_anti").where(F.col("isFraud").isNotNull()).withColumn("label", F.col("isFraud"))
        .withColumnRenamed("ml_score", "ml_risk_score"))
    stats = scoring.detection_statistics(combined)
    alerts = scoring.alert_report(combined.where("high_risk_flag = 1")
                                  .withColumn("alert", F.lit(1)).withColumn("risk_score", F.col("final_risk_score")))
    alerts = layers.write_layer(alerts, f"{out_dir}/alerts")
    return {"combined": combined, "evaluation": evaluated, "statistics": stats, "alerts": alerts}


def run_detection_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = detection_pipeline(read_payments(spark, data_dir), read_table(spark, data_dir, "watchlist"),
                             job_dir(spark, "detection_pipeline"))
    layers.write_layer(out["evaluation"], f"{job_dir(spark, 'detection_pipeline')}/evaluation")
    return out["combined"]


def run_layered_daily_job(spark: SparkSession, data_dir: str, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Bronze to silver, gold and features (each written), then a boosted classifier on the features.

    Returns one row per stage with the rows written, and the model's test AUC.
    """
    silver = jobs.run_bronze_to_silver(spark, data_dir)
    gold = jobs.run_gold_account_metrics(spark, data_dir)
    feats = jobs.run_offline_feature_table(spark, data_dir)
    labelled = feats.where(F.col("isFraud").isNotNull())
    split = features.stratified_split(labelled, cfg.test_fraction, cfg.seed)
    data = labelled.join(split.select("txn_id", "split"), "txn_id").checkpoint()
    # account_fraud_rate counts the very labels to be predicted.
    names = [c for c in data.columns if c not in ("txn_id", "step", "type", "nameOrig", "nameDest", "isFraud",
                                                  "account_fraud_rate", "split", "ingestion_date")]
    spec = models.FeatureSpec(names, [], [])
    model = models.fit_boosted_trees(data.where("split = 'train'"), spec, cfg)
    model.write().overwrite().save(f"{job_dir(spark, 'models')}/layered_boosted_trees")
    test = models.score(model, data.where("split = 'test'"))
    auc = models.split_auc(test.withColumn("g", F.lit("test")), ["g"]).first()["auc"]
    rows = [("silver_transactions", silver.count(), None), ("gold_account_metrics", gold.count(), None),
            ("feature_store_transactions", feats.count(), None), ("boosted_trees", test.count(), float(auc))]
    return spark.createDataFrame(rows, "stage string, rows long, test_auc double")
