"""Written tables: overwrite on rerun, append-once logs, named feature sets and export formats."""

import pytest

from ledgerwatch.plans import jobs
from ledgerwatch.session import job_dir
from ledgerwatch.sources import layers


def test_silver_rerun_replaces(spark, sf0001):
    first = jobs.run_bronze_to_silver(spark, sf0001).count()
    again = jobs.run_bronze_to_silver(spark, sf0001)
    assert again.count() == first
    assert again.select("txn_id").distinct().count() == first


def test_audit_log_appends_each_decision_once(spark, sf0001):
    a = jobs.run_audit_log(spark, sf0001).count()
    b = jobs.run_audit_log(spark, sf0001)
    assert b.count() == a == b.select("txn_id").distinct().count()
    raw = "NOT (coalesce(masked_orig, 'MASKED_') LIKE 'MASKED\\_%' AND coalesce(masked_dest, 'MASKED_') LIKE 'MASKED\\_%')"
    assert b.where(raw).count() == 0


def test_feature_sets_round_trip_and_reject_unknown_names(spark, sf0001):
    got = jobs.run_feature_set_roundtrip(spark, sf0001, name="unit_set")
    assert got.count() == jobs.run_serving_features(spark, sf0001).count()
    meta = got.schema["amount"].metadata
    assert meta["group"] == "payment" and "description" in meta and meta["dtype"] == "double"
    with pytest.raises(KeyError):
        layers.load_feature_set(spark, job_dir(spark, "feature_sets"), "never_saved")
    reg = layers.feature_registry(spark, job_dir(spark, "feature_sets"))
    assert reg.where("set_name = 'unit_set'").count() == len(got.columns)


def test_export_rejects_unknown_format_before_writing(spark, sf0001):
    with pytest.raises(ValueError):
        jobs.run_export_bi_views(spark, sf0001, formats=("parquet", "xlsx"))
    out = {(r["view"], r["file_format"]): r["rows"] for r in jobs.run_export_bi_views(spark, sf0001).collect()}
    assert out[("bi_detection_performance", "csv")] == 10
    assert out[("bi_transaction_fact", "parquet")] == out[("bi_transaction_fact", "csv")]


def test_clustered_rewrite_keeps_every_row(spark, sf0001):
    src = jobs._silver(spark, sf0001).select("txn_id", "nameOrig", "nameDest", "amount", "step", "type")
    out = jobs.run_write_clustered(spark, sf0001)
    assert sorted(map(tuple, out.collect()), key=lambda r: r[0]) == sorted(map(tuple, src.collect()), key=lambda r: r[0])
