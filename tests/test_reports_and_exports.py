"""Reports write every part, and what is written reads back as it was."""

from pyspark.sql import functions as F

from ledgerwatch.operators import scoring
from ledgerwatch.plans import jobs
from ledgerwatch.session import job_dir
from ledgerwatch.sources import layers


def test_long_ranks_keep_all_digits(spark):
    rows = spark.createDataFrame([(7,), (999_999,), (1_234_567,)], "r long").select(scoring.alert_id(F.col("r")).alias("a"))
    assert [r.a for r in rows.collect()] == ["ALERT-000007", "ALERT-999999", "ALERT-1234567"]


def test_csv_keeps_padding(spark, tmp_path):
    layers.write_view(spark.createDataFrame([(" PAYMENT ",)], "type string"), f"{tmp_path}/view", "csv")
    back = spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False).csv(f"{tmp_path}/view")
    assert back.first()["type"] == " PAYMENT "


def test_report_parts_are_written(spark, sf0001):
    assert jobs.run_product_insights(spark, sf0001).count() == 1
    written = spark.read.parquet(f"{job_dir(spark, 'reports/product_insights')}/*/top_users")
    assert written.count() > 0


def test_audit_logs_of_two_inputs_stay_apart(spark, sf0001, sf001):
    small = jobs.run_audit_log(spark, sf0001).count()
    large = jobs.run_audit_log(spark, sf001).count()
    assert jobs.run_audit_log(spark, sf0001).count() == small < large
