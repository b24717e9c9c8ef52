"""Typed readers for the payment tables.

Every table is read from ``<folder>/<name>.parquet``. Readers check that the
required columns exist, raise ``ValueError`` naming any that are missing, and
cast to the fixed schema so downstream operators see stable types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAYMENTS_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("nameOrig", T.StringType()),
    T.StructField("oldbalanceOrg", T.DoubleType()),
    T.StructField("newbalanceOrig", T.DoubleType()),
    T.StructField("nameDest", T.StringType()),
    T.StructField("oldbalanceDest", T.DoubleType()),
    T.StructField("newbalanceDest", T.DoubleType()),
    T.StructField("isFraud", T.IntegerType()),
    T.StructField("isFlaggedFraud", T.IntegerType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("prediction_id", T.LongType()),
    T.StructField("txn_id", T.LongType()),
    T.StructField("batch_id", T.IntegerType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("scored_at", T.TimestampType()),
])

WORKFLOW_RUNS_SCHEMA = T.StructType([
    T.StructField("workflow_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
])

PAYMENT_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("workflow_id", T.LongType()),
    T.StructField("body", T.StringType()),
])

MERCHANT_APPLICATIONS_SCHEMA = T.StructType([
    T.StructField("application_id", T.LongType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("business_name", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("years_in_operation", T.DoubleType()),
    T.StructField("monthly_transaction_limit", T.DoubleType()),
    T.StructField("ownership_verified", T.BooleanType()),
    T.StructField("business_registered", T.BooleanType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("documents", T.ArrayType(T.StringType())),
])

REVIEW_REPLIES_SCHEMA = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("txn_id", T.LongType()),
    T.StructField("language", T.StringType()),
    T.StructField("risk_score", T.DoubleType()),
    T.StructField("reply", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

WATCHLIST_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
    T.StructField("expires_at", T.TimestampType()),
])

EMBEDDINGS_SCHEMA = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "payments": PAYMENTS_SCHEMA,
    "model_predictions": PREDICTIONS_SCHEMA,
    "workflow_runs": WORKFLOW_RUNS_SCHEMA,
    "payment_requests": PAYMENT_REQUESTS_SCHEMA,
    "merchant_applications": MERCHANT_APPLICATIONS_SCHEMA,
    "review_replies": REVIEW_REPLIES_SCHEMA,
    "watchlist": WATCHLIST_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
}

# Columns an input may lack; they are added as NULL.
OPTIONAL_COLUMNS: dict[str, tuple[str, ...]] = {
    "payments": ("isFraud", "isFlaggedFraud", "event_time", "ingested_at"),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, optional: tuple[str, ...] = ()) -> DataFrame:
    """Select and cast ``df`` to ``schema``; a missing required column is an error."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present and f.name not in optional]
    if missing:
        raise ValueError(f"missing required column(s): {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its fixed schema (unknown tables are read as stored)."""
    raw = spark.read.parquet(table_path(folder, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return raw
    return conform(raw, schema, OPTIONAL_COLUMNS.get(name, ()))


def read_payments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "payments")


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_predictions")


def read_csv_inferred(spark: SparkSession, path: str, sample: int | None = None) -> DataFrame:
    """CSV files with a header and inferred types; ``sample`` keeps the first n rows by txn_id."""
    df = spark.read.option("header", True).option("inferSchema", True).csv(path)
    if sample is not None:
        order = "txn_id" if "txn_id" in df.columns else df.columns[0]
        df = df.orderBy(order).limit(sample)
    return df


def read_bronze_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw payment CSV files read with the fixed payments schema (no inference)."""
    header = spark.read.option("header", True).csv(path).columns
    missing = [f.name for f in PAYMENTS_SCHEMA.fields
               if f.name not in header and f.name not in OPTIONAL_COLUMNS["payments"]]
    if missing:
        raise ValueError(f"missing required column(s): {', '.join(missing)}")
    raw = spark.read.option("header", True).schema(T.StructType(
        [PAYMENTS_SCHEMA[c] if c in PAYMENTS_SCHEMA.fieldNames() else T.StructField(c, T.StringType()) for c in header]
    )).csv(path)
    return conform(raw, PAYMENTS_SCHEMA, OPTIONAL_COLUMNS["payments"])
