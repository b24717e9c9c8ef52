"""Writers for the layered tables, the clustered silver copy, named feature sets, BI exports and
append-once history tables. Every writer takes its target folder as an argument."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.functions.ranking import global_row_number


def _missing(exc: Exception) -> bool:
    text = str(exc)
    return "PATH_NOT_FOUND" in text or "does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


def write_layer(df: DataFrame, path: str, partition_by: Sequence[str] = (), table: str | None = None,
                schema: T.StructType | None = None) -> DataFrame:
    """Overwrite a layer table (optionally partitioned), register it and read it back.

    Overwriting replaces the whole table, so a re-run never duplicates rows.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    spark = df.sparkSession
    reader = spark.read.format("parquet")
    if schema is not None:
        reader = reader.schema(schema)
    back = reader.load(path)
    if table:
        back.createOrReplaceTempView(table)
    return back.select(*df.columns)


def zorder_key(df: DataFrame, columns: Sequence[str], bits: int = 10) -> DataFrame:
    """Add ``_z``: the bits of each column's equal-frequency bucket, interleaved (a Z-order key).

    Buckets come from a distributed global rank, so strings and numbers are treated
    alike and a hot value cannot collapse the key space of the other columns.
    """
    out = df
    n_expr = F.count(F.lit(1))
    total = df.agg(n_expr.alias("_n"))
    levels = 1 << bits
    for i, c in enumerate(columns):
        ranked = global_row_number(out, [F.col(c).asc_nulls_first(), F.col("txn_id")], f"_r{i}")
        out = ranked.crossJoin(F.broadcast(total)).withColumn(
            f"_b{i}", F.least(F.lit(levels - 1), F.floor((F.col(f"_r{i}") - 1) * levels / F.col("_n"))).cast("long")) \
            .drop("_n", f"_r{i}")
    z = F.lit(0).cast("long")
    k = len(columns)
    for bit in range(bits):
        for i in range(k):
            b = F.shiftright(F.col(f"_b{i}"), bit).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(b, bit * k + i))
    return out.withColumn("_z", z).drop(*[f"_b{i}" for i in range(k)])


def write_clustered(df: DataFrame, base: str, columns: Sequence[str] = ("nameOrig", "nameDest", "amount"),
                    files: int | None = None, table: str = "silver_clustered") -> tuple[DataFrame, str]:
    """Rewrite ``df`` sorted on a Z-order key so file statistics let lookups on ``columns`` skip files.

    The new copy goes to a fresh version folder and the ``table`` name is then
    pointed at it, so readers switch from the old copy to the new one at once.
    Returns the rows read back from the new version and its folder.
    """
    spark = df.sparkSession
    parts = files or int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    keyed = zorder_key(df, columns)
    version = f"{base.rstrip('/')}/version={uuid.uuid4().hex}"
    keyed.repartitionByRange(parts, "_z").sortWithinPartitions("_z").drop("_z") \
        .write.mode("errorifexists").parquet(version)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{version}'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*df.columns), version


# ---- named feature sets -------------------------------------------------------------------------------

def with_feature_metadata(df: DataFrame, meta: dict[str, dict]) -> DataFrame:
    """Attach description, dtype, tags and group to each column's metadata."""
    cols = []
    for f in df.schema.fields:
        m = dict(meta.get(f.name, {}))
        m.setdefault("dtype", f.dataType.simpleString())
        cols.append(F.col(f.name).alias(f.name, metadata=m))
    return df.select(*cols)


def save_feature_set(df: DataFrame, root: str, name: str, meta: dict[str, dict]) -> None:
    """Save (or replace) a named feature set; its column metadata is stored with the files."""
    spark = df.sparkSession
    with_feature_metadata(df, meta).write.mode("overwrite").parquet(f"{root.rstrip('/')}/sets/{name}")
    rows = [(name, c, json.dumps(meta.get(c, {}), sort_keys=True)) for c in df.columns]
    reg = spark.createDataFrame(rows, "set_name string, column_name string, metadata string")
    try:
        old = spark.read.parquet(f"{root.rstrip('/')}/registry").where(F.col("set_name") != name)
        reg = old.unionByName(reg)
    except Exception as exc:
        if not _missing(exc):
            raise
    # The registry is rewritten through a new folder so it never reads and overwrites the same files.
    tmp = f"{root.rstrip('/')}/registry-{uuid.uuid4().hex}"
    reg.write.mode("overwrite").parquet(tmp)
    spark.read.parquet(tmp).write.mode("overwrite").parquet(f"{root.rstrip('/')}/registry")


def load_feature_set(spark: SparkSession, root: str, name: str) -> DataFrame:
    try:
        return spark.read.parquet(f"{root.rstrip('/')}/sets/{name}")
    except Exception as exc:
        if _missing(exc):
            raise KeyError(f"unknown feature set: {name}") from exc
        raise


def feature_registry(spark: SparkSession, root: str) -> DataFrame:
    """Every saved set and column with its metadata."""
    return spark.read.parquet(f"{root.rstrip('/')}/registry")


# ---- exports and history -------------------------------------------------------------------------------

EXPORT_FORMATS = ("parquet", "csv")


def check_formats(formats: Sequence[str]) -> None:
    bad = [f for f in formats if f not in EXPORT_FORMATS]
    if bad:
        raise ValueError(f"unknown export format(s): {', '.join(bad)}")


def write_view(df: DataFrame, path: str, fmt: str) -> int:
    """Write one view in one format and return the row count read back from the files."""
    spark = df.sparkSession
    if fmt == "parquet":
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path).count()
    flat = df.select(*[F.col(c).cast("string").alias(c) if isinstance(df.schema[c].dataType,
                                                                      (T.ArrayType, T.MapType, T.StructType))
                       else F.col(c) for c in df.columns])
    # The CSV writer trims values unless told otherwise.
    flat.write.mode("overwrite").option("header", True).option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).csv(path)
    return spark.read.option("header", True).schema(flat.schema).csv(path).count()


def append_once(rows: DataFrame, path: str, key: Sequence[str]) -> DataFrame:
    """Append rows whose key is not yet in the history table at ``path``; return the whole history."""
    spark = rows.sparkSession
    try:
        have = spark.read.schema(rows.schema).parquet(path).select(*key)
        new = rows.join(have, list(key), "left_anti")
    except Exception as exc:
        if not _missing(exc):
            raise
        new = rows
    new.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
