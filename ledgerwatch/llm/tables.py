"""Shared plumbing of the text operators: row-wise Arrow columns and tables written to the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.session import shared_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the cluster's shared folder and read it back.

    This cuts the lineage: rows that a lost executor held are read again instead of computed
    again, and every later use sees the same rows. Each call writes a folder of its own.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/text-tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even where ``use`` refers to it inside array functions."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def append_column(df: DataFrame, name: str, kind: T.DataType, compute: Callable[[pa.RecordBatch], pa.Array]) -> DataFrame:
    """Add a column that ``compute`` derives from each Arrow batch; row order and other columns stay.

    An existing column of that name is replaced. Arrow types must match ``kind``.
    """
    kept = df.drop(name)
    schema = T.StructType([*kept.schema.fields, T.StructField(name, kind)])

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, compute(batch)], names=[*batch.schema.names, name])

    return kept.mapInArrow(run, schema)
