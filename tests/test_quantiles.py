import math
import random

from pyspark.sql import functions as F

from ledgerwatch.functions.quantiles import column_percentiles, exact_percentiles, percentile_row

PROBS = [0.0, 0.25, 0.5, 0.75, 0.95, 0.99, 1.0]
NAMES = [f"p{i}" for i in range(len(PROBS))]


def _rows():
    rnd = random.Random(7)
    rows = []
    # One hot group with many repeats, a few small groups, a NULL group key,
    # a one-value group and a group with only NULL values.
    for _ in range(3000):
        rows.append(("hot", float(rnd.choice([1.0, 2.5, 2.5, 7.0, rnd.uniform(0, 100)]))))
    for k in ("a", "b", "c"):
        for _ in range(rnd.randint(2, 40)):
            rows.append((k, rnd.uniform(-50, 50) if rnd.random() > 0.1 else None))
    rows += [(None, 3.0), (None, 4.0), (None, None), ("one", 42.0), ("empty", None), ("empty", None)]
    return rows


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9)


def test_grouped_percentiles_equal_spark_percentile(spark):
    df = spark.createDataFrame(_rows(), "g string, x double")
    got = {r["g"]: r for r in exact_percentiles(df, "x", PROBS, NAMES, ["g"]).collect()}
    want = {r["g"]: r["q"] for r in df.groupBy("g").agg(F.percentile("x", PROBS).alias("q")).collect()}
    assert "empty" not in got
    for g, q in want.items():
        if q is None:
            continue
        for i, name in enumerate(NAMES):
            assert _close(got[g][name], q[i]), (g, name, got[g][name], q[i])


def test_whole_table_percentiles_and_empty_input(spark):
    df = spark.createDataFrame(_rows(), "g string, x double")
    got = exact_percentiles(df, "x", PROBS, NAMES).collect()
    want = df.agg(F.percentile("x", PROBS).alias("q")).first()["q"]
    assert len(got) == 1
    for i, name in enumerate(NAMES):
        assert _close(got[0][name], want[i])
    empty = exact_percentiles(df.where("x > 1e9"), "x", [0.5], ["m"]).collect()
    assert len(empty) == 1 and empty[0]["m"] is None


def test_stacked_columns(spark):
    df = spark.createDataFrame([(1.0, None, 5.0), (2.0, None, 5.0), (10.0, None, None), (None, None, 1.0)],
                               "a double, b double, c double")
    long = {r["column_name"]: r["m"] for r in column_percentiles(df, ["a", "b", "c"], [0.5], ["m"]).collect()}
    assert long == {"a": 2.0, "c": 5.0}
    row = percentile_row(df, ["a", "b", "c"], [0.25, 0.75], ["lo_", "hi_"]).first()
    assert row["lo_a"] == 1.5 and row["hi_a"] == 6.0 and row["lo_b"] is None and row["hi_c"] == 5.0
