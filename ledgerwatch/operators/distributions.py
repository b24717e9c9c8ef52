"""The tables behind the distribution charts: histograms, box statistics, correlations and top flows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.config import NUMERIC_COLUMNS
from ledgerwatch.functions.quantiles import exact_percentiles


def _bins(values: DataFrame, variable: str, x, n_bins: int, log: bool, labels: DataFrame | None = None) -> DataFrame:
    """Equal-width bins of x between its min and max (closed left, last also right), per isFraud.

    Bins are listed for the labels that occur, or for all ``labels`` given.
    """
    v = values.withColumn("_x", F.log10(x) if log else x.cast("double"))
    rng = v.agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / n_bins
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(n_bins - 1)).otherwise(
        F.least(F.lit(n_bins - 1), F.floor((F.col("_x") - F.col("_lo")) / width)).cast("int"))
    counts = v.crossJoin(F.broadcast(rng)).withColumn("bin", b.cast("int")) \
        .groupBy("bin", "isFraud").agg(F.count(F.lit(1)).alias("count"))
    labels = labels or values.select("isFraud").distinct()
    grid = rng.select("_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin")).crossJoin(labels)
    edge = (lambda i: F.pow(F.lit(10.0), F.col("_lo") + i * (F.col("_hi") - F.col("_lo")) / n_bins)) if log else \
        (lambda i: F.col("_lo") + i * (F.col("_hi") - F.col("_lo")) / n_bins)
    return grid.join(counts, ["bin", "isFraud"], "left").select(
        F.lit(variable).alias("variable"), F.col("bin").cast("int"), F.col("isFraud").cast("int"),
        edge(F.col("bin")).alias("lower"), edge(F.col("bin") + 1).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def histograms(payments: DataFrame, amount_bins: int = 50, step_bins: int = 30) -> DataFrame:
    labelled = payments.where(F.col("isFraud").isNotNull())
    amt = _bins(labelled.where(F.col("amount") > 0), "amount", F.col("amount"), amount_bins, log=True)
    stp = _bins(labelled.where(F.col("step").isNotNull()), "step", F.col("step"), step_bins, log=False)
    return amt.unionByName(stp)


def risk_histograms(payments: DataFrame, scored: DataFrame, bins: int = 50) -> DataFrame:
    """Histograms of what left the sender's balance and of the risk score, for both fraud labels."""
    labels = payments.sparkSession.createDataFrame([(0,), (1,)], "isFraud int")
    change = payments.where(F.col("isFraud").isNotNull()).withColumn("change", F.col("oldbalanceOrg") - F.col("newbalanceOrig")).where("change > 0")
    risk = scored.where(F.col("isFraud").isNotNull() & F.col("risk_score").isNotNull())
    return _bins(change, "balance_change", F.col("change"), bins, True, labels).unionByName(_bins(risk, "risk_score", F.col("risk_score"), bins, False, labels)) \
        .where(F.col("lower").isNotNull())


def amount_box_stats(payments: DataFrame) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts of amount per (type, isFraud)."""
    rows = payments.where(F.col("amount").isNotNull() & F.col("isFraud").isNotNull()).select("type", "isFraud", "amount")
    q = exact_percentiles(rows, "amount", [0.25, 0.5, 0.75], ["q1", "median", "q3"], ["type", "isFraud"])
    n = rows.groupBy(F.col("type").alias("_nt"), F.col("isFraud").alias("_nf")).agg(F.count(F.lit(1)).alias("n"))
    q = q.join(n, q["type"].eqNullSafe(n["_nt"]) & (q["isFraud"] == n["_nf"])) \
        .select("type", "isFraud", "n", "q1", "median", "q3")
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    qq = q.withColumns({"_lo": lo, "_hi": hi}).withColumnRenamed("type", "_t").withColumnRenamed("isFraud", "_f")
    j = rows.join(qq, rows["type"].eqNullSafe(qq["_t"]) & (rows["isFraud"] == qq["_f"]))
    w = j.groupBy("_t", "_f").agg(
        F.min(F.when(F.col("amount") >= F.col("_lo"), F.col("amount"))).alias("lower_whisker"),
        F.max(F.when(F.col("amount") <= F.col("_hi"), F.col("amount"))).alias("upper_whisker"),
        F.count_if((F.col("amount") < F.col("_lo")) | (F.col("amount") > F.col("_hi"))).alias("_out"))
    w = w.withColumnRenamed("_t", "_wt").withColumnRenamed("_f", "_wf")
    out = qq.join(w, qq["_t"].eqNullSafe(w["_wt"]) & (qq["_f"] == w["_wf"]))
    # Outliers are the amounts outside the whiskers, i.e. outside the 1.5 IQR fences.
    return out.select(F.col("_t").alias("type"), F.col("_f").cast("int").alias("isFraud"),
                      F.col("n").cast("long"), "q1", "median", "q3", "lower_whisker", "upper_whisker",
                      F.col("_out").cast("long").alias("outliers"))


def correlation_matrix(payments: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair on rows where both are present (NULL if undefined)."""
    aggs = []
    pairs = []
    for i, x in enumerate(columns):
        for j, y in enumerate(columns):
            if j < i:
                continue
            cx, cy = F.col(x).cast("double"), F.col(y).cast("double")
            both = cx.isNotNull() & cy.isNotNull()
            sxy = F.regr_sxy(F.when(both, cy), F.when(both, cx))
            sxx = F.regr_sxx(F.when(both, cy), F.when(both, cx))
            syy = F.regr_syy(F.when(both, cy), F.when(both, cx))
            n = F.regr_count(F.when(both, cy), F.when(both, cx))
            aggs.append(F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy)).alias(f"c{i}_{j}"))
            pairs.append((x, y, f"c{i}_{j}"))
    wide = payments.agg(*aggs)
    entries = []
    for x, y, c in pairs:
        entries.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(c).alias("correlation")))
        if x != y:
            entries.append(F.struct(F.lit(y).alias("x"), F.lit(x).alias("y"), F.col(c).alias("correlation")))
    return wide.select(F.inline(F.array(*entries)))


def top_account_flows(payments: DataFrame, n_accounts: int = 10) -> DataFrame:
    """Money and fraud between the n busiest senders and the n busiest receivers."""
    def top(col):
        return payments.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_c")) \
            .orderBy(F.col("_c").desc(), F.col(col)).limit(n_accounts).select(col)

    # Both lists hold n_accounts rows by construction, so broadcasting them is safe.
    rows = payments.join(F.broadcast(top("nameOrig")), "nameOrig", "left_semi") \
        .join(F.broadcast(top("nameDest")), "nameDest", "left_semi")
    return rows.groupBy("nameOrig", "nameDest").agg(
        F.sum("amount").alias("total_amount"), F.coalesce(F.sum("isFraud"), F.lit(0)).cast("long").alias("fraud_count"),
        F.count(F.lit(1)).alias("txn_count"))
