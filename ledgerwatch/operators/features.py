"""Per-payment features: balance checks, serving features, rolling and prior-history windows,
per-account aggregates, encodings, scaling, sampling and the train/test split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.config import MONEY_COLUMNS, PAYMENT_TYPES
from ledgerwatch.functions.columns import flag, ratio, sender_key
from ledgerwatch.functions.joins import with_scalars
from ledgerwatch.functions.ranking import global_row_number
from ledgerwatch.functions.skew import BLOCK_ROWS, blocked, needs_blocks


# ---- per-row derivations -----------------------------------------------------------------------

def balance_features(payments: DataFrame) -> DataFrame:
    """Balance consistency flags and amount-to-balance ratio (zero balance replaced by 0.01)."""
    old = F.col("oldbalanceOrg")
    den = F.when(old == 0, F.lit(0.01)).otherwise(old)
    return payments.select(
        "txn_id",
        flag(F.col("newbalanceOrig") != old - F.col("amount")).alias("errorBalanceOrig"),
        flag(old == 0).alias("isZeroBalanceOrig"),
        flag(F.col("oldbalanceDest") == 0).alias("isZeroBalanceDest"),
        (F.col("amount") / den).alias("amountToBalanceRatio"),
        flag((F.col("newbalanceDest") == F.col("oldbalanceDest")) & (F.col("amount") > 0)).alias("destBalanceUnchanged"),
    )


def step_velocity(payments: DataFrame) -> DataFrame:
    """Rows of the same sender in the same hour step (NULLs group together).

    Counting per (sender, step) first and joining back keeps a busy sender's rows
    spread over its steps instead of one window partition.
    """
    counts = payments.groupBy(F.col("nameOrig").alias("_o"), F.col("step").alias("_s")) \
        .agg(F.count(F.lit(1)).alias("txn_count"))
    rows = payments.select("txn_id", "nameOrig", "step")
    j = rows.join(counts, F.col("nameOrig").eqNullSafe(F.col("_o")) & F.col("step").eqNullSafe(F.col("_s")))
    return j.select("txn_id", F.col("txn_count").cast("long"))


SERVING_COLUMNS = ("amount", "type", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest",
                   "balance_change_orig", "balance_change_dest", "amount_to_balance_ratio",
                   "error_balance_orig", "error_balance_dest", "orig_zero_balance", "dest_zero_balance")

SERVING_NUMERIC = tuple(c for c in SERVING_COLUMNS if c != "type")


def serving_columns() -> dict[str, Column]:
    """The 13 online serving features; missing numbers are 0 and a missing type UNKNOWN."""
    a = F.coalesce(F.col("amount"), F.lit(0.0))
    oo = F.coalesce(F.col("oldbalanceOrg"), F.lit(0.0))
    no = F.coalesce(F.col("newbalanceOrig"), F.lit(0.0))
    od = F.coalesce(F.col("oldbalanceDest"), F.lit(0.0))
    nd = F.coalesce(F.col("newbalanceDest"), F.lit(0.0))
    den = oo + F.lit(0.000001)
    return {
        "amount": a, "type": F.coalesce(F.col("type"), F.lit("UNKNOWN")),
        "oldbalanceOrg": oo, "newbalanceOrig": no, "oldbalanceDest": od, "newbalanceDest": nd,
        "balance_change_orig": no - oo, "balance_change_dest": nd - od,
        "amount_to_balance_ratio": F.when(den != 0, a / den),
        "error_balance_orig": flag(no != oo - a), "error_balance_dest": flag(nd != od + a),
        "orig_zero_balance": flag(oo == 0), "dest_zero_balance": flag(od == 0),
    }


def serving_features(payments: DataFrame) -> DataFrame:
    cols = serving_columns()
    return payments.select("txn_id", *[cols[c].alias(c) for c in SERVING_COLUMNS])


def indicator_features(silver_df: DataFrame, large_amount: float = 10_000.0) -> DataFrame:
    """Offline indicator features of silver payments."""
    a = F.col("amount")
    return silver_df.select(
        "txn_id",
        flag(a > large_amount).alias("is_large_transaction"),
        flag(F.col("type").isin("CASH_IN", "CASH_OUT")).alias("is_cash_transaction"),
        ratio(a, F.col("oldbalanceOrg") + F.lit(1.0), zero=None).alias("orig_balance_ratio"),
        ratio(a, F.col("oldbalanceDest") + F.lit(1.0), zero=None).alias("dest_balance_ratio"),
        flag((F.col("newbalanceOrig") != F.col("oldbalanceOrg") - a)
             | (F.col("newbalanceDest") != F.col("oldbalanceDest") + a)).alias("balance_mismatch"),
        flag(F.col("oldbalanceOrg") == 0).alias("is_zero_orig_before"),
        flag(F.col("newbalanceOrig") == 0).alias("is_zero_orig_after"),
        flag(F.col("oldbalanceDest") == 0).alias("is_zero_dest_before"),
        flag(F.col("newbalanceDest") == 0).alias("is_zero_dest_after"),
    )


# ---- windows -----------------------------------------------------------------------------------

ROLLING_COLUMNS = ("cnt_1h", "sum_1h", "avg_1h", "max_1h", "cnt_24h", "sum_24h", "avg_24h", "std_24h",
                   "cnt_168h", "sum_168h", "dest_168h")


def merged_squares(parts, mean):
    """Sum of squared deviations from ``mean`` over parts with their own count, mean and squared deviations."""
    return F.aggregate(parts, F.lit(0.0), lambda total, p: total + p["_m2"] + p["_n"] * (p["_mu"] - mean) * (p["_mu"] - mean))


def rolling_features(silver_df: DataFrame, exact_distinct: bool = True) -> DataFrame:
    """Per-sender range windows over steps [s - W, s] for W = 1, 24 and 168 (same-step rows included).

    Rows are first aggregated per (sender, step): counts, sums, maxima, the
    per-step mean and squared deviations, and the set of receivers. The range
    windows then run over these per-step rows, so a busy sender contributes at
    most one row per hour step to its window partition, and the results are joined
    back to the payments on (sender, step). The sample standard deviation is merged
    from the per-step counts, means and squared deviations around the window's mean,
    so large but similar amounts keep their small spread.
    Distinct receivers over 168 steps are counted exactly by ``distinct_receivers``;
    ``exact_distinct=False`` counts them with a HyperLogLog sketch union instead.
    """
    rows = silver_df.where(F.col("nameOrig").isNotNull() & F.col("step").isNotNull())
    a = F.col("amount")
    per = rows.groupBy("nameOrig", "step").agg(
        F.count(F.lit(1)).alias("_c"), F.count(a).alias("_n"), F.sum(a).alias("_s"), F.max(a).alias("_mx"), F.min(a).alias("_mn"),
        F.avg(a).alias("_mu"), (F.var_pop(a) * F.count(a)).alias("_m2"),
        *([] if exact_distinct else [F.hll_sketch_agg("nameDest").alias("_d")]))
    base = Window.partitionBy("nameOrig").orderBy("step")
    w1, w24, w168 = (base.rangeBetween(-1, 0), base.rangeBetween(-24, 0), base.rangeBetween(-168, 0))
    n24 = F.sum("_n").over(w24)
    # At most 25 steps; NULL where a step has no amounts, which the list leaves out.
    steps = F.collect_list(F.when(F.col("_n") > 0, F.struct("_n", "_mu", "_m2"))).over(w24)
    mean24 = F.sum("_s").over(w24) / n24
    dest = [] if exact_distinct else [
        F.hll_sketch_estimate(F.hll_union_agg("_d", True).over(w168)).cast("long").alias("dest_168h")]
    windowed = per.select(
        "nameOrig", "step",
        F.sum("_c").over(w1).alias("cnt_1h"), F.sum("_s").over(w1).alias("sum_1h"),
        (F.sum("_s").over(w1) / F.sum("_n").over(w1)).alias("avg_1h"), F.max("_mx").over(w1).alias("max_1h"),
        F.sum("_c").over(w24).alias("cnt_24h"), F.sum("_s").over(w24).alias("sum_24h"),
        (F.sum("_s").over(w24) / n24).alias("avg_24h"),
        F.when(n24 >= 2, F.when(F.max("_mx").over(w24) == F.min("_mn").over(w24), 0.0).otherwise(F.sqrt(merged_squares(steps, mean24) / (n24 - 1)))).alias("std_24h"),
        F.sum("_c").over(w168).alias("cnt_168h"), F.sum("_s").over(w168).alias("sum_168h"), *dest)
    if exact_distinct:
        windowed = windowed.join(distinct_receivers(rows, 168), ["nameOrig", "step"], "left") \
            .withColumn("dest_168h", F.coalesce(F.col("dest_168h"), F.lit(0)))
    out = rows.select("txn_id", "nameOrig", "step").join(windowed, ["nameOrig", "step"])
    return out.select("txn_id", *[F.col(c).cast("long") if c.startswith("cnt") else F.col(c) for c in ROLLING_COLUMNS])


def distinct_receivers(rows: DataFrame, span: int) -> DataFrame:
    """Exact distinct receivers per (sender, step) over the steps [step - span, step].

    A payment to a receiver at step t counts that receiver for every window end in
    [t, t + span]. Per (sender, receiver), these coverage intervals are merged
    where they touch (a lag and a lead over the pair's distinct steps); each merged
    interval adds +1 at its start and -1 one step after its end. A running sum of
    these events per sender, taken at each of the sender's steps, is the distinct
    count. No receiver sets are collected, and every window partition holds at
    most a few rows per distinct step, however many payments a sender makes.
    """
    pairs = rows.where(F.col("nameDest").isNotNull()).select("nameOrig", "nameDest", "step").distinct()
    w = Window.partitionBy("nameOrig", "nameDest").orderBy("step")
    gap = span + 1
    prev, nxt = F.lag("step").over(w), F.lead("step").over(w)
    marked = pairs.select("nameOrig", "step",
                          (prev.isNull() | (F.col("step") - prev > gap)).alias("_first"),
                          (nxt.isNull() | (nxt - F.col("step") > gap)).alias("_last"))
    starts = marked.where("_first").select("nameOrig", F.col("step").alias("_p"), F.lit(1).alias("_d"))
    ends = marked.where("_last").select("nameOrig", (F.col("step") + gap).alias("_p"), F.lit(-1).alias("_d"))
    probes = rows.select("nameOrig", F.col("step").alias("_p"), F.lit(0).alias("_d"))
    events = starts.unionByName(ends).unionByName(probes).groupBy("nameOrig", "_p").agg(F.sum("_d").alias("_d"))
    run = Window.partitionBy("nameOrig").orderBy("_p").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Rows at event points that are no payment step are dropped by the caller's join on (sender, step).
    return events.select("nameOrig", F.col("_p").alias("step"), F.sum("_d").over(run).cast("long").alias("dest_168h"))


HISTORY_COLUMNS = ("hist_count", "hist_total", "hist_avg", "hist_max", "hist_min", "hist_std")


def prior_history_features(payments: DataFrame, window_steps: int = 24, max_history: int = 1000,
                           split: bool | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Summary of the sender's latest ``max_history`` earlier arrivals within ``window_steps`` steps.

    The frame is bounded in rows, so a row never holds more than ``max_history``
    earlier entries however busy its sender is. A sender with more than
    ``block_rows`` rows is cut into blocks carrying ``max_history`` rows of context
    (``split=None`` checks the busiest sender first), so it spans many tasks.
    """
    key = sender_key(F.col("nameOrig"), F.col("txn_id"))
    if split is None:
        split = needs_blocks(payments, key, block_rows)
    base = payments.select("txn_id", "nameOrig", "step", "amount")
    if split:
        base = blocked(base, key, [F.col("txn_id")], before=max_history, after=0, block_rows=block_rows)
        part = [F.col("_wk"), F.col("_blk")]
    else:
        part = [key]
    w = Window.partitionBy(*part).orderBy("txn_id").rowsBetween(-max_history, -1)
    hist = F.collect_list(F.struct(F.col("step").alias("s"), F.col("amount").alias("a"))).over(w)
    out = base.withColumn("_h", hist)
    if split:
        out = out.where(F.col("_own") == 1)
    out = out.select("txn_id", "nameOrig", "step", "_h")
    keep = F.filter("_h", lambda x: x["a"].isNotNull() & x["s"].isNotNull()
                    & (F.col("step") - x["s"] <= window_steps))
    amts = F.transform(keep, lambda x: x["a"])
    out = out.withColumn("_a", F.when(F.col("nameOrig").isNotNull() & F.col("step").isNotNull(), amts)
                         .otherwise(F.array().cast("array<double>")))
    n = F.size("_a")
    total = F.aggregate("_a", F.lit(0.0), lambda acc, x: acc + x)
    out = out.withColumns({"hist_count": n.cast("long"), "hist_total": total})
    mean = F.when(F.col("hist_count") > 0, F.col("hist_total") / F.col("hist_count")).otherwise(F.lit(0.0))
    out = out.withColumn("hist_avg", mean)
    var = F.aggregate("_a", F.lit(0.0), lambda acc, x: acc + (x - F.col("hist_avg")) * (x - F.col("hist_avg")))
    return out.select(
        "txn_id", "hist_count", "hist_total", "hist_avg",
        F.coalesce(F.array_max("_a"), F.lit(0.0)).alias("hist_max"),
        F.coalesce(F.array_min("_a"), F.lit(0.0)).alias("hist_min"),
        F.when(F.col("hist_count") > 0, F.sqrt(var / F.col("hist_count"))).otherwise(F.lit(0.0)).alias("hist_std"),
    )


def batch_features(payments: DataFrame, names: Sequence[str] | None = None, window_steps: int = 24) -> DataFrame:
    """Serving features plus prior history for every payment, optionally cut to ``names``."""
    known = list(SERVING_COLUMNS) + list(HISTORY_COLUMNS)
    if names is not None:
        unknown = [n for n in names if n not in known]
        if unknown:
            raise ValueError(f"unknown feature name(s): {', '.join(unknown)}")
    cols = serving_columns()
    hist = prior_history_features(payments, window_steps)
    out = payments.select("txn_id", *[cols[c].alias(c) for c in SERVING_COLUMNS]).join(hist, "txn_id")
    wanted = [c for c in known if c not in ("oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest",
                                            "orig_zero_balance", "dest_zero_balance")]
    chosen = list(names) if names is not None else wanted
    return out.select("txn_id", *chosen)


# ---- per-account aggregates --------------------------------------------------------------------

def account_features(silver_df: DataFrame) -> DataFrame:
    """Per-sender activity and fraud history joined back to each silver payment."""
    per = silver_df.where(F.col("nameOrig").isNotNull()).groupBy("nameOrig").agg(
        F.count(F.lit(1)).alias("account_txn_count"),
        F.count_distinct("nameDest").alias("account_unique_dests"),
        F.sum("amount").alias("account_total_amount"),
        F.avg("amount").alias("account_avg_amount"),
        F.coalesce(F.sum("isFraud"), F.lit(0)).cast("long").alias("account_fraud_count"),
    )
    j = silver_df.select("txn_id", "nameOrig").join(per, "nameOrig", "left")
    return j.select(
        "txn_id", F.col("account_txn_count").cast("long"), F.col("account_unique_dests").cast("long"),
        "account_total_amount", "account_avg_amount", "account_fraud_count",
        (F.col("account_fraud_count") / F.col("account_txn_count")).alias("account_fraud_rate"),
        (F.col("account_unique_dests") / F.col("account_txn_count")).alias("account_fan_out"),
    )


def type_count_pivot(silver_df: DataFrame, types: Sequence[str] = PAYMENT_TYPES) -> DataFrame:
    """One wide row per sender with the count of each exact payment type."""
    return silver_df.where(F.col("nameOrig").isNotNull()).groupBy("nameOrig").agg(
        *[F.count_if(F.col("type") == t).cast("long").alias(f"type_count_{t}") for t in types])


# ---- encodings and scaling ---------------------------------------------------------------------

def type_vocabulary(train: DataFrame) -> DataFrame:
    """One row: the sorted distinct non-NULL types of the training rows."""
    return train.agg(F.array_sort(F.collect_set("type")).alias("vocabulary"))


def one_hot_encode(payments: DataFrame, train: DataFrame) -> DataFrame:
    vocab = type_vocabulary(train)
    out = with_scalars(payments.select("txn_id", "type"), vocab)
    vec = F.transform("vocabulary", lambda v: F.when(F.col("type") == v, 1).otherwise(0).cast("int"))
    return out.select("txn_id", "vocabulary", vec.alias("type_vector"))


def label_encode(rows: DataFrame, train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_index``: the place of each value among the sorted distinct values of the training rows, from 0.

    NULL and values that the training rows lack get the next free index. Columns may hold any number of values, such as account names.
    """
    for c in columns:
        places = global_row_number(train.where(F.col(c).isNotNull()).select(F.col(c).alias("_value")).distinct(), ["_value"], "_place")
        size = places.agg(F.count(F.lit(1)).alias("_size"))
        rows = with_scalars(rows.join(places, F.col(c) == F.col("_value"), "left"), size) \
            .withColumn(f"{c}_index", F.coalesce(F.col("_place") - 1, "_size").cast("int")).drop("_value", "_place", "_size")
    return rows


def scaler_stats(train: DataFrame, columns: Sequence[str] = MONEY_COLUMNS) -> DataFrame:
    """One row of means and population standard deviations (0 replaced by 1)."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"_mu_{c}"), F.stddev_pop(c).alias(f"_sd_{c}")]
    s = train.agg(*aggs)
    return s.select(*[F.col(f"_mu_{c}") for c in columns],
                    *[F.when(F.col(f"_sd_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"_sd_{c}")).alias(f"_sd_{c}")
                      for c in columns])


def standard_scale(payments: DataFrame, train: DataFrame, columns: Sequence[str] = MONEY_COLUMNS) -> DataFrame:
    out = with_scalars(payments.select("txn_id", *columns), scaler_stats(train, columns))
    return out.select("txn_id", *[((F.col(c) - F.col(f"_mu_{c}")) / F.col(f"_sd_{c}")).alias(f"{c}_scaled")
                                  for c in columns])


# ---- sampling and splitting --------------------------------------------------------------------

def _seeded(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("txn_id"))


def balanced_sample(payments: DataFrame, n_fraud: int = 10_000, n_normal: int = 10_000, seed: int = 42) -> DataFrame:
    """At most n rows of each class, chosen by a seeded hash order (per-partition top-n, then merged)."""
    parts = []
    for cls, n in ((1, n_fraud), (0, n_normal)):
        parts.append(payments.where(F.col("isFraud") == cls).select("txn_id", "isFraud")
                     .withColumn("_u", _seeded(seed)).orderBy("_u", "txn_id").limit(n))
    return parts[0].unionByName(parts[1]).drop("_u")


def stratified_split(payments: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Label each labelled payment train or test; per class round(rows x fraction) go to test.

    Positions come from a distributed global rank on (class, seeded hash), so no
    class is ranked in a single task.
    """
    rows = payments.where(F.col("isFraud").isNotNull()).select("txn_id", "isFraud").withColumn("_u", _seeded(seed))
    counts = rows.groupBy("isFraud").agg(F.count(F.lit(1)).alias("_c"))
    stats = counts.agg(F.count(F.lit(1)).alias("_classes"), F.min("_c").alias("_minc"), F.sum("_c").alias("_n"))
    w = Window.orderBy("isFraud").rowsBetween(Window.unboundedPreceding, -1)
    offs = counts.withColumn("_off", F.coalesce(F.sum("_c").over(w), F.lit(0)))
    ranked = global_row_number(rows, ["isFraud", "_u", "txn_id"], "_g")
    j = ranked.join(F.broadcast(offs), "isFraud").crossJoin(F.broadcast(stats))
    stratified = (F.col("_classes") >= 2) & (F.col("_minc") >= 2)
    in_class = F.col("_g") - F.col("_off")
    test_in_class = F.round(F.col("_c") * F.lit(test_fraction))
    # Without stratification the order is the hash alone, so one more rank is taken for that case.
    plain = global_row_number(rows, ["_u", "txn_id"], "_p").select("txn_id", "_p")
    j = j.join(plain, "txn_id")
    test_plain = F.ceil(F.col("_n") * F.lit(test_fraction))
    is_test = F.when(stratified, in_class <= test_in_class).otherwise(F.col("_p") <= test_plain)
    return j.select("txn_id", F.col("isFraud").cast("int"),
                    F.when(is_test, F.lit("test")).otherwise(F.lit("train")).alias("split"))
