"""Imputation and outlier capping checked against a pandas brute force on data with NULLs and repeats."""

import math

import numpy as np

from ledgerwatch.config import MONEY_COLUMNS
from ledgerwatch.operators.quality import cap_outliers, impute_missing
from ledgerwatch.sources.tables import read_payments


def _same(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_impute_missing_uses_column_medians(spark, odd):
    df = read_payments(spark, odd)
    pdf = df.toPandas()
    got = impute_missing(df).toPandas().set_index("txn_id")
    for c in MONEY_COLUMNS:
        med = pdf[c].dropna().median()
        for tid, v in zip(pdf["txn_id"], pdf[c]):
            want = med if v is None or (isinstance(v, float) and math.isnan(v)) else v
            assert _same(float(got.loc[tid, c]), float(want)), (c, tid)
    mode_type = pdf["type"].dropna().value_counts()
    top = sorted(t for t, n in mode_type.items() if n == mode_type.max())
    filled = set(got.loc[pdf.loc[pdf["type"].isna(), "txn_id"], "type"])
    assert filled <= set(top)


def test_cap_outliers_uses_three_iqr_fences(spark, odd):
    df = read_payments(spark, odd)
    pdf = df.toPandas()
    got = cap_outliers(df).toPandas().set_index("txn_id")
    for c in MONEY_COLUMNS:
        vals = pdf[c].dropna().to_numpy(dtype=float)
        p25, p75 = np.percentile(vals, [25, 75])
        lo, hi = p25 - 3 * (p75 - p25), p75 + 3 * (p75 - p25)
        for tid, v in zip(pdf["txn_id"], pdf[c]):
            if v is None or (isinstance(v, float) and math.isnan(v)):
                assert got.loc[tid, f"{c}_capped"] is None or math.isnan(got.loc[tid, f"{c}_capped"])
                continue
            assert _same(float(got.loc[tid, f"{c}_capped"]), float(min(max(v, lo), hi)))
            assert int(got.loc[tid, f"{c}_outlier"]) == int(v < lo or v > hi)
