"""Busy senders cut into blocks give exactly the same answers as one window per sender."""

from pyspark.sql import functions as F
from ledgerwatch.operators import features
from ledgerwatch.sources.tables import read_payments


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_prior_history_blocked_equal_plain(spark, odd):
    p = read_payments(spark, odd)
    plain = features.prior_history_features(p, max_history=5, split=False)
    split = features.prior_history_features(p, max_history=5, split=True, block_rows=13)
    cols = ["txn_id", "hist_count", F.round("hist_total", 6), F.round("hist_std", 6)]
    assert rows(split, cols) == rows(plain, cols)
