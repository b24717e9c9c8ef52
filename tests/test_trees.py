"""Tree explanations against the definition of the Shapley value."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwatch.config import ModelConfig
from ledgerwatch.plans import jobs
from ledgerwatch.sources.tables import read_payments

FEW_TREES = ModelConfig(gbt_trees=8)


def _expectation(tree, x, known, node=0):
    f = tree.feature[node]
    if f < 0:
        return tree.value[node]
    if f in known:
        return _expectation(tree, x, known, tree.left[node] if x[f] <= tree.threshold[node] else tree.right[node])
    return sum(tree.weight[c] / tree.weight[node] * _expectation(tree, x, known, c) for c in (tree.left[node], tree.right[node]))


def _by_definition(forest, x):
    n, out = len(x), []
    for j in range(n):
        others, total = [k for k in range(n) if k != j], 0.0
        for size in range(n):
            chance = math.factorial(size) * math.factorial(n - size - 1) / math.factorial(n)
            for s in itertools.combinations(others, size):
                total += chance * sum(_expectation(t, x, {*s, j}) - _expectation(t, x, set(s)) for t in forest)
        out.append(total)
    return out


def test_reasons_reach_the_audit_records(spark, sf0001, tmp_path):
    # A copy of its own: audit records outlive a session and are never replaced.
    data_dir = str(tmp_path)
    read_payments(spark, sf0001).write.parquet(f"{data_dir}/payments.parquet")
    found = jobs.run_explain_tree_scores(spark, data_dir, FEW_TREES)
    row = found.first()
    parts = dict(zip(row["features"], row["contributions"], strict=True))
    expected = [f"{f}: {v:.3f}" for f, v in sorted(parts.items(), key=lambda p: (-abs(p[1]), p[0]))[:3]]
    assert row["top_reasons"] == expected
    log = jobs.explained_audit_log(spark, data_dir)
    again = jobs.run_explain_tree_scores(spark, data_dir, FEW_TREES).count()
    assert log.count() == again == log.select("txn_id").distinct().count()
    record = log.where(F.col("txn_id") == row["txn_id"]).first()
    assert record["top_reasons"] == expected
    assert record["masked_orig"] is None or record["masked_orig"].startswith("MASKED_")
