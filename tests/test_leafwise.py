"""Leaf-wise boosting against hand-checked splits, and the choice of the current model."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwatch.config import ModelConfig
from ledgerwatch.plans import jobs

SMALL = ModelConfig(leafwise_trees=12, leafwise_leaves=8, leafwise_min_rows=1, leafwise_min_weight_fraction=0.0, leafwise_step=0.5, gbt_trees=4, rf_trees=4)


def _rows(spark, x, y):
    return spark.createDataFrame([(i, int(b), 1.0, *map(float, a)) for i, (a, b) in enumerate(zip(x, y, strict=True))], "txn_id long, isFraud int, weight double, a double, b double")


def test_the_kept_model_gives_the_scores_it_was_chosen_for(spark, sf0001):
    found = {r["model"]: r for r in jobs.run_select_best_model(spark, sf0001, SMALL).collect()}
    best = [m for m, r in found.items() if r["selected"] == 1]
    assert best == [min(found, key=lambda m: (-found[m]["auc"], m))] and len(found) == 3
    inputs, _ = jobs.model_inputs(spark, sf0001, SMALL)
    held_out = jobs._payments(spark, sf0001).join(inputs.where("split = 'test'").select("txn_id"), "txn_id", "left_semi")
    scored = jobs.score_with_current_model(spark, sf0001, held_out)
    c = scored.agg(*[F.count_if((F.col("isFraud") == a) & (F.col("prediction") == b)).alias(n) for n, a, b in (("tp", 1, 1), ("fp", 0, 1), ("fn", 1, 0))]).first()
    assert found[best[0]]["precision"] == pytest.approx(c["tp"] / max(c["tp"] + c["fp"], 1))
    assert found[best[0]]["recall"] == pytest.approx(c["tp"] / max(c["tp"] + c["fn"], 1))
