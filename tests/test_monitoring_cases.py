"""Drift, curves and window statistics against small hand-checked vectors."""

import math
import random

import pytest

from ledgerwatch.operators import evaluation


def test_known_label_vector(spark):
    labels = [0, 1, 1, 0, 1, 0, 0, 1]
    preds = [0, 1, 1, 0, 0, 0, 1, 1]
    scores = [.1, .9, .8, .2, .4, .1, .6, .9]
    df = spark.createDataFrame(list(zip(labels, preds, scores)), "label int, prediction int, score double")
    m = evaluation.classifier_metrics(df).first()
    assert (m["tp"], m["fp"], m["tn"], m["fn"]) == (3, 1, 3, 1)
    assert m["f1"] == pytest.approx(0.75)
    assert evaluation.roc_curve_auc(df).first()["auc"] == pytest.approx(0.9375)


def test_one_class_auc_is_null(spark):
    df = spark.createDataFrame([(1, 1, 0.3), (1, 0, 0.8)], "label int, prediction int, score double")
    assert evaluation.roc_curve_auc(df).first()["auc"] is None


def brute_ks(a, b):
    pts = sorted(set(a) | set(b))
    return max(abs(sum(x <= p for x in a) / len(a) - sum(x <= p for x in b) / len(b)) for p in pts)
