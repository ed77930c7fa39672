import itertools
import random

import pytest

from regionrisk.operators import evaluation

SCHEMA = "actual int, predicted int, score double"


def four_rows(spark):
    # Scores 0.1, 0.4, 0.35, 0.8 with positives (class 3) at 0.35 and 0.8.
    return spark.createDataFrame([(0, 0, 0.1), (1, 1, 0.4), (3, 2, 0.35), (3, 3, 0.8)], SCHEMA)


def test_threshold_sweep_example(spark):
    rows = {r.threshold: r for r in evaluation.threshold_sweep(four_rows(spark)).collect()}
    assert [(rows[t].tp, rows[t].fp, rows[t].fn) for t in (0.3, 0.4, 0.5)] == [(2, 1, 0), (1, 1, 1), (1, 0, 1)]
    assert rows[0.3].precision == pytest.approx(2 / 3) and rows[0.3].recall == 1.0
    assert rows[0.3].positives == 2


def test_curve_metrics_example(spark):
    df = four_rows(spark)
    assert evaluation.roc_auc(df).first()[0] == pytest.approx(0.75)
    assert evaluation.average_precision(df).first()[0] == pytest.approx(0.8333, abs=1e-4)


def test_curve_metrics_absent_class(spark):
    df = spark.createDataFrame([(0, 0, 0.1), (1, 1, 0.2)], SCHEMA)
    assert evaluation.roc_auc(df).first()[0] is None
    assert evaluation.average_precision(df).first()[0] is None


def brute_auc(rows):
    pos = [s for a, _, s in rows if a == 3]
    neg = [s for a, _, s in rows if a != 3]
    tot = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return tot / (len(pos) * len(neg))


def brute_ap(rows):
    P = sum(1 for a, _, _ in rows if a == 3)
    ap, prev_r = 0.0, 0.0
    for s in sorted({s for _, _, s in rows}, reverse=True):
        sel = [a for a, _, x in rows if x >= s]
        tp = sum(1 for a in sel if a == 3)
        r = tp / P
        ap += (r - prev_r) * (tp / len(sel))
        prev_r = r
    return ap


def test_curve_metrics_match_brute_force_with_ties(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice([0, 1, 2, 3]), rnd.choice([0, 1, 2, 3]), rnd.choice([0.0, 0.1, 0.25, 0.5, 0.5, 0.9, 1.0]))
            for _ in range(400)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert evaluation.roc_auc(df).first()[0] == pytest.approx(brute_auc(rows))
    assert evaluation.average_precision(df).first()[0] == pytest.approx(brute_ap(rows))


def test_report_and_confusion(spark):
    rows = [(0, 0, 0.0), (0, 1, 0.0), (1, 1, 0.0), (2, 0, 0.0), (0, 0, 0.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    cm = {r.actual: (r.pred_0, r.pred_1, r.pred_2, r.pred_3) for r in evaluation.confusion_matrix(df).collect()}
    assert cm == {0: (2, 1, 0, 0), 1: (0, 1, 0, 0), 2: (1, 0, 0, 0), 3: (0, 0, 0, 0)}
    rep = {r.label: r for r in evaluation.classification_report(df).collect()}
    assert rep["0"].precision == pytest.approx(2 / 3) and rep["0"].recall == pytest.approx(2 / 3)
    assert rep["1"].precision == 0.5 and rep["1"].recall == 1.0
    assert rep["2"].f1 == 0 and rep["3"].support == 0 and rep["3"].precision == 0
    assert rep["accuracy"].f1 == pytest.approx(3 / 5) and rep["accuracy"].precision is None
    assert rep["accuracy"].support == 5
    f1s = [rep[k].f1 for k in "0123"]
    assert rep["macro avg"].f1 == pytest.approx(sum(f1s) / 4)
    sup = [rep[k].support for k in "0123"]
    assert rep["weighted avg"].f1 == pytest.approx(sum(f * s for f, s in zip(f1s, sup)) / 5)
