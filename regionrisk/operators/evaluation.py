"""Hold-out evaluation of severity predictions.

Inputs are scored rows with an ``actual`` band, a ``predicted`` band (0..3) and
a high-risk ``score``.  Per-class figures come from one aggregate pass with
conditional counts; curve metrics aggregate to distinct scores first and use
distributed running sums, so no step gathers rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionrisk.functions.ordered import running_sums

CLASSES = [0, 1, 2, 3]
HIGH = 3
THRESHOLDS = [0.3, 0.4, 0.5]


def _ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def _f1(p, r):
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))


def confusion_matrix(scored: DataFrame, classes=tuple(CLASSES)) -> DataFrame:
    """Dense confusion counts: one row per actual class, one column per predicted class."""
    spark = scored.sparkSession
    aggs = [F.count_if(F.col("predicted") == k).alias(f"pred_{k}") for k in classes]
    counts = scored.groupBy(F.col("actual").cast("int").alias("actual")).agg(*aggs)
    labels = spark.createDataFrame([(int(k),) for k in classes], "actual INT")
    return labels.join(counts, "actual", "left").select(
        "actual", *[F.coalesce(F.col(f"pred_{k}"), F.lit(0)).cast("bigint").alias(f"pred_{k}") for k in classes]
    ).orderBy("actual")


def classification_report(scored: DataFrame, classes=tuple(CLASSES)) -> DataFrame:
    """Precision, recall, F1 and support per class, plus accuracy, macro and weighted averages."""
    a, p = F.col("actual"), F.col("predicted")
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(a == p).alias("right")]
    for k in classes:
        aggs += [
            F.count_if((a == k) & (p == k)).alias(f"tp{k}"),
            F.count_if((a != k) & (p == k)).alias(f"fp{k}"),
            F.count_if((a == k) & (p != k)).alias(f"fn{k}"),
        ]
    one = scored.agg(*aggs)
    per = []
    for k in classes:
        tp, fp, fn = F.col(f"tp{k}"), F.col(f"fp{k}"), F.col(f"fn{k}")
        prec, rec = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
        per.append((str(k), prec, rec, _f1(prec, rec), (tp + fn)))
    n = F.col("n")
    rows = [F.struct(F.lit(lbl).alias("label"), pr.alias("precision"), rc.alias("recall"), f1.alias("f1"),
                     sup.cast("bigint").alias("support")) for lbl, pr, rc, f1, sup in per]
    K = len(classes)
    macro = [sum(x[i] for x in per) / K for i in (1, 2, 3)]
    weighted = [_ratio(sum(x[i] * x[4] for x in per), n) for i in (1, 2, 3)]
    null = F.lit(None).cast("double")
    rows.append(F.struct(F.lit("accuracy").alias("label"), null.alias("precision"), null.alias("recall"),
                         _ratio(F.col("right"), n).alias("f1"), n.cast("bigint").alias("support")))
    rows.append(F.struct(F.lit("macro avg").alias("label"), macro[0].alias("precision"), macro[1].alias("recall"),
                         macro[2].alias("f1"), n.cast("bigint").alias("support")))
    rows.append(F.struct(F.lit("weighted avg").alias("label"), weighted[0].alias("precision"),
                         weighted[1].alias("recall"), weighted[2].alias("f1"), n.cast("bigint").alias("support")))
    return one.select(F.inline(F.array(*rows)))


def threshold_sweep(scored: DataFrame, thresholds=tuple(THRESHOLDS), positive: int = HIGH) -> DataFrame:
    """Detection quality of ``score >= t`` for the high class at each threshold."""
    pos = F.col("actual") == positive
    aggs = [F.count_if(pos).alias("positives")]
    for i, t in enumerate(thresholds):
        hit = F.col("score") >= F.lit(float(t))
        aggs += [F.count_if(hit & pos).alias(f"tp{i}"), F.count_if(hit & ~pos).alias(f"fp{i}"),
                 F.count_if(~hit & pos).alias(f"fn{i}")]
    one = scored.agg(*aggs)
    rows = []
    for i, t in enumerate(thresholds):
        tp, fp, fn = F.col(f"tp{i}"), F.col(f"fp{i}"), F.col(f"fn{i}")
        prec, rec = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
        rows.append(F.struct(
            F.lit(float(t)).alias("threshold"), tp.cast("bigint").alias("tp"), fp.cast("bigint").alias("fp"),
            fn.cast("bigint").alias("fn"), F.col("positives").cast("bigint").alias("positives"),
            prec.alias("precision"), rec.alias("recall"), _f1(prec, rec).alias("f1"),
        ))
    return one.select(F.inline(F.array(*rows)))


def _score_table(scored: DataFrame, positive: int) -> DataFrame:
    pos = F.col("actual") == positive
    return scored.groupBy(F.col("score").cast("double").alias("score")).agg(
        F.count_if(pos).alias("pos"), F.count_if(~pos).alias("neg")
    )


def roc_auc(scored: DataFrame, positive: int = HIGH) -> DataFrame:
    """P(random positive outscores random negative), ties worth one half; null if a class is absent."""
    tab = running_sums(_score_table(scored, positive), ["score"], ["neg"])
    agg = tab.agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum(F.col("pos") * ((F.col("cum_neg") - F.col("neg")) + 0.5 * F.col("neg"))).alias("U"),
    )
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("U") / (F.col("P") * F.col("N")))
    return agg.select(auc.cast("double").alias("roc_auc"))


def average_precision(scored: DataFrame, positive: int = HIGH) -> DataFrame:
    """Step-wise average precision over distinct scores, descending; null without positives."""
    tab = running_sums(_score_table(scored, positive), ["score"], ["pos", "neg"], descending=True)
    prec = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    agg = tab.agg(F.sum("pos").alias("P"), F.sum(F.col("pos") * prec).alias("S"))
    return agg.select(F.when(F.col("P") > 0, F.col("S") / F.col("P")).cast("double").alias("average_precision"))
