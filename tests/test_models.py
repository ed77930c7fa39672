import pytest
from pyspark.sql import functions as F

from regionrisk.operators import features


@pytest.fixture(scope="module")
def table(spark, sf01):
    from regionrisk.plans import jobs
    feats = jobs.model_features(spark, sf01)
    return feats.join(features.week_split(feats), features.KEYS).cache()


def test_week_split_orders_weeks(table):
    r = table.groupBy("split").agg(F.min("week").alias("lo"), F.max("week").alias("hi")).collect()
    s = {x.split: x for x in r}
    assert s["train"].hi < s["test"].lo


def test_week_split_rejects_few_weeks(spark, table):
    few = table.drop("split").where(F.col("week") >= table.select(F.max("week")).first()[0])
    with pytest.raises(Exception):
        features.week_split(few).collect()


def test_class_weights_example(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (3,)], "label int")
    got = {r.label: r.weight for r in features.class_weights(df).collect()}
    assert got == {0: pytest.approx(2 / 3), 3: pytest.approx(2.0)}


def test_position_split_counts(spark, sf01):
    from regionrisk.plans import jobs
    lab = jobs.merge_signals(spark, sf01).where(F.col("severity_band_next_week").isNotNull())
    sp = features.position_split(lab)
    n = lab.count()
    assert sp.where("split = 'train'").count() == int(0.8 * n)
    train_max = sp.where("split = 'train'").select(F.max(F.struct("country", "admin1", "week"))).first()[0]
    test_min = sp.where("split = 'test'").select(F.min(F.struct("country", "admin1", "week"))).first()[0]
    assert tuple(train_max) < tuple(test_min)
