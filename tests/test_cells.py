from pyspark.sql import functions as F

from regionrisk.functions import cells
from regionrisk.functions.severity import band_to_label, label_to_band, severity_label


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_strip_and_na_tokens(spark):
    df = one_col(spark, ["  Velmora\t", " Oru ", "nan", " NA ", None, "", "Na", "a  b"])
    got = [r[0] for r in df.select(cells.clean_key(F.col("v"))).collect()]
    assert got == ["Velmora", "Oru", None, None, None, None, "Na", "a  b"]


def test_collapse(spark):
    df = one_col(spark, ["a  b", "  x\t\ty  ", "p  q"])
    assert [r[0] for r in df.select(cells.collapse(F.col("v"))).collect()] == ["a b", "x y", "p q"]


def test_decimal_reading(spark):
    vals = ["3", "3.0", "x", "n/a", "--", "NaN", "unknown", "", "0.5", "-1", "12,000", "1e3", None, "inf", " 7 "]
    df = one_col(spark, vals)
    got = [r[0] for r in df.select(cells.decimal_or_zero(F.col("v"))).collect()]
    assert got == [3.0, 3.0, 0, 0, 0, 0, 0, 0, 0.5, -1.0, 0, 1000.0, 0, 0, 7.0]
    nul = [r[0] for r in df.select(cells.decimal_or_null(F.col("v"))).collect()]
    assert nul[2] is None and nul[0] == 3.0


def test_whole_counts(spark):
    df = one_col(spark, ["12", "12.0", "err", "NaN", "", None, " 4 "])
    assert [r[0] for r in df.select(cells.whole_or_zero(F.col("v"))).collect()] == [12, 12, 0, 0, 0, 0, 4]


def test_parse_week(spark):
    import datetime as dt
    vals = ["2025-12-27", "2025-12-27 00:00:00", "2025-12-27T00:00:00", "2025-12-26", "soon", "TBD",
            "2025-13-45", "", None, " 2025-12-27 ", "2025-02-30"]
    got = [r[0] for r in one_col(spark, vals).select(cells.parse_week(F.col("v"))).collect()]
    d = dt.date(2025, 12, 27)
    assert got == [d, d, d, dt.date(2025, 12, 26), None, None, None, None, None, d, None]


def test_severity_rule(spark):
    vals = [None, 0.0, 1.0, 5.0, 5.5, 6.0, 20.0, 20.5, 21.0, 0.5, -1.0]
    df = one_col(spark, vals, "double").select(severity_label(F.col("v")).alias("l"))
    labels = [r[0] for r in df.collect()]
    assert labels == [None, "none", "low", "low", "high", "medium", "medium", "high", "high", "high", "high"]
    bands = [r[0] for r in df.select(label_to_band(F.col("l"))).collect()]
    assert bands == [None, 0, 1, 1, 3, 2, 2, 3, 3, 3, 3]
    back = spark.createDataFrame([(0,), (3,), (7,)], "b int").select(band_to_label(F.col("b"))).collect()
    assert [r[0] for r in back] == ["none", "high", "7"]
