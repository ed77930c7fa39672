import datetime as dt
import glob
import json

from pyspark.sql import functions as F

from regionrisk.operators import signals
from regionrisk.sources.tables import read_csv
from regionrisk.sources.writers import write_csv, write_jsonl, write_parquet


def test_merge_keeps_panel_rows_and_columns(spark, sf01):
    from regionrisk.plans import jobs
    panel = jobs.region_week_features(spark, sf01)
    latest = jobs.signals_latest(spark, sf01)
    merged = jobs.merge_signals(spark, sf01)
    kept = panel.join(latest.select("week").distinct(), "week", "left_semi")
    assert merged.count() == kept.count()
    assert merged.select("total_events", "week").exceptAll(kept.select("total_events", "week")).count() == 0


def test_merge_fails_on_repeated_signal_key(spark):
    panel = spark.createDataFrame([("A", "a", dt.date(2025, 1, 4))], "country string, admin1 string, week date")
    sig = spark.createDataFrame([("A", dt.date(2025, 1, 4), 1, 1, 1), ("A", dt.date(2025, 1, 4), 2, 2, 2)],
                                "country string, week date, gdelt_violence_count_30d bigint, "
                                "gdelt_protest_count_30d bigint, gdelt_rebellion_count_30d bigint")
    renames = spark.createDataFrame([], "from_name string, to_name string")
    try:
        signals.merge_signals(panel, sig, renames).collect()
        raise AssertionError("expected a failure")
    except Exception as e:
        assert "repeat" in str(e)


def test_writers_round_trip(spark, tmp_dir):
    df = spark.createDataFrame([("Mörova", dt.date(2026, 1, 3), float("nan"), None), ("B", dt.date(2026, 1, 3), 1.5, 2)],
                               "country string, week date, x double, n bigint")
    write_parquet(df, f"{tmp_dir}/p")
    back = spark.read.parquet(f"{tmp_dir}/p")
    assert dict(back.dtypes)["week"] == "date" and back.count() == 2
    write_jsonl(df, f"{tmp_dir}/j")
    lines = [json.loads(x) for f in sorted(glob.glob(f"{tmp_dir}/j/part-*")) for x in open(f, encoding="utf-8")]
    by = {r["country"]: r for r in lines}
    assert by["Mörova"] == {"country": "Mörova", "week": "2026-01-03", "x": None, "n": None}
    raw = "".join(open(f, encoding="utf-8").read() for f in glob.glob(f"{tmp_dir}/j/part-*"))
    assert "Mörova" in raw
    write_csv(df.drop("x"), f"{tmp_dir}/c")
    c = read_csv(spark, f"{tmp_dir}/c")
    assert c.count() == 2 and c.where(F.col("n").isNull()).count() == 1
