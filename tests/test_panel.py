import datetime as dt

from pyspark.sql import functions as F

from regionrisk.operators import cleaning, panel

RAW = "week string, country string, admin1 string, event_type string, events string, fatalities string, " \
      "population_exposure string, centroid_latitude string, centroid_longitude string"


def d(s):
    return dt.date.fromisoformat(s)


def test_trailing_rows_not_calendar_weeks(spark):
    # One region with a gap (2025-01-18 missing), and a second region.
    rows = [
        ("2025-01-04", "A", "x", "t", "1", "1", "10", "1.0", "2.0"),
        ("2025-01-11", "A", "x", "t", "2", "0", "20", "", "NaN"),
        ("2025-01-11", "A", "x", "t", "2", "3", "5", "3.0", "4.0"),
        ("2025-01-25", "A", "x", "t", "4", "0.5", "5", None, None),
        ("2025-02-01", "A", "x", "t", "8", "7", "5", None, None),
        ("2025-02-08", "A", "x", "t", "16", "-1", "5", None, None),
        ("2025-02-15", "A", "x", "t", "1", "x", "5", None, None),
        ("2025-01-04", "B", "y", "t", "1", "2", "1", None, None),
        ("2025-01-04", None, "y", "t", "100", "100", "1", None, None),
    ]
    raw = spark.createDataFrame(rows, RAW)
    p = panel.region_week_features(cleaning.clean_conflict_rows(raw)).orderBy("country", "week").collect()
    a = [r for r in p if r.country == "A"]
    assert [r.week for r in a] == [d("2025-01-04"), d("2025-01-11"), d("2025-01-25"), d("2025-02-01"),
                                   d("2025-02-08"), d("2025-02-15")]
    assert [r.total_events for r in a] == [1, 4, 4, 8, 16, 1]
    assert [r.events_4w_sum for r in a] == [0, 1, 5, 9, 17, 32]
    assert [r.fatalities_next_week for r in a] == [3, 0.5, 7, -1, 0, None]
    assert [r.severity_label_next_week for r in a] == ["low", "high", "medium", "high", "none", None]
    assert a[1].population_exposure == 20 and a[1].centroid_latitude == 3.0
    assert len([r for r in p if r.country is None]) == 0
    assert [r.country for r in p].count("B") == 1


def test_rollup_conserves_totals_and_ignores_partitioning(spark, sf01):
    from regionrisk.plans import jobs
    clean = jobs.clean_conflict_rows(spark, sf01)
    keyed = clean.where(F.col("country").isNotNull() & F.col("admin1").isNotNull() & F.col("week").isNotNull())
    want = keyed.agg(F.sum("events"), F.sum("fatalities")).first()
    roll = panel.weekly_rollup(clean.repartition(13, "event_type"))
    got = roll.agg(F.sum("total_events"), F.sum("total_fatalities")).first()
    assert abs(got[0] - want[0]) < 1e-6 and abs(got[1] - want[1]) < 1e-6
    def rounded(df):
        return df.select(*[F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])

    # Sums of doubles may differ in the last bits with the order of addition.
    a = rounded(panel.region_week_features(clean))
    b = rounded(panel.region_week_features(clean.repartition(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_later_weeks_do_not_change_earlier_sums(spark, sf01):
    from regionrisk.plans import jobs
    clean = jobs.clean_conflict_rows(spark, sf01)
    cut = d("2025-06-07")
    full = panel.region_week_features(clean).where(F.col("week") <= cut).drop(
        "fatalities_next_week", "severity_label_next_week", "severity_band_next_week")
    part = panel.region_week_features(clean.where(F.col("week") <= cut)).drop(
        "fatalities_next_week", "severity_label_next_week", "severity_band_next_week")
    assert full.exceptAll(part).count() == 0


def test_last_n_weeks_and_index(spark):
    rows = [("A", "x", d("2025-01-04")), ("A", "x", d("2025-01-11")), ("B", "y", d("2025-01-25"))]
    df = spark.createDataFrame(rows, "country string, admin1 string, week date")
    idx = {r.week: r.week_index for r in panel.week_index(df).collect()}
    assert idx == {d("2025-01-04"): 1, d("2025-01-11"): 2, d("2025-01-25"): 3}
    assert panel.last_n_weeks(df, 2).count() == 2
    assert panel.last_n_weeks(df, 10).count() == 3
