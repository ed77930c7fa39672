import datetime as dt

from regionrisk.operators import dashboard, maps

ROWS = "country string, admin1 string, week date, severity string, lat double, lon double"
W1, W2 = dt.date(2025, 12, 27), dt.date(2026, 1, 3)


def rows(spark):
    return spark.createDataFrame([
        ("VELMORA", "NORTH", W2, "low", 1.0, 1.0), ("VELMORA", "SOUTH", W2, None, 2.0, 2.0),
        ("ORU", "EAST", W2, "high", 3.0, 3.0), ("ORU", "WEST", W2, "none", 4.0, 4.0),
        ("ORU", "WEST", W1, "high", 4.0, 4.0),
    ], ROWS)


def test_stats_and_top_risks(spark):
    view = dashboard.dashboard_view(rows(spark))
    s = dashboard.dashboard_stats(view).first()
    assert (s.week_label, s.regions, s.high, s.at_risk) == ("Jan 03", 4, 1, 2)
    top = [(r.position, r.severity) for r in dashboard.top_risks(view).collect()]
    assert top == [(1, "high"), (2, "low"), (3, "none"), (4, None)]
    zoom = dashboard.region_lookup(view, dashboard.top_risks(view).where("position = 1")).collect()
    assert [(z.lat, z.lon) for z in zoom] == [(3.0, 3.0)]


def test_view_filters(spark):
    r = rows(spark)
    assert dashboard.dashboard_view(r, week_idx=1).count() == 1
    assert dashboard.dashboard_view(r, search=" vel ").count() == 2
    assert dashboard.dashboard_view(r, search="^(EA|WE)").count() == 2
    assert dashboard.dashboard_view(r, only_high=True).count() == 1


def test_markers(spark):
    m = {(x.admin1): x for x in dashboard.dashboard_markers(dashboard.dashboard_view(rows(spark))).collect()}
    assert (m["EAST"].color, m["EAST"].radius) == ("#ef4444", 10)
    assert (m["SOUTH"].color, m["SOUTH"].radius) == ("#52525b", 4)
    assert m["SOUTH"].popup == "<b>VELMORA</b><br>SOUTH<br><b>Risk:</b> NA"
    assert m["NORTH"].region_id == "VELMORA|NORTH"


def test_dashboard_rows_keys(spark):
    report = spark.createDataFrame([(" velmora\t", "north ", W2, " High ", 1.0, 2.0), ("oru", "x", W2, None, None, 1.0)],
                                   "country string, admin1 string, week date, severity_label_next_week string, "
                                   "lat double, lon double")
    got = dashboard.dashboard_rows(report).collect()
    assert [(g.country, g.admin1, g.severity) for g in got] == [("VELMORA", "NORTH", "high")]


def test_forecast_markers_and_layers(spark):
    fc = spark.createDataFrame([("A", "a", W2, "High", 0.35), ("B", "b", W2, "medium", 1.7), ("C", "c", W2, "none", -0.2),
                                ("D", "d", W2, "low", None), ("E", "e", W2, "high", 0.5)],
                               "country string, admin1 string, week date, label string, confidence double")
    cents = spark.createDataFrame([("A", "a", 1.0, 1.0), ("B", "b", 2.0, 2.0), ("C", "c", 3.0, 3.0), ("D", "d", 4.0, 4.0),
                                   ("E", "e", None, 5.0)], "country string, admin1 string, lat double, lon double")
    m = {x.country: x for x in maps.forecast_markers(fc, cents).collect()}
    assert set(m) == {"A", "B", "C", "D"}
    assert (m["A"].label, m["A"].color, m["A"].radius) == ("high", "red", 7.5)
    assert m["A"].popup.endswith("Confidence: 0.35") and m["B"].popup.endswith("Confidence: 1")
    assert m["C"].popup.endswith("Confidence: 0") and m["C"].color == "gray"
    assert m["D"].confidence is None and m["D"].radius is None and m["D"].color == "yellow"
    assert "Input week: 2026-01-03" in m["A"].popup
    layers = maps.risk_layers(maps.forecast_markers(fc, cents))
    got = sorted((x.layer, x.country) for x in layers.collect())
    assert got == sorted([("All", c) for c in "ABCD"] + [("Medium + High", "A"), ("Medium + High", "B"),
                                                         ("High only", "A")])
