import datetime as dt

import pytest

from regionrisk.sources import workbooks

LISTING = "folder string, name string, length bigint, modified_at timestamp, header array<string>"
T = dt.datetime(2026, 1, 1)
H = [" Week", "COUNTRY ", "admin1", "event_type", "events", "fatalities", "population_exposure",
     "centroid_latitude", "centroid_longitude", "extra"]


def test_latest_snapshot_rules(spark):
    rows = [
        ("raw", "R_aggregated_data_up_to-2025-12-27.xlsx", 1, T, H),
        ("raw", "R_aggregated_data_up_to-2026-01-03.xlsx", 1, T, [h for h in H if h != "fatalities"]),
        ("raw", "R_aggregated_data_up_to-latest.xlsx", 1, T, H),
        ("raw", "S_aggregated_data_up_to-2025-02-30.xlsx", 1, T, H),
        ("raw", "S_aggregated_data_up_to-latest.xlsx", 1, T, None),
        ("raw", "notes.xlsx", 1, T, ["Note"]),
        ("downloads", "Q_aggregated_data_up_to-2026-01-10.xlsx", 1, T, H),
    ]
    listing = spark.createDataFrame(rows, LISTING)
    chosen = {r.region: (r.name, r.snapshot_date) for r in workbooks.latest_snapshots(listing).collect()}
    assert chosen == {"R": ("R_aggregated_data_up_to-2026-01-03.xlsx", dt.date(2026, 1, 3)),
                      "S": ("S_aggregated_data_up_to-2025-02-30.xlsx", None)}
    check = {r.name: (list(r.missing_columns), r.usable)
             for r in workbooks.workbook_schema_check(listing, workbooks.latest_snapshots(listing)).collect()}
    assert check["R_aggregated_data_up_to-2026-01-03.xlsx"] == (["fatalities"], False)
    assert check["S_aggregated_data_up_to-2025-02-30.xlsx"] == ([], True)


def test_fallback_to_any_xlsx(spark):
    listing = spark.createDataFrame([("raw", "a.xlsx", 1, T, H), ("raw", "b.csv", 1, T, H)], LISTING)
    assert [(r.region, r.name) for r in workbooks.latest_snapshots(listing).collect()] == [("a", "a.xlsx")]


def test_sync_statuses(spark):
    n = "K_aggregated_data_up_to-2026-01-03.xlsx"
    m = "K_aggregated_data_up_to-2025-12-13.xlsx"
    rows = [("raw", n, 10, T, H), ("downloads", n, 10, T, H), ("staging", n, 12, T, H),
            ("downloads", m, 5, T, H), ("staging", m, 6, T, H), ("staging", n + ".part", 1, T, None),
            ("downloads", "x.csv", 1, T, None)]
    listing = spark.createDataFrame(rows, LISTING)
    got = {(r.folder, r.name): r.status for r in workbooks.sync_new_workbooks(listing).collect()}
    assert got == {("downloads", n): "skipped", ("staging", n): "new", ("downloads", m): "new", ("staging", m): "new"}
    after = workbooks.apply_sync(listing, workbooks.sync_new_workbooks(listing))
    raw = {r.name: r.length for r in after.where("folder = 'raw'").collect()}
    assert raw == {n: 12, m: 6}


def test_ingest_fails_without_usable_file(spark):
    listing = spark.createDataFrame([("raw", "R_aggregated_data_up_to-2026-01-03.xlsx", 1, T, ["week"])], LISTING)
    rows = spark.createDataFrame([], "source_file string, week string, country string, admin1 string, "
                                     "event_type string, events string, fatalities string, population_exposure string, "
                                     "centroid_latitude string, centroid_longitude string")
    with pytest.raises(ValueError):
        workbooks.ingest_latest_workbooks(rows, listing)
