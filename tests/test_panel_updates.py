import datetime as dt

from pyspark.sql import functions as F

from regionrisk.operators import panel_updates, region_names
from regionrisk.operators.panel import PANEL_COLUMNS
from regionrisk.sources import workbooks


def name(region, day):
    return f"{region}_aggregated_data_up_to-2025-{day}.xlsx"


def listing_and_rows(spark):
    """Invented workbooks: a newer one revises a country that two source regions share; an older one arrives late."""
    header = workbooks.REQUIRED_COLUMNS
    files = [("raw", name("East", "02-01"), 1), ("raw", name("West", "02-01"), 1), ("raw", name("South", "02-01"), 1),
             ("downloads", name("East", "02-08"), 2), ("downloads", name("West", "01-25"), 2), ("downloads", name("South", "02-01"), 1)]
    listing = spark.createDataFrame([(f, n, s, dt.datetime(2025, 2, 9), header) for f, n, s in files],
                                    "folder string, name string, length bigint, modified_at timestamp, header array<string>")
    weeks = ["2025-01-04", "2025-01-11", "2025-01-25", "2025-02-01", "2025-02-08"]
    rows = []
    for n, last, events in ((name("East", "02-01"), 4, 1), (name("East", "02-08"), 5, 1), (name("West", "02-01"), 4, 2), (name("West", "01-25"), 3, 9), (name("South", "02-01"), 4, 3)):
        places = {"E": [("A", "a"), ("A", "b")], "W": [("A", "a"), ("B", "b")], "S": [("C", "c")]}[n[0]]
        for country, admin1 in places:
            for i, week in enumerate(weeks[:last]):
                revised = 5 if "02-08" in n and admin1 == "a" and i == 1 else 0
                rows.append((n, week, country, admin1, "x", str(events), str(i * 3 + revised), "10", "1.5", None))
    rows.append((name("East", "02-01"), "2025-01-04", "A", "gone", "x", "1", "1", "1", None, None))
    return listing, spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ["source_file", *header]))


def test_updated_panel_equals_a_full_rebuild(spark, tmp_dir):
    listing, rows = listing_and_rows(spark)
    before = panel_updates.panel_of(rows, listing)
    panel_updates.store_regions(before, before.select("country", "admin1").distinct(), tmp_dir)
    after = workbooks.apply_sync(listing, workbooks.sync_new_workbooks(listing))
    changes = {(r.country, r.admin1, r.week.isoformat()): r.change for r in panel_updates.update_panel(rows, listing, after, tmp_dir).collect()}
    rebuilt = panel_updates.panel_of(rows, after)
    stored = panel_updates.stored_panel(spark, tmp_dir)
    assert sorted(map(str, stored.collect())) == sorted(map(str, rebuilt.collect())) and stored.columns == PANEL_COLUMNS
    both = [{(r.country, r.admin1, r.week.isoformat()): str(r) for r in p.collect()} for p in (before, rebuilt)]
    want = {k: "added" if k not in both[0] else "removed" if k not in both[1] else "changed" for k in {**both[0], **both[1]} if both[0].get(k) != both[1].get(k)}
    assert changes == want and set(want.values()) == {"added", "removed", "changed"}
    # Only regions of the new workbook and of the one it replaces are written again.
    last = spark.read.parquet(f"{tmp_dir}/regions").where("batch = 1")
    assert {(r.country, r.admin1) for r in last.collect()} == {("A", "a"), ("A", "b"), ("A", "gone")}
    assert panel_updates.update_panel(rows, after, after, tmp_dir).isEmpty()


def test_rows_by_workbook_skip_older_snapshots(spark, tmp_dir):
    listing, rows = listing_and_rows(spark)
    workbooks.write_by_workbook(rows, f"{tmp_dir}/rows")
    listing.write.parquet(f"{tmp_dir}/listing")
    stored = spark.read.parquet(f"{tmp_dir}/rows")
    found = workbooks.latest_usable_rows(stored, spark.read.parquet(f"{tmp_dir}/listing"))
    assert "dynamicpruning" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, found.select(*rows.columns).collect())) == sorted(map(str, workbooks.latest_usable_rows(rows, listing).select(*rows.columns).collect()))


def test_split_spellings_and_the_labels_they_spoil(spark):
    day = lambda i: dt.date(2025, 1, 4) + dt.timedelta(7 * i)
    # Region "A, north" is spelled in two ways; its second spelling has every other week.
    rows = [("A", "North", day(0), 0.0, "high"), ("A", "North", day(2), 30.0, None), ("A", "north ", day(1), 3.0, None),
            ("A", "Nörth", day(0), 1.0, None), ("B", "south", day(0), 1.0, None)]
    panel = spark.createDataFrame(rows, "country string, admin1 string, week date, total_fatalities double, severity_label_next_week string")
    found = region_names.reconciled_spellings(panel).orderBy(F.desc("weeks")).collect()
    assert [tuple(r) for r in found] == [("A", "North", "A", "North", 2, 1), ("A", "north ", "A", "North", 1, 1)]
