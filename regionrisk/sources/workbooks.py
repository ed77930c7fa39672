"""Regional workbook snapshots: change detection, newest-snapshot choice, header checks, ingest.

Each source region ships dated snapshots named
``<Region>_aggregated_data_up_to-YYYY-MM-DD.xlsx``.  A listing table describes the
files of several folders (folder, name, length, modified_at, header) and a rows
table holds the decoded sheet rows of every snapshot, tagged with ``source_file``.
File choice happens on the small listing; the large rows table is only touched by
one semi join, so at scale the scan reads nothing but the chosen snapshots
(``write_by_workbook`` lays the rows out so that dynamic pruning skips the others).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionrisk.functions.cells import parse_week, strip

log = logging.getLogger(__name__)

# File-name glob '*_aggregated_data_up_to-*.xlsx' as a regular expression.
SNAPSHOT_NAME_RE = r"^.*_aggregated_data_up_to-.*\.xlsx$"
XLSX_NAME_RE = r"^.*\.xlsx$"
REGION_SEPARATOR = "_aggregated_data_up_to-"

# Columns every workbook must provide, in this order.
REQUIRED_COLUMNS = [
    "week", "country", "admin1", "event_type", "events", "fatalities",
    "population_exposure", "centroid_latitude", "centroid_longitude",
]


def sync_new_workbooks(listing: DataFrame, source_folders=("downloads", "staging"), target_folder: str = "raw") -> DataFrame:
    """Decide which downloaded snapshots must be copied into the raw folder.

    Candidates are snapshot-named files of the source folders, processed in
    (folder, name) order.  A candidate is 'skipped' when its (name, length) is
    known (present in the raw folder and not yet replaced) or was copied earlier
    in the run; otherwise it is 'new' and replaces the raw entry of that name.

    Per name this reduces to: nothing is copied until the first candidate whose
    length differs from the raw one; from there on, the first candidate of each
    distinct length is copied.  Groups are per file name, so the work is a
    window over a handful of rows per name.
    """
    # Rows equal in (folder, name) are copies of one file entry.
    files = listing.dropDuplicates(["folder", "name"])
    raw = files.where(F.col("folder") == target_folder).select(
        F.col("name"), F.col("length").alias("raw_length")
    )
    cands = files.where(
        F.col("folder").isin(list(source_folders)) & F.col("name").rlike(SNAPSHOT_NAME_RE)
    ).select("folder", "name", "length")
    c = cands.join(raw, "name", "left")
    by_name = Window.partitionBy("name").orderBy("folder")
    c = c.withColumn("pos", F.row_number().over(by_name))
    differs = F.col("raw_length").isNull() | (F.col("length") != F.col("raw_length"))
    c = c.withColumn(
        "first_copy",
        F.min(F.when(differs, F.col("pos"))).over(Window.partitionBy("name")),
    )
    after = F.col("first_copy").isNotNull() & (F.col("pos") >= F.col("first_copy"))
    first_of_length = F.row_number().over(
        Window.partitionBy("name", "length", after).orderBy("pos")
    )
    c = c.withColumn("after", after).withColumn("nth", first_of_length)
    status = F.when(F.col("after") & (F.col("nth") == 1), F.lit("new")).otherwise(F.lit("skipped"))
    return c.select("folder", "name", "length", status.alias("status"))


def sync_counts(sync: DataFrame) -> DataFrame:
    """One row of counts: new, skipped and seen (all candidates)."""
    return sync.agg(
        F.count_if(F.col("status") == "new").alias("new"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
        F.count(F.lit(1)).alias("seen"),
    )


def apply_sync(listing: DataFrame, sync: DataFrame, target_folder: str = "raw") -> DataFrame:
    """The listing after copying: each name's last 'new' candidate becomes its raw entry."""
    copied = sync.where(F.col("status") == "new")
    last = copied.groupBy("name").agg(F.max_by(F.struct("folder", "length"), "folder").alias("c"))
    src = listing.dropDuplicates(["folder", "name"]).join(copied.select("folder", "name"), ["folder", "name"], "left_semi")
    src = src.join(last.select("name", F.col("c.folder").alias("folder")), ["folder", "name"], "left_semi")
    new_raw = src.withColumn("folder", F.lit(target_folder))
    kept = listing.join(
        last.select("name").withColumn("folder", F.lit(target_folder)), ["folder", "name"], "left_anti"
    )
    return kept.unionByName(new_raw.select(*listing.columns))


def _snapshot_date(name: str):
    dated = F.regexp_extract(name, r"up_to-([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.when(dated != "", F.try_to_date(dated, "yyyy-MM-dd"))


def dated_snapshots(listing: DataFrame, folder: str = "raw") -> DataFrame:
    """(region, name, snapshot_date) of every snapshot-named file of ``folder`` with a real date in its name."""
    files = listing.where((F.col("folder") == folder) & F.col("name").rlike(SNAPSHOT_NAME_RE)).select("name").distinct()
    return files.select(F.substring_index("name", REGION_SEPARATOR, 1).alias("region"), "name",
                        _snapshot_date("name").alias("snapshot_date")).where(F.col("snapshot_date").isNotNull())


def latest_snapshots(listing: DataFrame, folder: str = "raw") -> DataFrame:
    """The newest snapshot of each source region in ``folder``.

    Region is the text before '_aggregated_data_up_to-'; the snapshot date is the
    first 'up_to-YYYY-MM-DD' in the name when it is a real calendar date.
    Undated files rank below dated ones; ties go to the smallest name.  Only when
    no name fits the snapshot pattern is every '.xlsx' file a candidate, keyed by
    its stem.
    """
    files = listing.where(F.col("folder") == folder).select("name").distinct()
    has_snapshots = files.where(F.col("name").rlike(SNAPSHOT_NAME_RE)).exists()
    is_snapshot = F.col("name").rlike(SNAPSHOT_NAME_RE)
    cands = files.where(F.when(has_snapshots, is_snapshot).otherwise(F.col("name").rlike(XLSX_NAME_RE)))
    region = F.when(is_snapshot, F.substring_index("name", REGION_SEPARATOR, 1)).otherwise(
        F.regexp_replace("name", r"\.xlsx$", "")
    )
    cands = cands.select(region.alias("region"), "name", _snapshot_date("name").alias("snapshot_date"))
    w = Window.partitionBy("region").orderBy(
        F.col("snapshot_date").desc_nulls_last(), F.col("name").asc()
    )
    return (
        cands.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select("region", "name", "snapshot_date")
    )


def workbook_schema_check(listing: DataFrame, chosen: DataFrame, folder: str = "raw",
                          required=tuple(REQUIRED_COLUMNS)) -> DataFrame:
    """Check each chosen file's header against the required columns.

    Header cells are stripped and lower-cased; extra columns are ignored.  A null
    header misses every required column.
    """
    headers = listing.where(F.col("folder") == folder).select("name", "header").dropDuplicates(["name"])
    req = F.array(*[F.lit(c) for c in required])
    norm = F.filter(F.transform("header", lambda h: F.lower(strip(h))), lambda h: h.isNotNull())
    missing = F.when(
        F.col("header").isNull(), req
    ).otherwise(F.filter(req, lambda r: ~F.array_contains(norm, r)))
    return chosen.select("name").join(headers, "name", "left").select(
        "name", missing.alias("missing_columns"), (F.size(missing) == 0).alias("usable")
    )


def report_skipped(check: DataFrame) -> list[tuple[str, list[str]]]:
    """Log every unusable chosen file with its missing columns and return them.

    The check table has one row per source region, so this reads a few rows of
    file metadata, never data rows.
    """
    rows = [(r["name"], list(r["missing_columns"])) for r in check.where(~F.col("usable")).collect()]
    for name, missing in rows:
        log.warning("skipping workbook %s: missing columns %s", name, ", ".join(missing))
    return rows


def usable_snapshots(listing: DataFrame, folder: str = "raw") -> DataFrame:
    """(source_file): each region's newest snapshot, where its header is complete."""
    check = workbook_schema_check(listing, latest_snapshots(listing, folder), folder)
    return check.where("usable").select(F.col("name").alias("source_file"))


def write_by_workbook(rows: DataFrame, path: str, files: int = 16) -> None:
    """Write decoded rows to a new table with a folder for each workbook, of up to ``files`` files.

    A job that reads the newest snapshots then skips the folders of all others.
    """
    spread = F.pmod(F.xxhash64("week", "country", "admin1"), F.lit(files))
    rows.repartition("source_file", spread).write.mode("errorifexists").partitionBy("source_file").parquet(path)


def latest_usable_rows(rows: DataFrame, listing: DataFrame, folder: str = "raw") -> DataFrame:
    """Rows of each region's newest snapshot as they are, where its header is complete."""
    return rows.join(usable_snapshots(listing, folder), "source_file", "left_semi")


def ingest_latest_workbooks(rows: DataFrame, listing: DataFrame, folder: str = "raw") -> DataFrame:
    """Rows of each region's newest usable snapshot, with ``week`` parsed to a DATE.

    A region whose newest snapshot is unusable is dropped (older snapshots never
    stand in).  Rows whose week does not parse are dropped; every other cell is
    passed through unchanged.  The job fails when no file is usable.
    """
    chosen = latest_snapshots(listing, folder)
    check = workbook_schema_check(listing, chosen, folder)
    usable = check.where(F.col("usable")).select(F.col("name").alias("source_file"))
    # The listing is file metadata (a few rows per region), so this check is cheap.
    if usable.isEmpty():
        raise ValueError("no usable workbook: every newest snapshot lacks a required column")
    picked = rows.join(usable, "source_file", "left_semi")
    week = parse_week(F.col("week"))
    others = [c for c in REQUIRED_COLUMNS if c != "week"]
    return picked.select(
        "source_file", week.alias("week"), *[F.col(c).cast("string") for c in others]
    ).where(F.col("week").isNotNull())


# Reference statement of the snapshot choice and header check in DuckDB SQL,
# over the listing registered as ``workbook_files``.
_WS_CLASS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

LATEST_SNAPSHOTS_SQL = r"""
WITH raw AS (SELECT name FROM workbook_files WHERE folder = 'raw'),
flag AS (SELECT count(*) FILTER (WHERE regexp_full_match(name, '.*_aggregated_data_up_to-.*\.xlsx')) > 0 AS has FROM raw),
cands AS (
  SELECT CASE WHEN regexp_full_match(name, '.*_aggregated_data_up_to-.*\.xlsx')
              THEN name[1:strpos(name, '_aggregated_data_up_to-') - 1]
              ELSE regexp_replace(name, '\.xlsx$', '') END AS region,
         name,
         try_strptime(regexp_extract(name, 'up_to-([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d')::DATE AS snapshot_date
  FROM raw, flag
  WHERE CASE WHEN flag.has THEN regexp_full_match(name, '.*_aggregated_data_up_to-.*\.xlsx')
             ELSE regexp_full_match(name, '.*\.xlsx') END
)
SELECT region, name, snapshot_date FROM (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY snapshot_date DESC NULLS LAST, name) AS r FROM cands
) WHERE r = 1
"""

WORKBOOK_SCHEMA_CHECK_SQL = r"""
WITH chosen AS (""" + LATEST_SNAPSHOTS_SQL + r"""),
req AS (SELECT ['week','country','admin1','event_type','events','fatalities','population_exposure','centroid_latitude','centroid_longitude'] AS cols),
h AS (
  SELECT c.name, w.header,
         list_transform(w.header, lambda x: lower(regexp_replace(x, '^""" + _WS_CLASS + r"""+|""" + _WS_CLASS + r"""+$', '', 'g'))) AS norm
  FROM chosen c LEFT JOIN (SELECT * FROM workbook_files WHERE folder = 'raw') w USING (name)
)
SELECT name,
       CASE WHEN header IS NULL THEN req.cols ELSE list_filter(req.cols, lambda r: NOT list_contains(norm, r)) END AS missing_columns,
       len(CASE WHEN header IS NULL THEN req.cols ELSE list_filter(req.cols, lambda r: NOT list_contains(norm, r)) END) = 0 AS usable
FROM h, req
"""

INGEST_LATEST_WORKBOOKS_SQL = r"""
WITH chk AS (""" + WORKBOOK_SCHEMA_CHECK_SQL + r"""),
rows AS (
  SELECT r.*, regexp_replace(r.week, '^""" + _WS_CLASS + r"""+|""" + _WS_CLASS + r"""+$', '', 'g') AS wk
  FROM conflict_rows r WHERE source_file IN (SELECT name FROM chk WHERE usable)
)
SELECT source_file,
       CASE WHEN regexp_full_match(wk, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
            THEN try_strptime(wk[1:10], '%Y-%m-%d')::DATE END AS week,
       country, admin1, event_type, events, fatalities, population_exposure, centroid_latitude, centroid_longitude
FROM rows
WHERE CASE WHEN regexp_full_match(wk, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
           THEN try_strptime(wk[1:10], '%Y-%m-%d')::DATE END IS NOT NULL
"""

SYNC_NEW_WORKBOOKS_SQL = r"""
WITH raw AS (SELECT name, length AS raw_length FROM workbook_files WHERE folder = 'raw'),
c AS (
  SELECT w.folder, w.name, w.length, raw.raw_length,
         row_number() OVER (PARTITION BY w.name ORDER BY w.folder) AS pos
  FROM workbook_files w LEFT JOIN raw USING (name)
  WHERE w.folder IN ('downloads', 'staging') AND regexp_full_match(w.name, '.*_aggregated_data_up_to-.*\.xlsx')
),
f AS (
  SELECT *, min(CASE WHEN raw_length IS NULL OR length <> raw_length THEN pos END) OVER (PARTITION BY name) AS first_copy FROM c
),
g AS (
  SELECT *, coalesce(pos >= first_copy, false) AS after FROM f
)
SELECT folder, name, length,
       CASE WHEN after AND row_number() OVER (PARTITION BY name, length, after ORDER BY pos) = 1 THEN 'new' ELSE 'skipped' END AS status
FROM g
"""


def conform_columns(df: DataFrame, required=tuple(REQUIRED_COLUMNS), on_missing: str = "raise") -> DataFrame | None:
    """Strip and lower-case the column names, then project ``required`` in order.

    ``on_missing='raise'`` names the missing columns in the error; ``'skip'``
    returns None so the caller can leave the source out; ``'null'`` adds them as
    null text columns.
    """
    renamed = df.toDF(*[c.strip().lower() for c in df.columns])
    missing = [c for c in required if c not in renamed.columns]
    if missing:
        if on_missing == "skip":
            return None
        if on_missing == "raise":
            raise ValueError(f"missing required columns: {', '.join(missing)}")
        for c in missing:
            renamed = renamed.withColumn(c, F.lit(None).cast("string"))
    return renamed.select(*required)


def union_sources(frames: list[DataFrame], required=tuple(REQUIRED_COLUMNS)) -> DataFrame:
    """UNION ALL by column name of the sources that have every required column, week parsed.

    Sources lacking a column are left out; with none left the call fails.
    """
    kept = [f for f in (conform_columns(x, required, "skip") for x in frames) if f is not None]
    if not kept:
        raise ValueError("no source has all required columns")
    out = kept[0]
    for f in kept[1:]:
        out = out.unionByName(f)
    if "week" in out.columns:
        out = out.withColumn("week", parse_week(F.col("week"))).where(F.col("week").isNotNull())
    return out
