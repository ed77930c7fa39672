"""Scanning workbook files: a listing with headers, and the rows of chosen files.

Workbooks are read with Spark's ``binaryFile`` source and decoded inside
``mapInArrow`` tasks, one file per task, with the standard library's zip and
XML readers: the first sheet, first row as header, shared and inline strings,
numbers as written and serial dates for the ``week`` column.  File choice
(``workbooks.latest_snapshots``) runs on the listing before any content is
decoded, so only the chosen files are read in full.
"""

from __future__ import annotations

import datetime as _dt
import io
import re
import zipfile
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionrisk.functions.cells import WHITESPACE
from regionrisk.sources.workbooks import REQUIRED_COLUMNS

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_CELL_REF = re.compile(r"([A-Z]+)")

# Rows per Arrow batch handed back to Spark, so a large sheet streams out in pieces.
ROWS_PER_BATCH = 10_000

LISTING_SCHEMA = "folder STRING, name STRING, length BIGINT, modified_at TIMESTAMP, header ARRAY<STRING>"


def _col_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def _first_sheet(z: zipfile.ZipFile) -> tuple[str, bool]:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    pr = wb.find("m:workbookPr", _NS)
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("p:Relationship", _NS) if r.get("Id") == rid)
    target = target.lstrip("/")
    return (target if target.startswith("xl/") else f"xl/{target}"), date1904


def sheet_rows(content: bytes, max_rows: int | None = None):
    """Yield each row of the first sheet as a list of cell texts (None for empty cells)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        sheet, date1904 = _first_sheet(z)
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS)]
        n = 0
        with z.open(sheet) as fh:
            for _, el in ET.iterparse(fh):
                if el.tag != f"{{{_NS['m']}}}row":
                    continue
                cells: dict[int, str | None] = {}
                for c in el.findall("m:c", _NS):
                    t, v = c.get("t"), c.find("m:v", _NS)
                    if t == "s" and v is not None:
                        val = shared[int(v.text)]
                    elif t == "inlineStr":
                        val = _text(c)
                    elif t == "b" and v is not None:
                        val = "TRUE" if v.text == "1" else "FALSE"
                    else:
                        val = v.text if v is not None else None
                    cells[_col_index(c.get("r"))] = val
                el.clear()
                width = max(cells) + 1 if cells else 0
                yield [cells.get(i) for i in range(width)], date1904
                n += 1
                if max_rows is not None and n >= max_rows:
                    return


def _serial_to_iso(text: str, date1904: bool) -> str:
    """A numeric week cell as ISO date (Excel serial days from 1899-12-30, or 1904-01-01)."""
    try:
        days = float(text)
    except (TypeError, ValueError):
        return text
    base = _dt.date(1904, 1, 1) if date1904 else _dt.date(1899, 12, 30)
    return (base + _dt.timedelta(days=int(days))).isoformat()


def workbook_listing(spark: SparkSession, path: str) -> DataFrame:
    """Listing of the ``.xlsx`` files under ``path``: folder, name, length, modified_at, header, path.

    Only each file's first row is decoded.  ``folder`` is the file's parent folder name.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option(
        "recursiveFileLookup", "true").load(path)

    def headers(batches):
        for b in batches:
            out = []
            for content in b.column("content").to_pylist():
                try:
                    row = next(sheet_rows(content, max_rows=1), None)
                    out.append([c if c is not None else "" for c in row[0]] if row else [])
                except Exception:
                    out.append(None)
            yield pa.RecordBatch.from_arrays([b.column("path"), pa.array(out, pa.list_(pa.string()))],
                                             names=["path", "header"])

    heads = files.select("path", "content").mapInArrow(headers, "path STRING, header ARRAY<STRING>")
    meta = files.select("path", "length", F.col("modificationTime").alias("modified_at"))
    parts = F.split(F.col("path"), "/")
    return meta.join(heads, "path").select(
        F.element_at(parts, -2).alias("folder"), F.element_at(parts, -1).alias("name"),
        F.col("length").cast("bigint"), F.col("modified_at").cast("timestamp"), "header", "path")


def read_workbooks(spark: SparkSession, paths: list[str], required=tuple(REQUIRED_COLUMNS)) -> DataFrame:
    """Rows of the given workbooks: ``source_file``, ``row_number`` and the required columns as text.

    Header cells are stripped and lower-cased; a required column a file lacks is
    null throughout.  Cells are passed on as written (numbers as text), except
    that a numeric ``week`` cell is turned from a serial date into ISO text.
    """
    files = spark.read.format("binaryFile").load(paths)
    cols = list(required)
    schema = pa.schema([("source_file", pa.string()), ("row_number", pa.int64())] + [(c, pa.string()) for c in cols])

    def decode(batches):
        def flush(buf):
            return pa.RecordBatch.from_pydict(buf, schema=schema)

        for b in batches:
            for path, content in zip(b.column("path").to_pylist(), b.column("content").to_pylist()):
                name = path.rsplit("/", 1)[-1]
                out = {k: [] for k in schema.names}
                index: dict[str, int] = {}
                for i, (row, date1904) in enumerate(sheet_rows(content)):
                    if i == 0:
                        norm = [(h or "").strip(WHITESPACE).lower() for h in row]
                        index = {c: norm.index(c) for c in cols if c in norm}
                        continue
                    if not any(v not in (None, "") for v in row):
                        continue
                    out["source_file"].append(name)
                    out["row_number"].append(i + 1)
                    for c in cols:
                        j = index.get(c)
                        v = row[j] if j is not None and j < len(row) else None
                        if c == "week" and v is not None and re.fullmatch(r"[0-9]+(\.[0-9]+)?", v):
                            v = _serial_to_iso(v, date1904)
                        out[c].append(v)
                    if len(out["source_file"]) >= ROWS_PER_BATCH:
                        yield flush(out)
                        out = {k: [] for k in schema.names}
                if out["source_file"]:
                    yield flush(out)

    ddl = "source_file STRING, row_number BIGINT, " + ", ".join(f"{c} STRING" for c in cols)
    return files.select("path", "content").mapInArrow(decode, ddl)


def ingest_workbook_folder(spark: SparkSession, path: str, folder: str = "raw") -> DataFrame:
    """Rows of each region's newest usable workbook under ``path``, with ``week`` parsed.

    The same choice as ``workbooks.ingest_latest_workbooks``, made on a listing of
    real files: only the chosen, usable files are decoded in full.
    """
    from regionrisk.sources import workbooks

    listing = workbook_listing(spark, path).cache()
    chosen = workbooks.latest_snapshots(listing, folder)
    check = workbooks.workbook_schema_check(listing, chosen, folder)
    workbooks.report_skipped(check)
    usable = check.where(F.col("usable")).join(listing.where(F.col("folder") == folder), "name")
    # One path per source region: file metadata, not data rows.
    paths = [r["path"] for r in usable.select("path").collect()]
    if not paths:
        raise ValueError("no usable workbook: every newest snapshot lacks a required column")
    rows = read_workbooks(spark, paths)
    return workbooks.ingest_latest_workbooks(rows.drop("row_number"), listing.drop("path"), folder)
