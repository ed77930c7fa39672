import os
import zipfile

from pyspark.sql import functions as F

from regionrisk.sources import workbook_files
from regionrisk.sources.tables import read_csv, read_preferred
from regionrisk.sources.workbooks import conform_columns, union_sources

_CT = ('<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
       '<Default Extension="xml" ContentType="application/xml"/></Types>')
_WB = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
       'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><workbookPr/>'
       '<sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
_RELS = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
         '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')


def _col(i):
    return chr(65 + i)


def write_xlsx(path, rows):
    """A minimal workbook: strings shared, numbers as numbers (made-up rows for the test)."""
    shared, idx = [], {}
    body = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(row):
            ref = f"{_col(c)}{r}"
            if v is None:
                continue
            if isinstance(v, (int, float)):
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            else:
                if v not in idx:
                    idx[v] = len(shared)
                    shared.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{idx[v]}</v></c>')
        body.append(f'<row r="{r}">{"".join(cells)}</row>')
    sheet = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
             + "".join(body) + "</sheetData></worksheet>")
    sst = ('<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
           + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", _CT)
        z.writestr("xl/workbook.xml", _WB)
        z.writestr("xl/_rels/workbook.xml.rels", _RELS)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", sst)


HEAD = [" Week", "Region", "COUNTRY", "admin1", "event_type", "events", "fatalities", "population_exposure",
        "centroid_latitude", "centroid_longitude"]


def test_read_workbook_folder(spark, tmp_dir):
    raw = os.path.join(tmp_dir, "raw")
    os.makedirs(raw)
    write_xlsx(f"{raw}/Kal_aggregated_data_up_to-2026-01-03.xlsx", [
        HEAD,
        ["2025-12-27", "Kal", " Velmora ", "North", "Armed clash", 3, "1", 1000, 1.5, 2.5],
        [46018, "Kal", "Velmora", "North", "Armed clash", 2, None, 1000, None, None],
        ["TBD", "Kal", "Velmora", "North", "Armed clash", 2, 0, 1000, None, None],
    ])
    write_xlsx(f"{raw}/Kal_aggregated_data_up_to-2025-12-27.xlsx", [HEAD, ["2025-12-20", "Kal", "Old", "x", "t", 1, 1, 1, 1, 1]])
    write_xlsx(f"{raw}/Ova_aggregated_data_up_to-2026-01-03.xlsx",
               [[h if h != "fatalities" else "Fatality_Count" for h in HEAD], ["2025-12-27", "Ova", "Z", "z", "t", 1, 1, 1, 1, 1]])
    listing = workbook_files.workbook_listing(spark, raw)
    names = {r.name: list(r.header)[:3] for r in listing.collect()}
    assert names["Kal_aggregated_data_up_to-2026-01-03.xlsx"] == [" Week", "Region", "COUNTRY"]
    rows = workbook_files.ingest_workbook_folder(spark, raw).orderBy("week").collect()
    assert [r.source_file for r in rows] == ["Kal_aggregated_data_up_to-2026-01-03.xlsx"] * 2
    assert [str(r.week) for r in rows] == ["2025-12-27", "2025-12-27"]  # serial 46018 is 2025-12-27
    assert rows[0].country == " Velmora " and rows[0].events == "3" and rows[1].fatalities is None


def test_csv_sources(spark, tmp_dir):
    a = os.path.join(tmp_dir, "a.csv")
    with open(a, "w") as fh:
        fh.write(" Week ,Country,admin1,event_type,events,fatalities,population_exposure,centroid_latitude,centroid_longitude\n")
        fh.write("2025-12-27,Velmora,N,t,NA,1,5,nan,2\n")
    df = read_csv(spark, a)
    assert df.where(F.col("events").isNull()).count() == 1
    got = union_sources([df, df.drop("events")])
    assert got.count() == 1 and got.columns[0] == "week"
    assert conform_columns(df.drop("events"), on_missing="skip") is None
    assert read_preferred(spark, [os.path.join(tmp_dir, "missing.parquet"), a]).count() == 1
    assert read_preferred(spark, [os.path.join(tmp_dir, "missing.parquet")], "x int").count() == 0
