"""Round trips through the workbook reader, the paged fetcher and the writers."""

from __future__ import annotations

import json
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from messis.sources import credit
from messis.sources.paged import fetch_pages
from messis.sources.tables import read_delimited, write_csv, write_parquet
from messis.sources.workbooks import read_workbooks

SHEET = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>
<row r="2"><c r="A2" t="s"><v>3</v></c><c r="B2" t="s"><v>4</v></c><c r="C2"><v>2021</v></c></row>
<row r="3"><c r="C3"><v>2022</v></c></row>
</sheetData></worksheet>"""
STRINGS = """<?xml version="1.0" encoding="UTF-8"?>
<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<si><t>municipio</t></si><si><t>produto</t></si><si><t>ano</t></si><si><t>Vila Nova</t></si><si><t>Milho</t></si></sst>"""


def _workbook(path):
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/worksheets/sheet1.xml", SHEET)
        zf.writestr("xl/sharedStrings.xml", STRINGS)


def test_workbook_rows_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    _workbook(os.path.join(folder, "a.xlsx"))
    _workbook(os.path.join(folder, "b.xlsx"))
    rows = sorted(tuple(r) for r in read_workbooks(spark, folder, 3).collect())
    assert len(rows) == 6
    assert rows[1] == ("a.xlsx", 2, "Vila Nova", "Milho", "2021")
    assert rows[2] == ("a.xlsx", 3, None, None, "2022")


def test_paged_fetch_follows_links_and_retries(spark):
    # made-up service: key 1 has two linked pages, key 2 is empty, key 3 fails once then succeeds
    calls = {"3": 0}

    def fetch(url):
        k, _, page = url.partition("#")
        if k == "1":
            return 200, json.dumps({"value": [{"codIbge": "1", "VlCusteio": 1.0}], "@odata.nextLink": "1#2"}) if page == "" \
                else json.dumps({"value": [{"codIbge": "1", "VlCusteio": 2.0}]})
        if k == "2":
            return 200, json.dumps({"value": []})
        calls["3"] += 1
        return (503, "<html>busy</html>") if calls["3"] == 1 else (200, json.dumps({"value": [{"codIbge": "3", "VlCusteio": 3.0}]}))

    keys = spark.createDataFrame([("1",), ("2",), ("3",), ("1",)], "k string").coalesce(1)
    pages = fetch_pages(keys, "k", lambda k: k, fetch, partitions=1)
    recs = sorted((r.request_key, r.VlCusteio) for r in credit.credit_records(pages).collect())
    assert recs == [("1", 1.0), ("1", 2.0), ("3", 3.0)]
    status = {r.request_key: r.status for r in credit.key_status(pages).collect()}
    assert status == {"1": "ok", "2": "empty", "3": "ok"}


def test_service_that_runs_in_circles_fails(spark):
    # made-up service whose second page links to the first one
    fetch = lambda url: (200, json.dumps({"value": [], "odata.nextLink": "b" if url == "a" else "a"}))
    pages = fetch_pages(spark.createDataFrame([("1",)], "k string"), "k", lambda k: "a", fetch, attempts=2, partitions=1)
    assert sorted((r.attempt, r.page_no, r.http_status) for r in pages.collect()) == [(1, 1, 200), (1, 2, 200), (1, 3, 508), (2, 1, 200), (2, 2, 200), (2, 3, 508)]
    assert [r.status for r in credit.key_status(pages).collect()] == ["failed"]


def test_writers_round_trip(spark, sf001):
    df = spark.read.parquet(os.path.join(sf001, "crop_prices.parquet"))
    out = tempfile.mkdtemp(prefix="write-")
    write_parquet(df, f"{out}/p")
    assert spark.read.parquet(f"{out}/p").exceptAll(df).count() == 0
    write_csv(df.where(F.col("preco").isNotNull()), f"{out}/c", sep=";")
    back = read_delimited(spark, f"{out}/c", schema=df.schema, sep=";")
    assert back.count() == df.where(F.col("preco").isNotNull()).count()
