"""Spreadsheet workbooks (.xlsx) read as rows of their first sheet.

Workbooks are found with Spark's ``binaryFile`` source, one row per file, and
parsed in ``mapInPandas`` with the standard library (an .xlsx file is a zip of
XML parts), so a folder of many workbooks is read in parallel. Each output row
is one sheet row: (source_file, sheet_row, col_1..col_n) as text; typing and
filling merged cells down are left to the caller (see ``crops.complete_crop_sheet``).
"""

from __future__ import annotations

import io
import os
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    idx = 0
    for ch in letters:
        idx = idx * 26 + (ord(ch) - 64)
    return idx


def parse_first_sheet(content: bytes) -> list[tuple[int, dict[int, str]]]:
    """(row number, {column index: text}) for every row of the workbook's first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        sheets = sorted(n for n in zf.namelist() if re.match(r"xl/worksheets/sheet\d+\.xml$", n))
        root = ET.fromstring(zf.read(sheets[0]))
    rows = []
    for row in root.iter(f"{{{_NS['m']}}}row"):
        cells = {}
        for c in row.findall("m:c", _NS):
            v = c.find("m:v", _NS)
            kind = c.get("t")
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            elif v is None:
                continue
            elif kind == "s":
                text = shared[int(v.text)]
            else:
                text = v.text
            cells[_column_index(c.get("r"))] = text
        rows.append((int(row.get("r")), cells))
    return rows


def read_workbooks(spark: SparkSession, path: str, columns: int) -> DataFrame:
    """Rows of the first sheet of every .xlsx under ``path``: source_file, sheet_row, col_1..col_<columns>."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("path", "content")
    names = [f"col_{i}" for i in range(1, columns + 1)]
    schema = "source_file string, sheet_row int, " + ", ".join(f"{n} string" for n in names)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for p, content in zip(pdf["path"], pdf["content"]):
                for rnum, cells in parse_first_sheet(bytes(content)):
                    out.append([os.path.basename(p), rnum] + [cells.get(i) for i in range(1, columns + 1)])
            yield pd.DataFrame(out, columns=["source_file", "sheet_row", *names])

    return files.mapInPandas(run, schema)
