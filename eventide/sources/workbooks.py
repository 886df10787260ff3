"""Reading spreadsheet workbooks (``.xlsx``) into one table.

Workbooks are read as binary files and parsed on the executors, one workbook
per task call, with the standard library's ``zipfile`` and XML parser.  Each
sheet row becomes ``(path, sheet, row_number, cells)`` with the cells keyed by
header; the column set and column types are then settled by Spark aggregates,
so no workbook content passes through the driver.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import ship_package

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
CELL_SCHEMA = "path string, sheet string, row_number int, cells map<string,string>"


def column_index(letters: str) -> int:
    """0-based index of a column name: A is 0, Z 25, AA 26."""
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _cell_text(c, shared: list[str]) -> str | None:
    t = c.get("t", "n")
    if t == "inlineStr":
        return "".join(x.text or "" for x in c.iter(f"{{{NS['m']}}}t"))
    v = c.find("m:v", NS)
    if v is None or v.text is None:
        return None
    if t == "s":
        return shared[int(v.text)]
    if t == "b":
        return "true" if v.text == "1" else "false"
    return v.text


def _sheets(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", NS)}
    out = []
    for s in wb.find("m:sheets", NS).findall("m:sheet", NS):
        target = targets[s.get(f"{{{NS['r']}}}id")].lstrip("/")
        out.append((s.get("name"), target if target.startswith("xl/") else "xl/" + target))
    return out


def _headers(values: list[str | None]) -> list[str]:
    """Blank headers become ``_c<i>``; a repeated header gets its column index appended."""
    names = [v if v not in (None, "") else f"_c{i}" for i, v in enumerate(values)]
    seen: dict[str, int] = {}
    for n in names:
        seen[n] = seen.get(n, 0) + 1
    return [f"{n}{i}" if seen[n] > 1 else n for i, n in enumerate(names)]


def parse_workbook(path: str, content: bytes, sheets: Sequence[str] | None, first_col: int, last_col: int,
                   header: bool) -> Iterator[tuple[str, str, int, dict[str, str | None]]]:
    """Rows of the chosen sheets of one workbook, cells keyed by header within the column range."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
        shared = ["".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")) for si in sst.findall("m:si", NS)]
    for name, target in _sheets(z):
        if sheets and name not in sheets:
            continue
        root = ElementTree.fromstring(z.read(target))
        names: list[str] | None = None
        for row in root.iter(f"{{{NS['m']}}}row"):
            values: dict[int, str | None] = {}
            for c in row.findall("m:c", NS):
                m = re.match(r"([A-Z]+)", c.get("r", ""))
                idx = column_index(m.group(1)) if m else len(values)
                if first_col <= idx <= last_col:
                    values[idx - first_col] = _cell_text(c, shared)
            width = (max(values) + 1) if values else 0
            cells = [values.get(i) for i in range(width)]
            r = int(row.get("r", "0"))
            if names is None and header:
                names = _headers(cells)
                continue
            keys = names or [f"_c{i}" for i in range(width)]
            extra = [f"_c{i}" for i in range(len(keys), width)]
            yield path, name, r, dict(zip(keys + extra, cells + [None] * (len(keys) - width)))


def workbook_rows(spark: SparkSession, path: str, sheets: Sequence[str] | None = None, columns: str = "A:XFD",
                  header: bool = True) -> DataFrame:
    """Rows of every ``.xlsx`` file under ``path`` as ``(path, sheet, row_number, cells)``."""
    ship_package(spark)
    first, _, last = columns.partition(":")
    lo, hi = column_index(first), column_index(last or first)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [r for p, c in zip(batch["path"], batch["content"])
                    for r in parse_workbook(p, bytes(c), sheets, lo, hi, header)]
            yield pd.DataFrame(rows, columns=["path", "sheet", "row_number", "cells"])

    return files.mapInPandas(parse, CELL_SCHEMA)


def read_workbooks(spark: SparkSession, path: str, sheets: Sequence[str] | None = None, columns: str = "A:XFD",
                   header: bool = True, numeric_as: str = "double") -> DataFrame:
    """Many workbooks as one table.

    Columns are the union of all headers.  A column whose values all read as
    numbers becomes ``numeric_as``; a column with any other text stays text
    (mixed types are text).  Cached formula results are read, not formulas.
    """
    rows = workbook_rows(spark, path, sheets, columns, header)
    keys = [r[0] for r in rows.select(F.explode(F.map_keys("cells")).alias("k")).distinct().orderBy("k").collect()]
    wide = rows.select("path", "sheet", "row_number", *[F.col("cells")[k].alias(k) for k in keys])
    if not keys:
        return wide
    checks = wide.agg(*[F.count_if(F.col(k).isNotNull() & F.col(k).try_cast("double").isNull()).alias(k)
                        for k in keys]).collect()[0]
    return wide.select("path", "sheet", "row_number",
                       *[F.col(k).cast(numeric_as).alias(k) if checks[k] == 0 else F.col(k) for k in keys])
