"""Writing one typed spreadsheet workbook (``.xlsx``) per group of rows.

Groups are written on the executors by ``applyInPandas``; a group larger than
a sheet's row limit is split into parts (by a hash of the row), each its own
workbook, so no task holds more than one sheet of rows.  Files go through
``pyarrow.fs``, which reaches local, HDFS and object-store paths alike.  The
result is a manifest with one row per file.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import zipfile
from collections.abc import Sequence
from urllib.parse import quote
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import ship_package

SHEET_ROW_LIMIT = 1_048_575  # data rows per sheet, after the header row
NULL_GROUP = "__HIVE_DEFAULT_PARTITION__"  # folder of the rows without a group, as Spark names it
MANIFEST_SCHEMA = "group_key string, part int, path string, rows long, bytes long"

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '</Types>')
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
    'officeDocument" Target="xl/workbook.xml"/></Relationships>')
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
    'worksheet" Target="worksheets/sheet1.xml"/></Relationships>')


def _column_name(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _cell(ref: str, v, null_text: str) -> str:
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        v = null_text
    if isinstance(v, bool):
        return f'<c r="{ref}" t="b"><v>{int(v)}</v></c>'
    if isinstance(v, float) and v.is_integer() and abs(v) < 2 ** 53:
        v = int(v)  # integer columns with nulls arrive as floats
    if isinstance(v, (int, float)):
        return f'<c r="{ref}"><v>{v!r}</v></c>'
    if isinstance(v, (dt.date, dt.datetime, pd.Timestamp)):
        v = v.isoformat()
    text = escape(str(v))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def workbook_bytes(frame: pd.DataFrame, sheet: str = "Sheet1", null_text: str = "NULL") -> bytes:
    """A one-sheet workbook with a header row and typed cells; nulls are written as ``null_text``."""
    cols = list(frame.columns)
    rows = ['<row r="1">' + "".join(_cell(f"{_column_name(j)}1", c, null_text) for j, c in enumerate(cols))
            + "</row>"]
    for i, rec in enumerate(frame.itertuples(index=False, name=None), start=2):
        rows.append(f'<row r="{i}">' + "".join(
            _cell(f"{_column_name(j)}{i}", v.item() if hasattr(v, "item") else v, null_text)
            for j, v in enumerate(rec)) + "</row>")
    sheet_xml = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                 '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
                 + "".join(rows) + "</sheetData></worksheet>")
    workbook_xml = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                    '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                    f'<sheets><sheet name="{escape(sheet)}" sheetId="1" r:id="rId1"/></sheets></workbook>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", _CONTENT_TYPES)
        z.writestr("_rels/.rels", _ROOT_RELS)
        z.writestr("xl/workbook.xml", workbook_xml)
        z.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        z.writestr("xl/worksheets/sheet1.xml", sheet_xml)
    return buf.getvalue()


def export_workbooks(df: DataFrame, by: str, path: str, order: Sequence[str] = (), null_text: str = "NULL",
                     rows_per_file: int = SHEET_ROW_LIMIT) -> DataFrame:
    """Write one workbook per value of ``by`` (split into parts beyond ``rows_per_file``); returns the manifest."""
    ship_package(df.sparkSession)
    counts = df.groupBy(by).agg(F.count(F.lit(1)).alias("_n"))
    parts = counts.select(F.col(by).alias("_group"), F.greatest(F.ceil(F.col("_n") / rows_per_file), F.lit(1)).cast("int").alias("_parts"))
    cols = df.columns
    staged = (df.join(parts, F.col(by).eqNullSafe(F.col("_group"))).drop("_group")
              .withColumn("_part", F.pmod(F.xxhash64(*cols), F.col("_parts")).cast("int"))
              .drop("_parts"))
    root = path.rstrip("/")

    def write(frame: pd.DataFrame) -> pd.DataFrame:
        from pyarrow import fs
        key, part = frame[by].iloc[0], int(frame["_part"].iloc[0])
        body = frame[cols]
        if order:
            body = body.sort_values(list(order), kind="stable")
        data = workbook_bytes(body.reset_index(drop=True), null_text=null_text)
        safe = NULL_GROUP if pd.isna(key) else quote(str(key), safe="")
        target = f"{root}/{by}={safe}/part-{part:05d}.xlsx"
        filesystem, rel = fs.FileSystem.from_uri(target) if "://" in target else (fs.LocalFileSystem(), target)
        filesystem.create_dir(rel.rsplit("/", 1)[0], recursive=True)
        with filesystem.open_output_stream(rel) as out:
            out.write(data)
        return pd.DataFrame([{"group_key": None if pd.isna(key) else str(key), "part": part, "path": target, "rows": len(body),
                              "bytes": len(data)}])

    return staged.groupBy(by, "_part").applyInPandas(write, MANIFEST_SCHEMA)
