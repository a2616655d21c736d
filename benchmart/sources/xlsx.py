"""Decoding delivered .xlsx workbooks on the executors.

Workbooks are listed with Spark's ``binaryFile`` source and decoded inside
``mapInPandas``: each file is opened as a zip archive and its sheet XML is parsed as a
stream (shared strings, inline strings, sparse cells and cached formula results are
handled). A workbook cannot be split, so parallelism is across files; every cell comes
out as the text stored in the file, in a map from header to text, so files with
different headers share one schema.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import to_num
from ..schemas import RAW_HEADERS, RAW_SHEET_NAME, SHEET_FACT_COLUMNS

NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
CELL_SCHEMA = "source_file string, sheet string, row_index bigint, cells map<string,string>"
SHEETS_SCHEMA = "path string, sheets array<string>"
_COLUMN = re.compile(r"^([A-Z]+)")


def _column_index(ref: str) -> int:
    letters = _COLUMN.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{NS}t"))


def sheet_paths(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, archive path) in workbook order."""
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.iter(f"{PKG_REL_NS}Relationship")}
    out = []
    for s in wb.iter(f"{NS}sheet"):
        t = target.get(s.get(f"{REL_NS}id"), "")
        path = t.lstrip("/") if t.startswith("/") else posixpath.normpath(posixpath.join("xl", t))
        out.append((s.get("name"), path))
    return out


def shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    return [_text(si) for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).iter(f"{NS}si")]


def sheet_rows(zf: zipfile.ZipFile, path: str, strings: list[str]) -> Iterator[tuple[int, dict[int, str]]]:
    """(row number, {column index: text}) for each row of one sheet, streamed."""
    with zf.open(path) as fh:
        for _, el in ET.iterparse(fh, events=("end",)):
            if el.tag != f"{NS}row":
                continue
            cells: dict[int, str] = {}
            for i, c in enumerate(el.iter(f"{NS}c")):
                ref = c.get("r")
                col = _column_index(ref) if ref else i
                kind = c.get("t")
                v = c.find(f"{NS}v")
                if kind == "inlineStr":
                    is_ = c.find(f"{NS}is")
                    value = _text(is_) if is_ is not None else None
                elif v is None or v.text is None:
                    value = None
                elif kind == "s":
                    value = strings[int(v.text)]
                else:
                    value = v.text
                if value is not None:
                    cells[col] = value
            yield int(el.get("r") or 0), cells
            el.clear()


def decode_workbook(name: str, content: bytes, sheet: str) -> Iterator[tuple]:
    """Rows of one sheet below its header row: (file, sheet, row number, {header: text})."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        paths = dict(sheet_paths(zf))
        if sheet not in paths:
            return
        strings = shared_strings(zf)
        header: dict[int, str] | None = None
        for r, cells in sheet_rows(zf, paths[sheet], strings):
            if header is None:
                header = cells
                continue
            yield name, sheet, r, {header[c]: v for c, v in cells.items() if c in header}


def _decoder(sheet: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                out.extend(decode_workbook(path, content, sheet))
            yield pd.DataFrame(out, columns=["source_file", "sheet", "row_index", "cells"])
    return run


def _sheet_lister(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    out.append((path, [n for n, _ in sheet_paths(zf)]))
            except (zipfile.BadZipFile, KeyError, ET.ParseError):
                out.append((path, []))
        yield pd.DataFrame(out, columns=["path", "sheets"])


def read_sheet_cells(spark: SparkSession, paths: str, sheet: str = RAW_SHEET_NAME) -> DataFrame:
    """Every row of ``sheet`` in the workbooks at ``paths`` (a folder or glob), as a header->text map."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(paths)
    return files.select("path", "content").mapInPandas(_decoder(sheet), CELL_SCHEMA)


def list_workbooks(spark: SparkSession, paths: str, kind: str) -> DataFrame:
    """The listing of delivered workbooks: path, kind, times, size and sheet names in file order."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(paths)
    sheets = files.select("path", "content").mapInPandas(_sheet_lister, SHEETS_SCHEMA)
    meta = files.select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
                        F.col("length").alias("size_bytes"))
    return meta.join(sheets, "path").select(
        "path", F.lit(kind).alias("kind"), "modified_at", F.col("modified_at").alias("arrived_at"), "size_bytes",
        "sheets")


def raw_rows_from_cells(cells: DataFrame, headers: list[str] = RAW_HEADERS) -> DataFrame:
    """The raw sheet as all-text columns: lineage plus one column per header (NULL if absent)."""
    return cells.select("source_file", "row_index", *[F.col("cells")[h].alias(h) for h in headers])


def star_fact_rows(cells: DataFrame) -> DataFrame:
    """A decoded ``fact_benchmark`` sheet as the sheet-fact table: known columns typed, extras as text.

    The extra headers are read from the decoded rows (their distinct map keys) so that
    workbooks with additional columns keep them.
    """
    known = [c for c, _ in SHEET_FACT_COLUMNS]
    extra = (cells.select(F.explode(F.map_keys("cells")).alias("k")).distinct()
             .where(~F.col("k").isin(known)).orderBy("k").collect())
    cols = [to_num(F.col("cells")[c]).cast(t).alias(c) if t.typeName() != "string" else F.col("cells")[c].alias(c)
            for c, t in SHEET_FACT_COLUMNS]
    return cells.select("source_file", *cols, *[F.col("cells")[r.k].alias(r.k) for r in extra])
