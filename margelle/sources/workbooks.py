"""Reading rule workbooks (.xlsx) as a Spark job.

Workbook files are read with the `binaryFile` source and decoded inside the
tasks, one workbook per task, into one row per cell (path, sheet, row, column,
text). Sheets are then assembled into tables by Spark: cells are grouped per
row and picked by the column positions of the header row. Only plain cell
values are read (shared strings, inline strings, numbers, booleans); styles
and formulas are ignored, and every value is kept as the text stored in the
file, so codes such as '007' keep their zeros.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from margelle.constants import EXCLUSION_SHEETS, MISSING_CELLS, TIER_HEADERS
from margelle.session import new_run_dir
from margelle.sources.sinks import materialize

CELL_SCHEMA = "path string, sheet_index int, sheet string, row_no int, col_no int, value string"

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "p": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def workbook_cells(path: str, content: bytes) -> Iterator[tuple]:
    """(path, sheet index, sheet name, row, column, text) for every non-empty
    cell of a workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", _NS)]
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}
        book = ET.fromstring(z.read("xl/workbook.xml"))
        for index, sheet in enumerate(book.find("m:sheets", _NS).findall("m:sheet", _NS)):
            target = targets[sheet.get(f"{{{_NS['r']}}}id")].lstrip("/")
            member = target if target.startswith("xl/") else f"xl/{target}"
            data = ET.fromstring(z.read(member)).find("m:sheetData", _NS)
            for row in data.findall("m:row", _NS):
                for cell in row.findall("m:c", _NS):
                    letters, row_no = _REF.match(cell.get("r")).groups()
                    kind = cell.get("t")
                    v = cell.find("m:v", _NS)
                    if kind == "inlineStr":
                        value = _text(cell.find("m:is", _NS))
                    elif v is None:
                        continue
                    elif kind == "s":
                        value = shared[int(v.text)]
                    else:
                        value = v.text
                    yield (path, index, sheet.get("name"), int(row_no), _column_number(letters), value)


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["path", "sheet_index", "sheet", "row_no", "col_no", "value"]
    for batch in batches:
        rows = [cell for path, content in zip(batch["path"], batch["content"]) for cell in workbook_cells(path, content)]
        yield pd.DataFrame(rows, columns=columns)


def read_workbook_cells(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per non-empty cell of every workbook at `paths`."""
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    return files.mapInPandas(_decode, CELL_SCHEMA)


def _check_sheets(cells: DataFrame, sheets: dict[str | None, list[str]]) -> None:
    """Fail, naming every missing sheet and column, unless each workbook has all
    `sheets` (name -> headers; None is the first sheet)."""
    heads = cells.groupBy("path", "sheet_index", "sheet").agg(F.min("row_no").alias("row_no"))
    titles = cells.join(heads, ["path", "sheet_index", "sheet", "row_no"])
    found: dict[str, dict[str | None, set[str]]] = {r.path: {} for r in cells.select("path").distinct().collect()}
    for r in titles.select("path", "sheet_index", "sheet", F.trim("value").alias("title")).collect():
        for name in (r.sheet, None) if r.sheet_index == 0 else (r.sheet,):
            found[r.path].setdefault(name, set()).add(r.title)
    problems = []
    for path, has in sorted(found.items()):
        for sheet, headers in sheets.items():
            name = f"sheet {sheet!r}" if sheet is not None else "first sheet"
            if sheet not in has:
                problems.append(f"{path} has no {name}")
            elif missing := [h for h in headers if h not in has[sheet]]:
                problems.append(f"{path}, {name}: no columns {missing}")
    if problems or not found:
        raise ValueError("; ".join(problems) or "no workbook with values")


def sheet_table(cells: DataFrame, headers: list[str], names: list[str], sheet: str | None = None) -> DataFrame:
    """The rows below the header row of a sheet (by name, else the first sheet) of
    every workbook, with the columns titled `headers` renamed to `names`.

    Each workbook is read by its own header row, so columns may stand in any order.
    Blank cells and missing words are NULL; a blank row between others is a row of
    NULLs. Adds `path` and `position`, the row's place below the header (from 1).
    """
    picked = cells.filter(F.col("sheet") == sheet) if sheet is not None else cells.filter(F.col("sheet_index") == 0)
    rows = picked.groupBy("path").agg(F.min("row_no").alias("head"), F.max("row_no").alias("last"))
    titled = picked.join(rows, "path").where("row_no = head").groupBy("path", F.trim("value").alias("title")).agg(F.min("col_no").alias("col_no"))
    value = F.when(~F.col("value").isin(MISSING_CELLS), F.col("value"))
    columns = [F.max(F.when(F.col("title") == h, value)).alias(n) for h, n in zip(headers, names)]
    values = picked.join(titled, ["path", "col_no"]).groupBy("path", "row_no").agg(*columns)
    rows = rows.where("last > head").select("path", "head", F.explode(F.sequence(F.col("head") + 1, F.col("last"))).alias("row_no"))
    return rows.join(values, ["path", "row_no"], "left").select("path", (F.col("row_no") - F.col("head")).cast("int").alias("position"), *names)


def exclusion_lists_from_workbook(spark: SparkSession, paths: str | list[str]) -> dict[str, DataFrame]:
    """The four exclusion lists of one or more exclusion workbooks, as the stored
    rule tables: codes, suppliers, brands and pairs."""
    cells = materialize(read_workbook_cells(spark, paths), new_run_dir(spark, "workbook-cells"))
    _check_sheets(cells, dict(EXCLUSION_SHEETS.values()))
    columns = {
        "codes": ["product_code"],
        "suppliers": ["supplier_key"],
        "brands": ["brand_key"],
        "pairs": ["supplier_key", "family_key"],
    }
    return {
        key: sheet_table(cells, headers, columns[key], sheet).select(*columns[key])
        for key, (sheet, headers) in EXCLUSION_SHEETS.items()
    }


def tiers_from_workbook(spark: SparkSession, path: str) -> DataFrame:
    """The discount tier sheet (first sheet) as the stored tier table; the
    row order in the sheet is the tier order."""
    cells = materialize(read_workbook_cells(spark, path), new_run_dir(spark, "workbook-cells"))
    _check_sheets(cells, {None: TIER_HEADERS})
    table = sheet_table(cells, TIER_HEADERS, ["min_margin", "max_margin", "discount_pct"])
    return table.select(
        F.col("position").alias("tier_order"),
        *[F.col(c).try_cast("double").alias(c) for c in ("min_margin", "max_margin", "discount_pct")],
    )
