"""Readers for raw landed files: JSON envelopes, CSV exports and workbooks."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import urlparse
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from grainlens.session import ship_package

# Header spellings that name the location keys.
GEO_HEADER_ALIASES = {
    "state_name": "state", "state_title": "state",
    "district_name": "district", "district_title": "district",
    "mandi": "market", "market_name": "market",
}


def normalize_header(name: str) -> str:
    """Trim, lower-case and turn spaces into underscores; map location aliases to key names."""
    h = re.sub(r"\s+", "_", name.strip().lower())
    return GEO_HEADER_ALIASES.get(h, h)


def read_csv_normalized(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV with every column read as text and headers normalised."""
    df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return df.toDF(*[normalize_header(c) for c in df.columns])


RECORDS = "records array<map<string,string>>"


def read_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed JSON document below ``root``: ``file_path`` (relative to it), ``records, problem``.

    A good document is an object whose list ``records`` holds objects; they keep all their fields, in their order and under
    the names they came with. ``problem`` says why a document has no records, and is null if it has some.
    """
    docs = spark.read.option("recursiveFileLookup", True).option("wholetext", True).text(root)
    folder = urlparse(root).path.rstrip("/") + "/"
    path = F.col("_metadata.file_path")
    rows = docs.select(F.substring(path, F.instr(path, folder) + len(folder), F.length(path)).alias("file_path"), F.from_json("value", RECORDS).alias("doc"))
    records = F.filter("doc.records", lambda r: r.isNotNull())
    problem = F.when(records.isNull(), "no list of records").when(F.size(records) == 0, "empty list of records")
    return rows.select("file_path", records.alias("records"), problem.alias("problem"))


def sheet_cells(content: bytes, sheet: str = "Data") -> list[tuple[int, list[str | None]]]:
    """The rows of one sheet of an .xlsx workbook that are stored: zero-based row number and the text of each cell up to the last.

    Raises ValueError with the reason if the bytes are no whole workbook or it has no such sheet.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as book:
            part = _sheet_part(book, sheet)
            shared = []
            if "xl/sharedStrings.xml" in book.namelist():
                shared = [_text(x) for x in ElementTree.fromstring(book.read("xl/sharedStrings.xml")).iterfind("{*}si")]
            rows = ElementTree.fromstring(book.read(part)).iterfind("{*}sheetData/{*}row")
            out, number = [], -1
            for row in rows:
                number = int(row.get("r", number + 2)) - 1
                cells: list[str | None] = []
                for cell in row.iterfind("{*}c"):
                    place = _column(cell.get("r")) if cell.get("r") else len(cells)
                    cells += [None] * (place + 1 - len(cells))
                    cells[place] = _cell_text(cell, shared)
                out.append((number, cells))
            return out
    except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError) as error:
        raise ValueError("not a whole workbook") from error
    except (ElementTree.ParseError, KeyError, IndexError) as error:
        raise ValueError("a part of the workbook is missing or broken") from error


def _sheet_part(book: zipfile.ZipFile, sheet: str) -> str:
    """The workbook names its sheets by relation, and another part says which file each relation stands for."""
    relation = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
    sheets = {s.get("name"): s.get(relation) for s in ElementTree.fromstring(book.read("xl/workbook.xml")).iterfind("{*}sheets/{*}sheet")}
    if sheet not in sheets:
        raise ValueError(f"no sheet {sheet}")
    targets = {r.get("Id"): r.get("Target") for r in ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))}
    return posixpath.normpath(posixpath.join("/xl", targets[sheets[sheet]])).lstrip("/")


def _text(node: ElementTree.Element) -> str:
    """Text of a string, whole or in formatted runs; reading aids beside it don't count."""
    return "".join(t.text or "" for part in ("{*}t", "{*}r/{*}t") for t in node.iterfind(part))


def _cell_text(cell: ElementTree.Element, shared: list[str]) -> str | None:
    if cell.get("t") == "inlineStr":
        return _text(cell.find("{*}is"))
    value = cell.findtext("{*}v")
    return shared[int(value)] if cell.get("t") == "s" and value is not None else value


def _column(place: str) -> int:
    n = 0
    for letter in place.rstrip("0123456789"):
        n = n * 26 + ord(letter) - 64
    return n - 1


def read_workbooks(files: DataFrame, sheet: str = "Data") -> DataFrame:
    """Rows of one sheet of each workbook in ``files(workbook_id, content)``: ``workbook_id, row_no, cells, problem``.

    A file that can't be read gives one row, with the reason in ``problem``. Tasks parse their files one at a time.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for workbook, content in zip(batch["workbook_id"], batch["content"], strict=True):
                try:
                    rows = [(workbook, number, cells, None) for number, cells in sheet_cells(content or b"", sheet)]
                except ValueError as error:
                    rows = [(workbook, None, None, str(error))]
                yield pd.DataFrame(rows, columns=["workbook_id", "row_no", "cells", "problem"]).astype({"row_no": "Int32"})

    ship_package(files.sparkSession)
    return files.select("workbook_id", "content").mapInPandas(parse, "workbook_id long, row_no int, cells array<string>, problem string")
