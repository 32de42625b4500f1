"""Read spreadsheet workbooks (.xlsx) as text rows, distributed over files.

Each workbook is one binary file; Spark lists and reads the files
(``binaryFile``), and ``mapInPandas`` opens each one with the standard-library
zip and XML readers. The first sheet's banner and header rows are skipped,
every cell is returned as text (shared strings, inline strings and numbers as
written), columns are named by position, and every row is stamped with its
source file and row number so that load order can be reconstructed later.
A workbook cannot be split, so one file is read by one task.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.shipping import ship_by_value

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
ROWS_AT_ONCE = 5000
ROW_SCHEMA = "source_file string, source_row bigint, cells array<string>"


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _elements(file, *names: str) -> Iterator[ET.Element]:
    """The finished elements of these names; each is forgotten once the next is asked for."""
    wanted, above = {f"{{{_NS['m']}}}{name}" for name in names}, []
    for event, node in ET.iterparse(file, ("start", "end")):
        if event == "start":
            above.append(node)
            continue
        above.pop()
        if node.tag in wanted:
            yield node
            above[-1].remove(node)


def read_sheet_rows(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """(row number, cells) of the first sheet of an .xlsx file, cells as text, one row at a time."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            with z.open("xl/sharedStrings.xml") as file:
                shared = [_text(si) for si in _elements(file, "si")]
        sheets = sorted(n for n in z.namelist() if n.startswith("xl/worksheets/sheet") and n.endswith(".xml"))
        with z.open(sheets[0]) as file:
            for row in _elements(file, "row"):
                cells: dict[int, str | None] = {}
                for c in row.findall("m:c", _NS):
                    ref = _CELL_REF.match(c.get("r", ""))
                    idx = _column_index(ref.group(1)) if ref else len(cells)
                    kind = c.get("t")
                    v = c.find("m:v", _NS)
                    if kind == "s" and v is not None:
                        cells[idx] = shared[int(v.text)]
                    elif kind == "inlineStr":
                        cells[idx] = _text(c)
                    else:
                        cells[idx] = v.text if v is not None else None
                width = max(cells) + 1 if cells else 0
                yield int(row.get("r")), [cells.get(i) for i in range(width)]


def _parse(skip_rows: int):
    def run(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                name = path.rsplit("/", 1)[-1]
                rows = ((name, number, cells) for number, cells in read_sheet_rows(bytes(content)) if number > skip_rows)
                while some := list(islice(rows, ROWS_AT_ONCE)):
                    yield pd.DataFrame(some, columns=["source_file", "source_row", "cells"])
    return run


def ingest_workbooks(spark: SparkSession, path: str, columns: list[str] | None = None,
                     skip_rows: int = 2, glob: str = "*.xlsx") -> DataFrame:
    """Rows of every workbook under ``path``: banner and header skipped, cells as text.

    With ``columns`` the cells are named by position (surplus cells are cut,
    missing ones are NULL); otherwise the ``cells`` array is returned.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    rows = files.select("path", "content").mapInPandas(_parse(skip_rows), ROW_SCHEMA)
    if columns is None:
        return rows
    return rows.select(*[F.try_element_at("cells", F.lit(i + 1)).alias(c) for i, c in enumerate(columns)],
                       "source_file", "source_row")


ship_by_value(__name__)
