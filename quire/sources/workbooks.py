"""Ingest a folder of spreadsheet (.xlsx) survey exports into one table.

A workbook is a zip archive that Spark cannot split, so each file is first taken apart
into its sheets, with the number of rows before each.  The sheets are then decoded by
tasks of their own with the standard library (``zipfile`` and ``xml.etree``), reading cell
values only.  Rows are decoded one by one and handed on in chunks, so a task holds one
compressed sheet and its shared strings.
Every sheet row becomes one output row with its file name and row number; an
export that is longer than a sheet goes on in the next sheet, and its numbering
with it.  Cells stay text, date cells in the form of submission times, and
typing is done afterwards with Spark casts.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import re
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice
from xml.etree import ElementTree

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHEET_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
CHUNK_ROWS = 10_000
COPIED_BYTES = 1 << 20
ROW_TAG = re.compile(rb'<(?:\w+:)?row\b(?:[^>]*?\sr="(\d+)")?')
# Numbers of the built-in formats that show a date or time.
DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    idx = 0
    for ch in letters:
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def _text_of(node) -> str:
    """A cell's text; characters that XML cannot hold are written as ``_xHHHH_``."""
    text = "".join(t.text or "" for t in node.iter(f"{SHEET_NS}t"))
    return re.sub("_x([0-9A-Fa-f]{4})_", lambda code: chr(int(code[1], 16)), text)


def _part(book: zipfile.ZipFile, name: str):
    return ElementTree.fromstring(book.read(name)) if name in book.namelist() else None


def _sheet_paths(book: zipfile.ZipFile) -> list[str]:
    """The archive's sheets in workbook order."""
    targets = {rel.get("Id"): rel.get("Target").lstrip("/")
               for rel in _part(book, "xl/_rels/workbook.xml.rels").iter(f"{PKG_REL_NS}Relationship")}
    paths = [targets[sheet.get(f"{REL_NS}id")] for sheet in _part(book, "xl/workbook.xml").iter(f"{SHEET_NS}sheet")]
    return [path if path.startswith("xl/") else f"xl/{path}" for path in paths]


def _date_styles(book: zipfile.ZipFile) -> set[str]:
    """The style numbers whose cells show a date."""
    styles = _part(book, "xl/styles.xml")
    if styles is None:
        return set()
    shown = {int(form.get("numFmtId")) for form in styles.iter(f"{SHEET_NS}numFmt")
             if re.search("[ymdhs]", re.sub(r'"[^"]*"|\\.|\[[^]]*]', "", form.get("formatCode").lower()))}
    cells = styles.find(f"{SHEET_NS}cellXfs")
    return {str(k) for k, style in enumerate(cells if cells is not None else [])
            if int(style.get("numFmtId", 0)) in DATE_FORMATS | shown}


def _date_text(serial: str, first_day: dt.datetime) -> str:
    """A date cell's day number as ``yyyy-MM-dd HH:mm:ss.SSS``."""
    moment = first_day + dt.timedelta(milliseconds=round(float(serial) * 86_400_000))
    return moment.isoformat(" ", "milliseconds")


def read_sheet_rows(content: bytes, only: int | None = None, start: int = 0) -> Iterator[tuple[int, dict[int, str]]]:
    """(row number, {column index: cell text}) for each row of a workbook's sheets.

    The first sheet keeps its own row numbers.  Later sheets repeat the header,
    which is left out, and their rows are numbered on from the sheet before.  With
    ``only``, just that sheet is read, and ``start`` rows lie before it.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        strings, dates, last = _part(book, "xl/sharedStrings.xml"), _date_styles(book), 0
        shared = [] if strings is None else [_text_of(si) for si in strings.iter(f"{SHEET_NS}si")]
        settings = _part(book, "xl/workbook.xml").find(f"{SHEET_NS}workbookPr")
        late = settings is not None and settings.get("date1904") in ("1", "true")
        first_day = dt.datetime(1904, 1, 1) if late else dt.datetime(1899, 12, 30)

        def value(cell) -> str | None:
            kind = cell.get("t")
            if kind == "inlineStr":
                return _text_of(cell)
            stored = cell.findtext(f"{SHEET_NS}v")
            if stored is None or kind == "s":
                return None if stored is None else shared[int(stored)]
            return _date_text(stored, first_day) if cell.get("s") in dates and kind in (None, "n") else stored

        for number, path in enumerate(_sheet_paths(book)):
            if only not in (None, number):
                continue
            before, at, rows = start if only is not None else last - 1 if number else 0, 0, None
            with book.open(path) as sheet:
                for event, node in ElementTree.iterparse(sheet, ("start", "end")):
                    if event == "start" and node.tag == f"{SHEET_NS}sheetData":
                        rows = node
                    if event == "start" or node.tag != f"{SHEET_NS}row":
                        continue
                    at = int(node.get("r") or at + 1)
                    cells: dict[int, str] = {}
                    for cell in node.iter(f"{SHEET_NS}c"):
                        column = _column_index(cell.get("r")) if cell.get("r") else max(cells, default=-1) + 1
                        cells[column] = value(cell)
                    if not number or at > 1:
                        last = before + at
                        yield last, {column: text for column, text in cells.items() if text is not None}
                    rows.remove(node)


def split_sheets(content: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Each sheet's number, the rows before it, and the workbook without the other sheets."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        sheets, start = _sheet_paths(book), 0
        for number, path in enumerate(sheets):
            own, at, rest = io.BytesIO(), 0, b""
            with zipfile.ZipFile(own, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as part:
                for name in book.namelist():
                    if name not in sheets:
                        part.writestr(name, book.read(name))
                with book.open(path) as source, part.open(path, "w", force_zip64=True) as target:
                    while piece := source.read(COPIED_BYTES):
                        target.write(piece)
                        tags, bracket, rest = (rest + piece).rpartition(b">")
                        for row in ROW_TAG.finditer(tags + bracket):
                            at = int(row[1] or at + 1)
            yield number, start, own.getvalue()
            start += max(at - 1, 0)


def _cut_into_sheets(batches):
    import pandas as pd

    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            header = next((cells for _, cells in read_sheet_rows(content, only=0)), {})
            for number, start, part in split_sheets(content):
                yield pd.DataFrame({"path": [path], "sheet": [number], "start": [start], "columns": [list(header)],
                                    "headers": [list(header.values())], "content": [part]})


def _decoder(columns: Mapping[str, str]):
    names = ["source_file", "row_id", *columns.values()]

    def decode(batches):
        import pandas as pd

        for batch in batches:
            for path, sheet, start, places, headers, content in batch.itertuples(index=False, name=None):
                where = {name.strip(): int(i) for i, name in zip(places, headers)}
                records = []
                rows = read_sheet_rows(content, sheet, start)
                for number, cells in rows if sheet else islice(rows, 1, None):
                    records.append((os.path.basename(path), number, *(cells.get(where.get(header)) for header in columns)))
                    if len(records) == CHUNK_ROWS:
                        yield pd.DataFrame.from_records(records, columns=names)
                        records = []
                yield pd.DataFrame.from_records(records, columns=names)
    return decode


def ingest_workbooks(spark: SparkSession, folder: str, columns: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Text cells of every ``.xlsx`` file in ``folder``, matched to ``columns`` by header.

    ``columns`` lists the headers to read, or maps each header to the column name
    it gets.  Output columns: ``source_file``, ``row_id`` (row number, the header
    being row 1) and one text column for each of them; a header absent from a file
    gives nulls.

    A first pass only takes the files apart, so the sheets of a long workbook are decoded
    by different tasks.
    """
    named = dict(columns) if isinstance(columns, Mapping) else {name: name for name in columns}
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", True).load(folder).select("path", "content"))
    schema = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("row_id", T.LongType())]
                          + [T.StructField(c, T.StringType()) for c in named.values()])
    sheets = files.mapInPandas(_cut_into_sheets, "path string, sheet int, start long, columns array<int>, "
                                                 "headers array<string>, content binary")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return sheets.repartition(tasks, "path", "sheet").mapInPandas(_decoder(named), schema)


def type_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast text columns to ``schema``'s types; unreadable cells become null."""
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) if f.name in df.columns
                       else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
