"""XLSX workbooks: one row per sheet row, with sheets and columns found by name.

A workbook is decoded by one task with the standard library (``zipfile`` and
``xml.etree``); workbooks spread over all tasks.  A sheet is read as a stream,
so a long one needs no more memory than a short one.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epicurve.executors import ship_with_tasks
from epicurve.functions.dates import parse_iso_date

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
LINKS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PACKAGE = "{http://schemas.openxmlformats.org/package/2006/relationships}"

#: Day 0 of the 1900 date system, and the serial of its last day, 9999-12-31.
SERIAL_ORIGIN = "1899-12-30"
LAST_SERIAL = 2_958_465

ROWS_PER_BATCH = 20_000


def _strings(book: zipfile.ZipFile) -> list[str]:
    """The workbook's shared texts.  Runs of formatted text are joined, reading aids left out."""
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in [*s.findall(f"{MAIN}t"), *s.findall(f"{MAIN}r/{MAIN}t")]) for s in root]


def _sheet_files(book: zipfile.ZipFile) -> dict[str, str]:
    links = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {link.get("Id"): link.get("Target") for link in links.iter(f"{PACKAGE}Relationship")}
    sheets = ElementTree.fromstring(book.read("xl/workbook.xml")).iter(f"{MAIN}sheet")
    return {s.get("name"): posixpath.join("/xl", targets[s.get(f"{LINKS}id")]).lstrip("/") for s in sheets}


def _cell(cell: ElementTree.Element, strings: Sequence[str]) -> tuple[str, bool] | None:
    """Text of a cell and whether it is a number; None for a blank cell."""
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        text = "".join(t.text or "" for t in cell.iter(f"{MAIN}t"))
    else:
        text = cell.findtext(f"{MAIN}v") or ""
        if kind == "s" and text:
            text = strings[int(text)]
    return (text, kind == "n") if text.strip() else None


def _sheet_rows(stream, strings: Sequence[str]) -> Iterator[tuple[int, dict[int, tuple[str, bool]]]]:
    """(row number, filled cells by column number) of each row that has any.  Rows and cells
    that do not say where they are follow the one before."""
    number, table = 0, None
    for event, row in ElementTree.iterparse(stream, ("start", "end")):
        if event == "start" and row.tag == f"{MAIN}sheetData":
            table = row
        if event == "start" or row.tag != f"{MAIN}row":
            continue
        number = int(row.get("r", number + 1))
        column, cells = 0, {}
        for cell in row.iter(f"{MAIN}c"):
            column += 1
            if letters := re.match("[A-Z]+", cell.get("r", "")):
                column = 0
                for letter in letters[0]:
                    column = column * 26 + ord(letter) - ord("A") + 1
            if filled := _cell(cell, strings):
                cells[column] = filled
        table.clear()
        if cells:
            yield number, cells


def named_cells(content: bytes, sheets: Mapping[str, Sequence[str]]) -> Iterator[tuple[str, int, list]]:
    """(sheet, row number, cells of the wanted columns) for every row with a filled cell below
    row 1 of the named sheets.

    Row 1 holds the column names; of two equal ones the first counts.  A missing
    sheet gives no rows, a blank cell or missing column gives ``(None, None)``.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        strings, paths = _strings(book), _sheet_files(book)
        for sheet in sheets.keys() & paths.keys():
            columns: dict[str, int] = {}
            with book.open(paths[sheet]) as stream:
                for number, cells in _sheet_rows(stream, strings):
                    if number > 1:
                        yield sheet, number, [cells.get(columns.get(name), (None, None)) for name in sheets[sheet]]
                        continue
                    for column, (text, _) in sorted(cells.items()):
                        columns.setdefault(text.strip(), column)


def sheet_rows(files: DataFrame, key: str, sheets: Mapping[str, Sequence[str]]) -> DataFrame:
    """Typed rows of the named sheets of workbooks in column ``content``.

    ``sheets`` gives the names of the county, day and count columns of each sheet.
    Returns the file's ``key``, ``sheet, row_no, county, day, value``: one row per
    sheet row with any filled cell, repeats kept.
    """
    sheets = {sheet: list(names) for sheet, names in sheets.items()}
    columns = ["sheet", "row_no", "county", "day", "day_is_number", "value"]

    def decode(batches):
        for pdf in batches:
            for name, content in zip(pdf[key], pdf["content"], strict=True):
                rows = (
                    (sheet, number, county, day, is_number, value)
                    for sheet, number, ((county, _), (day, is_number), (value, _)) in named_cells(bytes(content), sheets)
                )
                for some in batched(rows, ROWS_PER_BATCH):
                    found = pd.DataFrame(some, columns=columns, dtype=object)
                    found.insert(0, key, name)
                    yield found

    schema = (
        f"{key} {files.schema[key].dataType.simpleString()}, sheet string, row_no bigint, "
        "county string, day string, day_is_number boolean, value string"
    )
    rows = files.select(key, "content").mapInPandas(decode, schema)
    return rows.select(
        key, "sheet", "row_no", "county", day_of("day", "day_is_number").alias("day"), count_of("value").alias("value")
    )


def day_of(text: str, is_number: str) -> Column:
    """The day a cell names: a day serial (any time of day is dropped), ``2020-12-05`` or
    ``12/5/2020`` (month first).  Anything else is NULL."""
    serial = F.floor(F.col(text).try_cast("double"))
    numbered = F.when(
        serial.between(-LAST_SERIAL, LAST_SERIAL), F.date_add(F.lit(SERIAL_ORIGIN).cast("date"), serial.try_cast("int"))
    )
    written = F.trim(F.col(text))
    parts = F.regexp_replace(written, r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", "$3-$1-$2")
    american = F.when(written.contains("/") & parts.rlike("^[0-9]{4}-"), parts.try_cast("date"))
    return F.when(F.col(is_number), numbered).otherwise(F.coalesce(parse_iso_date(written), american))


def count_of(text: str) -> Column:
    return F.col(text).try_cast("double").try_cast("bigint")


ship_with_tasks(sys.modules[__name__])
