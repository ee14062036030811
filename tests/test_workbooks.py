"""Landed workbooks: every file against a separate reading of its cells, and made-up odd sheets."""

from __future__ import annotations

import datetime as dt
import html
import io
import re
import zipfile

import pyarrow.parquet as pq

from epicurve.plans import landed_jobs
from epicurve.schemas import SHEET_COLUMNS
from epicurve.sources import workbooks
from tests.tables import write_workbook

NAMES = {sheet: [header for header, _ in columns] for sheet, columns in SHEET_COLUMNS.items()}


def _day(text, is_number):
    """The day of a cell, by trying each way of writing one."""
    if text is None:
        return None
    if is_number:
        return dt.date(1899, 12, 30) + dt.timedelta(days=int(float(text)))
    for pattern in ("%Y-%m-%d", "%m/%d/%Y"):
        try:
            return dt.datetime.strptime(text, pattern).date()
        except ValueError:
            pass
    return None


def _rows(content):
    """(sheet, row number, county, day, count), read with regular expressions."""
    book = zipfile.ZipFile(io.BytesIO(content))
    part = lambda name: book.read(name).decode("utf-8")
    strings = [html.unescape(s) for s in re.findall(r"<si><t[^>]*>(.*?)</t></si>", part("xl/sharedStrings.xml"), re.S)]
    links = dict(re.findall(r'Id="(\w+)"[^>]*?Target="([^"]+)"', part("xl/_rels/workbook.xml.rels")))
    for sheet, link in re.findall(r'<sheet name="(\w+)"[^>]*r:id="(\w+)"', part("xl/workbook.xml")):
        if sheet not in NAMES:
            continue
        header = {}
        for number, body in re.findall(r'<row r="(\d+)"[^>]*>(.*?)</row>', part("xl/" + links[link]), re.S):
            cells = {}
            for letter, attributes, value in re.findall(r'<c r="([A-Z]+)\d+"([^>]*)>(?:<v>|<is><t>)(.*?)</', body):
                cells[letter] = (strings[int(value)] if 't="s"' in attributes else value, "t=" not in attributes)
            if number == "1":
                header = {text: letter for letter, (text, _) in cells.items()}
            elif cells:
                county, day, count = (cells.get(header[name], (None, None)) for name in NAMES[sheet])
                yield sheet, int(number), county[0], _day(*day), None if count[0] is None else int(float(count[0]))


def test_every_landed_workbook(spark, medium_dir):
    last = {}
    for f in sorted(pq.read_table(f"{medium_dir}/landed_files.parquet").to_pylist(), key=lambda f: (f["landed_at"], f["file_id"])):
        if f["kind"] == "workbook":
            last[f["name"]] = f
    want = [(f["file_id"], *row) for f in last.values() for row in _rows(f["content"])]
    got = [tuple(r) for r in landed_jobs.workbook_file_ingest(spark, medium_dir).collect()]
    assert want and sorted(got, key=str) == sorted(want, key=str)


def _read(spark, path):
    files = spark.createDataFrame([(7, bytearray(path.read_bytes()))], "file_id bigint, content binary")
    return {(r.sheet, r.row_no): (r.county, r.day, r.value) for r in workbooks.sheet_rows(files, "file_id", NAMES).collect()}


def test_days_blanks_and_moved_columns(spark, tmp_path):
    # Made-up counts; 43891 is the serial of 2020-03-01.
    write_workbook(
        tmp_path / "a.xlsx",
        {
            "Deaths": [["Deaths", "Other", "County", "Day"], [1, None, "King", 43891.75], [None, "a remark", None, None]],
            "Cases": [
                ["County", "NewPos_All", "Day"],
                ["King", 5, "12/5/2020"],
                [None, None, None],
                ["King", 5, "12/5/2020"],
                ["Lane", 2, "2020-12-05"],
                ["Lane", None, "pending"],
                ["Lane", 3, "13/40/2020"],
                ["Lane", 3, "43891"],
                ["Lane", 3, 9e15],
                ["Lane", "n/a", -1],
            ],
            "Notes": [["County"], ["ignored"]],
        },
    )
    december, march = dt.date(2020, 12, 5), dt.date(2020, 3, 1)
    assert _read(spark, tmp_path / "a.xlsx") == {
        ("Deaths", 2): ("King", march, 1),
        ("Deaths", 3): (None, None, None),
        ("Cases", 2): ("King", december, 5),
        ("Cases", 4): ("King", december, 5),
        ("Cases", 5): ("Lane", december, 2),
        ("Cases", 6): ("Lane", None, None),
        ("Cases", 7): ("Lane", None, 3),
        ("Cases", 8): ("Lane", None, 3),
        ("Cases", 9): ("Lane", None, 3),
        ("Cases", 10): ("Lane", dt.date(1899, 12, 29), None),
    }


def test_missing_sheets_and_columns(spark, tmp_path):
    write_workbook(tmp_path / "b.xlsx", {"Cases": [["County", "Other"], ["King", 1]]})
    assert _read(spark, tmp_path / "b.xlsx") == {("Cases", 2): ("King", None, None)}
