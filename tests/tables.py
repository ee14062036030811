"""Build small input tables in a fresh folder, with the declared schemas."""

from __future__ import annotations

import datetime as dt
import tempfile
import zipfile

from epicurve.schemas import TABLES
from epicurve.settings import table_path


def write_tables(spark, tables: dict[str, list[tuple]]) -> str:
    """Write each table's rows as ``NAME.parquet`` in a new folder; returns the folder."""
    folder = tempfile.mkdtemp(prefix="epicurve-tables-")
    for name, schema in TABLES.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(table_path(folder, name))
    return folder


def report(report_id, date, county, state, cases, deaths=0, received=None, fips="01001"):
    """One feed line; ``received`` defaults to the evening of its date."""
    if received is None:
        try:
            day = dt.date.fromisoformat(date)
        except (TypeError, ValueError):
            day = dt.date(2020, 1, 1)
        received = dt.datetime.combine(day, dt.time(20, 0))
    return (report_id, date, county, state, fips, cases, deaths, received)


def census_row(census_id, stname, ctyname, tot_pop, year=10, agegrp=0):
    return (census_id, 50, 1, 1, stname, ctyname, year, agegrp, tot_pop, None, None)


def write_workbook(path, sheets):
    """Write a minimal workbook: {sheet: [[cell, ...], ...]}; str cells go to shared strings."""
    strings, index = [], {}

    def cell(ref, v):
        if isinstance(v, str):
            if v not in index:
                index[v] = len(strings)
                strings.append(v)
            return f'<c r="{ref}" t="s"><v>{index[v]}</v></c>'
        if v is None:
            return ""
        return f'<c r="{ref}"><v>{v}</v></c>'

    body = {}
    for n, (name, rows) in enumerate(sheets.items(), start=1):
        xml_rows = []
        for r, row in enumerate(rows, start=1):
            cells = "".join(cell(f"{chr(65 + c)}{r}", v) for c, v in enumerate(row))
            xml_rows.append(f'<row r="{r}">{cells}</row>')
        body[f"xl/worksheets/sheet{n}.xml"] = (
            '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
            + "".join(xml_rows) + "</sheetData></worksheet>"
        )
    m = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    r = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    book = f'<workbook xmlns="{m}" xmlns:r="{r}"><sheets>' + "".join(
        f'<sheet name="{name}" sheetId="{n}" r:id="rId{n}"/>' for n, name in enumerate(sheets, start=1)
    ) + "</sheets></workbook>"
    rels = '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
        f'<Relationship Id="rId{n}" Type="worksheet" Target="worksheets/sheet{n}.xml"/>' for n in range(1, len(sheets) + 1)
    ) + "</Relationships>"
    shared = f'<sst xmlns="{m}">' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", shared)
        for name, xml in body.items():
            z.writestr(name, xml)
