"""Workbook files as rows: hand-made files with odd cells, and the landed ones against a plain loop."""

from __future__ import annotations

import datetime as dt
import io
import re
import xml.etree.ElementTree as ET
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.plans import workbooks
from ledgerline.plans.month import Month
from ledgerline.plans.workbooks import WorkbookMonth
from ledgerline.sources.workbook import read_workbooks, workbooks_in
from tests.conftest import data_dir, rows_of_spark

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
SCHEMA = T.StructType(
    [
        T.StructField("trans_id", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("city", T.StringType()),
        T.StructField("valid_to", T.DateType()),
    ]
)


def workbook(rows: str, strings: list[str], date1904: bool = False) -> bytes:
    pr = '<workbookPr date1904="1"/>' if date1904 else ""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">{pr}<sheets><sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="x"><Relationship Id="rId8" Type="{REL}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
            f'<Relationship Id="rId7" Type="{REL}/worksheet" Target="worksheets/data.xml"/></Relationships>',
        )
        z.writestr("xl/worksheets/data.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">' + "".join(f'<si><r><t xml:space="preserve">{s}</t></r></si>' for s in strings) + "</sst>")
    return out.getvalue()


HEADER = '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c><c r="D1" t="s"><v>3</v></c><c r="AF1" t="s"><v>4</v></c></row>'
STRINGS = ["city", "trans_id", "date", "amount", "valid_to", " Город "]


def test_kinds_of_cells(spark, tmp_path):
    # Made-up transactions for the test.
    first = HEADER + (
        '<row r="2"><c r="A2" t="s"><v>5</v></c><c r="B2"><v>1.00000000001E11</v></c><c r="C2"><v>45901.5</v></c><c r="D2"><v>12.345</v></c><c r="AF2"><v>45930</v></c></row>'
        '<row r="3"/><row r="4"><c r="A4" t="inlineStr"><is><t>X</t></is></c><c r="B4" t="str"><v>007</v></c><c r="C4" t="s"><v>5</v></c>'
        '<c r="D4" t="inlineStr"><is><t>n/a</t></is></c><c r="AF4"><v>59</v></c></row>'
        '<row r="5"><c r="B5"><v>7.50</v></c><c r="C5" t="d"><v>2025-09-02T00:00:01</v></c><c r="AF5"><v>61</v></c></row>'
    )
    second = HEADER + '<row r="2"><c r="A2" t="s"><v>5</v></c><c r="B2"><v>7.0</v></c><c r="C2"><v>44439.25</v></c><c r="D2"><v>1</v></c></row>'
    files = {
        "a.xlsx": workbook(first, STRINGS), "b.xlsx": workbook(second, STRINGS, date1904=True), "cut.xlsx": workbook(first, STRINGS)[:300],
        "narrow.xlsx": workbook(HEADER, ["city", "trans_id", "date", "amount", "other"]), "bare.xlsx": workbook(HEADER, STRINGS),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    empty = spark.createDataFrame([("empty.xlsx", b""), ("none.xlsx", None)], "file_name string, content binary")
    found = read_workbooks(workbooks_in(spark, str(tmp_path)).unionByName(empty), SCHEMA).collect()
    assert sorted((tuple(r)[:6] for r in found if r.is_row), key=repr) == sorted(
        [
            ("100000000001", dt.datetime(2025, 9, 1, 12), Decimal("12.35"), " Город ", dt.date(2025, 9, 30), "a.xlsx"),
            ("007", None, None, "X", dt.date(1900, 2, 28), "a.xlsx"),
            ("7.5", dt.datetime(2025, 9, 2, 0, 0, 1), None, None, dt.date(1900, 3, 1), "a.xlsx"),
            ("7", dt.datetime(2025, 9, 1, 6), Decimal("1.00"), " Город ", None, "b.xlsx"),
        ],
        key=repr,
    )
    assert {(r.file_name, r.problem) for r in found if not r.is_row} == {
        ("cut.xlsx", "unreadable"), ("empty.xlsx", "unreadable"), ("none.xlsx", "unreadable"), ("narrow.xlsx", "missing_column"), ("bare.xlsx", None)
    }


def by_loop(files) -> tuple[set, list]:
    """The refused names and the fact rows of landed files, read one after the other."""
    refused, rows, taken = set(), [], set()
    name_of = f"{{{MAIN}}}"
    for file in sorted(files, key=lambda f: (f.landed_ts, f.workbook_id)):
        digits = re.search(r"\d{8}", file.file_name)
        if not file.file_name.endswith(".xlsx") or file.file_name in taken or file.file_name.startswith("~$") or not digits:
            continue
        taken.add(file.file_name)
        day = dt.datetime.strptime(digits[0], "%d%m%Y").date()
        try:
            book = zipfile.ZipFile(io.BytesIO(file.content))
        except zipfile.BadZipFile:
            refused.add(file.file_name)
            continue
        base = dt.datetime(1904, 1, 1) if b"date1904" in book.read("xl/workbook.xml") else dt.datetime(1899, 12, 30)
        sheet = "xl/" + re.search(rb'"rId1"[^>]*Target="([^"]+)"', book.read("xl/_rels/workbook.xml.rels"))[1].decode()
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            shared = ["".join(t.text or "" for t in si.iter(name_of + "t")) for si in ET.fromstring(book.read("xl/sharedStrings.xml"))]
        table, blocked, own = [], False, set()
        for row in ET.fromstring(book.read(sheet)).iter(name_of + "row"):
            values = {}
            for c in row:
                value = c.findtext(name_of + "v")
                if c.get("t") == "s":
                    value = shared[int(value)]
                elif c.get("t") == "inlineStr":
                    value = "".join(t.text or "" for t in c.iter(name_of + "t"))
                values[re.match("[A-Z]+", c.get("r"))[0]] = value
            table.append(values)
        for values in table[1:]:
            row = {table[0][at]: v for at, v in values.items() if at in table[0]}
            when = "date" in row and base + dt.timedelta(milliseconds=round(float(row["date"]) * 86_400_000))
            if when and when.date() == day:
                blocked |= any(row.get(c) is None for c in schemas.BLOCKING_COLUMNS)
                amount = round(float(row.get("amount") or 0), 2)
                own.add((row.get("trans_id") or "", when, row.get("card") or "", row.get("oper_type") or "", amount, row.get("oper_result") or "", row.get("terminal") or "", day, file.file_name))
        refused |= {file.file_name} if blocked else set()
        rows += [] if blocked else own
    return refused, sorted(rows, key=repr)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_landed_workbooks_are_loaded(spark, folder):
    root = data_dir(folder)
    refused, rows = by_loop(WorkbookMonth(spark, root).landed.collect())
    assert rows_of_spark(workbooks.workbook_load(spark, root)) == rows
    month = WorkbookMonth(spark, root)
    assert {r.file_name for r in month.discovery.where("status = 'ok'").join(month.accepted_files, "file_name", "left_anti").collect()} | {
        r.file_name for r in month.discovery.where("status = 'unreadable'").collect()
    } == refused


def test_backfill_equals_that_of_the_decoded_rows(spark, tmp_path, monkeypatch):
    root = data_dir("sf0.01")
    month = WorkbookMonth(spark, root)
    feed, landed = month.feed, month.discovery.where("status = 'ok'").select("file_name", F.col("first_landed").alias("landed_ts"))
    found = rows_of_spark(workbooks.workbook_backfill(spark, root))
    monkeypatch.setattr(workbooks, "WorkbookMonth", Month)
    monkeypatch.setattr(Month, "feed", feed)
    monkeypatch.setattr(Month, "landed", landed)
    assert found == rows_of_spark(workbooks.workbook_backfill(spark, root)) != []
