"""Rows of ``.xlsx`` workbooks in a fixed schema.

A workbook is a zip of XML parts. Python only unzips it; Spark's XML function reads the parts, and column expressions
do the rest. The data is on the first sheet, whose first row names the columns in any order. Text is stored in the cell
or in a table shared by the file. Dates and times are day numbers, counted from 1900 or from 1904.

A file is one task's work, as it can't be split; the rows of different files are read side by side.
"""

from __future__ import annotations

import io
import zipfile
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.functions import ntz

#: Why the rows of a workbook could not be read.
UNREADABLE = "unreadable"
MISSING_COLUMN = "missing_column"

XML = {"ignoreSurroundingSpaces": "false", "ignoreNamespace": "true"}
BOOK = "workbookPr struct<_date1904:string>, sheets struct<sheet:array<struct<_id:string>>>"
LINKS = "Relationship array<struct<_Id:string, _Type:string, _Target:string>>"
TEXT = "t:string, r:array<struct<t:string>>"
STRINGS = f"si array<struct<{TEXT}>>"
SHEET = f"sheetData struct<row:array<struct<c:array<struct<_r:string, _t:string, v:string, is:struct<{TEXT}>>>>>>"


@F.pandas_udf(T.MapType(T.StringType(), T.StringType()))
def xml_parts(contents):
    """The XML parts of each zip by their names; null where it can't be opened."""
    def parts(content):
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as book:
                return {n: book.read(n).decode("utf-8-sig") for n in book.namelist() if n.endswith((".xml", ".rels"))}
        except (zipfile.BadZipFile, zlib.error, EOFError, UnicodeDecodeError, RuntimeError, NotImplementedError, TypeError):
            return None

    return contents.map(parts)


def _text(node: Column) -> Column:
    """Text that stands whole or in runs of different looks."""
    return F.coalesce(node["t"], F.array_join(F.transform(node["r"], lambda r: r["t"]), ""), F.lit(""))


def _part_name(target: Column) -> Column:
    return F.when(target.startswith("/"), F.substr(target, F.lit(2))).otherwise(F.concat(F.lit("xl/"), target))


def _cell(c: Column, strings: Column) -> Column:
    """A cell as its column letters and its content, which is a number, a date in words, or text."""
    kind = F.coalesce(c["_t"], F.lit("n"))
    shared = F.get(strings, F.when(kind == "s", c["v"]).try_cast("int"))
    text = F.when(kind == "s", shared).when(kind == "inlineStr", _text(c["is"])).when(~kind.isin("n", "d"), c["v"])
    return F.struct(
        F.regexp_extract(c["_r"], "^[A-Z]+", 0).alias("at"),
        text.alias("text"),
        F.when(kind == "n", c["v"]).alias("number"),
        F.when(kind == "d", c["v"]).alias("iso"),
    )


def _plain(number: Column) -> Column:
    """A number as digits, without exponent or trailing zeros."""
    exact = number.try_cast("decimal(38,10)")
    return F.when(exact == 0, "0").otherwise(F.coalesce(F.regexp_replace(exact.cast("string"), r"\.?0+$", ""), number))


def _moment(cell: Column) -> Column:
    """A day number as a time, rounded to the millisecond. The 1900 system counts a 29 February that never was."""
    day = cell["number"].try_cast("double")
    start = F.when(F.col("from_1904"), ntz("1904-01-01")).when(day < 60, ntz("1899-12-31")).otherwise(ntz("1899-12-30"))
    # 2,958,466 days after 1900 begins the year 10000.
    counted = F.when(day.between(0, 2958465.99999999), F.timestamp_add("MILLISECOND", F.round(day * 86400000).cast("bigint"), start))
    return F.coalesce(counted, cell["iso"].try_cast("timestamp_ntz"))


def _value(cell: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.StringType):
        return F.coalesce(cell["text"], _plain(cell["number"]), cell["iso"])
    if isinstance(kind, T.DecimalType):
        return F.round(cell["number"].try_cast("decimal(38,10)"), kind.scale).try_cast(kind)
    if isinstance(kind, (T.DateType, T.TimestampNTZType)):
        return _moment(cell).cast(kind)
    raise TypeError(f"no workbook cell is a {kind.simpleString()}")


def read_workbooks(files: DataFrame, schema: T.StructType = schemas.FEED_SCHEMA) -> DataFrame:
    """The rows of workbooks given as ``file_name`` and ``content``.

    Returns the columns of ``schema`` with ``file_name`` and ``problem``. A file that can't be opened, or lacks a column
    of the schema, has one row, which names the problem and nothing else; so has a file without rows, with no problem
    (and ``is_row`` false, as for all of these). Blank cells, and cells of a date or amount column that hold neither,
    are null. Amounts are rounded to the schema's scale; a number in a text column is written in plain digits; other
    text is kept exactly. Rows without any cell are passed over.
    """
    links = F.col("links.Relationship")
    first_sheet = F.filter(links, lambda r: r["_Id"] == F.col("book.sheets.sheet")[0]["_id"])
    shared = F.filter(links, lambda r: r["_Type"].endswith("/sharedStrings"))
    parts = files.select("file_name", xml_parts("content").alias("parts"))
    parts = parts.select(
        "file_name", "parts",
        F.from_xml(F.col("parts")["xl/workbook.xml"], BOOK, XML).alias("book"),
        F.from_xml(F.col("parts")["xl/_rels/workbook.xml.rels"], LINKS, XML).alias("links"),
    )
    strings = F.transform(F.from_xml(F.col("parts")[_part_name(F.get(shared, F.lit(0))["_Target"])], STRINGS, XML)["si"], _text)
    sheet = F.from_xml(F.col("parts")[_part_name(F.get(first_sheet, F.lit(0))["_Target"])], SHEET, XML)["sheetData"]["row"]
    # The shared text is read once a file: as the one element of an array, whose function goes through the rows.
    rows = F.transform(F.array(strings), lambda known: F.transform(sheet, lambda row: F.transform(row["c"], lambda c: _cell(c, known))))[0]
    read = parts.select(
        "file_name",
        F.coalesce(F.col("book.workbookPr._date1904").isin("1", "true"), F.lit(False)).alias("from_1904"),
        F.col("parts").isNull().alias("closed"),
        F.filter(rows, lambda cells: F.size(cells) > 0).alias("rows"),
    )

    def place(name: str) -> Column:
        return F.get(F.filter(F.get("rows", F.lit(0)), lambda cell: cell["text"] == name), F.lit(0))["at"]

    read = read.withColumn("places", F.array(*[place(f.name) for f in schema.fields]))
    lacks = F.exists("places", lambda at: at.isNull())
    problem = F.when(F.col("closed") | F.col("rows").isNull(), UNREADABLE).when(lacks, MISSING_COLUMN)
    data = F.when(problem.isNull(), F.slice("rows", F.lit(2), F.greatest(F.size("rows") - 1, F.lit(0))))
    rows = read.select("file_name", "from_1904", "places", problem.alias("problem"), F.explode_outer(data).alias("cells"))
    letters = F.transform("cells", lambda cell: cell["at"])
    rows = rows.withColumn("letters", letters)
    cells = [F.get("cells", F.array_position("letters", F.col("places")[i]).cast("int") - 1) for i in range(len(schema.fields))]
    rows = rows.select("file_name", "problem", "from_1904", F.col("cells").isNotNull().alias("is_row"), *[c.alias(f.name) for c, f in zip(cells, schema.fields)])
    return rows.select(*[_value(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields], "file_name", "problem", "is_row")


def workbooks_in(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """The workbook files of a folder: ``file_name`` and ``content``. Spark passes over files without any bytes."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), "content")
