"""The warehouse as headerless tab-separated text, and tables restored from it by position."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.plans.month import Month, work_dir
from ledgerline.plans.warehouse import DIMENSIONS

TRANSACTIONS = T.StructType([f for f in schemas.FACT_SCHEMA.fields if f.name != "trans_day"])
TABLES = {d: schemas.DIMENSIONS[d].history_schema() for d in DIMENSIONS} | {"transactions": TRANSACTIONS}

#: Characters that would end a field or a line, and what stands for them. A null is a lone ``\\N``.
MARKS = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}
NULL = r"\N"


def as_text(name: str, kind: T.DataType) -> Column:
    """A value as text that reads back as the same value: times with six digits after the second, the rest as Spark writes it."""
    text = F.col(name).cast("string")
    if isinstance(kind, T.TimestampNTZType):
        return F.when(F.instr(text, ".") > 0, F.rpad(text, 26, "0")).otherwise(F.concat(text, F.lit(".000000")))
    return text


def fields_of(rows: DataFrame, schema: T.StructType) -> Column:
    return F.array(*[as_text(f.name, f.dataType) for f in schema.fields])


def _escaped(field: Column) -> Column:
    marked = F.replace(field, F.lit("\\"), F.lit("\\\\"))
    for character, mark in MARKS.items():
        marked = F.replace(marked, F.lit(character), F.lit(mark))
    return F.coalesce(marked, F.lit(NULL))


def _restored(field: Column) -> Column:
    def part(text: Column) -> Column:
        return reduce(lambda t, pair: F.replace(t, F.lit(pair[1]), F.lit(pair[0])), MARKS.items(), text)

    # Two backslashes are one of the text; only what lies between such pairs has marks.
    return F.when(field != NULL, F.array_join(F.transform(F.split(field, r"\\\\", -1), part), "\\"))


def export_table(rows: DataFrame, schema: T.StructType, path: str) -> None:
    """Write one line a row, fields in the order of ``schema``, in a new folder."""
    rows.select(F.array_join(F.transform(fields_of(rows, schema), _escaped), "\t").alias("value")).write.text(path)


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of an export, typed by position. A line with other fields than ``schema`` has ends the job."""
    fields = F.split("value", "\t", -1)
    fits = F.size(fields) == len(schema.fields)
    lines = spark.read.option("lineSep", "\n").text(path)
    lines = lines.select("value", F.when(fits, fields).otherwise(F.raise_error(F.concat(F.lit("not a row of the table: "), "value"))).alias("fields"))

    def typed(i: int, field: T.StructField) -> Column:
        text = _restored(F.col("fields")[i])
        value = text.try_cast(field.dataType)
        wrong = F.raise_error(F.concat(F.lit(f"{field.name} is no {field.dataType.simpleString()}: "), text)).cast(field.dataType)
        return F.when(text.isNull() | value.isNotNull(), value).otherwise(wrong).alias(field.name)

    return lines.select(*[typed(i, f) for i, f in enumerate(schema.fields)])


def recreate_table(spark: SparkSession, name: str, schema: T.StructType, folder: str) -> None:
    """Drop the table and make it anew, empty and with fixed column types, over a folder of its own.

    The files of a table made this way stay where they are when it is dropped.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{folder}'")


def restore(spark: SparkSession, exports: str, prefix: str = "restored_") -> dict[str, DataFrame]:
    """Recreate every table of the warehouse and fill it from its export; doing so again gives the same tables."""
    for table, schema in TABLES.items():
        recreate_table(spark, prefix + table, schema, work_dir(spark, f"table_{table}"))
        read_export(spark, f"{exports}/{table}", schema).write.insertInto(prefix + table, overwrite=True)
    return {table: spark.table(prefix + table) for table in TABLES}


def warehouse_restore(spark: SparkSession, root: str) -> DataFrame:
    """Export the given histories and the month's fact, restore them, and return the restored rows as text fields."""
    month, exports = Month(spark, root), work_dir(spark, "exports")
    for table, schema in TABLES.items():
        export_table(month.fact if table == "transactions" else month.history(table), schema, f"{exports}/{table}")
    found = [rows.select(F.lit(table).alias("table_name"), fields_of(rows, TABLES[table]).alias("fields")) for table, rows in restore(spark, exports).items()]
    return reduce(DataFrame.unionByName, found)
