"""Typed reads of the input tables.  Every read applies an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline import schemas


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a fixed schema; no inference."""
    return spark.read.schema(schema).parquet(path)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """Decoded workbook rows: the 20 feed columns plus the workbook's file_name."""
    schema = T.StructType(schemas.FEED_SCHEMA.fields + [T.StructField("file_name", T.StringType())])
    return read_parquet(spark, table_path(root, "card_feed"), schema)


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet(spark, table_path(root, "landed_files"), schemas.LANDED_SCHEMA)


def read_workbook_listing(spark: SparkSession, root: str) -> DataFrame:
    """Workbook files as they landed, with their bytes."""
    return read_parquet(spark, table_path(root, "landed_workbooks"), schemas.LANDED_WORKBOOKS_SCHEMA)


def read_history(spark: SparkSession, root: str, dimension: str) -> DataFrame:
    spec = schemas.DIMENSIONS[dimension]
    return read_parquet(spark, table_path(root, schemas.HISTORY_TABLES[dimension]), spec.history_schema())


def read_disputes(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet(spark, table_path(root, "disputes"), schemas.DISPUTES_SCHEMA)
