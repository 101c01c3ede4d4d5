"""Raw registry tables landed as Parquet, one ``<table>.parquet`` per export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fuelgrid.schemas import RAW_SCHEMAS

RAW_TABLES = tuple(RAW_SCHEMAS)


def raw_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """The scan of one raw table with its explicit all-text schema (no inference)."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(raw_path(source_dir, table))


def read_raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All five raw tables of a landing folder, keyed by table name."""
    return {t: read_raw(spark, source_dir, t) for t in RAW_TABLES}
