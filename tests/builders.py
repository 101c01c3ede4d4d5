"""Small raw tables built row by row for tests (all values are made up)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fuelgrid.schemas import RAW_SCHEMAS


def raw_frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = RAW_SCHEMAS[table]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def landing_folder(spark: SparkSession, folder: str, **tables: list[dict]) -> str:
    """Writes raw tables as the jobs find them; tables that aren't given are left out."""
    for table, rows in tables.items():
        raw_frame(spark, table, rows).write.parquet(f"{folder}/{table}.parquet")
    return folder
