"""Readers for the request logs and recorded tables, always with a declared schema."""

from pyspark.sql import DataFrame, SparkSession

from leadflow import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from a folder of Parquet tables.

    The schema is declared, never inferred, so a file with extra columns or a
    different column order still yields the documented shape, and filters and
    projections reach the Parquet scan.
    """
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))

