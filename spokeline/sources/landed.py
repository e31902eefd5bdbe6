"""Reading the landed input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Landed tables: the three workbook sheets and the catalogue crawl.
LANDED_TABLES = ("sheet_transactions", "customer_demographic", "customer_address",
                 "crawl_requests", "catalogue_pages")


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
