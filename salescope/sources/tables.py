"""Reading the raw tables from a folder of Parquet files."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salescope.sources.schemas import RAW_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``: ``NAME.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (no inference pass)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class RetailTables:
    """Lazy handles on the raw tables of one landing folder."""

    spark: SparkSession
    base_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def transactions(self) -> DataFrame:
        return self.table("retail_transactions")

    @property
    def accounts(self) -> DataFrame:
        return self.table("customer_accounts")

    @property
    def account_updates(self) -> DataFrame:
        return self.table("account_updates")

    @property
    def catalog(self) -> DataFrame:
        return self.table("product_catalog")

    @property
    def corrections(self) -> DataFrame:
        return self.table("transaction_corrections")

    @property
    def batches(self) -> DataFrame:
        return self.table("load_batches")
