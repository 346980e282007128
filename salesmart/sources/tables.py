"""Typed raw tables stored as Parquet under one folder.

``purchases`` is the order fact, ``buyers`` and ``goods`` the customer and product dimensions,
``landing_lines`` and ``delivered_lines`` the text of delivered CSV files and ``allowed_values`` the stated value
domains. Reads are lazy, so Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("purchases", "buyers", "goods", "landing_lines", "delivered_lines", "allowed_values")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


@dataclass(frozen=True)
class SalesTables:
    """Lazy handles on the raw tables of one data folder."""

    spark: SparkSession
    root: str

    @property
    def purchases(self) -> DataFrame:
        return read_table(self.spark, self.root, "purchases")

    @property
    def buyers(self) -> DataFrame:
        return read_table(self.spark, self.root, "buyers")

    @property
    def goods(self) -> DataFrame:
        return read_table(self.spark, self.root, "goods")

    @property
    def landing_lines(self) -> DataFrame:
        return read_table(self.spark, self.root, "landing_lines")

    @property
    def delivered_lines(self) -> DataFrame:
        return read_table(self.spark, self.root, "delivered_lines")

    @property
    def allowed_values(self) -> DataFrame:
        return read_table(self.spark, self.root, "allowed_values")

    @property
    def orders(self) -> DataFrame:
        """The order fact in the raw seven-column shape (delivery time dropped)."""
        return self.purchases.drop("loaded_at")

    @property
    def customers(self) -> DataFrame:
        return self.buyers.drop("loaded_at")

    @property
    def products(self) -> DataFrame:
        return self.goods.drop("loaded_at")


def sales_tables(spark: SparkSession, root: str) -> SalesTables:
    return SalesTables(spark, root)
