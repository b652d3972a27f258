"""Named input tables of a folder, read with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from basketcast import defaults
from basketcast.sources import models, tables


@dataclass(frozen=True)
class Tables:
    """The folder ``<tables_dir>/<name>.parquet`` of a session."""

    spark: SparkSession
    tables_dir: str

    def path(self, name: str) -> str:
        return tables.table_path(self.tables_dir, name)

    def log(self, check: bool = False) -> DataFrame:
        return tables.read_behavior_log(self.spark, self.path("behavior_log"), check=check)

    def catalog(self, check: bool = False) -> DataFrame:
        return tables.read_item_catalog(self.spark, self.path("item_catalog"), check=check)

    def log_lines(self) -> DataFrame:
        return tables.read_log_lines(self.spark, self.path("log_lines"))

    def category_model(self, strict: bool = False) -> models.FactorModel:
        """User side ``model = 'category'`` and the category factors."""
        user = tables.read_user_factors(self.spark, self.path("user_factors"), "category")
        product = tables.read_product_factors(self.spark, self.path("category_factors"), "category_id")
        # The category set is fixed, so the category side is safe to broadcast.
        return models.from_tables(user, product, defaults.ALS_RANK, "category", strict=strict, product_bounded=True)

    def item_model(self, strict: bool = False) -> models.FactorModel:
        """User side ``model = 'item'`` and the item factors."""
        user = tables.read_user_factors(self.spark, self.path("user_factors"), "item")
        product = tables.read_product_factors(self.spark, self.path("item_factors"), "item_id")
        return models.from_tables(user, product, defaults.ALS_RANK, "item", strict=strict)
