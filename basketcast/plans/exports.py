"""Export jobs: saved prediction sets, a single sorted file, user batches."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast import defaults
from basketcast.operators import cart, features
from basketcast.plans.tables import Tables
from basketcast.session import job_dir
from basketcast.sources import sinks, tables


def _new_folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    return f"{job_dir(spark, job, tables_dir)}/{uuid.uuid4().hex}"


def _catalog_pairs(t: Tables) -> DataFrame:
    return cart.restrict_to_catalog(cart.cart_not_bought(t.log()), t.catalog())


def saved_pairs_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the catalog cart-rule pairs to a new folder and read them back typed."""
    path = _new_folder(spark, "saved_pairs", tables_dir)
    sinks.write_result(_catalog_pairs(Tables(spark, tables_dir)), path)
    return tables.read_pairs(spark, path)


def single_file_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the user feature table as exactly one file sorted by user, and report
    each user's 1-based position in that file."""
    path = _new_folder(spark, "single_file_export", tables_dir)
    users = features.user_features(Tables(spark, tables_dir).log())
    sinks.write_result(users, path, single_file=True, order_by=["user_id"])
    written = spark.read.parquet(path)
    files = written.inputFiles()
    if len(files) != 1:
        raise RuntimeError(f"expected one data file in {path}, found {len(files)}")
    return sinks.with_row_position(written.select("user_id"), "position")


def export_by_user_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the catalog cart-rule pairs in 50 user batches, one folder per batch,
    and read them back with their batch."""
    path = _new_folder(spark, "export_by_user_batch", tables_dir)
    pairs = _catalog_pairs(Tables(spark, tables_dir))
    batched = pairs.withColumn("user_batch", F.pmod(F.col("user_id"), F.lit(defaults.USER_BATCHES)).cast("int"))
    sinks.write_partitioned(batched, path, ["user_batch"])
    back = spark.read.schema("user_id long, item_id long, user_batch int").parquet(path)
    return back.select("user_batch", "user_id", "item_id")
