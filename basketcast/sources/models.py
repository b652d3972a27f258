"""Saved factor models.

A factor model is two tables, ``(id bigint, features array<float>)`` for the
user side and for the product side (items or categories), and its rank. The
predicted rating of a pair is the dot product of the two vectors. Saving
writes both sides as Parquet under one folder, so training and scoring can
run as separate jobs::

    <model>/user/part-*.parquet
    <model>/product/part-*.parquet
    <model>/meta/part-*.json       {"rank": 10, "product": "category"}
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.sources import schemas

_META_SCHEMA = "rank int, product string"


@dataclass(frozen=True)
class FactorModel:
    """User and product factor tables of one model, both ``(id, features)``."""

    user: DataFrame
    product: DataFrame
    rank: int
    product_kind: str = "product"
    # True when the product side has a proven size bound (a fixed category
    # set); joins then broadcast it instead of shuffling the other side.
    product_bounded: bool = False


def checked_side(side: DataFrame, rank: int, name: str, strict: bool = True) -> DataFrame:
    """One row per id; fails, during execution, when a vector is not ``rank`` long
    or an id repeats.

    With ``strict=False`` exact copies of a row collapse and only ids with
    differing vectors fail. The check groups by id, a partially aggregated
    shuffle that a later join on id reuses.
    """
    bad = F.col("id").isNull() | F.col("features").isNull() | (F.size("features") != F.lit(rank))
    checked = side.where(F.when(bad, F.raise_error(F.lit(f"{name}: vector is not of rank {rank}"))).otherwise(F.lit(True)))
    per_id = checked.groupBy("id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("features").alias("features"), F.max("features").alias("_hi")
    )
    repeated = (F.col("_n") > 1) if strict else (F.col("features") != F.col("_hi"))
    return per_id.where(
        F.when(repeated, F.raise_error(F.lit(f"{name}: an id occurs twice"))).otherwise(F.lit(True))
    ).select("id", "features")


def from_tables(
    user: DataFrame,
    product: DataFrame,
    rank: int,
    product_kind: str,
    check: bool = True,
    strict: bool = True,
    product_bounded: bool = False,
) -> FactorModel:
    if check:
        user = checked_side(user, rank, "user factors", strict)
        product = checked_side(product, rank, f"{product_kind} factors", strict)
    return FactorModel(user=user, product=product, rank=rank, product_kind=product_kind, product_bounded=product_bounded)


def save_model(model: FactorModel, path: str) -> None:
    """Write both sides and the rank to a new folder ``path``."""
    model.user.write.parquet(f"{path}/user")
    model.product.write.parquet(f"{path}/product")
    spark = model.user.sparkSession
    spark.createDataFrame([(model.rank, model.product_kind)], _META_SCHEMA).coalesce(1).write.json(f"{path}/meta")


def load_model(spark: SparkSession, path: str, check: bool = True) -> FactorModel:
    """Read a model written by :func:`save_model`, checking rank and unique ids."""
    meta = spark.read.schema(_META_SCHEMA).json(f"{path}/meta").first()
    if meta is None:
        raise FileNotFoundError(f"no model metadata under {path}")
    user = spark.read.schema(schemas.FACTORS).parquet(f"{path}/user")
    product = spark.read.schema(schemas.FACTORS).parquet(f"{path}/product")
    return from_tables(
        user, product, int(meta["rank"]), meta["product"], check=check, product_bounded=meta["product"] == "category"
    )


def from_als_model(model, product_kind: str) -> FactorModel:
    """A factor model from a fitted Spark ML ``ALSModel``."""
    user = model.userFactors.select(F.col("id").cast("long").alias("id"), F.col("features").cast("array<float>"))
    product = model.itemFactors.select(F.col("id").cast("long").alias("id"), F.col("features").cast("array<float>"))
    return FactorModel(
        user=user, product=product, rank=model.rank, product_kind=product_kind, product_bounded=product_kind == "category"
    )


def load_als_model(path: str, product_kind: str) -> FactorModel:
    """A factor model from a folder written by Spark ML's ``ALSModel.save``."""
    from pyspark.ml.recommendation import ALSModel

    return from_als_model(ALSModel.load(path), product_kind)


MATRIX_FACTORIZATION = "org.apache.spark.mllib.recommendation.MatrixFactorizationModel"


def save_matrix_factorization(model: FactorModel, path: str) -> None:
    """Write ``model`` to a new folder in the format of Spark's ``MatrixFactorizationModel``,
    for jobs that still load it. Its ids are 32-bit integers; writing fails for any other."""
    wide = F.raise_error(F.concat(F.lit("id beyond 32 bits: "), F.col("id").cast("string"))).cast("int")
    narrow = F.when(F.col("id").between(-(2**31), 2**31 - 1), F.col("id").cast("int")).otherwise(wide)
    for side, rows in (("user", model.user), ("product", model.product)):
        rows.select(narrow.alias("id"), F.col("features").cast("array<double>")).write.parquet(f"{path}/data/{side}")
    metadata = json.dumps({"class": MATRIX_FACTORIZATION, "version": "1.0", "rank": model.rank})
    model.user.sparkSession.createDataFrame([(metadata,)], "value string").coalesce(1).write.text(f"{path}/metadata")


def load_matrix_factorization(spark: SparkSession, path: str, product_kind: str) -> FactorModel:
    """A factor model from a folder written by Spark's ``MatrixFactorizationModel.save``, with
    the version checked at once, and rank and unique ids when its vectors are read."""
    first = spark.read.text(f"{path}/metadata").first()
    metadata = json.loads(first[0]) if first else {}
    if (metadata.get("class"), metadata.get("version")) != (MATRIX_FACTORIZATION, "1.0"):
        raise ValueError(f"{path} holds no matrix-factorization model of version 1.0")
    sides = (
        spark.read.parquet(f"{path}/data/{side}").select(F.col("id").cast("long").alias("id"), "features")
        for side in ("user", "product")
    )
    return from_tables(*sides, int(metadata["rank"]), product_kind, product_bounded=product_kind == "category")
