"""Readers for the behaviour log, the item catalog and the saved factor tables.

Inputs are read with their declared schema, never inferred. Parquet is the
default; the headerless comma-separated text of the original deliveries is
supported through ``fmt='csv'``. Checks are lazy: they are expressions
evaluated by whatever action consumes the DataFrame, so checking costs no
extra pass over the data.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketcast.defaults import BEHAVIORS
from basketcast.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _fail_unless(df: DataFrame, ok: Column, message: str) -> DataFrame:
    """Keep every row, raising ``message`` during execution when a row breaks ``ok``.

    A filter, unlike a projected column, is never pruned away, so the check
    runs whatever columns later steps select.
    """
    return df.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(F.lit(message))))


def require_not_null(df: DataFrame, columns: Iterable[str], table: str) -> DataFrame:
    cols = list(columns)
    ok = F.lit(True)
    for c in cols:
        ok = ok & F.col(c).isNotNull()
    return _fail_unless(df, ok, f"{table}: null in a required column ({', '.join(cols)})")


def _read(
    spark: SparkSession, path: str, schema, fmt: str, options: dict | None = None, header: bool = False
) -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "csv":
        # FAILFAST: a malformed line aborts the read instead of becoming nulls.
        reader = reader.options(
            header="true" if header else "false",
            mode="FAILFAST",
            timestampNTZFormat="yyyy-MM-dd HH",
            **(options or {}),
        )
        return reader.csv(path)
    if fmt == "parquet":
        return reader.parquet(path)
    return reader.format(fmt).options(**(options or {})).load(path)


def check_schema(spark: SparkSession, path: str, schema: T.StructType, table: str) -> None:
    """Fail when a Parquet table lacks a declared column or holds it in another type."""
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    wrong = [f"{f.name} {f.dataType.simpleString()}" for f in schema.fields if found.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"{table}: missing or of another type: {', '.join(wrong)}")


def check_behavior_log(log: DataFrame) -> DataFrame:
    """Fail on null required fields, unknown behaviour codes or times off the hour."""
    log = require_not_null(log, schemas.BEHAVIOR_LOG_REQUIRED, "behavior_log")
    log = _fail_unless(
        log, F.col("behavior").isin(*BEHAVIORS), "behavior_log: behavior outside 1 to 4"
    )
    return _fail_unless(
        log,
        (F.minute("ts") == 0) & (F.extract(F.lit("SECOND"), "ts") == 0),
        "behavior_log: ts is not on a whole hour",
    )


def read_behavior_log(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    check: bool = False,
    options: dict | None = None,
    header: bool = False,
) -> DataFrame:
    """The behaviour log with its declared schema; ``check`` adds the row checks.

    Text logs are headerless six-field CSV unless ``header`` says otherwise.
    """
    if check and fmt == "parquet":
        check_schema(spark, path, schemas.BEHAVIOR_LOG, "behavior_log")
    log = _read(spark, path, schemas.BEHAVIOR_LOG, fmt, options, header)
    return check_behavior_log(log) if check else log


def read_item_catalog(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    check: bool = False,
    options: dict | None = None,
    header: bool = False,
) -> DataFrame:
    """The item catalog; repeated listings are kept, so callers use it as a set."""
    if check and fmt == "parquet":
        check_schema(spark, path, schemas.ITEM_CATALOG, "item_catalog")
    catalog = _read(spark, path, schemas.ITEM_CATALOG, fmt, options, header)
    return require_not_null(catalog, schemas.ITEM_CATALOG_REQUIRED, "item_catalog") if check else catalog


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.LOG_LINES).parquet(path)


def read_user_factors(spark: SparkSession, path: str, model: str) -> DataFrame:
    """User side ``(id, features)`` of the named model (``'category'`` or ``'item'``)."""
    uf = spark.read.schema(schemas.USER_FACTORS).parquet(path)
    return uf.where(F.col("model") == model).select(F.col("user_id").alias("id"), "features")


def read_product_factors(spark: SparkSession, path: str, id_col: str) -> DataFrame:
    """Product side ``(id, features)`` of a factor table keyed by ``id_col``."""
    schema = schemas.ITEM_FACTORS if id_col == "item_id" else schemas.CATEGORY_FACTORS
    return spark.read.schema(schema).parquet(path).select(F.col(id_col).alias("id"), "features")


def read_pairs(spark: SparkSession, paths: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Saved ``(user_id, item_id)`` prediction sets, typed."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.schema(schemas.PAIRS)
    if fmt == "csv":
        return reader.options(header="false", mode="FAILFAST").csv(paths)
    return reader.parquet(*paths)
