"""Many-to-many equi-joins whose output is far larger than their inputs.

Pairing each user with every item of the user's top categories yields
``users(c) x items(c)`` rows per category ``c``. Two things go wrong with a
plain shuffle join at scale: a popular category lands in one task that must
emit a large share of the whole output, and adaptive execution, which sizes
partitions by their input, merges the small inputs into a few partitions
that then produce the large output with little parallelism.

:func:`salted_join` cuts the output of each key into a grid of cells of about
``target_rows`` each. A left row belongs to one band of the grid's rows and is
copied to every cell of it; a right row likewise to one band of columns. Keys
with a small output have a single cell, so only hot keys are copied, and there
is no limit to the number of cells.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.session import shared_dir

DEFAULT_TARGET_ROWS = 2_000_000
#: Columns that name a cell within its key.
CELL = ["_row", "_column"]


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once, for inputs that are read more than once; kept in the
    session's shared checkpoint folder, where it outlives any executor."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Like :func:`checkpointed`, but as Parquet files: wide rows take far less room there, and a
    reader fetches only the columns it needs. The files stay in the session's checkpoint folder."""
    path = f"{shared_dir(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: str,
    right_id: str,
    target_rows: int = DEFAULT_TARGET_ROWS,
    partitions: int | None = None,
    hint: str | None = None,
) -> DataFrame:
    """Inner join of ``left`` and ``right`` on ``key``, for keys of bounded cardinality.

    ``left_id`` and ``right_id`` are the columns that spread a key's rows over
    its grid. Per-key counts are partially aggregated, one row per key, and
    broadcast: use this for keys such as categories, whose number is bounded
    however large the data grows. Both inputs are read twice, for the counts
    and for the join; pass them through :func:`checkpointed` when they are
    costly to derive. ``hint`` names the kind of join, which adaptive execution chooses otherwise.
    """
    l, r = salted_sides(left, right, key, left_id, right_id, target_rows, partitions)
    return l.join(r.hint(hint) if hint else r, [key, *CELL]).drop(*CELL)


def salted_sides(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: str,
    right_id: str,
    target_rows: int = DEFAULT_TARGET_ROWS,
    partitions: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Both inputs of :func:`salted_join` with the cells their rows belong to, partitioned by cell."""
    n = partitions or int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left_counts = left.groupBy(key).agg(F.count(F.lit(1)).cast("double").alias("_nl"))
    right_counts = right.groupBy(key).agg(F.count(F.lit(1)).cast("double").alias("_nr"))
    cells = F.col("_nl") * F.col("_nr") / F.lit(float(target_rows))
    # Right rows are cut only where they alone would fill the side of a square cell.
    columns = F.when(cells > 1, F.ceil(F.col("_nr") / F.lit(math.sqrt(target_rows)))).otherwise(F.lit(1))
    grid = left_counts.join(right_counts, key).select(key, columns.cast("int").alias("_columns"), cells.alias("_cells"))
    grid = F.broadcast(grid.select(key, "_columns", F.ceil(F.col("_cells") / F.col("_columns")).cast("int").alias("_rows")))

    def band(of: str, count: str):
        return F.pmod(F.xxhash64(of), F.col(count)).cast("int")

    def every(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    l = left.join(grid, key).withColumn("_row", band(left_id, "_rows")).withColumn("_column", every("_columns"))
    r = right.join(grid, key).withColumn("_column", band(right_id, "_columns")).withColumn("_row", every("_rows"))
    l, r = (side.drop("_rows", "_columns").repartition(n, key, *CELL) for side in (l, r))
    return l, r
