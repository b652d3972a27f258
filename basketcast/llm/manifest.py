"""Merkle manifests of datasets: fingerprints that show which rows have changed.

Every row is a leaf. Leaves of a source ascend by id, and runs of 16 nodes are hashed into
their parent until one node, the source's subroot, remains; subroots are combined into the
root in the same way. A manifest is a folder of two tables. ``leaves`` has a row for each row
of the dataset, ``nodes`` one for each inner node with the hashes of its children; both name
their parent, so a recursive query can climb from any leaf to the root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketcast.llm.storage import written

#: Nodes of one parent.
FANOUT = 16
#: Characters of a hash in hexadecimal.
HASH = 64


def row_hash(columns: list[str]) -> Column:
    """SHA-256 over the columns' values, each with its length in bytes; null is a dash."""
    texts = [F.col(c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with their place ``pos`` (from 0) in the order of their group, and its size ``n``.

    Groups are cut at any row, so none has to fit a task.
    """
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ordered = written(ordered.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}))
    runs = ordered.groupBy(group, "part").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    # A group has one run for each partition it reaches.
    every = Window.partitionBy(group)
    before = F.sum("size").over(every.orderBy("part")) - F.col("size") - F.col("first")
    runs = runs.select(F.col(group).alias("of"), F.col("part").alias("in"), before.alias("shift"), F.sum("size").over(every).alias("n"))
    same = F.col(group).eqNullSafe(F.col("of")) & (F.col("part") == F.col("in"))
    return ordered.join(runs, same).withColumn("pos", F.col("row") + F.col("shift")).drop("part", "row", "of", "in", "shift")


def _name(level: int, pos: Column, tree: Column) -> Column:
    return F.concat(F.lit(f"{level}/"), pos.cast("string"), F.coalesce(F.concat(F.lit("/"), tree), F.lit("")))


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level above ``nodes`` (``tree``, ``pos``, ``n``, ``hash``), for trees of several nodes."""
    run = F.array_sort(F.collect_list(F.struct("pos", "hash")))
    above = nodes.where("n > 1").groupBy("tree", F.expr(f"pos div {FANOUT}").alias("up")).agg(F.first("n").alias("n"), run.alias("run"))
    children = F.concat_ws("", "run.hash")
    return above.select(
        "tree", F.col("up").alias("pos"), F.ceil(F.col("n") / FANOUT).alias("n"), F.sha2(children, 256).alias("hash"), children.alias("children")
    )


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels of all trees from the leaves up, each linked to the next; a tree's last node has no parent."""
    levels, level = [], leaves
    while True:
        depth = len(levels)
        link = F.when(F.col("n") > 1, _name(depth + 1, F.expr(f"pos div {FANOUT}"), F.col("tree")))
        levels.append(level.withColumns({"name": _name(depth, F.col("pos"), F.col("tree")), "parent": link, "slot": (F.col("pos") % FANOUT).cast("int")}))
        level = written(_parents(level))
        if level.isEmpty():
            return levels


def write_manifest(rows: DataFrame, path: str, columns: list[str], row_id: str = "doc_id", source: str = "source") -> None:
    """Write the manifest of ``rows`` below ``path``; ``columns`` are those that a leaf covers.

    Sources ascend bytewise after null, ids after null, and rows that share both by their hash.
    A dataset without rows has a manifest without leaves.
    """
    leaves = rows.select(F.col(source).cast("string").alias("tree"), F.col(row_id).alias("id"), row_hash(columns).alias("hash"))
    levels = _levels(written(numbered(leaves, "tree", "id", "hash")))
    levels[0] = levels[0].withColumn("children", F.lit(None).cast("string"))
    nodes = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), levels)
    subroots = nodes.where("parent IS NULL").select(F.lit("*").alias("tree"), F.col("tree").alias("source"), "hash")
    # All subroots are the leaves of one more tree, whose nodes have names of their own.
    crown = _levels(written(numbered(subroots, "tree", "source")))
    above = F.concat(F.lit("top "), "parent")
    top = crown[0].select(F.col("source").alias("of"), above.alias("up"), F.col("slot").alias("at"), F.col("hash").alias("subroot"))
    last = F.col("parent").isNull()
    linked = nodes.join(top, F.col("tree").eqNullSafe(F.col("of"))).withColumns(
        {"slot": F.when(last, F.col("at")).otherwise(F.col("slot")), "parent": F.when(last, F.col("up")).otherwise(F.col("parent"))}
    )
    linked.where("children IS NULL").select(F.col("tree").alias("source"), "id", "hash", "parent", "slot", "subroot").write.parquet(f"{path}/leaves")
    inner = linked.where("children IS NOT NULL").select("name", "parent", "slot", "hash", "children")
    for level in crown[1:]:
        inner = inner.union(level.select(F.concat(F.lit("top "), "name"), above, "slot", "hash", "children"))
    inner.write.parquet(f"{path}/nodes")


def _beside(children: str, slot: str) -> tuple[str, str]:
    """SQL for the hashes before and after the child at ``slot``."""
    return f"left({children}, {HASH} * {slot})", f"substr({children}, {HASH} * {slot} + {HASH + 1})"


# Leaves of one parent share their way up, so they climb as one row: a hash for each of them, and once
# the hashes beside their common way.
_OWN, _WAY = _beside("n.children", "s"), _beside("n.children", "c.slot")
CLIMB = f"""
WITH RECURSIVE climb (run, children, parent, slot, root, folded, above) AS (
    SELECT r.run, coalesce(n.children, ''), n.parent, n.slot, coalesce(n.hash, r.only), if(n.name IS NULL, r.present,
        transform_values(r.present, (s, h) -> sha2(concat({_OWN[0]}, h, {_OWN[1]}), 256))), ''
    FROM {{runs}} r LEFT JOIN {{nodes}} n ON r.run = n.name
    UNION ALL
    SELECT c.run, c.children, n.parent, n.slot, n.hash,
        transform_values(c.folded, (s, h) -> sha2(concat({_WAY[0]}, h, {_WAY[1]}), 256)), concat(c.above, {_WAY[0]}, {_WAY[1]})
    FROM climb c JOIN {{nodes}} n ON c.parent = n.name
)
SELECT run, children, root, folded, above FROM climb WHERE parent IS NULL
"""


def verify_manifest(rows: DataFrame, path: str, columns: list[str], row_id: str = "doc_id", source: str = "source") -> DataFrame:
    """Check ``rows`` against the manifest below ``path``, written for the same ``columns``.

    A row is found by source and id. Its present hash is folded with the stored hashes beside its
    way to the root; the result is the stored root only if the row is as it was. Returns for each row
    of the manifest that is still there ``id``, ``source``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (over
    the hashes beside the way), ``folded_root`` and ``verified``. Rows that share source and id
    are compared in the order of their hashes.
    """
    spark = rows.sparkSession
    same = Window.partitionBy("source", "id").orderBy("hash")
    present = rows.select(F.col(source).cast("string").alias("source"), F.col(row_id).alias("id"), row_hash(columns).alias("hash"))
    present = present.withColumn("copy", F.row_number().over(same)).toDF("its_source", "its_id", "current", "its_copy")
    stored = spark.read.parquet(f"{path}/leaves").withColumn("copy", F.row_number().over(same))
    found = F.col("source").eqNullSafe(F.col("its_source")) & F.col("id").eqNullSafe(F.col("its_id")) & (F.col("copy") == F.col("its_copy"))
    leaves = written(stored.join(present, found).select("source", "id", "hash", "parent", "slot", "subroot", "current"))
    current = F.map_from_entries(F.collect_list(F.struct("slot", "current"))).alias("present")
    runs = leaves.groupBy(F.col("parent").alias("run")).agg(current, F.first("hash").alias("only"))
    climbed = _climb(runs, spark.read.parquet(f"{path}/nodes"))
    before, after = _beside("children", "slot")
    folded = F.col("folded")[F.col("slot")]
    return leaves.join(climbed, F.col("parent").eqNullSafe(F.col("run"))).select(
        "id", "source", F.col("hash").alias("leaf"), "subroot", "root",
        F.sha2(F.concat(F.expr(before), F.expr(after), "above"), 256).alias("proof_sha256"),
        folded.alias("folded_root"), (folded == F.col("root")).alias("verified"),
    )


def _climb(runs: DataFrame, nodes: DataFrame) -> DataFrame:
    spark: SparkSession = runs.sparkSession
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, -1)  # a row for each run and level
    try:
        return written(spark.sql(CLIMB, runs=runs, nodes=nodes))
    finally:
        spark.conf.set(limit, before)
