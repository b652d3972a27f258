"""The many-to-many join with keys cut into many cells."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from basketcast.operators.fanout import salted_join
from basketcast.operators.scoring import expand_to_items


@pytest.mark.parametrize("target_rows", [1, 10, 400, 10**6])
def test_every_pair_comes_once_however_a_key_is_cut(spark, target_rows):
    left = [(k, u) for k, n in ((1, 60), (2, 3), (3, 1), (4, 5)) for u in range(n)]
    right = [(k, i) for k, n in ((1, 40), (2, 90), (3, 1), (5, 5)) for i in range(n)]
    found = salted_join(
        spark.createDataFrame(left, "category_id long, user_id long"),
        spark.createDataFrame(right, "category_id long, item_id long"),
        "category_id", "user_id", "item_id", target_rows=target_rows, partitions=5,
    )
    expected = Counter((k, u, i) for k, u in left for j, i in right if j == k)
    assert Counter(tuple(r) for r in found.select("category_id", "user_id", "item_id").collect()) == expected


@pytest.fixture
def no_broadcast(spark):
    """Joins as they are planned for tables too large to broadcast."""
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {name: spark.conf.get(name) for name in names}
    for name in names:
        spark.conf.set(name, "-1")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_candidates_of_many_users_take_little_space(spark, scratch, no_broadcast):
    users = spark.range(400).select(F.col("id").alias("user_id"), F.lit(7).cast("long").alias("category_id"))
    catalog = spark.range(5003).select((F.col("id") * 1001).alias("item_id"), F.lit(7).cast("long").alias("category_id"))
    expand_to_items(users, catalog).write.parquet(f"{scratch}/pairs")
    found = spark.read.parquet(f"{scratch}/pairs")
    assert found.count() == found.distinct().count() == 400 * 5003
    assert sum(p.stat().st_size for p in Path(scratch, "pairs").glob("*.parquet")) < 400 * 5003 // 2
