"""Which categories the same users buy in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.defaults import BUY


def category_associations(log: DataFrame) -> DataFrame:
    """Both directions of every two categories with a common buyer.

    ``n_buyers`` distinct users buy in ``category_id``, ``n_common`` of them in ``other_category_id`` too.
    ``confidence`` is their share, ``lift`` that share relative to the other category's share of all
    buyers. Purchases are first reduced to distinct users of a category; pairs of one direction are
    counted, summed within each task, and mirrored afterwards.

    Purchases are few and their pairs many, so users are spread over the session's number of
    partitions whatever the size of their purchases.
    """
    n = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bought = log.where(F.col("behavior") == BUY).select("user_id", "category_id").repartition(n, "user_id").distinct()
    one, other = bought.alias("one"), bought.alias("other")
    common = one.join(other, F.expr("one.user_id = other.user_id AND one.category_id < other.category_id"))
    common = common.groupBy(F.col("one.category_id").alias("category_id"), F.col("other.category_id").alias("other_category_id"))
    common = common.agg(F.count("*").alias("n_common"))
    both = F.array(
        F.struct("category_id", "other_category_id"),
        F.struct(F.col("other_category_id").alias("category_id"), F.col("category_id").alias("other_category_id")),
    )
    pairs = common.select("n_common", F.explode(both).alias("pair")).select("pair.*", "n_common")
    buyers = bought.groupBy("category_id").agg(F.count("*").alias("n_buyers"))
    others = buyers.toDF("other_category_id", "n_others")
    n_users = bought.agg(F.count_distinct("user_id")).first()[0]
    confidence = F.col("n_common") / F.col("n_buyers")
    return pairs.join(buyers, "category_id").join(others, "other_category_id").select(
        "category_id", "other_category_id", "n_buyers", "n_common", confidence.alias("confidence"),
        (confidence / (F.col("n_others") / F.lit(n_users))).alias("lift"),
    )
