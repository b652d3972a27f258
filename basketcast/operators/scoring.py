"""Scoring with factor models and the two-stage recommender.

Stage one ranks each user's touched categories with the category model and
keeps the best ``k``. Stage two pairs the user with the catalog items of those
categories, scores them with the item model and keeps those above the user's
bar, ``lift`` times the mean item score over the items the user touched.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketcast import defaults
from basketcast.functions import dot, elements
from basketcast.operators.events import item_category_map, observed_pairs
from basketcast.operators.fanout import checkpointed, salted_join
from basketcast.sources.models import FactorModel

#: Candidates of one cell of the fan-out. Rows are copied to fewer cells the larger these are, and
#: a candidate costs little more than a product of two short vectors.
CANDIDATES_PER_CELL = 32_000_000
#: About how many items of a category are paired with one user after another.
ITEMS_PER_GROUP = 64


def score_pairs(pairs: DataFrame, model: FactorModel, target: str) -> DataFrame:
    """``(user_id, target, score)`` for pairs whose user and product both have vectors.

    Pairs lacking either vector are dropped, not scored 0.
    """
    users = model.user.select(F.col("id").alias("user_id"), F.col("features").alias("_u"))
    products = model.product.select(F.col("id").alias(target), F.col("features").alias("_v"))
    if model.product_bounded:
        products = F.broadcast(products)
    joined = pairs.select("user_id", target).join(products, target).join(users, "user_id")
    return joined.select("user_id", target, dot("_u", "_v", model.rank).alias("score"))


def _packed_products(model: FactorModel, products: DataFrame, target: str) -> DataFrame:
    """All product vectors as one row, ``array<struct<target, v>>``.

    Only for a product side whose size is bounded, such as the fixed category
    set: the row is broadcast to every task.
    """
    vectors = model.product.select(F.col("id").alias(target), F.col("features").alias("v"))
    kept = vectors.join(products.select(target).distinct(), target, "left_semi")
    return kept.agg(F.collect_list(F.struct(target, "v")).alias("_products"))


def _scored_users(users: DataFrame, model: FactorModel) -> DataFrame:
    """``(user_id, _u)`` for the users in ``users`` that have a vector."""
    u = model.user.select(F.col("id").alias("user_id"), F.col("features").alias("_u"))
    return u.join(users.select("user_id").distinct(), "user_id", "left_semi")


def _grid(user_side: DataFrame, model: FactorModel, products: DataFrame, target: str) -> DataFrame:
    """Each row of ``user_side`` (user_id, _u and any per-user columns) with every
    bounded product that has a vector, and its score.

    The users are spread by ``user_id`` first: the grid is |products| times
    larger than its input, which input-sized partitioning cannot see. The
    product side travels as one broadcast row expanded next to each user, so
    the grid is generated where it is scored and keeps the users' partitioning.
    """
    n = int(user_side.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = _packed_products(model, products, target)
    spread = user_side.repartition(n, "user_id")
    with_products = spread.join(F.broadcast(packed), how="inner", on=F.lit(True))
    extra = [c for c in user_side.columns if c not in ("user_id", "_u")]
    grid = with_products.select("user_id", "_u", *extra, F.explode("_products").alias("_p"))
    return grid.select(
        "user_id",
        *extra,
        F.col("_p")[target].alias(target),
        dot(F.col("_u"), F.col("_p")["v"], model.rank).alias("score"),
    )


def score_all_products(users: DataFrame, products: DataFrame, model: FactorModel, target: str) -> DataFrame:
    """``(user_id, target, score)`` for every user in ``users`` and every product in
    ``products`` that both have vectors; the product side must be bounded, as
    the fixed category set is."""
    return _grid(_scored_users(users, model), model, products, target)


def score_all_categories(users: DataFrame, categories: DataFrame, model: FactorModel) -> DataFrame:
    """Every user with a vector against every category with a vector."""
    return score_all_products(users, categories, model, "category_id")


def rank_user_categories(scores: DataFrame) -> DataFrame:
    """Per user: ``categories``, the scored category ids, best score first, ties by id.

    A user's list is bounded by the category set, so it is built in one
    aggregate: a sorted ``collect_list`` of ``(-score, id)``.
    """
    ranked = scores.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("k"), F.col("category_id").alias("c")))).alias("_r")
    )
    return ranked.select("user_id", F.transform("_r", lambda x: x["c"]).alias("categories"))


def top_k_categories(scores: DataFrame, k: int = defaults.TOP_K) -> DataFrame:
    """Each user's ``k`` best categories by score, ties by ascending id, with ``rank``.

    The filter on ``row_number`` plans a per-partition group limit before the
    shuffle, so at most ``k`` rows per user and map task move.
    """
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("category_id").asc())
    ranked = scores.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("user_id", "category_id", "rank", "score")


def expand_to_items(top: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each kept ``(user_id, category_id)`` with every catalog item of that category.

    A fan-out join: popular categories are split across tasks by
    :func:`salted_join`. The rows outnumber the log by far, so they are made in
    an order that files store in little space: a few items at a time, the
    same ones for one user after another.
    """
    items = item_category_map(catalog)
    sizes = items.groupBy("category_id").agg(F.ceil(F.count(F.lit(1)) / F.lit(ITEMS_PER_GROUP)).alias("_groups"))
    group = F.pmod(F.xxhash64("item_id"), F.col("_groups")).alias("_group")
    groups = items.join(sizes, "category_id").groupBy("category_id", group).agg(F.collect_list("item_id").alias("_items"))
    top = checkpointed(top.select("user_id", "category_id"))
    # A merge join takes the groups in turn, each with all of its users.
    pairs = salted_join(
        checkpointed(groups), top, "category_id", "_group", "user_id", CANDIDATES_PER_CELL // ITEMS_PER_GROUP, hint="merge"
    )
    return pairs.select("user_id", F.explode("_items").alias("item_id"), "category_id")


def user_mean_score(scores: DataFrame) -> DataFrame:
    """Mean predicted score per user over the user's scored pairs."""
    return scores.groupBy("user_id").agg(F.avg("score").alias("mean_score"))


def above_user_mean(scores: DataFrame, means: DataFrame, lift: float = defaults.LIFT) -> DataFrame:
    """Scored rows with ``score > lift * mean_score``, strictly; users without a mean drop."""
    joined = scores.join(means, "user_id")
    return joined.where(F.col("score") > F.col("mean_score") * F.lit(float(lift))).select(*scores.columns)


def category_shortlist(
    users: DataFrame,
    categories: DataFrame,
    model: FactorModel,
    means: DataFrame,
    lift: float = defaults.LIFT,
    default_mean: float = defaults.DEFAULT_MEAN,
    k: int = defaults.TOP_K,
    order: str = "id",
) -> DataFrame:
    """Per scored user: up to ``k`` categories whose score beats ``lift`` times the
    user's mean (``default_mean`` without one).

    ``order='id'`` keeps the highest category ids, in descending order;
    ``order='score'`` keeps the best scores instead, best first, ties by id.
    Each user's bar is attached before the users × categories grid is
    generated, so the grid is filtered where it is made and only passing
    categories are gathered per user, with a ``collect_list`` bounded by the
    category set; users with none passing keep an empty list through the
    left join from all scored users.
    """
    if order not in ("id", "score"):
        raise ValueError("order must be 'id' or 'score'")
    bars = means.select("user_id", (F.col("mean_score") * F.lit(float(lift))).alias("_bar"))
    default_bar = F.lit(float(default_mean) * float(lift))
    user_side = _scored_users(users, model).join(bars, "user_id", "left").withColumn("_bar", F.coalesce("_bar", default_bar))
    scores = _grid(user_side, model, categories, "category_id")
    passing = scores.where(F.col("score") > F.col("_bar"))
    if order == "id":
        key = F.struct((-F.col("category_id")).alias("k"), F.col("category_id").alias("c"))
    else:
        key = F.struct((-F.col("score")).alias("k"), F.col("category_id").alias("c"))
    lists = passing.groupBy("user_id").agg(F.collect_list(key).alias("_keys"))
    joined = user_side.select("user_id").join(lists, "user_id", "left")
    ranked = F.transform(F.array_sort(F.coalesce("_keys", F.array())), lambda x: x["c"])
    return joined.select("user_id", F.slice(ranked, 1, k).cast("array<bigint>").alias("categories"))


def recommend_items(
    log: DataFrame,
    catalog: DataFrame,
    category_model: FactorModel,
    item_model: FactorModel,
    k: int = defaults.TOP_K,
    lift: float = defaults.LIFT,
    marks: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Distinct ``(user_id, item_id)`` recommendations of the two-stage model, with a column for each of ``marks``."""
    found = scored_recommendations(log, catalog, category_model, item_model, k, lift, marks)
    return found.select("user_id", "item_id", *(marks or {}))


def recommendation_sides(
    log: DataFrame,
    catalog: DataFrame,
    category_model: FactorModel,
    item_model: FactorModel,
    k: int = defaults.TOP_K,
    lift: float = defaults.LIFT,
    marks: dict[str, DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """What the candidates of :func:`scored_recommendations` are made of: each user's top categories with
    the user's vector, bar and marked items, and each catalog item with its categories and vector."""
    cat_scores = score_pairs(observed_pairs(log, "category_id"), category_model, "category_id")
    top = top_k_categories(cat_scores, k)
    item_scores = score_pairs(observed_pairs(log, "item_id"), item_model, "item_id")
    bars = user_mean_score(item_scores).select("user_id", (F.col("mean_score") * F.lit(float(lift))).alias("_bar"))
    users = item_model.user.select(F.col("id").alias("user_id"), *elements("features", item_model.rank, "_u"))
    user_side = top.select("user_id", "category_id").join(bars, "user_id").join(users, "user_id")
    for name, pairs in (marks or {}).items():
        listed = pairs.select("user_id", "item_id").join(item_category_map(catalog), "item_id")
        items = listed.groupBy("user_id", "category_id").agg(F.collect_set("item_id").alias(f"_{name}"))
        user_side = user_side.join(items, ["user_id", "category_id"], "left")
    user_side = checkpointed(user_side)
    vectors = item_model.product.select(F.col("id").alias("item_id"), *elements("features", item_model.rank, "_v"))
    listed = catalog.groupBy("item_id").agg(F.collect_set("category_id").alias("_listed"))
    item_side = checkpointed(listed.join(vectors, "item_id"))
    return user_side, item_side


def scored_recommendations(
    log: DataFrame,
    catalog: DataFrame,
    category_model: FactorModel,
    item_model: FactorModel,
    k: int = defaults.TOP_K,
    lift: float = defaults.LIFT,
    marks: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """The recommendations of :func:`recommend_items` with their ``score`` by the item model.

    The plan joins each user's top categories (at most ``k`` rows per user)
    with the user's vector and bar first, and only then fans out to the
    categories' items, whose vectors are attached once per catalog item; the
    fan-out splits popular categories across tasks. A candidate is scored and
    tested in the same stage as the fan-out. Only items listed under several
    categories can be recommended to a user twice, so only their pairs are
    shuffled once more to drop repeats.

    ``marks`` names sets of ``(user_id, item_id)`` pairs; a boolean column of each name tells
    whether the recommended pair is in the set. The pairs travel with their user's categories,
    so that the recommendations, far more than the log, need not be shuffled to be compared.
    """
    marks = marks or {}
    user_side, item_side = recommendation_sides(log, catalog, category_model, item_model, k, lift, marks)
    score = reduce(add, [F.col(f"_u{i}") * F.col(f"_v{i}") for i in range(item_model.rank)])
    marked = [F.coalesce(F.array_contains(f"_{name}", F.col("item_id")), F.lit(False)).alias(name) for name in marks]

    def kept(items: DataFrame) -> DataFrame:
        items = items.withColumn("category_id", F.explode("_listed")).drop("_listed")
        candidates = salted_join(user_side, items, "category_id", "user_id", "item_id", CANDIDATES_PER_CELL)
        return candidates.where(score > F.col("_bar")).select("user_id", "item_id", score.alias("score"), *marked)

    several = F.size("_listed") > 1
    return kept(item_side.where(~several)).union(kept(item_side.where(several)).distinct())
