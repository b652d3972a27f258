"""Rating, training, scoring and recommendation jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast import defaults
from basketcast.operators import als, cart, evaluation, events, features, packed, purchases, ratings, scoring
from basketcast.operators.fanout import checkpointed
from basketcast.plans.tables import Tables
from basketcast.session import job_dir
from basketcast.sources import models, versioned
from basketcast.sources.text import parse_log_lines, typed_rows

PAIR = ["user_id", "item_id"]
#: Last day and rate of each step of the decay of event weights; later events count in full.
Tiers = Sequence[tuple[dt.date, float]]


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).log()


# ---------------------------------------------------------------- ratings


def event_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event weighed by its behaviour code and a decay by age."""
    log = _log(spark, tables_dir).select("user_id", "item_id", "behavior", "category_id", "ts")
    return ratings.with_event_weight(log)


def user_item_ratings(spark: SparkSession, tables_dir: str, tiers: Tiers = defaults.DECAY_TIERS) -> DataFrame:
    """One time-decayed rating per user-item pair: the item model's training input."""
    return ratings.user_item_ratings(_log(spark, tables_dir), tiers)


def user_category_ratings(spark: SparkSession, tables_dir: str, tiers: Tiers = defaults.DECAY_TIERS) -> DataFrame:
    """One time-decayed rating per user-category pair: the category model's input."""
    return ratings.user_category_ratings(_log(spark, tables_dir), tiers)


# ---------------------------------------------------------------- training


def _train(ratings_df: DataFrame, target: str) -> models.FactorModel:
    return als.train_als(checkpointed(ratings_df), target)


def train_als(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the user-by-category model and return its factors ``(side, id, features)``."""
    model = _train(ratings.user_category_ratings(_log(spark, tables_dir)), "category_id")
    return als.factor_rows(model, "category")


def _save(model: models.FactorModel, out_dir: str, name: str) -> str:
    """Save ``model`` as the new current version of ``out_dir/name``; returns its path."""
    spark = model.user.sparkSession
    return versioned.commit_with(lambda path: models.save_model(model, path), spark, f"{out_dir}/{name}")


def category_model_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, tiers: Tiers = defaults.DECAY_TIERS
) -> DataFrame:
    """Train the category model on decayed ratings, save it, and write each user's
    touched categories ranked by the model's score; returns the ranked lists."""
    out_dir = out_dir or job_dir(spark, "category_model_job", tables_dir)
    log = _log(spark, tables_dir)
    model = _train(ratings.user_category_ratings(log, tiers), "category_id")
    saved = models.load_model(spark, _save(model, out_dir, "category_model"))
    scores = scoring.score_pairs(events.observed_pairs(log, "category_id"), saved, "category_id")
    ranked_path = versioned.commit(scoring.rank_user_categories(scores), f"{out_dir}/ranked")
    return spark.read.parquet(ranked_path)


def item_model_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, tiers: Tiers = defaults.DECAY_TIERS
) -> DataFrame:
    """Train the item model on decayed user-item ratings and save its factors;
    returns the saved factors read back."""
    out_dir = out_dir or job_dir(spark, "item_model_job", tables_dir)
    model = _train(ratings.user_item_ratings(_log(spark, tables_dir), tiers), "item_id")
    saved = models.load_model(spark, _save(model, out_dir, "item_model"))
    return als.factor_rows(saved, "item")


def tune_category_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of six settings of the category model on ratings held out from training."""
    rated = ratings.user_category_ratings(_log(spark, tables_dir))
    return als.compare_settings(rated, "category_id", ranks=(10, 20), regularisations=(0.01, 0.1, 1.0))


def category_model_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the saved category model reproduces the decayed category ratings."""
    t = Tables(spark, tables_dir)
    return als.rating_rmse(ratings.user_category_ratings(t.log()), t.category_model(), "category_id")


def refine_item_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One least-squares sweep of the saved item model on current ratings.

    The ratings feed both steps, and the new user vectors the item step and the
    result, so each is checkpointed once to the session's checkpoint folder.
    """
    t = Tables(spark, tables_dir)
    model = t.item_model()
    refined = als.refine_sweep(checkpointed(ratings.user_item_ratings(t.log())), model, "item_id", cut_lineage=True)
    return als.factor_rows(refined, "item").withColumn("features", F.col("features").cast("array<double>"))


def model_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the category model from its tables (checking rank and unique ids),
    save it to a new folder and load it back from there."""
    out_dir = out_dir or job_dir(spark, "model_round_trip", tables_dir)
    loaded = Tables(spark, tables_dir).category_model(strict=True)
    reloaded = models.load_model(spark, _save(loaded, out_dir, "category_model"), check=True)
    return als.factor_rows(reloaded, "category")


# ---------------------------------------------------------------- scoring


def score_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the observed user-category pairs under the saved category model."""
    t = Tables(spark, tables_dir)
    return scoring.score_pairs(events.observed_pairs(t.log(), "category_id"), t.category_model(), "category_id")


def score_user_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the observed user-item pairs under the saved item model."""
    t = Tables(spark, tables_dir)
    return scoring.score_pairs(events.observed_pairs(t.log(), "item_id"), t.item_model(), "item_id")


def score_all_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user scored against every catalog category under the saved category model."""
    t = Tables(spark, tables_dir)
    users = t.log().select("user_id")
    categories = t.catalog().select("category_id")
    return scoring.score_all_categories(users, categories, t.category_model())


def rank_user_categories(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rank touched categories by the saved model; written with arrays intact."""
    out_dir = out_dir or job_dir(spark, "rank_user_categories", tables_dir)
    t = Tables(spark, tables_dir)
    scores = scoring.score_pairs(events.observed_pairs(t.log(), "category_id"), t.category_model(), "category_id")
    path = versioned.commit(scoring.rank_user_categories(scores), out_dir)
    return spark.read.parquet(path)


def top_k_categories(spark: SparkSession, tables_dir: str, k: int = defaults.TOP_K) -> DataFrame:
    """Each user's ``k`` best-scored touched categories."""
    t = Tables(spark, tables_dir)
    scores = scoring.score_pairs(events.observed_pairs(t.log(), "category_id"), t.category_model(), "category_id")
    return scoring.top_k_categories(scores, k)


def expand_to_items(spark: SparkSession, tables_dir: str, k: int = defaults.TOP_K) -> DataFrame:
    """Each user paired with every catalog item of the user's ``k`` top categories."""
    t = Tables(spark, tables_dir)
    scores = scoring.score_pairs(events.observed_pairs(t.log(), "category_id"), t.category_model(), "category_id")
    return scoring.expand_to_items(scoring.top_k_categories(scores, k), t.catalog())


def _item_scores(t: Tables) -> DataFrame:
    return scoring.score_pairs(events.observed_pairs(t.log(), "item_id"), t.item_model(), "item_id")


def user_mean_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's mean item-model score over the items touched: the base of the bar."""
    return scoring.user_mean_score(_item_scores(Tables(spark, tables_dir)))


def above_user_mean(spark: SparkSession, tables_dir: str, lift: float = defaults.LIFT) -> DataFrame:
    """Touched items scoring strictly above ``lift`` times the user's mean score."""
    scores = checkpointed(_item_scores(Tables(spark, tables_dir)))
    return scoring.above_user_mean(scores, scoring.user_mean_score(scores), lift)


def category_shortlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the highest-numbered categories scoring above 1.2 times the user's mean."""
    t = Tables(spark, tables_dir)
    log, model = t.log(), t.category_model()
    observed = scoring.score_pairs(events.observed_pairs(log, "category_id"), model, "category_id")
    means = scoring.user_mean_score(observed)
    return scoring.category_shortlist(log.select("user_id"), t.catalog().select("category_id"), model, means)


def _stored_recommendations(
    t: Tables,
    category_model: models.FactorModel,
    item_model: models.FactorModel,
    table_dir: str,
    k: int = defaults.TOP_K,
    lift: float = defaults.LIFT,
) -> DataFrame:
    """Recommend with the given models, store the pairs packed as the current version of ``table_dir``
    and read them back."""

    def write(path: str) -> None:
        packed.save_recommendations(t.log(), t.catalog(), category_model, item_model, path, k, lift)

    return packed.load_recommendations(t.spark, versioned.commit_with(write, t.spark, table_dir))


def _recommend(
    t: Tables, k: int = defaults.TOP_K, lift: float = defaults.LIFT, marks: dict[str, DataFrame] | None = None
) -> DataFrame:
    return scoring.recommend_items(t.log(), t.catalog(), t.category_model(), t.item_model(), k, lift, marks)


def recommend_items(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    k: int = defaults.TOP_K,
    lift: float = defaults.LIFT,
) -> DataFrame:
    """Two-stage recommendation with the saved models, from each user's ``k`` best categories and
    above ``lift`` times the user's mean score; written as a multi-part table, packed."""
    out_dir = out_dir or job_dir(spark, "recommend_items", tables_dir)
    t = Tables(spark, tables_dir)
    return _stored_recommendations(t, t.category_model(), t.item_model(), out_dir, k, lift)


def recommendation_precision_recall(
    spark: SparkSession, tables_dir: str, day: dt.date = defaults.HOLDOUT_DAY
) -> DataFrame:
    """Precision and recall of the model recommendations against the holdout."""
    t = Tables(spark, tables_dir)
    truth = evaluation.holdout_purchases(t.log(), day)
    return evaluation.marked_precision_recall(_recommend(t, marks={"hit": truth}), truth)


def recommend_excluding_bought(
    spark: SparkSession, tables_dir: str, day: dt.date = defaults.HOLDOUT_DAY
) -> DataFrame:
    """Recommendations from the log before ``day``, without items their user had bought by
    then, and whether each was bought from ``day`` on."""
    t = Tables(spark, tables_dir)
    past = events.before(t.log(), day)
    marks = {"bought": past.where(F.col("behavior") == defaults.BUY), "hit": evaluation.holdout_purchases(t.log(), day)}
    recs = scoring.recommend_items(past, t.catalog(), t.category_model(), t.item_model(), marks=marks)
    return recs.where(~F.col("bought")).select(*PAIR, "hit")


def _trained_models(log: DataFrame, out_dir: str) -> tuple[models.FactorModel, models.FactorModel]:
    """The category and the item model, trained on ``log``, saved and loaded back."""
    spark = log.sparkSession
    category_path = _save(_train(ratings.user_category_ratings(log), "category_id"), out_dir, "category_model")
    item_path = _save(_train(ratings.user_item_ratings(log), "item_id"), out_dir, "item_model")
    return models.load_model(spark, category_path), models.load_model(spark, item_path)


def train_and_recommend(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train and save both models, load them back, and recommend with them."""
    out_dir = out_dir or job_dir(spark, "train_and_recommend", tables_dir)
    t = Tables(spark, tables_dir)
    return _stored_recommendations(t, *_trained_models(t.log(), out_dir), f"{out_dir}/recommendations")


def backtest_recommendations_by_window(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Precision and recall of the recommender for each window start, with both models
    trained only on the log before it and judged by all later purchases.

    One training after the other; the number of starts is bounded by the weeks of the log.
    """
    out_dir = out_dir or job_dir(spark, "backtest_recommendations_by_window", tables_dir)
    t = Tables(spark, tables_dir)
    log, found = t.log(), []
    for (start,) in events.window_starts(log).select("window_start").orderBy("window_start").collect():
        past = events.before(log, start)
        truth = evaluation.holdout_purchases(log, start)
        if past.isEmpty():
            recs = past.select(*PAIR, F.lit(False).alias("hit"))
        else:
            trained = _trained_models(past, f"{out_dir}/{start}")
            recs = scoring.recommend_items(past, t.catalog(), *trained, marks={"hit": truth})
        scored = evaluation.marked_precision_recall(recs, truth)
        found.append(checkpointed(scored.select(F.lit(start).alias("window_start"), "*")))
    if not found:
        return spark.createDataFrame([], BACKTEST_SCHEMA)
    return reduce(DataFrame.unionByName, found)


BACKTEST_SCHEMA = "window_start date, n_predicted long, n_truth long, n_hits long, precision double, recall double"


PURCHASE_MODEL = "weights array<double>"


def _saved_purchase_model(spark: SparkSession, model_dir: str) -> list[float] | None:
    """The saved weights; None where nothing was ever bought."""
    row = versioned.read_or_empty(spark, f"{model_dir}/purchase_model", PURCHASE_MODEL).first()
    return row and row["weights"]


def next_day_purchase_model(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    day: dt.date = defaults.HOLDOUT_DAY,
    learn_days: int = 3,
) -> DataFrame:
    """The chance that each pair known before ``day`` is bought from then on, and whether it was.

    The model learns from the ``learn_days`` days before ``day`` and is saved, then loaded, to score.
    """
    out_dir = out_dir or job_dir(spark, "next_day_purchase_model", tables_dir)
    log = _log(spark, tables_dir)
    past = checkpointed(events.dedupe_events(features.by_pair(events.before(log, day))))
    days = [day - dt.timedelta(days=n + 1) for n in range(learn_days)]
    model = purchases.train_purchase_model(purchases.training_examples(past, days))
    if model is not None:
        versioned.commit(spark.createDataFrame([(model,)], PURCHASE_MODEL), f"{out_dir}/purchase_model")
        model = _saved_purchase_model(spark, out_dir)
    scored = purchases.score_purchases(purchases.pair_examples(past, day), model)
    truth = evaluation.holdout_purchases(log, day).withColumn("bought", F.lit(True))
    return scored.join(truth, PAIR, "left").select(*PAIR, F.coalesce("bought", F.lit(False)).alias("bought"), "score")


def submit_purchase_predictions(
    spark: SparkSession,
    tables_dir: str,
    model_dir: str | None = None,
    out_dir: str | None = None,
    day: dt.date = defaults.HOLDOUT_DAY,
) -> DataFrame:
    """Chances that catalog items known to a user are bought on ``day`` and on the day after it,
    with ``submitted`` for those from the score on that predicts ``day`` best.

    Scores come from the model that :func:`next_day_purchase_model` saved in ``model_dir``; that job
    runs first if it never has. The submitted pairs of the day after are written to
    ``out_dir/submission``.
    """
    model_dir = model_dir or job_dir(spark, "next_day_purchase_model", tables_dir)
    out_dir = out_dir or job_dir(spark, "submit_purchase_predictions", tables_dir)
    if versioned.current(spark, f"{model_dir}/purchase_model") is None:
        next_day_purchase_model(spark, tables_dir, model_dir, day)
    model = _saved_purchase_model(spark, model_dir)

    t = Tables(spark, tables_dir)
    log, catalog, following = t.log(), t.catalog(), day + dt.timedelta(days=1)
    past = checkpointed(events.dedupe_events(features.by_pair(events.before(log, following))))

    def scored(on: dt.date) -> DataFrame:
        known = cart.restrict_to_catalog(purchases.pair_examples(past, on), catalog)
        return purchases.score_purchases(known, model).select(F.lit(on).alias("prediction_day"), *PAIR, "score")

    truth = checkpointed(cart.restrict_to_catalog(evaluation.holdout_purchases(log, day), catalog))
    judged = scored(day).join(truth.withColumn("bought", F.lit(True)), PAIR, "left").fillna(False, ["bought"])
    judged = versioned.kept(judged, f"{out_dir}/judged")
    cutoff = evaluation.best_cutoff(judged, truth.count())
    submitted = F.lit(False) if cutoff is None else F.col("score") >= cutoff
    open_day = scored(following).select("*", F.lit(None).cast("boolean").alias("bought"), submitted.alias("submitted"))
    open_day = versioned.kept(open_day, f"{out_dir}/predictions")
    versioned.commit(open_day.where("submitted").select("prediction_day", *PAIR), f"{out_dir}/submission")
    columns = ["prediction_day", *PAIR, "score", "bought", "submitted"]
    return judged.withColumn("submitted", submitted).select(*columns).unionByName(open_day.select(*columns))


def recommend_to_new_users(
    spark: SparkSession, tables_dir: str, k: int = defaults.TOP_K, lift: float = defaults.LIFT
) -> DataFrame:
    """Recommendations with their scores for the users of a delivery whom the saved models lack.

    Their vectors are solved from their own delivered rows against the saved product vectors;
    nothing is trained, and the saved models stay as they are.
    """
    t = Tables(spark, tables_dir)
    known = spark.read.parquet(t.path("user_factors")).select("user_id")
    log = checkpointed(typed_rows(parse_log_lines(t.log_lines())).join(known, "user_id", "left_anti"))

    def with_new_users(model: models.FactorModel, rated: DataFrame, target: str) -> models.FactorModel:
        return replace(model, user=checkpointed(als.user_vectors(rated, model, target)))

    category_model = with_new_users(t.category_model(), ratings.user_category_ratings(log), "category_id")
    item_model = with_new_users(t.item_model(), ratings.user_item_ratings(log), "item_id")
    return scoring.scored_recommendations(log, t.catalog(), category_model, item_model, k, lift)


def import_saved_models(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """All vectors of matrix-factorization models saved by earlier jobs, as ``(model, side, id,
    features)``; ``paths`` gives the folder of each model by its name."""
    found = []
    for name, path in paths.items():
        rows = als.factor_rows(models.load_matrix_factorization(spark, path, name), "product")
        found.append(rows.select(F.lit(name).alias("model"), "side", "id", "features"))
    return reduce(DataFrame.unionByName, found)


def combined_submission(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, end: dt.datetime = defaults.LIVE_END
) -> DataFrame:
    """Union of the cart-rule windows up to ``end`` and the model recommendations, flagged by
    source, written as one table.

    The recommendations, which may be very many, are written where they are made; the
    pairs of the cart rule that are not among them follow as further files of the table.
    """
    out_dir = out_dir or job_dir(spark, "combined_submission", tables_dir)
    t = Tables(spark, tables_dir)
    log, catalog = t.log(), t.catalog()
    rule = checkpointed(cart.union_candidates(log, catalog, events.window_starts(log), end).select(*PAIR))
    recs = _recommend(t, marks={"from_cart_rule": rule}).withColumn("from_recommender", F.lit(True))

    def write(path: str) -> None:
        recs.write.parquet(path)
        both = spark.read.schema(recs.schema).parquet(path).where("from_cart_rule")
        others = rule.join(both, PAIR, "left_anti")
        flags = [F.lit(True).alias("from_cart_rule"), F.lit(False).alias("from_recommender")]
        others.select(*PAIR, *flags).write.mode("append").parquet(path)

    return spark.read.parquet(versioned.commit_with(write, spark, out_dir))
