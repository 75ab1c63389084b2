"""Content jobs: date and nutrition profiles, ingredient vocabulary and content similarity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastespark.functions.columns import DIGITS
from tastespark.operators import evaluate as ev
from tastespark.operators import predict as pr
from tastespark.operators import profiles as pf
from tastespark.operators import ratings as rt
from tastespark.operators import similarity as sim
from tastespark.operators.ratings import ITEM, USER
from tastespark.operators.skew import salted_join
from tastespark.plans.common import indexed_line_ratings, nutrition, ratings
from tastespark.sources.recipes import parse_item_tokens
from tastespark.sources.tables import read_table

# How many of the newest recipes form the default content-similarity query set.
NEW_RECIPES = 20


def date_profile(spark: SparkSession, data_dir: str, users: DataFrame | None = None) -> DataFrame:
    """(rating, date code) profile rows of every rated, dated recipe per user."""
    return pf.date_profile(ratings(spark, data_dir), users)


def nutrition_profile(spark: SparkSession, data_dir: str, users: DataFrame | None = None) -> DataFrame:
    """(rating, f1..f7) profile rows of every rated recipe with nutrition, per user."""
    return pf.nutrition_profile(ratings(spark, data_dir), nutrition(spark, data_dir), users)


def _profile_evaluation(r: DataFrame, vectors: DataFrame) -> DataFrame:
    preds = pf.predict_rated_by_profile(vectors)
    errors = ev.prediction_errors(preds, vectors.select(USER, ITEM, "rating"))
    rated = vectors.groupBy(USER).agg(F.count(F.lit(1)).alias("n_rated"))
    return ev.user_summary(r.select(USER).distinct(), rated, errors)


def date_profile_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: in-sample error of predictions from (rating, date) profile cosine."""
    r = indexed_line_ratings(spark, data_dir, "recipe_id")
    return _profile_evaluation(r, pf.date_vectors(r))


def nutrition_profile_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: in-sample error of predictions from (rating, nutrition) profile cosine."""
    r = indexed_line_ratings(spark, data_dir, "recipe_id")
    return _profile_evaluation(r, pf.nutrition_vectors(r, nutrition(spark, data_dir)))


def rating_profile_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: in-sample error of predictions from raw item cosine on the indexed export."""
    r = indexed_line_ratings(spark, data_dir, "recipe_index")
    sims = sim.item_cosine(r, centred=False)
    hist = rt.user_history(r)
    errors = ev.prediction_errors(pr.predict_rated(sims, hist), hist)
    rated = hist.groupBy(USER).agg(F.count(F.lit(1)).alias("n_rated"))
    return ev.user_summary(r.select(USER).distinct(), rated, errors)


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_item_tokens(read_table(spark, data_dir, "recipe_tokens"))


def ingredient_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ingredient tokens over all recipes and the vocabulary size."""
    vocab = _tokens(spark, data_dir).select(F.explode("tokens").alias("token")).distinct()
    size = vocab.count()
    return vocab.select("token", F.lit(size).cast("bigint").alias("vocabulary_size"))


def ingredient_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipes per ingredient token, with the ingredient's canonical name.

    A token repeated in one list counts once (distinct (recipe, token) first,
    then a map-side combined count per token, so the most common ingredient
    is no hot spot).  The ingredient map is a fixed-size dimension.
    """
    used = (
        _tokens(spark, data_dir)
        .select(ITEM, F.explode("tokens").alias("token"))
        .distinct()
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("n_recipes"))
    )
    names = read_table(spark, data_dir, "ingredients").select("ingredient_id", "name").distinct()
    ident = F.when(F.col("token").rlike(DIGITS), F.col("token").try_cast("bigint"))
    return (
        used.withColumn("ingredient_id", ident)
        .join(F.broadcast(names), "ingredient_id", "left")
        .select("token", "ingredient_id", "name", F.col("n_recipes").cast("bigint"))
    )


def newest_recipes(spark: SparkSession, data_dir: str, n: int = NEW_RECIPES) -> DataFrame:
    """The ``n`` most recently submitted recipes (ties by smaller id): new items with no ratings yet."""
    return (
        read_table(spark, data_dir, "recipes")
        .select(ITEM, "submitted")
        .distinct()
        .orderBy(F.col("submitted").desc(), F.col(ITEM))
        .limit(n)
        .select(ITEM)
    )


def recipe_nutrition_similarity(spark: SparkSession, data_dir: str,
                                recipes: DataFrame | None = None) -> DataFrame:
    """Cosine over nutrition values from each query recipe to every other recipe.

    The query recipes (default: the newest ones) are a table of any length;
    the output has a row for each of them and each other recipe.
    """
    feats = nutrition(spark, data_dir)
    wanted = recipes if recipes is not None else newest_recipes(spark, data_dir)
    norm = F.sqrt(_dot("features", "features"))
    query = feats.join(wanted.select(ITEM).distinct(), ITEM, "left_semi")
    left = query.select(ITEM, F.col("features").alias("_q"), norm.alias("_nq"))
    right = feats.select(F.col(ITEM).alias("other_id"), F.col("features").alias("_o"), norm.alias("_no"))
    lengths = F.col("_nq") * F.col("_no")
    return right.crossJoin(left).filter(F.col(ITEM) != F.col("other_id")).select(
        ITEM, "other_id", F.when(lengths == 0, F.lit(0.0)).otherwise(_dot("_q", "_o") / lengths).alias("sim")
    )


def _dot(a: str, b: str) -> Column:
    """Dot product of two nutrition vectors, as plain arithmetic that compiles."""
    return sum((F.col(a)[i] * F.col(b)[i] for i in range(1, 7)), F.col(a)[0] * F.col(b)[0])


def indexed_last_recipes(spark: SparkSession, data_dir: str, n: int = NEW_RECIPES) -> DataFrame:
    """The ``n`` recipes with the highest dense index: the latest added to the token table."""
    return (
        read_table(spark, data_dir, "recipe_tokens")
        .select(ITEM, "recipe_index")
        .orderBy(F.col("recipe_index").desc(), F.col(ITEM))
        .limit(n)
        .select(ITEM)
    )


def recipe_ingredient_similarity(spark: SparkSession, data_dir: str,
                                 recipes: DataFrame | None = None) -> DataFrame:
    """Cosine of ingredient sets from each query recipe to every recipe sharing an ingredient.

    All recipes' distinct (recipe, token) rows are joined on the token to the
    query recipes' tokens.  The join is salted on the token, so a near
    universal ingredient (salt) is split across tasks; each row carries its
    recipe's set size, so the cosine needs no further join.
    """
    sets = _tokens(spark, data_dir).select(ITEM, F.array_distinct("tokens").alias("_set"))
    sets = sets.filter(F.size("_set") > 0)
    query = recipes if recipes is not None else indexed_last_recipes(spark, data_dir)
    every = sets.select(
        F.col(ITEM).alias("other_id"), F.size("_set").alias("_nb"), F.explode("_set").alias("token")
    )
    mine = sets.join(query.select(ITEM).distinct(), ITEM, "left_semi").select(
        ITEM, F.size("_set").alias("_na"), F.explode("_set").alias("token")
    )
    j = salted_join(every, mine, ["token"], spread_cols=["other_id"]).filter(
        F.col(ITEM) != F.col("other_id")
    )
    agg = j.groupBy(ITEM, "other_id").agg(
        F.count(F.lit(1)).alias("n_shared"), F.max("_na").alias("_na"), F.max("_nb").alias("_nb")
    )
    return agg.select(
        ITEM,
        "other_id",
        F.col("n_shared").cast("bigint"),
        (F.col("n_shared") / F.sqrt(F.col("_na") * F.col("_nb"))).alias("sim"),
    )
