"""Jobs that parse the raw exports and write exchange files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastespark.functions.storage import cut_lineage
from tastespark.operators import predict as pr
from tastespark.operators import ratings as rt
from tastespark.operators import similarity as sim
from tastespark.plans.common import new_output_dir, ratings, short_line_ratings
from tastespark.sources import lines as ln
from tastespark.sources.recipes import parse_item_tokens, parse_nutrition
from tastespark.sources.sinks import (
    write_csv,
    write_delimited,
    write_pair_tuples,
    write_tuples,
)
from tastespark.sources.tables import read_table


def parse_interaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings from the short-layout line export; invalid lines dropped."""
    return ln.parse_short_lines(ln.short_layout(read_table(spark, data_dir, "interaction_lines")))


def parse_indexed_interaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings from the indexed-layout export, with the recipe index of field 5."""
    return ln.parse_indexed_lines(ln.indexed_layout(read_table(spark, data_dir, "interaction_lines")))


def rejected_interaction_lines(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Quarantine every rejected line with the first check it fails.

    The rejects are written as a Parquet table and the returned DataFrame
    reads that table back.
    """
    rejects = ln.rejected_lines(read_table(spark, data_dir, "interaction_lines"))
    path = new_output_dir(spark, "rejected_interaction_lines", out_dir)
    rejects.write.mode("errorifexists").parquet(path)
    return spark.read.schema("file string, line_no bigint, line string, reason string").parquet(path)


def parse_recipe_nutrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven nutrition numbers per recipe whose list is readable."""
    return parse_nutrition(read_table(spark, data_dir, "recipes"))


def parse_recipe_ingredient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingredient token list per recipe."""
    return parse_item_tokens(read_table(spark, data_dir, "recipe_tokens"))


def export_ratings_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ratings snapshot as a headered CSV folder and read it back."""
    r = ratings(spark, data_dir).select("user_id", "recipe_id", "rated_on", "rating")
    path = new_output_dir(spark, "export_ratings_csv", out_dir)
    write_csv(r, path)
    return (
        spark.read.option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .schema("user_id bigint, recipe_id bigint, rated_on date, rating double")
        .csv(path)
    )


def export_centred_ratings_tsv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write (recipe, user, centred rating) as tab-separated text and read it back."""
    c = rt.centred_ratings(ratings(spark, data_dir)).select("recipe_id", "user_id", "centred")
    path = new_output_dir(spark, "export_centred_ratings_tsv", out_dir)
    write_delimited(c, path, sep="\t", header=False)
    return (
        spark.read.option("sep", "\t")
        .schema("recipe_id bigint, user_id bigint, centred double")
        .csv(path)
    )


def export_shifted_ratings(spark: SparkSession, data_dir: str, by: float = -1.0,
                           out_dir: str | None = None) -> DataFrame:
    """Indexed-layout lines with every rating shifted, written as (user,index,rating) lines."""
    parsed = parse_indexed_interaction_lines(spark, data_dir)
    shifted = parsed.select(
        "file", "line_no", "user_id", "recipe_index", (F.col("rating") + F.lit(float(by))).alias("rating")
    )
    write_tuples(shifted, new_output_dir(spark, "export_shifted_ratings", out_dir),
                 ["user_id", "recipe_index", "rating"])
    return shifted


def export_item_similarities(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The recommender's smoothed similarities, written as ((a,b),sim) lines."""
    sims = cut_lineage(sim.item_cosine(short_line_ratings(spark, data_dir), centred=True, eps=1e-6))
    write_pair_tuples(sims, new_output_dir(spark, "export_item_similarities", out_dir))
    return sims


def squared_error_export(spark: SparkSession, data_dir: str, users: DataFrame | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """In-sample predictions with rescaled similarities and their squared errors.

    Written as ``(recipe_id,prediction,rating,sq_error)`` lines.
    """
    r = short_line_ratings(spark, data_dir)
    sims01 = sim.rescale_similarity(sim.item_cosine(r, centred=True, eps=1e-6)).withColumnRenamed(
        "sim01", "sim"
    )
    hist = rt.user_history(r, users)
    preds = pr.predict_rated(sims01, hist)
    diff = F.col("prediction") - F.col("rating")
    out = cut_lineage(preds.join(hist, ["user_id", "recipe_id"]).select(
        "user_id", "recipe_id", "prediction", "rating", (diff * diff).alias("sq_error")
    ))
    write_tuples(out, new_output_dir(spark, "squared_error_export", out_dir),
                 ["recipe_id", "prediction", "rating", "sq_error"])
    return out
