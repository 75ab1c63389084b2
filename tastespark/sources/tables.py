"""Load the Parquet tables of a data folder by name, with explicit schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "interactions": "user_id bigint, recipe_id bigint, rated_on string, rating int, "
    "review string, logged_at timestamp",
    "interaction_lines": "file string, line_no bigint, line string",
    "recipes": "recipe_id bigint, name string, minutes int, contributor_id bigint, "
    "submitted string, tags string, nutrition string, n_steps int, steps string, "
    "description string, ingredients string, n_ingredients int",
    "recipe_tokens": "recipe_id bigint, recipe_index bigint, name_tokens string, "
    "ingredient_ids string, calorie_level int",
    "ingredients": "ingredient_id bigint, raw_name string, name string",
    "holdout": "user_id bigint, recipe_id bigint, rated_on string, rating int",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; known tables get their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet data under ``path``, or None if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
