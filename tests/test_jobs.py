"""Job-level laws on the sf0.01 and sf0.001 tables: sketches, increments, streams."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tastespark.operators.ratings import item_stats, ratings_snapshot
from tastespark.plans import file_jobs
from tastespark.sources.tables import read_table
from tests.compare import diff
from tests.conftest import data_root


@pytest.fixture(scope="module")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def rows(df):
    return [tuple(r) for r in df.collect()]


def _split_source(spark, data_dir, folder, parts):
    src = read_table(spark, data_dir, "interactions").withColumn("_p", F.pmod(F.year("logged_at"), F.lit(parts)))
    for p in range(parts):
        src.filter(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))
    return [os.path.join(folder, f"part{p}") for p in range(parts)]


@pytest.mark.parametrize("job, cols", [
    (file_jobs.export_shifted_ratings, ["user_id", "recipe_index", "rating"]),
    (file_jobs.export_item_similarities, ["item_a", "item_b", "sim"]),
    (file_jobs.squared_error_export, ["recipe_id", "prediction", "rating", "sq_error"]),
])
def test_exported_lines_hold_the_returned_rows(spark, sf0001, job, cols):
    out = tempfile.mkdtemp(prefix="export-")
    returned = job(spark, sf0001, out_dir=out).select(*cols)
    lines = [r["value"] for r in spark.read.text(f"{out}/run-*").collect()]
    opening = "((" if "sim" in cols else "("
    assert lines and all(x.startswith(opening) and x.endswith(")") for x in lines)
    written = [tuple(map(float, x.replace("(", "").replace(")", "").split(","))) for x in lines]
    assert sorted(written) == sorted(tuple(map(float, r)) for r in returned.collect())
