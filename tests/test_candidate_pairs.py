"""What listed candidate pairs cost."""

from __future__ import annotations

from tastespark.plans import lsh_jobs


def test_candidates_without_a_rater_in_common_are_not_looked_up(spark, sf001):
    plan = lsh_jobs.lsh_candidate_first_cosine(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "raters0_a" in plan
