"""Jobs on the fitted models read the feature table without joining it to itself."""

from __future__ import annotations

from trailwatch.plans import models


def plan(frame) -> str:
    return frame._jdf.queryExecution().optimizedPlan().toString()


def test_time_split_is_a_column_of_the_feature_table(spark, sf_dir):
    run = models.training_run(spark, sf_dir)
    assert set(run.features.columns) < set(run.split.columns)
    assert "session_id#" not in "".join(line for line in plan(run.split).splitlines() if "Join" in line)
    assert run.split.count() == run.features.count()


def test_saved_models_are_compared_without_joining_scores(spark, sf_dir):
    found = models.persist_models(spark, sf_dir)
    assert "Join" not in plan(found)
    assert all(r["identical"] and r["rows_scored"] > 0 for r in found.collect())
