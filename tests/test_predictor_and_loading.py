"""Held-out quality of the grade predictor, and the load step's clean/quarantine split."""

from __future__ import annotations

from pyspark.sql import functions as F

from coachlytics import jobs
from coachlytics.operators import predictor
from coachlytics.sources.tables import load_tables
from tests.conftest import data_dir


def test_predictor_beats_mean_baseline(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    fit = predictor.train_and_predict(t.responses, t.challenges, max_iter=30)
    assert fit.holdout_mae <= 0.8 * fit.baseline_mae
    preds = fit.predictions
    ungraded = (t.responses.where(F.col("grade_score").isNull())
                .select("id").distinct().count())
    assert preds.count() == ungraded == preds.select("response_id").distinct().count()
    bounds = preds.agg(F.min("predicted_score"), F.max("predicted_score")).first()
    assert 0.0 <= bounds[0] and bounds[1] <= 10.0


def test_features_read_each_answer_once(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    plan = predictor.features(t.responses, t.challenges)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and "response_text" in line for line in plan.splitlines()) == 1


def test_load_splits_distinct_rows_into_clean_and_quarantine(spark, out_dir):
    base = data_dir("odd")
    report = {r["table_name"]: r for r in jobs.load_tables_report(spark, base, out_dir=out_dir).collect()}
    t = load_tables(spark, base)
    for name in ("responses", "change_requests", "profiles"):
        raw = getattr(t, name)
        clean = spark.read.parquet(f"{out_dir}/clean/{name}")
        held = spark.read.parquet(f"{out_dir}/quarantine/{name}").drop("_copies")
        assert clean.count() + held.count() == raw.distinct().count() == report[name]["rows_kept"]
        assert report[name]["rows_read"] == raw.count()
        key = "seq" if name == "change_requests" else "id"
        assert clean.groupBy(key).count().where(F.col("count") > 1).count() == 0


def _graded(spark, *scores):
    """Made-up answers to one challenge whose only criterion is worth no points."""
    challenges = spark.createDataFrame(
        [(1, "Name a colour", "Blue or green", "[0] Names words")],
        "id bigint, challenge_question string, ideal_response string, grading_criteria string")
    responses = spark.createDataFrame(
        [(i + 1, 1, f"blue answer {i}", s) for i, s in enumerate(scores)],
        "id bigint, challenge_id bigint, response_text string, grade_score double")
    return predictor.train_and_predict(responses, challenges, max_iter=2)


def test_predictor_takes_rubrics_worth_nothing_and_no_held_out_row(spark):
    fit = _graded(spark, 3.0, 5.0, None)
    assert fit.holdout_mae is None and fit.baseline_mae is None
    assert [r["response_id"] for r in fit.predictions.collect()] == [3]


def test_predictor_without_grades_or_responses(spark):
    fit = _graded(spark, None, None)
    assert fit.model is None
    assert sorted(map(tuple, fit.predictions.collect())) == [(1, None), (2, None)]
    empty = spark.createDataFrame([], "id bigint, challenge_id bigint, response_text string, "
                                      "grade_score double")
    some = spark.createDataFrame([], "id bigint, challenge_question string, ideal_response string, "
                                     "grading_criteria string")
    assert predictor.train_and_predict(empty, some).predictions.isEmpty()
