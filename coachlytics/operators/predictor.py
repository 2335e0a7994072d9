"""Predicting a response's grade from its text and its challenge.

Features are computed with Spark expressions: the share of the ideal
answer's content words the response uses, the points-weighted share of each
rubric criterion's content words, the share of the question's words, and
the text's length. A gradient-boosted tree regressor (Spark ML, trained
across the cluster) learns from graded responses whose score lies in
[0, 10]. Labelled rows whose id is divisible by 5 are held out for
evaluation and never used for training.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachlytics.models import STOP_WORDS
from coachlytics.operators.rubrics import parse_rubrics
from coachlytics.session import stored

FEATURES = ("ideal_cover", "rubric_cover", "question_cover", "log_length", "words",
            "criteria", "total_points")

# The holdout: labelled rows with id divisible by this are only evaluated.
HOLDOUT_MODULUS = 5


def content_words(text: Column) -> Column:
    """Distinct lower-case words of four letters or more, stop words removed."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), "[^a-z'-]+")
    return F.array_distinct(F.filter(words, lambda w: (F.length(w) >= 4)
                                     & ~w.isin(*sorted(STOP_WORDS))))


def _cover(have: Column, want: Column) -> Column:
    return F.when(F.size(want) > 0, F.size(F.array_intersect(have, want)) / F.size(want)
                  ).otherwise(F.lit(0.0))


def features(responses: DataFrame, challenges: DataFrame) -> DataFrame:
    """One feature row per distinct response id; without its challenge, nothing is covered."""
    resp = (responses.select("id", "challenge_id", "response_text", "grade_score")
            .distinct()
            .withColumn("rw", content_words(F.col("response_text"))))
    # Trees split on the last bit of a sum, so its order is fixed: from the last criterion on.
    crit = parse_rubrics(challenges).groupBy("challenge_id").agg(F.sort_array(F.collect_list(
        F.struct("position", "points", content_words(F.col("text")).alias("cw"))), asc=False).alias("rubric"))
    chal = challenges.select(F.col("id").alias("challenge_id"),
                             content_words(F.col("ideal_response")).alias("iw"),
                             content_words(F.col("challenge_question")).alias("qw")
                             ).join(crit, "challenge_id", "left")

    def total(value) -> Column:
        return F.aggregate("rubric", F.lit(0.0), lambda so_far, c: so_far + value(c))

    joined = (resp.join(chal, "challenge_id", "left")
              .withColumn("criteria", F.when(F.col("rubric").isNotNull(), F.size("rubric")).cast("double"))
              .withColumn("total_points", total(lambda c: c["points"]))
              .withColumn("rubric_cover", F.try_divide(
                  total(lambda c: c["points"] * _cover(F.col("rw"), c["cw"])), F.col("total_points"))))
    return joined.select(
        "id", "grade_score",
        _cover(F.col("rw"), F.col("iw")).alias("ideal_cover"),
        F.coalesce(F.col("rubric_cover"), F.lit(0.0)).alias("rubric_cover"),
        _cover(F.col("rw"), F.col("qw")).alias("question_cover"),
        F.log1p(F.length(F.coalesce(F.col("response_text"), F.lit("")))).alias("log_length"),
        F.size("rw").cast("double").alias("words"),
        F.coalesce(F.col("criteria"), F.lit(0.0)).alias("criteria"),
        F.coalesce(F.col("total_points"), F.lit(0.0)).alias("total_points"))


@dataclass
class Fit:
    """A trained model and its errors on held-out grades, each None where there is nothing to use."""

    model: PipelineModel | None
    holdout_mae: float | None
    baseline_mae: float | None
    predictions: DataFrame


def train_and_predict(responses: DataFrame, challenges: DataFrame, seed: int = 7,
                      max_iter: int = 60, max_depth: int = 5) -> Fit:
    """Trains on labelled rows outside the holdout; predicts every ungraded response.

    Before anything outside the holdout has a usable grade there is no model,
    and every predicted score is null.
    """
    feats = stored(features(responses, challenges), "grade_features")
    label = F.col("grade_score")
    labelled = feats.where(label.isNotNull() & (label >= 0) & (label <= 10)).withColumn(
        "label", label)
    train = labelled.where(F.col("id") % HOLDOUT_MODULUS != 0)
    held = labelled.where(F.col("id") % HOLDOUT_MODULUS == 0)
    ungraded = feats.where(label.isNull())
    if train.isEmpty():
        return Fit(None, None, None, ungraded.select(
            F.col("id").alias("response_id"), F.lit(None).cast("double").alias("predicted_score")))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        GBTRegressor(labelCol="label", featuresCol="features", maxIter=max_iter,
                     maxDepth=max_depth, seed=seed),
    ])
    model = pipeline.fit(train)
    mean_label = train.agg(F.avg("label")).first()[0]

    def clip(col: Column) -> Column:
        return F.least(F.greatest(col, F.lit(0.0)), F.lit(10.0))

    scored = model.transform(held).select(
        F.avg(F.abs(clip(F.col("prediction")) - F.col("label"))).alias("mae"),
        F.avg(F.abs(F.lit(mean_label) - F.col("label"))).alias("base")).first()
    predictions = model.transform(ungraded).select(
        F.col("id").alias("response_id"), clip(F.col("prediction")).alias("predicted_score"))
    return Fit(model, scored["mae"], scored["base"], predictions)
