"""How likely members are to answer upcoming challenges, from how often they answered before.

A member's own past share says most, but little after a few challenges. So it
is pulled towards the share of their team, and that towards the share of all,
each as if some more challenges had been answered at that rate. How many more
is learned: the counts that would have forecast best the latest month known.
Everything is computed from counts per member, never from single pairs of
member and challenge; only the forecasts themselves are such pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachlytics.functions.expressions import ts
from coachlytics.operators.fanout import pair_within_team
from coachlytics.schemas import POD_MEMBER
from coachlytics.session import stored

# Weights to choose from, in challenges: how strongly a share is pulled to the wider one.
WEIGHTS = (1.0, 4.0, 16.0, 64.0, 256.0, 1e9)


@dataclass
class Forecast:
    """The forecasts, the learned shares per member, and errors on the last month before the day.

    ``holdout_error`` and ``constant_error`` are mean squared errors of the model
    and of always forecasting the past share; None without held-out pairs.
    """

    forecasts: DataFrame
    shares: DataFrame
    member_weight: float
    team_weight: float
    holdout_error: float | None
    constant_error: float | None


def _counts(members: DataFrame, challenges: DataFrame, answers: DataFrame, since: Column | None,
            until: Column) -> DataFrame:
    """Per member: challenges ``asked`` and ``answered`` with dates from ``since`` to before ``until``."""
    day = F.col("challenge_date")
    within = (day < until) if since is None else (day >= since) & (day < until)
    asked = challenges.where(within).groupBy("team_id").agg(F.count("*").alias("asked"))
    answered = answers.where(within).groupBy("user_id").agg(F.count("*").alias("answered"))
    return (members.join(asked, "team_id", "left").join(answered, "user_id", "left")
            .na.fill(0, ["asked", "answered"]))


def _shares(counts: DataFrame) -> DataFrame:
    """Adds the answered and asked totals of the member's team and of all teams."""
    teams = counts.groupBy("team_id").agg(F.sum("asked").alias("team_asked"),
                                          F.sum("answered").alias("team_answered"))
    every = teams.agg(F.sum("team_asked").alias("a"), F.sum("team_answered").alias("r")).select(
        F.when(F.col("a") > 0, F.col("r") / F.col("a")).otherwise(0.5).alias("s"))
    return counts.join(teams, "team_id").withColumn("overall", F.coalesce(every.scalar(), F.lit(0.5)))


def _probability(member_weight: float, team_weight: float) -> Column:
    team = ((F.col("team_answered") + team_weight * F.col("overall"))
            / (F.col("team_asked") + team_weight))
    return (F.col("answered") + member_weight * team) / (F.col("asked") + member_weight)


def _errors(past: DataFrame, later: DataFrame, forecasts: list[Column]) -> list[float | None]:
    """Mean squared error of each forecast, made from ``past``, on the pairs counted in ``later``."""
    known = _shares(past).join(later.select(
        "user_id", F.col("asked").alias("n"), F.col("answered").alias("hits")), "user_id")
    squares = [F.sum(F.col("hits") * (1 - p) * (1 - p) + (F.col("n") - F.col("hits")) * p * p)
               / F.nullif(F.sum("n"), F.lit(0)) for p in forecasts]
    return list(known.agg(*[e.alias(f"e{i}") for i, e in enumerate(squares)]).first())


def _best_weights(past: DataFrame, later: DataFrame) -> tuple[float, float]:
    choices = [(m, t) for m in WEIGHTS for t in WEIGHTS]
    errors = _errors(past, later, [_probability(*c) for c in choices])
    if errors[0] is None:
        return 16.0, 64.0
    return min(zip(errors, choices, strict=True), key=lambda e: e[0])[1]


def answer_forecast(profiles: DataFrame, challenges: DataFrame, responses: DataFrame, day,
                    window: int = 30) -> Forecast:
    """The probability that each pod member answers each upcoming challenge still open for them.

    Known are the challenges and responses created before ``day``; upcoming are
    the known challenges dated on it or later. The error is measured on the
    ``window`` days before ``day`` with what was learned from earlier dates, the
    weights included. Repeated response rows count once.
    """
    now = ts(day)
    start, earlier = (F.date_sub(F.to_date(now), n * window) for n in (1, 2))
    members = profiles.where(F.col("role") == POD_MEMBER).select(
        F.col("id").alias("user_id"), "team_id").dropDuplicates(["user_id"])
    known = challenges.where((F.col("created_at") < now) & F.col("challenge_date").isNotNull()).select(
        F.col("id").alias("challenge_id"), "team_id", "challenge_date")
    answers = stored(responses.where(F.col("created_at") < now).select("challenge_id", "user_id").distinct()
                     .join(known, "challenge_id").join(members, ["user_id", "team_id"]), "answers")

    def counted(since, until):
        return stored(_counts(members, known, answers, since, until), "answer_counts")

    today = F.to_date(now)
    before_holdout, holdout = counted(None, start), counted(start, today)
    weights = _best_weights(counted(None, earlier), counted(earlier, start))
    error, constant = _errors(before_holdout, holdout, [_probability(*weights), F.col("overall")])

    # What the held-out month adds is known too when forecasting what comes.
    weights = _best_weights(before_holdout, holdout)
    shares = stored(_shares(counted(None, today)).select(
        "user_id", "team_id", _probability(*weights).alias("probability")), "answer_shares")
    open_pairs = pair_within_team(shares, known.where(F.col("challenge_date") >= today), "user_id").join(
        answers.select("challenge_id", "user_id"), ["challenge_id", "user_id"], "left_anti")
    return Forecast(open_pairs.select("challenge_id", "user_id", "probability"), shares, *weights,
                    error, constant)
