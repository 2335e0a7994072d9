"""Activity and score distributions for large dashboards.

Every task reduces its rows before the shuffle, to distinct members per day
or to one mergeable sketch per member, so a team holding a large share of
the data costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# KLL sketch size: exact up to k values, normalized rank error near 0.2%
# beyond (well inside 1%).
KLL_K = 2000


def approx_daily_active_members(profiles: DataFrame, responses: DataFrame) -> DataFrame:
    """Distinct members answering, per author team and UTC day.

    Responses are first reduced to distinct (user, day) pairs, a partial
    aggregation that collapses a prolific member map-side; only those pairs
    meet the profile table.
    """
    active = responses.select("user_id", F.to_date("created_at").alias("day")).distinct()
    teams = profiles.select(F.col("id").alias("user_id"), "team_id")
    return (active.join(teams, "user_id")
            .groupBy("team_id", "day")
            .agg(F.count("*").alias("active_estimate")))


def score_quantiles_by_team(profiles: DataFrame, responses: DataFrame,
                            k: int = KLL_K) -> DataFrame:
    """Approximate median and 90th percentile of grade scores per author team.

    Each user's scores are folded into a KLL sketch (a partial aggregate),
    the small per-user sketches are joined to their team and merged there.
    A quantile q is the score at position ceil(q * n) up to the sketch's
    rank error; sketches hold every value exactly while n <= k.
    """
    scores = (responses.where(F.col("grade_score").isNotNull())
              .select("id", "user_id", "grade_score").distinct())
    per_user = scores.groupBy("user_id").agg(
        F.kll_sketch_agg_double("grade_score", k).alias("sketch"))
    teams = profiles.select(F.col("id").alias("user_id"), "team_id")
    merged = (per_user.join(teams, "user_id").groupBy("team_id")
              .agg(F.kll_merge_agg_double("sketch", k).alias("sketch")))
    q = F.kll_sketch_get_quantile_double("sketch", F.array(F.lit(0.5), F.lit(0.9)))
    return merged.select("team_id", F.kll_sketch_get_n_double("sketch").cast("long").alias("graded"),
                         q.alias("q")).select("team_id", "graded", F.col("q")[0].alias("median"),
                                              F.col("q")[1].alias("p90"))
