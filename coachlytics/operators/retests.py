"""Whether members do better when their team is asked the same question again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coachlytics.functions.expressions import trim_space
from coachlytics.schemas import POD_MEMBER


def _askings(challenges: DataFrame) -> DataFrame:
    """Dated challenges that repeat a question of their team, with the asking just before."""
    question = F.lower(F.regexp_replace(trim_space(F.col("challenge_question")),
                                        r"[\s\p{Z}\x{FEFF}]+", " "))
    in_order = Window.partitionBy("team_id", "question").orderBy("challenge_date", "challenge_id")
    return (challenges.where(F.col("challenge_date").isNotNull())
            .select(F.col("id").alias("challenge_id"), "team_id", "challenge_date",
                    question.alias("question"))
            .where(F.col("question") != "")
            .withColumn("previous_challenge_id", F.lag("challenge_id").over(in_order))
            .where(F.col("previous_challenge_id").isNotNull())
            .select("challenge_id", "previous_challenge_id", "team_id"))


def retest_gains(challenges: DataFrame, profiles: DataFrame, responses: DataFrame) -> DataFrame:
    """Per repeated question, the mean grades of the members who have one in both askings.

    Questions are the same if they differ only in case and white space. A
    member's score in an asking is the mean of their grades for it; only pod
    members of the team count. ``improved`` members have a higher score than
    in the asking before. Means are null where nobody has both scores.
    """
    members = profiles.where(F.col("role") == POD_MEMBER).select(
        F.col("id").alias("user_id"), "team_id")
    scores = (responses.where(F.col("grade_score").isNotNull())
              .select("id", "challenge_id", "user_id", "grade_score").distinct()
              .groupBy("challenge_id", "user_id").agg(F.avg("grade_score").alias("score")))
    askings = _askings(challenges)
    later = askings.join(scores.withColumnRenamed("score", "after"), "challenge_id").join(
        members, ["user_id", "team_id"], "left_semi")
    earlier = scores.select(F.col("challenge_id").alias("previous_challenge_id"), "user_id",
                            F.col("score").alias("before"))
    gains = (later.join(earlier, ["previous_challenge_id", "user_id"]).groupBy("challenge_id")
             .agg(F.count("*").alias("members"),
                  F.count(F.when(F.col("after") > F.col("before"), 1)).alias("improved"),
                  F.avg("before").alias("mean_before"), F.avg("after").alias("mean_after")))
    return askings.join(gains, "challenge_id", "left").na.fill(0, ["members", "improved"]).select(
        "challenge_id", "previous_challenge_id", "team_id", "members", "improved", "mean_before",
        "mean_after")


# DuckDB reference SQL over the raw tables.
RETEST_GAINS_SQL = r"""
WITH asked AS (
  SELECT id, team_id, challenge_date,
         lower(regexp_replace(regexp_replace(challenge_question, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
                              '[\s\p{Z}]+', ' ', 'g')) AS question
  FROM challenges WHERE challenge_date IS NOT NULL),
pairs AS (
  SELECT b.id, b.team_id,
         (SELECT a.id FROM asked a WHERE a.team_id = b.team_id AND a.question = b.question
            AND (a.challenge_date, a.id) < (b.challenge_date, b.id)
          ORDER BY a.challenge_date DESC, a.id DESC LIMIT 1) AS previous
  FROM asked b WHERE b.question <> ''),
scores AS (
  SELECT r.challenge_id, r.user_id, AVG(r.grade_score) AS score
  FROM (SELECT DISTINCT * FROM responses) r JOIN challenges c ON c.id = r.challenge_id
  JOIN profiles p ON p.id = r.user_id AND p.team_id = c.team_id AND p.role = 'POD_MEMBER'
  WHERE r.grade_score IS NOT NULL GROUP BY ALL)
SELECT pairs.id AS challenge_id, previous AS previous_challenge_id, team_id,
       COUNT(e.user_id) AS members, COUNT(CASE WHEN l.score > e.score THEN 1 END) AS improved,
       AVG(e.score) AS mean_before, AVG(CASE WHEN e.user_id IS NOT NULL THEN l.score END) AS mean_after
FROM pairs LEFT JOIN scores l ON l.challenge_id = pairs.id
LEFT JOIN scores e ON e.challenge_id = previous AND e.user_id = l.user_id
WHERE previous IS NOT NULL GROUP BY pairs.id, previous, team_id
"""
