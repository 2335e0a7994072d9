"""Response rates: what share of the recent challenges did each member or pod answer.

The plain form of these reports joins every member to every challenge of
the team and then to the responses, which multiplies rows before counting.
Here each side is aggregated first: challenges per team in the window,
distinct response ids per (user, challenge), members per pod. The joins
that follow are between small aggregates, and the only full-size shuffle is
the partial aggregation of responses, whose keys spread evenly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlytics.functions.expressions import date_at_midnight, exact_percent, ts
from coachlytics.functions.params import as_timestamp, window_dates
from coachlytics.schemas import POD_MEMBER


def windowed_challenges(challenges: DataFrame, points: list, days: int = 30) -> DataFrame:
    """``(as_of, challenge_id, team_id)`` for each challenge inside the window ending at each point.

    A challenge is inside when its date, read as midnight UTC, lies in
    ``[as_of - days, as_of]``. The outer date range is a literal filter, so
    it is pushed down to the scan.
    """
    moments = [as_timestamp(p) for p in points]
    lo, _ = window_dates(min(moments), days)
    _, hi = window_dates(max(moments), days)
    near = challenges.where(F.col("challenge_date").between(F.lit(lo), F.lit(hi))).select(
        F.col("id").alias("challenge_id"), "team_id", "challenge_date")
    expanded = near.withColumn("as_of", F.explode(F.array(*[ts(m) for m in moments])))
    midnight = date_at_midnight(F.col("challenge_date"))
    inside = (midnight >= F.col("as_of") - F.make_dt_interval(F.lit(days))) & (midnight <= F.col("as_of"))
    return expanded.where(inside).select("as_of", "challenge_id", "team_id")


def _members(profiles: DataFrame, team_id=None) -> DataFrame:
    members = profiles.where(F.col("role") == POD_MEMBER)
    if team_id is not None:
        members = members.where(F.col("team_id") == F.lit(team_id))
    return members


def user_rates_at(profiles: DataFrame, challenges: DataFrame, responses: DataFrame,
                  points: list, days: int = 30, team_id=None) -> DataFrame:
    """Per pod member and as_of point: window challenges of the team, responses to them, rate."""
    window = windowed_challenges(challenges, points, days)
    per_team = window.groupBy("as_of", "team_id").agg(F.count("*").alias("total_challenges"))
    # Windows overlap: each response is read once and adds to every window it is in.
    per_challenge = window.groupBy("challenge_id", "team_id").agg(
        F.collect_set("as_of").alias("windows"))
    moments = [ts(as_timestamp(p)) for p in points]
    counts = [F.count(F.when(F.array_contains("windows", m), 1)) for m in moments]
    per_user = (responses.select("id", "challenge_id", "user_id").distinct()
                .join(per_challenge, "challenge_id")
                .groupBy("user_id", "team_id").agg(F.array(*counts).alias("counts")))
    members = _members(profiles, team_id).select(
        F.col("id").alias("user_id"), "email", "team_id")
    grid = members.join(per_user, ["user_id", "team_id"], "left").select(
        "user_id", "email", "team_id", "counts", F.posexplode(F.array(*moments)).alias("point", "as_of"))
    joined = grid.join(per_team, ["as_of", "team_id"], "left")
    total_c = F.coalesce(F.col("total_challenges"), F.lit(0)).cast("long")
    total_r = F.coalesce(F.get("counts", F.col("point")), F.lit(0)).cast("long")
    return joined.select(
        "user_id", "email", "team_id", "as_of",
        total_c.alias("total_challenges"), total_r.alias("total_responses"),
        exact_percent(total_r, total_c).alias("response_rate"))


def user_response_rates(profiles: DataFrame, challenges: DataFrame, responses: DataFrame,
                        as_of, days: int = 30, team_id=None) -> DataFrame:
    """Every pod member's share of the team's last-``days`` challenges they answered.

    total_responses counts distinct response ids, so double submits count
    twice and the rate can pass 100; drafts count as answers.
    """
    rates = user_rates_at(profiles, challenges, responses, [as_of], days, team_id)
    return rates.select("user_id", "email", "total_challenges", "total_responses",
                        "response_rate").orderBy(F.desc("response_rate"))


def response_rate_trend(profiles: DataFrame, challenges: DataFrame, responses: DataFrame,
                        last_as_of, weeks: int = 12, days: int = 30) -> DataFrame:
    """Weekly history of each pod member's ``days``-day rate, ending at ``last_as_of``."""
    end = as_timestamp(last_as_of)
    points = [end - dt.timedelta(days=7 * k) for k in range(weeks)]
    rates = user_rates_at(profiles, challenges, responses, points, days)
    return rates.select("user_id", "as_of", "total_challenges", "total_responses", "response_rate")


def pod_response_rates(pods: DataFrame, profiles: DataFrame, challenges: DataFrame,
                       responses: DataFrame, as_of, days: int = 30, team_id=None) -> DataFrame:
    """Every pod's share of its team's last-``days`` challenges answered by its members.

    Keeps the member-by-challenge denominator of the row-multiplying form,
    computed from aggregates: ``max(M, 1) * C + R - K`` with M the pod's
    members (of any team), C the window challenges of the pod's team, R the
    distinct response ids of members to them and K the distinct
    (member, challenge) pairs among those responses.
    """
    window = windowed_challenges(challenges, [as_of], days).drop("as_of")
    per_team = window.groupBy("team_id").agg(F.count("*").alias("c"))
    members = profiles.where(F.col("role") == POD_MEMBER).select(
        F.col("id").alias("user_id"), "pod_id")
    member_count = members.groupBy("pod_id").agg(F.count("*").alias("m"))
    per_pair = (responses.select("id", "challenge_id", "user_id")
                .join(window, "challenge_id")
                .groupBy("user_id", "challenge_id", "team_id")
                .agg(F.countDistinct("id").alias("n")))
    pod_team = pods.select(F.col("id").alias("pod_id"), "team_id")
    per_pod = (per_pair.join(members, "user_id")
               .join(pod_team, ["pod_id", "team_id"])
               .groupBy("pod_id").agg(F.sum("n").alias("r"), F.count("*").alias("k")))
    base = pods if team_id is None else pods.where(F.col("team_id") == F.lit(team_id))
    joined = (base.select(F.col("id").alias("pod_id"), F.col("name").alias("pod_name"), "team_id")
              .join(per_team, "team_id", "left")
              .join(member_count, "pod_id", "left")
              .join(per_pod, "pod_id", "left"))
    m = F.coalesce(F.col("m"), F.lit(0))
    c = F.coalesce(F.col("c"), F.lit(0))
    r = F.coalesce(F.col("r"), F.lit(0))
    k = F.coalesce(F.col("k"), F.lit(0))
    total = (F.greatest(m, F.lit(1)) * c + r - k).cast("long")
    return joined.select(
        "pod_id", "pod_name", total.alias("total_challenges"),
        r.cast("long").alias("total_responses"),
        exact_percent(r, total).alias("response_rate"),
    ).orderBy(F.desc("response_rate"))


def challenge_participation(challenges: DataFrame, profiles: DataFrame,
                            responses: DataFrame) -> DataFrame:
    """Per challenge: its team's pod members, how many answered, response rows and mean grade."""
    members = profiles.where(F.col("role") == POD_MEMBER).select(
        F.col("id").alias("user_id"), "team_id")
    team_size = members.groupBy("team_id").agg(F.count("*").alias("members"))
    per_pair = (responses.select("id", "challenge_id", "user_id", "grade_score")
                .distinct()
                .groupBy("challenge_id", "user_id")
                .agg(F.count("*").alias("rows"), F.sum("grade_score").alias("score_sum"),
                     F.count("grade_score").alias("graded")))
    chal = challenges.select(F.col("id").alias("challenge_id"), "team_id", "challenge_date")
    stats = (per_pair.join(chal.select("challenge_id", "team_id"), "challenge_id")
             .join(members, ["user_id", "team_id"])
             .groupBy("challenge_id")
             .agg(F.count("*").alias("responders"), F.sum("rows").alias("response_rows"),
                  F.sum("score_sum").alias("score_sum"), F.sum("graded").alias("graded")))
    out = chal.join(team_size, "team_id", "left").join(stats, "challenge_id", "left")
    members_n = F.coalesce(F.col("members"), F.lit(0)).cast("long")
    responders = F.coalesce(F.col("responders"), F.lit(0)).cast("long")
    return out.select(
        "challenge_id", "team_id", "challenge_date",
        members_n.alias("members"), responders.alias("responders"),
        (members_n - responders).alias("nonresponders"),
        F.coalesce(F.col("response_rows"), F.lit(0)).cast("long").alias("response_rows"),
        F.when(F.col("graded") > 0, F.col("score_sum") / F.col("graded")).alias("avg_score"),
    )


# DuckDB reference SQL over the raw tables, stated per member or pod from the
# definitions; @AS_OF@, @DAYS@ and @WEEKS@ are parameters.
USER_RESPONSE_RATES_SQL = r"""
WITH uniq AS (SELECT DISTINCT id, challenge_id, user_id FROM responses),
recent AS (SELECT id AS challenge_id, team_id FROM challenges
           WHERE CAST(challenge_date AS TIMESTAMP) >= TIMESTAMP '@AS_OF@' - INTERVAL @DAYS@ DAY
             AND CAST(challenge_date AS TIMESTAMP) <= TIMESTAMP '@AS_OF@'),
counts AS (
  SELECT m.id AS user_id, m.email,
         (SELECT COUNT(*) FROM recent WHERE recent.team_id = m.team_id) AS c,
         (SELECT COUNT(*) FROM uniq JOIN recent USING (challenge_id)
          WHERE uniq.user_id = m.id AND recent.team_id = m.team_id) AS n
  FROM profiles m WHERE m.role = 'POD_MEMBER')
SELECT user_id, email, c AS total_challenges, n AS total_responses,
       CASE WHEN c = 0 THEN 0.0 ELSE ((20000 * n + c) // (2 * c)) / 100.0 END AS response_rate
FROM counts ORDER BY response_rate DESC
"""

POD_RESPONSE_RATES_SQL = r"""
WITH uniq AS (SELECT DISTINCT id, challenge_id, user_id FROM responses),
recent AS (SELECT id AS challenge_id, team_id FROM challenges
           WHERE CAST(challenge_date AS TIMESTAMP) >= TIMESTAMP '@AS_OF@' - INTERVAL @DAYS@ DAY
             AND CAST(challenge_date AS TIMESTAMP) <= TIMESTAMP '@AS_OF@'),
member_of AS (SELECT id AS user_id, pod_id FROM profiles WHERE role = 'POD_MEMBER'),
answers AS (SELECT member_of.pod_id, uniq.id, uniq.user_id, uniq.challenge_id
            FROM uniq JOIN member_of USING (user_id) JOIN recent USING (challenge_id)
            JOIN pods ON pods.id = member_of.pod_id AND pods.team_id = recent.team_id),
parts AS (
  SELECT pods.id AS pod_id, pods.name AS pod_name,
         (SELECT COUNT(*) FROM member_of WHERE member_of.pod_id = pods.id) AS m,
         (SELECT COUNT(*) FROM recent WHERE recent.team_id = pods.team_id) AS c,
         (SELECT COUNT(*) FROM answers WHERE answers.pod_id = pods.id) AS r,
         (SELECT COUNT(*) FROM (SELECT DISTINCT user_id, challenge_id FROM answers
                                WHERE answers.pod_id = pods.id)) AS k
  FROM pods),
totals AS (SELECT pod_id, pod_name, greatest(m, 1) * c + r - k AS t, r FROM parts)
SELECT pod_id, pod_name, t AS total_challenges, r AS total_responses,
       CASE WHEN t = 0 THEN 0.0 ELSE ((20000 * r + t) // (2 * t)) / 100.0 END AS response_rate
FROM totals ORDER BY response_rate DESC
"""

RESPONSE_RATE_TREND_SQL = r"""
WITH uniq AS (SELECT DISTINCT id, challenge_id, user_id FROM responses),
points AS (SELECT TIMESTAMP '@AS_OF@' - INTERVAL (7 * k) DAY AS as_of FROM range(0, @WEEKS@) t(k)),
recent AS (SELECT points.as_of, c.id AS challenge_id, c.team_id
           FROM points JOIN challenges c
             ON CAST(c.challenge_date AS TIMESTAMP) >= points.as_of - INTERVAL 30 DAY
            AND CAST(c.challenge_date AS TIMESTAMP) <= points.as_of),
counts AS (
  SELECT m.id AS user_id, points.as_of,
         (SELECT COUNT(*) FROM recent
          WHERE recent.as_of = points.as_of AND recent.team_id = m.team_id) AS c,
         (SELECT COUNT(*) FROM uniq JOIN recent USING (challenge_id)
          WHERE recent.as_of = points.as_of AND uniq.user_id = m.id
            AND recent.team_id = m.team_id) AS n
  FROM profiles m, points WHERE m.role = 'POD_MEMBER')
SELECT user_id, as_of, c AS total_challenges, n AS total_responses,
       CASE WHEN c = 0 THEN 0.0 ELSE ((20000 * n + c) // (2 * c)) / 100.0 END AS response_rate
FROM counts
"""

CHALLENGE_PARTICIPATION_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM responses),
m AS (SELECT id, team_id FROM profiles WHERE role = 'POD_MEMBER'),
rows AS (SELECT r.challenge_id, r.user_id, r.id, r.grade_score
         FROM r JOIN challenges c ON c.id = r.challenge_id
         JOIN m ON m.id = r.user_id AND m.team_id = c.team_id)
SELECT c.id AS challenge_id, c.team_id, c.challenge_date,
       (SELECT COUNT(*) FROM m WHERE m.team_id = c.team_id) AS members,
       (SELECT COUNT(DISTINCT user_id) FROM rows WHERE rows.challenge_id = c.id) AS responders,
       (SELECT COUNT(*) FROM m WHERE m.team_id = c.team_id)
         - (SELECT COUNT(DISTINCT user_id) FROM rows WHERE rows.challenge_id = c.id) AS nonresponders,
       (SELECT COUNT(*) FROM rows WHERE rows.challenge_id = c.id) AS response_rows,
       (SELECT AVG(grade_score) FROM rows WHERE rows.challenge_id = c.id) AS avg_score
FROM challenges c
"""


def response_latency(profiles: DataFrame, challenges: DataFrame, responses: DataFrame,
                     accuracy: int = 10_000) -> DataFrame:
    """How quickly each pod member answers their team's challenges.

    Per (member, challenge of the member's team) the first response counts;
    its latency is the hours from the challenge date (midnight UTC) to that
    response, negative when answered ahead of the date. Per member:
    ``answered`` challenges, approximate ``median_hours`` and ``p90_hours``
    (rank error at most answered / accuracy) and ``within_day_share``, the
    share answered at most 24 hours after the date. Members who answered
    nothing get 0 and nulls. First responses are a partial aggregate per
    (user, challenge) and percentiles a partial sketch per member, so no
    member's responses are ever gathered in one place.
    """
    first = responses.groupBy("user_id", "challenge_id").agg(F.min("created_at").alias("first_at"))
    chal = challenges.where(F.col("challenge_date").isNotNull()).select(
        F.col("id").alias("challenge_id"), "team_id", "challenge_date")
    members = profiles.where(F.col("role") == POD_MEMBER).select(
        F.col("id").alias("user_id"), "team_id")
    hours = ((F.unix_micros(F.col("first_at"))
              - F.unix_micros(date_at_midnight(F.col("challenge_date")))) / F.lit(3.6e9))
    timed = (first.join(chal, "challenge_id").join(members, ["user_id", "team_id"])
             .select("user_id", hours.alias("hours")))
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    per_member = timed.groupBy("user_id").agg(
        F.count("*").alias("answered"), q.alias("q"),
        F.avg(F.when(F.col("hours") <= 24, 1.0).otherwise(0.0)).alias("within_day_share"))
    return members.join(per_member, "user_id", "left").select(
        "user_id", "team_id", F.coalesce(F.col("answered"), F.lit(0)).cast("long").alias("answered"),
        F.col("q")[0].alias("median_hours"), F.col("q")[1].alias("p90_hours"),
        "within_day_share")
