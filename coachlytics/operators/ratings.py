"""Fair ratings of members who answered different challenges.

A score is explained as a common level plus the member's skill plus the
challenge's ease, with squared skills and eases added to the squared errors,
so few scores move nobody far. Skills follow from the rest in closed form;
what remains is a linear system over the challenges, solved by conjugate
gradients. Members who answer the same challenges are kept in one block with
all their scores, so a step moves no scores: each block gets the eases of its
challenges and returns one sum for each. A handful of numbers reach the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlytics.session import stored


# Member-challenge pairs per block: what a task holds at once, unless one member has more.
BLOCK_PAIRS = 50_000


def _with_blocks(scores: DataFrame, block_pairs: int) -> DataFrame:
    """Per member, the numbers of ``scores`` and their sum, and a ``block`` shared with similar members.

    A challenge is named after its first member, and a member belongs to the first name among
    their challenges. Members of one name share a block, or several if they have many scores.
    """
    names = scores.groupBy("challenge_id").agg(F.min("user_id").alias("name"))
    members = stored(scores.join(names, "challenge_id", "left").groupBy("user_id").agg(
        F.sum("times").alias("scores"), F.sum("score").alias("score"), F.count("*").alias("pairs"),
        F.min("name").alias("name")), "member_names")
    sizes = members.groupBy("name").agg(F.sum("pairs").alias("size"))
    blocks = (members.agg(F.sum("pairs")).first()[0] or 0) // block_pairs + 1
    part = F.pmod(F.xxhash64("user_id"), F.floor(F.col("size") / block_pairs) + 1)
    return stored(members.join(sizes, "name", "left").select(
        "user_id", "scores", "score",
        F.coalesce(F.pmod(F.xxhash64("name", part), F.lit(blocks)), F.lit(0)).alias("block")), "member_totals")


def _returned(level: float):
    """What a block's members return to each challenge, given its ease ``p``.

    A member's pull is the damped mean of ``level`` plus the ease of each challenge answered.
    """
    def run(members: pd.DataFrame, eases: pd.DataFrame) -> pd.DataFrame:
        if members.empty or eases.empty:
            return pd.DataFrame({"challenge_id": [], "back": []})
        eases = eases.sort_values("challenge_id")
        who = np.repeat(np.arange(len(members)), members["challenges"].map(len))
        at = np.searchsorted(eases["challenge_id"], np.concatenate(members["challenges"].to_numpy()))
        times = np.concatenate(members["times"].to_numpy())
        scores = members["scores"].to_numpy()
        pull = (level * scores + np.bincount(who, times * eases["p"].to_numpy()[at])) / (scores + 1)
        return pd.DataFrame({"challenge_id": eases["challenge_id"],
                             "back": np.bincount(at, times * pull[who], len(eases))})
    return run


def member_ratings(responses: DataFrame, tolerance: float = 1e-5,
                   max_steps: int = 500, block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """``rating`` per member with at least one score from 0 to 10, and the number of ``scores``.

    With m the level, a(u) a member's skill and b(c) a challenge's ease, the
    sum of (s - m - a(u) - b(c))^2 over all scores s plus all a(u)^2 and b(c)^2
    is least, and the rating is m + a(u). Solving stops once the error left in
    the system is ``tolerance`` of the first; more than ``max_steps`` steps are
    an error. Repeated rows of a response count once, double submits each.
    """
    graded = (responses.where("grade_score BETWEEN 0 AND 10")
              .select("id", "user_id", "challenge_id", "grade_score").dropDuplicates(["id"]))
    scores = stored(graded.groupBy("user_id", "challenge_id").agg(
        F.count("*").alias("times"), F.sum("grade_score").alias("score")), "member_scores")
    members = _with_blocks(scores, block_pairs)
    count, mean = members.agg(F.sum("scores"), F.sum("score") / F.sum("scores")).first()
    if not count:
        return members.select("user_id", "scores", F.lit(None).cast("double").alias("rating"))

    partitions = int(scores.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = (scores.where("challenge_id IS NOT NULL").join(members.select("user_id", "scores", "block"), "user_id")
            .groupBy("user_id", "scores", "block").agg(
                F.collect_list("challenge_id").alias("challenges"), F.collect_list("times").alias("times"))
            .drop("user_id").repartition(partitions, "block").persist())

    def applied(state: DataFrame, level: float) -> DataFrame:
        """``state`` with ``q``, the system's left side for the eases ``p`` and ``level``."""
        asked = state.select(F.explode("blocks").alias("block"), "challenge_id", "p")
        back = (held.groupBy("block").cogroup(asked.groupBy("block"))
                .applyInPandas(_returned(level), "challenge_id bigint, back double")
                .groupBy("challenge_id").agg(F.sum("back").alias("back")))
        return stored(state.join(back, "challenge_id").withColumn(
            "q", (F.col("n") + 1) * F.col("p") + F.col("n") * level - F.col("back"))
            .drop("back"), "challenge_eases")

    # Start at the mean score: what is left to explain are deviations from it.
    start = members.select("user_id", "block", ((F.col("score") - mean * F.col("scores"))
                                       / (F.col("scores") + 1)).alias("pull"))
    residual = (F.sum("score") - mean * F.sum("times") - F.sum(F.col("times") * F.col("pull")))
    state = stored(scores.join(start, "user_id").groupBy("challenge_id").agg(
        F.sum("times").alias("n"), residual.alias("r"), F.collect_set("block").alias("blocks"))
        .withColumn("b", F.lit(0.0)).withColumn("p", F.col("r") / (F.col("n") + 1)), "challenge_eases")
    r_level, r_size = state.agg(F.sum("r"), F.sum(F.col("r") * F.col("p"))).first()
    level, p_level = 0.0, r_level / count
    size = first = r_size + r_level * p_level
    steps = 0
    while size > tolerance ** 2 * first and size > 1e-20 * count:
        if steps == max_steps:
            raise ArithmeticError(f"Ratings did not settle within {max_steps} steps")
        steps += 1
        state = applied(state, p_level)
        weight = F.col("n") + 1
        # All challenges together, less their own squares, are what the level sees.
        q_level, pq, rq, qq = state.agg(
            F.sum(F.col("q") - F.col("p")), F.sum(F.col("p") * F.col("q")),
            F.sum(F.col("r") * F.col("q") / weight), F.sum(F.col("q") * F.col("q") / weight)).first()
        step = size / (pq + p_level * q_level)
        r_size += step * (step * qq - 2 * rq)
        level, r_level = level + step * p_level, r_level - step * q_level
        before, size = size, r_size + r_level * r_level / count
        turn = size / before
        p_level = r_level / count + turn * p_level
        state = (state.withColumn("b", F.col("b") + step * F.col("p"))
                 .withColumn("r", F.col("r") - step * F.col("q"))
                 .withColumn("p", F.col("r") / weight + turn * F.col("p")).drop("q"))

    held.unpersist()
    eases = scores.join(state.select("challenge_id", "b"), "challenge_id").groupBy("user_id").agg(
        F.sum(F.col("times") * F.col("b")).alias("eases"))
    skill = ((F.col("score") - (mean + level) * F.col("scores") - F.col("eases"))
             / (F.col("scores") + 1))
    return members.join(eases, "user_id").select(
        "user_id", "scores", (F.lit(mean + level) + skill).alias("rating"))
