"""Answers to the same challenge that different members share nearly word for word.

Answers are compared as sets of three-word runs. Where a challenge has few
answers, they are gathered and each meets the others. The answers to a larger
challenge meet by their rarest runs: two sets that are similar enough must
share one of those, so an equi-join on them replaces the comparison of all
answers. Equal sets are then compared once, whoever wrote them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coachlytics.session import stored

# Two answers are copies from three quarters of their joint runs on.
SHARED, OF = 3, 4

# Rows of a challenge up to which all its answers are compared with each other.
FEW_ANSWERS = 64


def _runs(responses: DataFrame) -> DataFrame:
    """``responses`` with ``runs``, the distinct three-word runs as sorted hashes; only where any.

    Words are runs of letters, combining marks and decimal digits. Upper case
    is the same for all spellings of a letter, the final sigma among them.
    """
    words = F.expr(r"regexp_extract_all(upper(response_text), '[\\p{L}\\p{M}\\p{Nd}]+', 0)")
    runs = F.expr("array_sort(array_distinct(transform(sequence(0, size(words) - 3), "
                  "i -> xxhash64(words[i], words[i + 1], words[i + 2]))))")
    return (responses.withColumn("words", words).where(F.size("words") >= 3)
            .withColumn("runs", runs).drop("words", "response_text"))


def _similar_sets(sets: DataFrame) -> DataFrame:
    """Pairs ``x`` < ``y`` of a challenge's distinct sets that are similar, with ``similarity``."""
    each = sets.select("challenge_id", "set", "n", F.explode("runs").alias("run"))
    common = each.groupBy("challenge_id", "run").agg(F.count("*").alias("holders")).where("holders > 1")
    own = Window.partitionBy("challenge_id", "set")
    # Runs that nobody else has come first; they count, but meet nobody.
    listed = stored(
        each.join(common, ["challenge_id", "run"])
        .withColumn("place", F.col("n") - F.count("*").over(own)
                    + F.row_number().over(own.orderBy("holders", "run")))
        .where(f"place <= n * {OF - SHARED} div {OF} + 1").drop("holders"), "rare_runs")
    x, y = (listed.select("challenge_id", "run", *[F.col(c).alias(f"{c}_{side}")
                                                   for c in ("set", "n", "place")]) for side in "xy")
    still = F.least(F.col("n_x") - F.col("place_x"), F.col("n_y") - F.col("place_y"))
    pairs = (x.join(y, ["challenge_id", "run"]).where("set_x < set_y")
             .where((OF + SHARED) * (still + 1) >= SHARED * (F.col("n_x") + F.col("n_y")))
             .select("challenge_id", "set_x", "set_y").distinct())
    for side in "xy":
        pairs = pairs.join(sets.select("challenge_id", F.col("set").alias(f"set_{side}"),
                                       F.col("runs").alias(f"runs_{side}")),
                           ["challenge_id", f"set_{side}"])
    shared = F.size(F.array_intersect("runs_x", "runs_y"))
    joint = F.size("runs_x") + F.size("runs_y") - shared
    return pairs.where(OF * shared >= SHARED * joint).select(
        "challenge_id", "set_x", "set_y", (shared / joint).alias("similarity"))


def _among_few(responses: DataFrame) -> DataFrame:
    """Copies among the answers to challenges with few of them: ``first`` and ``later`` authors' rows."""
    answers = _runs(responses.repartition("challenge_id").dropDuplicates(["challenge_id", "id"]))
    given = answers.groupBy("challenge_id").agg(F.collect_list(
        F.struct(F.struct("created_at", "id", "user_id").alias("by"), "runs")).alias("given"))
    others = F.filter("given", lambda y: (y["by"] > F.col("x.by"))
                      & (y["by"]["user_id"] != F.col("x.by.user_id"))
                      & (OF * F.least(F.size(y["runs"]), F.size("x.runs"))
                         >= SHARED * F.greatest(F.size(y["runs"]), F.size("x.runs"))))
    pairs = (given.select("challenge_id", "given", F.explode("given").alias("x"))
             .select("challenge_id", "x", F.explode(others).alias("y"))
             .withColumn("shared", F.size(F.array_intersect("x.runs", "y.runs")))
             .withColumn("joint", F.size("x.runs") + F.size("y.runs") - F.col("shared")))
    return pairs.where(OF * F.col("shared") >= SHARED * F.col("joint")).select(
        "challenge_id", F.col("x.by").alias("first"), F.col("y.by").alias("later"),
        (F.col("shared") / F.col("joint")).alias("similarity"))


def _among_many(responses: DataFrame) -> DataFrame:
    """The same for challenges with any number of answers, by their rarest runs."""
    answers = stored(
        _runs(responses.dropDuplicates(["id"])).withColumn("set", F.xxhash64("runs")), "answer_runs")
    sets = stored(answers.groupBy("challenge_id", "set").agg(
        F.first("runs").alias("runs"), F.count("*").alias("answers"))
        .withColumn("n", F.size("runs").cast("long")), "answer_sets")
    equal = sets.where("answers > 1").select(
        "challenge_id", F.col("set").alias("set_x"), F.col("set").alias("set_y"),
        F.lit(1.0).alias("similarity"))
    pairs = _similar_sets(sets).unionByName(equal)
    by = answers.select("challenge_id", "set", F.struct("created_at", "id", "user_id").alias("by"))
    for side in "xy":
        pairs = pairs.join(by.withColumnsRenamed({"set": f"set_{side}", "by": f"by_{side}"}),
                           ["challenge_id", f"set_{side}"])
    return (pairs.where("by_x.user_id != by_y.user_id AND (set_x != set_y OR by_x.id < by_y.id)")
            .select("challenge_id", F.least("by_x", "by_y").alias("first"),
                    F.greatest("by_x", "by_y").alias("later"), "similarity"))


def copied_answers(responses: DataFrame, few: int = FEW_ANSWERS) -> DataFrame:
    """Pairs of answers to one challenge by different members that are alike for three quarters.

    ``similarity`` is the share of their joint three-word runs that both hold;
    case, punctuation and white space don't matter. The earlier response comes
    first, at a tie the one with the lower id. Repeated rows count once;
    answers of fewer than three words are never reported.
    """
    responses = responses.select("id", "challenge_id", "user_id", "created_at", "response_text")
    large = stored(responses.groupBy("challenge_id").count().where(F.col("count") > few)
                   .select("challenge_id"), "large_challenges")
    pairs = _among_few(responses.join(large, "challenge_id", "left_anti")).unionByName(
        _among_many(responses.join(large, "challenge_id", "left_semi")))
    return pairs.select("challenge_id", F.col("first.id").alias("first_response_id"),
                        F.col("later.id").alias("later_response_id"),
                        F.col("first.user_id").alias("first_user_id"),
                        F.col("later.user_id").alias("later_user_id"), "similarity")
