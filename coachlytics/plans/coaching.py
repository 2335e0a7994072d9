"""One coaching note per member, merged from all critiques they received.

A model can't read thousands of critiques at once, so they are merged in groups,
and the merged texts in groups again, until one note remains.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coachlytics.functions.expressions import trim_space, ts
from coachlytics.operators.grading import Model, request_key
from coachlytics.plans.grading_runs import stored_replies
from coachlytics.schemas import POD_MEMBER
from coachlytics.session import stored


def _numbered(critiques: DataFrame) -> DataFrame:
    """``(user_id, place, text)``, from 0 per member by time and response id.

    Places come from counts per day and the order within the day, so a member
    with very many critiques is no single sort.
    """
    by_day = critiques.withColumn("day", F.to_date("created_at"))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1)
    days = by_day.groupBy("user_id", "day").agg(F.count("*").alias("n")).withColumn(
        "before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    within = Window.partitionBy("user_id", "day").orderBy("created_at", "id")
    return (by_day.withColumn("nth", F.row_number().over(within) - 1)
            .join(days.select("user_id", "day", "before"), ["user_id", "day"])
            .select("user_id", (F.col("before") + F.col("nth")).alias("place"), "text"))


def coaching_notes(spark: SparkSession, profiles: DataFrame, responses: DataFrame, model: Model,
                   out_dir: str, start=None, end=None, group_size: int = 20,
                   parallelism: int | None = None) -> DataFrame:
    """Each pod member's critiques of a period, merged by ``model`` into one note.

    ``start`` and ``end`` bound the responses' ``created_at``, both included; None
    leaves a side open. The model maps a list of up to ``group_size`` texts, in
    order of time, to a text. ``status`` is ``model_error`` or ``malformed`` (a null or
    blank reply) where a call of a member's failed; the note is then null.

    Replies are kept under ``out_dir``: a later run with the same folder sends
    only what has no good reply yet. Within a run no request is sent twice.
    """
    if group_size < 2:
        raise ValueError("group_size must be at least 2, or merging would never end")
    members = profiles.where(F.col("role") == POD_MEMBER).select(F.col("id").alias("user_id")).distinct()
    text = F.col("grade_critique")
    rows = responses.where(text.isNotNull() & (trim_space(text) != ""))
    if start is not None:
        rows = rows.where(F.col("created_at") >= ts(start))
    if end is not None:
        rows = rows.where(F.col("created_at") <= ts(end))
    rows = (rows.dropDuplicates(["id"]).select("id", "user_id", "created_at", text.alias("text"))
            .join(members, "user_id", "left_semi"))
    texts = stored(_numbered(rows), "critiques")
    totals = texts.groupBy("user_id").agg(F.count("*").alias("critiques"))

    failed = spark.createDataFrame([], "_key string")
    done = []
    while not texts.isEmpty():
        group = F.floor(F.col("place") / group_size)
        asked = texts.groupBy("user_id", group.alias("place")).agg(
            F.sort_array(F.collect_list(F.struct("place", "text"))).alias("items"))
        asked = stored(asked.select("user_id", "place", F.col("items.text").alias("texts"))
                       .withColumn("_key", request_key(["texts"])), "note_requests")
        requests = asked.select("_key", "texts").dropDuplicates(["_key"]).join(
            failed, "_key", "left_anti")
        replies = stored_replies(f"{out_dir}/replies", requests, ["texts"], model, parallelism,
                                 as_argument=lambda rec: list(rec["texts"]))
        blank = F.coalesce(trim_space(F.col("reply")) == "", F.lit(True))
        judged = stored(asked.drop("texts").join(replies, "_key").withColumn(
            "fault", F.when(F.col("failed"), 2).when(blank, 1).otherwise(0)), "note_replies")
        failed = stored(failed.union(judged.where("failed").select("_key")).distinct(), "failed_calls")
        rounds = judged.groupBy("user_id").agg(
            F.max("fault").alias("fault"), F.count("*").alias("parts"), F.min("reply").alias("reply"))
        over = (F.col("fault") > 0) | (F.col("parts") == 1)
        done.append(rounds.where(over).select(
            "user_id", F.when(F.col("fault") == 0, F.col("reply")).alias("note"),
            F.when(F.col("fault") == 2, "model_error").when(F.col("fault") == 1, "malformed")
            .otherwise("ok").alias("status")))
        texts = stored(judged.join(rounds.where(~over).select("user_id"), "user_id", "left_semi")
                       .select("user_id", "place", F.col("reply").alias("text")), "merged_texts")
    if not done:
        return totals.select("user_id", "critiques", F.lit(None).cast("string").alias("note"),
                             F.lit("ok").alias("status"))
    notes = totals.join(reduce(DataFrame.unionByName, done), "user_id").select(
        "user_id", "critiques", "note", "status")
    return stored(notes, "coaching_notes")
