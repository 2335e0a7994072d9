"""Audit trail of access: which request changed a member's role or pod, from what to what.

The same history tells which pod an answer was written in.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coachlytics.operators.asof import DEFAULT_WIDTH, latest_before
from coachlytics.plans.replay import INITIAL, replay_changes
from coachlytics.schemas import POD_MEMBER
from coachlytics.session import stored
from coachlytics.sources.tables import Tables

AUDITED = ("role", "pod_id")
_DAY = 86_400_000_000  # microseconds


def access_changes(t: Tables, allow_role: bool = True, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Every change of a profile's role or pod by the change log, in both values as text.

    Requests take effect one at a time in ``seq`` order. A write of the value
    already stored is no change; a new profile had null in both fields.
    ``self_made`` marks members who changed their own profile. Old values are
    looked up by buckets of ``width`` seqs, so a profile with very many
    changes is spread over tasks.
    """
    return _access_changes(t, allow_role, width)[0]


def _access_changes(t: Tables, allow_role: bool, width: int) -> tuple[DataFrame, DataFrame]:
    """The changes, and the profiles that the log created."""
    _, tables = replay_changes(t, allow_role)
    events = stored(tables["profile_events"], "profile_events")
    created = stored(tables["created_profiles"], "created_profiles")
    changes = []
    for field in AUDITED:
        value = F.col(field).cast("string").alias("value")
        written = (events.where(f"{field}_set").select(F.col("_key").alias("user_id"), "seq", value)
                   .unionByName(created.select(F.col("id").alias("user_id"),
                                               F.col("created_seq").alias("seq"), value)))
        stored_first = t.profiles.select(F.col("id").alias("user_id"), F.lit(INITIAL).alias("seq"), value)
        looked = latest_before(written.unionByName(stored_first), written, "user_id", "value",
                               "before", width)
        changes.append(looked.where(~F.col("value").eqNullSafe(F.col("before.v"))).select(
            "seq", F.lit(field).alias("field"), "user_id", F.col("before.v").alias("old_value"),
            F.col("value").alias("new_value")))
    requests = t.change_requests.select("seq", "kind", "changed_at", "actor_id").dropDuplicates(["seq"])
    return reduce(DataFrame.unionByName, changes).join(requests, "seq").select(
        "seq", "field", "kind", "changed_at", "actor_id", "user_id", "old_value", "new_value",
        F.col("actor_id").eqNullSafe(F.col("user_id")).alias("self_made")), created


def _in_force(changes: DataFrame) -> DataFrame:
    """``(user_id, at, value)``: from which microsecond on a changed value was the latest.

    Client clocks may run behind, so a change with a lower seq and a later time
    than another never comes into force.
    """
    so_far = Window.partitionBy("user_id").orderBy("at").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (changes.select("user_id", "seq", F.unix_micros("changed_at").alias("at"),
                           F.col("new_value").alias("value"))
            .withColumn("latest", F.max("seq").over(so_far))
            .where(F.col("seq") == F.col("latest")).select("user_id", "at", "value"))


def pod_scores_as_placed(t: Tables, allow_role: bool = True) -> DataFrame:
    """Per pod, the mean grade of the answers that its members wrote while they were in it.

    An answer belongs to the pod its author was in, as a pod member, when it
    was created, if the pod is one of the author's team. Roles and pods before
    the first change in the log are those of the stored profile. Only answers
    of members whom the log moved are looked up in its history, by days.
    """
    changes, created = _access_changes(t, allow_role, DEFAULT_WIDTH)
    changes = stored(changes, "access_changes")
    pod = F.col("pod_id").cast("string").alias("pod_id")
    people = t.profiles.select(F.col("id").alias("user_id"), "team_id", "role", pod).unionByName(
        created.select(F.col("id").alias("user_id"), "team_id",
                       *[F.lit(None).cast("string").alias(c) for c in AUDITED]))
    # A change made in the same microsecond already counts.
    answers = (t.responses.select("id", "user_id", "grade_score",
                                  (F.unix_micros("created_at") + 1).alias("at")).distinct()
               .join(people, "user_id"))
    changed = changes.select("user_id").distinct()
    moved = answers.join(changed, "user_id", "left_semi")
    for field in AUDITED:
        then = latest_before(_in_force(changes.where(F.col("field") == field)), moved, "user_id",
                             "value", "then", _DAY, seq="at")
        moved = then.withColumn(field, F.when(F.col("then").isNotNull(), F.col("then.v"))
                                .otherwise(F.col(field))).drop("then")
    placed = answers.join(changed, "user_id", "left_anti").unionByName(moved).where(
        F.col("role") == POD_MEMBER).select(F.col("pod_id").cast("long").alias("pod_id"), "team_id",
                                            "grade_score")
    return (placed.groupBy("pod_id", "team_id")
            .agg(F.count("*").alias("responses"), F.avg("grade_score").alias("total_score"))
            .join(t.pods.select(F.col("id").alias("pod_id"), "team_id", F.col("name").alias("pod_name")),
                  ["pod_id", "team_id"])
            .select("team_id", "pod_id", "pod_name", "responses", "total_score"))
