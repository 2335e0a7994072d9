"""Reports and jobs kept current while responses and change requests arrive.

Responses are read as a stream of Parquet files; the other tables are
static. Exactly-once counting rests on Structured Streaming's own state:
``dropDuplicates`` on the response id remembers every id already counted
(a repeated row arriving in a later batch is dropped), and the streaming
aggregate keeps the running counts in the state store, so a restart from
the checkpoint resumes without counting any row twice. Late rows still
count: no watermark ever evicts them.

Each micro-batch's complete aggregate goes through ``foreachBatch``, which
joins the small static tables and writes that update of the result under
``updates/batch_id=<n>``; a batch replayed after a restart finds its update
already written and leaves it. State
lives in the RocksDB state store (off-heap, spilling to local disk and
checkpointed to the shared folder) unless the session chose another one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlytics.functions.expressions import exact_percent
from coachlytics.functions.params import as_date
from coachlytics.operators.fanout import PAIRS_PER_PART, pair_within_team
from coachlytics.operators.grading import Model, grade_responses
from coachlytics.operators.participation import windowed_challenges
from coachlytics.plans.grading_runs import stored_replies
from coachlytics.plans.replay import id_bases, replay_changes, store_state, stored_state
from coachlytics.schemas import POD_MEMBER
from coachlytics.sources.attempts import (
    finished_attempt, finished_batches, mark_finished, new_attempt)
from coachlytics.sources.tables import Tables


def latest_update(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The most recent update written by a live report, or None before the first batch."""
    batches = finished_batches(spark, f"{out_dir}/updates")
    if not batches:
        return None
    return spark.read.parquet(f"{batches[max(batches)]}/result")


def finished_outputs(spark: SparkSession, folder: str, name: str) -> list[str]:
    """Paths of output ``name`` in every finished batch under ``folder``."""
    return [f"{attempt}/{name}" for attempt in finished_batches(spark, folder).values()]


STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, larger than memory) unless a provider was chosen."""
    current = spark.conf.get(STATE_PROVIDER_KEY, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def run_stream(df: DataFrame, out_dir: str, handle: Callable[[DataFrame, int], None],
               output_mode: str, trigger: dict | None = None):
    """Start ``df`` with a checkpoint under ``out_dir``; by default process what is there and stop."""
    prefer_rocksdb_state(df.sparkSession)
    writer = (df.writeStream.outputMode(output_mode)
              .option("checkpointLocation", f"{out_dir}/checkpoint")
              .foreachBatch(handle))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    if not trigger:
        query.awaitTermination()
    return query


def _write_update(result: DataFrame, out_dir: str, batch_id: int) -> None:
    """Writes one update; a batch replayed after a restart finds its update already there."""
    spark = result.sparkSession
    folder = f"{out_dir}/updates/batch_id={batch_id}"
    if finished_attempt(spark, folder):
        return
    attempt = new_attempt(folder)
    result.write.parquet(f"{attempt}/result")
    mark_finished(spark, attempt)


def live_user_response_rates(spark: SparkSession, stream: DataFrame, profiles: DataFrame,
                             challenges: DataFrame, as_of, out_dir: str, days: int = 30,
                             trigger: dict | None = None):
    """Keeps every pod member's window response rate current as responses arrive."""
    window = windowed_challenges(challenges, [as_of], days).drop("as_of")
    per_team = window.groupBy("team_id").agg(F.count("*").alias("total_challenges"))
    members = profiles.where(F.col("role") == POD_MEMBER).select(
        F.col("id").alias("user_id"), "email", "team_id")
    counts = (stream.select("id", "challenge_id", "user_id").join(window, "challenge_id")
              .dropDuplicates(["id"])
              .groupBy("user_id", "team_id").agg(F.count("*").alias("total_responses")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        joined = (members.join(per_team, "team_id", "left")
                  .join(batch, ["user_id", "team_id"], "left"))
        c = F.coalesce(F.col("total_challenges"), F.lit(0)).cast("long")
        r = F.coalesce(F.col("total_responses"), F.lit(0)).cast("long")
        _write_update(joined.select("user_id", "email", c.alias("total_challenges"),
                                    r.alias("total_responses"),
                                    exact_percent(r, c).alias("response_rate")),
                      out_dir, batch_id)

    return run_stream(counts, out_dir, handle, "complete", trigger)


def live_pod_response_rates(spark: SparkSession, stream: DataFrame, pods: DataFrame,
                            profiles: DataFrame, challenges: DataFrame, as_of, out_dir: str,
                            days: int = 30, trigger: dict | None = None):
    """Keeps every pod's window response rate current as responses arrive."""
    window = windowed_challenges(challenges, [as_of], days).drop("as_of")
    per_team = window.groupBy("team_id").agg(F.count("*").alias("c"))
    members = profiles.where(F.col("role") == POD_MEMBER).select(
        F.col("id").alias("user_id"), "pod_id")
    member_count = members.groupBy("pod_id").agg(F.count("*").alias("m"))
    pod_team = pods.select(F.col("id").alias("pod_id"), "team_id")
    counts = (stream.select("id", "challenge_id", "user_id").join(window, "challenge_id")
              .dropDuplicates(["id"])
              .join(members, "user_id").join(pod_team, ["pod_id", "team_id"])
              .groupBy("pod_id", "user_id", "challenge_id").agg(F.count("*").alias("n")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        per_pod = batch.groupBy("pod_id").agg(F.sum("n").alias("r"), F.count("*").alias("k"))
        joined = (pods.select(F.col("id").alias("pod_id"), F.col("name").alias("pod_name"),
                              "team_id")
                  .join(per_team, "team_id", "left").join(member_count, "pod_id", "left")
                  .join(per_pod, "pod_id", "left"))
        m, c = F.coalesce(F.col("m"), F.lit(0)), F.coalesce(F.col("c"), F.lit(0))
        r, k = F.coalesce(F.col("r"), F.lit(0)), F.coalesce(F.col("k"), F.lit(0))
        total = (F.greatest(m, F.lit(1)) * c + r - k).cast("long")
        _write_update(joined.select("pod_id", "pod_name", total.alias("total_challenges"),
                                    r.cast("long").alias("total_responses"),
                                    exact_percent(r, total).alias("response_rate")),
                      out_dir, batch_id)

    return run_stream(counts, out_dir, handle, "complete", trigger)


def live_user_leaderboard(spark: SparkSession, stream: DataFrame, profiles: DataFrame,
                          out_dir: str, trigger: dict | None = None):
    """Keeps the all-time member leaderboard current as graded responses arrive."""
    members = profiles.where(F.col("role") == POD_MEMBER)
    sums = (stream.select("id", "user_id", "grade_score").dropDuplicates(["id"])
            .groupBy("user_id").agg(F.sum("grade_score").alias("score_sum")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = batch.select(F.col("user_id").alias("scored_user_id"), "score_sum")
        joined = members.join(scored, members["id"] == scored["scored_user_id"], "left")
        _write_update(joined.select("team_id", F.col("id").alias("member_id"),
                                    F.col("score_sum").alias("total_score"),
                                    F.col("scored_user_id").alias("user_id"), "email"),
                      out_dir, batch_id)

    return run_stream(sums, out_dir, handle, "complete", trigger)


def live_nonresponders(spark: SparkSession, stream: DataFrame, profiles: DataFrame,
                       challenges: DataFrame, day, out_dir: str, pairs_per_part: int = PAIRS_PER_PART,
                       trigger: dict | None = None):
    """Keeps the day's reminder list current: members leave it once any response of theirs arrives."""
    todays = challenges.where(F.col("challenge_date") == F.lit(as_date(day))).select(
        F.col("id").alias("challenge_id"), "team_id", "challenge_question")
    members = profiles.where(F.col("role") == POD_MEMBER).select(
        F.col("id").alias("user_id"), "team_id", "email", "name")
    population = pair_within_team(members, todays, "user_id", pairs_per_part)
    answered = (stream.select("challenge_id", "user_id")
                .join(todays.select("challenge_id"), "challenge_id")
                .groupBy("challenge_id", "user_id").count())

    def handle(batch: DataFrame, batch_id: int) -> None:
        still = population.join(batch.select("challenge_id", "user_id"),
                                ["challenge_id", "user_id"], "left_anti")
        _write_update(still.select("team_id", "challenge_id", "challenge_question", "user_id",
                                   "email", "name"), out_dir, batch_id)

    return run_stream(answered, out_dir, handle, "complete", trigger)


def live_grading(spark: SparkSession, stream: DataFrame, challenges: DataFrame, model: Model,
                 out_dir: str, parallelism: int | None = None, trigger: dict | None = None):
    """Grades new ungraded responses as they arrive; never requests a response already graded.

    Results are appended under ``grades/batch_id=<n>``, next to the replies
    they came from. The stream passes on each response id once; a batch that
    finished is skipped after a restart, and one that was stopped half-way
    takes up the replies it already has.
    """
    fresh = stream.where(F.col("grade_score").isNull()).dropDuplicates(["id"])
    grades_dir = f"{out_dir}/grades"

    def handle(batch: DataFrame, batch_id: int) -> None:
        folder = f"{grades_dir}/batch_id={batch_id}"
        if finished_attempt(spark, folder):
            return
        attempt = new_attempt(folder)
        grade_responses(batch, challenges, model, parallelism,
                        ask=partial(stored_replies, f"{folder}/replies")
                        ).write.parquet(f"{attempt}/grades")
        mark_finished(spark, attempt)

    return run_stream(fresh, out_dir, handle, "append", trigger)


def live_change_apply(spark: SparkSession, stream: DataFrame, t: Tables, out_dir: str,
                      allow_role: bool = True, trigger: dict | None = None):
    """Applies change requests as they arrive, keeping table snapshots current.

    Each micro-batch is replayed in seq order on the snapshots the previous
    batch left; each batch writes its statuses and tables into an attempt
    folder under ``state/batch_id=<n>``. A request delivered twice is
    applied once.
    """
    fresh = stream.dropDuplicates(["seq"])
    state_dir = f"{out_dir}/state"

    def handle(batch: DataFrame, batch_id: int) -> None:
        folder = f"{state_dir}/batch_id={batch_id}"
        if finished_attempt(spark, folder):
            return
        earlier = {b: a for b, a in finished_batches(spark, state_dir).items() if b < batch_id}
        state, bases = (stored_state(spark, t, earlier[max(earlier)]) if earlier
                        else (t, id_bases(t)))
        statuses, tables = replay_changes(state.replace(change_requests=batch), allow_role,
                                          bases=bases)
        store_state(spark, new_attempt(folder), statuses, tables, bases)

    return run_stream(fresh, out_dir, handle, "append", trigger)
