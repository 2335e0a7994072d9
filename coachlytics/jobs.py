"""Runnable jobs: each reads the tables under a folder and runs one operator.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds one Parquet
file or folder per table (``teams.parquet``, ``responses.parquet``, ...),
and returns the result DataFrame. Parameters default to the values below;
pass others by keyword. Jobs that write (snapshots, statuses, JSON
exports) write under ``out_dir``, by default a fresh folder below the
session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlytics import models
from coachlytics.operators import (
    audits, catalog, changes, copied_answers as copies, directory, forecast, grading, leaderboards,
    participation, predictor, ratings, retests, rubrics, scopes, sketches, views)
from coachlytics.plans import (
    access_audit, coaching, erasure, grading_runs, loading, nightly, replay, scorecards,
    table_changes as row_changes)
from coachlytics.schemas import CHALLENGES, PODS, PROFILES, RESPONSES
from coachlytics.session import configure, new_work_dir
from coachlytics.sources import change_files, changes as change_source
from coachlytics.sources.attempts import new_attempt
from coachlytics.sources.sinks import export_json, read_json, write_snapshot
from coachlytics.sources.tables import Tables, load_tables, stream_table, table_path
from coachlytics.streaming import live

# Reporting instant used when a job is run without an explicit one.
DEFAULT_AS_OF = "2024-12-15 12:00:00"
DEFAULT_DAYS = 30
# Default date range for challenge listings and the digest day.
DEFAULT_RANGE = ("2024-11-01", "2024-12-31")
DEFAULT_DAY = "2024-12-02"
# Default month range of the monthly leaderboard.
DEFAULT_MONTHS = ("2024-01-01", "2024-12-01")


def _tables(spark: SparkSession, base_dir: str) -> Tables:
    configure(spark)
    return load_tables(spark, base_dir)


def _only(df: DataFrame, **keys) -> DataFrame:
    """The rows of ``df`` with these column values; a key of None selects every row."""
    for name, value in keys.items():
        if value is not None:
            df = df.where(F.col(name) == F.lit(value))
    return df


def _out(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    return out_dir or new_work_dir(spark, purpose)


# --- participation ------------------------------------------------------------------------

def user_response_rates(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                        days: int = DEFAULT_DAYS, team_id=None,
                        out_dir: str | None = None) -> DataFrame:
    """Every pod member's last-``days`` response rate; written as JSON lines."""
    t = _tables(spark, base_dir)
    result = participation.user_response_rates(t.profiles, t.challenges, t.responses,
                                               as_of, days, team_id)
    path = export_json(result, f"{_out(spark, out_dir, 'user_response_rates')}/json")
    return read_json(spark, result.schema, path).orderBy(F.desc("response_rate"))


def pod_response_rates(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                       days: int = DEFAULT_DAYS, team_id=None,
                       out_dir: str | None = None) -> DataFrame:
    """Every pod's last-``days`` response rate; written as JSON lines."""
    t = _tables(spark, base_dir)
    result = participation.pod_response_rates(t.pods, t.profiles, t.challenges, t.responses,
                                              as_of, days, team_id)
    path = export_json(result, f"{_out(spark, out_dir, 'pod_response_rates')}/json")
    return read_json(spark, result.schema, path).orderBy(F.desc("response_rate"))


def response_rate_trend(spark: SparkSession, base_dir: str, last_as_of=DEFAULT_AS_OF,
                        weeks: int = 12) -> DataFrame:
    """Weekly history of every pod member's 30-day response rate, ending at ``last_as_of``."""
    t = _tables(spark, base_dir)
    return participation.response_rate_trend(t.profiles, t.challenges, t.responses,
                                              last_as_of, weeks)


def response_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pod member: challenges answered and how many hours after the date they answer."""
    t = _tables(spark, base_dir)
    return participation.response_latency(t.profiles, t.challenges, t.responses)


def challenge_participation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per challenge: its team's pod members, responders, response rows and mean grade."""
    t = _tables(spark, base_dir)
    return participation.challenge_participation(t.challenges, t.profiles, t.responses)


def member_scorecard(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per pod member: all-time score total and responses with the 30-day response rate."""
    t = _tables(spark, base_dir)
    return scorecards.member_scorecard(t.profiles, t.challenges, t.responses, as_of)


def pod_scorecard(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per pod: all-time mean grade of its own-team members with its 30-day response rate."""
    t = _tables(spark, base_dir)
    return scorecards.pod_scorecard(t.pods, t.profiles, t.challenges, t.responses, as_of)


# --- leaderboards -------------------------------------------------------------------------

def user_leaderboard(spark: SparkSession, base_dir: str, start=None, end=None, team_id=None,
                     out_dir: str | None = None) -> DataFrame:
    """Per team, pod members' total grades in the range; written as JSON lines."""
    t = _tables(spark, base_dir)
    result = leaderboards.user_leaderboard(t.profiles, t.responses, start, end, team_id)
    path = export_json(result, f"{_out(spark, out_dir, 'user_leaderboard')}/json")
    return read_json(spark, result.schema, path).orderBy(F.desc_nulls_first("total_score"))


def pod_leaderboard(spark: SparkSession, base_dir: str, start=None, end=None, team_id=None,
                    out_dir: str | None = None) -> DataFrame:
    """Per team, pods' mean grades in the range; written as JSON lines."""
    t = _tables(spark, base_dir)
    result = leaderboards.pod_leaderboard(t.profiles, t.pods, t.responses, start, end, team_id)
    path = export_json(result, f"{_out(spark, out_dir, 'pod_leaderboard')}/json")
    return read_json(spark, result.schema, path).orderBy(F.desc_nulls_first("total_score"))


def monthly_user_leaderboard(spark: SparkSession, base_dir: str, first_month=DEFAULT_MONTHS[0],
                             last_month=DEFAULT_MONTHS[1]) -> DataFrame:
    """For each month in the range, every pod member's total grade over that month's responses."""
    t = _tables(spark, base_dir)
    return leaderboards.monthly_user_leaderboard(t.profiles, t.responses, first_month, last_month)


# --- directory ----------------------------------------------------------------------------

def resolve_callers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every identity with the team, pod and role of its profile (nulls without one)."""
    t = _tables(spark, base_dir)
    return directory.resolve_callers(t.auth_users, t.profiles)


def lookup_profiles(spark: SparkSession, base_dir: str, user_id=None) -> DataFrame:
    """The whole profile for every identity id, or one, nulls where there is none."""
    t = _tables(spark, base_dir)
    return directory.lookup_profiles(_only(t.auth_users, id=user_id), _only(t.profiles, id=user_id))


def team_pods(spark: SparkSession, base_dir: str, team_id=None) -> DataFrame:
    """All pods of a team, or of every team, empty pods included."""
    t = _tables(spark, base_dir)
    return directory.team_pods(t.pods, team_id)


def team_roster(spark: SparkSession, base_dir: str, team_id=None) -> DataFrame:
    """Every profile of a team with its pod name and its identity's current email."""
    t = _tables(spark, base_dir)
    return directory.team_roster(t.profiles, t.pods, t.auth_users, team_id)


def match_team_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each identity mail domain with the lowest team whose domain field contains it."""
    t = _tables(spark, base_dir)
    return directory.match_team_domain(t.auth_users, t.teams)


def signup_team_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """For identities without a profile: the team they would join, or why not."""
    t = _tables(spark, base_dir)
    return directory.signup_team_resolution(t.auth_users, t.profiles, t.teams)


def domain_overlap_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team pairs where one team's domain would also match the other team."""
    t = _tables(spark, base_dir)
    return directory.domain_overlap_audit(t.teams)


def email_drift_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles whose stored email differs from their identity's email."""
    t = _tables(spark, base_dir)
    return directory.email_drift_audit(t.profiles, t.auth_users)


# --- catalog ------------------------------------------------------------------------------

def challenges_in_range(spark: SparkSession, base_dir: str, start=DEFAULT_RANGE[0],
                        end=DEFAULT_RANGE[1], team_id=None) -> DataFrame:
    """Challenges scheduled between two dates, newest first."""
    t = _tables(spark, base_dir)
    return catalog.challenges_in_range(t.challenges, start, end, team_id)


def latest_challenge(spark: SparkSession, base_dir: str, team_id=None) -> DataFrame:
    """Per team, the most recently written challenge."""
    t = _tables(spark, base_dir)
    return catalog.latest_challenge(t.challenges, team_id)


def lookup_responses(spark: SparkSession, base_dir: str, challenge_id=None,
                     user_id=None) -> DataFrame:
    """One canonical response (lowest id) per challenge and member, of all or the given ones."""
    t = _tables(spark, base_dir)
    return catalog.lookup_responses(_only(t.responses, challenge_id=challenge_id, user_id=user_id))


def challenge_history(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, user_id=None,
                      out_dir: str | None = None) -> DataFrame:
    """Every member's (or one member's) challenge history; written as JSON lines by team."""
    t = _tables(spark, base_dir)
    result = catalog.challenge_history(_only(t.profiles, id=user_id), t.challenges,
                                       _only(t.responses, user_id=user_id), as_of,
                                       with_team=True, ordered=False)
    # One file per part of a team: a small team gets a single file, with all rows of its members.
    # A challenge's rows lie together, newest first, so its texts shuffle well when read back.
    laid_out = (result.repartition("team_id", "team_part")
                .sortWithinPartitions("team_id", "team_part", F.desc("challenge_date"),
                                      "challenge_id", "user_id"))
    path = export_json(laid_out.drop("team_part"), f"{_out(spark, out_dir, 'challenge_history')}/json",
                       partition_by=["team_id"])
    back = read_json(spark, result.drop("team_part").schema, path)
    return back.drop("team_id").orderBy("user_id", F.desc("challenge_date"))


# --- scopes -------------------------------------------------------------------------------

def _of_challenge(t: Tables, challenge_id) -> tuple[DataFrame, DataFrame]:
    """Challenges and responses, of one challenge if it is given."""
    return (_only(t.challenges, id=challenge_id), _only(t.responses, challenge_id=challenge_id))


def pod_responses(spark: SparkSession, base_dir: str, challenge_id=None) -> DataFrame:
    """For every challenge, or one, and pod of its team, the responses by that pod's profiles."""
    t = _tables(spark, base_dir)
    challenges, responses = _of_challenge(t, challenge_id)
    return scopes.pod_responses(challenges, t.pods, t.profiles, responses)


def team_responses(spark: SparkSession, base_dir: str, challenge_id=None) -> DataFrame:
    """For every challenge, or one, the responses by its team's pod members."""
    t = _tables(spark, base_dir)
    challenges, responses = _of_challenge(t, challenge_id)
    return scopes.team_responses(challenges, t.profiles, responses)


def pod_nonresponders(spark: SparkSession, base_dir: str, challenge_id=None) -> DataFrame:
    """For every challenge, or one, and pod of its team, the pod's profiles without a response."""
    t = _tables(spark, base_dir)
    challenges, responses = _of_challenge(t, challenge_id)
    return scopes.pod_nonresponders(challenges, t.pods, t.profiles, responses)


def team_nonresponders(spark: SparkSession, base_dir: str, challenge_id=None) -> DataFrame:
    """For every challenge, or one, its team's pod members without a response."""
    t = _tables(spark, base_dir)
    challenges, responses = _of_challenge(t, challenge_id)
    return scopes.team_nonresponders(challenges, t.profiles, responses)


def challenge_views(spark: SparkSession, base_dir: str, requests=None) -> DataFrame:
    """What callers may see of a challenge: visible profiles with their responses to it.

    ``requests`` lists ``(caller_id, challenge_id)`` pairs; by default everyone
    who answered looks at the challenge of their latest response.
    """
    t = _tables(spark, base_dir)
    asked = (views.last_answered(t.responses) if requests is None else
             spark.createDataFrame(requests, "caller_id string, challenge_id long"))
    return views.challenge_views(asked, t.profiles, t.responses)


def nonresponder_digest(spark: SparkSession, base_dir: str, day=DEFAULT_DAY,
                        out_dir: str | None = None) -> DataFrame:
    """The day's reminder list; written as one JSON lines folder per team."""
    t = _tables(spark, base_dir)
    laid_out = (scopes.nonresponder_digest(t.challenges, t.profiles, t.responses, day, with_part=True)
                .repartition("team_id", "team_part").drop("team_part"))
    path = export_json(laid_out.withColumn("team", F.col("team_id")),
                       f"{_out(spark, out_dir, 'nonresponder_digest')}/json",
                       partition_by=["team"])
    return read_json(spark, laid_out.schema, path).select(*laid_out.columns)


# --- audits and sketches ------------------------------------------------------------------

def reference_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose references point to missing parents, and members in another team's pod."""
    t = _tables(spark, base_dir)
    return audits.reference_audit(t.teams, t.pods, t.profiles, t.challenges, t.responses)


def duplicate_response_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Member and challenge pairs holding more than one response id."""
    t = _tables(spark, base_dir)
    return audits.duplicate_response_audit(t.responses)


def team_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per team: roster by role, pods, challenges, responses, graded and last activity."""
    t = _tables(spark, base_dir)
    return audits.team_summary(t.teams, t.pods, t.profiles, t.challenges, t.responses)


def approx_daily_active_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct answering members per team and day."""
    t = _tables(spark, base_dir)
    return sketches.approx_daily_active_members(t.profiles, t.responses)


def score_quantiles_by_team(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile grade per team (KLL sketches)."""
    t = _tables(spark, base_dir)
    return sketches.score_quantiles_by_team(t.profiles, t.responses)


# --- loading and change requests ----------------------------------------------------------

def load_tables_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleans every table into ``out_dir`` and reports counts per table."""
    configure(spark)
    return loading.load_tables_report(spark, base_dir, _out(spark, out_dir, "load_tables"))


def read_changes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed change records; invalid ones are written to ``quarantine/`` with their raw body."""
    t = _tables(spark, base_dir)
    out = _out(spark, out_dir, "read_changes")
    change_source.quarantined(t.change_requests).write.parquet(f"{out}/quarantine")
    change_source.read_changes(t.change_requests).write.parquet(f"{out}/records")
    return spark.read.parquet(f"{out}/records")


def import_change_files(spark: SparkSession, files_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loads request bodies from JSON Lines files in ``files_dir``; reports every distinct line.

    Writes typed records and the lines to repair, each with its file, into a
    folder per status under ``out_dir``.
    """
    configure(spark)
    lines = change_files.import_lines(spark, files_dir,
                                      f"{_out(spark, out_dir, 'import_change_files')}/lines")
    return lines.groupBy("kind", "line", "status", "present").agg(
        F.sum("copies").alias("copies")).select("kind", "line", "copies", "status", "present")


def authorize_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admin-only change requests labelled ok or unauthorized from the actor's role."""
    t = _tables(spark, base_dir)
    return changes.authorize_changes(t.change_requests, t.profiles)


def _append_job(spark, base_dir, name, table_name, table, rows, status, schema, out_dir):
    """Writes input rows plus new rows as a snapshot, and the statuses; returns the new rows."""
    out = _out(spark, out_dir, name)
    rows_path = f"{out}/new_rows"
    rows.write.parquet(rows_path)
    status.write.parquet(f"{out}/status")
    new_rows = spark.read.parquet(rows_path)
    cols = [f.name for f in schema.fields]
    write_snapshot(table.select(*cols).unionByName(new_rows.select(*cols)),
                   f"{out}/{table_name}", [table_path(base_dir, table_name)])
    return new_rows


def _replace_job(spark, base_dir, name, table_name, new_table, status, out_dir):
    """Writes the new snapshot and the statuses; returns the snapshot."""
    out = _out(spark, out_dir, name)
    status.write.parquet(f"{out}/status")
    path = write_snapshot(new_table, f"{out}/{table_name}", [table_path(base_dir, table_name)])
    return spark.read.parquet(path)


def insert_challenges(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Applies posted challenges; writes the snapshot and statuses; returns the new rows."""
    t = _tables(spark, base_dir)
    rows, status = changes.insert_challenges(t.change_requests, t.profiles, t.challenges)
    return _append_job(spark, base_dir, "insert_challenges", "challenges", t.challenges, rows, status,
                       CHALLENGES, out_dir)


def update_challenges(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Applies admins' challenge edits; writes the snapshot and statuses; returns it."""
    t = _tables(spark, base_dir)
    table, status = changes.update_challenges(t.change_requests, t.profiles, t.challenges)
    return _replace_job(spark, base_dir, "update_challenges", "challenges", table, status, out_dir)


def delete_challenges(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Applies admins' challenge deletions; writes the snapshot and statuses; returns it."""
    t = _tables(spark, base_dir)
    table, status = changes.delete_challenges(t.change_requests, t.profiles, t.challenges)
    return _replace_job(spark, base_dir, "delete_challenges", "challenges", table, status, out_dir)


def init_responses(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Opens draft responses; writes the snapshot and statuses; returns the new rows."""
    t = _tables(spark, base_dir)
    rows, status = changes.init_responses(t.change_requests, t.auth_users, t.responses)
    return _append_job(spark, base_dir, "init_responses", "responses", t.responses, rows, status,
                       RESPONSES, out_dir)


def submit_responses(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stores submitted answers and grades; writes the snapshot and statuses; returns it."""
    t = _tables(spark, base_dir)
    table, status = changes.submit_responses(t.change_requests, t.auth_users, t.responses)
    return _replace_job(spark, base_dir, "submit_responses", "responses", table, status, out_dir)


def insert_pods(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Applies created pods; writes the snapshot and statuses; returns the new rows."""
    t = _tables(spark, base_dir)
    rows, status = changes.insert_pods(t.change_requests, t.profiles, t.pods)
    return _append_job(spark, base_dir, "insert_pods", "pods", t.pods, rows, status, PODS, out_dir)


def rename_pods(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Applies pod renames; writes the snapshot and statuses; returns it."""
    t = _tables(spark, base_dir)
    table, status = changes.rename_pods(t.change_requests, t.profiles, t.pods)
    return _replace_job(spark, base_dir, "rename_pods", "pods", table, status, out_dir)


def provision_profiles(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Creates profiles for new identities; writes the snapshot and statuses; returns the new rows."""
    t = _tables(spark, base_dir)
    rows, status = changes.provision_profiles(t.change_requests, t.auth_users, t.teams, t.profiles)
    return _append_job(spark, base_dir, "provision_profiles", "profiles", t.profiles, rows, status,
                       PROFILES, out_dir)


def patch_profiles(spark: SparkSession, base_dir: str, allow_role: bool = True,
                   out_dir: str | None = None) -> DataFrame:
    """Applies members' truthy profile edits; writes the snapshot and statuses; returns it."""
    t = _tables(spark, base_dir)
    table, status = changes.patch_profiles(t.change_requests, t.profiles, allow_role)
    return _replace_job(spark, base_dir, "patch_profiles", "profiles", table, status, out_dir)


def set_profile_fields(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Applies members' name and pod settings; writes the snapshot and statuses; returns it."""
    t = _tables(spark, base_dir)
    table, status = changes.set_profile_fields(t.change_requests, t.profiles)
    return _replace_job(spark, base_dir, "set_profile_fields", "profiles", table, status, out_dir)


def assign_roles(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Applies admins' role assignments; writes the snapshot and statuses; returns it."""
    t = _tables(spark, base_dir)
    table, status = changes.assign_roles(t.change_requests, t.profiles)
    return _replace_job(spark, base_dir, "assign_roles", "profiles", table, status, out_dir)


def assign_pods(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Applies admins' pod assignments; writes the snapshot and statuses; returns it."""
    t = _tables(spark, base_dir)
    table, status = changes.assign_pods(t.change_requests, t.profiles)
    return _replace_job(spark, base_dir, "assign_pods", "profiles", table, status, out_dir)


# --- rubrics and grading ------------------------------------------------------------------

def parse_rubrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rubric split into ordered criteria with points."""
    t = _tables(spark, base_dir)
    return rubrics.parse_rubrics(t.challenges)


def rubric_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per challenge: criteria, total points, critical and bonus counts."""
    t = _tables(spark, base_dir)
    return rubrics.rubric_totals(t.challenges)


def rubric_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per team and month: rubric coverage, size, points and critical or bonus use."""
    t = _tables(spark, base_dir)
    return rubrics.rubric_drift(t.challenges)


def grade_responses(spark: SparkSession, base_dir: str, model=models.keyword_grader,
                    parallelism: int | None = None) -> DataFrame:
    """Whole-response grades from ``model`` (offline keyword grader by default)."""
    t = _tables(spark, base_dir)
    return grading.grade_responses(t.responses, t.challenges, model, parallelism)


def grade_criteria(spark: SparkSession, base_dir: str, model=models.criterion_grader,
                   parallelism: int | None = None) -> DataFrame:
    """Per-criterion grades from ``model`` (offline criterion grader by default)."""
    t = _tables(spark, base_dir)
    return grading.grade_criteria(t.responses, t.challenges, model, parallelism)


def criterion_gaps(spark: SparkSession, base_dir: str, model=models.criterion_grader,
                   parallelism: int | None = None) -> DataFrame:
    """Per rubric criterion, how well the team's members met it."""
    t = _tables(spark, base_dir)
    return grading.criterion_gaps(t.responses, t.challenges, t.profiles, model, parallelism)


def infer_rubrics(spark: SparkSession, base_dir: str, model=models.rubric_drafter,
                  parallelism: int | None = None) -> DataFrame:
    """Drafted rubrics from ``model`` (offline sentence drafter by default)."""
    t = _tables(spark, base_dir)
    return grading.infer_rubrics(t.challenges, model, parallelism)


def summarize_critiques(spark: SparkSession, base_dir: str, model=models.critique_merger,
                        criterion_model=models.criterion_grader,
                        parallelism: int | None = None) -> DataFrame:
    """Criterion grades merged into one note per response, with score totals."""
    t = _tables(spark, base_dir)
    grades = grading.grade_criteria(t.responses, t.challenges, criterion_model, parallelism)
    return grading.summarize_critiques(grades, model, parallelism)


def regrade_failed_criteria(spark: SparkSession, base_dir: str, model=models.criterion_grader,
                            max_attempts: int = 3, parallelism: int | None = None) -> DataFrame:
    """Criterion grades with failed model calls retried up to ``max_attempts``."""
    t = _tables(spark, base_dir)
    return grading.regrade_failed_criteria(t.responses, t.challenges, model, max_attempts,
                                           parallelism)


def grade_agreement(spark: SparkSession, base_dir: str, whole_model=models.keyword_grader,
                    criterion_model=models.criterion_grader,
                    parallelism: int | None = None) -> DataFrame:
    """Whole-response grade against the rescaled sum of criterion grades."""
    t = _tables(spark, base_dir)
    return grading.grade_agreement(t.responses, t.challenges, whole_model, criterion_model,
                                   parallelism)


def grade_new_responses(spark: SparkSession, base_dir: str, criterion_model=models.criterion_grader,
                        summary_model=models.critique_merger, out_dir: str | None = None,
                        parallelism: int | None = None) -> DataFrame:
    """Grades every ungraded response and stores the grades; restartable."""
    t = _tables(spark, base_dir)
    return grading_runs.grade_new_responses(
        spark, t.responses, t.challenges, criterion_model, summary_model,
        _out(spark, out_dir, "grade_new_responses"), parallelism)


def regrade_after_edits(spark: SparkSession, base_dir: str, criterion_model=models.criterion_grader,
                        summary_model=models.critique_merger, out_dir: str | None = None,
                        parallelism: int | None = None) -> DataFrame:
    """Grades answers again whose challenge's question or rubric was edited; restartable."""
    return grading_runs.regrade_after_edits(
        spark, _tables(spark, base_dir), criterion_model, summary_model,
        _out(spark, out_dir, "regrade_after_edits"), parallelism)


def coaching_notes(spark: SparkSession, base_dir: str, start=None, end=None, group_size: int = 20,
                   model=models.critique_merger, out_dir: str | None = None,
                   parallelism: int | None = None) -> DataFrame:
    """One short note per member, merged from all critiques of a period; restartable."""
    t = _tables(spark, base_dir)
    return coaching.coaching_notes(spark, t.profiles, t.responses, model,
                                   _out(spark, out_dir, "coaching_notes"), start, end, group_size,
                                   parallelism)


def rubric_backfill(spark: SparkSession, base_dir: str, model=models.rubric_drafter,
                    out_dir: str | None = None, parallelism: int | None = None) -> DataFrame:
    """Drafts and stores rubrics for challenges whose rubric is missing."""
    t = _tables(spark, base_dir)
    return grading_runs.rubric_backfill(spark, t.challenges, model,
                                        _out(spark, out_dir, "rubric_backfill"), parallelism)


def replay_change_log(spark: SparkSession, base_dir: str, chunk_seqs: int = replay.CHUNK_SEQS,
                      allow_role: bool = True, out_dir: str | None = None) -> DataFrame:
    """Replays the change log in seq order; writes final snapshots and statuses under ``out_dir``."""
    t = _tables(spark, base_dir)
    return replay.replay_change_log(spark, t, _out(spark, out_dir, "replay_change_log"),
                                    chunk_seqs, allow_role)


def access_change_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change of a member's role or pod in the change log, and who made it."""
    return access_audit.access_changes(_tables(spark, base_dir))


def pod_scores_as_placed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pods' mean grades, each answer credited to the pod its author was in when writing it."""
    return access_audit.pod_scores_as_placed(_tables(spark, base_dir))


def table_changes(spark: SparkSession, base_dir: str, allow_role: bool = True,
                  out_dir: str | None = None) -> DataFrame:
    """The stored rows that the change log inserts, updates or deletes; new values under ``out_dir``."""
    return row_changes.table_changes(spark, _tables(spark, base_dir),
                                     _out(spark, out_dir, "table_changes"), allow_role)


def erase_members(spark: SparkSession, base_dir: str, ids, out_dir: str | None = None) -> DataFrame:
    """Writes all tables without the people with these identity ids; counts the removed rows.

    ``ids`` is a list, or from the command line ids with commas between them.
    """
    ids = [i.strip() for i in ids.split(",")] if isinstance(ids, str) else ids
    return erasure.erase_members(spark, _tables(spark, base_dir), ids,
                                 _out(spark, out_dir, "erase_members"))


def nightly_close(spark: SparkSession, base_dir: str, rubric_model=models.rubric_drafter,
                  criterion_model=models.criterion_grader, summary_model=models.critique_merger,
                  out_dir: str | None = None, parallelism: int | None = None) -> DataFrame:
    """Closes the day and returns the final leaderboard; restartable with the same ``out_dir``.

    The final tables lie below ``out_dir`` in the folders of the steps that
    wrote them last; each run lists failed model calls in a new folder below
    ``failures``.
    """
    out = _out(spark, out_dir, "nightly_close")
    closing = nightly.close_day(spark, _tables(spark, base_dir), rubric_model, criterion_model,
                                summary_model, out, parallelism)
    closing.failures.write.parquet(new_attempt(f"{out}/failures"))
    return closing.leaderboard.orderBy(F.desc_nulls_first("total_score"))


def copied_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers to one challenge that different members share nearly word for word."""
    return copies.copied_answers(_tables(spark, base_dir).responses)


def retest_gains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether members answer better when their team is asked the same question again."""
    t = _tables(spark, base_dir)
    return retests.retest_gains(t.challenges, t.profiles, t.responses)


def member_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each member's rating, with the difficulty of the challenges they answered taken out."""
    return ratings.member_ratings(_tables(spark, base_dir).responses)


# --- live (streaming) jobs ----------------------------------------------------------------

def _final(spark: SparkSession, out: str) -> DataFrame:
    result = live.latest_update(spark, out)
    if result is None:
        raise RuntimeError(f"no update was written under {out}")
    return result


def streaming_user_response_rates(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                                  out_dir: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams the responses and returns the last update of the member response rates."""
    t = _tables(spark, base_dir)
    out = _out(spark, out_dir, "streaming_user_response_rates")
    stream = stream_table(spark, base_dir, "responses", max_files_per_trigger)
    live.live_user_response_rates(spark, stream, t.profiles, t.challenges, as_of, out)
    return _final(spark, out)


def streaming_pod_response_rates(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                                 out_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams the responses and returns the last update of the pod response rates."""
    t = _tables(spark, base_dir)
    out = _out(spark, out_dir, "streaming_pod_response_rates")
    stream = stream_table(spark, base_dir, "responses", max_files_per_trigger)
    live.live_pod_response_rates(spark, stream, t.pods, t.profiles, t.challenges, as_of, out)
    return _final(spark, out)


def streaming_user_leaderboard(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams the responses and returns the last update of the all-time member leaderboard."""
    t = _tables(spark, base_dir)
    out = _out(spark, out_dir, "streaming_user_leaderboard")
    stream = stream_table(spark, base_dir, "responses", max_files_per_trigger)
    live.live_user_leaderboard(spark, stream, t.profiles, out)
    return _final(spark, out)


def live_nonresponders(spark: SparkSession, base_dir: str, day=DEFAULT_DAY,
                       out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams the responses and returns the current reminder list for ``day``."""
    t = _tables(spark, base_dir)
    out = _out(spark, out_dir, "live_nonresponders")
    stream = stream_table(spark, base_dir, "responses", max_files_per_trigger)
    live.live_nonresponders(spark, stream, t.profiles, t.challenges, day, out)
    return _final(spark, out)


def streaming_grading(spark: SparkSession, base_dir: str, model=models.keyword_grader,
                      out_dir: str | None = None, max_files_per_trigger: int | None = None,
                      parallelism: int | None = None) -> DataFrame:
    """Streams the responses, grades the ungraded ones once each, returns all grades so far."""
    t = _tables(spark, base_dir)
    out = _out(spark, out_dir, "streaming_grading")
    stream = stream_table(spark, base_dir, "responses", max_files_per_trigger)
    live.live_grading(spark, stream, t.challenges, model, out, parallelism)
    return spark.read.parquet(*live.finished_outputs(spark, f"{out}/grades", "grades"))


def streaming_change_apply(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams the change log, applies it batch by batch, returns every request's status."""
    t = _tables(spark, base_dir)
    out = _out(spark, out_dir, "streaming_change_apply")
    stream = stream_table(spark, base_dir, "change_requests", max_files_per_trigger)
    live.live_change_apply(spark, stream, t, out)
    return spark.read.parquet(*live.finished_outputs(spark, f"{out}/state", "statuses"))


# --- predictions --------------------------------------------------------------------------

def answer_forecast(spark: SparkSession, base_dir: str, day=DEFAULT_DAY,
                    out_dir: str | None = None) -> DataFrame:
    """How likely each pod member is to answer each upcoming challenge.

    Writes ``shares/`` (the learned probability per member), ``metrics/`` (errors on
    the month before ``day``, next to those of a constant forecast) and ``forecasts/``.
    """
    t = _tables(spark, base_dir)
    out = _out(spark, out_dir, "answer_forecast")
    found = forecast.answer_forecast(t.profiles, t.challenges, t.responses, day)
    found.shares.write.parquet(f"{out}/shares")
    spark.createDataFrame(
        [(found.holdout_error, found.constant_error, found.member_weight, found.team_weight)],
        "holdout_error double, constant_error double, member_weight double, team_weight double",
    ).write.json(f"{out}/metrics")
    found.forecasts.write.parquet(f"{out}/forecasts")
    return spark.read.parquet(f"{out}/forecasts")


def score_predictor(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trains the grade predictor, stores it with its held-out errors, predicts ungraded responses.

    Writes ``model/`` (a Spark ML pipeline), ``metrics/`` (held-out mean
    absolute error and the mean-label baseline's) and ``predictions/``. While
    no response has a grade there is no model, and predictions are null.
    """
    t = _tables(spark, base_dir)
    out = _out(spark, out_dir, "score_predictor")
    fit = predictor.train_and_predict(t.responses, t.challenges)
    if fit.model is not None:
        fit.model.write().save(f"{out}/model")
    spark.createDataFrame([(fit.holdout_mae, fit.baseline_mae)],
                          "holdout_mae double, baseline_mae double").write.json(f"{out}/metrics")
    fit.predictions.write.parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")
