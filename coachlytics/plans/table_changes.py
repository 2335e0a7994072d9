"""What the change log does to the stored rows, as inserts, updates and deletes.

A live database can then be brought up to date without loading whole tables.
The changes come from the writes of accepted requests and from the rows that
these touch; rows that no request names are never compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlytics.operators.asof import DEFAULT_WIDTH, latest_before
from coachlytics.plans.replay import (
    CHALLENGE_TEXTS, INITIAL, OUTPUT_TABLES, PROFILE_FIELDS, SUBMITTED, replay_changes)
from coachlytics.session import stored
from coachlytics.sources.tables import Tables

WRITTEN_FIELDS = {"profiles": PROFILE_FIELDS, "challenges": CHALLENGE_TEXTS, "pods": ("name",),
                  "responses": tuple(SUBMITTED)}


def _print_of(df: DataFrame, field: str) -> Column:
    """A short text that is equal for equal values only; long texts travel as hashes."""
    if field == "grade_score":
        return (F.col(field) + F.lit(0.0)).cast("string")
    value = F.col(field).cast("string")
    return F.sha2(value, 256) if dict(df.dtypes)[field] == "string" else value


def _values(rows: DataFrame, name: str, seq: Column, only_set: bool = False) -> DataFrame:
    """``(cell, id, field, seq, value)`` for each field that requests may write."""
    fields = WRITTEN_FIELDS[name]
    entries = F.array(*[F.struct(F.lit(f).alias("field"), _print_of(rows, f).alias("value"),
                                 (F.col(f"{f}_set") if only_set else F.lit(True)).alias("is_set"))
                        for f in fields])
    return (rows.select(F.col("id").cast("string").alias("id"), seq.alias("seq"),
                        F.explode(entries).alias("e")).where("e.is_set")
            .select(F.concat_ws(" ", "e.field", "id").alias("cell"), "id", "e.field", "seq", "e.value"))


def _changed_rows(name: str, before: DataFrame, created: DataFrame, events: DataFrame,
                  width: int) -> DataFrame:
    """Inserted and updated rows of one table, by ``id``.

    A write of the value already in force alters nothing. Values in force are
    looked up by buckets of ``width`` seqs, so that a row written very often is
    spread over tasks.
    """
    written = stored(_values(events, name, F.col("seq"), only_set=True), "written_values")
    touched = before.join(events.select("id").distinct(), "id", "left_semi")
    first = stored(_values(touched, name, F.lit(INITIAL)).unionByName(
        _values(created, name, F.col("created_seq"))), "first_values")
    looked = latest_before(written.unionByName(first), written, "cell", "value", "earlier", width)
    altered = (looked.where(~F.col("value").eqNullSafe(F.col("earlier.v")))
               .groupBy("cell", "id", "field")
               .agg(F.max("seq").alias("seq"),
                    F.max_by(F.struct("value"), "seq").alias("last")))
    compared = altered.join(first.select("cell", F.col("value").alias("first")), "cell").select(
        "id", "seq", F.when(~F.col("last.value").eqNullSafe(F.col("first")), F.col("field")).alias("field"))
    rows = compared.groupBy("id").agg(F.max("seq").alias("seq"),
                                      F.sort_array(F.collect_set("field")).alias("changed_columns"))
    new = created.select(F.col("id").cast("string").alias("id"), "created_seq")
    inserted = new.join(rows, "id", "left").select(
        "id", F.coalesce("seq", "created_seq").alias("seq"), F.lit("insert").alias("change"),
        F.array().cast("array<string>").alias("changed_columns"))
    updated = rows.join(new, "id", "left_anti").where(F.size("changed_columns") > 0).select(
        "id", "seq", F.lit("update").alias("change"), "changed_columns")
    return inserted.unionByName(updated).withColumn("table_name", F.lit(name))


def table_changes(spark: SparkSession, t: Tables, out_dir: str, allow_role: bool = True,
                  width: int = DEFAULT_WIDTH) -> DataFrame:
    """The rows that the whole change log inserts, updates or deletes, one row for each.

    ``seq`` is the last request that inserted, deleted or altered the row, and
    ``changed_columns`` names an updated row's columns that differ in the end.
    Rows changed and changed back, or inserted and deleted again, are left out.
    ``row_id`` is null for new pods, challenges and responses, whose ids the
    database assigns. Writes under ``out_dir``, per table, ``<table>/rows`` (inserted
    and updated rows with all new values; ``change`` tells which) and
    ``<table>/deleted_ids``.
    """
    _, after = replay_changes(t, allow_role)
    gone = stored(after["deleted_challenges"].select(F.col("challenge_id").alias("id"),
                                                     F.col("deleted_seq").alias("seq")), "deleted")
    found = []
    for name in OUTPUT_TABLES:
        before, created = getattr(t, name), stored(after[f"created_{name}"], f"created_{name}")
        events = after[f"{name.removesuffix('s')}_events"]
        if name == "responses":
            # A submission writes to every response of its pair.
            before = before.dropDuplicates(["id"])
            pair = ["challenge_id", "user_id"]
            ids = before.select("id", *pair).unionByName(created.select("id", *pair))
            events = events.join(ids, pair)
        else:
            events = events.withColumnRenamed("_key", "id")
        deleted = before.limit(0).select("id", F.lit(0).cast("long").alias("seq"))
        if name == "challenges":
            deleted = gone.join(before.select("id"), "id", "left_semi")
            before, created, events = (rows.join(gone.select("id"), "id", "left_anti")
                                       for rows in (before, created, events))
        changed = stored(_changed_rows(name, before, created, stored(events, "events"), width),
                         "changed_rows")
        kinds = changed.select(F.col("id").cast(before.schema["id"].dataType).alias("id"), "change")
        after[name].join(kinds, "id").write.parquet(f"{out_dir}/{name}/rows")
        deleted.select("id").write.parquet(f"{out_dir}/{name}/deleted_ids")
        found += [changed, deleted.select(
            F.col("id").cast("string").alias("id"), "seq", F.lit("delete").alias("change"),
            F.array().cast("array<string>").alias("changed_columns"), F.lit(name).alias("table_name"))]
    assigned = (F.col("change") == "insert") & (F.col("table_name") != "profiles")
    result = reduce(DataFrame.unionByName, found).select(
        "table_name", F.when(~assigned, F.col("id")).alias("row_id"), "seq", "change", "changed_columns")
    return stored(result, "table_changes")
