"""Erasing people from every table that holds something about them."""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlytics.functions.expressions import trim_space
from coachlytics.sources.sinks import write_snapshot
from coachlytics.sources.tables import Tables

ERASED_TABLES = ("auth_users", "profiles", "responses", "change_requests")


def _addresses(t: Tables, ids: list[str]) -> list[str]:
    """The non-blank addresses stored for these people: two each at most."""
    rows = [getattr(t, name).where(F.col("id").isin(ids) & (trim_space(F.col("email")) != ""))
            .select("email") for name in ("auth_users", "profiles")]
    return sorted(r["email"] for r in rows[0].union(rows[1]).distinct().collect())


def _any_of(texts: list[str]) -> str:
    """A pattern that finds any of these sorted texts, trying what they begin with alike only once.

    The time for a body then hardly grows with the number of texts.
    """
    start = commonprefix(texts)
    if start in texts:
        return re.escape(start)
    ends = [text[len(start):] for text in texts]
    branches = [_any_of(list(alike)) for _, alike in groupby(ends, key=lambda end: end[0])]
    return f"{re.escape(start)}(?:{'|'.join(branches)})"


def _names(body: Column, ids: list[str], addresses: list[str]) -> Column:
    """Whether a request body holds one of the ids, or one of the addresses as a whole string."""
    return body.rlike("(?iu)" + _any_of(sorted({*ids, *[f'"{a}"' for a in addresses]})))


def erase_members(spark: SparkSession, t: Tables, ids: Iterable[str], out_dir: str) -> DataFrame:
    """Writes the tables without the people with these identity ids; counts what was removed.

    Gone are their identities, profiles and responses, the requests they made,
    and all requests whose body names them by id or by a stored address, in any
    letter case and even where the body is no valid JSON. The new tables lie
    under ``out_dir``, all other rows unchanged; the old ones stay for the caller
    to remove. Each table is read once for its copy and once for its count.

    ``ids`` is a list of requests by people, not a table: it becomes part of the
    query. Unknown ids remove nothing; a blank one, or none at all, is an error.
    """
    ids = sorted(set(ids))
    if not ids or not all(i and i.strip() for i in ids):
        raise ValueError("Name at least one identity id, and no blank ones")
    gone = {
        "auth_users": F.col("id").isin(ids),
        "profiles": F.col("id").isin(ids),
        "responses": F.col("user_id").isin(ids),
        "change_requests": F.coalesce(F.col("actor_id").isin(ids), F.lit(False))
        | F.coalesce(_names(F.col("body"), ids, _addresses(t, ids)), F.lit(False)),
    }
    counts = []
    for name in ERASED_TABLES:
        table = getattr(t, name)
        path = write_snapshot(table.where(~F.coalesce(gone[name], F.lit(False))), f"{out_dir}/{name}.parquet")
        read, kept = table.count(), spark.read.schema(table.schema).parquet(path).count()
        counts.append((name, read, read - kept))
    return spark.createDataFrame(counts, "table_name string, rows_read long, rows_removed long")
