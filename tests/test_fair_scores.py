"""Copied answers and member ratings against direct computations."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from coachlytics.operators import ratings
from coachlytics.operators.copied_answers import copied_answers
from coachlytics.operators.ratings import member_ratings
from coachlytics.session import stored
from coachlytics.sources.tables import load_tables
from tests.conftest import data_dir

COLUMNS = ("id bigint, challenge_id bigint, user_id string, created_at timestamp, "
           "response_text string")


def _runs(text: str | None) -> frozenset:
    words = re.findall(r"[^\W_]+", (text or "").upper())
    return frozenset(zip(words, words[1:], words[2:]))


def _copies(rows) -> set:
    found = set()
    for a, b in itertools.combinations({r[0]: r for r in rows}.values(), 2):
        x, y = _runs(a[4]), _runs(b[4])
        if a[1] == b[1] and a[2] != b[2] and x and y and 4 * len(x & y) >= 3 * len(x | y):
            first, later = sorted((a, b), key=lambda r: (r[3], r[0]))
            found.add((a[1], first[0], later[0], first[2], later[2], round(len(x & y) / len(x | y), 9)))
    return found


@pytest.mark.parametrize("few", [0, 1000])
def test_copied_answers_equal_a_comparison_of_all_pairs(spark, few):
    """Made-up answers: edited copies of a few texts, with odd spellings, repeats and gaps."""
    rng = random.Random(5)
    vocabulary = [f"word{i}" for i in range(40)]
    originals = [[rng.choice(vocabulary) for _ in range(n)] for n in (3, 4, 12, 30, 60)]
    rows = []
    for i in range(160):
        words = list(rng.choice(originals))
        for _ in range(rng.choice((0, 0, 1, 2, 5))):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        text = rng.choice((" ", ", ", "\n-- ")).join(words)
        rows.append((i, rng.randrange(3), f"u{rng.randrange(30)}",
                     dt.datetime(2024, 1, 1 + i % 5), text.upper() if i % 3 else text))
    rows += [(900, 1, "u1", dt.datetime(2024, 1, 1), None), (901, 1, "u2", dt.datetime(2024, 1, 1), ""),
             (902, 1, "u3", dt.datetime(2024, 1, 1), "two words"), rows[0]]
    got = [tuple(r) for r in copied_answers(spark.createDataFrame(rows, COLUMNS), few).collect()]
    assert len(got) == len(set(got)) > 100
    assert {(*r[:5], round(r[5], 9)) for r in got} == _copies(rows)


def test_spelling_of_a_letter_does_not_matter(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [(2, 1, "a", day, "Der große ΟΔΟΣ bleibt"), (1, 1, "b", day, "DER GROSSE; οδος... bleibt!")]
    got = copied_answers(spark.createDataFrame(rows, COLUMNS)).collect()
    assert [tuple(r) for r in got] == [(1, 1, 2, "b", "a", 1.0)]


def _direct(scores: list[tuple]) -> dict:
    """Ratings from the normal equations of the whole system."""
    users = sorted({u for u, _, _ in scores})
    challenges = sorted({c for _, c, _ in scores})
    design = np.zeros((len(scores), 1 + len(users) + len(challenges)))
    for row, (u, c, _) in enumerate(scores):
        design[row, [0, 1 + users.index(u), 1 + len(users) + challenges.index(c)]] = 1
    damping = np.eye(design.shape[1])
    damping[0, 0] = 0
    found = np.linalg.solve(design.T @ design + damping, design.T @ [s for _, _, s in scores])
    return {u: found[0] + found[1 + i] for i, u in enumerate(users)}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_ratings_equal_a_direct_solution(spark, folder):
    responses = load_tables(spark, data_dir(folder)).responses
    graded = responses.where("grade_score BETWEEN 0 AND 10").dropDuplicates(["id"])
    scores = [tuple(r) for r in graded.select("user_id", "challenge_id", "grade_score").collect()]
    want = _direct(scores)
    got = {r["user_id"]: r for r in member_ratings(responses).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[u]["rating"] - want[u]) <= 1e-3 * abs(want[u]) for u in want)
    assert sum(r["scores"] for r in got.values()) == len(scores)


def test_ratings_of_equal_or_no_scores(spark):
    schema = "id bigint, user_id string, challenge_id bigint, grade_score double"
    same = spark.createDataFrame([(1, "a", 1, 4.0), (2, "b", 1, 4.0), (3, "b", 2, 4.0), (4, "c", 2, 11.0)],
                                 schema)
    assert {tuple(r) for r in member_ratings(same).select(
        "user_id", "scores", F.round("rating", 6)).collect()} == {("a", 1, 4.0), ("b", 2, 4.0)}
    assert member_ratings(same.limit(0)).isEmpty()


def test_rating_steps_move_no_scores(spark, monkeypatch):
    """Made-up scores of members in several blocks; only the start and the end read them."""
    rng = random.Random(4)
    scores = [(f"u{u}", rng.randrange(5) + u // 10 * 4, float(rng.randrange(11)))
              for u in range(40) for _ in range(6)]
    read = []

    def noted(df, purpose):
        if purpose == "challenge_eases":
            read.append(any("member_scores" in file for file in df.inputFiles()))
        return stored(df, purpose)

    monkeypatch.setattr(ratings, "stored", noted)
    responses = spark.createDataFrame([(i, *s) for i, s in enumerate(scores)],
                                      "id bigint, user_id string, challenge_id bigint, grade_score double")
    got = {r["user_id"]: r["rating"] for r in member_ratings(responses, block_pairs=20).collect()}
    want = _direct(scores)
    assert got.keys() == want.keys() and all(abs(got[u] - want[u]) <= 1e-3 * abs(want[u]) for u in want)
    assert len(read) > 2 and not any(read[1:])
