"""The line labeller: boilerplate inside good texts, and agreement with labels it did not see."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from coachlytics.llm import quality
from tests.conftest import data_dir

WORDS = "river stone walks quietly under green light while people talk about their long day".split()


def _prose(rng: random.Random) -> str:
    return " ".join(rng.choices(WORDS, k=rng.randint(8, 14))).capitalize() + "."


def _menu(rng: random.Random) -> str:
    return " | ".join(w.upper() for w in rng.choices(WORDS, k=3)) + " >> $$$"


def test_boilerplate_lines_inside_a_good_text_are_told_apart(spark):
    # Made-up texts: prose is good, menu-like lines are bad.
    rng = random.Random(3)
    kinds = [(i, i % 2, _prose if i % 2 else _menu) for i in range(120)]
    docs = spark.createDataFrame([(i, "\n".join(make(rng) for _ in range(rng.randint(3, 20))))
                                  for i, _, make in kinds], "doc_id long, text string")
    labels = spark.createDataFrame([(i, good) for i, good, _ in kinds], "doc_id long, quality int")
    field = quality.train(docs, labels)

    lines = [_prose(rng) for _ in range(12)]
    lines[6:6] = [_menu(rng) for _ in range(3)]
    words = [len(line.split()) for line in lines]
    text = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(_menu(rng) for _ in range(15)))],
                                 "doc_id long, text string")
    mixed, menu = sorted(quality.judge(text, field).collect(), key=lambda r: r["doc_id"])
    assert mixed["kept"] and round(mixed["content_share"], 9) == round(
        (sum(words) - sum(words[6:9])) / sum(words), 9)
    assert not menu["kept"] and menu["content_share"] == 0


def test_verdicts_agree_with_labels_held_out(spark):
    base = data_dir("sf0.01")
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base}/labels.parquet").where("quality IS NOT NULL")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    field = quality.train(docs, labels.where(~held_out))
    judged = quality.judge(docs.join(labels.where(held_out).select("doc_id", "quality"), "doc_id"), field)
    share = judged.where("NOT base_failed").agg(F.avg((F.col("kept") == (F.col("quality") == 1))
                                                      .cast("int"))).first()[0]
    assert share >= 0.95


def test_without_both_kinds_of_labels_there_is_no_labeller(spark):
    docs = spark.createDataFrame([(1, "one text"), (2, None)], "doc_id long, text string")
    assert quality.train(docs, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")) is None
