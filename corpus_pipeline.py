"""The corpus pipeline: quality, repeated lines, near copies, benchmark passages, mixing.

``run`` takes the documents under a folder of tables through all stages.
Each stage is written as a Parquet table in the session's shared work folder
and read again by the next one, which sees only what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlytics.llm import decontamination, line_dedup, mixing, near_duplicates, quality
from coachlytics.llm.work import prepare, read_corpus, store


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and are content for the most part."""
    prepare(spark)
    field = quality.train(docs, read_corpus(spark, sf_dir, "labels"))
    return quality.judge(docs, field).where("kept").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without lines that five or more of them share; ``n_chars`` follows."""
    prepare(spark)
    left = line_dedup.dedup_lines(docs)
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies (five-word shingles, 80 %)."""
    prepare(spark)
    grouped = near_duplicates.find_near_duplicates(docs, shingle_words=5, percent=80)
    return (grouped.where("doc_id IS NULL OR doc_id = component_id").select(docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no ten-word passage of a benchmark item."""
    prepare(spark)
    found = decontamination.find_contamination(docs, read_corpus(spark, sf_dir, "benchmark"))
    return found.where("n_hit = 0").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The final mix: 1.5 times the words, sources weighing 3, 1, 2 in turn, two epochs at most."""
    prepare(spark)
    return mixing.mix_sources(docs, weights=[3, 1, 2], share=1.5, max_epochs=2.0)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the last stage's table."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
