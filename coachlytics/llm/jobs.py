"""Runnable corpus jobs: each reads the tables under a folder and runs one operator.

Every job takes ``(spark, base_dir)`` and returns one row per document (or
page) with counts and, where an operator rewrites texts, the SHA-256 of the
text that is left. The operators themselves return the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlytics.llm import (
    decontamination, divergence, html_text, language, line_dedup, mixing, near_duplicates,
    parity_join, passage_dedup, quality, suffix_dedup, token_counts, whitening)
from coachlytics.llm.work import read_corpus, sha256


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of 40 characters or more that 5 documents share, removed from all but the last."""
    docs = read_corpus(spark, base_dir, "documents")
    return line_dedup.dedup_lines(docs.select("doc_id", "text"), min_chars=40, min_docs=5).select(
        "doc_id", "n_lines", "n_dropped", sha256(F.col("text")).alias("kept_sha256"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """A mix of all sources at weights 3, 1, 2 in turn, 1.5 times the corpus, 2 epochs at most."""
    docs = read_corpus(spark, base_dir, "documents")
    return mixing.plan_mix(docs.select("doc_id", "source", "text"), weights=[3, 1, 2],
                           share=1.5, max_epochs=2.0).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that lie in a 10-word passage of a benchmark item."""
    return decontamination.contamination_report(
        read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"))


def token_counts_report(spark: SparkSession, base_dir: str,
                        tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of each document under a 50k byte-level vocabulary, and which exceed 512.

    The vocabulary file is looked up in ``tokenizer_dir``, by default the
    folder that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts.token_report(read_corpus(spark, base_dir, "documents"),
                                     os.path.join(folder, "byte_bpe_50k.json"), limit=512)


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of each document, learned from three quarters of the labelled ones."""
    return language.language_report(read_corpus(spark, base_dir, "documents"))


def text_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts of each document and whether its lines are content enough to keep it."""
    docs = read_corpus(spark, base_dir, "documents")
    field = quality.train(docs, read_corpus(spark, base_dir, "labels"))
    return quality.judge(docs.select("doc_id", "text"), field).drop("text", "content_share")


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs; the first of each group is kept."""
    found = near_duplicates.find_near_duplicates(
        read_corpus(spark, base_dir, "documents").select("doc_id", "text"),
        shingle_words=2, percent=80)
    return found.select("doc_id", "n_shingles", "component_id",
                        (F.col("doc_id") == F.col("component_id")).alias("kept"))


def repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes of each document inside a 100-byte string that occurs earlier in the corpus."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    return suffix_dedup.dedup_strings(docs, width=100).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document inside a 13-word passage that an earlier document has."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    return passage_dedup.dedup_passages(docs, width=13).select(
        "doc_id", "n_words", "n_removed", sha256(F.col("text")).alias("kept_sha256"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of each web page, without menus, adverts, forms and comments."""
    pages = read_corpus(spark, base_dir, "pages")
    texts = html_text.extract_text(pages.select("page_id", "url", "html"), html_text.train(pages))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the word use of each source departs from the other sources and from its language."""
    return divergence.audit_sources(read_corpus(spark, base_dir, "documents"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents linked by 80 % common five-word runs, under their group's smallest id."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    return parity_join.join_similar(docs, shingle_words=5, percent=80).select(
        "doc_id", "n_shingles", "component_id")


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each embedding on the four main components of all, scaled to variance 1."""
    vectors = read_corpus(spark, base_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors, components=4)
    rows = whitening.whiten(vectors, model).select(
        "vec_id", F.posexplode("whitened").alias("place", "whitened"), "deviation")
    explained = [] if model is None else list(model.variances / model.total_variance)
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit(explained).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"))
