"""Shared steps of the corpus operators: stored intermediate tables and column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlytics.session import configure, new_work_dir
from coachlytics.sources.tables import table_path


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings for corpus jobs.

    Shuffle files are dropped as soon as the query that wrote them ends,
    because these operators run as several queries over stored tables and
    each would otherwise leave its shuffle on the executors' disks.
    """
    configure(spark)
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    return spark


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of the corpus, by name, from its folder of tables."""
    return prepare(spark).read.parquet(table_path(base_dir, name))


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    What follows starts from the files, so a lost executor costs only the
    tasks it ran, and two readers of the result don't compute it twice.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` less the columns that an operator is about to add under these names."""
    taken = {name.lower() for name in names}
    return df.select([f"`{c}`" for c in df.columns if c.lower() not in taken])


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text_key__``, which tells apart rows that share a ``doc_id``."""
    return docs.withColumn("text_key__", F.xxhash64("text"))


def attach(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Left join of per-row results to ``docs`` on ``doc_id`` (null too) and ``text_key__``."""
    found = found.withColumnsRenamed({"doc_id": "found_id__", "text_key__": "found_key__"})
    return (docs.join(found, F.col("doc_id").eqNullSafe(F.col("found_id__"))
                      & (F.col("text_key__") == F.col("found_key__")), "left")
            .drop("found_id__", "found_key__"))


def schema_text(df: DataFrame) -> str:
    """The schema of ``df`` as the text that ``mapInArrow`` takes."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def sha256(text: Column) -> Column:
    """Lower-case hex SHA-256 of a string's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)
