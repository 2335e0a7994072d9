"""Change requests that arrive as JSON Lines files.

The files of a kind lie in the folder ``kind=<kind>``, each line one request
body. Lines end at ``\\n``, ``\\r\\n`` or ``\\r``. Files are read in splits, so a
kind may be a single large file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlytics.schemas import CHANGE_FIELDS
from coachlytics.sources.changes import parse_bodies


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``kind``, ``file``, ``line`` and how many ``copies`` of the line the file has."""
    lines = spark.read.schema("value string, kind string").text(path)
    return (lines.select("kind", F.col("_metadata.file_path").alias("file"),
                         F.col("value").alias("line"))
            .groupBy("kind", "file", "line").agg(F.count("*").alias("copies")))


def import_lines(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Sort the lines of all files below ``path`` into typed records and lines to repair.

    Writes one row per file and distinct line to ``out_dir``, in a folder per
    ``status``: ``ok`` for typed records, ``malformed`` for JSON objects with a
    field of the wrong type, ``unreadable`` for everything else, empty lines
    included. Every row keeps its file and text. A bad line affects no other.
    """
    judged = parse_bodies(read_lines(spark, path), "line", ("kind", "file", "line", "copies"))
    status = (F.when(F.col("valid"), "ok").when(F.col("is_object"), "malformed")
              .otherwise("unreadable"))
    (judged.select("kind", "file", "line", "copies", "present", *CHANGE_FIELDS, status.alias("status"))
     .write.partitionBy("status").parquet(out_dir))
    return spark.read.parquet(out_dir)
