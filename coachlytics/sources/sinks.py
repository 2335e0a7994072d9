"""Writing results: JSON lines for consumers, Parquet snapshots for tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Timestamps keep their microseconds in JSON (the default format has milliseconds).
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _normalise(path: str) -> str:
    return path.replace("file:", "").rstrip("/")


def _same_path(a: str, b: str) -> bool:
    return _normalise(a) == _normalise(b)


def export_json(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> str:
    """Write ``df`` as JSON lines with null fields written out."""
    writer = (df.write.mode(mode).option("ignoreNullFields", "false")
              .option("timestampFormat", JSON_TIMESTAMP_FORMAT))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)
    return path


def write_snapshot(df: DataFrame, path: str, source_paths: list[str] | tuple[str, ...] = ()) -> str:
    """Write a new table snapshot to ``path``, never over one of its inputs."""
    for source in source_paths:
        if _same_path(source, path):
            raise ValueError(f"refusing to overwrite the input snapshot {source}")
    df.write.mode("errorifexists").parquet(path)
    return path


def read_json(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    """Read JSON lines written by ``export_json`` with their declared schema."""
    return spark.read.schema(schema).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)
