"""Reading the service's tables with declared schemas.

``read_table`` checks a file's column types against the declared schema
before anything runs (a footer read on the driver, no data scan) and fails
on a mismatch. ``Tables`` is the lazy bundle every operator takes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coachlytics.schemas import TABLES


class SchemaMismatch(ValueError):
    """A file's columns do not match the declared schema of its table."""


def _compatible(found: T.DataType, declared: T.DataType) -> bool:
    if found == declared:
        return True
    # A timestamp written without a zone is read as UTC wall time.
    return isinstance(declared, T.TimestampType) and isinstance(found, T.TimestampNTZType)


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless every declared column is present with its type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif not _compatible(have[field.name], field.dataType):
            problems.append(f"{field.name} is {have[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table from ``base_dir/<name>.parquet`` with its declared schema."""
    declared, _ = TABLES[name]
    df = spark.read.parquet(table_path(base_dir, name))
    check_schema(name, df.schema, declared)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a stream of the Parquet files under its path.

    A table stored as a folder streams its files in arrival order; a table
    stored as one file is streamed from its folder, filtered to that file.
    """
    declared, _ = TABLES[name]
    reader = spark.readStream.schema(declared)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base_dir, name)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir.rstrip("/"))


def read_table_jdbc(spark: SparkSession, url: str, name: str, properties: dict,
                    num_partitions: int = 1, source_name: str | None = None) -> DataFrame:
    """Read one table from a database over JDBC, with its declared schema.

    Tables with a numeric key are read in ``num_partitions`` parallel
    ranges of the key (bounds come from one ``min``/``max`` query pushed to
    the database); the others are read in one partition. ``source_name``
    is the table's name in the database (``auth.users`` for identities).
    """
    declared, key = TABLES[name]
    source = source_name or name
    reader = spark.read.options(**properties)
    key_type = declared[key].dataType
    if num_partitions > 1 and isinstance(key_type, T.LongType):
        bounds = (reader.format("jdbc").option("url", url)
                  .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {source}")
                  .load().first())
        if bounds["lo"] is not None:
            df = reader.jdbc(url, source, column=key, lowerBound=int(bounds["lo"]),
                             upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions)
        else:
            df = reader.jdbc(url, source)
    else:
        df = reader.jdbc(url, source)
    check_schema(name, df.schema, declared)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


class Tables:
    """The application tables and the change log, each opened when it is first used.

    A job over one table needs only that table's file, and lists no others.
    """

    def __init__(self, read: Callable[[str], DataFrame] | None = None, **tables: DataFrame) -> None:
        self._read = read
        self._open = dict(tables)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._open:
            if self._read is None:
                raise AttributeError(f"no table {name} was given")
            self._open[name] = self._read(name)
        return self._open[name]

    def replace(self, **changes: DataFrame) -> "Tables":
        return Tables(self._read, **{**self._open, **changes})


def load_tables(spark: SparkSession, base_dir: str) -> Tables:
    """The service's tables under ``base_dir``."""
    return Tables(lambda name: read_table(spark, base_dir, name))
