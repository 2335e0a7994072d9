"""Loading raw extracts: declared schemas, exact repeats and key conflicts.

For each table: the file must match its declared column types (checked
before any data is read). Rows identical in every column collapse to one,
with their multiplicity kept; a key carried by two or more distinct rows is
a conflict. Clean rows go to ``clean/<table>``, rows with a conflicting or
null key to ``quarantine/<table>``, and one count row per table is
returned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlytics.schemas import TABLES
from coachlytics.sources.tables import read_table


def _annotate(raw: DataFrame, key: str) -> DataFrame:
    """Distinct rows with ``_copies`` (multiplicity) and ``_variants`` (distinct rows per key)."""
    distinct = raw.groupBy(*raw.columns).agg(F.count("*").alias("_copies"))
    variants = (distinct.where(F.col(key).isNotNull()).groupBy(key)
                .agg(F.count("*").alias("_variants")))
    return distinct.join(variants, key, "left")


def load_table(spark: SparkSession, base_dir: str, name: str, out_dir: str) -> DataFrame:
    """Cleans one table into ``out_dir`` and returns its count row."""
    _, key = TABLES[name]
    raw = read_table(spark, base_dir, name)
    annotated_path = f"{out_dir}/annotated/{name}"
    _annotate(raw, key).write.parquet(annotated_path)
    annotated = spark.read.parquet(annotated_path)
    bad = F.col(key).isNull() | (F.col("_variants") > 1)
    columns = raw.columns
    annotated.where(~bad).select(*columns).write.parquet(f"{out_dir}/clean/{name}")
    (annotated.where(bad).select(*columns, "_copies")
     .write.parquet(f"{out_dir}/quarantine/{name}"))
    return annotated.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows_read"),
        F.count("*").cast("long").alias("rows_kept"),
        (F.coalesce(F.sum("_copies"), F.lit(0)) - F.count("*")).cast("long").alias("repeated_rows"),
        F.count_distinct(F.when(F.col("_variants") > 1, F.col(key))).cast("long")
        .alias("key_conflicts"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_copies"))), F.lit(0)).cast("long")
        .alias("null_keys"),
    )


def load_tables_report(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Cleans every table of the service; returns one count row per table."""
    rows = [load_table(spark, base_dir, name, out_dir) for name in TABLES]
    return reduce(DataFrame.unionByName, rows)


def _load_counts_sql(name: str, key: str) -> str:
    return (f"SELECT '{name}' AS table_name, "
            f"(SELECT COUNT(*) FROM {name}) AS rows_read, "
            f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name})) AS rows_kept, "
            f"(SELECT COUNT(*) FROM {name}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name}))"
            f" AS repeated_rows, "
            f"(SELECT COUNT(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {name}) "
            f"WHERE {key} IS NOT NULL GROUP BY {key} HAVING COUNT(*) > 1)) AS key_conflicts, "
            f"(SELECT COUNT(*) FROM {name} WHERE {key} IS NULL) AS null_keys")


# DuckDB reference SQL: one count row per table, over the raw tables.
LOAD_TABLES_SQL = "\nUNION ALL\n".join(_load_counts_sql(name, key) for name, (_, key) in TABLES.items())
