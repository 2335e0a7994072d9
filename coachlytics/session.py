"""Session settings and the shared work folder.

Jobs that cut lineage or write intermediate tables put them under the
folder the cluster names in ``spark.checkpoint.dir``. When the session has
none, a local session (a notebook or a test) uses its warehouse folder; on a
cluster that is an error, because executors may not share that folder.
"""

from __future__ import annotations

import re
import sys
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC times, adaptive execution (runtime
# re-planning, partition coalescing, skew-join splitting).
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def ship_package_by_value() -> None:
    """Send this package's code to Python workers inside each task.

    Functions that run on executors (model calls in ``mapInPandas``) are
    then found even where the package is not installed on the workers.
    """
    cloudpickle.register_pickle_by_value(sys.modules["coachlytics"])


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators assume (UTC above all)."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)
    ship_package_by_value()
    return spark


def build_session(master: str | None = "local[*]", app_name: str = "coachlytics",
                  shuffle_partitions: int | None = 8, extra: dict | None = None) -> SparkSession:
    """Create a session for command-line use and tests.

    With ``master=None`` the master and the shuffle partitions come from the
    launcher (spark-submit on a cluster) instead of being set here.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**SESSION_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir``; when unset, a local session picks a folder
    under the warehouse and registers it as the checkpoint folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("Set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/_coachlytics_work"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job under the shared work root."""
    return f"{work_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder.

    Used before a result is read twice (model replies above all), so a
    retried task or a lost executor never recomputes it from scratch.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new folder below the work root and read it back.

    Like ``cut_lineage``, but without computing ``df`` a second time for the
    checkpoint: for loops and for tables that several steps read.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
