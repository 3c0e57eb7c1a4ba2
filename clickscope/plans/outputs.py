"""Where written tables go, and how they are written.

Jobs that persist tables take an explicit folder.  The entry points in
``clickscope.jobs`` use ``job_folder``, which is the same for every run of a
job on a dataset: a later run finds the tables and the progress of earlier
ones.  It lies under ``output_root(spark)``: the session's
``spark.clickscope.output.dir`` when set, else a folder inside the shared
``spark.checkpoint.dir`` that the cluster names.  A local-mode session with
neither setting gets a new folder for each application.

A table that is replaced as a whole is published as a new version beside the
earlier ones (``publish``), so that a DataFrame over an earlier version stays
readable.  Nothing here deletes earlier versions.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTPUT_CONF = "spark.clickscope.output.dir"
_local_roots: dict[str, str] = {}


def output_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write."""
    root = spark.conf.get(OUTPUT_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/") + "/clickscope-output"
    if spark.sparkContext.master.startswith("local"):
        app = spark.sparkContext.applicationId
        if app not in _local_roots:
            _local_roots[app] = tempfile.mkdtemp(prefix="clickscope-output-")
        return _local_roots[app]
    raise RuntimeError(f"set {OUTPUT_CONF} or spark.checkpoint.dir to a shared folder")


def job_folder(spark: SparkSession, job: str, dataset: str) -> str:
    """The folder of ``job`` for one dataset path, the same in every run."""
    return f"{output_root(spark)}/{job}/{hashlib.sha256(dataset.rstrip('/').encode()).hexdigest()[:16]}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: keep the cluster's folder, else use one under the output root."""
    if spark.sparkContext.getCheckpointDir():
        return
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    spark.sparkContext.setCheckpointDir(ckpt or f"{output_root(spark)}/_checkpoints")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the table read back from disk."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_if_present(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing is written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def publish(spark: SparkSession, folder: str, write: Callable[[str], DataFrame]) -> DataFrame:
    """Let ``write`` fill a new version's folder, then record the version as the latest; returns what ``write`` returns.

    A run that stops half-way leaves the latest version as it was.
    """
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    result = write(f"{folder}/versions/{version}")
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").parquet(f"{folder}/published")
    return result


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """The folder of the version published last, or None before the first."""
    published = read_if_present(spark, f"{folder}/published", "version string")
    version = published.agg(F.max("version")).first()[0] if published is not None else None
    return f"{folder}/versions/{version}" if version else None
