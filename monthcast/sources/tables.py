"""Reading and replacing stored tables, and where they live.

Tables are Parquet folders. Jobs that must persist a result (the clean fact
table, the model table, the published report) write below a *workspace*: a
folder inside the shared checkpoint folder that the cluster names in
``spark.checkpoint.dir``, one workspace per input location so that runs over
different inputs never mix.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    The folder the session names in ``spark.checkpoint.dir`` is used as it
    is, so every session of a job finds the same tables and stream
    checkpoints after a restart; Spark's own checkpoint files go to a
    subfolder of it. A session without the setting may only be local; it
    then gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder for its tables"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="monthcast-"))
    return sc.getCheckpointDir()


def workspace(spark: SparkSession, source: str) -> str:
    """Folder for the tables derived from one input location."""
    # only plain local paths depend on the working folder
    place = source if re.match(r"[A-Za-z][\w+.-]*:", source) else os.path.abspath(source)
    tag = hashlib.sha1(place.encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark).rstrip('/')}/monthcast/{tag}"


def table_path(spark: SparkSession, source: str, name: str) -> str:
    """Location of a named table derived from ``source``."""
    return f"{workspace(spark, source)}/{name}"


@dataclass(frozen=True)
class WriteResult:
    """Outcome of replacing a table: rows produced and rows found after."""

    path: str
    expected: int
    actual: int

    @property
    def ok(self) -> bool:
        return self.expected == self.actual


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a stored Parquet table; a missing table is an error."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def replace_table(df: DataFrame, path: str) -> WriteResult:
    """Replace the table at ``path`` with ``df`` and count what landed.

    The rows produced are counted by an observation taken while the table is
    written, so the data is computed once; the written table is counted from
    its Parquet metadata, so the check costs no scan of the data.
    """
    spark = df.sparkSession
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    expected = int(obs.get["rows"])
    actual = spark.read.parquet(path).count()
    return WriteResult(path, expected, int(actual))


def append_table(df: DataFrame, path: str) -> None:
    """Add rows to the table at ``path`` (new files; old rows untouched)."""
    df.write.mode("append").parquet(path)


def folder_names(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Names of the folders below ``path`` that match a Hadoop glob pattern."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, pattern)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [status.getPath() for status in fs.globStatus(folder) or []]
    return sorted((f.getParent() if "/" in pattern else f).getName() for f in found)


def _current_version(spark: SparkSession, path: str) -> str | None:
    marked = folder_names(spark, path, "current-*/_SUCCESS")
    if marked:
        return marked[-1].removeprefix("current-")
    if len(folder_names(spark, path, "data-*")) > 1:
        raise RuntimeError(f"{path} holds data of several versions but none is marked as current")
    return None


def read_current(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The current version of a versioned table, or None before its first write."""
    version = _current_version(spark, path)
    if version is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{path}/data-{version}")


def publish_version(df: DataFrame, path: str) -> WriteResult:
    """Write ``df`` as the next version of the versioned table at ``path``.

    Every version has a folder of its own, and a marker folder written after
    it makes it current. Nothing is ever overwritten: a job that fails leaves
    the version before current, and results read from earlier versions stay
    readable. Old versions are for the caller's retention rules to expire.
    """
    current = _current_version(df.sparkSession, path)
    number = int(current.split("-")[0]) + 1 if current else 0
    version = f"{number:09d}-{uuid.uuid4().hex[:8]}"
    result = replace_table(df, f"{path}/data-{version}")
    if result.ok:
        marker = df.sparkSession.createDataFrame([(version,)], "version string")
        marker.write.parquet(f"{path}/current-{version}")
    return result
