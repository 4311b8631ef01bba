"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from monthcast.sources.tables import shared_dir

_made: dict[int, str] = {}


def new_path(spark: SparkSession, name: str) -> str:
    """A folder name that nothing has used, in the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/monthcast/scratch/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table of its own and read it back.

    The table outlives any executor, is computed once, and cuts the lineage.
    """
    spark = df.sparkSession
    path = new_path(spark, name)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _made[id(table)] = path
    return table


def dropped(table: DataFrame) -> None:
    """Delete the files of a table that ``stored`` returned and nothing reads again."""
    path = _made.pop(id(table), None)
    if path:
        spark = table.sparkSession
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
