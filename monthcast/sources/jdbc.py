"""Publishing a table to an external relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame

from monthcast.sources.tables import WriteResult


def write_table_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    batch_size: int = 10_000,
    partitions: int | None = None,
) -> WriteResult:
    """Replace ``table`` with ``df`` over JDBC, then count the rows that landed.

    Rows are written by every partition in parallel (``partitions`` caps the
    number of concurrent connections). Overwrite is not atomic in most
    databases, so the count after writing is compared with the rows produced.
    Credentials come from the caller's ``properties``, never from code.
    """
    out = df.coalesce(partitions) if partitions else df
    expected = df.count()
    (
        out.write.mode("overwrite")
        .option("batchsize", batch_size)
        .jdbc(url, table, properties=properties)
    )
    landed = df.sparkSession.read.jdbc(
        url, f"(SELECT COUNT(*) AS n FROM {table}) counted", properties=properties
    ).first()[0]
    return WriteResult(f"{url}#{table}", int(expected), int(landed))


def read_table_jdbc(
    spark,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Read a table (or a parenthesized query with an alias) over JDBC.

    With a numeric or date ``partition_column`` and its bounds, the read is
    split into ``partitions`` parallel range queries instead of one
    connection; filters and column selections on the result are pushed into
    those queries by Spark's JDBC source.
    """
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
        numPartitions=partitions or spark.sparkContext.defaultParallelism, properties=properties,
    )
