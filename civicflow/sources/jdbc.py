"""Relational sources and sinks over JDBC.

Reads are split into parallel partitions on a numeric column; writes
either replace a table's rows while keeping its definition
(truncate-and-load) or append.  Credentials travel in ``properties`` and
never appear in plans or logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_read(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
    fetch_size: int = 10000,
) -> DataFrame:
    """A whole table, read in ``num_partitions`` ranges of
    ``partition_column`` when one is given (one task otherwise)."""
    props = {**properties, "fetchsize": str(fetch_size)}
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )


def jdbc_publish(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    mode: str = "truncate",
    batch_size: int = 10000,
    num_partitions: int | None = None,
) -> None:
    """Publishes rows to a database table.

    ``truncate`` empties the table and loads the rows, keeping the table's
    definition (keys, types); ``append`` adds rows; ``overwrite`` drops and
    recreates the table.  ``num_partitions`` bounds concurrent connections.
    """
    if num_partitions is not None:
        df = df.coalesce(num_partitions)
    props = {**properties, "batchsize": str(batch_size)}
    if mode == "truncate":
        props["truncate"] = "true"
        df.write.jdbc(url, table, mode="overwrite", properties=props)
    elif mode in ("append", "overwrite"):
        df.write.jdbc(url, table, mode=mode, properties=props)
    else:
        raise ValueError(f"unknown publish mode {mode!r}")
