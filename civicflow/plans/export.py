"""Partitioned export of the production incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.sources.files import write_table

PARTITION_COLUMNS = ("state_id", "year")


def incidents_partitioned_export(
    spark: SparkSession, incidents: DataFrame, target_dir: str
) -> DataFrame:
    """Writes production incidents partitioned by ``state_id`` and incident
    ``year`` (NULLs get their own partitions), replacing any previous
    export, and returns the row count of every written partition.

    Spark balances the writers by size: a large state's year is split over
    several, and small ones share one.
    """
    out = incidents.withColumn("year", F.year("date"))
    out = out.hint("rebalance", *(F.col(c) for c in PARTITION_COLUMNS))
    write_table(out, target_dir, partition_by=list(PARTITION_COLUMNS))
    return read_export(spark, incidents.schema, target_dir).groupBy(*PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def read_export(spark: SparkSession, incident_schema: T.StructType, target_dir: str) -> DataFrame:
    """Reads an export back with declared partition types, so a state code
    made of digits stays text.  Filters on state or year prune folders."""
    schema = T.StructType(
        [f for f in incident_schema.fields if f.name not in PARTITION_COLUMNS]
        + [T.StructField("state_id", T.StringType()), T.StructField("year", T.IntegerType())]
    )
    return spark.read.schema(schema).parquet(target_dir)
