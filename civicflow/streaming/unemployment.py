"""Streaming refresh of the production unemployment table.

Landed API responses arrive as files.  Each micro-batch keeps, per state,
the newest good response (status 200, JSON object body) and rebuilds the
conformed county rows from those.  Both are written to a new folder and
published together by a manifest, so a stopped batch leaves the table as it
was.  They are bounded by the number of states, so they are written whole.
Failed responses change nothing, and replaying a batch is harmless.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.operators.conform import conform_unemployment
from civicflow.operators.incidents import latest_per_key
from civicflow.sources.unemployment import good_responses, parsed_county_list, state_code_keys
from civicflow.sources.versions import publish_manifest, read_manifest
from civicflow.tables import RESPONSE_SCHEMA, UNEMPLOYMENT_API_FIELDS, UNEMPLOYMENT_STAGE_COLUMNS

TABLE_SCHEMA = T.StructType(
    [
        T.StructField("state_id", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("area_type", T.StringType()),
        T.StructField("unemployment_count", T.IntegerType()),
        T.StructField("unemployment_rate", T.DoubleType()),
    ]
)


def _newest_first():
    return [F.col("fetched_at").desc(), F.col("response_id").desc()]


def _staged_rows(latest: DataFrame) -> DataFrame:
    recs = latest.select(F.col("state_code").alias("state_id"), F.explode(parsed_county_list()).alias("rec"))
    return recs.select(
        *[F.col("rec").getField(s).alias(d) for s, d in zip(UNEMPLOYMENT_API_FIELDS, UNEMPLOYMENT_STAGE_COLUMNS)],
        "state_id",
    )


def merge_responses(spark: SparkSession, batch: DataFrame, keys: DataFrame, table_dir: str) -> None:
    table_dir = table_dir.rstrip("/")
    number, manifest = read_manifest(spark, table_dir)
    responses = good_responses(batch).join(keys, "state_code", "left_semi").select(RESPONSE_SCHEMA.names)
    if manifest:
        old = spark.read.schema(RESPONSE_SCHEMA).parquet(f"{table_dir}/runs/{manifest['run']}/responses")
        responses = responses.unionByName(old)
    run = uuid.uuid4().hex
    latest_per_key(responses, ["state_code"], _newest_first()).write.parquet(f"{table_dir}/runs/{run}/responses")
    latest = spark.read.schema(RESPONSE_SCHEMA).parquet(f"{table_dir}/runs/{run}/responses")
    conform_unemployment(_staged_rows(latest)).write.parquet(f"{table_dir}/runs/{run}/rows")
    publish_manifest(spark, table_dir, number, {"run": run})


def read_unemployment_table(spark: SparkSession, table_dir: str) -> DataFrame:
    _, manifest = read_manifest(spark, table_dir)
    if not manifest:
        return spark.createDataFrame([], TABLE_SCHEMA)
    return spark.read.schema(TABLE_SCHEMA).parquet(f"{table_dir.rstrip('/')}/runs/{manifest['run']}/rows")


def unemployment_stream_latest(
    spark: SparkSession,
    landing_dir: str,
    state_codes: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consumes the landed responses available now and returns the
    production unemployment table they leave behind."""
    keys = state_code_keys(state_codes)
    reader = spark.readStream.schema(RESPONSE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(landing_dir)
        .writeStream.foreachBatch(lambda b, i: merge_responses(spark, b, keys, table_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_unemployment_table(spark, table_dir)
