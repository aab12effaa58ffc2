"""Streaming jobs over the incident feed.

The feed lands as Parquet files in a folder, one or more per weekly
delivery.  Progress lives in a streaming checkpoint; the sinks are
idempotent per micro-batch, so a restart from the checkpoint replays at most
the last batch with no effect on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.functions.text import strict_date, utc_date
from civicflow.operators.incidents import latest_per_key
from civicflow.plans.upsert import gather_changes, keeps_counts, merge_changes, read_counts, read_current_table, start_counting
from civicflow.sources.files import path_exists


def feed_stream(
    spark: SparkSession, landing_dir: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def run_current_upsert_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Consumes every landed delivery available now, merging each
    micro-batch by id into the current-incidents table.  Call again to resume from the checkpoint.

    Change sets are gathered once all micro-batches are merged, so a backlog is
    rewritten once and not again with every few of them.  Only a table that keeps
    counts is gathered in between, as each merge reads it."""
    cols = [f.name for f in schema.fields]
    options = {} if keeps_counts(spark, table_dir) else {"gather": False}

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_changes(spark, batch.select(*cols), table_dir, **options)

    query = (
        feed_stream(spark, landing_dir, schema, max_files_per_trigger)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    gather_changes(spark, table_dir)


def incidents_stream_upsert(spark: SparkSession, landing_dir: str, schema: T.StructType, table_dir: str,
                            checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The current-incidents table after consuming the landed feed."""
    run_current_upsert_stream(spark, landing_dir, schema, table_dir, checkpoint_dir, max_files_per_trigger)
    return read_current_table(spark, table_dir)


def incidents_stream_state_counts(spark: SparkSession, landing_dir: str, schema: T.StructType, table_dir: str,
                                  checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Current incidents per delivered state after the landed feed.  Each
    trigger adds to the table's counts what it changed in them, so they are
    right after every trigger."""
    start_counting(spark, table_dir)
    run_current_upsert_stream(spark, landing_dir, schema, table_dir, checkpoint_dir, max_files_per_trigger)
    return counts_by_state(read_counts(spark, table_dir))


def counts_by_state(counts: DataFrame) -> DataFrame:
    by_state = counts.groupBy(F.col("state_id").alias("state")).agg(F.sum("incidents").alias("incidents"))
    return by_state.filter("incidents != 0")


WEEKLY_SCHEMA = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("incidents", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


STREAM_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Several times faster than the default on a local disk, where that starts processes for each file.
    "spark.sql.streaming.checkpointFileManagerClass":
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
}
PLAIN_COMMIT = {
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def weekly_counts_query(feed: DataFrame, delay: str = "28 days") -> DataFrame:
    """Streaming weekly incident counts per state by incident date.

    Only first versions count (``dropDuplicates`` on id keeps the first
    delivery of each incident, before rows without a valid date drop).  Event time is the UTC midnight of the
    valid incident date; weeks are tumbling seven-day windows starting on
    Monday.  The watermark trails the latest event seen in earlier triggers
    by ``delay``; rows whose week ended on or before it are dropped.
    """
    event = F.timestamp_seconds(F.unix_date(strict_date("date")).cast("bigint") * F.lit(86400))
    return (
        feed.select("id", "state", event.alias("event_time"))
        .dropDuplicates(["id"])
        .filter(F.col("event_time").isNotNull())
        .withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "7 days", "7 days", "4 days").alias("w"), "state")
        .agg(F.count(F.lit(1)).alias("incidents"))
        .select("state", utc_date(F.col("w.start")).alias("week_start"), "incidents")
    )


def run_weekly_counts_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    result_dir: str,
    checkpoint_dir: str,
    delay: str = "28 days",
    state_partitions: int = 1,
) -> None:
    """Runs the watermarked weekly counts, one trigger per landed file
    (deliveries are landed one file each, oldest first).  Each trigger's
    updated counts are written under its batch id, replacing any earlier
    attempt of the same batch.

    The session of the stream has settings of its own.  With one stateful step
    allowed at a time, Spark drops late rows by the watermark of all earlier
    deliveries; otherwise the latest one would not count yet.  Batches without
    data, which would only clear old state sooner, are left out.  The ids seen
    are kept in RocksDB, so a trigger costs what its delivery holds, however
    many came before.  ``state_partitions`` sizes the state store and is fixed
    at the first run of a checkpoint; with one
    partition, deliveries aren't exchanged by id.
    """
    session = spark.newSession()
    for name, value in STREAM_CONF.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    feed = feed_stream(session, landing_dir, schema, max_files_per_trigger=1)
    if state_partitions == 1:
        feed = feed.coalesce(1)

    def sink(batch: DataFrame, batch_id: int) -> None:
        # A replay overwrites the folder, so it needs no rename or marker of its own.
        writer = batch.coalesce(1).write.mode("overwrite").options(**PLAIN_COMMIT)
        writer.parquet(f"{result_dir.rstrip('/')}/batch_id={batch_id}")

    query = (
        weekly_counts_query(feed, delay)
        .writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def weekly_counts_result(spark: SparkSession, result_dir: str) -> DataFrame:
    """Final weekly counts: per (state, week) the value of the latest batch
    that updated it."""
    if not path_exists(spark, result_dir):
        return spark.createDataFrame([], WEEKLY_SCHEMA).drop("batch_id")
    updates = spark.read.schema(WEEKLY_SCHEMA).parquet(result_dir)
    return latest_per_key(updates, ["state", "week_start"], [F.col("batch_id").desc()]).drop("batch_id")
