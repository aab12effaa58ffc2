"""File sources and sinks: typed and inferred CSV scans, Parquet tables and
folder housekeeping through the cluster's Hadoop file system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# CSV that keeps every value as it is: NULL is an empty field and empty text a
# quoted one, spaces stay, and quoted text may span lines.
EXACT_CSV = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def csv_scan_typed(spark: SparkSession, path: str, schema: T.StructType, **options) -> DataFrame:
    """Headed CSV bound to a declared schema *by position*.  Fields that do
    not parse become NULL and the row stays (permissive mode)."""
    reader = spark.read.schema(schema).option("header", "true").option("mode", "PERMISSIVE")
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def csv_scan_exact(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed scan of files written with ``EXACT_CSV``.  Spark reads a quoted
    empty field as NULL too, unless it has another text for it, which is turned
    back here."""
    empty = "\u2400"
    rows = csv_scan_typed(spark, path, schema, **EXACT_CSV, emptyValue=empty)
    text = {f.name for f in schema.fields if f.dataType == T.StringType()}
    return rows.select(*[F.when(F.col(c) == empty, "").otherwise(F.col(c)).alias(c) if c in text else c for c in rows.columns])


def csv_scan_inferred(spark: SparkSession, path: str, **options) -> DataFrame:
    """Headed CSV whose column types the reader infers from the text.  The
    inference is an extra pass over the data, so production code declares
    schemas instead."""
    reader = spark.read.option("header", "true").option("inferSchema", "true")
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = file_system(spark, path)
    return bool(fs.exists(p))


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files below ``path``."""
    p, fs = file_system(spark, path)
    return fs.getContentSummary(p).getLength()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder this library created earlier in the same run."""
    p, fs = file_system(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a completed Parquet write sits at ``path``."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    """Writes Parquet, columns by name; ``overwrite`` replaces the contents."""
    w = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def json_records_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON records (one object per line).  Without a schema the reader
    infers one in an extra pass; field names match case-sensitively."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def register_views(spark: SparkSession, frames: dict[str, DataFrame]) -> list[str]:
    """Registers DataFrames as session temp views so SQL users can query them
    by name; a later call with the same name rebinds the view."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return sorted(frames)
