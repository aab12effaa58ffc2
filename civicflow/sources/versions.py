"""Versions of a table kept as small manifest files.

A table's data folders are written once and never changed.  A manifest names
the folders that make up one version; publishing it is a single rename, so a
reader sees the old version or the new one, also when a run stops midway.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from civicflow.sources.files import file_system


def read_manifest(spark: SparkSession, table_dir: str) -> tuple[int, dict]:
    """Number and contents of the newest version; ``0, {}`` without any."""
    folder, fs = file_system(spark, f"{table_dir.rstrip('/')}/versions")
    if not fs.exists(folder):
        return 0, {}
    paths = {f.getPath().getName(): f.getPath() for f in fs.listStatus(folder)}
    numbers = [name for name in paths if name.isdigit()]
    if not numbers:
        return 0, {}
    newest = max(numbers, key=int)
    stream = fs.open(paths[newest])
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return int(newest), json.loads(text)


def publish_manifest(spark: SparkSession, table_dir: str, after: int, contents: dict) -> None:
    """Publishes ``contents`` as the version that follows number ``after``.
    Fails if another writer has published that version meanwhile."""
    folder = f"{table_dir.rstrip('/')}/versions"
    draft, fs = file_system(spark, f"{folder}/draft-{uuid.uuid4().hex[:12]}")
    final, _ = file_system(spark, f"{folder}/{after + 1:010d}")
    stream = fs.create(draft)
    stream.write(bytearray(json.dumps(contents), "utf-8"))
    stream.close()
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"another run has published version {after + 1} of {table_dir}")
