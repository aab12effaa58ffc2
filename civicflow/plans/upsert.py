"""The current-incidents table: weekly deliveries merged by id.

Each merge adds one small change set, ``<table_dir>/sets/<name>``, and then
publishes a manifest that lists the sets in use and the last applied delivery.
The first set holds one row per id; later ones hold the rows as delivered, which
are sorted out when sets are gathered or read, so a merge moves no row between
tasks.  Sets are never changed, so a run that stops before it publishes leaves
the table as it was.  Readers take per id the version with the latest ``loaded_at``.  Sets
are gathered in one (:func:`compact`) whenever the later ones have reached half
the size of the first; a caller with several merges at hand can leave that until
after the last (:func:`gather_changes`).  Applying a delivery twice, or deliveries in any grouping
of consecutive weeks, gives the same table.

The table can keep incident counts, see :func:`start_counting`.  A merge then
also adds what it changes in them, published by the same manifest.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.functions.text import strict_date
from civicflow.operators.counts import COUNTS_SCHEMA, added_up, count_all, count_moves
from civicflow.operators.incidents import latest_per_key
from civicflow.sources.files import folder_bytes, write_table
from civicflow.sources.versions import publish_manifest, read_manifest
from civicflow.tables import INCIDENT_STAGE_SCHEMA

# Stored rows keep the delivered date text next to the parsed date, so the
# table can stand in for the raw current incidents (date checks read text).
STORED_SCHEMA = T.StructType([*INCIDENT_STAGE_SCHEMA.fields, T.StructField("date_text", T.StringType())])

# Later change sets are gathered with the first once they reach this share of it.
COMPACT_SHARE = 0.5
# Later change sets of up to this size have few enough ids to compare the first set with.
FEW_BYTES = 4 << 20
# Bits that ids with several versions are marked in: 32 MB for each executor at most.
MARK_BITS = 1 << 28


def _latest(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["id"], [F.col("loaded_at").desc()])


def _newest(rows: DataFrame) -> DataFrame:
    """One row per id, for rows whose ids mostly occur once.  Only ids are
    exchanged to find those that occur again; each of them sets a bit by its
    hash, and only rows with their bit set are exchanged whole.  Ids that share
    a bit just move some rows more."""
    slot = F.pmod(F.xxhash64("id"), F.lit(MARK_BITS)) + 1
    bucket, position = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    again = rows.groupBy("id").count().filter("count > 1").select(bucket.alias("bucket"), position.alias("position"))
    # Dealt out before bits are set, as otherwise each task makes bits for all buckets.
    marks = again.repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("position").alias("bits"))
    joined = rows.withColumns({"bucket": bucket, "position": position}).join(F.broadcast(marks), "bucket", "left")
    byte = "cast(conv(hex(substring(bits, cast(position div 8 as int) + 1, 1)), 16, 10) as int)"
    marked = F.expr(f"coalesce(getbit({byte}, cast(position % 8 as int)) = 1, false)")
    return joined.filter(~marked).select(rows.columns).unionByName(_latest(joined.filter(marked).select(rows.columns)))


def _stored(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per id.  The first set, by far the largest once compacted, isn't
    shuffled while the changes are few; after that, only its ids are."""
    _, manifest = read_manifest(spark, table_dir)
    paths = [f"{table_dir.rstrip('/')}/sets/{name}" for name in manifest.get("sets", [])]
    if not paths:
        return spark.createDataFrame([], STORED_SCHEMA)
    first = spark.read.schema(STORED_SCHEMA).parquet(paths[0])
    if len(paths) == 1:
        return first
    changes = spark.read.schema(STORED_SCHEMA).parquet(*paths[1:])
    if sum(folder_bytes(spark, path) for path in paths[1:]) > FEW_BYTES:
        return _newest(first.unionByName(changes))
    changed = changes.select(F.col("id").alias("changed_id")).distinct()
    same = F.col("id").eqNullSafe(F.col("changed_id"))
    touched = first.join(changed, same, "left_semi").unionByName(changes)
    return first.join(changed, same, "left_anti").unionByName(_latest(touched))


def read_current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current incidents with typed columns (date parsed)."""
    return _stored(spark, table_dir).select(*[f.name for f in INCIDENT_STAGE_SCHEMA.fields])


def read_current_raw(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current incidents in the delivered layout (date as text), ready
    for every operator that takes current incidents, without the shuffle of
    picking the latest version per id."""
    cols = [F.col("date_text").alias("date") if f.name == "date" else F.col(f.name)
            for f in INCIDENT_STAGE_SCHEMA.fields]
    return _stored(spark, table_dir).select(*cols)


def last_applied(spark: SparkSession, table_dir: str) -> datetime | None:
    """Load time of the last applied delivery, or None."""
    applied = read_manifest(spark, table_dir)[1].get("last_loaded_at")
    return datetime.fromisoformat(applied) if applied else None


def _to_stored(rows: DataFrame) -> DataFrame:
    """Incident rows in the stored layout: typed, date text kept."""
    if dict(rows.dtypes).get("date") == "date":
        parsed, text = F.col("date"), F.date_format("date", "yyyy-MM-dd")
    else:
        parsed, text = strict_date("date"), F.col("date")
    cols = [
        parsed.alias("date") if f.name == "date" else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in INCIDENT_STAGE_SCHEMA.fields
    ]
    return rows.select(*cols, text.alias("date_text"))


def merge_changes(
    spark: SparkSession, changes: DataFrame, table_dir: str, applied: datetime | None = None, gather: bool = True
) -> None:
    """Adds incident rows (as delivered, or typed) to the table as one change
    set.  An older delivery never replaces a newer version.  ``applied`` is
    recorded as the last applied delivery.  Without ``gather``, sets are left as
    they are, for :func:`gather_changes` after the last of several merges."""
    number, manifest = read_manifest(spark, table_dir)
    name, table_dir = uuid.uuid4().hex, table_dir.rstrip("/")
    rows = _to_stored(changes)
    write_table(rows if manifest.get("sets") else _newest(rows), f"{table_dir}/sets/{name}")
    if "counts" in manifest:
        added = spark.read.schema(STORED_SCHEMA).parquet(f"{table_dir}/sets/{name}")
        if manifest.get("sets"):
            replaced = _stored(spark, table_dir).join(added.select("id"), "id", "left_semi")
            moves = count_moves(replaced, _latest(added))
        else:
            moves = count_all(added)
        moves.write.parquet(f"{table_dir}/counts/{name}")
        manifest["counts"] = [*manifest["counts"], name]
    manifest["sets"] = [*manifest.get("sets", []), name]
    if applied is not None:
        manifest["last_loaded_at"] = applied.isoformat()
    publish_manifest(spark, table_dir, number, manifest)
    if gather:
        gather_changes(spark, table_dir)


def gather_changes(spark: SparkSession, table_dir: str) -> None:
    """Gathers the change sets if the later ones have become large."""
    sets = read_manifest(spark, table_dir)[1].get("sets", [])
    sizes = [folder_bytes(spark, f"{table_dir.rstrip('/')}/sets/{name}") for name in sets]
    if sum(sizes[1:]) > COMPACT_SHARE * sum(sizes[:1]):
        compact(spark, table_dir)


def compact(spark: SparkSession, table_dir: str) -> None:
    """Gathers all change sets in one, and those of the counts too.  The old
    sets stay on disk for readers of earlier versions."""
    number, manifest = read_manifest(spark, table_dir)
    if len(manifest.get("sets", [])) < 2:
        return
    name, table_dir = uuid.uuid4().hex, table_dir.rstrip("/")
    write_table(_stored(spark, table_dir), f"{table_dir}/sets/{name}")
    manifest["sets"] = [name]
    if "counts" in manifest:
        read_counts(spark, table_dir).write.parquet(f"{table_dir}/counts/{name}")
        manifest["counts"] = [name]
    publish_manifest(spark, table_dir, number, manifest)


def keeps_counts(spark: SparkSession, table_dir: str) -> bool:
    return "counts" in read_manifest(spark, table_dir)[1]


def start_counting(spark: SparkSession, table_dir: str) -> None:
    """Counts the table's incidents once; from then on every merge keeps the
    counts up to date.  Does nothing if they are kept already."""
    number, manifest = read_manifest(spark, table_dir)
    if "counts" not in manifest:
        name = uuid.uuid4().hex
        count_all(_stored(spark, table_dir)).write.parquet(f"{table_dir.rstrip('/')}/counts/{name}")
        publish_manifest(spark, table_dir, number, manifest | {"counts": [name]})


def read_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The kept counts per state, county, city and race."""
    sets = read_manifest(spark, table_dir)[1]["counts"]
    paths = [f"{table_dir.rstrip('/')}/counts/{name}" for name in sets]
    return added_up(spark.read.schema(COUNTS_SCHEMA).parquet(*paths))


def state_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current incidents per delivered state."""
    return _stored(spark, table_dir).groupBy("state").agg(F.count(F.lit(1)).alias("incidents"))


def apply_deliveries(
    spark: SparkSession, raw: DataFrame, table_dir: str, weeks_per_step: int | None = None
) -> DataFrame:
    """Applies every delivery newer than the recorded progress, oldest
    first, ``weeks_per_step`` deliveries per merge (all pending at once when
    None).  Rows and progress are published together, so a restart resumes
    after the last recorded delivery; replaying one is harmless."""
    done = last_applied(spark, table_dir)
    pending = raw if done is None else raw.filter(F.col("loaded_at") > F.lit(done))
    if weeks_per_step is None:
        top = pending.agg(F.max("loaded_at")).first()[0]
        if top is not None:
            merge_changes(spark, pending, table_dir, top)
    else:
        loads = [r[0] for r in pending.select("loaded_at").distinct().orderBy("loaded_at").collect()]
        for i in range(0, len(loads), weeks_per_step):
            step = loads[i : i + weeks_per_step]
            merge_changes(spark, pending.filter(F.col("loaded_at").isin(step)), table_dir, step[-1])
    return read_current_table(spark, table_dir)
