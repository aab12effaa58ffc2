"""Shards of near equal size in key order, by histogram sort.

The boundaries between shards are searched before any row moves.  Each round
counts the exact bytes below a few thousand candidate keys and keeps, for each
boundary, the interval between the two candidates around its target.  When
all boundaries are settled, the rows are exchanged once and written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROUND_BITS = 12


def splitters(sizes: DataFrame, column: str, targets: list[int], tolerance: int) -> list[tuple[int, int]]:
    """For each target, the smallest key ``k`` found with about ``target``
    bytes below it, and the exact bytes below ``k``.

    ``sizes`` has a bigint ``column`` and ``bytes``.  The result is within
    ``tolerance`` of the target, unless a single key spans the tolerance; then
    ``k`` is that key.  Candidates are keys with their low bits zero; a round
    adds twelve bits, and only rows in unsettled intervals are counted.
    """
    low, high = sizes.agg(F.min(column), F.max(column)).first()
    if low is None:
        return [(0, 0)] * len(targets)
    shift = max(0, ((high ^ low).bit_length() if (high < 0) == (low < 0) else 64) - ROUND_BITS)
    shift = min(shift, 63)
    found: dict[int, tuple[int, int]] = {}
    active = {None: (0, list(targets))}
    upper = None
    while active:
        rows = sizes if upper is None else sizes.filter(F.shiftright(column, upper).isin(list(active)))
        above = F.lit(None).cast("long") if upper is None else F.shiftright(column, upper)
        counted = rows.groupBy(above.alias("above"), F.shiftright(column, shift).alias("bin")).agg(F.sum("bytes").alias("bytes"))
        bins: dict[int | None, list[tuple[int, int]]] = {}
        for r in counted.collect():  # at most 4096 bins for each open boundary
            bins.setdefault(r["above"], []).append((r["bin"], int(r["bytes"])))
        unsettled = {}
        for name, (below, wanted) in active.items():
            for bin_, size in sorted(bins[name]):
                for target in [t for t in wanted if below <= t < below + size]:
                    if target - below <= tolerance or shift == 0:
                        found[target] = (bin_ << shift, below)
                    elif below + size - target <= tolerance:
                        found[target] = ((bin_ + 1) << shift, below + size)
                    else:
                        unsettled.setdefault(bin_, (below, []))[1].append(target)
                below += size
        active, upper, shift = unsettled, shift, max(0, shift - ROUND_BITS)
    return [found[t] for t in targets]


def write_shards(docs: DataFrame, folder: str, shards: int = 8, key: str = "doc_id", text: str = "text", tolerance: float = 0.001) -> DataFrame:
    """Writes ``docs`` in key order as ``shards`` Parquet folders of near equal
    bytes; returns the written rows with ``shard``, ``size`` and ``slot``.

    The size of a row is the UTF-8 bytes of its text plus one; a null text has
    none.  A boundary misses its exact target by at most ``tolerance`` of a
    shard, or one row.  Rows with a null key come first.  A key that is itself
    larger than the tolerance is cut between its texts, in order of their
    hashes; rows equal in key and text stay together.  ``slot`` counts the
    rows of a shard from 0 in key order.  Input columns named like added ones
    are replaced; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.drop("shard", "size", "slot", "order_key", "order_tie", "place").withColumns(
        {
            "size": F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1,
            "order_key": F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))),
            "order_tie": F.xxhash64(text),
        }
    )
    # One row per distinct key and text hash is all that the search reads.
    rows.groupBy("order_key", "order_tie").agg(F.sum("size").alias("bytes")).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    total = int(sizes.agg(F.sum("bytes")).first()[0] or 0)
    slack = int(total / shards * tolerance)
    targets = [total * i // shards for i in range(1, shards)]
    cuts = []
    for target, (cut, below) in zip(targets, splitters(sizes, "order_key", targets, slack)):
        tie = -(1 << 63)
        if target - below > slack:
            own = sizes.filter(F.col("order_key") == cut)
            tie = splitters(own, "order_tie", [target - below], slack)[0][0]
        cuts.append(F.struct(F.lit(cut).cast("long").alias("order_key"), F.lit(tie).cast("long").alias("order_tie")))
    place = F.struct("order_key", "order_tie")
    shard = F.size(F.filter(F.array(*cuts), lambda cut: cut <= place)) if cuts else F.lit(0)
    order = ["shard", "order_key", "order_tie"]
    (
        rows.withColumn("shard", shard)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .drop("order_key", "order_tie")
        .withColumn("place", F.monotonically_increasing_id())
        .write.partitionBy("shard")
        .parquet(f"{folder}/shards")
    )
    written = spark.read.schema(f"{rows.drop('order_key', 'order_tie')._jdf.schema().toDDL()}, place bigint, shard int").parquet(f"{folder}/shards")
    # A task's rows of a shard are consecutive, so one offset for each is enough.
    task = F.shiftright("place", 33)
    runs = written.groupBy("shard", task.alias("task")).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("shard", "task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("offset"))
    numbered = written.withColumn("task", task).join(runs, ["shard", "task"])
    return numbered.withColumn("slot", F.col("place") + F.col("offset")).drop("task", "place", "offset")
