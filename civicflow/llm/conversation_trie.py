"""The prefix trie of a set of conversations, by peeling off last turns.

A node stands for a distinct sequence of first turns.  The conversations that
reach deepest come first: equal ones are merged, their last turn is taken off,
and what is left meets the conversations that end one turn earlier.  Each such
round finds the nodes of one depth and adds up what lies below them.

Only turns that different conversations share need a round.  Below those, a
conversation runs alone (with its exact copies), however long it is, and its
nodes are known at once.  A turn's text is read once; from then on a sequence is
a hash of 128 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.session import run_dir

KEY, PARENT = ("k1", "k2"), ("p1", "p2")
SUMS = ("n_convs", "n_children", "n_leaves", "saved_bytes")
# Conversation ids that one piece of a node's list of ids may span.
PIECE_IDS = 1 << 16


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The first parts of each conversation, from the empty one to all of it:
    ``conv_id, depth``, the sequence's hash (``k1, k2``) and its parent's
    (``p1, p2``), the ``bytes`` of its last turn's text and of the turns still
    ``to_come``, and whether it is the ``last``."""
    # Rows equal in all of these columns may take each other's places.
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    texts = turns.select("conv_id", "turn", text_or_empty("role").alias("role"), text_or_empty("text").alias("text"))
    numbered = texts.filter("conv_id is not null").withColumn("depth", F.row_number().over(order))
    hashed = numbered.select(
        "conv_id",
        "depth",
        F.xxhash64("depth", "role", "text").alias("k1"),
        F.xxhash64("text", F.lit("second"), "role", "depth").alias("k2"),
        F.octet_length("text").cast("bigint").alias("bytes"),
    )
    zero = F.lit(0).cast("bigint")
    roots = conversations.select("conv_id").filter("conv_id is not null").distinct()
    roots = roots.select("conv_id", F.lit(0).alias("depth"), *(zero.alias(c) for c in (*KEY, "bytes")))
    whole, so_far = Window.partitionBy("conv_id"), Window.partitionBy("conv_id").orderBy("depth")
    keyed = hashed.unionByName(roots).select(
        "conv_id",
        "depth",
        *(F.bit_xor(k).over(so_far).alias(k) for k in KEY),
        "bytes",
        (F.sum("bytes").over(whole) - F.sum("bytes").over(so_far)).alias("to_come"),
        F.lead("depth").over(so_far).isNull().alias("last"),
    )
    return keyed.withColumns({p: F.lag(k).over(so_far) for p, k in zip(PARENT, KEY)})


def joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, comma-joined, from pieces in order.  Only
    one piece is held at a time, so a node's list may be of any length."""
    node, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"k1": [node[0]], "k2": [node[1]], "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        for k1, k2, ids in zip(*(batch.column(c).to_pylist() for c in (*KEY, "ids"))):
            if (k1, k2) == node:
                digest.update(b",")
            else:
                if node:
                    yield done()
                node, digest = (k1, k2), hashlib.sha256()
            digest.update(ids.encode())
    if node:
        yield done()


def ends(parts: DataFrame) -> DataFrame:
    """``k1, k2, ends_sha256`` of the nodes where conversations end."""
    piece = F.floor(F.col("conv_id") / PIECE_IDS).alias("piece")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    pieces = parts.filter("last").groupBy(*KEY, piece).agg(ids.alias("ids"))
    ordered = pieces.repartition(*KEY).sortWithinPartitions(*KEY, "piece")
    return ordered.select(*KEY, "ids").mapInArrow(joined_ids, "k1 bigint, k2 bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns of the conversations.

    ``turns`` has ``conv_id``, ``turn`` (an order; nulls come first), ``role``
    and ``text``; other columns are not read.  ``conversations`` lists the
    ``conv_id`` of conversations that may have no turns.  A node has the smallest
    ``conv_id`` of those that start with it, its ``depth``, the ``conv_id`` of
    its parent, the number of conversations (``n_convs``), ``n_children``, and
    the leaves below it (``n_leaves``).  ``saved_bytes`` is the text that needs
    no second reading if each node is read once, over the node and all below it.
    ``ends_sha256`` digests the ids of the conversations that end at the node.

    A null role or text is an empty one.  Repeated rows are turns of their own.
    Turns without a ``conv_id`` are left out.  No conversations give no nodes.
    """
    spark = turns.sparkSession
    folder = run_dir(spark, "trie")

    def saved(name: str, frame: DataFrame) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    long = lambda column: column.cast("bigint")
    parts = saved("parts", sequences(turns, turns if conversations is None else conversations))
    # Exact copies count as one conversation from here on.
    copies = parts.filter("last").groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
    single = saved("single", parts.join(copies.select("conv_id", "n_convs"), "conv_id"))
    shared = single.groupBy(*KEY).agg(F.min("conv_id").alias("first"), F.max("conv_id").alias("other")).filter("first < other")
    marked = saved("marked", single.join(shared.select(*KEY, F.lit(True).alias("shared")), [*KEY], "left"))

    goes_on = long(F.when(F.col("last"), 0).otherwise(1))
    alone = marked.filter("shared is null").select(
        "conv_id", "depth", *KEY, *PARENT, "n_convs", goes_on.alias("n_children"), long(F.lit(1)).alias("n_leaves"),
        ((F.col("n_convs") - 1) * (F.col("bytes") + F.col("to_come"))).alias("saved_bytes"),
    )
    # The shared first parts of each conversation, deepest first.  If it goes on
    # below them, it does so alone: one child, one leaf and its copies' text.
    path = F.sort_array(F.collect_list(F.struct("depth", *KEY, "bytes", "to_come", "last")), asc=False)
    paths = marked.filter("shared").groupBy("conv_id", "n_convs").agg(path.alias("path"))
    first = F.col("path")[0]
    goes_on = long(F.when(first["last"], 0).otherwise(1))
    arrivals = saved("arrivals", paths.select(
        first["depth"].alias("depth"), "conv_id", "path", "n_convs", goes_on.alias("n_children"), goes_on.alias("n_leaves"),
        ((F.col("n_convs") - 1) * first["to_come"]).alias("saved_bytes"),
    ))
    deepest = arrivals.agg(F.max("depth")).first()[0]
    nodes = [alone]
    for depth in range(-1 if deepest is None else deepest, -1, -1):
        level = arrivals.filter(F.col("depth") == depth).drop("depth")
        if depth < deepest:
            stripped = F.slice("path", F.lit(2), F.size("path") - 1)
            level = level.unionByName(below.select("conv_id", stripped.alias("path"), "n_convs", long(F.lit(1)).alias("n_children"), "n_leaves", "saved_bytes"))
        merged = level.groupBy(*(first[k].alias(k) for k in KEY)).agg(
            F.min("conv_id").alias("conv_id"), F.first("path").alias("path"), *(F.sum(c).alias(c) for c in SUMS)
        )
        below = saved(f"nodes-{depth}", merged.select(
            "conv_id",
            F.lit(depth).alias("depth"),
            *KEY,
            *(F.get("path", F.lit(1))[k].alias(p) for p, k in zip(PARENT, KEY)),
            "path",
            "n_convs",
            "n_children",
            F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
            (F.col("saved_bytes") + (F.col("n_convs") - 1) * first["bytes"]).alias("saved_bytes"),
        ))
        nodes.append(below.drop("path"))

    every = reduce(DataFrame.unionByName, nodes)
    parents = every.select(F.col("conv_id").alias("parent_conv_id"), *(F.col(k).alias(p) for p, k in zip(PARENT, KEY)))
    return every.join(parents, [*PARENT], "left").join(ends(parts), [*KEY], "left").select(
        "conv_id", "depth", "parent_conv_id", *SUMS, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )
