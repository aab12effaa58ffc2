"""Near-duplicate documents by weighted Jaccard similarity of word shingles.

A document is a multiset of runs of five words.  BagMinHash turns it into a
signature of registers such that two documents agree in a register with the
probability of their weighted Jaccard similarity.  Each shingle has a Poisson
process of points over time and weight, the same in every document; points
below the shingle's weight count, and a register keeps its earliest one.  The
weight axis is cut into cells that double in height, so a weight of ``w``
costs a few processes and not ``w``, and a process ends as soon as its next
point is later than every register's.

Documents that agree in all registers of a band are candidates.  Their
multisets are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.blocks import Slice, add_text_columns, byte_table, find_words, hash_ranges, mix, text_slices, windows
from civicflow.operators.graph import connected_components
from civicflow.session import run_dir

WORD_BYTES = byte_table((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 6
# Shingles and their hashes take about twenty times the room of their text.
SLICE_BYTES = 512 << 10
PARITY_WORDS = 16
CENTRES = 4


def shingles(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text as ``text, hash, count``, ordered by
    text and hash, and the number of words per text.  A text of fewer than
    five words is one shingle."""
    words = find_words(part.data, part.offsets, WORD_BYTES)
    hashes = hash_ranges(part.data, words.starts, words.ends)
    owners, n_words = words.owners(), np.diff(words.bounds)
    keys = windows(hashes, SHINGLE_WORDS)
    inside = owners[: len(keys)] == owners[SHINGLE_WORDS - 1 :][: len(keys)]
    texts, keys = [owners[: len(keys)][inside]], [keys[inside]]
    for n in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(n_words == n)
        if len(short):
            texts.append(short)
            keys.append(windows(hashes, n)[words.bounds[short]])
    texts, keys = np.concatenate(texts), np.concatenate(keys)
    order = np.lexsort((keys, texts))
    texts, keys = texts[order], keys[order]
    first = np.ones(len(keys), bool)
    first[1:] = (texts[1:] != texts[:-1]) | (keys[1:] != keys[:-1])
    at = np.flatnonzero(first)
    return texts[at], keys[at], np.diff(np.append(at, len(keys))), n_words


def bag_minhash(texts: np.ndarray, keys: np.ndarray, counts: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """Signatures of ``size`` registers; infinite for texts without shingles."""
    registers = np.full((n_texts, size), np.inf)
    flat = registers.reshape(-1)
    # Cell 0 is the weight from 0 to 1, cell k that from 2^(k-1) to 2^k.
    top = np.ceil(np.log2(counts)).astype(np.int64)
    which = np.repeat(np.arange(len(keys)), top + 1)
    cell = np.arange(len(which)) - np.repeat(np.cumsum(top + 1) - top - 1, top + 1)
    low = np.where(cell, 2.0 ** (cell - 1), 0.0)
    height = np.where(cell, low, 1.0)
    text, weight, time = texts[which], counts[which], np.zeros(len(which))
    state = mix(keys[which] ^ mix(cell.astype(np.uint64) + np.uint64(1)))
    while len(state):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log1p(-(state >> np.uint64(11)).astype(np.float64) * 2.0**-53) / height
        place = mix(state ^ np.uint64(0xD1B54A32D192ED03))
        counted = low + height * (place >> np.uint64(32)).astype(np.float64) * 2.0**-32 < weight
        slot = text * size + ((place & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64)
        np.minimum.at(flat, slot[counted], time[counted])
        on = time < registers.max(axis=1)[text]
        text, weight, time, state, low, height = (x[on] for x in (text, weight, time, state, low, height))
    return registers


def band_keys(registers: np.ndarray, bands: int) -> np.ndarray:
    """A hash per band; single precision hides last-bit differences between
    the processors' logarithms."""
    bits = registers.astype(np.float32).view(np.uint32).astype(np.uint64).reshape(len(registers), bands, -1)
    key = np.arange(bands, dtype=np.uint64)[None, :]
    for j in range(bits.shape[2]):
        key = mix(key * np.uint64(31) + bits[:, :, j] + np.uint64(1))
    return key.view(np.int64)


def fingerprints(keys: np.ndarray, counts: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One string per text that is equal for equal shingles; null without any."""
    counted = mix(keys ^ mix(counts.astype(np.uint64)))
    parts = [counted[a:b] for a, b in zip(bounds, bounds[1:])]
    halves = [(int(mix(x).sum()), int(mix(x ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum())) for x in parts]
    return pa.array([f"{a:016x}{b:016x}" if len(x) else None for (a, b), x in zip(halves, parts)], pa.string())


def parities(texts: np.ndarray, keys: np.ndarray, counts: np.ndarray, n_texts: int) -> pa.Array:
    """1024 bits per text.  Each shingle, and each repetition of it, turns one
    bit over, so two texts differ in no more bits than they do in shingles."""
    which = np.repeat(np.arange(len(keys)), counts)
    repetition = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
    bit = mix(keys[which] + repetition.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) & np.uint64(64 * PARITY_WORDS - 1)
    words = np.zeros(n_texts * PARITY_WORDS, np.uint64)
    np.bitwise_xor.at(words, texts[which] * PARITY_WORDS + (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    ends = np.arange(0, len(words) + 1, PARITY_WORDS, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(words.view(np.int64)))


def signatures(docs: DataFrame, key: str, text: str, bands: int, rows: int) -> DataFrame:
    """``id``, the fingerprint of the text's words, the number of its shingles,
    their parities and the band hashes, which are null for a text without words."""

    def setup():
        def measure(part: Slice) -> dict:
            texts, keys, counts, n_words = shingles(part)
            made = band_keys(bag_minhash(texts, keys, counts, len(part), bands * rows), bands)
            ends = pa.array(np.arange(0, made.size + 1, bands, dtype=np.int32))
            return {
                "print": fingerprints(keys, counts, np.searchsorted(texts, np.arange(len(part) + 1))),
                "weight": pa.array(np.bincount(texts, counts, len(part)).astype(np.int64)),
                "bits": parities(texts, keys, counts, len(part)),
                "bands": pa.ListArray.from_arrays(ends, pa.array(made.reshape(-1)), mask=pa.array(n_words == 0)),
            }

        return measure

    rows_ = docs.select(F.col(key).cast("long").alias("id"), F.lower(text).alias("text"))
    added = "print string, weight bigint, bits array<bigint>, bands array<bigint>"
    return add_text_columns(rows_, "text", added, setup, drop=("text",), slice_bytes=SLICE_BYTES)


def lone_weights(texts: DataFrame) -> DataFrame:
    """``print, lone``: how many shingles of a text no other text has.  Texts
    with equal shingles count as one; those without lone shingles are left out."""

    def setup():
        def measure(part: Slice) -> dict:
            found, keys, counts, _ = shingles(part)
            bounds = np.searchsorted(found, np.arange(len(part) + 1))
            ends = pa.array(bounds.astype(np.int32))
            return {
                "print": fingerprints(keys, counts, bounds),
                "keys": pa.ListArray.from_arrays(ends, pa.array(keys.view(np.int64))),
                "counts": pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int64))),
            }

        return measure

    measured = add_text_columns(texts, "text", "print string, keys array<bigint>, counts array<bigint>", setup, drop=("text",), slice_bytes=SLICE_BYTES)
    each = measured.select("print", F.explode(F.arrays_zip("keys", "counts")).alias("s"))
    owners = each.groupBy("s.keys").agg(F.min("print").alias("print"), F.max("print").alias("other"), F.min("s.counts").alias("n"))
    return owners.filter("print = other").groupBy("print").agg(F.sum("n").alias("lone"))


def overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weighted Jaccard similarity of the texts ``a`` and ``b`` of each pair."""
    for batch in batches:
        for left in text_slices(batch, "a"):
            for right in text_slices(left.batch, "b"):
                ours = next(text_slices(right.batch, "a", 1 << 62))
                (t1, k1, c1, _), (t2, k2, c2, _) = shingles(ours), shingles(right)
                texts, keys, counts = np.concatenate([t1, t2]), np.concatenate([k1, k2]), np.concatenate([c1, c2])
                order = np.lexsort((keys, texts))
                texts, keys, counts = texts[order], keys[order], counts[order]
                both = np.flatnonzero((texts[1:] == texts[:-1]) & (keys[1:] == keys[:-1]))
                shared = np.bincount(texts[both], np.minimum(counts[both], counts[both + 1]), len(right))
                total = np.bincount(texts, counts, len(right)) - shared
                pairs = [right.batch.column(c) for c in ("src", "dst")]
                yield pa.RecordBatch.from_arrays([*pairs, pa.array(shared / np.maximum(total, 1))], ["src", "dst", "similarity"])


def near_duplicate_classes(
    docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """``doc_id``, ``class_id`` (the smallest id of the class) and
    ``class_size`` per row of ``docs``.

    A class is a connected group of documents whose links have at least the
    given weighted Jaccard similarity; letter case and punctuation don't
    count.  A pair at the limit of 0.8 shares a band with probability 0.9995.

    Documents with equal shingles are joined before anything else, so large
    groups of copies cost one row.  In each bucket of a band, all members are
    compared with one of them, then with the four that have the fewest shingles
    of their own, which joins most near copies.  At last the members outside the
    bucket's largest class are compared with those of all other classes.
    Shingles that no other text has, and a text's 1024 parities, bound the
    similarity from above.  Pairs that can't reach the limit by these bounds are
    never made, and no link between classes is lost.  Texts without words are alone in their class.  Rows that share an id
    are one document; a null id has a null class.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near-duplicates")
    signatures(docs, key, text, bands, rows).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    groups = signed.filter("print is not null and id is not null").groupBy("print").agg(F.min("id").alias("node"), *(F.first(c).alias(c) for c in ("weight", "bits", "bands")))
    groups.select("node", F.explode("bands").alias("bucket")).write.parquet(f"{folder}/buckets")
    members = spark.read.parquet(f"{folder}/buckets")
    shared = members.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last")).filter("first < last").drop("last")
    members.join(shared, "bucket").write.parquet(f"{folder}/shared")
    members = spark.read.parquet(f"{folder}/shared")

    texts = docs.select(F.col(key).cast("long").alias("id"), F.lower(text).alias("text"))

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        found = (
            pairs.join(texts.select(F.col("id").alias("src"), F.col("text").alias("a")), "src")
            .join(texts.select(F.col("id").alias("dst"), F.col("text").alias("b")), "dst")
            .select("src", "dst", "a", "b")
            .mapInArrow(overlaps, "src bigint, dst bigint, similarity double")
        )
        found.filter(F.col("similarity") >= similarity).select("src", "dst").write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def components(links: DataFrame) -> DataFrame:
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
        return connected_components(both.select(F.col("src").alias("id")), both)

    def joined(labels: DataFrame, links: DataFrame) -> DataFrame:
        """Labels after the links between classes have joined them."""
        ends = links
        for end in ("src", "dst"):
            known = labels.select(F.col("id").alias(end), F.col("label").alias("class"))
            ends = ends.join(known, end, "left").withColumn(end, F.coalesce("class", end)).drop("class")
        roots = components(ends.select("src", "dst").filter("src != dst").distinct())
        every = labels.unionByName(roots.select("id", F.col("id").alias("label"))).distinct()
        new = every.join(roots.select(F.col("id").alias("label"), F.col("label").alias("root")), "label", "left")
        return new.select("id", F.coalesce("root", "label").alias("label")).checkpoint()

    def named(members: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Members with their class so far, and those outside the class that
        most members of their bucket are in."""
        inside = members.join(labels.withColumnRenamed("id", "node"), "node", "left").withColumn("label", F.coalesce("label", "node"))
        counts = inside.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("n"))
        heads = counts.groupBy("bucket").agg(F.max_by("label", F.struct("n", "label")).alias("head"))
        return inside, inside.join(heads, "bucket").filter("label != head").drop("head")

    def pairs_with(inside: DataFrame, others: DataFrame) -> DataFrame:
        """Pairs of different classes that may reach the limit, each made in
        the first bucket that its two texts share."""
        ones = others.select("bucket", *(F.col(c).alias(f"one_{c}") for c in others.columns if c != "bucket"))
        both = F.col("weight") + F.col("one_weight")
        most = F.least("shared", "one_shared") * (1 + similarity) + 1e-6
        differing = sum((F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("one_bits")[i])) for i in range(PARITY_WORDS)), F.lit(0))
        wanted = (F.col("label") != F.col("one_label")) & (most >= similarity * both) & (differing * (1 + similarity) <= (1 - similarity) * both + 1e-6)
        pairs = inside.join(ones, "bucket").filter(wanted & ~F.arrays_overlap("earlier", "one_earlier"))
        return pairs.select(F.least("one_node", "node").alias("src"), F.greatest("one_node", "node").alias("dst")).distinct()

    pairs = members.filter("node > first").select(F.col("first").alias("src"), F.col("node").alias("dst")).distinct()
    labels = components(linked(pairs, "links-first"))
    named(members, labels)[1].select("bucket").distinct().write.parquet(f"{folder}/open")
    still_open = members.join(spark.read.parquet(f"{folder}/open"), "bucket", "left_semi").select("bucket", "node")
    nodes = still_open.select("node").distinct()
    lone = lone_weights(texts.join(nodes, texts["id"] == nodes["node"], "left_semi").select("text"))
    bounds = groups.join(nodes, "node", "left_semi").join(lone, "print", "left")
    bounds = bounds.select("node", "bands", "bits", "weight", (F.col("weight") - F.coalesce("lone", F.lit(0))).alias("shared"))
    place = F.array_position("bands", F.col("bucket")).cast("int")
    still_open.join(bounds, "node").filter(place > 0).withColumn("earlier", F.slice("bands", F.lit(1), place - 1)).drop("bands").write.parquet(f"{folder}/bounds")
    members = spark.read.parquet(f"{folder}/bounds")

    inside, _ = named(members, labels)
    ranked = Window.partitionBy("bucket").orderBy((F.col("shared") / F.col("weight")).desc(), "node")
    centres = inside.withColumn("place", F.row_number().over(ranked)).filter(F.col("place") <= CENTRES).drop("place")
    # A centre is compared in each of its buckets, as centres differ between them.
    centres = centres.withColumn("earlier", F.array().cast("array<bigint>"))
    labels = joined(labels, linked(pairs_with(inside, centres), "links-centres"))
    inside, outside = named(members, labels)
    labels = joined(labels, linked(pairs_with(inside, outside), "links-rest"))
    nodes = groups.select("print", "node").join(labels.withColumnRenamed("id", "node"), "node", "left")
    classes = signed.select("id", "print").join(nodes, "print", "left").select(F.col("id").alias("doc_id"), F.coalesce("label", "node", "id").alias("class_id"))
    sizes = classes.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    return classes.join(sizes, "class_id", "left").select("doc_id", "class_id", "class_size")
