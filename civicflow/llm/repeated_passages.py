"""Removes passages of 200 bytes and more that occur more than once.

Two equal passages must meet in one suffix array, but the array of a whole
corpus would need an exchange of ten times its text.  So every start of a
passage is first dealt to an anchor: the smallest hash among the 80-byte
strings within the 200 bytes.  Equal passages have equal anchors, and the
starts of an anchor in one text form a segment.

- A segment whose anchor occurs once holds no repeated passage, for within one
  segment every start has another distance to the anchor.
- Segments that are equal in whole are counted, and one of them stands for all.
- Where an anchor has different segments, a difference-cover suffix array of
  them is built: triples at two of three positions are sorted and named, the
  string of names is solved the same way, the remaining suffixes are merged in,
  and neighbours are compared over 200 bytes.
- An anchor with more text than one array should hold has its passages counted
  by hash across tasks instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.blocks import SLICE_BYTES, Slice, add_text_columns, mix, powers, prefix_sums, text_slices
from civicflow.session import run_dir

PASSAGE = 200
ANCHOR = 80
ARRAY_BYTES = 1 << 20
PLACE = np.uint64((1 << 24) - 1)
SEGMENT = "anchor bigint, content bigint, row bigint, start bigint, starts bigint"


def window_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` consecutive values."""
    padded = np.full(-(-len(values) // size) * size, ~np.uint64(0))
    padded[: len(values)] = values
    rows = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(rows, axis=1).reshape(-1)
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(back[: len(values) - size + 1], ahead[size - 1 : len(values)])


def find_segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per segment: its anchor, a hash of its bytes, its first start, and the
    number of starts.  The bytes reach to the end of the last passage."""
    if len(data) < PASSAGE:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2
    sums, (_, down) = prefix_sums(data), powers(len(data) + 1)
    n = len(data) - ANCHOR + 1
    strings = mix((sums[ANCHOR:] - sums[:n]) * down[:n])
    # The low bits hold the place, so of equal strings the first one counts.
    ranked = strings & ~PLACE | np.arange(n, dtype=np.uint64)
    anchors = window_minimum(ranked, PASSAGE - ANCHOR + 1) & PLACE
    inside = np.zeros(len(anchors) + 1, np.int8)
    long = np.flatnonzero(np.diff(offsets) >= PASSAGE)
    np.add.at(inside, offsets[long], 1)
    np.add.at(inside, offsets[long + 1] - PASSAGE + 1, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    edge = np.zeros(len(anchors), bool)
    edge[offsets[long]] = True
    first, last = inside.copy(), inside.copy()
    change = (anchors[1:] != anchors[:-1]) | edge[1:]
    first[1:] &= change | ~inside[:-1]
    last[:-1] &= change | ~inside[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    content = mix((sums[ends + PASSAGE - 1] - sums[starts]) * down[starts])
    return strings[anchors[starts].astype(np.int64)], content, starts, ends - starts


def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All segments of the texts; a very long text is cut between starts."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            rows = part.batch.column("row").to_numpy()
            for base in range(0, max(1, len(part.data) - PASSAGE + 1), 2 * SLICE_BYTES):
                stop = base + 2 * SLICE_BYTES + PASSAGE - 1
                offsets = np.clip(part.offsets - base, 0, min(stop, len(part.data)) - base)
                anchors, content, starts, n = find_segments(part.data[base:stop], offsets)
                text = np.searchsorted(part.offsets, starts + base, "right") - 1
                columns = anchors.view(np.int64), content.view(np.int64), rows[text], starts + base - part.offsets[text], n
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "content", "row", "start", "starts"])


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The suffixes of ``text`` in ascending order, by difference cover.
    Values are from 1 to 2^21, and so is the length."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    s = np.concatenate([text, np.zeros(4, np.int64)])
    one, two = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    cover = np.concatenate([one, two])
    triples = s[cover] << 42 | s[cover + 1] << 21 | s[cover + 2]
    order = np.argsort(triples, kind="stable")
    names = np.cumsum(np.append(True, triples[order[1:]] != triples[order[:-1]]))
    if names[-1] < len(cover):
        named = np.empty(len(cover), np.int64)
        named[order] = names
        order = suffix_order(named)
    rank = np.zeros(n + 4, np.int64)
    rank[cover[order]] = np.arange(1, len(cover) + 1)
    by_two = lambda at: s[at] << 21 | rank[at + 1]
    by_three = lambda at: s[at] << 42 | s[at + 1] << 21 | rank[at + 2]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(by_two(rest), kind="stable")]
    one = one[one < n]
    place = np.arange(len(rest)) + np.searchsorted(np.sort(by_two(one)), by_two(rest)) + np.searchsorted(np.sort(by_three(two)), by_three(rest))
    merged, taken = np.empty(n, np.int64), np.zeros(n, bool)
    merged[place], taken[place] = rest, True
    covered = cover[order]
    merged[~taken] = covered[covered < n]
    return merged


def repeated_starts(bodies: list[bytes]) -> list[np.ndarray]:
    """Per body, whether the passage at each start occurs at another place."""
    sizes = np.array([len(b) + 1 for b in bodies])
    ends = np.cumsum(sizes)
    raw = np.frombuffer(b"\0".join([*bodies, b""]), np.uint8)
    text = raw.astype(np.int64) + 1
    text[ends - 1] = np.arange(257, 257 + len(bodies))
    whole = np.ones(len(raw), bool)
    for end in ends.tolist():
        whole[max(0, end - PASSAGE) : end] = False
    order = suffix_order(text)
    order = order[whole[order]]
    passages = np.lib.stride_tricks.sliding_window_view(raw, PASSAGE)
    found = np.zeros(len(raw), bool)
    for i in range(0, len(order) - 1, 20_000):
        left, right = order[i : i + 20_000], order[i + 1 : i + 20_001]
        same = (passages[left[: len(right)]] == passages[right]).all(axis=1)
        found[left[: len(right)][same]] = True
        found[right[same]] = True
    return [found[end - size : max(end - size, end - PASSAGE)] for end, size in zip(ends, sizes)]


def runs(flags: np.ndarray) -> list[dict[str, int]]:
    """The runs of true values, as offsets with exclusive ends."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8))).tolist()
    return [{"first": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]


REPEATS = "anchor bigint, content bigint, repeats array<struct<first:bigint,end:bigint>>"
_RUNS_ARROW = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))


def compare_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated starts of each segment, from suffix arrays over whole anchors.
    Rows come sorted by anchor."""

    def solve(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        found = [runs(x) for x in repeated_starts([r[2] for r in rows])]
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()), pa.array(found, _RUNS_ARROW)], ["anchor", "content", "repeats"])

    rows, size = [], 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "content", "body"))):
            if size >= ARRAY_BYTES // 2 and row[0] != rows[-1][0]:
                yield solve(rows)
                rows, size = [], 0
            rows.append(row)
            size += len(row[2]) + 1
    if rows:
        yield solve(rows)


def passage_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of the passage at every start of the segments."""
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "content", "body"))):
            data = np.frombuffer(row[2], np.uint8)
            for base in range(0, len(data) - PASSAGE + 1, SLICE_BYTES):
                part = data[base : base + SLICE_BYTES + PASSAGE - 1]
                sums, (_, down), n = prefix_sums(part), powers(len(part) + 1), len(part) - PASSAGE + 1
                keys = mix((sums[PASSAGE:] - sums[:n]) * down[:n]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(n, row[0])), pa.array(np.full(n, row[1])), pa.array(np.arange(base, base + n)), pa.array(keys)], ["anchor", "content", "at", "key"])


def cut_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted segments of each text."""
    names = ["anchor", "content", "large", "body"]
    for batch in batches:
        for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist()):
            raw = text.encode()
            rows = [(w["anchor"], w["content"], w["large"], raw[w["start"] : w["start"] + w["starts"] + PASSAGE - 1]) for w in wanted]
            kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)


def remove_repeated_passages(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``.

    Every byte inside a 200-byte string that also starts elsewhere, in the same
    text or another, is removed; ``kept`` has the other bytes, ``n_spans``
    counts the removed runs.  All is judged on the texts as given: of equal
    passages none stays.  Null texts are empty; texts under 200 bytes stay
    whole; columns named like added ones are replaced.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "passages")
    added = ("n_bytes", "n_removed", "n_spans", "kept", "row", "spans")
    rows = docs.drop(*[c for c in added if c != text]).withColumn(text, F.coalesce(F.col(text), F.lit("")))
    # Equal texts have equal spans, so the text's hash and length tell rows apart well enough.
    row = F.xxhash64(text, F.octet_length(text))
    texts = rows.select(row.alias("row"), F.col(text).alias("text")).filter(F.octet_length("text") >= PASSAGE)
    found = texts.mapInArrow(segments, SEGMENT)
    repeated = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    found.join(repeated, "anchor", "left_semi").write.parquet(f"{folder}/segments")
    found = spark.read.parquet(f"{folder}/segments")

    place = F.min(F.struct("row", "start", "starts")).alias("place")
    found.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"), place).write.parquet(f"{folder}/contents")
    contents = spark.read.parquet(f"{folder}/contents").select("anchor", "content", "copies", "place.*")
    whole = contents.filter("copies > 1").select("anchor", "content", F.array(F.struct(F.lit(0).cast("long").alias("first"), F.col("starts").alias("end"))).alias("repeats"))
    sizes = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("starts") + PASSAGE).alias("bytes"))
    mixed = sizes.filter("n > 1").select("anchor", (F.col("bytes") > ARRAY_BYTES).alias("large"))
    wanted = contents.join(mixed, "anchor").groupBy("row").agg(F.collect_list(F.struct("anchor", "content", "large", "start", "starts")).alias("wanted"))
    one_text = texts.join(wanted, "row").dropDuplicates(["row"]).select("text", "wanted")
    one_text.mapInArrow(cut_bodies, "anchor bigint, content bigint, large boolean, body binary").write.parquet(f"{folder}/bodies")
    bodies = spark.read.parquet(f"{folder}/bodies")
    compared = bodies.filter("not large").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare_segments, REPEATS)
    starts = bodies.filter("large").mapInArrow(passage_hashes, "anchor bigint, content bigint, at bigint, key bigint")
    twice = starts.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key")
    counted = starts.join(twice, "key", "left_semi").select("anchor", "content", F.array(F.struct(F.col("at").alias("first"), (F.col("at") + 1).alias("end"))).alias("repeats"))
    repeats = whole.unionByName(compared.filter(F.size("repeats") > 0)).unionByName(counted).select("anchor", "content", F.inline("repeats"))

    spans = found.join(repeats, ["anchor", "content"]).select("row", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("end") + PASSAGE - 1).alias("end"))
    # Copies of a text report the same spans; one of each is enough.
    spans = spans.distinct().groupBy("row").agg(F.collect_list(F.struct("first", "end")).alias("spans"))
    joined = rows.withColumn("row", row).join(spans, "row", "left").drop("row")

    def setup():
        def measure(part: Slice) -> dict:
            n_removed, n_spans, kept = [], [], []
            for a, b, own in zip(part.offsets, part.offsets[1:], part.batch.column("spans").to_pylist()):
                data = part.data[a:b]
                change = np.zeros(b - a + 1, np.int32)
                for span in own or ():
                    change[span["first"]] += 1
                    change[span["end"]] -= 1
                gone = np.cumsum(change[:-1]) > 0
                n_removed.append(int(gone.sum()))
                n_spans.append(int(np.count_nonzero(gone[1:] & ~gone[:-1])) + bool(len(gone) and gone[0]))
                kept.append(data[~gone].tobytes())
            sizes = np.diff(part.offsets)
            return {"n_bytes": sizes, "n_removed": pa.array(n_removed, pa.int64()), "n_spans": pa.array(n_spans, pa.int64()), "kept": pa.array(kept, pa.binary())}

        return measure

    return add_text_columns(joined, text, "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary", setup).drop("spans")
