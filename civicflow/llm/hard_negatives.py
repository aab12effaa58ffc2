"""Hard negatives for training embeddings: rows of another label that are
nearly as close to an anchor as its positives are.

Anchors are the queries and all rows are searched, both in blocks.  Each block
of anchors is an inverted index: per dimension, the anchors that have a value
there.  A dimension is left out for an anchor as long as the dimensions left out
are too short a vector to matter for the scores it looks for.  The index gives
partial scores, which with the norms of what was left out bound the full ones.

Rows are then scored in full from the highest bound down, so the threshold
falls until every window of the anchor is full of rows that no other can beat.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.session import run_dir
from civicflow.sources.store import open_store

BLOCK_ROWS, BLOCK_ANCHORS = 8192, 256
# Rows scored in full before the threshold is looked at again; it doubles.
FIRST_STEP = 32


def matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of whole numbers as rows of one matrix, shorter ones with zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    made = np.zeros((len(vectors), int(sizes.max(initial=0))), np.int64)
    made[np.arange(made.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return made


def widened(made: np.ndarray, size: int) -> np.ndarray:
    return np.pad(made, ((0, 0), (0, max(0, size - made.shape[1]))))


@dataclass
class AnchorIndex:
    """An inverted index over a block of anchors."""

    vectors: np.ndarray
    order: np.ndarray
    postings: list[np.ndarray]
    left_out: np.ndarray
    first_left_out: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, least: np.ndarray, longest: float) -> AnchorIndex:
        """``least`` is the lowest score that matters to each anchor, and
        ``longest`` the norm that no row exceeds."""
        squares = vectors.astype(np.float64) ** 2
        order = np.argsort(-squares.sum(axis=0), kind="stable")
        tails = np.sqrt(np.cumsum(squares[:, order[::-1]], axis=1)[:, ::-1])
        tails = np.pad(tails, ((0, 0), (0, 1)))
        # Half of the lowest score may be left to the part outside the index.
        first = np.argmax(tails * longest <= np.maximum(least, 0)[:, None] / 2, axis=1)
        postings = [np.flatnonzero((first > place) & (vectors[:, dim] != 0)) for place, dim in enumerate(order)]
        return cls(vectors, order, postings, tails[np.arange(len(vectors)), first], first)

    def bounds(self, rows: np.ndarray) -> np.ndarray:
        """An upper bound of each anchor's score with each row."""
        partial = np.zeros((len(self.vectors), len(rows)))
        for dim, anchors in zip(self.order, self.postings):
            partial[anchors] += self.vectors[anchors, dim].astype(np.float64)[:, None] * rows[:, dim]
        tails = np.sqrt(np.cumsum(rows[:, self.order[::-1]].astype(np.float64) ** 2, axis=1)[:, ::-1])
        tails = np.pad(tails, ((0, 0), (0, 1)))
        bound = partial + self.left_out[:, None] * tails[:, self.first_left_out].T
        return bound + 1e-9 * np.abs(bound) + 0.5


def fill_windows(
    anchor: np.ndarray, rows: np.ndarray, allowed: np.ndarray, bounds: np.ndarray, windows: list[tuple[int | None, int | None]], size: int
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For each window of scores ``(lowest, highest)``, None being open, the
    first ``size`` of the allowed rows in it, by falling score and then in their
    order: ``window, rows, scores``."""
    order = allowed[np.argsort(-bounds[allowed], kind="stable")]
    scores = np.empty(len(order), np.int64)
    done, step = 0, FIRST_STEP
    while True:
        more = order[done : done + step]
        scores[done : done + len(more)] = rows[more] @ anchor
        done, step = done + len(more), step * 2
        threshold = bounds[order[done]] if done < len(order) else -np.inf
        known, best = order[:done], scores[:done]
        found, full = [], True
        for number, (low, high) in enumerate(windows):
            inside = np.flatnonzero((best >= (low if low is not None else -np.inf)) & (best <= (high if high is not None else np.inf)))
            first = inside[np.lexsort((known[inside], -best[inside]))[:size]]
            found.append((number, known[first], best[first]))
            # An unscored row may still come in if it can reach the last score.
            needed = best[first[-1]] if len(first) == size else low
            full &= needed is not None and (threshold < needed)
        if full or done == len(order):
            return found


def anchor_blocks(folder: str) -> Iterator[pa.RecordBatch]:
    """The saved anchors, a block at a time."""
    store, path = open_store(folder)
    for info in sorted(store.get_file_info(fs.FileSelector(path)), key=lambda info: info.path):
        if info.path.endswith(".parquet"):
            with store.open_input_file(info.path) as file:
                yield from pq.ParquetFile(file).iter_batches(BLOCK_ANCHORS)


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together to blocks of rows, in the order of their ids."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(len(b) for b in held) >= BLOCK_ROWS:
            yield pa.Table.from_batches(held).sort_by("vec_id").combine_chunks()
            held = []
    if held:
        yield pa.Table.from_batches(held).sort_by("vec_id").combine_chunks()


def search(rows: DataFrame, anchors: str, same_label: bool, size: int) -> DataFrame:
    """For each anchor saved in the folder ``anchors`` and each of its
    ``windows`` of scores, the first ``size`` rows of its own label or of others:
    ``anchor_id, window, vec_id, score``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in gathered(batches):
            ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
            vectors = matrix(block["vector"].combine_chunks())
            for saved in anchor_blocks(anchors):
                own = matrix(saved["vector"])
                size_ = max(own.shape[1], vectors.shape[1])
                own, every = widened(own, size_), widened(vectors, size_)
                longest = float(np.sqrt((every.astype(np.float64) ** 2).sum(axis=1).max(initial=0)))
                windows = [[(w["low"], w["high"]) for w in ws] for ws in saved["windows"].to_pylist()]
                least = np.array([min((low or 0 for low, _ in ws), default=0) for ws in windows], np.float64)
                bounds = AnchorIndex.build(own, least, longest).bounds(every)
                made: dict[str, list] = {"anchor_id": [], "window": [], "vec_id": [], "score": []}
                for at, (anchor, label) in enumerate(zip(saved["vec_id"].to_pylist(), saved["label"].to_pylist())):
                    allowed = np.flatnonzero(((labels == label) == same_label) & (ids != anchor))
                    if not len(allowed) or not windows[at]:
                        continue
                    for window, found, scores in fill_windows(own[at], every, allowed, bounds[at], windows[at], size):
                        made["anchor_id"] += [anchor] * len(found)
                        made["window"] += [window] * len(found)
                        made["vec_id"] += ids[found].tolist()
                        made["score"] += scores.tolist()
                yield pa.RecordBatch.from_pydict(made, pa.schema({"anchor_id": pa.int64(), "window": pa.int32(), "vec_id": pa.int64(), "score": pa.int64()}))

    found = rows.select("vec_id", "label", "vector").mapInArrow(run, "anchor_id bigint, window int, vec_id bigint, score bigint")
    ranked = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= size)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score`` for each anchor, its closest rows of the same label
    (``positives``) and, for each of these, the closest rows of other labels
    that score no more than it and at least ``least_percent`` of it
    (``negatives``).

    ``vectors`` has ``vec_id`` (unique), ``label`` and ``vector``, an array of
    whole numbers; other columns are not read.  A score is the inner product,
    and must fit 64 bits.  Equal scores are ranked by the smaller id.  Rows with
    a null in any of the three columns, or in the vector, take no part; a
    shorter vector counts as filled up with zeros.  An anchor without positives
    or negatives gives no rows, as do empty tables.

    Every row is compared with every anchor, but only up to the bound that
    decides; tasks read the anchors in blocks from the shared folder.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "negatives")
    whole = vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.col("vector").cast("array<bigint>"))
    rows = whole.filter("vec_id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")
    open_window = F.array(F.struct(F.lit(None).cast("bigint").alias("low"), F.lit(None).cast("bigint").alias("high")))
    anchors = rows.filter(is_anchor)
    anchors.withColumn("windows", open_window).write.parquet(f"{folder}/anchors")

    search(rows, f"{folder}/anchors", True, positives).write.parquet(f"{folder}/positives")
    closest = spark.read.parquet(f"{folder}/positives").select("anchor_id", "rank", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    # The lowest whole score that is at least the given share of the positive's.
    low = F.ceil(F.col("positive_score").cast("decimal(38,0)") * least_percent / 100).cast("bigint")
    window = F.struct("rank", low.alias("low"), F.col("positive_score").alias("high"))
    windows = closest.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(window)).alias("windows"))
    anchors.join(windows, "vec_id").write.parquet(f"{folder}/windows")

    found = search(rows, f"{folder}/windows", False, negatives).withColumnRenamed("rank", "place")
    return found.join(closest.withColumn("window", F.col("rank") - 1).drop("rank"), ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
