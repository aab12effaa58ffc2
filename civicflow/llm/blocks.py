"""Texts of Arrow batches as flat byte arrays, for numpy work inside tasks.

A batch is cut into slices of a megabyte, so memory follows the slice
(or the one longest text) and not the batch.  Words and lines are byte ranges
of a slice; their 64-bit hashes come from one polynomial over its bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Slice:
    """Some consecutive texts of a batch: ``data`` holds their UTF-8 bytes,
    text ``i`` being ``data[offsets[i]:offsets[i + 1]]``; nulls are empty."""

    batch: pa.RecordBatch
    texts: pa.Array
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1] if n else np.zeros(1, np.int64)
    body = texts.buffers()[2] if n else None
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.empty(0, np.uint8)
    start = 0
    while start < n:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        own = offsets[start : stop + 1]
        yield Slice(batch.slice(start, stop - start), texts.slice(start, stop - start), data[own[0] : own[-1]], own - own[0])
        start = stop


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the polynomial's base and of its inverse."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Values of the polynomial before each byte.  The hash of the range from
    ``a`` to ``b`` is the difference of two, times the inverse power of ``a``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(len(data) + 1)[0][:-1], out=sums[1:])
    return sums


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; ranges are sorted and disjoint."""
    out = np.empty(len(starts), np.uint64)
    lo = 0
    while lo < len(starts):
        hi = max(lo + 1, int(np.searchsorted(ends, starts[lo] + SLICE_BYTES, "right")))
        base = starts[lo]
        sums = prefix_sums(data[base : ends[hi - 1]])
        down = powers(len(sums))[1]
        a, b = starts[lo:hi] - base, ends[lo:hi] - base
        out[lo:hi] = mix((sums[b] - sums[a]) * down[a])
        lo = hi
    return out


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """True for the bytes in any of the ranges, ends included."""
    table = np.zeros(256, bool)
    for a, b in ranges:
        table[a : b + 1] = True
    return table


@dataclass
class Words:
    """Runs of word bytes; those of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def find_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """Maximal runs of the table's bytes; no run crosses into the next text."""
    inside = table[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive values, by first position."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for j in range(size):
        out = out * np.uint64(_BASE) + hashes[j : j + n]
    return mix(out)


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of a value per byte or word over each text."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[offsets])


def add_text_columns(
    frame: DataFrame,
    text: str,
    added: str,
    setup: Callable[[], Callable[[Slice], dict]],
    drop: tuple[str, ...] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """``frame`` with columns computed from its text column in one narrow pass.

    ``added`` lists the new columns as DDL.  ``setup`` runs once per task and
    returns the function that turns a slice into arrays by column name.  An
    input column that has the name of an added one, in any case, is replaced;
    those in ``drop`` are left out.  Work that needs many times a slice's size
    takes a smaller ``slice_bytes``.
    """
    new = T.StructType.fromDDL(added)
    gone = {f.name.lower() for f in new.fields} | {c.lower() for c in drop}
    kept = [f for f in frame.schema.fields if f.name.lower() not in gone]
    names = [f.name for f in kept]
    unread = {c.lower() for c in drop} - {text.lower()}
    inputs = frame.select(*[f"`{c}`" for c in frame.columns if c.lower() not in unread])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = setup()
        for batch in batches:
            for part in text_slices(batch, text, slice_bytes):
                made = measure(part)
                arrays = [part.batch.column(c) for c in names]
                arrays += [x if isinstance(x := made[f.name], pa.Array) else pa.array(x) for f in new.fields]
                yield pa.RecordBatch.from_arrays(arrays, [*names, *(f.name for f in new.fields)])

    return inputs.mapInArrow(run, T.StructType([*kept, *new.fields]))
