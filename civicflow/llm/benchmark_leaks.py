"""Benchmark passages in documents, by Wu-Manber search over words.

A test string is a run of ten words of a benchmark item.  For every pair of
neighbouring words that the strings hold, a shift table tells how far the end
of a string may still be; a pair that no string holds lets the search skip
nine words.  Where the shift is zero, a bucket selects the strings with this
ending, and comparing the words themselves confirms an occurrence.

The search runs over many stretches of a text block at once, each with its own
position, so that one numpy step moves all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.blocks import Slice, Words, add_text_columns, byte_table, find_words, hash_ranges, mix, per_text, windows

WORD_BYTES = byte_table((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
WINDOW_WORDS = 10
STRETCH = 256
BLOCK_BYTES = 16 << 20


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, Words, np.ndarray]:
    """Lower-cased bytes, their words and the words' hashes."""
    data = LOWER[data]
    words = find_words(data, offsets, WORD_BYTES)
    return data, words, hash_ranges(data, words.starts, words.ends)


def pack(data: np.ndarray, words: Words) -> tuple[bytes, np.ndarray]:
    """The words with a space after each, and where each word starts there."""
    ends = np.cumsum(words.ends - words.starts)
    text = np.insert(data[WORD_BYTES[data]], ends, 0x20).tobytes()
    return text, np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]).astype(np.uint32)


def same_strings(size: int, text: bytes, at: np.ndarray, starts: np.ndarray, other: bytes, other_at: np.ndarray, other_starts: np.ndarray) -> np.ndarray:
    """Whether the ``size`` words from each start equal those of the other text."""
    ranges = (at[starts], at[starts + size], other_at[other_starts], other_at[other_starts + size])
    equal = (text[a:b] == other[c:d] for a, b, c, d in zip(*(r.tolist() for r in ranges)))
    return np.fromiter(equal, bool, len(starts))


@dataclass
class Items:
    """Benchmark items by name, with the packed words of all."""

    names: list[str]
    text: bytes
    at: np.ndarray


class Patterns:
    """Different test strings of ``size`` words, as places in the items' text.

    Everything is held in flat arrays of one entry per word or string, so a
    table takes a few times the bytes of its items.
    """

    def __init__(self, size: int, items: Items, hashes: np.ndarray, place: np.ndarray, words: np.ndarray):
        """Fills the shift table from ``words``, the words of the items that
        have such strings; ``place`` numbers the words of each item."""
        self.size, self.items = size, items
        self.block = min(2, size)
        self.down = np.uint64(64 - max(12, int(len(words) * 8).bit_length()))
        self.shift = np.full(1 << (64 - int(self.down)), size - self.block + 1, np.uint8)
        ends = words[place[words] >= self.block - 1]
        left = np.maximum(size - 1 - place[ends], 0).astype(np.uint8)
        np.minimum.at(self.shift, self._pairs(*(hashes[ends - j] for j in range(self.block))), left)

    def fill(self, keys: np.ndarray, starts: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """Fills the buckets with the strings that begin at ``starts``.  Returns
        the starts of those whose bucket already holds another string."""
        starts = starts[np.argsort(keys[starts], kind="stable")]
        own = keys[starts]
        new = np.concatenate([[True], own[1:] != own[:-1]])
        number = np.cumsum(new) - 1
        self.buckets, self.first = own[new], starts[new].astype(np.uint32)
        same = new.copy()
        text, at, again = self.items.text, self.items.at, np.flatnonzero(~new)
        same[again] = same_strings(self.size, text, at, starts[again], text, at, self.first[number[again]])
        pairs = np.unique(number[same] * len(self.items.names) + owners[starts[same]])
        string, item = np.divmod(pairs, len(self.items.names))
        self.item = item.astype(np.uint32)
        self.bounds = np.searchsorted(string, np.arange(len(self.buckets) + 1)).astype(np.uint32)
        return starts[~same]

    def names(self, string: int) -> list[str]:
        """The items that hold a string."""
        return [self.items.names[i] for i in self.item[self.bounds[string] : self.bounds[string + 1]].tolist()]

    def _pairs(self, last: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        return mix(last if before is None else last + before * np.uint64(0x9E3779B97F4A7C15)) >> self.down

    def candidates(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words of the places whose ending and bucket fit a string, and
        the strings' numbers."""
        at = np.arange(self.size - 1, len(hashes), STRETCH)
        stop = np.minimum(at + STRETCH, len(hashes))
        found = []
        while len(at):
            shift = self.shift[self._pairs(*(hashes[at - j] for j in range(self.block)))]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            left = at < stop
            at, stop = at[left], stop[left]
        ends = np.concatenate(found) if found else np.empty(0, np.int64)
        starts = np.sort(ends) - self.size + 1
        key = np.zeros(len(starts), np.uint64)
        for j in range(self.size):
            key = key * np.uint64(0x9E3779B97F4A7C15) + hashes[starts + j]
        key = mix(key)
        near = np.minimum(np.searchsorted(self.buckets, key), len(self.buckets) - 1)
        fits = self.buckets[near] == key
        return starts[fits], near[fits]


def build_patterns(rows: list[tuple[str, bytes]], size: int = WINDOW_WORDS) -> list[Patterns]:
    """Test strings of the items by length; an item of fewer words than
    ``size`` is one string, an item without words is none."""
    offsets = np.cumsum([0, *(len(text) for _, text in rows)])
    data, words, hashes = words_of(np.frombuffer(b"".join(text for _, text in rows), np.uint8), offsets)
    items = Items([name for name, _ in rows], *pack(data, words))
    owners, counts = words.owners(), np.diff(words.bounds)
    place = np.arange(len(owners)) - words.bounds[owners]
    lengths = np.minimum(counts, size)
    tables = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        own = np.flatnonzero(lengths[owners] == length)
        starts = own[place[own] + length <= counts[owners[own]]]
        keys = windows(hashes, length)
        while len(starts):
            tables.append(Patterns(length, items, hashes, place, own))
            starts = tables[-1].fill(keys, starts, owners)
    return tables


def find_leaks(part: Slice, tables: list[Patterns]) -> tuple[np.ndarray, pa.Array, list[set[str]]]:
    """Per text its words, the numbers of those inside any occurrence, and the
    items that the occurrences come from."""
    data, words, hashes = words_of(part.data, part.offsets)
    owners, packed = words.owners(), None
    edges = np.zeros(len(hashes) + 1, np.int64)
    items: list[set[str]] = [set() for _ in range(len(part))]
    for table in tables:
        starts, strings = table.candidates(hashes)
        inside = owners[starts] == owners[starts + table.size - 1]
        starts, strings = starts[inside], strings[inside]
        if not len(starts):
            continue
        packed = packed or pack(data, words)
        equal = same_strings(table.size, *packed, starts, table.items.text, table.items.at, table.first[strings])
        starts, strings = starts[equal], strings[equal]
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + table.size, -1)
        texts, numbers = np.divmod(np.unique(owners[starts] * len(table.buckets) + strings), len(table.buckets))
        for text, number in zip(texts.tolist(), numbers.tolist()):
            items[text].update(table.names(number))
    hit = np.cumsum(edges[:-1]) > 0
    bounds = np.concatenate([[0], np.cumsum(per_text(hit, words.bounds))])
    numbers = np.flatnonzero(hit) - words.bounds[owners[hit]]
    return np.diff(words.bounds), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(numbers, pa.int32())), items


def item_blocks(benchmark: DataFrame, item: str, text: str, limit: int) -> Iterator[list[tuple[str, bytes]]]:
    """The items in lists of at most ``limit`` bytes of text, or one item."""
    rows, size = [], 0
    items = benchmark.select(F.col(item).cast("string"), F.col(text).cast("string")).dropna()
    for name, body in items.toLocalIterator():
        body = body.encode()
        if rows and size + len(body) > limit:
            yield rows
            rows, size = [], 0
        rows.append((name, body))
        size += len(body)
    yield rows


def add_benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` (numbers of the words inside a
    benchmark passage, from 0) and ``leaked_items`` (their items, sorted as
    text).

    The benchmark goes to the tasks in blocks of at most ``block_bytes``, one
    pass over the documents each, whose results are saved before the next.
    Null and wordless texts hit nothing; an item without an id or text is left
    out; rows of one item id count as one item.
    """
    spark = docs.sparkSession
    added = "n_words bigint, hit_words array<int>, leaked_items array<string>"
    frame = docs
    for number, rows in enumerate(item_blocks(benchmark, item, item_text, block_bytes)):
        if number:
            frame = frame.checkpoint()
        shared = spark.sparkContext.broadcast(build_patterns(rows))

        def setup(shared=shared, number=number):
            tables = shared.value

            def measure(part: Slice) -> dict:
                n_words, hits, found = find_leaks(part, tables)
                if number:
                    old_hits, old_items = (part.batch.column(c).to_pylist() for c in ("hit_words", "leaked_items"))
                    hits = pa.array([sorted({*a, *b}) for a, b in zip(hits.to_pylist(), old_hits)], pa.list_(pa.int32()))
                    found = [items.union(old) for items, old in zip(found, old_items)]
                items = pa.array([sorted(names) for names in found], pa.list_(pa.string()))
                return {"n_words": n_words.astype(np.int64), "hit_words": hits, "leaked_items": items}

            return measure

        frame = add_text_columns(frame, text, added, setup)
    return frame
