"""Token ids in files of directly addressable codes.

An id is split into bytes, lowest first.  Level 0 holds the first byte of
every id, level 1 the second byte of those ids that have one, and so on.  A
bitmap per level marks the ids that continue, and a directory holds the count
of marks before each 512 bits.  Token ``i`` is then read by one look into each
of its levels, without decoding any neighbour.

A file holds whole documents: a header, the ids of the documents, where each
one ends, and the levels.  The manifest, one Parquet row per file, gives the
order of the files and the number of tokens before each.
"""

from __future__ import annotations

import json
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.llm.blocks import text_slices
from civicflow.llm.storage import new_file
from civicflow.llm.word_cache import WordCache
from civicflow.sources.store import open_store

MAGIC = b"TOKDAC01"
BITS = 512
FILE_TOKENS = 8 << 20
CACHED_WORDS = 500_000
MANIFEST = "part int, number int, path string, first_doc bigint, documents bigint, tokens bigint"


def pack_levels(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per level: its bytes, the bitmap of ids that go on, the rank directory."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest):
        more = rest > 255
        bitmap = np.packbits(more, bitorder="little")
        bitmap = np.concatenate([bitmap, np.zeros(-len(bitmap) % (BITS // 8), np.uint8)])
        counts = np.bitwise_count(bitmap.reshape(-1, BITS // 8)).sum(axis=1, dtype=np.uint64)
        levels.append((rest.astype(np.uint8), bitmap, np.concatenate([[0], np.cumsum(counts)]).astype("<u8")))
        rest = rest[more] >> 8
    return levels


def pack(doc_ids: list[int | None], ends: np.ndarray, ids: np.ndarray) -> bytes:
    """The bytes of one file."""
    levels = pack_levels(ids)
    docs = np.array([0 if d is None else d for d in doc_ids], "<i8")
    absent = np.array([d is None for d in doc_ids], np.uint8)
    parts = [docs, absent, ends.astype("<i8"), *(x for level in levels for x in level)]
    header = json.dumps({"documents": len(docs), "tokens": len(ids), "sizes": [x.nbytes for x in parts]}).encode()
    return b"".join([MAGIC, struct.pack("<I", len(header)), header, *(x.tobytes() for x in parts)])


class TokenFile:
    """A file opened for reading; every token can be addressed."""

    def __init__(self, body: bytes):
        if body[:8] != MAGIC:
            raise ValueError("not a token file")
        (size,) = struct.unpack_from("<I", body, 8)
        header = json.loads(body[12 : 12 + size])
        at, parts = 12 + size, []
        for n in header["sizes"]:
            parts.append(np.frombuffer(body, np.uint8, n, at))
            at += n
        self.tokens = header["tokens"]
        self.doc_ids = [None if gone else int(d) for d, gone in zip(parts[0].view("<i8"), parts[1])]
        self.ends = parts[2].view("<i8")
        self.levels = [(parts[i], parts[i + 1], parts[i + 2].view("<u8")) for i in range(3, len(parts), 3)]

    @staticmethod
    def _rank(bitmap: np.ndarray, ranks: np.ndarray, at: int) -> int:
        """Marks before a position."""
        block = at // BITS
        first = block * (BITS // 8)
        whole = int(np.bitwise_count(bitmap[first : at // 8]).sum())
        rest = int(bitmap[at // 8]) & ((1 << at % 8) - 1) if at % 8 else 0
        return int(ranks[block]) + whole + rest.bit_count()

    def __getitem__(self, at: int) -> int:
        """One id, by one look into each of its levels."""
        if not 0 <= at < self.tokens:
            raise IndexError(at)
        value = 0
        for shift, (digits, bitmap, ranks) in enumerate(self.levels):
            value |= int(digits[at]) << 8 * shift
            if not bitmap[at // 8] >> at % 8 & 1:
                break
            at = self._rank(bitmap, ranks, at)
        return value

    def slice(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to ``stop``, touching only their own codes."""
        value, where = np.zeros(stop - start, "<u4"), np.arange(stop - start)
        for shift, (digits, bitmap, ranks) in enumerate(self.levels):
            if start == stop:
                break
            value[where] |= digits[start:stop].astype(np.uint32) << 8 * shift
            more = np.unpackbits(bitmap[start // 8 : -(-stop // 8)], bitorder="little")[start % 8 :][: stop - start].astype(bool)
            where = where[more]
            start = self._rank(bitmap, ranks, start)
            stop = start + len(where)
        return value

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Each document's id, its first token in the file, and its ids."""
        start = 0
        for doc, end in zip(self.doc_ids, self.ends.tolist()):
            yield doc, start, self.slice(start, end)
            start = end


class WordTokenizer:
    """A tokenizer of the tokenizers library that encodes each distinct word
    once, if it drops white space and never joins words over it.

    If it also ignores the case of A to Z, words are told apart without it.
    The words to encode are joined by one of its special tokens, at whose id
    the result is cut again.  A text that holds a special token's string in
    any case is encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        ids = lambda x: self.model.encode(x, add_special_tokens=False).ids
        special = self.model.get_added_tokens_decoder()
        self.mark = next(((i, t.content) for i, t in special.items() if ids(f"a{t.content}b") == [*ids("a"), i, *ids("b")]), None)
        self.by_word = self.mark is not None and ids("a \n b") == ids("a") + ids("b") and not ids(" \n")
        letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        self.one_case = all(ids(c) == ids(c.lower()) for c in [letters, *letters])
        self.whole = [t.content.lower().encode() for t in special.values()]
        # A mark after a letter starts a new word, if the tokenizer parts them too.
        marks = [c for c in map(chr, range(33, 127)) if not c.isalnum() and c != "'"]
        parted = self.one_case and all(ids(f"ab{c}d") == ids("ab") + ids(f"{c}d") for c in marks)
        self.part = re.compile(rb"(?<=[a-z])(?=[!-&(-/:-@\[-`{-~])").sub if parted else lambda _, text: text
        self.words = WordCache(self._encode_words, CACHED_WORDS)

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.model.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        out, (mark, name) = {}, self.mark
        for i in range(0, len(words), 1000):
            some = words[i : i + 1000]
            ids = np.frombuffer(self._encode_whole([name.join(map(bytes.decode, some))])[0], "<u4")
            cuts = [-1, *np.flatnonzero(ids == mark).tolist(), len(ids)]
            raw = ids.tobytes()
            out.update((w, raw[4 * a + 4 : 4 * b]) for w, a, b in zip(some, cuts, cuts[1:], strict=False))
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if not self.by_word:
            return self._encode_whole(texts)
        split, whole = [], []
        for i, text in enumerate(texts):
            low = (raw := text.encode()).lower()
            if any(x in low for x in self.whole):
                whole.append(i)
                split.append([])
            else:
                split.append(self.part(b" ", low if self.one_case else raw).split())
        known = self.words.covering(split)
        out = [b"".join(map(known.__getitem__, x)) for x in split]
        for i, ids in zip(whole, self._encode_whole([texts[i] for i in whole])):
            out[i] = ids
        return out


@lru_cache(maxsize=1)
def open_tokenizer(path: str) -> WordTokenizer:
    """A tokenizer, kept with its words between the tasks of a worker."""
    return WordTokenizer(path)


def write_token_files(
    docs: DataFrame, folder: str, setup: Callable[[], Callable[[list[str]], list[bytes]]], end_id: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Writes the ids of all texts in ascending key order; returns the manifest.

    Each text's ids are followed by ``end_id``; a null text has only that one.
    Rows with a null key come first, rows with equal keys in order of their
    texts' hashes.  The exchange is by ranges of key and hash, so a repeated
    key spreads over tasks; a task writes a file per eight million tokens.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).withColumn("tie", F.xxhash64("text"))
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    order = ["key", "tie", "row"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("key", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, number = setup(), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        keys, sizes, parts = [], [], []

        def flush() -> pa.RecordBatch:
            nonlocal number
            ids = np.frombuffer(b"".join(parts), "<u4")
            path = new_file(folder, f"tokens-{part:06d}-{number:04d}", ".dac")
            store, inner = open_store(path)
            with store.open_output_stream(inner) as out:
                out.write(pack(keys, np.cumsum(sizes), ids))
            row = {"part": part, "number": number, "path": path, "first_doc": keys[0], "documents": len(keys), "tokens": len(ids)}
            number += 1
            for x in (keys, sizes, parts):
                x.clear()
            return pa.RecordBatch.from_pylist([row], MANIFEST_ARROW)

        for batch in batches:
            for piece in text_slices(batch, "text"):
                made = encode(piece.texts.to_pylist())
                keys += piece.batch.column("key").to_pylist()
                sizes += [len(x) // 4 + 1 for x in made]
                parts += [x + end for x in made]
                if sum(sizes) >= FILE_TOKENS:
                    yield flush()
        if keys:
            yield flush()

    store, inner = open_store(folder)
    store.create_dir(inner, recursive=True)
    manifest = f"{folder}/manifest"
    rows.mapInArrow(write, MANIFEST).write.parquet(manifest)
    return open_manifest(docs.sparkSession, folder)


MANIFEST_ARROW = pa.schema(
    [("part", pa.int32()), ("number", pa.int32()), ("path", pa.string()), ("first_doc", pa.int64()), ("documents", pa.int64()), ("tokens", pa.int64())]
)


def open_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The files in order, each with the tokens of all earlier files
    (``before``).  One small row per file of eight million tokens."""
    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0).cast("long")))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Per document, read back from the files: ``doc_id``, ``start`` among all
    tokens, ``n_tokens``, and ``ids_crc32`` of its ids as little-endian
    unsigned 32-bit integers."""
    tasks = max(1, min(10_000, manifest.count()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, inner = open_store(row["path"])
                with store.open_input_file(inner) as file:
                    body = TokenFile(file.read())
                found = [(doc, row["before"] + start, len(ids), zlib.crc32(ids.tobytes())) for doc, start, ids in body.documents()]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    files = manifest.select("path", "before").repartition(tasks)
    return files.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
