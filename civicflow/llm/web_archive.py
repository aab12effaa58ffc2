"""Web archives packed in ZIP files, written and read without extraction.

A package holds ``archive/data.warc.gz``, whose records are compressed one by
one, and ``indexes/index.cdxj`` with each record's place.  Both are stored as
they are, so a record is found through the package's directory and the index,
and read as one range of the file.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import json
import re
import struct
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.storage import new_file
from civicflow.sources.store import open_store

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES = 256 << 20
READ_BYTES = 16 << 20
MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One WARC record.  A revisit keeps the HTTP header, which tells the
    payload's length, and leaves the payload to the record it refers to."""
    name = lambda n: f"<urn:page:{'' if n is None else n}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Target-URI": re.sub(r"\s", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url or "about:blank"),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if first is not None:
        head |= {"WARC-Refers-To": name(first), "WARC-Profile": REVISIT_PROFILE}
    block = http if first is not None else http + payload
    lines = "".join(f"{k}: {v}\r\n" for k, v in (head | {"Content-Length": len(block)}).items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> dict:
    """Fields of one record; the digest of a response is checked."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(re.search(rb"(?i)content-length: *(\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload doesn't fit its digest")
    number = lambda name: int(m[1]) if (m := re.search(r"urn:page:(-?\d+)", fields.get(name, ""))) else None
    return {
        "page_id": number("WARC-Record-ID"),
        "target_uri": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_bytes": length,
        "payload_digest": digest,
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Writes a record per page into packages; returns their ``path``.

    Of pages with equal payloads of 100 bytes or more, the one with the
    smallest id is a response and the others revisit it.  A null payload is
    empty.  Only digests are grouped; a task writes a package per 256 MB.
    """
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(F.col(key).cast("long").alias("id"), F.col(url).cast("string").alias("url"), body.alias("body"), F.sha2(body, 256).alias("digest"))
    copies = (
        rows.filter(F.octet_length("body") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    rows = rows.join(copies, "digest", "left").withColumn("first", F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (r for batch in batches for part in range(0, len(batch), 500) for r in batch.slice(part, 500).to_pylist())
        record = next(records, None)
        while record is not None:
            path = new_file(folder, "pages", ".wacz")
            store, inner = open_store(path)
            lines, at = [], 0
            with store.open_output_stream(inner) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(DATA, "w", force_zip64=True) as member:
                    while record is not None and at < PACKAGE_BYTES:
                        raw = record_bytes(record["id"], record["url"], record["body"].encode(), record["digest"], record["first"], date)
                        member.write(packed := gzip.compress(raw, 4, mtime=0))
                        lines.append(json.dumps({"id": record["id"], "offset": at, "length": len(packed)}))
                        at += len(packed)
                        record = next(records, None)
                package.writestr(INDEX, "\n".join(lines))
            yield pa.RecordBatch.from_pydict({"path": [path]})

    store, inner = open_store(folder)
    store.create_dir(inner, recursive=True)
    rows.mapInArrow(write, "path string").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema("path string").parquet(f"{folder}/manifest")


def package_members(file: pa.NativeFile) -> dict[str, tuple[int, int, int]]:
    """Per member of a ZIP file: the start of its bytes, its size, and its
    compression, from the central directory in either format."""
    size = file.size()
    tail = file.read_at(min(size, 65_557), max(0, size - 65_557))
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    length, start = struct.unpack_from("<II", tail, end + 12)
    count = struct.unpack_from("<H", tail, end + 10)[0]
    if 0xFFFFFFFF in (length, start) or count == 0xFFFF:
        where = struct.unpack_from("<Q", tail, tail.rfind(b"PK\x06\x07", 0, end) + 8)[0]
        length, start = struct.unpack_from("<QQ", file.read_at(56, where), 40)
    directory, at, members = file.read_at(length, start), 0, {}
    while at < length:
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, full, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        offset = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra, i = directory[at + 46 + name_size :][:extra_size], 0
        while i + 4 <= len(extra):
            tag, n = struct.unpack_from("<HH", extra, i)
            if tag == 1:  # 64-bit values of the fields that are all ones, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, i + 4))
                full, packed, offset = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, offset))
            i += 4 + n
        local = struct.unpack_from("<HH", file.read_at(30, offset), 26)
        members[name] = offset + 30 + sum(local), packed, method
        at += 46 + name_size + extra_size + note_size
    return members


def read_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places of all records of the packages."""
    for batch in batches:
        for path in batch.column("path").to_pylist():
            store, inner = open_store(path)
            with store.open_input_file(inner) as file:
                members = package_members(file)
                data, index = members[DATA], members[INDEX]
                if data[2] or index[2]:
                    raise ValueError(f"{path}: the archive is not stored as it is")
                lines = file.read_at(index[1], index[0]).decode().split("\n")
            for i in range(0, len(lines), 50_000):
                rows = [json.loads(x) for x in lines[i : i + 50_000]]
                yield pa.RecordBatch.from_pydict(
                    {"path": [path] * len(rows), "at": [data[0] + r["offset"] for r in rows], "length": [r["length"] for r in rows]}
                )


RECORD = "page_id bigint, target_uri string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
_RECORD_ARROW = pa.schema(
    [("page_id", pa.int64()), ("target_uri", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
)


def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads records in the order of their places, neighbours in one range."""

    def read(path: str, run: list[tuple[int, int]]) -> pa.RecordBatch:
        store, inner = open_store(path)
        start = run[0][0]
        with store.open_input_file(inner) as file:
            raw = file.read_at(run[-1][0] + run[-1][1] - start, start)
        return pa.RecordBatch.from_pylist([parse_record(gzip.decompress(raw[a - start : a - start + n])) for a, n in run], _RECORD_ARROW)

    run, of = [], None
    for batch in batches:
        for path, at, length in zip(*(batch.column(c).to_pylist() for c in ("path", "at", "length"))):
            if run and (path != of or at != sum(run[-1]) or at - run[0][0] > 1 << 20):
                yield read(of, run)
                run = []
            run.append((at, length))
            of = path
    if run:
        yield read(of, run)


def read_archives(packages: DataFrame) -> DataFrame:
    """The records of the packages at each ``path``, found through their
    directories and indexes and read by range.  A revisit has no payload; its
    length and digest are those of the full one."""
    files = packages.select("path").repartition(max(1, min(10_000, packages.count())))
    places = files.mapInArrow(read_index, "path string, at bigint, length bigint")
    stretch = F.floor(F.col("at") / READ_BYTES)
    return places.repartition("path", stretch).sortWithinPartitions("path", "at").mapInArrow(read_records, RECORD)
