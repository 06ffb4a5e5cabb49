"""Web archives (WARC 1.1; 1.0 is read too) with Zstandard compression: one frame per record.

An archive starts with a skippable frame that holds the dictionary its records are
compressed with. The reader loads it, then decodes frame by frame, so it needs memory for one
record only, and checks every record's headers, lengths and payload digest.

Every task writes archives of its own under a fresh name and reports them; a task that runs
twice leaves a file that nobody reads. Archives are opened with ``pyarrow.fs``, so the folder
may be any shared one that it knows (file, hdfs, s3, gs).
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION = b"WARC/1.1\r\n"
SKIPPABLE_DICTIONARY = 0x184D2A5D
DICTIONARY_BYTES = 16 << 10
TRAINED_ON = 64
CHUNK = 1 << 20
READ_VERSIONS = (b"WARC/1.0\r\n", VERSION)
NEEDED = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")
RECORD_FIELDS = (
    "record_id string, record_type string, uri string, payload_bytes long, payload_digest string, refers_to string, payload binary"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _headers(pairs: Iterable[tuple[str, str | int | None]]) -> bytes:
    written = (f"{k}: {re.sub(r'[\x00-\x1f\x7f]', lambda c: f'%{ord(c[0]):02X}', str(v))}\r\n" for k, v in pairs if v is not None)
    return "".join(written).encode("utf-8", "replace")


def write_record(record_id: str, uri: str | None, date: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """A response record, or with ``refers_to`` a revisit, which leaves the payload out."""
    http = b"HTTP/1.1 200 OK\r\n" + _headers([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))]) + b"\r\n"
    block = http if refers_to else http + payload
    fields = [
        ("WARC-Type", "revisit" if refers_to else "response"),
        ("WARC-Record-ID", f"<{record_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", uri),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("WARC-Refers-To", f"<{refers_to}>" if refers_to else None),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to else None),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ]
    return VERSION + _headers(fields) + b"\r\n" + block + b"\r\n\r\n"


def _read_headers(lines: bytes) -> dict[str, str]:
    """Header values by lower-case name; a line that starts with a blank goes on with the last."""
    fields = {}
    for line in re.sub(rb"\r\n[ \t]+", b" ", lines).decode("utf-8", "replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError(f"not a header: {line[:80]!r}")
        fields[name.strip().lower()] = value.strip(" \t")
    return fields


def read_record(record: bytes) -> dict:
    """Read and check one record of version 1.0 or 1.1; raises ValueError if it breaks the format.

    The payload is what follows the HTTP headers or, in a record without any, the whole block.
    """
    head, gap, rest = record.partition(b"\r\n\r\n")
    if not record.startswith(READ_VERSIONS) or not gap:
        raise ValueError("no WARC 1.0 or 1.1 header")
    fields = _read_headers(head[len(VERSION) :])
    if missing := [k for k in NEEDED if k.lower() not in fields]:
        raise ValueError(f"headers missing: {', '.join(missing)}")
    length = int(fields["content-length"])
    block, end = rest[:length], rest[length:]
    if len(block) != length or end != b"\r\n\r\n":
        raise ValueError(f"the block is not {length} bytes long")
    http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    size = re.search(rb"\r\nContent-Length:[ \t]*(\d+)", http, re.IGNORECASE)
    kind, of_payload = fields["warc-type"].lower(), fields.get("warc-payload-digest", "")
    digest = of_payload[5:].upper() if of_payload.lower().startswith("sha1:") else None
    if kind == "response" and "warc-truncated" not in fields:
        if (size and int(size[1]) != len(payload)) or (digest and payload_digest(payload) != digest):
            raise ValueError("the payload is not what its headers say")
    refers_to = fields.get("warc-refers-to")
    return {
        "record_id": fields["warc-record-id"].strip("<>"),
        "record_type": kind,
        "uri": fields.get("warc-target-uri"),
        "payload_bytes": int(size[1]) if size else len(payload),
        "payload_digest": digest,
        "refers_to": refers_to and refers_to.strip("<>"),
        "payload": None if kind == "revisit" else payload,
    }


def train_dictionary(records: list[bytes]) -> bytes | None:
    """A compression dictionary for such records; None if they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return None


def write_archive(out: BinaryIO, records: Iterator[bytes]) -> int:
    """Write the dictionary and then a frame for each record; returns their number."""
    first = [r for _, r in zip(range(TRAINED_ON), records)]
    dictionary = train_dictionary(first)
    if dictionary:
        out.write(SKIPPABLE_DICTIONARY.to_bytes(4, "little") + len(dictionary).to_bytes(4, "little") + dictionary)
    with_it = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compress, n = zstandard.ZstdCompressor(dict_data=with_it, write_checksum=True).compress, 0
    for part in (first, records):
        for record in part:
            out.write(compress(record))
            n += 1
    return n


def read_archive(source: BinaryIO) -> Iterator[bytes]:
    """The records of an archive, one frame at a time."""
    data, dictionary = source.read(8), None
    if int.from_bytes(data[:4], "little") == SKIPPABLE_DICTIONARY:
        size = int.from_bytes(data[4:], "little")
        found = source.read(size)
        if len(found) != size:
            raise ValueError("the dictionary frame is cut off")
        if found[:4] == zstandard.FRAME_HEADER:  # a dictionary may itself be compressed
            found = zstandard.ZstdDecompressor().decompressobj().decompress(found)
        dictionary, data = zstandard.ZstdCompressionDict(found), b""
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data := data or source.read(CHUNK):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("the last record is cut off")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else source.read(CHUNK)
        yield b"".join(parts)


def write_archives(records: DataFrame, folder: str, date: str) -> DataFrame:
    """Write rows of (record_id, uri, payload, refers_to) as archives under ``folder``.

    Returns the archives: ``path``, ``records``. The files are written whenever the result is
    computed, so store it before use. A null payload is an empty one.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (r for b in batches for r in b.itertuples(index=False))
        first = next(rows, None)
        if first is None:
            return
        files, base = fs.FileSystem.from_uri(folder)
        name = f"{uuid.uuid4().hex}.warc.zst"
        files.create_dir(base, recursive=True)
        all_rows = (r for part in ([first], rows) for r in part)
        with files.open_output_stream(f"{base}/{name}") as out:
            n = write_archive(out, (write_record(r.record_id, r.uri, date, r.payload or b"", r.refers_to) for r in all_rows))
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [n]})

    return records.select("record_id", "uri", "payload", "refers_to").mapInPandas(write, "path string, records long")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives named in column ``path``: record_id, record_type, uri,
    payload_bytes, payload_digest, refers_to and payload (null for revisits).

    Archives are dealt out over the cluster and streamed. A damaged one raises ValueError.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for b in batches for p in b["path"]):
            files, name = fs.FileSystem.from_uri(path)
            rows, size = [], 0
            with files.open_input_stream(name) as source:
                for i, record in enumerate(read_archive(source)):
                    try:
                        rows.append(read_record(record))
                    except ValueError as e:
                        raise ValueError(f"{path}, record {i}: {e}") from e
                    size += len(record)
                    if size > 8 * CHUNK:
                        yield pd.DataFrame(rows)
                        rows, size = [], 0
            if rows:
                yield pd.DataFrame(rows)

    spread = archives.select("path").repartition(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")
    return spread.mapInPandas(read, RECORD_FIELDS)


def page_records(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", min_revisit_bytes: int = 0) -> DataFrame:
    """Pages as rows of (record_id, uri, payload, refers_to) for ``write_archives``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the smallest
    key is written in full and the others refer to it. Rows that repeat that key are written
    in full too. Null html is an empty payload, and a null url leaves its header out; a null
    key is no one's reference.
    """
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(c.cast("string"), F.lit("none")))
    rows = pages.select(
        F.col(key).alias("key"), F.col(url).alias("uri"), F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8").alias("payload")
    ).withColumn("same", F.sha1("payload"))
    equal = rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("same")
    equal = equal.agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").select("same", "first")
    rows = rows.join(equal, "same", "left")
    revisits = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("key"))
    return rows.select(name(F.col("key")).alias("record_id"), "uri", "payload", F.when(revisits, name(F.col("first"))).alias("refers_to"))
