"""WARC archives whose records are compressed one by one with a shared Zstandard dictionary.

A file begins with a skippable frame that holds the dictionary; every record is a frame of its own after it. Pages with
equal payloads are stored once: the first is a response, the others revisit it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleforge.llm.tables import read_table, small_side, stored
from candleforge.session import new_work_dir

#: The skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: At most about this many records, and this much of each, teach the dictionary.
SAMPLE, SAMPLE_BYTES = 500, 16 << 10
#: An archive is closed when it holds this much.
ARCHIVE_BYTES = 128 << 20
DATE = "2026-12-01T00:00:00Z"
NAME = "urn:page:"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the headers of the answer and leaves out its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{NAME}{page_id}>",
        f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{NAME}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from a bounded sample of records; empty if there are too few."""
    share = F.lit(1_000_000 * SAMPLE / max(SAMPLE, pages.count()))
    few = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < share).select("page_id", "url", F.substring("html", 1, SAMPLE_BYTES // 4).alias("html"))
    samples = [record(r.page_id or 0, r.url, (r.html or "").encode(), None) for r in few.limit(2 * SAMPLE).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives into a shared folder; returns their paths and sizes.

    Of equal payloads of ``least_bytes`` or more, the one with the smallest page_id is a response and the others revisit
    it. Null html is an empty payload. Rows without a page_id are left out, as nothing could refer to them. A task that
    runs again writes new files, and only files of finished tasks are returned.
    """
    pages = pages.where("page_id is not null").select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    shared = pages.where(F.octet_length("html") >= least_bytes).select("page_id", F.sha1("html").alias("digest"))
    shared = stored(shared, "payloads")
    first = shared.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = stored(shared.join(first, "digest").where("page_id != refers_to").select("page_id", "refers_to").distinct(), "revisits")
    rows = pages.join(small_side(again, again.count()), "page_id", "left").select("page_id", "url", "html", "refers_to")
    dictionary = train_dictionary(pages)

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = _file_system(folder)
        shape = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else zstandard.ZstdCompressor()
        out, path, size = None, "", 0
        for frame in frames:
            for page_id, url, html, refers_to in frame.itertuples(index=False):
                if out is None:
                    path, size = f"{root}/{uuid.uuid4().hex}.warc.zst", 0
                    out = system.open_output_stream(path)
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                packed = shape.compress(record(page_id, url, html.encode("utf-8", "replace"), None if pd.isna(refers_to) else int(refers_to)))
                out.write(packed)
                size += len(packed)
                if size > ARCHIVE_BYTES:
                    out.close()
                    yield pd.DataFrame({"path": [path], "bytes": [size]})
                    out = None
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "bytes": [size]})

    system, root = _file_system(folder)
    system.create_dir(root)
    return stored(rows.mapInPandas(write, "path string, bytes long"), "archives")


def records(data: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an open archive, one at a time."""
    _, length = struct.unpack("<II", data.read(8))
    dictionary = data.read(length)
    shape = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else zstandard.ZstdDecompressor()
    text = io.BufferedReader(shape.stream_reader(data, read_across_frames=True), 1 << 20)
    while text.readline():
        fields = {}
        while line := text.readline().strip():
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = text.read(int(fields["Content-Length"]))
        text.read(4)
        yield fields, block


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record: page_id, payload_bytes, payload_digest, record_type, refers_to.

    A response's payload must have the digest that its header states.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, _ = _file_system(folder)
        for path in (path for frame in frames for path in frame["path"]):
            rows = []
            with system.open_input_stream(path) as data:
                for fields, block in records(data):
                    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    head, _, payload = block.partition(b"\r\n\r\n")
                    if kind == "response" and payload_digest(payload) != digest:
                        raise ValueError(f"{path}: record {fields['WARC-Record-ID']} is damaged")
                    size = int(re.search(rb"Content-Length: (\d+)", head)[1])
                    refers = fields.get("WARC-Refers-To")
                    rows.append((int(fields["WARC-Record-ID"][1:-1].removeprefix(NAME)), size, digest, kind, refers and int(refers[1:-1].removeprefix(NAME))))
            out = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
            yield out.astype({"refers_to": "Int64"})

    spread = archives.select("path").repartition(max(1, archives.count()), "path")
    return spread.mapInPandas(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to archives in the shared folder, and what the archives hold."""
    folder = new_work_dir(spark, "warc")
    return read_archives(write_archives(read_table(spark, data_dir, "pages"), folder), folder)
