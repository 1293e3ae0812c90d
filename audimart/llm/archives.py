"""WARC archives of web pages in seekable Zstandard bundles.

A bundle is a file of independent Zstandard frames, each holding whole WARC
records, followed by a seek table in a skippable frame (so any Zstandard tool
reads the file as one stream, and the table tells where each frame starts).
An index maps every record to its bundle, frame and offset within the frame:
one record costs one ranged read and the decompression of one frame.

Pages with equal payloads are stored once. The page with the largest id is the
``response``; the others are ``revisit`` records that name it and carry its
HTTP headers without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audimart.session import materialize, qualified

# Uncompressed bytes after which a frame, and compressed bytes after which a bundle, is closed.
FRAME_BYTES = 256 * 1024
BUNDLE_BYTES = 256 * 1024 * 1024

# Numbers of the seekable format: skippable frame, seek table footer.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1

_INDEX = "record_id string, page_id long, bundle string, frame int, frame_offset long, frame_bytes long, record_offset long, record_bytes long"
_RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload string"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a bundle and its path there."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, response_id: int | None, revisit: bool, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": _record_id(response_id, digest) if revisit else None,
        "WARC-Profile": _SAME_PAYLOAD if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


class _Bundle:
    """One bundle being written: a frame in memory, the seek table and the index so far."""

    def __init__(self, folder: str):
        self.path = f"{folder}/pages-{uuid.uuid4().hex}.warc.zst"
        system, path = _open(self.path)
        system.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self._out = system.open_output_stream(path, compression=None)
        self._records: list[tuple[str, int | None, bytes]] = []
        self._held = 0
        self._frames: list[tuple[int, int]] = []
        self.size = 0
        self.index: list[tuple] = []

    def add(self, record_id: str, page_id: int | None, record: bytes) -> None:
        self._records.append((record_id, page_id, record))
        self._held += len(record)
        if self._held >= FRAME_BYTES:
            self._close_frame()

    def _close_frame(self) -> None:
        if not self._records:
            return
        data = b"".join(r for _, _, r in self._records)
        frame = zstandard.compress(data, 3)
        at = 0
        for record_id, page_id, record in self._records:
            self.index.append((record_id, page_id, self.path, len(self._frames), self.size, len(frame), at, len(record)))
            at += len(record)
        self._out.write(frame)
        self._frames.append((len(frame), len(data)))
        self.size += len(frame)
        self._records, self._held = [], 0

    def close(self) -> None:
        self._close_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self._frames) + struct.pack("<IBI", len(self._frames), 0, _SEEKABLE)
        self._out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self._out.close()


def seek_table(bundle: str) -> list[tuple[int, int]]:
    """Compressed and uncompressed size of each frame, read from the end of a bundle."""
    system, path = _open(bundle)
    with system.open_input_file(path) as f:
        size = f.size()
        frames, _, magic = struct.unpack("<IBI", f.read_at(9, size - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{bundle} has no seek table")
        return list(struct.iter_unpack("<II", f.read_at(8 * frames, size - 9 - 8 * frames)))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_bytes: int = 0) -> DataFrame:
    """Write one record per row of ``pages`` to bundles in ``folder``; returns the stored index.

    A null payload counts as empty, a null url leaves its field out. Payloads
    under ``min_bytes`` are always stored as responses. Of equal payloads the
    largest id is the response, a null id only if there is no other; rows that
    repeat that id are responses too. Each task writes bundles under names of
    its own, and the index holds those of the tasks that succeeded, so a task
    that runs twice does no harm.
    """
    folder = qualified(pages.sparkSession, folder)
    payload = F.encode(F.coalesce(html_col, F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    responses = materialize(rows.groupBy("digest").agg(F.max("page_id").alias("response_id")), "page-responses")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            for page_id, url, content, sha1, response_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                bundle = bundle or _Bundle(folder)
                digest = base64.b32encode(sha1).decode()
                revisit = len(content) >= min_bytes and page_id != response_id
                bundle.add(_record_id(page_id, digest), page_id, _record(page_id, url, content, digest, response_id, revisit, date))
                if bundle.size >= BUNDLE_BYTES:
                    bundle.close()
                    yield _index_batch(bundle)
                    bundle = None
        if bundle:
            bundle.close()
            yield _index_batch(bundle)

    joined = rows.join(responses, "digest").select("page_id", "url", "payload", "digest", "response_id")
    return materialize(joined.mapInArrow(written, _INDEX), "archive-index")


def _index_batch(bundle: _Bundle) -> pa.RecordBatch:
    text, long = pa.string(), pa.int64()
    kinds = [text, long, text, pa.int32(), long, long, long, long]
    names = [f.split()[0] for f in _INDEX.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*bundle.index, strict=True), kinds, strict=True)], names)


def _parse(record: bytes) -> tuple:
    """A record's fields; a response's payload is checked against its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(next(line[16:] for line in http.split(b"\r\n") if line.startswith(b"Content-Length: ")))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")

    def page(urn: str) -> int | None:
        number = urn.split(":")[2]
        return int(number) if number else None

    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"payload of {fields['WARC-Record-ID']} differs from its digest")
    return (
        page(fields["WARC-Record-ID"]),
        fields.get("WARC-Target-URI"),
        fields["WARC-Type"],
        page(fields["WARC-Refers-To"]) if revisit else None,
        size,
        digest,
        None if revisit else payload.decode(),
    )


def read_archives(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists, frame by frame; a revisit has no payload of its own."""
    frames = index.groupBy("bundle", "frame_offset", "frame_bytes").agg(
        F.sort_array(F.collect_list(F.struct("record_offset", "record_bytes"))).alias("records")
    )
    names = [f.split()[0] for f in _RECORD.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64()}
    schema = pa.schema([(f.split()[0], kinds[f.split()[1]]) for f in _RECORD.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = _open(row["bundle"])
                with system.open_input_file(path) as f:
                    data = zstandard.decompress(f.read_at(row["frame_bytes"], row["frame_offset"]))
                found = (_parse(data[r["record_offset"] : r["record_offset"] + r["record_bytes"]]) for r in row["records"])
                yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in found], schema)

    # The list of frames is short but stands for much data: it is dealt to all tasks.
    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return frames.repartition(parts, "bundle", "frame_offset").mapInArrow(read, _RECORD)
