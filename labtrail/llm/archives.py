"""Write web pages to dictionary-compressed WARC archives and read them back.

An archive begins with a skippable frame that holds a Zstandard dictionary
built from the archive's own records; every record after it is a frame of its
own, compressed with that dictionary.  Pages whose payload another page stores
already become revisit records without a body.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.llm.storage import saved
from labtrail.session import fresh_workspace, local_path

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20
READ_BYTES = 1 << 20
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_COLUMNS = ("page_id long, url string, record_type string, refers_to long, "
                  "payload_bytes long, payload_digest string, payload binary")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit of page ``original`` if that is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if original is not None else http + payload
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "")
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}",
        *([] if original is None else [f"WARC-Refers-To: <urn:page:{original}>", f"WARC-Profile: {IDENTICAL}"]),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}", "", ""]
    return "\r\n".join(head).encode() + body + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary from evenly spaced records, SAMPLE_BYTES in total at most."""
    step = max(1, -(-sum(map(len, records)) // SAMPLE_BYTES))
    samples = [r[:SAMPLE_BYTES] for r in records[::step]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:  # too few or too similar to train on: their text itself serves
        return zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path in it."""
    local = local_path(uri)
    return (fs.LocalFileSystem(), local) if local else fs.FileSystem.from_uri(uri)


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as .warc.zst files below ``folder``; list the files.

    Returns file and records, one row per archive; only listed files count, as a
    task that was lost and run again leaves a stray one.  The payload is the html in
    UTF-8; null is empty.  Of equal payloads of at least ``min_bytes`` bytes the
    largest page_id is stored and the others refer to it; rows that repeat that
    page_id are stored too.  An empty table gives no archives.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha1", F.unhex(F.sha1("payload")))
    keepers = (
        rows.filter(F.octet_length("payload") >= min_bytes)
        .groupBy(F.col("sha1").alias("_sha1")).agg(F.max("page_id").alias("keeper"))
    )
    records = rows.join(keepers, F.col("sha1") == F.col("_sha1"), "left").select(
        "page_id", "url", "payload", "sha1", F.when(F.col("keeper") != F.col("page_id"), F.col("keeper")).alias("original"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = store(f"{folder}/{uuid.uuid4().hex}.warc.zst")
        out, compressor, count = None, None, 0
        for batch in batches:
            made = [record(r["page_id"], r["url"], r["payload"], base64.b32encode(r["sha1"]).decode(), r["original"], date)
                    for r in batch.to_pylist()]
            if made and out is None:
                words = build_dictionary(made)
                compressor = zstandard.ZstdCompressor(level=3, dict_data=words)
                system.create_dir(path.rpartition("/")[0], recursive=True)
                out = system.open_output_stream(path, compression=None)
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(words.as_bytes())) + words.as_bytes())
            for one in made:
                out.write(compressor.compress(one))
            count += len(made)
        if out is not None:
            out.close()
            name = f"{folder}/{path.rpartition('/')[2]}"
            yield pa.record_batch([pa.array([name]), pa.array([count])], names=["file", "records"])

    return saved(records.mapInArrow(write, "file string, records long"), "archives")


def frames(stream: pa.NativeFile) -> Iterator[bytes]:
    """The records of an archive, one at a time."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary")
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stream.read(size)))
    rest = stream.read(READ_BYTES)
    while rest:
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not rest:
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else stream.read(READ_BYTES)
        yield b"".join(parts)
        rest = rest or stream.read(READ_BYTES)


def parse(one: bytes) -> dict:
    """The fields of a record, as in RECORD_COLUMNS."""
    head, _, body = one.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(text) if (text := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"), "payload": None if revisit else payload,
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit
        else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
    }


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the listed files: RECORD_COLUMNS.

    Size and digest of a response are those of the payload as read; a revisit
    has no payload and tells those of the page it refers to.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("file").to_pylist():
                system, path = store(name)
                with system.open_input_stream(path, compression=None) as stream:
                    rows, size = [], 0
                    for one in frames(stream):
                        rows.append(parse(one))
                        size += len(one)
                        if size > 16 * READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.repartition(max(1, archives.count())).mapInArrow(read, RECORD_COLUMNS)


def archive_folder(pages: DataFrame) -> str:
    """A new folder for archives below the shared checkpoint folder."""
    return f"{fresh_workspace(pages.sparkSession, 'llm')}/warc"
