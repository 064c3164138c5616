"""WARC archives compressed with Zstandard: one frame for each record, and the dictionary in a leading skippable frame.

Pages with equal payloads are stored once: the one with the largest id is a response, the others revisit it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.llm.storage import shared_folder, written

DICTIONARY_FRAME = 0x184D2A5D
CHUNK = 1 << 20
#: Compressed bytes after which a task begins a new archive.
ARCHIVE_BYTES = 1 << 30
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary"


class DamagedArchive(ValueError):
    """An archive that breaks the format: the message says where and how."""


def record_bytes(record_id: str, url: str, payload: bytes, refers_to: str | None) -> bytes:
    """A response record, or with refers_to a revisit, which has the HTTP header but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    headers = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": "".join(url.split()), "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        **({"WARC-Profile": PROFILE, "WARC-Refers-To": f"<{refers_to}>"} if refers_to else {}), "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    return "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items()), "", ""]).encode() + block + b"\r\n\r\n"


def dictionary_of(samples: list[bytes], size: int = 16_384) -> bytes:
    """A trained dictionary, or the samples' own bytes where there are too few to train one."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size].ljust(8, b" ")


def _write(folder: str):
    """Archives of a partition's rows (record_id, url, payload, refers_to); a row (archive, records) for each."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, count, number, frames = None, 0, 0, None
        for batch in batches:
            for lo in range(0, batch.num_rows, 200):
                records = [record_bytes(r["record_id"], r["url"], r["payload"], r["refers_to"]) for r in batch.slice(lo, 200).to_pylist()]
                if out is None:
                    name = f"{task.partitionId():06d}-{task.taskAttemptId()}-{number}.warc.zst"
                    out, count, number = store.open_output_stream(f"{root}/{name}"), 0, number + 1
                    words = dictionary_of(records)
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(words)) + words)
                    frames = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(words), write_checksum=True)
                for record in records:
                    out.write(frames.compress(record))
                count += len(records)
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [count]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [count]})

    return of


def write_archives(pages: DataFrame) -> DataFrame:
    """Write pages (page_id, url, html) to archives in the shared folder; (archive, records) lists those of the tasks that counted.

    A null html is an empty payload, a null url an empty one. Rows that repeat a page_id and its payload
    are all responses, and so are those without a page_id. Other columns are ignored.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    first = rows.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    records = rows.join(first, "digest", "left").select(name("page_id").alias("record_id"), "url", "payload", F.when(F.col("kept") != F.col("page_id"), name("kept")).alias("refers_to"))
    return written(records.mapInArrow(_write(shared_folder(pages.sparkSession, "archives")), "archive string, records long"), "archive-list")


def _frames(read) -> Iterator[bytes]:
    """The content of each frame after the dictionary; `read(n)` gives the next bytes of the archive."""
    head = read(8)
    magic, size = struct.unpack("<II", head) if len(head) == 8 else (0, 0)
    words = read(size) if magic == DICTIONARY_FRAME else b""
    if magic != DICTIONARY_FRAME or len(words) != size:
        raise DamagedArchive("no dictionary frame at the start")
    if words[:4] == zstandard.FRAME_HEADER:
        words = zstandard.ZstdDecompressor().decompressobj().decompress(words)
    frames = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words))
    rest = read(CHUNK)
    while rest:
        frame, parts = frames.decompressobj(), []
        while not frame.eof:
            if not rest:
                raise DamagedArchive("the last frame is cut off")
            try:
                parts.append(frame.decompress(rest))
            except zstandard.ZstdError as e:
                raise DamagedArchive(f"a frame can't be decoded: {e}") from e
            rest = frame.unused_data if frame.eof else read(CHUNK)
        yield b"".join(parts)
        rest = rest or read(CHUNK)


def _fields(head: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    pairs = [line.partition(":") for line in lines]
    if any(not colon or not name.strip() for name, colon, _ in pairs):
        raise DamagedArchive("a header line has no name")
    return first, {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(frame: bytes) -> dict:
    """The record of a frame, its version, headers, lengths and digest checked."""
    head, gap, rest = frame.partition(b"\r\n\r\n")
    version, fields = _fields(head)
    if not gap or not version.startswith("WARC/1."):
        raise DamagedArchive("a frame doesn't begin with a WARC header")
    if missing := [k for k in ("warc-type", "warc-record-id", "warc-date", "content-length") if k not in fields]:
        raise DamagedArchive(f"a record lacks {', '.join(missing)}")
    if not fields["content-length"].isdecimal() or len(rest) != int(fields["content-length"]) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise DamagedArchive(f"record {fields['warc-record-id']} is not as long as it says")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    size, digest = int(_fields(http)[1].get("content-length", len(payload))), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    kind, revisit = fields["warc-type"], fields["warc-type"] == "revisit"
    if not revisit and (len(payload) != size or digest and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise DamagedArchive(f"record {fields['warc-record-id']} has another payload than it says")
    refers = fields.get("warc-refers-to")
    return {
        "record_id": fields["warc-record-id"].strip("<>"), "record_type": kind, "url": fields.get("warc-target-uri"), "refers_to": refers and refers.strip("<>"),
        "payload_digest": digest, "payload_bytes": size, "payload": None if revisit else payload,
    }


def _read(with_payload: bool):
    kinds = pa.schema([(k, pa.int64() if t == "long" else pa.binary() if t == "binary" else pa.string()) for k, t in (x.split() for x in RECORD.split(", "))])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("archive").to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            rows, held = [], 0
            with store.open_input_stream(name) as archive:
                try:
                    for record in map(parse_record, _frames(archive.read)):
                        rows.append(record if with_payload else record | {"payload": None})
                        held += len(rows[-1]["payload"] or b"") + 200
                        if held > CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, kinds)
                            rows, held = [], 0
                except DamagedArchive as e:
                    raise DamagedArchive(f"{path}: {e}") from e
            yield pa.RecordBatch.from_pylist(rows, kinds)

    return of


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of archives (archive: path), each archive read as a stream by one task.

    A damaged archive stops the job with DamagedArchive. A revisit's payload is null; its digest and
    length are those of the payload it refers to. Without with_payload that column is null throughout.
    """
    spread = archives.select("archive").repartition(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")), "archive")
    return spread.mapInArrow(_read(with_payload), RECORD)
