"""Web records in WARC files packaged as ZIP archives, written and read in parallel.

An archive holds two stored members: ``archive/data.warc`` and
``indexes/index.cdxj``, one JSON line for each record with its offset and
length. Readers parse the ZIP directory at the end of an archive (with its
64-bit form), find the members and fetch single records by byte range; nothing
is extracted.

Archives lie in a folder that all executors reach. A retried task writes new
files; only files that the returned table names belong to the result.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.sources.files import checkpoint_dir

ARCHIVE_BYTES = 256 << 20  # a new archive begins beyond this
READ_BYTES = 16 << 20  # of payloads handed over at once
BROADCAST_DIGESTS = 500_000  # of repeated payloads, about 60 bytes each
DATA, INDEX = "archive/data.warc", "indexes/index.cdxj"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVES = "archive string, records long"
RECORDS = ("record_id string, record_type string, url string, refers_to string, "
           "payload_digest string, payload_bytes long, payload binary")


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path such as Spark uses, and the path on it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if ":/" in path else f"file://{path}")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(record_id: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    body = http if refers_to else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
            "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head.append(f"Content-Length: {len(body)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _write(folder: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_folder(folder)
        store.create_dir(root, recursive=True)
        records = (r for batch in batches for r in batch.itertuples(index=False))
        record = next(records, None)
        while record is not None:
            name, offset, index = f"{uuid.uuid4().hex}.wacz", 0, []
            with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w") as packed:
                with packed.open(DATA, "w", force_zip64=True) as data:
                    while record is not None and offset < ARCHIVE_BYTES:
                        raw = _record(record.record_id, record.url, bytes(record.payload), record.refers_to)
                        data.write(raw)
                        index.append(json.dumps({"id": record.record_id, "offset": offset, "length": len(raw)}))
                        offset += len(raw)
                        record = next(records, None)
                packed.writestr(INDEX, "\n".join(index))
            yield pd.DataFrame({"archive": [f"{folder}/{name}"], "records": [len(index)]})
    return run


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", least_bytes: int = 0) -> DataFrame:
    """Write one record for each row of ``pages`` and return (archive, records).

    Of equal payloads of at least ``least_bytes`` bytes, the one with the
    smallest id is stored as a response and the others as revisits of it.

    A NULL payload is empty. A NULL url leaves its header out. Rows with a
    NULL id are stored last among equals; if no row of a payload has an id,
    all are responses. Rows that repeat the smallest id are all responses. An
    empty table writes no archive; other columns are ignored.
    """
    checkpoint_dir(pages.sparkSession)
    rows = pages.select(F.col(id_column).cast("string").alias("name"), F.col(id_column).alias("id"),
                        F.col(url_column).alias("url"),
                        F.coalesce(F.col(payload_column).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.when(F.length("payload") >= least_bytes, F.sha1("payload")))
    firsts = (rows.where("digest IS NOT NULL").groupBy("digest")
              .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
              .select(F.col("digest").alias("d"), "first").checkpoint())
    if firsts.count() <= BROADCAST_DIGESTS:
        firsts = F.broadcast(firsts)
    refers = F.when(~F.col("id").eqNullSafe(F.col("first")), F.concat(F.lit("urn:page:"), F.col("first").cast("string")))
    named = (rows.join(firsts, F.col("digest") == F.col("d"), "left")
             .select(F.concat(F.lit("urn:page:"), F.coalesce("name", F.lit(""))).alias("record_id"), "url", "payload",
                     F.when(F.col("first").isNotNull(), refers).alias("refers_to")))
    return named.mapInPandas(_write(folder), ARCHIVES).checkpoint()


def zip_members(source) -> dict[str, tuple[int, int]]:
    """(offset, length) of the bytes of every stored member of a seekable ZIP file."""
    size = source.size() if hasattr(source, "size") else source.seek(0, 2)

    def at(offset: int, length: int) -> bytes:
        source.seek(offset)
        return source.read(length)

    tail_from = max(0, size - 65_557)  # the end record and the longest comment
    tail = at(tail_from, size - tail_from)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP archive: no end record")
    count, length, offset = struct.unpack("<HII", tail[end + 10:end + 20])
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        wide = at(struct.unpack("<Q", tail[end - 12:end - 4])[0], 56)
        count, length, offset = struct.unpack("<QQQ", wide[32:56])
    directory, place, found = at(offset, length), 0, {}
    for _ in range(count):
        method, = struct.unpack("<H", directory[place + 10:place + 12])
        packed, whole, names, extras, notes = struct.unpack("<IIHHH", directory[place + 20:place + 34])
        local, = struct.unpack("<I", directory[place + 42:place + 46])
        name = directory[place + 46:place + 46 + names].decode()
        extra = directory[place + 46 + names:place + 46 + names + extras]
        while len(extra) >= 4:
            kind, width = struct.unpack("<HH", extra[:4])
            if kind == 1:  # 64-bit values stand here in this order, each only where its field is full
                wide = iter(struct.unpack(f"<{width // 8}Q", extra[4:4 + width // 8 * 8]))
                whole = next(wide) if whole == 0xFFFFFFFF else whole
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                local = next(wide) if local == 0xFFFFFFFF else local
            extra = extra[4 + width:]
        if method == 0:
            names_here, extras_here = struct.unpack("<HH", at(local, 30)[26:30])
            found[name] = (local + 30 + names_here + extras_here, packed)
        place += 46 + names + extras + notes
    return found


def parse_record(raw: bytes, with_payload: bool = True) -> tuple:
    """The columns of ``RECORDS`` from the bytes of one record."""
    head, body = raw.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = body[:int(fields["Content-Length"])]
    http, payload = block.split(b"\r\n\r\n", 1)
    full = int(re.search(rb"(?i)content-length: *(\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload) != full or payload_digest(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    refers = fields.get("WARC-Refers-To")
    return (fields["WARC-Record-ID"][1:-1], fields["WARC-Type"], fields.get("WARC-Target-URI"),
            refers and refers[1:-1], digest, full, payload if with_payload else None)


def _read(with_payload: bool):
    columns = [c.split()[0] for c in RECORDS.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for archive in (a for batch in batches for a in batch["archive"]):
            store, path = open_folder(archive)
            with store.open_input_file(path) as source:
                members = zip_members(source)
                data, _ = members[DATA]
                source.seek(members[INDEX][0])
                rows, held = [], 0
                for line in source.read(members[INDEX][1]).splitlines():
                    entry = json.loads(line)
                    source.seek(data + entry["offset"])
                    rows.append(parse_record(source.read(entry["length"]), with_payload))
                    held += entry["length"]
                    if held >= READ_BYTES:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=columns)
    return run


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of the archives that the ``archive`` column names.

    Revisits carry the size and digest of the full payload, but no payload. A
    response that doesn't match its digest, or a file that isn't a ZIP archive
    with both members, fails the read. No archives give no rows.
    """
    return archives.select("archive").mapInPandas(_read(with_payload), RECORDS)
