"""Web pages as Zstandard-compressed WARC archives, and back.

Each archive starts with a skippable frame that holds a dictionary built from
its own first records.  Every record is a frame of its own, compressed with
that dictionary, so a reader can start at any record.
"""

from __future__ import annotations

import datetime
import string
import urllib.parse
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.storage import new_folder, stored

#: Marks the frame of an archive that holds its dictionary.
DICTIONARY_MAGIC = (0x184D2A5D).to_bytes(4, "little")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SAMPLE_BYTES = 2_000_000
_DICTIONARY_BYTES = 32_768
_READ_BYTES = 1 << 20
_ARCHIVE_BYTES = 256_000_000
_ID = "<urn:page:{}>"


def warc_record(page, url: str | None, payload: bytes, digest: str, first, date: str) -> bytes:
    """One record: a response, or a revisit of the page ``first`` without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>" if page is None else _ID.format(page),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else urllib.parse.quote(url, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": None if first is None else _PROFILE,
        "WARC-Refers-To": None if first is None else _ID.format(first),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """The fields of a record, with the HTTP fields among them, and its payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields | {f"HTTP {name}": value for name, value in (line.split(": ", 1) for line in http.decode().split("\r\n")[1:])}, payload


def compressor(samples: list[bytes]) -> tuple[bytes, zstandard.ZstdCompressor]:
    """The opening frame of an archive and what compresses its records.  A few
    small records don't make a dictionary; then there is no such frame."""
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return b"", zstandard.ZstdCompressor()
    data = dictionary.as_bytes()
    return DICTIONARY_MAGIC + len(data).to_bytes(4, "little") + data, zstandard.ZstdCompressor(dict_data=dictionary)


def archived_records(file) -> Iterator[bytes]:
    """The records of an open archive, one at a time."""
    data = file.read(_READ_BYTES)
    dictionary = None
    if data[:4] == DICTIONARY_MAGIC:
        length = int.from_bytes(data[4:8], "little")
        while len(data) < 8 + length:
            data += file.read(_READ_BYTES)
        dictionary, data = zstandard.ZstdCompressionDict(data[8:8 + length]), data[8 + length:]
    context = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data or (data := file.read(_READ_BYTES)):
        frame, parts = context.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                break
            data = file.read(_READ_BYTES)
            if not data:
                raise EOFError("the archive ends within a record")
        data = frame.unused_data
        yield b"".join(parts)


def write_archives(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                   least_shared_bytes: int = 100) -> DataFrame:
    """Write a WARC record for each page to archives in the shared work folder.

    Of pages with one payload (the html in UTF-8; null is empty) of at least
    ``least_shared_bytes``, that with the smallest id is archived whole, and
    the others as revisits of it.  Rows that repeat the smallest id are
    archived whole, too, as are pages whose copies all lack an id.

    Returns the paths of the archives.  A task that runs again writes other
    files; only those of the run that succeeded are returned.
    """
    spark = pages.sparkSession
    folder = new_folder(spark, "archives")
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(f"`{html_column}`"), F.lit("")).cast("binary")
    rows = pages.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{url_column}`").cast("string").alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    first = (rows.where(F.octet_length("payload") >= least_shared_bytes).groupBy("digest")
                 .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(first, "digest", "left").select("id", "url", "payload", "digest", F.expr("if(id <=> first, null, first)").alias("first"))

    def write(batches):
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        records = (warc_record(*row, date) for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        more = True
        while more:
            samples, size = [], 0
            for record in records:
                samples.append(record)
                size += len(record)
                if size >= _SAMPLE_BYTES:
                    break
            if not samples:
                return
            name = f"{uuid.uuid4().hex}.warc.zst"
            with system.open_output_stream(f"{root}/{name}", compression=None) as file:
                opening, context = compressor(samples)
                file.write(opening)
                for record in samples:
                    file.write(context.compress(record))
                more = False
                for record in records:
                    file.write(context.compress(record))
                    size += len(record)
                    if size >= _ARCHIVE_BYTES:
                        more = True
                        break
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], names=["path"])

    return stored(rows.mapInArrow(write, "path string"), "archive-list")


def read_archives(archives: DataFrame, id_type: str = "long") -> DataFrame:
    """The records of the archives at ``path``: page_id, url, record_type,
    refers_to, payload_bytes, payload_digest and payload.

    A revisit has no payload of its own; its length and digest are those of
    the page it refers to.
    """
    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, place = fs.FileSystem.from_uri(path)
                with system.open_input_stream(place, compression=None) as file:
                    rows, size = [], 0
                    for record in archived_records(file):
                        fields, payload = parse_record(record)
                        rows.append((_page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"], _page(fields.get("WARC-Refers-To")),
                                     int(fields["HTTP Content-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                                     payload if fields["WARC-Type"] == "response" else None))
                        size += len(payload)
                        if size > 8_000_000 or len(rows) >= 10_000:
                            yield _batch(rows)
                            rows, size = [], 0
                    yield _batch(rows)

    files = archives.select("path").repartition(max(1, archives.count()))
    rows = files.mapInArrow(read, "page_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary")
    return rows.withColumns({name: F.col(name).cast(id_type) for name in ("page_id", "refers_to")})


def _page(record_id: str | None) -> str | None:
    start, end = _ID.split("{}")
    return record_id[len(start):-len(end)] if record_id and record_id.startswith(start) else None


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"page_id": pa.string(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.string(),
             "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary()}
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(column, type_) for column, type_ in zip(columns, types.values())], names=list(types))
