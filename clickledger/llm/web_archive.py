"""Write web pages as Zstandard-compressed WARC files and read them back.

Each file starts with a skippable frame that holds a dictionary built from the
file's own records, followed by one compressed frame per record, so that short
records compress well and can still be read one at a time.  Pages with the payload
of another one are stored as revisits without it.

Tasks write under names of their own and report them; only reported files belong
to the archive, so a task that is lost and repeated leaves no double records.  The
folder must be one that pyarrow can write to and read from on every executor.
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

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.llm.batches import by_text_size
from clickledger.session import stage

DICTIONARY_FRAME = 0x184D2A5D   # magic number of the skippable frame
DICTIONARY_BYTES = 64_000
SAMPLE_BYTES = 4_000_000        # of records the dictionary is built from
FILE_BYTES = 32_000_000         # of uncompressed records in a file, about
MOST_TASKS = 20_000             # that read archives
REVISIT_BYTES = 1000            # shorter payloads are always stored
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FOUND = ("page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, "
         "refers_to bigint, payload binary")


def with_references(pages: DataFrame, min_bytes: int = REVISIT_BYTES) -> DataFrame:
    """``page_id, url, html, digest, refers_to`` per row of ``pages``.

    Of pages with equal payloads of at least ``min_bytes``, the one with the largest
    id is stored and the others refer to it.  Null html is an empty payload.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    stored = stage(rows.where(F.octet_length("html") >= min_bytes).groupBy("digest")
                   .agg(F.max("page_id").alias("stored_id"), F.count(F.lit(1)).alias("copies"))
                   .where("copies > 1").select("digest", "stored_id"), "archive-stored")
    return rows.join(stored, "digest", "left").select(
        "page_id", "url", "html", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("stored_id")), F.col("stored_id")).alias("refers_to"))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           date: str) -> bytes:
    """One WARC record.  A revisit keeps the HTTP headers, with the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary from records spread evenly over the file.

    Too few records to train on serve as the dictionary themselves.
    """
    step = max(1, sum(map(len, records)) // SAMPLE_BYTES)
    samples = records[::step]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        raw = b"".join(samples)[-DICTIONARY_BYTES:].rjust(8, b" ")
        return zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def pack(records: list[bytes]) -> bytes:
    """A whole archive file."""
    dictionary = build_dictionary(records)
    content = dictionary.as_bytes()
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    return b"".join([struct.pack("<II", DICTIONARY_FRAME, len(content)), content, *map(compressor.compress, records)])


def unpack(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """WARC headers, by lower-case name, and block of each record in a file."""
    magic, size = struct.unpack_from("<II", content)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    raw = content[8:8 + size]
    kind = zstandard.DICT_TYPE_FULLDICT if raw[:4] == b"\x37\xa4\x30\xec" else zstandard.DICT_TYPE_RAWCONTENT
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw, dict_type=kind)).stream_reader(
        io.BytesIO(memoryview(content)[8 + size:]), read_across_frames=True)
    stream = io.BufferedReader(reader, 1 << 20)
    while stream.readline():
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            headers[name.lower()] = value
        yield headers, stream.read(int(headers["content-length"]))
        stream.read(4)


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write the rows of ``with_references`` under ``folder`` and return the files, as a stored table ``path``.

    Every row becomes one record, repeated rows included; an empty table gives no file.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        held, size = [], 0

        def save() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                out.write(pack(held))
            return pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], ["path"])

        for batch in by_text_size(batches, "html"):
            columns = [batch.column(c).to_pylist() for c in ("page_id", "url", "html", "digest", "refers_to")]
            for page_id, url, html, digest, refers_to in zip(*columns):
                held.append(record(page_id, url, html.encode(), digest, refers_to, date))
                size += len(held[-1])
                if size >= FILE_BYTES:
                    yield save()
                    held, size = [], 0
        if held:
            yield save()

    return stage(records.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(run, "path string"),
                 "archive-files")


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of ``files``: ``page_id, url, record_type, payload_bytes,
    payload_digest, refers_to, payload``.

    Length and SHA-1 digest (hex) of a response are taken from the payload as read,
    those of a revisit from its headers.  ``payload`` is null for revisits, and for
    all rows without ``payloads``.  No files give an empty result.
    """
    schema = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def number(value: str | None) -> int | None:
        digits = (value or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def rows_of(content: bytes) -> Iterator[tuple]:
        for headers, block in unpack(content):
            http, _, payload = block.partition(b"\r\n\r\n")
            kept = headers["warc-type"] == "response"
            size = len(payload) if kept else int(re.search(rb"Content-Length: (\d+)", http)[1])
            digest = (hashlib.sha1(payload).hexdigest() if kept
                      else base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex())
            yield (number(headers["warc-record-id"]), headers.get("warc-target-uri"), headers["warc-type"], size,
                   digest, number(headers.get("warc-refers-to")), payload if kept and payloads else None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, place = fs.FileSystem.from_uri(path)
                with store.open_input_stream(place, compression=None) as file:
                    content = file.read()
                rows, size = [], 0
                for row in rows_of(content):
                    rows.append(row)
                    size += row[3] if payloads else 1000
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], schema)

    # The table of paths is small, so it is dealt by number: a file or a few to each task.
    return files.select("path").repartition(min(max(files.count(), 1), MOST_TASKS)).mapInArrow(run, FOUND)
