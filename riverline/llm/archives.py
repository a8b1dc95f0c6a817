"""Web archives whose records are compressed one by one with a dictionary made from their own pages."""

from __future__ import annotations

import base64
import hashlib
import io
import itertools
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverline.llm.storage import read, stored
from riverline.session import checkpoint_root

# A skippable frame with this number holds the dictionary of the frames after it.
DICTIONARY_FRAME = 0x184D2A5D
# The dictionary is trained on the first records of an archive, up to so many bytes, and may grow to the size after it.
TRAINING_BYTES, DICTIONARY_BYTES = 4_000_000, 64_000
LEVEL = 3
PAGE = "urn:x-page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("id string, url string, record_type string, refers_to string, payload_digest string, "
           "payload_bytes long, payload binary")


def _head(first: str, fields: dict[str, str | int | None]) -> bytes:
    lines = [first, *[f"{k}: {v}" for k, v in fields.items() if v is not None]]
    return "\r\n".join([*lines, "", ""]).encode()


def _record(fields: dict[str, str | int | None], block: bytes) -> bytes:
    return _head("WARC/1.1", fields | {"Content-Length": len(block)}) + block + b"\r\n\r\n"


def _page_record(row: dict, date: str) -> bytes:
    """The record of one page; a revisit keeps the headers of the response but not its payload."""
    payload, again = row["payload"], row["refers_to"] is not None
    http = {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}
    name = f"urn:uuid:{uuid.uuid4()}" if row["id"] is None else PAGE + quote(row["id"])
    return _record({
        "WARC-Type": "revisit" if again else "response",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if row["url"] is None else "".join(c if c > " " else quote(c) for c in row["url"]),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
        "WARC-Refers-To": f"<{PAGE}{quote(row['refers_to'])}>" if again else None,
        "WARC-Profile": PROFILE if again else None,
        "Content-Type": "application/http; msgtype=response",
    }, _head("HTTP/1.1 200 OK", http) + (b"" if again else payload))


def _trained(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of what the samples share, or none where they are too few or too short."""
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, samples)) // 10), samples, k=256, d=8)
    except (zstandard.ZstdError, ValueError):
        return None


def _store(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path)


def _written(batches: Iterator[pa.RecordBatch], target: str, date: str) -> Iterator[pa.RecordBatch]:
    """Write a task's pages as one archive; only a finished archive gets its final name."""
    records = (_page_record(row, date) for batch in batches for row in _rows(batch))
    samples, size = [], 0
    for record in records:
        samples.append(record)
        size += len(record)
        if size >= TRAINING_BYTES:
            break
    if not samples:
        return
    context = TaskContext.get()
    store, folder = _store(target)
    name = f"pages-{context.partitionId():06d}.warc.zst"
    unfinished = f"{folder}/_{name}-{context.taskAttemptId()}"
    dictionary = _trained(samples)
    store.create_dir(folder, recursive=True)
    count = 0
    with store.open_output_stream(unfinished) as out:
        if dictionary is not None:
            packed = zstandard.compress(dictionary.as_bytes(), 19)
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed)
            dictionary.precompute_compress(level=LEVEL)
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=True)
        about = {"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date,
                 "WARC-Filename": name, "Content-Type": "application/warc-fields"}
        out.write(packer.compress(_record(about, b"format: WARC File Format 1.1\r\n")))
        while samples:
            out.write(packer.compress(samples.pop(0)))
            count += 1
        for record in records:
            out.write(packer.compress(record))
            count += 1
    store.move(unfinished, f"{folder}/{name}")
    yield pa.RecordBatch.from_pydict({"file": [f"{target}/{name}"], "records": [count]})


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    columns = [batch[name] for name in batch.schema.names]
    for values in zip(*columns, strict=True):
        yield {name: value.as_py() for name, value in zip(batch.schema.names, values, strict=True)}


def write_archives(pages: DataFrame, target: str, least_bytes: int = 0, date: str | None = None) -> DataFrame:
    """Write each row of ``pages`` (``page_id``, ``url``, ``html``) as a record of an archive in ``target``.

    ``target`` is an address that all executors can write to. Each task writes
    one archive: a frame with its dictionary, then a frame for each record, so
    that any record can be read alone. Of pages with equal payloads of at least ``least_bytes``
    bytes that with the smallest id is a response; the others revisit it and
    hold no payload. ``date`` is the time of the records, now by default.

    Returns the archives: ``file`` and ``records``.

    A null payload is an empty one. A row without an id is always a response, as are rows that
    repeat id and payload of the first. An empty table writes nothing. Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    same = rows.filter(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("_n"))
    same = stored(same.filter(F.col("_n") > 1), "equal-payloads")
    # At most 1000 payloads can make up a thousandth of all rows each; their many rows stay where they are.
    many = F.col("_n") * 1000 >= pages.count()
    common = F.broadcast(same.filter(many).select("digest", F.col("first").alias("_common")))
    others = same.filter(~many).select(F.col("digest").alias("_digest"), F.col("first").alias("_other"))
    key = F.when(F.col("_common").isNull(), F.col("digest")).otherwise(F.concat(F.lit("-"), F.xxhash64("page_id")))
    rows = rows.join(common, "digest", "left").withColumn("_key", key)
    first = F.coalesce("_common", "_other")
    rows = rows.join(others, F.col("_key") == F.col("_digest"), "left").select(
        F.col("page_id").cast("string").alias("id"), "url", "payload", "digest",
        F.when(F.col("page_id") > first, first).cast("string").alias("refers_to"))
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(rows.mapInArrow(lambda batches: _written(batches, target, date), "file string, records long"), "archives")


def _fields(source: io.BufferedReader) -> dict[str, str]:
    """The header lines up to an empty one; the first line stands under an empty name."""
    fields = {"": source.readline().decode().strip()}
    while line := source.readline().strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def archive_records(file: io.RawIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of one compressed archive, one at a time."""
    lead = file.read(8)
    dictionary = None
    if len(lead) == 8 and struct.unpack("<II", lead)[0] == DICTIONARY_FRAME:
        packed = file.read(struct.unpack("<II", lead)[1])
        dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(packed))
    else:
        file.seek(0)
    unpacker = zstandard.ZstdDecompressor(dict_data=dictionary)
    source = io.BufferedReader(unpacker.stream_reader(file, read_across_frames=True), 1 << 16)
    while source.peek(1):
        fields = _fields(source)
        block = source.read(int(fields["content-length"]))
        if fields[""][:5] != "WARC/" or source.read(4) != b"\r\n\r\n":
            raise ValueError("damaged archive record")
        yield fields, block


def _page(fields: dict[str, str], block: bytes) -> tuple:
    http = _fields(source := io.BytesIO(block))
    payload, digest = source.read(), fields["warc-payload-digest"].removeprefix("sha1:")
    again = fields["warc-type"] == "revisit"
    if not again and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of {fields['warc-record-id']} does not have its digest")
    named = [unquote(v[len(PAGE) + 1 : -1]) if v and v.startswith(f"<{PAGE}") else None
             for v in (fields["warc-record-id"], fields.get("warc-refers-to"))]
    return (named[0], fields.get("warc-target-uri"), fields["warc-type"], named[1], digest,
            int(http["content-length"]), None if again else payload)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in RECORDS.split(", ")]
    for path in itertools.chain.from_iterable(batch["file"].to_pylist() for batch in batches):
        store, place = _store(path)
        with store.open_input_file(place) as file:
            pages = (_page(*record) for record in archive_records(file) if record[0]["warc-type"] != "warcinfo")
            while some := list(itertools.islice(pages, 256)):
                columns = [pa.array(c, pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string())
                           for n, c in zip(names, zip(*some, strict=True), strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)


def read_archives(archives: DataFrame) -> DataFrame:
    """The pages in the archives whose addresses ``archives`` lists as ``file``.

    Returns ``id``, ``url``, ``record_type``, ``refers_to`` (an id), ``payload_digest``,
    ``payload_bytes`` and ``payload``, which is null for revisits. Archives are read record by
    record; a payload that does not fit its digest is an error.
    """
    return archives.select("file").mapInArrow(_read, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and describe the records as they are read back."""
    target = f"{checkpoint_root(spark)}/page-archives-{uuid.uuid4().hex}"
    pages = read_archives(write_archives(read(spark, folder, "pages"), target))
    return pages.select(F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        F.col("refers_to").cast("long").alias("refers_to"))
