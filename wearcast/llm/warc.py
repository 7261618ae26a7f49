"""Read and write Zstandard-compressed WARC archives (``.warc.zst``)."""

from __future__ import annotations

import hashlib
import io
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    from_json,
    greatest,
    inline,
    length,
    lit,
    regexp_replace,
    sequence,
    sha2,
    struct,
    substring,
    when,
)

from wearcast.llm import warc_format
from wearcast.llm.batches import map_rows
from wearcast.llm.text import utf8
from wearcast.llm.warc_format import CorruptArchive, FrameReader
from wearcast.operators.joins import lookup
from wearcast.session import materialize
from wearcast.sources import files
from wearcast.validation import InputError, require_columns

# Spark appends a part number to this base name. The manifest is written last, to the same folder.
WRITTEN_NAME = "pages.warc.zst"
MANIFEST = "archives.json"

PAGE_HEADER = "wearcast-page-id"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MIN_REVISIT_BYTES = 100
MAX_ARCHIVE_BYTES = 16 * 2**20
PIECE_BYTES = 4 * 2**20
DICTIONARY_BYTES = 32 * 2**10
TRAINING_BYTES = 2**20

_PADDING_FRAME = warc_format.skippable_frame(warc_format.SKIPPABLE_FRAMES[0])

RECORD_SCHEMA = """
    archive string, offset bigint, error string, record_type string, headers map<string,string>,
    payload binary, payload_bytes bigint, payload_digest string
"""


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _serialize_page(page: tuple, date: str) -> bytes:
    page_id, url, payload, digest, first_id = page
    is_revisit = first_id is not None and first_id != page_id
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(first_id, digest) if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        PAGE_HEADER: page_id,
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    ) % len(payload)
    return warc_format.serialize(
        headers, http_headers if is_revisit else http_headers + payload
    )


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary, or return None if there are too few records."""
    samples = [record[:DICTIONARY_BYTES] for record in records]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return None


def _build_archives(
    pages: Iterator[tuple], date: str, max_bytes: int
) -> Iterator[tuple[bytes]]:
    """Yield a partition's archives, prefixed with a dictionary trained on its first records."""
    records = (_serialize_page(page, date) for page in pages)
    samples, sample_bytes = [], 0
    while sample_bytes < TRAINING_BYTES and (record := next(records, None)):
        samples.append(record)
        sample_bytes += min(len(record), DICTIONARY_BYTES)
    if not samples:
        return
    dictionary = _train_dictionary(samples)
    prefix = b""
    if dictionary is not None:
        prefix = warc_format.skippable_frame(
            warc_format.DICTIONARY_FRAME, dictionary.as_bytes()
        )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)

    frames = bytearray()
    capacity = max_bytes - len(prefix) - len(_PADDING_FRAME)
    for frame in map(compressor.compress, chain(samples, records)):
        if frames and len(frames) + len(frame) > capacity:
            yield (prefix + frames,)
            frames.clear()
        frames += frame
    yield (prefix + frames,)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    max_archive_bytes: int = MAX_ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per ``(page_id, url, html)`` row to the ``archives`` subfolder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest
    ``page_id`` becomes the response and the others become revisits without a payload. Rows tied
    for the smallest ID, including duplicate rows, are all responses and share a record ID. Null
    IDs sort last. Null ``html`` becomes an empty payload and a null ``url`` becomes
    ``about:blank``. Other columns are ignored, and empty input produces a folder with no records.

    An archive exceeds ``max_archive_bytes`` only if it holds a single oversized record. Spark's
    text writer commits each archive as one line under its final file name, so any file system
    Spark supports works and task retries leave no duplicates. The line separator is an empty
    skippable frame, which Zstandard readers ignore. The output is complete only once the manifest
    is written. Existing archives are overwritten.
    """
    spark = pages.sparkSession
    require_columns(pages, ["page_id", "url", "html"], "the pages")
    payloads = pages.select("page_id", "url", utf8("html").alias("payload"))
    payloads = payloads.withColumn("digest", sha2("payload", 256))
    duplicates = (
        payloads.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = lookup(payloads, duplicates, ["digest"], "left").select(
        *payloads.columns, "first_id"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    build_fn = partial(_build_archives, date=date, max_bytes=max_archive_bytes)
    archives = map_rows(joined, build_fn, "archive binary").select(
        col("archive").cast("string")
    )

    folder = files.child(folder, "archives")
    options = {"maxRecordsPerFile": 1, "mapreduce.output.basename": WRITTEN_NAME}
    writer = archives.write.mode("overwrite").options(**options)
    writer.text(folder, compression="none", lineSep=_PADDING_FRAME.decode("ascii"))
    totals = _archive_totals(spark, folder).drop("folder").first()
    files.write_json(
        spark, files.child(folder, MANIFEST), totals.asDict() if totals else {}
    )


def _read_binary_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    return spark.read.load(
        path, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )


def _folder() -> Column:
    return regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")


def _archive_totals(spark: SparkSession, path: str) -> DataFrame:
    by_folder = (
        _read_binary_files(spark, path, f"{WRITTEN_NAME}-*")
        .filter("length > 0")
        .groupBy(_folder())
    )
    return by_folder.agg(count("*").alias("archives"), F.sum("length").alias("bytes"))


def _validate_manifests(spark: SparkSession, path: str) -> None:
    """Raise ``InputError`` if a ``write_archives`` output folder does not match its manifest."""
    totals = from_json(col("content").cast("string"), "archives bigint, bytes bigint")
    expected = (
        _read_binary_files(spark, path, MANIFEST)
        .select(_folder(), inline(array(totals)))
        .dropna()
    )
    combined = _archive_totals(spark, path).union(expected)
    if (
        mismatch := combined.groupBy(combined.columns)
        .count()
        .filter("count = 1")
        .first()
    ):
        raise InputError(
            f"The archives in {mismatch.folder} are incomplete; write them again"
        )


def _record_fields(record: bytes) -> tuple:
    headers, block = warc_format.parse(record)
    record_type = headers["warc-type"]
    if record_type == "revisit":
        return None, record_type, headers, None, None, None
    payload = warc_format.extract_payload(headers, block)
    return (
        None,
        record_type,
        headers,
        payload,
        len(payload),
        hashlib.sha256(payload).hexdigest(),
    )


def _iter_records(stream: BinaryIO) -> Iterator[tuple]:
    """Yield each frame's offset, error and record fields, stopping after a framing error."""
    reader = FrameReader(stream)
    null_fields = (None,) * 5
    try:
        for frame in reader:
            try:
                yield reader.frame_offset, *_record_fields(reader.decode(frame))
            except CorruptArchive as error:
                yield reader.frame_offset, str(error), *null_fields
    except CorruptArchive as error:
        yield reader.frame_offset, f"{error}; the rest is unreadable", *null_fields


class _ConcatenatedStream(io.RawIOBase):
    """A readable stream over consecutive chunks of a file."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces, self._current = chunks, io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not (size := self._current.readinto(buffer)) and (
            chunk := next(self._pieces, b"")
        ):
            self._current = io.BytesIO(chunk)
        return size


def _open_archive(archive_uri: str, chunks: Iterator[bytes | None]) -> BinaryIO:
    if (first_chunk := next(chunks)) is not None:
        return io.BufferedReader(_ConcatenatedStream(chain([first_chunk], chunks)))
    filesystem, path = FileSystem.from_uri(quote(archive_uri, safe=":/@"))
    return filesystem.open_input_stream(path, compression=None, buffer_size=2**20)


def read_archives(
    spark: SparkSession, path: str, strict: bool = True, stream_above: int | None = None
) -> DataFrame:
    """Read the archives at ``path`` recursively, returning one ``RECORD_SCHEMA`` row per record.

    Every frame must contain exactly one record that has the required headers and matches its
    declared length and digests. In ``strict`` mode, the job fails on corrupt data, an interrupted
    write or a missing archive. Otherwise, all available data is read and each corrupt frame yields
    a row with only ``archive``, ``offset`` and ``error`` set. The payload is the record block with
    HTTP headers and chunked transfer encoding removed; revisits have no payload. Empty files and
    folders yield no rows.

    By default, Spark loads each archive (up to 2 GB) from any supported file system and splits it
    into chunks. If executors lack the memory for that, set ``stream_above`` to stream archives
    larger than that many bytes instead. Streaming requires a path that PyArrow can also open.
    """
    if strict and not files.is_file(spark, path):
        _validate_manifests(spark, path)
    archives = _read_binary_files(spark, path, f"{{*.zst,{WRITTEN_NAME}-*}}")
    is_streamed = lit(False) if stream_above is None else col("length") > stream_above
    starts = sequence(lit(1), greatest(length("content"), lit(1)), lit(PIECE_BYTES))
    loaded = archives.filter(~is_streamed).withColumn("start", explode(starts))
    chunks = loaded.select("path", substring("content", "start", PIECE_BYTES))
    streamed_paths = archives.filter(is_streamed).select(
        "path", lit(None).cast("binary")
    )

    def parse_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for archive_uri, chunk_rows in groupby(rows, itemgetter(0)):
            with _open_archive(archive_uri, map(itemgetter(1), chunk_rows)) as stream:
                for offset, error, *fields in _iter_records(stream):
                    if error and strict:
                        raise CorruptArchive(f"{archive_uri} at byte {offset}: {error}")
                    yield archive_uri, offset, error, *fields

    return map_rows(chunks.union(streamed_paths), parse_partition, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the response and revisit records with the size and digest of their full payloads.

    A revisit inherits both from the response it references, and ``refers_to`` is set to that
    response's page ID. All three are null if the response is missing. Payloads are dropped before
    the join. If several responses share a record ID, the minimum by size, digest and page ID is
    used. Duplicate records are preserved, other columns are ignored, and empty input yields no
    rows.
    """
    headers = col("headers")
    metadata = materialize(
        records.filter("record_type IN ('response', 'revisit')").select(
            headers[PAGE_HEADER].try_cast("long").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            "record_type",
            lit(None).cast("long").alias("refers_to"),
            headers["warc-target-uri"].alias("url"),
            when(col("record_type") == "revisit", headers["warc-refers-to"])
            .otherwise(headers["warc-record-id"])
            .alias("response_id"),
        )
    )
    responses = metadata.filter("record_type = 'response'")
    revisits = metadata.filter("record_type = 'revisit'")
    inherited_cols = ["payload_bytes", "payload_digest", "refers_to"]
    referenced_responses = (
        lookup(responses, revisits.select("response_id").distinct(), ["response_id"])
        .withColumn("refers_to", col("page_id"))
        .groupBy("response_id")
        .agg(F.min(struct(*inherited_cols)).alias("response"))
        .select("response_id", "response.*")
    )
    resolved = lookup(
        revisits.drop(*inherited_cols), referenced_responses, ["response_id"], "left"
    )
    return responses.unionByName(resolved).drop("response_id")
