"""The ``.warc.zst`` binary format: an optional dictionary frame, then one frame per record."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

from wearcast.validation import InputError

# Magic numbers for data frames, skippable frames and the dictionary frame.
DATA_FRAME = 0xFD2FB528
SKIPPABLE_FRAMES = range(0x184D2A50, 0x184D2A60)
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_MAGIC = struct.pack("<I", 0xEC30A437)

REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
BLANK_LINE = b"\r\n\r\n"
MAX_RECORD_BYTES = 2**30

_DATE = r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?"
_RUN_LENGTH_BLOCK = 1

_HTTP_HEADERS_END = re.compile(rb"\n\r?\n")
_CHUNKED = re.compile(rb"\ntransfer-encoding:[^\n]*chunked", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"(?:\A|\r?\n)([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")


class CorruptArchive(InputError):
    """Raised when a frame or record is malformed."""


def skippable_frame(magic: int, content: bytes = b"") -> bytes:
    """Build a skippable frame, which Zstandard decoders ignore."""
    return struct.pack("<II", magic, len(content)) + content


def serialize(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC 1.1 record, adding the block length and digest and omitting null headers."""
    fields = {name: value for name, value in headers.items() if value is not None}
    fields["WARC-Block-Digest"] = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields["Content-Length"] = len(block)
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def matches_digest(expected: str | None, content: bytes) -> bool:
    """Check content against a hex or Base32 digest. Return True if it is missing or unsupported."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, content).digest()
    return value == digest.hex() or (
        value.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")
    )


def parse(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse and validate exactly one record, returning its headers (lowercase names) and block."""
    header, separator, rest = record.partition(BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in ("WARC/1.0", "WARC/1.1") or not separator:
        raise CorruptArchive("no WARC header")
    fields = [line.partition(":") for line in lines]
    if not all(name and colon for name, colon, _ in fields):
        raise CorruptArchive("a header line without a name")
    headers = {name.lower(): value.strip() for name, _, value in fields}
    if missing := [name for name in REQUIRED_HEADERS if not headers.get(name)]:
        raise CorruptArchive(f"no {' or '.join(missing)} header")
    if not re.fullmatch(_DATE, headers["warc-date"]):
        raise CorruptArchive("a malformed warc-date")
    length = headers["content-length"]
    if not re.fullmatch("[0-9]{1,18}", length) or rest[int(length) :] != BLANK_LINE:
        raise CorruptArchive("the block does not have its content-length")
    block = rest[: int(length)]
    if not matches_digest(headers.get("warc-block-digest"), block):
        raise CorruptArchive("the block does not match its digest")
    return headers, block


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body. Truncated or already decoded bodies are returned unchanged."""
    chunks, end = [], 0
    while chunk_header := _CHUNK_SIZE.match(body, end):
        if not (size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        end = chunk_header.end() + size
        chunks.append(body[chunk_header.end() : end])
    return body


def extract_payload(headers: Mapping[str, str], block: bytes) -> bytes:
    """Extract and validate a block's payload, removing any HTTP headers and chunked encoding."""
    raw_body = payload = block
    if block and headers.get("content-type", "").lower().startswith("application/http"):
        if not (separator := _HTTP_HEADERS_END.search(block)):
            raise CorruptArchive("the HTTP headers do not end")
        raw_body = block[separator.end() :]
        payload = (
            _decode_chunked(raw_body)
            if _CHUNKED.search(block, 0, separator.start())
            else raw_body
        )
    expected = headers.get("warc-payload-digest")
    is_partial = headers.keys() & {"warc-truncated", "warc-segment-number"}
    # Crawlers differ on whether the digest includes the chunk framing, so accept either form.
    if not (
        is_partial
        or matches_digest(expected, payload)
        or matches_digest(expected, raw_body)
    ):
        raise CorruptArchive("the payload does not match its digest")
    return payload


class FrameReader:
    """Streaming archive reader that keeps one frame in memory at a time."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decoder = zstandard.ZstdDecompressor()
        self._position = 0
        self.frame_offset = 0

    def _take(self, size: int) -> bytes:
        if self._position - self.frame_offset + size > MAX_RECORD_BYTES:
            raise CorruptArchive("a frame is too large")
        data = self._stream.read(size)
        self._position += len(data)
        if len(data) < size:
            raise CorruptArchive("the archive ends inside a frame")
        return data

    def _data_frame(self, magic: bytes) -> bytes:
        """Read a frame, using its block headers to find the end even if the content is corrupt."""
        prefix = magic + self._take(1)
        parts = [prefix, self._take(zstandard.frame_header_size(prefix) - len(prefix))]
        is_last = False
        while not is_last:
            parts.append(self._take(3))
            header = int.from_bytes(parts[-1], "little")
            is_last = header & 1
            block_type = header >> 1 & 3
            size = header >> 3
            parts.append(self._take(1 if block_type == _RUN_LENGTH_BLOCK else size))
        has_checksum = prefix[4] & 4
        return b"".join([*parts, self._take(4 if has_checksum else 0)])

    def _load_dictionary(self, content: bytes) -> None:
        if self.frame_offset:
            raise CorruptArchive("a dictionary after the start of the archive")
        if content.startswith(zstandard.FRAME_HEADER):
            content = self.decode(content)
        if not content.startswith(DICTIONARY_MAGIC):
            raise CorruptArchive("the dictionary frame holds no dictionary")
        try:
            self._decoder = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(content)
            )
        except zstandard.ZstdError as error:
            raise CorruptArchive(f"a damaged dictionary ({error})") from error

    def __iter__(self) -> Iterator[bytes]:
        """Yield data frames, loading a leading dictionary and ignoring other skippable frames."""
        while magic := self._stream.read(4):
            self.frame_offset, self._position = self._position, self._position + len(
                magic
            )
            magic_number = int.from_bytes(magic, "little")
            if magic_number == DATA_FRAME:
                yield self._data_frame(magic)
            elif magic_number in SKIPPABLE_FRAMES:
                content = self._take(int.from_bytes(self._take(4), "little"))
                if magic_number == DICTIONARY_FRAME:
                    self._load_dictionary(content)
            else:
                raise CorruptArchive("no Zstandard frame")

    def decode(self, frame: bytes) -> bytes:
        """Decompress a frame, validating its declared size, checksum and dictionary."""
        try:
            size = zstandard.frame_content_size(frame)
            if size > MAX_RECORD_BYTES:
                raise CorruptArchive("a record is too large")
            return self._decoder.decompress(frame, max_output_size=MAX_RECORD_BYTES)
        except zstandard.ZstdError as error:
            raise CorruptArchive(f"a damaged frame ({error})") from error
