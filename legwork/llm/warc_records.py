"""Serialise and parse WARC 1.1 records, each compressed as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 16
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class CorruptRecordError(ValueError):
    pass


class Record(NamedTuple):
    """A parsed WARC record. Header names are lower-cased, and ``payload`` is the block without any HTTP header."""

    offset: int
    compressed_bytes: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes | None
    error: str | None = None


def labelled_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def compress_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise and gzip a record, adding its block digest and content length and omitting ``None`` headers."""
    digest = labelled_digest(hashlib.sha1(block).digest())
    fields = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return zlib.compress(
        _BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""]), wbits=_GZIP_WINDOW
    )


def _fields(raw_header: bytes) -> dict[str, str]:
    """Parse the fields after a header's first line, unfolding continuation lines."""
    lines = (
        raw_header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines[1:])
    }


def _verify_digest(headers: dict[str, str], header_name: str, content: bytes) -> None:
    """Verify a base32 or hex digest, if the record declares one with a supported algorithm."""
    algorithm, _, expected = headers.get(header_name, "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if expected.upper().rstrip("=") not in (
            base64.b32encode(digest).decode().rstrip("="),
            digest.hex().upper(),
        ):
            raise CorruptRecordError(f"{header_name} does not match")


def _parse_record(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    raw_header, _, body = member.partition(_BLANK_LINE)
    headers = _fields(raw_header)
    length = headers.get("content-length", "")
    if not raw_header.startswith(b"WARC/") or not (
        length.isdecimal() and len(length) < 19
    ):
        raise CorruptRecordError("no WARC header with a content length")
    block = body[: int(length)]
    if body[int(length) :] != _BLANK_LINE:
        raise CorruptRecordError("the content length does not end the record")
    _verify_digest(headers, "warc-block-digest", block)

    raw_http_header, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_header, _, payload = block.partition(_BLANK_LINE)
    # Revisit, truncated and segmented records declare the digest of a payload that they don't contain in full.
    if headers.get("warc-type") != "revisit" and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _verify_digest(headers, "warc-payload-digest", payload)
    return headers, _fields(raw_http_header), payload


def _inflate_member(
    stream: BinaryIO, buffer: bytes, max_bytes: int
) -> tuple[bytes, bytes]:
    """Decompress one gzip member from ``buffer`` and then the stream. Return its content and any unconsumed bytes."""
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    content = bytearray()
    while not decompressor.eof:
        if not (chunk := buffer or stream.read(_READ_BYTES)):
            raise CorruptRecordError("the archive ends inside a record")
        content += decompressor.decompress(chunk, max_bytes + 1 - len(content))
        if len(content) > max_bytes:
            raise CorruptRecordError(f"the record is larger than {max_bytes} bytes")
        buffer = decompressor.unused_data
    return bytes(content), buffer


def _find_member(stream: BinaryIO, offset: int) -> bytes:
    """Scan from ``offset`` to the next gzip header and return the buffered bytes starting at that header."""
    stream.seek(offset)
    buffer = b""
    while chunk := stream.read(_READ_BYTES):
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        if (magic_index := buffer.find(_GZIP_MAGIC)) >= 0:
            return buffer[magic_index:]
    return b""


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Yield an archive's records in order, one in memory at a time. Corrupt ones have an ``error`` and no content."""
    buffer = b""
    while buffer := buffer or stream.read(_READ_BYTES):
        offset, member = stream.tell() - len(buffer), None
        try:
            member, buffer = _inflate_member(stream, buffer, max_record_bytes)
            content = _parse_record(member)
        except (zlib.error, CorruptRecordError) as error:
            buffer = _find_member(stream, offset + 1) if member is None else buffer
            content = {}, {}, None, str(error)
        yield Record(offset, stream.tell() - len(buffer) - offset, *content)
