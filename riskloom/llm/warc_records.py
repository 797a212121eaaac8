"""Serialize and parse individual WARC records (ISO 28500), either uncompressed or as one gzip member per record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_HEADER_FIELD_PATTERN = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)\r\n")
_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")
_INFLATE_BYTES = 8192


def base32_sha1(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record, omitting header fields that are None and percent-encoding control characters in the rest."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    lines = [
        _CONTROL_CHARACTER.sub(lambda match: f"%{ord(match[0]):02X}", line)
        for line in lines
    ]
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE
    )
    return gzip.compress(record, compresslevel=6, mtime=0) if compress else record


def _read_header(stream: BinaryIO) -> dict[str, str] | None:
    """Parse the header at the current position into fields keyed by lowercase name, or return None if it is invalid."""
    if stream.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        return None
    fields, name = {}, None
    while (line := stream.readline().decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip()
        elif field := _HEADER_FIELD_PATTERN.fullmatch(line):
            name = field[1].lower()
            fields[name] = field[2].strip()
        else:
            return None
    return (
        fields
        if re.fullmatch("[0-9]{1,18}", fields.get("content-length", ""))
        else None
    )


def end_of_plain_record(stream: BinaryIO, offset: int, file_bytes: int) -> int | None:
    """Return the offset just past the uncompressed record at ``offset``, or None if it is malformed or truncated."""
    stream.seek(offset)
    if (fields := _read_header(stream)) is None:
        return None
    block_end = stream.tell() + int(fields["content-length"])
    stream.seek(min(block_end, file_bytes))
    return (
        block_end + len(BLANK_LINE)
        if stream.read(len(BLANK_LINE)) == BLANK_LINE
        else None
    )


def end_of_gzip_member(stream: BinaryIO, offset: int, file_bytes: int) -> int | None:
    """Return the offset just past the gzip member at ``offset``, or None if decompression or the checksum fails."""
    stream.seek(offset)
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    try:
        while not decompressor.eof and stream.tell() < file_bytes:
            decompressor.decompress(stream.read(_INFLATE_BYTES))
    except zlib.error:
        return None
    return stream.tell() - len(decompressor.unused_data) if decompressor.eof else None


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes] | None]:
    """Yield the header fields and payload of each record in ``content``. On malformed data, yield None and stop.

    The payload is the record's content block, with the HTTP header stripped if the block is an HTTP message.
    """
    stream = (gzip.open if content.startswith(GZIP_MAGIC) else io.BufferedReader)(
        io.BytesIO(content)
    )
    while stream.peek(1):
        fields = _read_header(stream)
        block = stream.read(int(fields["content-length"])) if fields else None
        if block is None or stream.read(len(BLANK_LINE)) != BLANK_LINE:
            yield None
            return
        is_http = fields.get("content-type", "").startswith("application/http")
        yield fields, block.partition(BLANK_LINE)[2] if is_http else block
