"""Encode and parse WARC 1.1 (ISO 28500) records, uncompressed or one per gzip member."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 31

_RECORD_TERMINATOR = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/1\.\d\r\n")
# Payload data can look like an arbitrarily long header. Real headers are far below this limit.
_MAX_HEADER_LINES = 512
_INFLATE_BYTES = 4096


def payload_digest(payload: bytes) -> str:
    """Return the payload's Base32-encoded SHA-1 digest, as used in WARC headers."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record to bytes, omitting fields whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _RECORD_TERMINATOR, block, _RECORD_TERMINATOR])


def read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields and consume the terminating blank line. Field names are lowercased."""
    fields, name = {}, None
    for _ in range(_MAX_HEADER_LINES):
        line = stream.readline().decode(errors="replace")
        if line in ("\r\n", "\n"):
            return fields
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip()
        elif ":" in line:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t\r\n")
        else:
            break
    raise ValueError("not a header")


def _read_header(stream: BinaryIO) -> tuple[dict[str, str], int]:
    if not _VERSION.fullmatch(stream.readline(16)):
        raise ValueError("not a record")
    fields = read_fields(stream)
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        raise ValueError("a record needs a length")
    return fields, int(fields["content-length"])


def _inflate_member(file: BinaryIO) -> Iterator[bytes]:
    """Decompress one gzip member in chunks, leaving the file positioned at the member's end."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    while not decompressor.eof:
        if not (data := file.read(_INFLATE_BYTES)):
            raise ValueError("the member is cut off")
        if chunk := decompressor.decompress(data):
            yield chunk
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)


def find_next_offset(
    file: BinaryIO, offset: int, file_size: int, compressed: bool
) -> int | None:
    """Return the end offset of the candidate record at ``offset``, or ``None`` if it is invalid."""
    file.seek(offset)
    try:
        if compressed:
            chunks = _inflate_member(file)
            if not next(chunks, b"").startswith(PLAIN_MAGIC):
                return None
            for _ in chunks:
                pass
            return file.tell()
        _, length = _read_header(file)
    except (ValueError, zlib.error):
        return None
    file.seek(min(file.tell() + length, file_size))
    return (
        file.tell()
        if file.read(len(_RECORD_TERMINATOR)) == _RECORD_TERMINATOR
        else None
    )


def read_records_between(
    file: BinaryIO, start: int, stop: int, compressed: bool
) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Yield ``(offset, fields, block)`` for each record between two verified boundaries."""
    file.seek(start)
    while (offset := file.tell()) < stop:
        if compressed:
            member = b"".join(_inflate_member(file))
            for _, fields, block in read_records_between(
                io.BytesIO(member), 0, len(member), False
            ):
                yield offset, fields, block
        else:
            fields, length = _read_header(file)
            yield offset, fields, file.read(length)
            file.read(len(_RECORD_TERMINATOR))


def split_http(fields: Mapping[str, str], block: bytes) -> tuple[dict[str, str], bytes]:
    """Split a block into HTTP headers and payload. Without valid headers, it is all payload."""
    if not fields.get("content-type", "").startswith("application/http"):
        return {}, block
    message = io.BytesIO(block)
    message.readline()
    try:
        return read_fields(message), message.read()
    except ValueError:
        return {}, block
