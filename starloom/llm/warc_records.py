"""Encode and parse WARC 1.1 records (ISO 28500), one per gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO

RESPONSE, REVISIT = "response", "revisit"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**14


class CorruptArchiveError(ValueError):
    """Raised when a gzip member is truncated or corrupt, so the next member cannot be located."""


def format_digest(digest: bytes, algorithm: str = "sha1") -> str:
    return f"{algorithm}:{base64.b32encode(digest).decode()}"


def gzip_record(headers: dict[str, object], block: bytes) -> bytes:
    block_headers = {
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    head = "\r\n".join(
        [
            "WARC/1.1",
            *(f"{name}: {value}" for name, value in (headers | block_headers).items()),
        ]
    )
    return zlib.compress(
        head.encode() + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP_WBITS
    )


def iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed content of each member. Only one member is in memory at a time."""
    bytes_read, pending = 0, b""
    while True:
        offset = bytes_read - len(pending)
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        while not decompressor.eof:
            if not pending:
                pending = stream.read(_READ_BYTES)
                bytes_read += len(pending)
            if bytes_read == offset:
                return
            if not pending:
                raise CorruptArchiveError(f"the member at byte {offset} is cut short")
            try:
                chunks.append(decompressor.decompress(pending))
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"the member at byte {offset} is damaged"
                ) from error
            pending = decompressor.unused_data
        yield offset, b"".join(chunks)


def parse_record(member: bytes) -> tuple[dict[str, str], bytes | None, str | None]:
    """Return the record's headers (with lowercase names), payload and error message, which is None if it is valid.

    The block is delimited only by Content-Length, so a payload may contain any bytes, including other records.
    """
    head, _, rest = member.partition(_BLANK_LINE)
    version, *lines = (
        head.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    headers = {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = headers.get("content-length", "")
    if not version.startswith("WARC/"):
        return {}, None, "no WARC header"
    if not length.isdecimal() or rest[int(length) :] != _BLANK_LINE:
        return headers, None, "wrong content length"

    block = rest[: int(length)]
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if not _matches_digest(block, headers.get("warc-block-digest")):
        return headers, payload, "wrong block digest"
    if headers.get("warc-type") == REVISIT:
        return headers, None, None
    if not _matches_digest(payload, headers.get("warc-payload-digest")):
        return headers, payload, "wrong payload digest"
    return headers, payload, None


def _matches_digest(data: bytes, expected: str | None) -> bool:
    if expected is None:
        return True
    algorithm, _, value = expected.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, data).digest()
    return value.rstrip("=") in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )
