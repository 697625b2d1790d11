"""Serialize and parse WARC records (ISO 28500) and chunked HTTP bodies (RFC 9112)."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*chunked")

type Fields = dict[str, object]


def record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def digest(payload: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"


def serialize_record(fields: Fields, block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def segment_record(fields: Fields, block: bytes, segment_bytes: int) -> Iterator[bytes]:
    """Yield the serialized record, using continuation records if `block` exceeds `segment_bytes`."""
    if len(block) <= segment_bytes:
        yield serialize_record(fields, block)
        return
    yield serialize_record(fields | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    origin_id = fields["WARC-Record-ID"]
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        end = start + segment_bytes
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(f"{origin_id}{segment_number}"),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": len(block) if end >= len(block) else None,
        }
        yield serialize_record(continuation, block[start:end])


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, with lowercase names, and its content block.

    Raises ValueError if a record is malformed or truncated.
    """
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("no record starts here")
        fields, name = {}, None
        while (line := stream.readline().decode(errors="replace")).strip():
            if line[0] in " \t" and name:
                fields[name] += f" {line.strip()}"
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        length = fields.get("content-length", "")
        if not length.isdecimal() or int(length) >= 1 << 31:
            raise ValueError("a record has no usable length")
        block = stream.read(int(length))
        if len(block) < int(length):
            raise ValueError("the file ends inside a record")
        yield fields, block


def encode_chunked(body: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        body[start : start + chunk_bytes] for start in range(0, len(body), chunk_bytes)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def extract_http_body(message: bytes) -> bytes | None:
    """Return the HTTP body without chunk framing or trailers, or None if the framing is invalid."""
    header_end = _HEAD_END.search(message)
    if not header_end:
        return None
    if not _CHUNKED.search(message, 0, header_end.start()):
        return message[header_end.end() :]
    chunks, pos = [], header_end.end()
    while size_match := _CHUNK_SIZE.match(message, pos):
        start = size_match.end()
        end = size_match.end() + int(size_match[1], 16)
        if start == end:
            return b"".join(chunks)
        if not (terminator := _LINE_END.match(message, min(end, len(message)))):
            break
        chunks.append(message[start:end])
        pos = terminator.end()
    return None
