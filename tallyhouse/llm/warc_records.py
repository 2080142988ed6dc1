"""Serialise and parse WARC 1.1 (ISO 28500) records: named header fields and a content block."""

import base64
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from uuid import NAMESPACE_URL, uuid5

VERSION = b"WARC/1.1\r\n"
BLANK_LINE = b"\r\n"


class CorruptArchiveError(ValueError):
    """Raised when an archive is malformed or does not match its digests, lengths or manifest."""


class WarcRecord(NamedTuple):
    fields: Mapping[str, str]
    block: bytes

    def serialise(self) -> bytes:
        """Serialise the record, recomputing the content length and digest from its block."""
        computed_fields = {
            "WARC-Block-Digest": f"sha1:{sha1_base32(self.block)}",
            "Content-Length": str(len(self.block)),
        }
        header = serialise_fields({**self.fields, **computed_fields})
        return b"".join(
            (VERSION, header, BLANK_LINE, self.block, BLANK_LINE, BLANK_LINE)
        )


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(content, usedforsecurity=False).digest()
    ).decode()


def record_id(*key_parts: object) -> str:
    """Return a deterministic ID derived from the record's key, so it is stable across reruns."""
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, ascii(key_parts))}>"


def serialise_fields(fields: Mapping[str, object]) -> bytes:
    """Serialise fields as header lines, skipping ``None`` values."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return "".join(lines).encode()


def parse_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records from an uncompressed stream, verifying each block digest."""
    while version := stream.readline():
        if version != VERSION:
            raise CorruptArchiveError(f"a record starts with {version[:40]!r}")
        fields = {}
        while (line := stream.readline()) != BLANK_LINE:
            name, separator, value = (
                line.removesuffix(BLANK_LINE).decode().partition(": ")
            )
            if not separator:
                raise CorruptArchiveError(f"a header has the line {line[:40]!r}")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        has_terminator = stream.read(2 * len(BLANK_LINE)) == 2 * BLANK_LINE
        if (
            not has_terminator
            or fields.get("WARC-Block-Digest") != f"sha1:{sha1_base32(block)}"
        ):
            raise CorruptArchiveError(
                f"record {fields.get('WARC-Record-ID')} has been damaged"
            )
        yield WarcRecord(fields, block)
