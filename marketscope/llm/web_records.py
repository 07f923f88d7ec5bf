"""Web archive record formats: read legacy ARC (versions 1 and 2), and read and write WARC 1.1 (ISO 28500)."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from marketscope.llm.task_files import is_truncated

_READ_BYTES = 1 << 24
# Header patterns by ARC version. Old crawlers left spaces in URLs and content types, so other fields anchor the match.
_COMMON_FIELDS_PATTERN = (
    rb"(?P<url>.+?) (?P<address>\S+) (?P<date>\d{8,17}) (?P<content_type>.+?)"
)
_ARC_HEADERS = {
    2: re.compile(
        _COMMON_FIELDS_PATTERN
        + rb" (?:\d+|-) \S+ \S+ (?:\d+|-) \S+ (?P<length>\d{1,18})\r?\n"
    ),
    1: re.compile(_COMMON_FIELDS_PATTERN + rb" (?P<length>\d{1,18})\r?\n"),
}
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
_INVALID_URI_BYTE = re.compile(rb"[^\x21-\x7e]")
_UNKNOWN_ADDRESSES = ("-", "0.0.0.0")
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(content: bytes) -> str:
    """Return the base32 SHA-1 digest with the ``sha1:`` prefix used in WARC headers."""
    return (
        "sha1:"
        + base64.b32encode(
            hashlib.sha1(content, usedforsecurity=False).digest()
        ).decode()
    )


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into HTTP head (including the blank line) and payload. Without a status line, the head is empty."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head_end = match.end() if (match := _HTTP_HEAD_END.search(block)) else len(block)
    return block[:head_end], block[head_end:]


class ArcRecord(NamedTuple):
    """An ARC record at ``offset`` in the uncompressed file. ``url`` is None for bytes outside any valid record."""

    offset: int
    url: str | None
    address: str
    date: str
    content_type: str
    block: bytes
    truncated: bool = False

    def kind(self) -> str:
        """Return the equivalent WARC record type."""
        if self.url is None:
            return "metadata"
        if self.block.startswith(b"HTTP/") or self.url.startswith("dns:"):
            return "response"
        return "warcinfo" if self.url.startswith("filedesc:") else "resource"

    def record_id(self, file_name: str) -> str:
        """Return a deterministic name-based UUID, so that converting a file again produces the same IDs."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{file_name} {self.offset} {self.date} {self.url}').urn}>"


def _to_iso_date(arc_date: str) -> str:
    """Convert an ARC date to ISO 8601. ARC dates are GMT, and may omit seconds or include milliseconds."""
    padded = arc_date.ljust(14, "0")
    try:
        return (
            datetime(
                int(padded[:4]), *(int(padded[i : i + 2]) for i in range(4, 14, 2))
            ).isoformat()
            + "Z"
        )
    except ValueError:
        return _UNKNOWN_DATE


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so that a corrupt length cannot allocate far more than the file size."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield the records of an ARC file, framed by their declared lengths.

    Each ``filedesc:`` record sets the ARC version for subsequent headers. A line that is not a valid header is yielded
    as a record without a URL, and parsing resumes on the next line. If the file ends mid-record, that record is marked
    ``truncated``. If the compressed stream is truncated between records, a final empty ``truncated`` record is yielded
    to flag the data loss.
    """
    offset, version, truncated = 0, None, False
    while line := stream.readline():
        start, offset = offset, offset + len(line)
        if not line.strip():
            continue
        is_version_known = version in _ARC_HEADERS and not line.startswith(b"filedesc:")
        patterns = (
            [_ARC_HEADERS[version]] if is_version_known else _ARC_HEADERS.values()
        )
        matches = (
            pattern.fullmatch(line)
            for pattern in patterns
            if line.rstrip()[-1:].isdigit()
        )
        header = next(filter(None, matches), None)
        if header is None:
            yield ArcRecord(
                start, None, "-", _UNKNOWN_DATE, "application/octet-stream", line
            )
            continue
        block = _read_up_to(stream, declared_length := int(header["length"]))
        offset += len(block)
        url = _INVALID_URI_BYTE.sub(
            lambda match: quote(match[0]).encode(), header["url"]
        ).decode()
        address, date, content_type = (
            header[name].decode("latin-1")
            for name in ("address", "date", "content_type")
        )
        truncated = len(block) < declared_length
        record = ArcRecord(
            start, url, address, _to_iso_date(date), content_type, block, truncated
        )
        if record.kind() == "warcinfo":
            version = int(block[:1]) if block[:1].isdigit() else None
        yield record
    if is_truncated(stream) and not truncated:
        yield ArcRecord(
            offset, None, "-", _UNKNOWN_DATE, "application/octet-stream", b"", True
        )


def compress_gzip_member(content: bytes, level: int) -> bytes:
    """Compress content as a single gzip member. Writing one member per record lets readers seek to any record."""
    compressor = zlib.compressobj(level, wbits=31)
    return compressor.compress(content) + compressor.flush()


def to_warc(
    record: ArcRecord, file_name: str, original: Mapping[str, str] | None = None
) -> bytes:
    """Serialize an ARC record as WARC, or as a revisit with only the HTTP head if it duplicates an ``original``."""
    record_type, (http_head, payload) = record.kind(), split_http(record.block)
    is_capture = record_type in ("response", "resource")
    block = http_head if original else record.block
    fields = {
        "WARC-Type": "revisit" if original else record_type,
        "WARC-Record-ID": record.record_id(file_name),
        "WARC-Date": record.date,
        "WARC-Target-URI": is_capture and record.url,
        "WARC-IP-Address": is_capture
        and record.address not in _UNKNOWN_ADDRESSES
        and record.address,
        "WARC-Payload-Digest": is_capture and digest(payload),
        "WARC-Block-Digest": digest(block),
        "WARC-Truncated": record.truncated and "unspecified",
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = original["record_id"]
        fields["WARC-Refers-To-Target-URI"] = original["url"]
        fields["WARC-Refers-To-Date"] = original["date"]
    fields["Content-Type"] = (
        "application/http; msgtype=response" if http_head else record.content_type
    )
    fields["Content-Length"] = str(len(block))
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, b"\r\n\r\n"])


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields (keyed by lowercase name) and block of each WARC record. Raise if the file is corrupt."""
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        fields, name = {}, ""
        while header_line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if header_line[0] in " \t":
                fields[name] += " " + header_line.strip()
            else:
                name, _, value = header_line.partition(":")
                fields[name := name.lower()] = value.strip()
        block = _read_up_to(stream, int(fields["content-length"]))
        if len(block) < int(fields["content-length"]):
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        yield fields, block
    if is_truncated(stream):
        raise ValueError("the file's compression is cut off")
