"""Streaming binary file I/O for tasks on shared storage: a mounted folder, HDFS or an object store."""

import io
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_COMPRESSED_READ_BYTES = 1 << 14


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark location to a PyArrow filesystem and path.

    Spark leaves URIs unescaped, writes local ones with one or three slashes, and uses the ``s3a`` scheme for S3.
    """
    if location.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", location), safe=":/@"))


@contextmanager
def publish(location: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically.

    Each attempt writes its own hidden temporary file, so a failed or duplicate task attempt never leaves a partial
    file at the final path.
    """
    filesystem, path = _resolve_filesystem(location)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_seekable(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


class _GzipMemberReader(io.RawIOBase):
    """Decompresses a file's gzip members, stopping and setting ``damaged`` if the data is truncated or corrupt."""

    def __init__(self, compressed_file: pa.NativeFile) -> None:
        self._packed = compressed_file
        self._pending = b""
        self._member = None
        self.damaged = False

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self.damaged:
            compressed = self._pending or self._packed.read(_COMPRESSED_READ_BYTES)
            if not compressed and not self._member:
                break
            self._member = self._member or zlib.decompressobj(wbits=31)
            try:
                decompressed = self._member.decompress(compressed, len(buffer))
                self.damaged = not (compressed or decompressed or self._member.eof)
            except zlib.error:
                self.damaged = True
            self._pending = self._member.unconsumed_tail
            if self._member.eof:
                self._pending, self._member = self._member.unused_data, None
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)

    def close(self) -> None:
        self._packed.close()
        super().close()


def open_stream(location: str) -> io.BufferedReader:
    """Open a file for sequential reading, decompressing it if its name ends in ``.gz``.

    If the compressed data is truncated or corrupt, the stream ends without raising; check with ``is_truncated``.
    """
    filesystem, path = _resolve_filesystem(location)
    file = filesystem.open_input_stream(path, compression=None, buffer_size=1 << 20)
    return io.BufferedReader(
        _GzipMemberReader(file) if path.endswith(".gz") else file, 1 << 20
    )


def is_truncated(stream: BinaryIO) -> bool:
    """Return whether a fully consumed stream ended early because of truncated or corrupt compressed data."""
    return getattr(getattr(stream, "raw", None), "damaged", False)
