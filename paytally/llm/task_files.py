"""File writes and byte-range reads from tasks, in a directory shared by all executors.

Spark's built-in writers cannot report offsets, so this module uses PyArrow's file systems: local or
mounted directories, HDFS, S3 and Google Cloud Storage.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from urllib.parse import quote

from pyarrow import fs

_GZIP = 16 + zlib.MAX_WBITS
_LEVEL = 4
# URI schemes that tasks can open, mapped to their PyArrow equivalents.
_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
}


def require_task_access(dir_uri: str) -> None:
    """Fail fast with ValueError if tasks cannot open the URI's scheme through PyArrow."""
    if dir_uri.split(":", 1)[0] not in _SCHEMES:
        raise ValueError(
            f"tasks cannot read byte ranges in {dir_uri}: use a mounted folder or one of the schemes"
            f" {', '.join(_SCHEMES)}, with credentials that PyArrow finds on the executors"
        )


def _resolve(dir_uri: str) -> tuple[fs.FileSystem, str]:
    scheme, rest = dir_uri.split(":", 1)
    return fs.FileSystem.from_uri(f"{_SCHEMES[scheme]}:{quote(rest, '/:@')}")


class MemberWriter:
    """Writer for a single file of independently readable gzip members.

    The file is written to a temporary path and renamed to its content hash when finished. A retried
    or speculative task therefore never changes a file whose offsets another attempt has reported.
    """

    def __init__(self, dir_uri: str):
        self._files, self._folder = _resolve(dir_uri)
        self._files.create_dir(self._folder)
        self._draft = f"{self._folder}/_{uuid.uuid4().hex}.draft"
        self._stream = self._files.open_output_stream(self._draft, buffer_size=1 << 20)
        self._content = hashlib.sha256()
        self.size = 0

    def append(self, data: bytes) -> tuple[int, int]:
        """Append `data` as a gzip member and return the member's offset and length."""
        member = zlib.compress(data, _LEVEL, _GZIP)
        self._stream.write(member)
        self._content.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def finish(self, extension: str) -> str:
        """Close and commit the file, and return its final name."""
        self._stream.close()
        name = f"{self._content.hexdigest()[:32]}.{extension}"
        self._files.move(self._draft, f"{self._folder}/{name}")
        return name


class MemberReader:
    """Byte-range reader for gzip members in one directory. Keeps the most recent file open."""

    def __init__(self, dir_uri: str):
        self._files, self._folder = _resolve(dir_uri)
        self._name = self._file = None

    def __enter__(self) -> MemberReader:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._close()

    def read(self, name: str, offset: int, length: int) -> bytes:
        if name != self._name:
            self._close()
            self._name, self._file = name, self._files.open_input_file(
                f"{self._folder}/{name}"
            )
        return zlib.decompress(self._file.read_at(length, offset), _GZIP)

    def _close(self) -> None:
        if self._file is not None:
            self._file.close()
