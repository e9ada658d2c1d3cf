"""List folders on executors. This module is self-contained because it is pickled with its tasks."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

SCHEMA = pa.schema(
    [("ruta", pa.string()), ("is_folder", pa.bool_()), ("size", pa.int64())]
)

# Maximum folders a task lists per input folder before deferring the rest to the next round.
FOLDERS_PER_TURN = 64

# Hadoop URI schemes that have a different name in PyArrow.
_SCHEMES = {"s3a": "s3"}


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop-formatted folder URI."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def walk(places: Iterator[pa.RecordBatch], uri: str) -> Iterator[pa.RecordBatch]:
    """Yield the files at or below `places`, and any subfolders deferred to the next round."""
    filesystem, root = resolve_filesystem(uri)

    def to_batch(entries: list[fs.FileInfo]) -> pa.RecordBatch:
        return pa.record_batch(
            [
                [entry.path.removeprefix(root).lstrip("/") for entry in entries],
                [not entry.is_file for entry in entries],
                [entry.size for entry in entries],
            ],
            SCHEMA,
        )

    for batch in places:
        infos = filesystem.get_file_info(
            [f"{root}/{path}" for path in batch["ruta"].to_pylist()]
        )
        requested = list(zip(infos, batch["is_folder"].to_pylist()))
        yield to_batch(
            [entry for entry, is_folder in requested if entry.is_file and not is_folder]
        )
        pending = deque(
            entry for entry, is_folder in requested if is_folder and _is_folder(entry)
        )
        remaining_listings = len(pending) * FOLDERS_PER_TURN
        while pending and remaining_listings:
            entries = filesystem.get_file_info(fs.FileSelector(pending.popleft().path))
            yield to_batch([entry for entry in entries if entry.is_file])
            pending.extend(filter(_is_folder, entries))
            remaining_listings -= 1
        yield to_batch(list(pending))


def _is_folder(entry: fs.FileInfo) -> bool:
    return entry.type == fs.FileType.Directory
