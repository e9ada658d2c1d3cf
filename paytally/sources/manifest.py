"""The JSON manifest that lists the current partitions of each table in a store."""

from __future__ import annotations

import json
from collections.abc import Container, Sequence
from dataclasses import asdict, dataclass, field, replace

from paytally.folders import Folder

_FOLDER = "_manifests"


@dataclass(frozen=True)
class TableSnapshot:
    """The storage locations of a table's current rows."""

    # Partition folders, such as `write_id=12-9f3c/ctrl_idx=7` for one written by version 12.
    partitions: list[str] = field(default_factory=list)
    has_opening_rows: bool = False
    # Overwritten partition IDs. Opening rows are unpartitioned, so these are filtered out on read.
    outdated: list[int] = field(default_factory=list)
    # The number of hash buckets, set once the table has outgrown its initial count.
    buckets: int | None = None

    def of_slices(self, partition_ids: Container[int]) -> list[str]:
        return [path for path in self.partitions if slice_of(path) in partition_ids]

    def extended(
        self, partitions: Sequence[str], overwrite_ids: Sequence[int]
    ) -> TableSnapshot:
        overwritten = set(overwrite_ids)
        retained = [
            path for path in self.partitions if slice_of(path) not in overwritten
        ]
        outdated = (
            sorted(overwritten.union(self.outdated)) if self.has_opening_rows else []
        )
        return replace(self, partitions=[*retained, *partitions], outdated=outdated)


def slice_of(partition: str) -> int | None:
    value = partition.rpartition("=")[2]
    return int(value) if value.removeprefix("-").isdigit() else None


def version_of(partition: str) -> int:
    return int(partition.partition("=")[2].partition("-")[0])


@dataclass(frozen=True)
class Manifest:
    version: int = 0
    tables: dict[str, TableSnapshot] = field(default_factory=dict)
    # Output folders for reports and models, keyed by name.
    outputs: dict[str, str] = field(default_factory=dict)
    # The highest sequence number published under each batch name.
    batches: dict[str, int] = field(default_factory=dict)

    @classmethod
    def newest(cls, store: Folder) -> Manifest:
        file_names = [name for name in store.names(_FOLDER) if name.endswith(".json")]
        if not file_names:
            return cls()
        content = json.loads(store.read_text(f"{_FOLDER}/{file_names[-1]}"))
        tables = {
            name: TableSnapshot(**entry)
            for name, entry in content.pop("tables").items()
        }
        return cls(tables=tables, **content)

    def refreshed(self, store: Folder) -> Manifest:
        """Return the latest manifest, skipping the folder listing if this one is still current."""
        return self.newest(store) if store.holds(_file_name(self.version + 1)) else self

    def following(
        self,
        tables: dict[str, TableSnapshot],
        outputs: dict[str, str],
        batches: dict[str, int],
    ) -> Manifest:
        """Return the next manifest version, with the given entries added or replaced."""
        return Manifest(
            self.version + 1,
            self.tables | tables,
            self.outputs | outputs,
            self.batches | batches,
        )

    def save(self, store: Folder) -> None:
        """Write the manifest. Raise FileExistsError if another job has published this version."""
        store.create_text(_file_name(self.version), json.dumps(asdict(self)))


def _file_name(version: int) -> str:
    return f"{_FOLDER}/{version:010}.json"
