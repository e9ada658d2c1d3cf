"""A two-level index from URLs to their captures.

Captures are sorted by reversed-host key and written as lines of "key JSON" in compressed blocks.
Each shard of blocks has a sparse directory with one entry per block. A lookup binary-searches the
directory, reads only the blocks that may contain its key, and binary-searches those.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    struct,
    to_json,
)

from paytally.llm.corpus import arrow_schema, repartition_for_compute
from paytally.llm.task_files import MemberReader, MemberWriter
from paytally.llm.words import to_record_batch

LINES_PER_BLOCK = 1_000
BLOCKS_PER_SHARD = 4_000

_LAST_CHARACTER = "\U0010ffff"


class Extent(NamedTuple):
    """The key range (`first` to `last`) and file location of a block or a shard's directory."""

    first: str
    last: str
    file: str
    offset: int
    length: int


def url_key(url: Column) -> Column:
    """Build a SURT-style key that sorts pages by site, such as "com,example,blog)/post?id=1".

    Scheme, user, port, a leading "www." and the fragment are dropped, the host is lowercased, and
    spaces and control characters become "%20". A null URL is treated as an empty string.
    """
    url = regexp_replace(coalesce(url, lit("")), r"[\x00-\x20]", "%20")
    pattern = r"^(?:[^:/?#]+://)?(?:[^/?#]*@)?([^/?#]*)/?([^#]*)"
    host = regexp_replace(
        lower(regexp_extract(url, pattern, 1)), r"^www\.|:[0-9]*$", ""
    )
    reversed_host = array_join(reverse(split(host, r"\.")), ",")
    return concat(reversed_host, lit(")/"), regexp_extract(url, pattern, 2))


def write_index(captures: DataFrame, index_dir: str) -> list[Extent]:
    """Index captures by `url` and return the extent of each shard's directory, in key order."""
    lines_per_block = LINES_PER_BLOCK
    blocks_per_shard = BLOCKS_PER_SHARD
    ddl = "first string, last string, file string, offset long, length long"
    schema = arrow_schema(ddl)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = chain.from_iterable(batch["line"].to_pylist() for batch in batches)
        blocks = batched(lines, lines_per_block)
        for block in blocks:
            shard = _write_shard(
                chain([block], islice(blocks, blocks_per_shard - 1)), index_dir
            )
            yield to_record_batch([shard], schema)

    # Sort by the whole line so that the captures of a hot key can span multiple shards.
    line = concat_ws(" ", url_key(col("url")), to_json(struct("*")))
    shards = (
        captures.select(line.alias("line")).sort("line").mapInArrow(write_shards, ddl)
    )
    return sorted(Extent(*row) for row in shards.collect())


def search_index(
    urls: DataFrame, index_dir: str, shards: Sequence[Extent], prefix: bool
) -> DataFrame:
    """Return the JSON `entry` of each capture matching a `url` key, exactly or by `prefix`."""
    ddl = "file string, offset long, length long, keys array<string>"
    schema = arrow_schema(ddl)

    def find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with MemberReader(index_dir) as reader:
            for batch in batches:
                for shard, keys in _route_keys(
                    batch["key"].to_pylist(), shards, prefix
                ).items():
                    directory = [
                        Extent(*entry) for entry in json.loads(reader.read(*shard[2:]))
                    ]
                    routed = _route_keys(keys, directory, prefix).items()
                    yield to_record_batch(
                        [(*block[2:], block_keys) for block, block_keys in routed],
                        schema,
                    )

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with MemberReader(index_dir) as reader:
            for request in chain.from_iterable(batch.to_pylist() for batch in batches):
                block = reader.read(
                    request["file"], request["offset"], request["length"]
                ).decode()
                keys, entries = zip(
                    *(line.split(" ", 1) for line in block.split("\n")[:-1])
                )
                matches = (
                    entries[
                        bisect_left(keys, key) : bisect_right(
                            keys, _last_key(key, prefix)
                        )
                    ]
                    for key in request["keys"]
                )
                yield pa.record_batch(
                    {"entry": pa.array(chain.from_iterable(matches), pa.string())}
                )

    keys = urls.select(url_key(col("url")).alias("key")).distinct().sort("key")
    blocks = repartition_for_compute(
        keys.mapInArrow(find_blocks, ddl), "file", "offset"
    )
    return blocks.mapInArrow(read_blocks, "entry string")


def _write_shard(blocks: Iterable[Sequence[str]], index_dir: str) -> Extent:
    writer = MemberWriter(index_dir)
    written_blocks = []
    for lines in blocks:
        first, last = (line.partition(" ")[0] for line in (lines[0], lines[-1]))
        written_blocks.append(
            (
                first,
                last,
                writer.append("".join(f"{line}\n" for line in lines).encode()),
            )
        )
    filename = writer.finish("cdxj.gz")
    directory = [
        Extent(first, last, filename, *location)
        for first, last, location in written_blocks
    ]
    writer = MemberWriter(index_dir)
    location = writer.append(json.dumps(directory).encode())
    return Extent(
        directory[0].first, directory[-1].last, writer.finish("idx.gz"), *location
    )


def _route_keys(
    keys: Iterable[str], extents: Sequence[Extent], prefix: bool
) -> dict[Extent, list[str]]:
    """Group keys by the extents that may contain them. `extents` must be sorted."""
    keys_by_extent = defaultdict(list)
    for key in keys:
        start = bisect_left(extents, key, key=itemgetter(1))
        stop = bisect_right(extents, _last_key(key, prefix), key=itemgetter(0))
        for extent in extents[start:stop]:
            keys_by_extent[extent].append(key)
    return keys_by_extent


def _last_key(key: str, prefix: bool) -> str:
    return key + _LAST_CHARACTER if prefix else key
