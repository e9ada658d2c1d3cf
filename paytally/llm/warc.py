"""Web archives stored as WARC files with deduplicated payloads, read through a capture index."""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, from_json, inline, length, sha2

from paytally.folders import Folder
from paytally.llm.capture_index import Extent, search_index, write_index
from paytally.llm.corpus import (
    arrow_schema,
    broadcast_if_small,
    repartition_for_compute,
    stage,
)
from paytally.llm.task_files import MemberReader, MemberWriter, require_task_access
from paytally.llm.warc_records import format_record, parse_record
from paytally.llm.words import BATCH_BYTES, to_record_batch, split_batches
from paytally.operators.joins import lookup

MAX_FILE_BYTES = 1 << 30
MAX_FILE_RECORDS = 100_000

_MANIFEST = "manifest.json"
_READ_REGION_BYTES = 1 << 18
_LOCATION_TYPE = "struct<file: string, offset: long, length: long>"
_CAPTURE_SCHEMA = (
    f"page_id long, url string, digest string, refers_to long, place {_LOCATION_TYPE}"
)


class WebArchive:
    """A folder of `.warc.gz` files and their index. Writing the manifest commits the archive."""

    def __init__(self, spark: SparkSession, folder: str):
        root = _get_archive_folder(spark, folder)
        self._records = root.path("warc")
        self._index = root.path("index")
        manifest = json.loads(root.read_text(_MANIFEST))
        self._shards = [Extent(*shard) for shard in manifest["shards"]]
        self.files = [f"{self._records}/{name}" for name in manifest["files"]]

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: str,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 100,
    ) -> WebArchive:
        """Write one record per row of `page_id`, `url` and `html`. `captured_at` defaults to now.

        The payload is the UTF-8 encoded HTML, or empty if that is null. Identical payloads of at
        least `min_revisit_bytes` are deduplicated: the page with the smallest id stores the payload
        and the others become revisit records. Duplicate rows are all written, and rows with a null
        `page_id` always store their payload. Pages are never split across records.

        Raises ValueError up front if tasks cannot access the folder.
        """
        root = _get_archive_folder(pages.sparkSession, folder)
        if root.holds(_MANIFEST):
            raise FileExistsError(f"{folder} already holds an archive")
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        records = _mark_revisits(pages, min_revisit_bytes)
        captures = stage(_write_records(records, root.path("warc"), date))
        manifest = {
            "files": sorted(
                row.file for row in captures.select("place.file").distinct().collect()
            ),
            "shards": write_index(
                stage(_with_original_locations(captures)), root.path("index")
            ),
        }
        root.create_text(_MANIFEST, json.dumps(manifest))
        return cls(pages.sparkSession, folder)

    def lookup(self, urls: DataFrame, prefix: bool = False) -> DataFrame:
        """Return the captures for each distinct `url`, matching by prefix if `prefix` is set.

        URLs are compared by `capture_index.url_key`. URLs with no captures produce no rows.
        """
        entries = search_index(urls, self._index, self._shards, prefix)
        parsed = from_json("entry", f"{_CAPTURE_SCHEMA}, original {_LOCATION_TYPE}")
        return entries.select(inline(array(parsed)))

    def fetch(self, captures: DataFrame) -> DataFrame:
        """Read captures by byte range: `page_id`, `url`, `record_type`, `refers_to` and `payload`.

        Revisit records resolve to the payload of the response they refer to.
        """
        folder = self._records
        ddl = "page_id long, url string, record_type string, refers_to long, payload binary"
        schema = arrow_schema(ddl)

        def read_captures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows, buffered_bytes = [], 0
            with MemberReader(folder) as record_reader, MemberReader(
                folder
            ) as original_reader:
                for capture in chain.from_iterable(
                    batch.to_pylist() for batch in batches
                ):
                    rows.append(_read_capture(capture, record_reader, original_reader))
                    buffered_bytes += len(rows[-1][-1]) + capture["place"]["length"]
                    if buffered_bytes >= BATCH_BYTES:
                        yield to_record_batch(rows, schema)
                        rows, buffered_bytes = [], 0
            yield to_record_batch(rows, schema)

        region = expr(f"place.offset div {_READ_REGION_BYTES}")
        partitioned = repartition_for_compute(
            captures.select("url", "place", "original"), "place.file", region
        )
        return partitioned.sortWithinPartitions("place").mapInArrow(read_captures, ddl)


def _get_archive_folder(spark: SparkSession, folder: str) -> Folder:
    root = Folder(spark, folder)
    require_task_access(root.uri)
    return root


def _mark_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Set `refers_to` on pages with a duplicate payload to the id of the original page.

    Only digests are grouped, so copies of a very common payload do not pile up in one partition.
    """
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(nvl(html, '')) AS payload"
    ).withColumn("digest", sha2("payload", 256))
    digests = stage(
        pages.filter(length("payload") >= min_bytes).select("page_id", "digest")
    )
    duplicate_digests = (
        digests.groupBy("digest")
        .agg(expr("min(page_id) AS refers_to"), expr("max(page_id) AS last"))
        .filter("refers_to < last")
        .drop("last")
    )
    revisits = lookup(digests, duplicate_digests, ["digest"], "inner").filter(
        "page_id > refers_to"
    )
    revisits = broadcast_if_small(stage(revisits.distinct()), row_bytes=200)
    return pages.join(revisits, ["page_id", "digest"], "left")


def _write_records(records: DataFrame, folder: str, date: str) -> DataFrame:
    """Write the WARC files and return one capture per record, with its location in `place`."""
    max_bytes = MAX_FILE_BYTES
    max_records = MAX_FILE_RECORDS
    schema = arrow_schema(_CAPTURE_SCHEMA)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in split_batches(batches, "payload")
        )
        for first_row in rows:
            writer, captures = MemberWriter(folder), []
            for row in chain([first_row], rows):
                byte_range = writer.append(format_record(**row, date=date))
                captures.append(
                    (
                        row["page_id"],
                        row["url"],
                        row["digest"],
                        row["refers_to"],
                        byte_range,
                    )
                )
                if writer.size >= max_bytes or len(captures) >= max_records:
                    break
            name = writer.finish("warc.gz")
            yield to_record_batch(
                [(*capture, (name, *byte_range)) for *capture, byte_range in captures],
                schema,
            )

    return records.mapInArrow(write_files, _CAPTURE_SCHEMA)


def _with_original_locations(captures: DataFrame) -> DataFrame:
    """Add the `original` record's location to each revisit to avoid a second lookup on read."""
    responses, revisits = (
        captures.filter(f"refers_to IS {null_check}")
        for null_check in ("NULL", "NOT NULL")
    )
    originals = responses.groupBy(col("page_id").alias("refers_to"), "digest").agg(
        expr("min(place) AS original")
    )
    resolved = lookup(revisits, originals, ["refers_to", "digest"], "inner")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _read_capture(
    capture: dict, record_reader: MemberReader, original_reader: MemberReader
) -> tuple:
    record = parse_record(record_reader.read(*capture["place"].values()))
    metadata = record.page_id, capture["url"], record.headers["WARC-Type"]
    if capture["original"] is None:
        return *metadata, None, record.payload
    original = parse_record(original_reader.read(*capture["original"].values()))
    if original.headers["WARC-Record-ID"] != record.headers["WARC-Refers-To"]:
        raise ValueError(f"the index names a wrong original for page {record.page_id}")
    return *metadata, original.page_id, original.payload
