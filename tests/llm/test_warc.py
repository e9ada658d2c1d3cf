import gzip
import re
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from paytally.llm import capture_index, warc
from paytally.llm.capture_index import url_key
from paytally.llm.warc import WebArchive
from paytally.llm.warc_records import format_record, parse_record
from tests.llm.support import generate_text, add_conflicting_columns


def make_pages_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def make_urls_df(spark, *urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


@pytest.fixture
def tiny_parts(monkeypatch):
    monkeypatch.setattr(capture_index, "LINES_PER_BLOCK", 3)
    monkeypatch.setattr(capture_index, "BLOCKS_PER_SHARD", 4)
    monkeypatch.setattr(warc, "MAX_FILE_RECORDS", 25)


def test_url_key_reverses_host_labels(spark):
    urls = make_urls_df(
        spark, "https://me@WWW.Blog.Example.com:8080/A b?x=1#top", "example.org", None
    )
    assert [key for (key,) in urls.select(url_key(col("url"))).collect()] == [
        "com,example,blog)/A%20b?x=1",
        "org,example)/",
        ")/",
    ]


def test_round_trip_preserves_all_pages(spark, rng, tmp_path):
    shared_html, short_html = "é" * 50, "x" * 99
    rows = [
        (7, "http://a.example/1", shared_html),
        (3, "http://b.example/2", shared_html),
        (3, "http://b.example/2", shared_html),
        (2**62, None, shared_html),
        (None, "http://a.example/1", shared_html),
        (10, "not a url\r\nWARC-Type: forged", short_html),
        (11, "http://é.example/\u2028", short_html),
        (12, "", None),
        (13, None, ""),
        (
            14,
            "http://c.example/",
            "\r\n\r\nWARC/1.1\r\n\r\n" + generate_text(rng, 800_000),
        ),
    ]
    archive = WebArchive.write(
        make_pages_df(spark, rows), str(tmp_path / "web archive")
    )
    actual = archive.fetch(archive.lookup(make_pages_df(spark, rows))).collect()
    assert sorted(
        ((*row[:-1], bytes(row.payload)) for row in actual), key=str
    ) == sorted(
        (
            (
                page_id,
                url,
                *(("revisit", 3) if page_id in (7, 2**62) else ("response", None)),
                body,
            )
            for page_id, url, html in rows
            for body in [(html or "").encode()]
        ),
        key=str,
    )


def test_writes_standard_gzipped_warc_files(spark, tmp_path, tiny_parts):
    rows = [(n, f"http://example.org/{n}", f"{n % 60:0200}") for n in range(100)]
    archive = WebArchive.write(
        make_pages_df(spark, rows), str(tmp_path), datetime(2024, 5, 6, tzinfo=UTC)
    )
    paths = [Path(file.removeprefix("file:")) for file in archive.files]
    text = "".join(gzip.decompress(path.read_bytes()).decode() for path in paths)
    ids, targets = (
        re.findall(f"WARC-{name}: (.*)", text) for name in ("Record-ID", "Refers-To")
    )
    assert sorted(paths) == sorted((tmp_path / "warc").iterdir()) and len(paths) >= 4
    assert text.count("WARC-Date: 2024-05-06T00:00:00Z") == len(set(ids)) == 100
    assert len(targets) == 40 and set(targets) <= set(ids)
    assert text.count(f"{7:0200}") == 1
    with pytest.raises(FileExistsError):
        WebArchive.write(make_pages_df(spark, rows), str(tmp_path))


def test_lookup_spans_blocks_and_shards_and_skips_unrelated_shards(
    spark, tmp_path, tiny_parts
):
    rows = [
        (n, f"http://site{n % 5}.example/{n if n % 3 else 'hot'}", "")
        for n in range(240)
    ]
    WebArchive.write(make_pages_df(spark, rows), str(tmp_path))
    for shard in (tmp_path / "index").glob("*.cdxj.gz"):
        if b"site2" not in gzip.decompress(shard.read_bytes()):
            shard.write_bytes(b"deliberately corrupted for this test")
    archive = WebArchive(spark, str(tmp_path))

    def lookup_page_ids(*urls: str, prefix: bool = False) -> list[int]:
        return sorted(
            row.page_id
            for row in archive.lookup(make_urls_df(spark, *urls), prefix).collect()
        )

    assert lookup_page_ids(
        "https://www.SITE2.example/7#top", "http://site2.example/8"
    ) == [7]
    assert lookup_page_ids("http://site2.example/hot") == list(range(12, 240, 15))
    assert lookup_page_ids("site2.example", prefix=True) == list(range(2, 240, 5))


def test_rejects_truncated_record():
    record = format_record(
        1, "http://example.org/", b"body", "00", None, "2024-05-06T00:00:00Z"
    )
    assert parse_record(record).payload == b"body"
    with pytest.raises(ValueError):
        parse_record(record[:-5])


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive = WebArchive.write(make_pages_df(spark, []), str(tmp_path))
    assert (
        archive.fetch(
            archive.lookup(make_urls_df(spark, "http://example.org/"))
        ).collect()
        == []
    )


def test_rejects_hadoop_only_uri_scheme_before_writing(spark, configure, tmp_path):
    configure(
        "fs.madeup.impl", "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme"
    )
    configure("fs.viewfs.mounttable.archives.linkFallback", tmp_path.as_uri())
    with pytest.raises(ValueError, match="byte ranges in madeup://archives/new"):
        WebArchive.write(
            make_pages_df(spark, [(1, "http://a/", "x")]), "madeup://archives/new"
        )
    assert not list(tmp_path.iterdir())
