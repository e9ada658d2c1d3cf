from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from paytally.folders import Folder
from paytally.operators import ordering
from paytally.session import build_session
from tests.support import JobHarness, Stopped


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Without its native library, Hadoop spawns a process per file, including checksum files.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
    session = build_session("paytally tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def office(spark: SparkSession, tmp_path: Path) -> JobHarness:
    """Return a harness whose warehouse contains only the calendar, for the test to populate."""
    return JobHarness.empty(spark, tmp_path)


@pytest.fixture
def sample(spark: SparkSession, sample_dir: str, tmp_path: Path) -> JobHarness:
    """Return a harness over the sample tables, with an isolated store for each test."""
    return JobHarness(spark, sample_dir, tmp_path)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides session settings for the duration of a test."""
    original_settings = {}

    def set_conf(key: str, value: str) -> None:
        original_settings.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_blocks(configure, monkeypatch: pytest.MonkeyPatch) -> None:
    """Force small inputs to span multiple blocks and partitions, as large inputs do."""
    monkeypatch.setattr(ordering, "ROWS_PER_BLOCK", 3)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def written(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list:
    """Capture every DataFrame that a job writes, including intermediate results."""
    written_dfs, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def record_write(df):
        written_dfs.append(df)
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(record_write))
    return written_dfs


@pytest.fixture
def stop_publication(monkeypatch: pytest.MonkeyPatch) -> Callable[[int], None]:
    """Return a function that makes the nth subsequent commit fail after its data is written."""

    def inject_failure(fail_on_call: int = 1) -> None:
        original_create_text = Folder.create_text
        calls = []

        def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
            calls.append(name)
            if len(calls) == fail_on_call:
                raise Stopped
            original_create_text(folder, name, text)

        monkeypatch.setattr(Folder, "create_text", create_text_or_fail)

    return inject_failure
