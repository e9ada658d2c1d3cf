"""Tests for listing inbox files, either in Spark tasks or through Hadoop."""

import pytest

from paytally.folders import Folder
from paytally.sources import folder_walk, listing
from paytally.sources.listing import list_files
from tests.support import values

FILE_SIZES = {
    "a/empty.xlsx": 0,
    "a/_hidden.xlsx": 1,
    "a/deep/er/and/deeper/100% é [1]#?.txt": 2,
    "a/.hidden/b.xlsx": 3,
    "ab/other.xlsx": 4,
    "top.xlsx": 5,
}


@pytest.fixture(params=["tasks", "hadoop"])
def inbox(request, tmp_path, monkeypatch) -> str:
    root = tmp_path / "the in%20box"
    for path, size in (
        FILE_SIZES | {"../outside.xlsx": 1, "a/.empty.xlsx.crc": 8}
    ).items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(bytes(size))
    if request.param == "tasks":
        monkeypatch.setattr(folder_walk, "FOLDERS_PER_TURN", 2)
        monkeypatch.delattr(Folder, "file_sizes")
    else:
        monkeypatch.setattr(folder_walk, "_SCHEMES", {"file": "unknown"})
        monkeypatch.delattr(listing, "_walk_in_tasks")
    return str(root)


def test_lists_all_files_including_empty_and_hidden(spark, inbox):
    assert values(list_files(spark, inbox)) == sorted(FILE_SIZES.items())


def test_lists_only_requested_folders(spark, inbox):
    files_df = list_files(spark, inbox, ["a", "a", "absent", "top.xlsx", ".."])
    assert values(files_df, "ruta") == sorted(
        path for path in FILE_SIZES if path.startswith("a/")
    )
    assert list_files(spark, inbox, []).isEmpty()


def test_explicit_paths_match_only_files_inside_inbox(spark, inbox):
    paths = [
        "top.xlsx",
        "top.xlsx",
        "a",
        "absent.xlsx",
        "../outside.xlsx",
        "/etc/hosts",
        "",
        None,
    ]
    paths_df = spark.createDataFrame([(path,) for path in paths], "ruta string")
    assert values(list_files(spark, inbox, paths_df)) == [("top.xlsx", 5)]


def test_missing_inbox_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        list_files(spark, str(tmp_path / "nowhere"), ["a"])
