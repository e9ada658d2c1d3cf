"""List incoming files so that each is either read or reported as unreadable.

Spark's own listing silently skips empty files and some file names. Instead, tasks walk the folders
with PyArrow, defer unvisited subfolders to the next round, and materialize the results. Listing
falls back to Hadoop on the driver only if PyArrow cannot open the folder because of its scheme or
credentials.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import partial, reduce

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from paytally.folders import Folder
from paytally.functions.conditions import first_matching_rule
from paytally.scratch import materialize
from paytally.session import pickle_module_by_value
from paytally.sources import folder_walk

pickle_module_by_value(folder_walk)

ALL_PATHS = ("",)

_IS_UNSAFE_PATH = r"ruta RLIKE '(^|/)[.][.]?(/|$)|^/|//|/$'"
_IS_CHECKSUM = r"ruta RLIKE '(^|/)[.][^/]*[.]crc$'"

# Either non-overlapping subfolders, or a DataFrame of individual file paths (`ruta`).
SearchPaths = Iterable[str] | DataFrame


def list_files(
    spark: SparkSession, folder: str, places: SearchPaths = ALL_PATHS
) -> DataFrame:
    """Return the relative path (`ruta`) and `size` of each file at `places`, without opening it.

    Search paths that do not exist or point outside `folder` are ignored, but `folder` must exist.
    """
    root = Folder(spark, folder)
    if not root.holds("."):
        raise FileNotFoundError(folder)
    if isinstance(places, DataFrame):
        pending_df = places.selectExpr("ruta", "false AS is_folder").distinct()
    else:
        subfolders = pa.table({"ruta": pa.array(sorted(set(places)), pa.string())})
        pending_df = spark.createDataFrame(subfolders).selectExpr(
            "ruta", "true AS is_folder"
        )
    walk = _walk_in_tasks if _is_accessible_to_executors(root) else _walk_on_driver
    entries_df = walk(root, pending_df.where(f"NOT {_IS_UNSAFE_PATH}"))
    return entries_df.where(f"NOT is_folder AND NOT {_IS_CHECKSUM}").select(
        "ruta", "size"
    )


def file_error_column(extension: str) -> Column:
    """Return an `error` column with the reason a listed file cannot be read as this type.

    It is null if the file passes the name and size checks.
    """
    return first_matching_rule(
        (
            f"NOT endswith(lower(ruta), '{extension}')",
            f"unsupported type: expected {extension}",
        ),
        ("size = 0", "empty file"),
        (
            "ruta RLIKE '(^|/)[._][^/]*$'",
            "hidden name: it starts with a dot or underscore",
        ),
    ).alias("error")


def literal_paths(root: Folder, files: DataFrame) -> list[str]:
    """Return the full paths of `files`, with glob characters escaped for Spark's readers."""
    paths = (root.path(row.ruta) for row in files.select("ruta").collect())
    return [re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path) for path in sorted(set(paths))]


def _is_accessible_to_executors(root: Folder) -> bool:
    try:
        filesystem, path = folder_walk.resolve_filesystem(root.uri)
        return filesystem.get_file_info(path).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _walk_in_tasks(root: Folder, waiting: DataFrame) -> DataFrame:
    walk = partial(folder_walk.walk, uri=root.uri)
    listings = []
    num_tasks = waiting.sparkSession.sparkContext.defaultParallelism
    while not listings or not waiting.isEmpty():
        paths_df = waiting.repartition(num_tasks, "ruta")
        listings.append(
            materialize(
                paths_df.mapInArrow(walk, from_arrow_schema(folder_walk.SCHEMA))
            )
        )
        waiting = listings[-1].where("is_folder")
    return reduce(DataFrame.union, listings)


def _walk_on_driver(root: Folder, places: DataFrame) -> DataFrame:
    files = [
        {"ruta": path, "is_folder": False, "size": size}
        for row in places.toLocalIterator()
        for path, size in root.file_sizes(row.ruta, row.is_folder)
    ]
    return places.sparkSession.createDataFrame(
        pa.Table.from_pylist(files, folder_walk.SCHEMA)
    )
