"""Read text files with line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    decode,
    expr,
    monotonically_increasing_id,
    regexp_replace,
)

from paytally.folders import Folder
from paytally.scratch import materialize
from paytally.sources.listing import literal_paths

LATIN_1 = "ISO-8859-1"


def scan_text_lines(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.[tT][xX][tT]",
    encoding: str = LATIN_1,
    files: DataFrame | None = None,
) -> DataFrame:
    """Read the files under `folder` as (`ruta`, `line_no`, `line`), accepting LF or CRLF endings.

    Large files are split across tasks like any text input. Lines are numbered within each split,
    then offset by the line counts of the file's earlier splits. The text source passes bytes
    through unchanged, so they are decoded here. `files`, a subset of the `list_files` result,
    limits which files are opened; `inbox.read_inbox` also reports empty or hidden ones.
    """
    root = Folder(spark, folder)
    text = decode(col("value").cast("binary"), encoding)
    paths = root.uri if files is None else literal_paths(root, files)
    lines_df = materialize(
        spark.read.text(
            paths, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=pattern
        ).select(
            root.relative_path().alias("ruta"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("position"),
            regexp_replace(text, r"\r\z", "").alias("line"),
        )
    )
    file_window = Window.partitionBy("ruta").orderBy("split")
    splits_df = materialize(
        lines_df.groupBy("ruta", "split")
        .agg(expr("count(*) AS lines"), expr("max(position) AS last_position"))
        .withColumn("shift", F.sum("lines").over(file_window) - col("last_position"))
    )
    return lines_df.join(splits_df, ["ruta", "split"]).selectExpr(
        "ruta", "int(position + shift) AS line_no", "line"
    )
