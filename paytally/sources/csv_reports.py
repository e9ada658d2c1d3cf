"""Write reports as sorted CSV files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, explode, expr, lit, when

from paytally.operators.ordering import is_first_in_partition, sort_nulls_last

NULL_TEXT = "NA"


def write_monthly_csv(
    report_df: DataFrame, folder: str, months: Sequence[date], sort_by: Sequence[str]
) -> dict[date, str]:
    """Write a `report_month` partition for each of `months` and return their paths.

    Every part file has a header, and a month's part files, read in name order, are sorted by
    `sort_by`. Strings are always quoted and null is an unquoted NA, so the name "NA" is not
    mistaken for null. Spark's CSV writer supports only full or minimal quoting, so the lines are
    built here.
    """
    column_types = {
        name: dtype for name, dtype in report_df.dtypes if name != "report_month"
    }
    header = ",".join(f'"{name}"' for name in column_types)
    cells_sql = ", ".join(
        _format_csv_cell(name, dtype) for name, dtype in column_types.items()
    )
    headers_df = report_df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(months)).cast("array<date>")).alias("report_month"),
        lit(True).alias("is_header"),
    )
    combined_df = report_df.unionByName(headers_df, allowMissingColumns=True)
    # A month that spans Spark partitions spans several files, each of which needs a header.
    line = concat_ws(
        "\n",
        when(is_first_in_partition() | col("is_header"), header),
        expr(f"IF(is_header, NULL, concat_ws(',', {cells_sql}))"),
    )
    sorted_df = sort_nulls_last(
        combined_df, "report_month", "is_header", *sort_by
    ).select("report_month", line)
    sorted_df.write.partitionBy("report_month").text(folder)
    return {month: f"{folder}/report_month={month}" for month in months}


def _format_csv_cell(name: str, dtype: str) -> str:
    quoted = f"""concat('"', replace({name}, '"', '""'), '"')"""
    return f"nvl({quoted if dtype == 'string' else f'string({name})'}, '{NULL_TEXT}')"
