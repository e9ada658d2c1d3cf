"""Read payroll tables from a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paytally.tables import Table

JDBC_SETTINGS_PREFIX = "spark.paytally.jdbc."

_DEFAULT_OPTIONS = {"numPartitions": "8", "fetchsize": "10000"}


def jdbc_options(spark: SparkSession, url: str) -> dict[str, str]:
    """Build the JDBC options for `url` from the `spark.paytally.jdbc.*` settings.

    Set `user`, `password` and `numPartitions` (the number of connections) under that prefix.
    """
    overrides = {
        key.removeprefix(JDBC_SETTINGS_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(JDBC_SETTINGS_PREFIX)
    }
    return {**_DEFAULT_OPTIONS, **overrides, "url": url}


def scan_table(spark: SparkSession, url: str, table: Table) -> DataFrame:
    """Read a database table in parallel, range-partitioned on its first bigint column.

    The result has the declared schema: extra columns are dropped and missing ones get defaults.
    """
    options = {"format": "jdbc", **jdbc_options(spark, url)}
    db_columns = {
        name.lower() for name in spark.read.load(**options, dbtable=table.name).columns
    }
    columns = [name for name in table.columns if name in db_columns]
    if key := next((name for name in columns if table.columns[name] == "bigint"), None):
        bounds_query = (
            f"SELECT min({key}) AS lowest, max({key}) AS highest FROM {table.name}"
        )
        min_key, max_key = spark.read.load(**options, query=bounds_query).first()
        if min_key is not None:
            options |= {
                "partitionColumn": key,
                "lowerBound": min_key,
                "upperBound": max_key,
            }
    return table.conform(
        spark.read.load(**options, dbtable=table.name).select(*columns)
    )
