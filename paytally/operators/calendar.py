"""Pay calendar helpers that match dates to periods with equi-joins instead of range joins.

The calendar has 24 rows per year, regardless of payroll size.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, collect_set, expr, lit, row_number

PERIOD_KEYS = ["anio", "quincena"]


def explode_period_days(calendar: DataFrame) -> DataFrame:
    """Explode each period into one row per `day`."""
    return calendar.filter("fecha_ini <= fecha_fin").selectExpr(
        *PERIOD_KEYS, "explode(sequence(fecha_ini, fecha_fin)) AS day"
    )


def assign_period(df: DataFrame, date_col: str, calendar: DataFrame) -> DataFrame:
    """Add the period that contains `date_col`. Rows outside the calendar are dropped."""
    return df.join(
        explode_period_days(calendar).withColumnRenamed("day", date_col), date_col
    )


def format_period() -> Column:
    """Format a period so it sorts chronologically, e.g. `2024-07` for the seventh half month."""
    return expr("concat(lpad(anio, 4, '0'), '-', quincena)")


def filter_through_period(df: DataFrame, last_period: str | None) -> DataFrame:
    """Keep rows up to and including `last_period` (see `format_period`), or all rows if None."""
    return df if last_period is None else df.filter(format_period() <= last_period)


def filter_by_periods(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Filter to the given periods. Unlike a join, the predicate lets the scan prune other years."""
    periods_by_year = periods.groupBy("anio").agg(collect_set("quincena")).collect()
    predicates = (
        (col("anio") == year) & col("quincena").isin(values)
        for year, values in periods_by_year
    )
    return df.filter(reduce(or_, predicates, lit(False)))


def number_periods(periods: DataFrame) -> DataFrame:
    """Add `period_no`, a chronological sequence number for distinct periods across years."""
    return periods.withColumn(
        "period_no", row_number().over(Window.orderBy(*PERIOD_KEYS))
    )
