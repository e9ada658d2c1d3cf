"""Approximate statistics for metrics whose exact values require a sort or a large shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paytally import codes, tables
from paytally.functions.text import non_blank
from paytally.operators import sketches
from paytally.operators.payments import join_run_facts
from paytally.operators.runs import find_live_runs
from paytally.sources.warehouse import Replace, Warehouse


def approx_net_pay_quantiles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate percentiles of regular net pay per period and per year."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    regular_runs = find_live_runs(warehouse.read(tables.RUNS), run_type=codes.REGULAR)
    return sketches.estimate_net_pay_quantiles(
        join_run_facts(warehouse.read(tables.TOTALS), regular_runs)
    )


def approx_distinct_accounts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct payees and accounts paid, per period and year to date.

    The sketches are published so that `sketches.estimate_distinct_across_periods` can merge them
    for any set of periods.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    transfer_sketches = sketches.build_transfer_sketches(
        warehouse.read(tables.TRANSFERS)
    )
    published = warehouse.publish(Replace(tables.TRANSFER_SKETCHES, transfer_sketches))
    return sketches.estimate_distinct_per_period(published[tables.TRANSFER_SKETCHES])


def approx_frequent_beneficiaries(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    share: float = 0.01,
) -> DataFrame:
    """Find the external accounts that receive at least `share` of all outgoing payments."""
    movements = Warehouse(spark, data_dir, store_dir).read(tables.MOVEMENTS)
    payments = movements.filter("cargo > 0").select(
        non_blank("cuenta_pago").alias("cuenta_pago")
    )
    return sketches.find_frequent_beneficiaries(payments.dropna(), share)
