"""Approximate aggregates from mergeable sketches: one pass, shuffling a few kilobytes per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from paytally.operators.calendar import PERIOD_KEYS
from paytally.operators.rollups import with_subtotals

PERCENTILES = (10, 50, 90, 99)

# Rank error of at most 1/10,000 of the rows.
_QUANTILE_ACCURACY = 10_000
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_PRECISION = 14
# Counts are underestimated by at most 3.5 times the number of payments divided by this value.
_MAX_TRACKED_ACCOUNTS = 10_000


def estimate_net_pay_quantiles(payments: DataFrame) -> DataFrame:
    """Estimate net pay percentiles per period and per year. Yearly rows have a null `quincena`."""
    fractions = [percent / 100 for percent in PERCENTILES]
    return with_subtotals(
        payments.filter("liquido IS NOT NULL"),
        ["anio"],
        ["quincena"],
        expr("count(*) AS payments"),
        percentile_approx("liquido", fractions, _QUANTILE_ACCURACY).alias("values"),
    ).selectExpr(
        *PERIOD_KEYS,
        "payments",
        *(
            f"values[{index}] AS p{percent}"
            for index, percent in enumerate(PERCENTILES)
        ),
    )


def build_transfer_sketches(transfers: DataFrame) -> DataFrame:
    """Count transfers and build HyperLogLog sketches of payees and accounts per batch period."""
    return transfers.groupBy(*PERIOD_KEYS).agg(
        expr("count(*) AS transfers"),
        expr(
            f"hll_sketch_agg(nullif(id_empleado, 0), {_DISTINCT_PRECISION}) AS payees"
        ),
        expr(
            f"hll_sketch_agg(nullif(num_cuenta, ''), {_DISTINCT_PRECISION}) AS accounts"
        ),
    )


def estimate_distinct_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct payees and accounts per period, plus year-to-date distinct accounts."""
    ytd_window = Window.partitionBy("anio").orderBy("quincena")
    return sketches.select(
        *PERIOD_KEYS,
        "transfers",
        hll_sketch_estimate("payees").alias("payees"),
        hll_sketch_estimate("accounts").alias("accounts"),
        hll_sketch_estimate(hll_union_agg("accounts").over(ytd_window)).alias(
            "accounts_ytd"
        ),
    )


def estimate_distinct_across_periods(
    sketches: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge period sketches to estimate distinct payees and accounts without reading transfers."""
    return sketches.groupBy(*group_cols).agg(
        expr("sum(transfers) AS transfers"),
        expr("hll_sketch_estimate(hll_union_agg(payees)) AS payees"),
        expr("hll_sketch_estimate(hll_union_agg(accounts)) AS accounts"),
    )


def find_frequent_beneficiaries(payments: DataFrame, share: float) -> DataFrame:
    """Return every `cuenta_pago` with at least `share` of all payments and none below half that."""
    threshold = 0.75 * share
    top_k = int(1 / threshold) + 1
    max_tracked = max(_MAX_TRACKED_ACCOUNTS, 16 * top_k)
    return (
        payments.agg(
            expr(f"approx_top_k(cuenta_pago, {top_k}, {max_tracked}) AS top"),
            expr("count(*) AS total_payments"),
        )
        .selectExpr("inline(top) AS (cuenta_pago, payments)", "total_payments")
        .filter(f"payments >= {threshold} * total_payments")
    )
