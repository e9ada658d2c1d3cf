"""Rank payees for audit by anomaly score.

The model is the empirical distribution of each risk indicator over all payees. A payee's score is
the sum of each value's surprisal: the negative log of the fraction of payees at or above that
value (Li et al., "ECOD: Unsupervised Outlier Detection Using Empirical Cumulative Distribution
Functions", TKDE 2022). It needs no labels or weights, and every score is interpretable.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from paytally import codes, tables
from paytally.operators import pay_analysis, settlement
from paytally.operators.joins import lookup
from paytally.operators.ordering import number_rows
from paytally.operators.payments import union_payees
from paytally.operators.runs import find_live_runs
from paytally.scratch import materialize
from paytally.sources.warehouse import Replace, Warehouse

SURPRISAL_TABLE = tables.Table(
    "payee_norms", {"sign": "string", "grade": "int", "surprise": "double"}
)

RISK_INDICATORS = (
    "unusual_payments",
    "account_changes",
    "reverted_changes",
    "account_sharers",
    "periods_overpaid",
    "payments_after_leaving",
)

# Bin counts on a log scale to limit the model to a few rows per indicator.
_GRADE = "int(ceil(2 * log2(1 + value))) AS grade"


def rank_suspicious_payees(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rank all payees by descending anomaly score, with the main reason and indicator counts."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    profiles = materialize(build_payee_profiles(warehouse))
    binned = profiles.unpivot(
        "id_empleado", list(RISK_INDICATORS), "sign", "value"
    ).selectExpr("*", _GRADE)
    warehouse.publish(Replace(SURPRISAL_TABLE, _compute_surprisal(binned)))
    # Decimal sums are order-independent, so identical profiles get identical scores.
    scores = (
        binned.join(warehouse.read(SURPRISAL_TABLE), ["sign", "grade"])
        .groupBy("id_empleado")
        .agg(
            expr("double(sum(CAST(surprise AS decimal(12,6)))) AS score"),
            expr(
                "(max(struct(surprise, sign)) FILTER (WHERE surprise > 0)).sign AS main_reason"
            ),
        )
    )
    ranked = number_rows(
        scores.join(profiles, "id_empleado"), [desc("score"), "id_empleado"], "rank"
    )
    return ranked.select(
        "rank", "id_empleado", "score", "main_reason", *RISK_INDICATORS
    )


def build_payee_profiles(warehouse: Warehouse) -> DataFrame:
    """Return one row per payee who was owed or paid anything, with a count per risk indicator."""
    employees = warehouse.read(tables.EMPLOYEES)
    totals = warehouse.read(tables.TOTALS)
    transfers = warehouse.read(tables.TRANSFERS)
    cheques = warehouse.read(tables.CHEQUES)
    runs = find_live_runs(warehouse.read(tables.RUNS))
    regular_totals = totals.join(
        runs.filter(runs.run_type == codes.REGULAR), "ctrl_idx", "left_semi"
    )
    accounts = transfers.filter(
        "id_empleado != 0 AND trim(BOTH '0' FROM num_cuenta) != ''"
    )
    accounts = accounts.select("id_empleado", "num_cuenta").distinct()
    payees = union_payees(totals, warehouse.read(tables.FEES))
    indicator_dfs = (
        pay_analysis.find_net_pay_outliers(regular_totals).selectExpr(
            "id_empleado", "1 AS unusual_payments"
        ),
        settlement.find_account_changes(transfers, employees).selectExpr(
            "id_empleado", "1 AS account_changes", "int(reverted) AS reverted_changes"
        ),
        lookup(
            accounts, accounts.groupBy("num_cuenta").count(), ["num_cuenta"]
        ).selectExpr("id_empleado", "count - 1 AS account_sharers"),
        settlement.compute_payee_settlement(
            payees, transfers, cheques, runs
        ).selectExpr("id_empleado", "int(difference > 0) AS periods_overpaid"),
        settlement.find_payments_after_termination(
            employees, transfers, cheques, runs, warehouse.read(tables.CALENDAR)
        ).selectExpr("id_empleado", "transfers + cheques AS payments_after_leaving"),
    )
    indicators = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), indicator_dfs
    )
    return indicators.groupBy("id_empleado").agg(
        *(
            expr(f"nvl(sum({indicator}), 0) AS {indicator}")
            for indicator in RISK_INDICATORS
        )
    )


def _compute_surprisal(binned: DataFrame) -> DataFrame:
    total_count = "sum(count) OVER (PARTITION BY sign)"
    tail_count = "sum(count) OVER (PARTITION BY sign ORDER BY grade DESC)"
    counts = binned.groupBy("sign", "grade").count()
    return counts.selectExpr(
        "sign", "grade", f"ln({total_count} / {tail_count}) AS surprise"
    )
