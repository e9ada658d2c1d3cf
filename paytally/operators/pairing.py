"""Greedy one-to-one matching of demand rows to supply rows with the same amount.

Demand rows are processed in order, each matching the earliest unmatched supply in its date window.
This is sequential only within an overlap group (`contest`): demand for one amount whose windows are
connected by days with supply. Counts are sufficient, since consecutive demand rows with the same
window are interchangeable, as are supply rows on the same day. Both sides are therefore numbered and
aggregated into ranges, each overlap group is matched in one pass, and the ranges are joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, row_number

from paytally.operators import turn_taking
from paytally.operators.joins import lookup
from paytally.operators.ordering import dense_block, number_rows
from paytally.scratch import materialize
from paytally.session import pickle_module_by_value

pickle_module_by_value(turn_taking)

_WINDOW_KEYS = ["amount", "first_day", "last_day"]


def match_greedily(
    demand: DataFrame,
    demand_order: Sequence[Column | str],
    supply: DataFrame,
    supply_order: Sequence[Column | str],
    how: str = "left",
) -> DataFrame:
    """Match each demand row (`amount`, `first_day`, `last_day`) to a supply row (`amount`, `day`).

    `supply_order` breaks ties within a day. With `how="full"`, unmatched supply is also returned.
    """
    supply = number_rows(supply, ["amount", "day", *supply_order], "slot")
    daily_supply = supply.groupBy("amount", "day").agg(
        expr("min(slot) AS first"), expr("count(*) AS size")
    )
    windows = materialize(group_overlapping_windows(demand, daily_supply))
    numbered_demand = number_rows(
        lookup(demand, windows.drop("days"), _WINDOW_KEYS),
        ["amount", "contest", *demand_order],
        "turn",
    )
    candidate_days = windows.selectExpr(
        "amount", "contest", "explode(days) AS day"
    ).distinct()
    candidate_supply = daily_supply.join(candidate_days, ["amount", "day"]).selectExpr(
        "*", "day AS first_day", "day AS last_day"
    )
    matches = (
        _to_matching_groups(candidate_supply, is_demand=False)
        .unionByName(
            _to_matching_groups(
                _group_consecutive_rows(numbered_demand), is_demand=True
            )
        )
        .repartition("contest")
        .sortWithinPartitions("contest", "is_demand", "first")
        .mapInPandas(turn_taking.allocate, "turn bigint, slot bigint, size bigint")
        .repartition("turn", "slot")
        .selectExpr("*", "explode(sequence(0, size - 1)) AS offset")
        .selectExpr("turn + offset AS turn", "slot + offset AS slot")
    )
    # Give each unmatched supply row a unique `turn` to avoid skew on a null join key.
    allocations = supply.join(matches, "slot", "left" if how == "full" else "inner")
    allocations = allocations.withColumn("turn", expr("nvl(turn, -slot)"))
    return numbered_demand.join(allocations, ["turn", "amount"], how).drop(
        "turn", "slot", "contest"
    )


def group_overlapping_windows(demand: DataFrame, daily_supply: DataFrame) -> DataFrame:
    """Label distinct windows that have supply with their group's first supply day (`contest`).

    An amount has at most one date window per calendar day, which bounds the window partitions here.
    """
    window_sql = "PARTITION BY amount ORDER BY days[0], first_day, last_day"
    preceding_window_sql = (
        f"{window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    prior_max_day_sql = f"max(array_max(days)) OVER ({preceding_window_sql})"
    return (
        demand.select(*_WINDOW_KEYS)
        .where("first_day <= last_day")
        .distinct()
        .selectExpr("*", "explode(sequence(first_day, last_day)) AS day")
        .join(daily_supply, ["amount", "day"])
        .groupBy(*_WINDOW_KEYS)
        .agg(expr("sort_array(collect_list(day)) AS days"))
        .selectExpr("*", f"IF(days[0] <= {prior_max_day_sql}, NULL, days[0]) AS opens")
        .selectExpr(*_WINDOW_KEYS, "days", f"max(opens) OVER ({window_sql}) AS contest")
    )


def _group_consecutive_rows(numbered_demand: DataFrame) -> DataFrame:
    # Gaps and islands: `turn - row_number` is constant for consecutive rows with the same window.
    block_window = Window.partitionBy("block", *_WINDOW_KEYS).orderBy("turn")
    return (
        numbered_demand.where("contest IS NOT NULL")
        .withColumn("block", dense_block("turn"))
        .withColumn("stretch", col("turn") - row_number().over(block_window))
        .groupBy("block", *_WINDOW_KEYS, "contest", "stretch")
        .agg(expr("min(turn) AS first"), expr("count(*) AS size"))
    )


def _to_matching_groups(df: DataFrame, is_demand: bool) -> DataFrame:
    return df.selectExpr(
        "concat_ws(' ', amount, contest) AS contest",
        f"{is_demand} AS is_demand",
        "first",
        "size",
        "unix_date(first_day) AS first_day",
        "unix_date(last_day) AS last_day",
    )
