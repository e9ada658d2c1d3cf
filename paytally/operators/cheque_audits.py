"""Cheque audits: outstanding cheques, clearing exceptions and numbering gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, expr

from paytally.functions.aggregates import first_row, money_sum
from paytally.functions.conditions import explode_matching_rules, first_matching_rule
from paytally.operators.cheques import extract_cheque_events, latest_event_agg
from paytally.operators.joins import day_bucket_sql, lookup
from paytally.operators.ordering import with_neighbours, with_range_blocks
from paytally.operators.payments import CONTRACTOR, IS_UNCANCELLED, filter_uncancelled

# An imported cheque is written at most this many days after the pay date.
DAYS_TO_WRITE = 30

_AGE_BANDS = (("age <= 30", "0-30"), ("age <= 90", "31-90"), ("age <= 180", "91-180"))
_OLDEST_BAND = "181+"

_PAYMENT_KEYS = ["id_empleado", "monto", "fec_cheque"]


def summarize_outstanding_cheques(
    cheques: DataFrame, movements: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return the count and amount of outstanding cheques per month end and age band.

    Issuing or returning a cheque is a positive delta, and cashing it is a negative one. Deltas are
    pre-aggregated by cheque date and month before being exploded across month ends, so the last
    step does not grow with the number of cheques.
    """
    issued = (
        filter_uncancelled(cheques)
        .dropna(subset=["num_cheque", "fec_cheque"])
        .groupBy("num_cheque", "fec_cheque")
        .agg(expr("count(*) AS cheques"), expr("sum(monto) AS monto"))
    )
    was_outstanding = (
        "lag(int(event.is_return), 1, 1) OVER (PARTITION BY num_cheque ORDER BY since)"
    )
    state_changes = (
        extract_cheque_events(movements)
        .filter("fecha_val IS NOT NULL")
        .groupBy("num_cheque", expr("last_day(fecha_val) AS since"))
        .agg(latest_event_agg().alias("event"))
        .selectExpr(
            "num_cheque", "since", f"int(event.is_return) - {was_outstanding} AS sign"
        )
        .filter("sign != 0")
    )
    deltas = (
        issued.selectExpr("*", "fec_cheque AS since", "1 AS sign")
        .unionByName(issued.join(state_changes, "num_cheque"))
        .groupBy("fec_cheque", "since")
        .agg(expr("sum(sign * cheques) AS cheques"), expr("sum(sign * monto) AS monto"))
    )
    month_ends = calendar.agg(expr("collect_set(last_day(fecha_fin))")).scalar()
    age_band = first_matching_rule(*_AGE_BANDS, otherwise=_OLDEST_BAND)
    return (
        deltas.withColumn("month_ends", month_ends)
        .selectExpr("* EXCEPT (month_ends)", "explode(month_ends) AS month_end")
        .filter("month_end >= greatest(since, fec_cheque)")
        .withColumn("age", datediff("month_end", "fec_cheque"))
        .groupBy("month_end", age_band.alias("age_band"))
        .agg(expr("sum(cheques) AS cheques"), money_sum("monto").alias("monto"))
        .filter("cheques > 0")
    )


def find_clearing_exceptions(cheques: DataFrame, movements: DataFrame) -> DataFrame:
    """Return one row per cashed cheque number and type of mismatch with the cheque table."""
    issued_amounts = filter_uncancelled(cheques).selectExpr(
        "num_cheque", "monto AS cargo", "true AS as_written"
    )
    events = (
        extract_cheque_events(movements)
        .select("num_cheque", "movto", "fecha_val", "codigo", "cargo", "is_return")
        .distinct()
    )
    cashed = (
        lookup(events, issued_amounts.distinct(), ["num_cheque", "cargo"])
        .groupBy("num_cheque")
        .agg(
            expr("count_if(NOT is_return) AS cashings"),
            expr("count_if(is_return) AS returns"),
            money_sum("cargo", where="NOT is_return").alias("cargo"),
            expr("min(fecha_val) FILTER (WHERE NOT is_return) AS first_cashed"),
            expr("bool_or(NOT is_return AND as_written IS NULL) AS other_amount"),
        )
        .filter("cashings > 0")
    )
    issued = cheques.groupBy("num_cheque").agg(
        expr(f"count_if({IS_UNCANCELLED}) AS valid"),
        expr(f"count(monto) FILTER (WHERE {IS_UNCANCELLED}) AS with_amount"),
        expr(f"min(fec_cheque) FILTER (WHERE {IS_UNCANCELLED}) AS first_written"),
    )
    findings = explode_matching_rules(
        ("valid IS NULL", "unknown"),
        ("valid = 0", "cancelled"),
        ("with_amount > 0 AND other_amount", "amount"),
        ("first_cashed < first_written", "early"),
        ("cashings - returns >= 2", "twice"),
    )
    return cashed.join(issued, "num_cheque", "left").select(
        "num_cheque", findings.alias("finding"), "cashings", "returns", "cargo"
    )


def find_number_gaps_and_duplicates(cheques: DataFrame) -> DataFrame:
    """Find gaps in the cheque number sequence and duplicate numbers among uncancelled cheques."""
    number_counts = with_range_blocks(
        cheques.filter("num_cheque IS NOT NULL")
        .groupBy("num_cheque")
        .agg(expr(f"count_if({IS_UNCANCELLED}) AS uses")),
        ["num_cheque"],
    )
    gaps = (
        with_neighbours(
            number_counts, [], "num_cheque", number_counts.block, "num_cheque"
        )
        .filter("next - 1 > num_cheque")
        .selectExpr(
            "'gap' AS finding",
            "num_cheque + 1 AS first_number",
            "next - 1 AS last_number",
            "next - 1 - num_cheque AS size",
        )
    )
    duplicates = number_counts.filter("uses > 1").selectExpr(
        "'reused' AS finding",
        "num_cheque AS first_number",
        "num_cheque AS last_number",
        "uses AS size",
    )
    return gaps.unionByName(duplicates)


def link_imported_cheques(cheques: DataFrame, payees: DataFrame) -> DataFrame:
    """Link each cheque without a run to the payee's latest recent payment of the same amount."""
    imported = cheques.filter("ctrl_idx IS NULL")
    return lookup(imported, find_run_links(imported, payees), _PAYMENT_KEYS).select(
        "num_cheque", "fec_cheque", "id_empleado", "monto", "link.*"
    )


def with_runs(cheques: DataFrame, links: DataFrame) -> DataFrame:
    """Fill in missing run ids on cheques from the output of `find_run_links`."""
    linked = lookup(cheques, links, _PAYMENT_KEYS)
    return linked.withColumn("ctrl_idx", expr("nvl(ctrl_idx, link.ctrl_idx)")).drop(
        "link"
    )


def find_run_links(imported: DataFrame, payees: DataFrame) -> DataFrame:
    """Return the best matching payment, if any, as `link` per payee, amount and cheque date."""
    # Bucket dates so that a cheque's window spans at most two buckets. Each payment then joins to
    # at most one distinct cheque per day of two buckets, so payments need no deduplication.
    first_bucket = day_bucket_sql(f"fec_cheque - {DAYS_TO_WRITE}", DAYS_TO_WRITE)
    last_bucket = day_bucket_sql("fec_cheque", DAYS_TO_WRITE)
    payments = payees.selectExpr(
        "id_empleado",
        "liquido AS monto",
        f"{day_bucket_sql('fec_pago', DAYS_TO_WRITE)} AS bucket",
        "ctrl_idx",
        "source",
        "fec_pago",
    )
    best_match = first_row(
        ["ctrl_idx", "source", "fec_pago"],
        ["datediff(fec_cheque, fec_pago)", f"source = '{CONTRACTOR}'", "ctrl_idx"],
    )
    return (
        imported.filter("id_empleado != 0")
        .select(*_PAYMENT_KEYS)
        .distinct()
        .selectExpr("*", f"explode(sequence({first_bucket}, {last_bucket})) AS bucket")
        .join(payments, ["id_empleado", "monto", "bucket"])
        .filter(f"datediff(fec_cheque, fec_pago) BETWEEN 0 AND {DAYS_TO_WRITE}")
        .groupBy(*_PAYMENT_KEYS)
        .agg(best_match.alias("link"))
    )
