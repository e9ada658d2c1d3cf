"""Entity resolution: link records of the same person and fuzzy-match payees by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr

from paytally.functions.text import comparable_name, trim_whitespace
from paytally.operators.components import connected_components
from paytally.operators.joins import lookup
from paytally.operators.payments import conform_contractors
from paytally.operators.similarity import find_similar_pairs
from paytally.scratch import materialize

IDENTITY_KEYS = ("curp", "numero_ss", "num_cuenta")


def find_identity_groups(employees: DataFrame, transfers: DataFrame) -> DataFrame:
    """Group employees linked, directly or transitively, by shared identity keys or accounts."""
    transfer_accounts = (
        transfers.select("id_empleado", "num_cuenta")
        .distinct()
        .join(employees, "id_empleado", "left_semi")
        .selectExpr("id_empleado", "'num_cuenta' AS kind", "num_cuenta AS value")
    )
    # Drop blank and all-zero placeholders, which would link unrelated employees.
    identifiers = (
        employees.unpivot("id_empleado", list(IDENTITY_KEYS), "kind", "value")
        .unionByName(transfer_accounts)
        .withColumn("value", trim_whitespace("value"))
        .filter("trim(BOTH '0' FROM value) != ''")
    )
    # Link employees who share a value to the lowest id among them to avoid pairwise edges.
    shared_identifiers = (
        identifiers.groupBy("kind", "value")
        .agg(expr("min(id_empleado) AS root"), expr("max(id_empleado) AS highest"))
        .filter("root < highest")
    )
    edges = lookup(identifiers, shared_identifiers, ["kind", "value"], "inner").filter(
        "root < id_empleado"
    )
    components = connected_components(edges.selectExpr("id_empleado AS node", "root"))
    members = (
        components.unionByName(components.selectExpr("root AS node", "root").distinct())
        .selectExpr("node AS id_empleado", "root AS group_id")
        .join(employees.select("id_empleado", "activo"), "id_empleado")
    )
    group_sizes = members.groupBy("group_id").agg(
        expr("count(*) AS group_size"), expr("count_if(activo) AS active_members")
    )
    return lookup(members, group_sizes, ["group_id"], "inner").select(
        "id_empleado", "group_id", "group_size", "active_members"
    )


def match_transfer_names(
    transfers: DataFrame, employees: DataFrame, fees: DataFrame
) -> DataFrame:
    """Match transfers with an unknown payee id to the closest employee name within two edits.

    Ids and names scale with headcount but look small in Parquet, so merge hints prevent broadcasts.
    """
    known_ids = employees.select("id_empleado").unionByName(
        conform_contractors(fees).select("id_empleado").distinct()
    )
    unmatched_transfers = materialize(
        transfers.join(known_ids.hint("merge"), "id_empleado", "left_anti").select(
            "id", comparable_name("emp_nombre").alias("sought")
        )
    )
    full_name = concat_ws(" ", "apellido_1", "apellido_2", "nombre")
    employees_by_name = materialize(
        employees.groupBy(comparable_name(full_name).alias("known")).agg(
            expr("min(id_empleado) AS id_empleado"), expr("count(*) AS candidates")
        )
    )
    candidate_pairs = find_similar_pairs(
        unmatched_transfers.selectExpr("sought AS text")
        .filter("text != ''")
        .distinct(),
        employees_by_name.selectExpr("known AS text").filter("text != ''"),
    )
    best_matches = (
        candidate_pairs.join(employees_by_name.hint("merge"), "known")
        .groupBy("sought", "distance")
        .agg(
            expr("min(id_empleado) AS id_empleado"),
            expr("sum(candidates) AS candidates"),
        )
        .groupBy("sought")
        .agg(
            expr("min_by(struct(id_empleado, distance, candidates), distance) AS best")
        )
    )
    return lookup(
        unmatched_transfers, best_matches.hint("merge"), ["sought"], "inner"
    ).select("id", "best.*")
