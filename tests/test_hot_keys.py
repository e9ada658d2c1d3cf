"""Tests that operators that split skewed keys across tasks match their naive equivalents."""

from random import Random

import pytest
from pyspark.sql.functions import expr

from paytally.operators import joins, ordering, pairing, statements
from paytally.operators.components import connected_components
from paytally.operators.joins import lookup
from paytally.operators.similarity import find_similar_pairs
from tests.support import values

WINDOW_SPEC = "PARTITION BY key ORDER BY position"


@pytest.fixture
def rows(spark, many_blocks):
    """Return a DataFrame with sparse positions, some null values and half its rows on one key."""
    return spark.range(200).selectExpr(
        "IF(id % 2 = 0, 0, id % 31) AS key",
        "id * id DIV 40 + id AS position",
        "nullif(pmod(hash(id), 50), id % 5) AS value",
    )


def test_number_rows_assigns_consecutive_numbers(rows):
    numbered_df = ordering.number_rows(rows, ["key", "position"], "number", first=-7)
    assert values(numbered_df, "number", "key", "position") == [
        (number, *row)
        for number, row in enumerate(values(rows, "key", "position"), start=-7)
    ]
    assert ordering.number_rows(rows.limit(0), ["key"], "number").count() == 0


def test_rank_within_matches_row_number(rows):
    ranked_df = ordering.rank_within(rows, ["key"], ["position"], "rank")
    assert values(ranked_df) == values(
        rows.selectExpr("*", f"row_number() OVER ({WINDOW_SPEC})")
    )


def test_with_neighbours_matches_lag_and_lead(rows):
    expected = values(
        rows.selectExpr(
            "*", f"lag(value) OVER ({WINDOW_SPEC})", f"lead(value) OVER ({WINDOW_SPEC})"
        )
    )
    dense_result_df = ordering.with_neighbours(
        rows, ["key"], "position", ordering.dense_block("position"), "value"
    )
    blocks_df = ordering.with_range_blocks(rows, ["key", "position"])
    range_result_df = ordering.with_neighbours(
        blocks_df, ["key"], "position", blocks_df.block, "value"
    )
    assert values(dense_result_df) == values(range_result_df.drop("block")) == expected
    assert len(set(values(blocks_df.filter("key = 0"), "block"))) > 2


def test_with_earlier_max_matches_running_max(rows):
    result_df = ordering.with_earlier_max(
        rows, ["key"], ["position"], expr("position DIV 90"), "value"
    )
    preceding_window = f"{WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    assert values(result_df) == values(
        rows.selectExpr("*", f"max(value) OVER ({preceding_window})")
    )


def test_lookup_allows_aqe_skew_join_optimization(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(50_000, numPartitions=8).selectExpr(
        "IF(id % 3 > 0, 0, id) AS key", "id"
    )
    joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 50_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("rows_per_salt", [2, 20, 10_000])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(
    spark, rows, monkeypatch, rows_per_salt, how
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", rows_per_salt)
    left_df = spark.range(80).selectExpr("nullif(id % 40, 3) AS key")
    right_df = rows.drop("position")
    joined_df = joins.salted_join(left_df, right_df, ["key"], how)
    assert values(joined_df) == values(left_df.join(right_df, "key", how))


def test_skew_joins_spread_hot_key_across_partitions(
    spark, many_blocks, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    small_df, large_df = (
        spark.range(n).selectExpr("7 AS key", f"id AS id_{n}") for n in (1, 300)
    )
    for joined_df in (
        joins.salted_join(small_df, large_df.select("key"), ["key"]),
        joins.replicated_left_join(large_df, small_df, ["key"], by="id_300"),
    ):
        partition_ids = values(joined_df, "spark_partition_id()")
        assert len(partition_ids) == 300 and len(set(partition_ids)) > 4


def test_placeholder_movement_number_is_deduplicated_across_salts(spark):
    # Two files per day, each with the placeholder movement number (0) and one unique number.
    movements_df = spark.range(10, 50).selectExpr(
        "string(id) AS ruta",
        "DATE '2024-01-01' + int(id DIV 2) AS fecha_val",
        "explode(array(0, id)) AS movto",
    )
    existing_df = spark.sql("SELECT 0L AS movto, DATE '2024-01-06' AS fecha_val")
    new_df = statements.filter_new_movements(
        movements_df, existing_df, statements.get_value_date_windows(movements_df)
    )
    assert values(new_df.filter("movto = 0"), "int(ruta)") == list(range(12, 50, 2))
    assert values(new_df.filter("movto != 0"), "movto") == list(range(10, 50))


def test_overlapping_windows_for_one_amount_split_into_independent_groups(spark):
    claims_df = spark.range(600).selectExpr(
        "id",
        "100 AS amount",
        "DATE '2024-01-01' + int(id % 6 * 15) AS first_day",
        "DATE '2024-01-21' + int(id % 6 * 15) AS last_day",
    )
    # All adjacent windows overlap, but only the candidate on day 17 falls within two windows.
    candidates_df = spark.sql(
        "SELECT 100 AS amount, DATE '2024-01-01' + col AS day FROM explode(array(17, 40, 55, 55))"
    )
    windows_df = pairing.group_overlapping_windows(claims_df, candidates_df.distinct())
    assert values(windows_df, "dayofyear(first_day) - 1", "dayofyear(contest) - 1") == [
        (0, 17),
        (15, 17),
        (30, 40),
        (45, 55),
    ]
    matches_df = pairing.match_greedily(claims_df, ["id"], candidates_df, [])
    assert values(matches_df.filter("day IS NOT NULL"), "id") == [0, 2, 3, 9]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(3)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((900, leaf) for leaf in range(400, 600))]
    edges += [rng.sample(range(1000, 1200), 2) for _ in range(120)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    assert values(connected_components(edges_df)) == sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("crowded", [1, 64])
def test_find_similar_pairs_matches_brute_force_at_any_skew_threshold(spark, crowded):
    rng = Random(5)

    def apply_random_edits(word: str, num_edits: int) -> str:
        for _ in range(num_edits):
            pos = rng.randrange(len(word) + 1)
            word = (
                word[:pos]
                + rng.choice(["", "A", "B", "C"])
                + word[pos + rng.randrange(2) :]
            )
        return word

    base_words = [
        "".join(rng.choices("ABC", k=length))
        for length in (1, 2, 3, 4, 5, 7, 11, 16, 40)
    ]
    references = {
        apply_random_edits(word, rng.randrange(4))
        for word in base_words
        for _ in range(12)
    } - {""}
    queries = {
        apply_random_edits(word, rng.randrange(4)) for word in sorted(references)
    } - {""}
    dfs = (
        spark.createDataFrame(zip(texts), "text string")
        for texts in (queries, references)
    )
    distances = ((a, b, edit_distance(a, b)) for a in queries for b in references)
    assert values(find_similar_pairs(*dfs, crowded)) == sorted(
        pair for pair in distances if pair[2] <= 2
    )
