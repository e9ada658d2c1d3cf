from bisect import bisect_left, bisect_right

import pytest

from paytally import tables
from paytally.operators import sketches
from paytally.plans import estimates
from paytally.plans import shared_sql as sql
from tests.support import JobHarness, make_movement, query_duckdb, make_transfer, values


@pytest.fixture
def large(spark, data_root, tmp_path) -> JobHarness:
    """Return a harness over a dataset large enough that sketch results are approximate."""
    return JobHarness(spark, data_root / "sf0.1", tmp_path)


def test_approx_quantiles_are_within_rank_error_bound(large):
    groups = query_duckdb(
        f"""WITH {sql.RUNS}
        SELECT (r.anio, r.quincena), list(liquido ORDER BY liquido)
        FROM empleados_totales JOIN live r USING (ctrl_idx)
        WHERE run_type = 'Compuesta' AND liquido IS NOT NULL
        GROUP BY r.anio, ROLLUP (r.quincena)""",
        large.data_dir,
    )
    amounts_by_period = dict(groups.fetchall())
    approx_rows = values(large.run(estimates.approx_net_pay_quantiles))
    assert {row[:2] for row in approx_rows} == set(amounts_by_period)
    for year, period, payment_count, *percentiles in approx_rows:
        sorted_amounts = amounts_by_period[year, period]
        assert payment_count == len(sorted_amounts)
        for percent, value in zip(sketches.PERCENTILES, percentiles):
            min_rank = bisect_left(sorted_amounts, value) + 1
            max_rank = bisect_right(sorted_amounts, value)
            tolerance = payment_count / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= payment_count * percent / 100
                <= max_rank + tolerance
            )


def test_approx_distinct_counts_are_within_tolerance_across_periods(large):
    exact_rows = query_duckdb(
        f"""WITH {sql.TRANSFERS}
        SELECT anio, batch_period, count(*), count(DISTINCT nullif(id_empleado, 0)),
            count(DISTINCT nullif(num_cuenta, '')),
            (SELECT count(DISTINCT nullif(num_cuenta, '')) FROM transfers
                WHERE anio = t.anio AND batch_period <= t.batch_period)
        FROM transfers t GROUP BY 1, 2 ORDER BY 1, 2""",
        large.data_dir,
    ).fetchall()
    approx_rows = values(large.run(estimates.approx_distinct_accounts))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)
    latest_year_df = large.books.read(tables.TRANSFER_SKETCHES).filter(
        f"anio = {exact_rows[-1][0]}"
    )
    assert sketches.estimate_distinct_across_periods(
        latest_year_df
    ).first().accounts == pytest.approx(exact_rows[-1][-1], rel=0.05)


def test_approx_counts_ignore_missing_ids_and_blank_accounts(office):
    office.put(
        tables.TRANSFERS,
        make_transfer(1, 0, 5, num_cuenta=" "),
        make_transfer(2, None, 5, num_cuenta=""),
    )
    assert values(office.run(estimates.approx_distinct_accounts)) == [
        (2024, "01", 2, 0, 0, 0)
    ]
    assert office.run(estimates.approx_frequent_beneficiaries).isEmpty()


def test_finds_frequent_accounts_when_cardinality_exceeds_sketch_capacity(office):
    counts = {"007": 20_000, "7": 600, "RARE": 290} | {
        f"A{n}": 1 for n in range(39_110)
    }
    shuffled_accounts = sorted(
        (hash((n, account)), account)
        for account in counts
        for n in range(counts[account])
    )
    payments = (
        make_movement(1, None, cargo=1, cuenta_pago=f"{account} ")
        for _, account in shuffled_accounts
    )
    office.put(
        tables.MOVEMENTS,
        *payments,
        make_movement(1, None, cargo=1),
        make_movement(1, None, cuenta_pago="7"),
    )
    actual = values(office.run(estimates.approx_frequent_beneficiaries))
    assert [(account, total) for account, _, total in actual] == [
        ("007", 60_000),
        ("7", 60_000),
    ]
    assert all(
        abs(approx_count - counts[account]) <= 300
        for account, approx_count, _ in actual
    )
