"""Tests that detail load tasks hold only the keys in memory and never buffer the lines."""

from paytally import tables
from paytally.operators import details
from paytally.plans import payroll
from tests.support import detail, live, total, values


def get_plan_above_lines_scan(written_dfs: list) -> str:
    [combined_df] = (df for df in written_dfs if "table" in df.columns)
    return (
        combined_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("FileScan")[0]
    )


def test_detail_lines_are_joined_to_keys_without_sort(office, configure, written):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    office.put(tables.RUNS, live(1))
    office.put(tables.TOTALS, total(1, 1, 5))
    office.put(tables.DETAIL, *detail((1, 1, {}), (1, 2, {}), (1, None, {})))
    earnings_df = office.run(payroll.load_details).filter("side = 'earning'")
    assert values(earnings_df, "fila", "key_quincena") == [
        (1, 1001),
        (2, None),
        (3, None),
    ]
    assert "Sort" not in get_plan_above_lines_scan(written)


def test_strict_load_repartitions_run_with_many_keys(
    office, configure, written, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(details, "LINES_PER_FILE", 100)
    monkeypatch.setattr(details, "LINES_DEALT_TOGETHER", 1)
    office.put(tables.TOTALS, *(total(1, employee_id, 5) for employee_id in range(300)))
    office.put(
        tables.DETAIL, *detail(*((1, employee_id, {}) for employee_id in range(50)))
    )
    assert values(office.run(payroll.load_details_strict), "lines_loaded") == [50]
    assert office.rows(tables.EARNINGS, "key_quincena") == list(range(1000, 1050))
    assert len(office.files(f"*/*/table={tables.EARNINGS.name}/ctrl_idx=1")) == 3
    assert "Sort" not in get_plan_above_lines_scan(written)
