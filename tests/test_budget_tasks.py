"""Tests that the budget rollup repartitions to a fixed row count per task before aggregating."""

import re

from paytally import tables, task_sizes
from paytally.plans import reports, reports_sql
from tests.support import assert_matches_sql, detail, live


def test_task_count_scales_with_rows_without_changing_subtotals(office, monkeypatch):
    monkeypatch.setattr(task_sizes, "ROWS_PER_TASK", 20)
    num_tasks = 2 * office.spark.sparkContext.defaultParallelism + 5

    def make_line(n: int) -> tuple:
        earning = {
            "id_programa": [None, "A", "B"][n % 3],
            "id_concepto": n % 4 or None,
            "valor": n,
        }
        return 1 + n % 2, n % 11 * 29 or None, earning | {"valor1": n % 5 or None}

    office.put(tables.RUNS, live(1, "01"), live(2, "02"))
    office.put(tables.CONCEPTS, {"id_concepto": 1, "nombre_concepto": "WAGE"})
    office.put(tables.DETAIL, *detail(*map(make_line, range(20 * num_tasks))))
    result = office.run(reports.budget_concept_rollup)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"hashpartitioning\(.*word#.*, (\d+)\)", plan) == [str(num_tasks)]
    assert "Aggregate" not in plan.partition("REPARTITION_BY_NUM")[2]
    assert_matches_sql(result, reports_sql.BUDGET_CONCEPTS, office.data_dir)
