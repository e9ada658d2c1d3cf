"""Tests for hash bucketing of the employee master, where the bucket count scales with its size."""

import pytest

from paytally import codes, slicing, tables
from paytally.plans import payroll, upkeep
from paytally.slicing import HashPartitioning
from paytally.sources.warehouse import Append, ConcurrentModificationError, Replace
from tests.support import (
    detail,
    employee,
    make_pending_run,
    make_roster_cells,
    sheet,
    values,
)

EMPLOYEES_TABLE = tables.EMPLOYEES


@pytest.fixture
def grown(office, monkeypatch):
    """Seed the employee master with enough rows to require 32 buckets."""
    monkeypatch.setattr(slicing, "ROWS_PER_BUCKET", 10)
    office.put(EMPLOYEES_TABLE, *map(employee, range(300)))
    return office


def create_employees_df(office, *ids: int):
    ids_sql = ", ".join(map(str, ids))
    return office.spark.sql(
        f"SELECT explode(array({ids_sql})) AS id_empleado, true AS activo"
    )


def get_bucket_ids(office, *ids: int) -> list[int]:
    return office.books.slicing(EMPLOYEES_TABLE).of(create_employees_df(office, *ids))


def test_bucket_count_doubles_up_to_max_and_never_shrinks():
    partitioning = HashPartitioning("id")
    capacity = slicing.INITIAL_BUCKETS * slicing.ROWS_PER_BUCKET
    sizes = [0, capacity, capacity + 1, 5 * capacity, 10**15]
    assert list(map(partitioning.buckets_for, sizes)) == [
        16,
        16,
        32,
        128,
        slicing.MAX_BUCKETS,
    ]
    assert partitioning.into(64).buckets_for(0) == 64


def test_compaction_adds_buckets_as_table_grows(grown):
    sizes = grown.run(upkeep.compact_tables, names=[EMPLOYEES_TABLE.name])
    assert values(sizes, "slice") == list(range(32))
    files_before = grown.files()
    grown.books.compact(EMPLOYEES_TABLE)
    assert grown.files() == files_before

    grown.books.publish(
        Append(EMPLOYEES_TABLE, create_employees_df(grown, *range(300, 330)))
    )
    grown.books.compact(EMPLOYEES_TABLE)
    assert grown.books.slicing(EMPLOYEES_TABLE).buckets == 64
    assert values(grown.books.read(EMPLOYEES_TABLE), "id_empleado") == list(range(330))


def test_subsequent_writes_use_stored_bucket_count(grown):
    grown.books.compact(EMPLOYEES_TABLE)
    grown.books.publish(Replace(EMPLOYEES_TABLE, create_employees_df(grown, *range(5))))
    grown.books.publish(
        Append(EMPLOYEES_TABLE, create_employees_df(grown, *range(5, 10)))
    )
    assert grown.books.slicing(EMPLOYEES_TABLE).buckets == 32
    result = grown.books.read(EMPLOYEES_TABLE, get_bucket_ids(grown, *range(10)))
    assert values(result, "id_empleado") == list(range(10))


def test_rejects_write_with_stale_bucket_count(grown):
    stale_warehouse = grown.books
    grown.books.compact(EMPLOYEES_TABLE)
    with pytest.raises(ConcurrentModificationError):
        stale_warehouse.publish(
            Append(EMPLOYEES_TABLE, create_employees_df(grown, 300))
        )


def test_payroll_load_prunes_buckets_by_roster_ids(grown):
    grown.put(
        tables.RUNS, make_pending_run(1), make_pending_run(2, "02", codes.SEVERANCE)
    )
    grown.put(tables.DETAIL, *detail((1, 1, {}), (2, 7, {})))
    grown.put(
        tables.SHEETS,
        *sheet("regular", "PLANTILLA", make_roster_cells(1, 500), run=1),
        *sheet("severance", "PLANTILLA", make_roster_cells(7), run=2),
    )
    grown.books.compact(EMPLOYEES_TABLE)
    roster_buckets = get_bucket_ids(grown, 1, 7, 500)
    files_before = grown.files("empleados/*/*")
    grown.spoil(
        *(f"empleados/*/bucket={n}" for n in range(32) if n not in roster_buckets)
    )

    assert values(grown.run(payroll.load_payroll), "codigoerror") == [0, 0]
    written_buckets = {
        path.parent.name for path in grown.files("empleados/*/*") - files_before
    }
    assert written_buckets == {f"bucket={n}" for n in get_bucket_ids(grown, 7, 500)}
    employees = grown.books.read(EMPLOYEES_TABLE, roster_buckets).filter(
        "id_empleado IN (1, 7, 500)"
    )
    assert values(employees, "id_empleado", "activo") == [
        (1, True),
        (7, False),
        (500, True),
    ]
