"""Name matching must stay distributed and never collect the names on a single node."""

from paytally import tables
from paytally.plans import audits
from tests.support import (
    assert_rows,
    get_broadcast_plans,
    employee,
    make_fee,
    make_transfer,
)


def test_names_and_ids_are_not_auto_broadcast_based_on_file_size(office, written):
    office.put(tables.EMPLOYEES, employee(1, apellido_1="ZORVAL", nombre="KENLIA"))
    office.put(tables.FEES, make_fee(1, 2, 90))
    office.put(tables.TRANSFERS, make_transfer(7, None, 5, emp_nombre="ZORBAL KENLIA"))
    matches_df = office.run(audits.match_transfer_names)
    assert_rows(matches_df, "7 1 1 1")
    broadcast_plans = "\n".join(get_broadcast_plans(*written, matches_df))
    assert [
        name for name in ("sought", "known", "id_empleado") if name in broadcast_plans
    ] == []
