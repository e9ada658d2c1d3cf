"""Format values for display in reports and the change log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    length,
    lit,
    lpad,
    when,
)

from paytally import codes

MONEY_PATTERN = "#,###.00"
MONEY_WIDTH = 14


def format_money(amount: Column | str) -> Column:
    """Format an amount like `-1,234.50` or `.00`, left-padded to 14 characters, never truncated."""
    text = call_function("format_number", F.round(amount, 2), lit(MONEY_PATTERN))
    return lpad(text, greatest(length(text), lit(MONEY_WIDTH)), " ")


def payroll_label(run_type: Column, class_payroll: Column) -> Column:
    """Return a payment's payroll name. Regular runs have one payroll per employee class."""
    return when(run_type == codes.REGULAR, class_payroll).otherwise(run_type)


def payment_reference(account: Column, cheque: Column) -> Column:
    """Return the payee's account, falling back to the cheque number."""
    return coalesce(account, cheque.cast("string"))


def payment_method(account: Column, cheque: Column) -> Column:
    """Return `TRF`, `CHE` or `SIN REF`, or the cheque number to flag a payee paid both ways."""
    return _payment_method_label(
        account, cheque, transfer="TRF", by_cheque="CHE", unpaid="SIN REF"
    )


def payment_reference_status(account: Column, cheque: Column) -> Column:
    """Return `REFER OK` or `SIN REFER`, or the cheque number to flag a payee paid both ways."""
    return _payment_method_label(
        account, cheque, transfer="REFER OK", by_cheque="REFER OK", unpaid="SIN REFER"
    )


def _payment_method_label(
    account: Column, cheque: Column, transfer: str, by_cheque: str, unpaid: str
) -> Column:
    return (
        when(account.isNotNull(), coalesce(cheque.cast("string"), lit(transfer)))
        .when(cheque.isNotNull(), by_cheque)
        .otherwise(unpaid)
    )
