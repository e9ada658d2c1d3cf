"""Parse and classify bank movements by description and amount."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import greatest, instr, lit, substr, when

from paytally import codes
from paytally.functions.parsing import to_long
from paytally.tables import MONEY

_SETTLEMENT_TEXT = "ABONO LIQUIDACION"

# Cheque classification rules: (description keyword, debit or credit side, movement code).
_CHEQUE_DESCRIPTION_RULES = (
    ("Camara", "debit", codes.CASHED_BY_CLEARING),
    ("Propio", "debit", codes.CASHED_AT_BRANCH),
    ("Devolucion", "credit", codes.RETURNED_BY_CLEARING),
    ("Propio", "credit", codes.RETURNED_AT_BRANCH),
)


def split_signed_amount(amount: Column) -> tuple[Column, Column]:
    """Split a signed amount into non-negative (debit, credit). Both are 0 for a null amount."""
    zero = lit(0)
    return greatest(-amount, zero).cast(MONEY), greatest(amount, zero).cast(MONEY)


def extract_cheque_number(concept: Column) -> Column:
    """Parse the integer after the first colon. Return 0 without a colon, or null if invalid."""
    colon_pos = instr(concept, ":")
    return when(colon_pos > 0, to_long(substr(concept, colon_pos + 1))).otherwise(0)


def extract_tagged(text: Column, tag: str) -> Column:
    """Return the text after `tag` and one separator character, or null if the tag is absent."""
    tag_pos = instr(text, tag)
    return when(tag_pos > 0, substr(text, tag_pos + (len(tag) + 1)))


def classify_movement(concept: Column, amount: Column) -> Column:
    """Infer the code daily statements omit from description and signed amount; '' if unknown."""
    side_conditions = {"debit": amount < 0, "credit": amount > 0}
    code = when(concept.contains(_SETTLEMENT_TEXT), codes.BATCH_SETTLED)
    code = code.when(~concept.contains(":"), "")
    for keyword, side, cheque_code in _CHEQUE_DESCRIPTION_RULES:
        code = code.when(concept.contains(keyword) & side_conditions[side], cheque_code)
    return code.otherwise("")
