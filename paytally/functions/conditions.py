"""Build conditional column expressions from ordered lists of rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from paytally import codes

# A SQL condition and the code or label to return when it matches.
Rule = tuple[str, int | str]


def first_matching_rule(*rules: Rule, otherwise: int | str | None = None) -> Column:
    """Return the value of the first matching rule. Null conditions are treated as false."""
    branches = " ".join(
        f"WHEN {condition} THEN {value!r}" for condition, value in rules
    )
    return expr(
        f"CASE {branches} ELSE {'NULL' if otherwise is None else repr(otherwise)} END"
    )


def first_error_code(*checks: Rule) -> Column:
    """Return the code of the first failed check as `codigoerror`, or 0 if all pass."""
    return first_matching_rule(*checks, otherwise=codes.ACCEPTED).alias("codigoerror")


def explode_matching_rules(*rules: Rule) -> Column:
    """Return a generator column that emits one row per matching rule."""
    value_exprs = ", ".join(
        f"IF({condition}, {value!r}, NULL)" for condition, value in rules
    )
    return expr(f"explode(array_compact(array({value_exprs})))")
