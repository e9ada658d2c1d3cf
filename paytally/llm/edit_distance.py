"""Column expressions for edit distance bounded by a small threshold, and related prefilters.

Distances count insertions, deletions and substitutions of code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    bit_count,
    bitwise_not,
    call_function,
    encode,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    right,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

# The band of 2 * edits + 1 diagonals, plus a carry bit, must fit in a signed long.
MAX_EDITS = 30


def banded_edit_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Return the edit distance, or `max_edits` + 1 if it is larger or either string is null."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be between 0 and {MAX_EDITS}")
    min_len = least(length(a), length(b))

    def compute_distance(prefix_len: Column, suffix_len: Column) -> Column:
        rows, columns = (
            array_remove(
                split(
                    substr(
                        text, prefix_len + 1, length(text) - prefix_len - suffix_len
                    ),
                    "",
                ),
                "",
            )
            for text in (a, b)
        )
        return let(
            rows,
            lambda r: let(columns, lambda c: _myers_banded_distance(r, c, max_edits)),
        )

    # The common prefix and suffix do not affect the distance, so compare only the remainder.
    distance = let(
        common_affix_length(a, b, left, min_len),
        lambda prefix_len: let(
            common_affix_length(a, b, right, min_len - prefix_len),
            lambda suffix_len: compute_distance(prefix_len, suffix_len),
        ),
    )
    return when(F.abs(length(a) - length(b)) <= max_edits, distance).otherwise(
        max_edits + 1
    )


def bigram_parity(text: Column) -> Column:
    """Compute a 64-bit sketch in which each character bigram flips one bit."""
    return let(
        encode(text, "UTF-32"),
        lambda encoded: aggregate(
            sequence(lit(1), greatest(length(encoded), lit(1)), lit(4)),
            lit(0).cast("long"),
            lambda bits, pos: bits.bitwiseXOR(
                _bit(F.hash(substr(encoded, pos, lit(8))))
            ),
        ),
    )


def passes_parity_filter(a: Column, b: Column, max_edits: int) -> Column:
    """Check whether two sketches could belong to strings within `max_edits` of each other.

    One edit flips at most four bits, so there are no false negatives.
    """
    return bit_count(a.bitwiseXOR(b)) <= 4 * max_edits


def _myers_banded_distance(rows: Column, columns: Column, max_edits: int) -> Column:
    """Compute edit distance with the banded variant of Myers' bit-vector algorithm (Hyyrö, 2003).

    In column j, bit k represents row j - max_edits + k. `rises` and `falls` mark the cells with a
    vertical delta of +1 or -1 from the cell above. The score tracks the diagonal that ends in the
    last cell. It never decreases, so the remaining steps are no-ops once it exceeds the threshold.
    """
    width = 2 * max_edits + 1
    band_mask = (1 << width) - 1
    upper_mask = (1 << max_edits) - 1
    length_diff = size(rows) - size(columns)

    def make_state(
        rises: Column, falls: Column, score: Column, column: Column
    ) -> Column:
        return struct(
            rises.cast("long").alias("rises"),
            falls.cast("long").alias("falls"),
            score.alias("score"),
            column.alias("column"),
        )

    def build_match_mask(char: Column, column: Column) -> Column:
        return sum(
            when(get(rows, column + (k - max_edits)) == char, 1 << k)
            .otherwise(0)
            .cast("long")
            for k in range(width)
        )

    def advance(state: Column, eq: Column) -> Column:
        rises, falls = state["rises"], state["falls"]
        # eq: match mask; d0: diagonal delta is 0; hp: horizontal delta is +1.
        d0 = (
            (eq.bitwiseAND(rises) + rises)
            .bitwiseXOR(rises)
            .bitwiseOR(eq)
            .bitwiseOR(falls)
        )
        d0 = d0.bitwiseAND(band_mask)
        hp = falls.bitwiseOR(bitwise_not(d0.bitwiseOR(rises)))
        d0_shifted = shiftright(d0, 1)
        return make_state(
            d0.bitwiseAND(rises)
            .bitwiseOR(bitwise_not(d0_shifted.bitwiseOR(hp)))
            .bitwiseAND(band_mask),
            d0_shifted.bitwiseAND(hp),
            state["score"]
            + (d0.bitwiseAND(_bit(length_diff + max_edits)) == 0).cast("int"),
            state["column"] + 1,
        )

    return aggregate(
        columns,
        make_state(
            lit(band_mask ^ upper_mask), lit(upper_mask), F.abs(length_diff), lit(0)
        ),
        lambda state, char: when(state["score"] > max_edits, state).otherwise(
            let(build_match_mask(char, state["column"]), lambda eq: advance(state, eq))
        ),
        lambda state: state["score"],
    )


def common_affix_length(
    a: Column, b: Column, affix_fn: Callable, limit: Column
) -> Column:
    """Binary-search the common prefix (`F.left`) or suffix (`F.right`) length, up to `limit`."""
    return let(
        limit,
        lambda max_len: aggregate(
            array(*(lit(1 << power) for power in reversed(range(30)))),
            lit(0),
            lambda acc, step: when(
                (acc + step <= max_len)
                & (affix_fn(a, acc + step) == affix_fn(b, acc + step)),
                acc + step,
            ).otherwise(acc),
        ),
    )


def _bit(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`, as Spark does no subexpression elimination in lambdas."""
    return transform(array(value), body)[0]
