"""Join helpers for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id, pmod

from paytally.scratch import materialize

ROWS_PER_SALT = 10_000

_SAMPLES_PER_SALT = 100


def lookup(
    rows: DataFrame, lookup_table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a `lookup_table` with one row per key, allowing AQE to split skewed keys.

    Adaptive query execution (AQE) cannot split a skewed key if the join shares its shuffle with an
    upstream or downstream aggregation on the same keys. Adding a hash of the keys as an extra join
    key forces a separate shuffle. A small lookup table is still broadcast.
    """
    dtypes = dict(rows.dtypes)
    key_hash = expr(
        f"hash({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in keys)})"
    )
    return (
        rows.withColumn("_key_hash", key_hash)
        .join(lookup_table.withColumn("_key_hash", key_hash), [*keys, "_key_hash"], how)
        .drop("_key_hash")
    )


def salted_join(
    rows: DataFrame, partners: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Salt a left or inner join where a row may match millions of `partners`.

    Spark cannot split that fan-out itself. For hot keys only, `partners` are salted and `rows` are
    replicated per salt. Hot keys are found by sampling, which affects partitioning, not the result.
    """
    sample_fraction = min(_SAMPLES_PER_SALT / ROWS_PER_SALT, 1.0)
    hot_keys = materialize(
        partners.select(*keys)
        .sample(sample_fraction, seed=0)
        .groupBy(*keys)
        .agg(expr(f"int(count(*) / {sample_fraction * ROWS_PER_SALT}) AS _salts"))
        .filter("_salts > 1")
    )
    if hot_keys.isEmpty():
        return rows.join(partners, keys, how)
    # Salt by position to distribute duplicate rows too. Materialize so retries see the same salts.
    salt = pmod(monotonically_increasing_id(), expr("nvl(_salts, 1)"))
    salted = materialize(
        partners.join(hot_keys, keys, "left").withColumn("_salt", salt).drop("_salts")
    )
    return (
        rows.join(hot_keys, keys, "left")
        .selectExpr("*", "explode(sequence(0, nvl(_salts, 1) - 1)) AS _salt")
        .join(salted.selectExpr("*", "true AS _found"), [*keys, "_salt"], how)
        # A hot key always has matches, so an empty salt bucket must not produce an unmatched row.
        .filter("_found OR _salts IS NULL")
        .drop("_salts", "_salt", "_found")
    )


def replicated_left_join(
    rows: DataFrame,
    small_table: DataFrame,
    keys: Sequence[str],
    by: str,
    num_salts: int = 64,
) -> DataFrame:
    """Left join when all keys are hot: salt `rows` on column `by` and replicate `small_table`."""
    replicated = small_table.selectExpr(
        "*", f"explode(sequence(0, {num_salts - 1})) AS _salt"
    )
    salted = rows.withColumn("_salt", pmod(F.hash(by), num_salts))
    return salted.join(replicated, [*keys, "_salt"], "left").drop("_salt")


def day_bucket_sql(day: str, width: int) -> str:
    """Return SQL for a date's bucket of `width` days, used as an equi-join key in range joins."""
    return f"floor(unix_date({day}) / {width})"
