from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame

from paytally import scratch


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture
def plans(monkeypatch: pytest.MonkeyPatch):
    """Return a function that renders the physical plans of a result and all staged DataFrames."""
    staged_dfs = []
    original_write_and_read = scratch.write_and_read

    def record_write(df: DataFrame, folder: str) -> DataFrame:
        staged_dfs.append(df)
        return original_write_and_read(df, folder)

    monkeypatch.setattr(scratch, "write_and_read", record_write)
    return lambda result_df: "\n".join(
        df._jdf.queryExecution().executedPlan().toString()
        for df in [*staged_dfs, result_df]
    )
