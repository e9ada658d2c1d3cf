"""Small persisted aggregates that let jobs avoid full scans of large tables.

Each is built on first use and published together with the job's own changes.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from paytally import tables
from paytally.operators import cheques, transfers
from paytally.operators.ordering import next_free_number
from paytally.sources.warehouse import Append, Change, Replace, Warehouse, StagedWrite


class Summary(NamedTuple):
    rows: DataFrame
    changes: list[StagedWrite]


def get_next_sequence_value(
    warehouse: Warehouse, table: tables.Table, column: str
) -> int:
    """Return a value above the column's maximum, reading only rows written since the last call."""
    sequence_key = f"next/{table.name}/{column}"
    new_rows = warehouse.read_since(
        table, warehouse.last_number(f"{sequence_key}/as of")
    )
    next_value = max(
        next_free_number(new_rows, column), warehouse.last_number(sequence_key)
    )
    warehouse.remember(
        {sequence_key: next_value, f"{sequence_key}/as of": warehouse.version(table)}
    )
    return next_value


def get_batch_summaries(warehouse: Warehouse) -> Summary:
    """Return one row per stored batch and period. Transfer loads must append their own batches.

    The summary is rebuilt if another job has written transfers since it was last updated.
    """
    table = tables.BATCH_SUMMARIES
    if warehouse.has_table(table) and warehouse.version(table) >= warehouse.version(
        tables.TRANSFERS
    ):
        return Summary(warehouse.read(table), [])
    summary_write = warehouse.write(
        Replace(table, transfers.summarize_batches(warehouse.read(tables.TRANSFERS)))
    )
    return Summary(summary_write.rows, [summary_write])


class LatestChequeEvents:
    """The latest bank event per cheque number, updated incrementally from new movements.

    Movements are never deleted, and reprocessing them is idempotent.
    """

    def __init__(self, warehouse: Warehouse):
        table = tables.CHEQUE_EVENTS
        self._books, self._advance = warehouse, None
        processed_version = warehouse.last_number(table.name)
        events = warehouse.read(table)
        if processed_version < warehouse.version(tables.MOVEMENTS):
            new_events = cheques.extract_cheque_events(
                warehouse.read_since(tables.MOVEMENTS, processed_version)
            )
            self._advance = warehouse.write(
                Append(table, cheques.get_latest_events(new_events))
            )
            events = events.union(self._advance.rows)
        self.rows = (
            cheques.get_latest_events(events) if warehouse.has_table(table) else events
        )

    def publish_with(self, *changes: Change) -> None:
        """Publish `changes` together with the staged incremental update, if any."""
        if self._advance is None:
            self._books.publish(*changes)
        else:
            name = tables.CHEQUE_EVENTS.name
            version = self._books.version(tables.MOVEMENTS)
            self._books.publish(*changes, self._advance, batch=name, number=version)
