"""The sequential step of greedy one-to-one matching. Runs on executors; see `pairing`."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd


def allocate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Assign each demand group the earliest free supply slots for its match key and date range.

    Input must be sorted by match key (`contest`), with the daily supply groups first and then the
    demand groups in priority order. State is limited to the free slots of the current key, stored
    as one range per day.
    """
    current_key, free_by_day = None, {}
    for batch in batches:
        matches = []
        for group in batch.itertuples(index=False):
            if group.contest != current_key:
                current_key, free_by_day = group.contest, {}
            row_numbers = range(group.first, group.first + group.size)
            if not group.is_demand:
                free_by_day[group.first_day] = row_numbers
                continue
            for day in range(group.first_day, group.last_day + 1):
                if row_numbers and (slots := free_by_day.get(day)):
                    match_count = min(len(row_numbers), len(slots))
                    matches.append((row_numbers[0], slots[0], match_count))
                    row_numbers, free_by_day[day] = (
                        row_numbers[match_count:],
                        slots[match_count:],
                    )
        yield pd.DataFrame(matches, columns=["turn", "slot", "size"], dtype="int64")
