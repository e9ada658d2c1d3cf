"""Machine learning jobs on the warehouse tables.

Each job trains on data before a cutoff, publishes its model, scores the holdout rows with the
published model, and publishes the holdout error alongside that of a baseline.
"""
