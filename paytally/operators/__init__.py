"""DataFrame transformations used to build the jobs.

Operators take tables as `Warehouse.read` returns them, with padded keys already trimmed, and
process any number of runs or files at once. They never publish their results.
"""
