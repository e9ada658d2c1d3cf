"""I/O for stored tables, incoming files, reports and scratch space."""
