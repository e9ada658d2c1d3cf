"""Structured Streaming jobs that incrementally update tables as files arrive in a feed folder.

The bank can send duplicate or arbitrarily late movements, so no watermark is set and late data is
never dropped. State therefore grows with the number of distinct movements. It is partitioned by
movement, and `session.RECOMMENDED_SETTINGS` enables the RocksDB state store.
"""
