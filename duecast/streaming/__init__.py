"""Streaming jobs that update tables incrementally as files arrive.

Feeds can deliver duplicates and arrive weeks late, and late rows must not be dropped, so no watermark can be
used to evict state. Unbounded state is therefore kept in date-partitioned tables rather than Spark's state
store, and each micro-batch reads only the daily or weekly partitions it affects. A batch replayed after a
restart is deduplicated like any other redelivery, so it is counted once.
"""
