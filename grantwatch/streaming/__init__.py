"""Structured Streaming jobs that process exports as they arrive.

Audit records can arrive arbitrarily late and must never be dropped as late data, so no job uses a watermark. State
that would grow with the log is therefore kept in the store's tables rather than in Spark's state store.
"""
