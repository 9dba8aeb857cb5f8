"""Persisted results that are updated incrementally with each load.

Every store has ``apply(load_id, ...)`` and ``read()``. Loads are idempotent and safe to retry after an interruption.
"""
