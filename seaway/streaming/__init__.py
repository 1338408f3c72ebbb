"""Structured Streaming jobs over daily report files as they land.

Each job reads a landing folder as a file stream, keeps its progress (and any
aggregation state) in a checkpoint, and updates its output table by key from
``foreachBatch``.  Every update is idempotent, so a micro-batch replayed after
a failure or restart leaves the same table.
"""
