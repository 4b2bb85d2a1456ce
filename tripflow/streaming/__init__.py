"""Streaming ingestion and incremental model updates.

Rides can arrive months late and must still be counted, so no stream uses a watermark. Spark's state store is
used only for state as small as an aggregated model; state that grows with trip volume is kept in the stored table.
"""
