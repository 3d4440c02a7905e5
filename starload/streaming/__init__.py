"""Continuous loads with Structured Streaming.

Rows must be processed however late they arrive, so a watermark could never evict entries from a
state store. These loads persist their state in tables instead, where its size puts no pressure
on executors, and apply every micro-batch exactly once.
"""
