"""Structured Streaming jobs over the live logs.

``jobs`` maintains exact aggregate tables that include all late-arriving data. ``closing`` also writes each
finalized window once to an append-only table, for consumers that cannot handle updates.
"""
