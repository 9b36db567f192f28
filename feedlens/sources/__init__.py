"""Readers for the event logs, and writers for tables, outboxes, exports and databases."""
