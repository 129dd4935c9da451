"""Declared schemas and readers for every table the jobs consume."""

from cadenza.sources.tables import SCHEMAS, read_table, scan_responses

__all__ = ["SCHEMAS", "read_table", "scan_responses"]
