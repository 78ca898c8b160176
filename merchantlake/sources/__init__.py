"""Readers of the raw feeds and writers of lake tables."""

from merchantlake.sources.tables import read_feed, write_table, read_table

__all__ = ["read_feed", "write_table", "read_table"]
