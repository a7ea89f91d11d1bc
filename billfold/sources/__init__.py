"""Readers and writers: stored tables, the transaction topic, push
notifications, and outbox / topic sinks."""

from billfold.sources.tables import read_table

__all__ = ["read_table"]
