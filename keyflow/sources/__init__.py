"""Readers with declared schemas, and the replay of tables as ordered streams."""

from keyflow.sources.tables import (
    CLICK_SCHEMA,
    RECORD_SCHEMA,
    REGION_SCHEMA,
    TableSet,
    read_clicks,
    read_records,
    read_region_changes,
    read_topic,
)

__all__ = ["CLICK_SCHEMA", "RECORD_SCHEMA", "REGION_SCHEMA", "TableSet", "read_clicks",
           "read_records", "read_region_changes", "read_topic"]
