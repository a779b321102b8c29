"""Readers for the panel event topic and its tables, batch and streaming."""

from vigil.sources.tables import (
    read_demo_orders,
    read_excess_alerts,
    read_panel_events,
    read_panel_records,
    read_records,
    read_table,
    stream_records,
    stream_table,
    table_path,
)
from vigil.sources.replay import stage_replay

__all__ = [
    "read_demo_orders",
    "read_excess_alerts",
    "read_panel_events",
    "read_panel_records",
    "read_records",
    "read_table",
    "stage_replay",
    "stream_records",
    "stream_table",
    "table_path",
]
