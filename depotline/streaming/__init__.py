"""Structured Streaming refresh of the stored tables."""

from depotline.streaming.refresh import (
    appointments_mart_stream,
    orders_mart_stream,
    read_change_stream,
    stream_appointments_table,
    stream_orders_table,
    stream_ticket_mapping,
    ticket_order_mapping_stream,
)

__all__ = [
    "appointments_mart_stream",
    "orders_mart_stream",
    "read_change_stream",
    "stream_appointments_table",
    "stream_orders_table",
    "stream_ticket_mapping",
    "ticket_order_mapping_stream",
]
