"""Structured Streaming jobs and the persistent tables they maintain."""

from pressline.streaming.store import CurrentSalesTable
from pressline.streaming.jobs import (
    booking_quarantine_stream,
    current_sales_stream,
    on_time_circulation_stream,
    quarterly_revenue_stream,
)

__all__ = [
    "CurrentSalesTable",
    "booking_quarantine_stream",
    "current_sales_stream",
    "on_time_circulation_stream",
    "quarterly_revenue_stream",
]
