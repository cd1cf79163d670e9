"""Reports that Structured Streaming keeps current."""

from eventide.streaming.reports import (
    StreamLocations,
    daily_purchases_stream,
    dashboard_stream,
    read_event_stream,
    read_stored,
    run_to_completion,
    stream_locations,
    top_banners_stream,
)

__all__ = [
    "StreamLocations",
    "daily_purchases_stream",
    "dashboard_stream",
    "read_event_stream",
    "read_stored",
    "run_to_completion",
    "stream_locations",
    "top_banners_stream",
]
