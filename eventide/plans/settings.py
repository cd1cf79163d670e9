"""Configured parameters of the dashboard jobs.

Every job takes explicit ``start``, ``end`` and ``tz`` arguments; these are
the values used when a job is run without them.
"""

from __future__ import annotations

import datetime as dt

# Daily shards in the reporting window, which ends at the newest shard stored.
REPORT_DAYS = 31

# End of the window selected by the stand-alone trailing-window extract.
TRAILING_WINDOW_END = dt.date(2026, 4, 10)

# Zone of report days (dates of event_timestamp).
REPORT_TIME_ZONE = "UTC"

# Zone in which the app reports and shards its events (UTC+8).
APP_TIME_ZONE = "Asia/Taipei"

# Share of a range's events from which a device counts as automated traffic.
HEAVY_DEVICE_SHARE_PCT = 5.0

# Table names in a folder of exported tables.
EVENTS_TABLE = "app_events"
INTRADAY_TABLE = "app_events_intraday"
RULES_TABLE = "label_rules"
RECEIPTS_TABLE = "upload_receipts"

# Reports recomputed by the full refresh, and the two sent in the digest.
ALL_REPORTS = (
    "daily_sessions",
    "home_marketing",
    "events_per_session",
    "search_source_mix",
    "daily_purchases",
    "top_banners",
)
MAILED_REPORTS = ("daily_purchases", "top_banners")
