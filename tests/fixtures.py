"""Small event logs built by the tests themselves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eventide.schema import EVENT_SCHEMA

UTC = dt.timezone.utc


def micros(day: int, hour: int, month: int = 6, year: int = 2020) -> int:
    moment = dt.datetime(year, month, day, hour, tzinfo=UTC)
    return int(moment.timestamp()) * 1_000_000


def param(key, string=None, integer=None, double=None):
    return {"key": key, "value": {"string_value": string, "int_value": integer, "double_value": double}}


def event(shard_day, day, hour, name, platform, user, params=None, month=6, year=2020):
    shard = dt.date(year, month, shard_day)
    return (shard, shard.strftime("%Y%m%d"), micros(day, hour, month, year), name, platform, user, params)


def events_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, EVENT_SCHEMA)


# A five-day log (shards 2020-06-01 to 06-05, one row in shard 06-06) reaching
# every classification rule, null users and platforms, and a late session.
GOLDEN_ROWS = [
    event(1, 1, 1, "session_start", "ANDROID", "u1"),
    event(2, 2, 1, "session_start", "IOS", "u2"),
    event(3, 3, 1, "session_start", "ANDROID", "u1"),
    event(3, 3, 2, "session_start", "ANDROID", "u3"),
    event(3, 3, 3, "session_start", "IOS", "u2"),
    event(4, 4, 1, "session_start", "IOS", "u2"),
    event(4, 4, 2, "session_start", "ANDROID", None),
    event(5, 5, 1, "session_start", None, "u4"),
    event(6, 5, 23, "session_start", "IOS", "u5"),
    event(3, 3, 4, "ecommerce_purchase", "ANDROID", "u1", [param("value", double=100.5), param("price", double=1.0)]),
    event(3, 3, 5, "ecommerce_purchase", "IOS", "u2", [param("value", integer=200)]),
    event(3, 3, 6, "ecommerce_purchase", "ANDROID", "u3", [param("value", double=0.0), param("price", integer=50)]),
    event(4, 4, 4, "ecommerce_purchase", "IOS", "u2", []),
    event(5, 5, 4, "ecommerce_purchase", "ANDROID", "u1", [param("value", integer=0), param("price", double=-20.0)]),
    event(3, 3, 7, "mt_home_banner_click", "ANDROID", "u1", [param("content", "折價券 f幣")]),
    event(3, 3, 8, "mt_home_banner_click", "ANDROID", "u1", [param("content", "Banner@{SOGO sale}")]),
    event(4, 4, 5, "mt_home_banner_click", "IOS", "u2", [param("content", "Banner@{SOGO sale}")]),
    event(4, 4, 6, "mt_home_banner_click", "IOS", "u2", [param("content", "banner@{friDay city}")]),
    event(4, 4, 7, "mt_home_banner_click", "IOS", "u2", [param("content", "Banner@{null}")]),
    event(4, 4, 8, "mt_home_banner_click", "ANDROID", "u1", [param("content", "Banner@plain")]),
    event(4, 4, 9, "mt_home_promo_click", "IOS", "u2", [param("content", "喜好")]),
    event(4, 4, 10, "mt_home_promo_click", "ANDROID", "u1", [param("content", "x")]),
    event(4, 4, 11, "mt_home_product_click", "IOS", "u2", [param("content", "好康")]),
    event(4, 4, 12, "mt_home_product_click", "ANDROID", "u1"),
    event(3, 3, 9, "search", "ANDROID", "u1"),
    event(3, 3, 10, "search", "ANDROID", "u1"),
    event(3, 3, 11, "search", "ANDROID", "u3"),
    event(3, 3, 12, "search", "IOS", "u2"),
    event(3, 3, 13, "UIOperation", "ANDROID", "u1", [param("content", "search_use popular history")]),
    event(3, 3, 14, "UIOperation", "ANDROID", "u1", [param("content", "search-use att")]),
    event(3, 3, 15, "UIOperation", "IOS", "u2", [param("content", "search_use ATT")]),
    event(3, 3, 16, "UIOperation", "IOS", "u2", [param("content", "search_use popular")]),
    event(3, 3, 17, "add_to_cart", "ANDROID", "u1"),
    event(3, 3, 18, "begin_check", "IOS", "u2"),
    event(3, 3, 19, "view_item", "ANDROID", "u1"),
    event(3, 3, 20, "checkout_progress", "IOS", "u2"),
]

GOLDEN_START = dt.date(2020, 6, 1)
GOLDEN_END = dt.date(2020, 6, 5)


def write_export(frame: DataFrame, folder: str, table: str = "app_events") -> str:
    frame.write.mode("overwrite").parquet(f"{folder}/{table}.parquet")
    return folder
