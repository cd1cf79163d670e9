"""Runnable jobs over a folder of exported tables.

Each job takes a ``SparkSession`` and the folder holding the export's Parquet
tables (``app_events.parquet``, ``app_events_intraday.parquet``,
``label_rules.parquet``) and returns a DataFrame. The range, time zone and
other parameters are keyword arguments whose defaults come from
:mod:`eventide.plans.settings`. Report jobs also replace the report's stored
table and return it as read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import amounts, dates, formatting, params, rules, text
from eventide.operators import aggregates, filters, journeys, joins, ordering, quality, related, sets, windows
from eventide.plans import buyers, cleaning, incremental, refresh, reports
from eventide.plans import settings as cfg
from eventide.plans.events import (
    BANNER_CLICK,
    BANNER_PATTERN,
    HOME_CLICKS,
    PURCHASE,
    SEARCH,
    SEARCH_USE_PATTERN,
    SESSION_START,
    SHOPPING_EVENTS,
    UI_OPERATION,
    UNRELIABLE_EVENTS,
    content,
    event_summary,
)
from eventide.schema import EVENT_SCHEMA, EXPORT_SCHEMA, LABEL_RULES_SCHEMA, RECEIPTS_SCHEMA
from eventide.sources import events as sources
from eventide.sources import reports as sinks
from eventide.sources import sql as sql_source
from eventide.sources.storage import ensure_checkpoint_dir, file_status
from eventide.streaming import reports as streams

Date = dt.date | None


def _window(spark, data_dir: str, start: Date, end: Date, table: str = cfg.EVENTS_TABLE) -> tuple[dt.date, dt.date]:
    """The range; without an end it ends at the newest stored shard, so a scheduled run moves on by itself."""
    end = end or sources.newest_shard(spark, data_dir, table) or dt.date.today()
    start = start or end - dt.timedelta(days=cfg.REPORT_DAYS - 1)
    return start, end


def _export(spark: SparkSession, data_dir: str, schema=EVENT_SCHEMA, table=cfg.EVENTS_TABLE):
    return sources.read_table(spark, data_dir, table, schema)


def _events(
    spark: SparkSession, data_dir: str, start: Date, end: Date, schema=EVENT_SCHEMA,
    table: str = cfg.EVENTS_TABLE,
) -> DataFrame:
    start, end = _window(spark, data_dir, start, end, table)
    return sources.scan_shards(_export(spark, data_dir, schema, table), start, end)


def _named(spark, data_dir, start, end, *names: str) -> DataFrame:
    return _events(spark, data_dir, start, end).where(filters.name_in(*names))


def _summary(
    spark, data_dir, start, end, tz, names: tuple[str, ...], keys: tuple[str, ...],
    amount: bool = False,
) -> DataFrame:
    return event_summary(_named(spark, data_dir, start, end, *names), tz, keys, amount)


def _report_summary(report: str, spark, data_dir, start, end, tz) -> DataFrame:
    """The summary a report reads, grouped only by that report's keys."""
    names, keys, amount = reports.INPUTS[report]
    return _summary(spark, data_dir, start, end, tz, names, keys, amount)


def _shared_summary(report: str, spark, data_dir, start, end, tz, names=None) -> DataFrame:
    """A summary read by several branches of a returned (lazy) result.

    Filters on the summary would otherwise be pushed into each branch's scan,
    reading the range once per branch; the small summary is checkpointed to
    the shared folder instead, so the range is read once.
    """
    ensure_checkpoint_dir(spark)
    default_names, keys, amount = reports.INPUTS[report]
    summary = _summary(spark, data_dir, start, end, tz, names or default_names, keys, amount)
    return summary.checkpoint()


def _store_from_summary(summary: DataFrame, build, name: str) -> DataFrame:
    """Build a report from ``summary`` and replace its stored table.

    The summary is small (days x names x platforms x labels) and a report
    reads it in several branches; it is kept in memory for the write so the
    range is scanned once, and released afterwards.
    """
    summary = summary.persist()
    try:
        return sinks.write_report(build(summary), name)
    finally:
        summary.unpersist()


# ------------------------------------------------------------ raw extracts


def session_start_times(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
) -> DataFrame:
    """User and time of every session start in the range."""
    rows = _named(spark, data_dir, start, end, SESSION_START)
    return rows.select(F.col("user_pseudo_id").alias("id"), F.col("event_timestamp").alias("ts"))


def home_click_contents(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
) -> DataFrame:
    """Every home-screen click with platform, time and content text."""
    rows = _named(spark, data_dir, start, end, *HOME_CLICKS)
    return rows.select(
        F.col("event_name").alias("event"), "platform",
        F.col("event_timestamp").alias("time"), content().alias("content"),
    )


def sessions_by_platform(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
) -> DataFrame:
    """Session starts per platform; a missing platform is its own group."""
    rows = _named(spark, data_dir, start, end, SESSION_START)
    return aggregates.count_by_platform(rows).select("count", "platform")


def search_operations(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
) -> DataFrame:
    """UI operations recording a search method, with platform and content."""
    rows = filters.filter_param_like(
        _named(spark, data_dir, start, end, UI_OPERATION), "content", SEARCH_USE_PATTERN
    )
    return rows.select("platform", content().alias("content"))


def shopping_events(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
) -> DataFrame:
    """Date text, name and platform of shopping events and session starts."""
    rows = _named(spark, data_dir, start, end, *SHOPPING_EVENTS, SESSION_START)
    return rows.select(
        F.col("event_date").alias("date"), F.col("event_name").alias("event"), "platform"
    )


def purchase_amount_candidates(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
) -> DataFrame:
    """Every purchase with the four slots its amount may be recorded in."""
    rows = _named(spark, data_dir, start, end, PURCHASE)
    return rows.select(
        "platform",
        F.col("event_timestamp").alias("time"),
        amounts.nan_to_null(params.event_param("value", "double_value")).alias("double_value"),
        params.event_param("value", "int_value").alias("int_value"),
        amounts.nan_to_null(params.event_param("price", "double_value")).alias("double_price"),
        params.event_param("price", "int_value").alias("int_price"),
    )


def sessions_and_purchases(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
) -> DataFrame:
    """Name and time of every session start and purchase in the range."""
    rows = _named(spark, data_dir, start, end, SESSION_START, PURCHASE)
    return rows.select(F.col("event_name").alias("event"), F.col("event_timestamp").alias("time"))


def banner_click_contents(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
) -> DataFrame:
    """Banner clicks whose content names a banner, with time, platform and content."""
    rows = filters.filter_param_like(
        _named(spark, data_dir, start, end, BANNER_CLICK), "content", BANNER_PATTERN
    )
    return rows.select(
        F.col("event_timestamp").alias("time"), "platform", content().alias("content")
    )


# ------------------------------------------------------ scans and projections


def scan_shards(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
) -> DataFrame:
    """The range's daily shards as one table with the declared event schema."""
    return _events(spark, data_dir, start, end)


def trailing_window(
    spark: SparkSession, data_dir: str, end: Date = None, days: int = cfg.REPORT_DAYS,
) -> DataFrame:
    """The trailing ``days`` daily shards ending at ``end``."""
    return sources.trailing_window(_export(spark, data_dir), end or cfg.TRAILING_WINDOW_END, days)


def project_events(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
) -> DataFrame:
    """Event fields selected and renamed for downstream reports."""
    return _events(spark, data_dir, start, end).select(
        F.col("event_name").alias("event"), "platform",
        F.col("event_timestamp").alias("time"), F.col("user_pseudo_id").alias("user"),
    )


def filter_events(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
) -> DataFrame:
    """Cart and checkout steps on iOS, and purchases on any platform."""
    steps = filters.name_in("add_to_cart", "begin_check", "checkout_progress")
    condition = (steps & (F.col("platform") == F.lit("IOS"))) | filters.name_in(PURCHASE)
    rows = _events(spark, data_dir, start, end).where(condition)
    return rows.select("event_name", "platform", "user_pseudo_id", "event_timestamp")


def event_param(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
) -> DataFrame:
    """Every event with its first ``content`` text and ``ga_session_id``."""
    return _events(spark, data_dir, start, end).select(
        "event_name", "event_timestamp", "user_pseudo_id",
        params.event_param("content").alias("content"),
        params.event_param("ga_session_id", "int_value").alias("ga_session_id"),
    )


def event_param_strict(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
) -> DataFrame:
    """Every event's ``content`` text; the job fails if an event repeats the key."""
    start, end = _window(spark, data_dir, start, end)
    in_range = F.col("shard_date").between(F.lit(start), F.lit(end))
    rows = _events(spark, data_dir, start, end).where(params.has_single_param("content", in_range))
    return rows.select("event_name", "event_timestamp", params.event_param("content").alias("content"))


def filter_param_like(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
) -> DataFrame:
    """Events whose search term mentions coupons or F-coins."""
    rows = filters.filter_param_like(
        _events(spark, data_dir, start, end), "search_term", "%折價券%", "%f幣%"
    )
    return rows.select(
        "event_name", "event_timestamp", "platform",
        params.event_param("search_term").alias("term"),
    )


def explode_params(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
) -> DataFrame:
    """One row per event parameter with its place in the list."""
    return filters.explode_params(
        _events(spark, data_dir, start, end), ["event_name", "event_timestamp", "user_pseudo_id"]
    )


def drop_incomplete(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
) -> DataFrame:
    """Home clicks with platform, time and content all present."""
    return filters.drop_incomplete(
        home_click_contents(spark, data_dir, start, end), ["event", "platform", "time", "content"]
    )


def exclude_values(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
) -> DataFrame:
    """Shopping events and session starts without the two unreliable event names."""
    rows = shopping_events(spark, data_dir, start, end)
    return filters.exclude_values(rows, "event", UNRELIABLE_EVENTS)


def local_date(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.APP_TIME_ZONE,
) -> DataFrame:
    """Every event's calendar date in the app's zone beside its shard."""
    return _events(spark, data_dir, start, end).select(
        "event_timestamp", "shard_date", dates.local_date("event_timestamp", tz).alias("local_date")
    )


def run_sql(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    query: str | None = None,
) -> DataFrame:
    """Caller SQL over the export as view ``events``, with ``:start`` and ``:end`` bound.

    The default statement counts session starts per platform in the range.
    """
    start, end = _window(spark, data_dir, start, end)
    query = query or (
        "SELECT platform, count(event_name) AS count FROM events "
        "WHERE event_name = 'session_start' AND shard_date BETWEEN :start AND :end "
        "GROUP BY platform"
    )
    return sql_source.run_sql(spark, _export(spark, data_dir), query, start, end)


# ------------------------------------------------------------ classification


def classify_home_click(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
) -> DataFrame:
    """Every home click with its marketing category."""
    rows = home_click_contents(spark, data_dir, start, end)
    return rows.withColumn("category", rules.home_click_category(F.col("event"), F.col("content")))


def classify_search_source(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
) -> DataFrame:
    """Every recorded search operation with how the search was entered."""
    rows = search_operations(spark, data_dir, start, end)
    return rows.withColumn("source", rules.search_source(F.col("content")))


def classify_store(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
) -> DataFrame:
    """Every banner click naming a banner, with the store its content names."""
    rows = banner_click_contents(spark, data_dir, start, end)
    return rows.select("time", "content", rules.banner_store(F.col("content")).alias("store"))


def extract_topic(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
) -> DataFrame:
    """Banner topic cut out of every banner click's content."""
    rows = banner_click_contents(spark, data_dir, start, end).where(F.col("content").isNotNull())
    return rows.select("time", "content", text.extract_topic(F.col("content")).alias("topic"))


def label_events(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
) -> DataFrame:
    """Display label of every event name present in the range."""
    names = _events(spark, data_dir, start, end).select("event_name").distinct()
    return names.withColumn("label", rules.event_label(F.col("event_name")))


def classify_by_rules(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    rule_set: str = "home_click",
) -> DataFrame:
    """Home clicks labelled from the stored rule table instead of fixed code."""
    table = sources.read_table(spark, data_dir, cfg.RULES_TABLE, LABEL_RULES_SCHEMA)
    stored_rules = rules.ordered_rules(table, rule_set)
    rows = home_click_contents(spark, data_dir, start, end).where(F.col("content").isNotNull())
    label = rules.first_label(F.col("rules"), F.col("content"), F.col("event"))
    return rows.crossJoin(F.broadcast(stored_rules)).select("event", "content", label.alias("label"))


def purchase_amounts(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
) -> DataFrame:
    """Each purchase's amount: the first candidate neither missing nor zero."""
    rows = _named(spark, data_dir, start, end, PURCHASE)
    return rows.select("event_timestamp", "platform", amounts.purchase_amount().alias("amount"))


# -------------------------------------------------------------- aggregates


def _known_user_sessions(spark, data_dir, start, end, tz) -> DataFrame:
    rows = _named(spark, data_dir, start, end, SESSION_START)
    return rows.select(dates.local_date("event_timestamp", tz).alias("date"), "user_pseudo_id")


def daily_count(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """Session starts with a known user per day."""
    rows = _known_user_sessions(spark, data_dir, start, end, tz)
    return aggregates.daily_count(rows, "date", "user_pseudo_id", "sessions")


def first_per_key(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """Each user's earliest session start in the range, with its day."""
    rows = _named(spark, data_dir, start, end, SESSION_START)
    firsts = aggregates.first_per_key(rows, "user_pseudo_id", "event_timestamp", "first_ts")
    return firsts.withColumn("first_date", dates.local_date("first_ts", tz))


def count_pivot(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
) -> DataFrame:
    """Events by name and platform for shopping events and sessions; empty cells absent."""
    rows = _named(spark, data_dir, start, end, *SHOPPING_EVENTS, SESSION_START).where(
        F.col("event_date").isNotNull()
    )
    return aggregates.count_pivot(rows, "event_name", "platform", name="events")


def count_by_keys(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """Clicks per banner (topic, store) pair, every pair."""
    return reports.banner_pairs(_report_summary("top_banners", spark, data_dir, start, end, tz))


def daily_sum(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """Revenue per day with purchases; purchases without an amount add nothing."""
    rows = _named(spark, data_dir, start, end, PURCHASE).select(
        dates.local_date("event_timestamp", tz).alias("date"),
        amounts.purchase_amount().alias("amount"),
    )
    return aggregates.daily_sum(rows, "date", "amount", "revenue")


def row_totals(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """Home clicks per category over all platforms."""
    clicks = classify_home_click(spark, data_dir, start, end).where(
        F.col("platform").isNotNull() & F.col("content").isNotNull()
    )
    table = aggregates.count_pivot(clicks, "category", "platform", name="clicks")
    return aggregates.row_totals(table, "category", "clicks", "total")


def column_totals(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """Recorded search operations per platform over all methods."""
    summary = _summary(spark, data_dir, start, end, tz, (UI_OPERATION,), ("platform", "source"))
    table = reports.recorded_searches(summary)
    return aggregates.column_totals(table, "platform", "searches", "total")


def value_extent(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
) -> DataFrame:
    """First and last session start time in the range, in seconds."""
    rows = _named(spark, data_dir, start, end, SESSION_START)
    return aggregates.value_extent(rows, "event_timestamp", 1e6)


def conversion_rate(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """Daily purchases per session start, on days having both."""
    rows = _named(spark, data_dir, start, end, PURCHASE, SESSION_START).select(
        dates.local_date("event_timestamp", tz).alias("date"), "event_name"
    )
    return aggregates.conversion_rate(rows, "date", "event_name", PURCHASE, SESSION_START)


def repeated_param_keys(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
) -> DataFrame:
    """Events whose parameter list repeats a key, per event name and key."""
    return quality.repeated_param_keys(_events(spark, data_dir, start, end))


def shard_date_mismatch(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.APP_TIME_ZONE,
) -> DataFrame:
    """Per shard: events whose local date is before or after the shard."""
    return quality.shard_date_mismatch(_events(spark, data_dir, start, end), tz)


def duplicate_events(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
) -> DataFrame:
    """Per shard: stored rows, distinct rows and exact repeats, over every column."""
    return quality.duplicate_events(_events(spark, data_dir, start, end, EXPORT_SCHEMA))


# ------------------------------------------------------------ joins, windows


def align_series(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """Daily first launches beside daily sessions, on the sessions' days."""
    sessions = _named(spark, data_dir, start, end, SESSION_START)
    series = reports.session_series(reports.user_day_sessions(sessions, tz))
    return series.select("date", "sessions", "first_launches")


def join_daily_revenue(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """Daily revenue in millions attached to the daily conversion table."""
    conversion = conversion_rate(spark, data_dir, start, end, tz).select("date", "conversion_rate")
    revenue = daily_sum(spark, data_dir, start, end, tz)
    joined = joins.join_daily_revenue(conversion, revenue)
    return joined.select("date", "conversion_rate", "revenue_millions")


def rate_per_baseline(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """Each shopping event's count per session start of the same platform."""
    summary = _shared_summary(
        "events_per_session", spark, data_dir, start, end, tz, (*SHOPPING_EVENTS, SESSION_START)
    )
    counts = reports.platform_event_counts(summary, SHOPPING_EVENTS)
    return joins.rate_per_baseline(
        counts, reports.platform_sessions(summary), "platform", "events", "sessions", "rate"
    ).select("event_name", "platform", "events", "sessions", "rate")


def residual_count(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """Keyboard searches per platform: search events minus recorded operations."""
    summary = _shared_summary("search_source_mix", spark, data_dir, start, end, tz)
    return reports.keyboard_searches(summary).select("platform", "searches", "recorded", "keyboard")


def percent_of_baseline(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """Each home-click category's clicks as a percentage of all session starts."""
    summary = _shared_summary("home_marketing", spark, data_dir, start, end, tz)
    clicks = summary.where(
        filters.name_in(*HOME_CLICKS)
        & F.col("platform").isNotNull()
        & F.col("category").isNotNull()
    ).groupBy("category").agg(F.sum("rows").cast("long").alias("clicks"))
    sessions = summary.where(filters.name_in(SESSION_START)).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("sessions")
    )
    total = sessions.select("sessions").scalar()
    with_total = clicks.withColumn("sessions", total)
    return joins.percent_of_baseline(with_total, "clicks", F.col("sessions"), "pct")


def select_slice(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
) -> DataFrame:
    """Search events per platform, one slice of the event-by-platform cross-tab."""
    rows = _events(spark, data_dir, start, end).where(F.col("event_date").isNotNull())
    table = aggregates.count_pivot(rows, "event_name", "platform", name="events")
    return filters.select_slice(
        table, "event_name", SEARCH, ["platform", F.col("events").alias("searches")]
    )


def share_within_group(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """Each search method's unrounded share of its platform, keyboard included."""
    summary = _shared_summary("search_source_mix", spark, data_dir, start, end, tz)
    methods = reports.search_methods(summary)
    return windows.share_within_group(methods, "platform", "searches", "share")


def append_labelled_row(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """Recorded search methods with the keyboard remainder row under them."""
    summary = _shared_summary("search_source_mix", spark, data_dir, start, end, tz)
    keyboard = reports.keyboard_searches(summary).select(
        "platform", F.lit(reports.KEYBOARD).alias("source"), F.col("keyboard").alias("searches")
    )
    return sets.append_labelled_row(reports.recorded_searches(summary), keyboard)


# ------------------------------------------------------------ ordering


def sort_rows(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """Every banner pair with its place by clicks, largest first."""
    pairs = reports.banner_pairs(_report_summary("top_banners", spark, data_dir, start, end, tz))
    return ordering.sort_rows(pairs, reports.banner_order(), "place")


def top_k(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE, k: int = 10,
) -> DataFrame:
    """The ``k`` banner topics with most clicks over all stores."""
    pairs = reports.banner_pairs(_report_summary("top_banners", spark, data_dir, start, end, tz))
    topics = pairs.groupBy("topic").agg(F.sum("clicks").cast("long").alias("clicks"))
    return ordering.top_k(topics, k, [F.col("clicks").desc(), F.col("topic").asc()])


def trim_leading_days(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """Daily known-user session starts without the two earliest days present."""
    return ordering.trim_leading_days(daily_count(spark, data_dir, start, end, tz), "date", 2)


# ------------------------------------------------------------ display forms


def _daily_purchases(spark, data_dir, start, end, tz) -> DataFrame:
    summary = _report_summary("daily_purchases", spark, data_dir, start, end, tz)
    return reports.daily_purchases(summary)


def format_metrics(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """Daily purchases for display: revenue in millions to two places, conversion as text."""
    daily = _daily_purchases(spark, data_dir, start, end, tz)
    return daily.select(
        "date",
        formatting.round_half_even(F.col("revenue") / F.lit(1e6), 2).alias("revenue_millions_2dp"),
        formatting.percent_text(F.col("conversion_rate"), 2).alias("conversion_pct"),
    )


def date_labels(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """Shard key, short day label and range label of each daily purchase row."""
    start, end = _window(spark, data_dir, start, end)
    daily = _daily_purchases(spark, data_dir, start, end, tz)
    return daily.select(
        "date", dates.date_key("date").alias("day_key"), dates.day_label("date").alias("day_label"),
        dates.range_label(start, end).alias("range_label"),
    )


# ------------------------------------------------------------ reports


def daily_sessions(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """Sessions and in-range first launches per day, minus the two earliest days; stored."""
    report = reports.daily_sessions(_named(spark, data_dir, start, end, SESSION_START), tz)
    return sinks.write_report(report, "daily_sessions")


def home_marketing(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """Home clicks by category and platform with their share of sessions; stored."""
    summary = _report_summary("home_marketing", spark, data_dir, start, end, tz)
    return _store_from_summary(summary, reports.home_marketing, "home_marketing")


def events_per_session(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """Shopping actions per session by platform; stored."""
    summary = _report_summary("events_per_session", spark, data_dir, start, end, tz)
    return _store_from_summary(summary, reports.events_per_session, "events_per_session")


def search_source_mix(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """How searches were entered per platform, keyboard as the remainder; stored."""
    summary = _report_summary("search_source_mix", spark, data_dir, start, end, tz)
    return _store_from_summary(summary, reports.search_source_mix, "search_source_mix")


def daily_purchases(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """Orders, sessions, conversion and revenue per day; stored."""
    return sinks.write_report(_daily_purchases(spark, data_dir, start, end, tz), "daily_purchases")


def daily_purchases_unbounded_sessions(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """Daily purchases with sessions read from every shard; stored.

    Only purchases are limited to the range, so a day's sessions include
    late rows stored in shards outside it. This differs from daily
    purchases only on days whose sessions lie in such shards.
    """
    start, end = _window(spark, data_dir, start, end)
    purchases = filters.name_in(PURCHASE) & F.col("shard_date").between(F.lit(start), F.lit(end))
    rows = _export(spark, data_dir).where(purchases | filters.name_in(SESSION_START))
    report = reports.daily_purchases(event_summary(rows, tz, ("day",), amount=True))
    return sinks.write_report(report, "daily_purchases_unbounded_sessions")


def top_banners(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """The 30 most-clicked home banner (topic, store) pairs; stored."""
    summary = _report_summary("top_banners", spark, data_dir, start, end, tz)
    return sinks.write_report(reports.top_banners(summary), "top_banners")


def daily_kpis(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """Daily dashboard row: sessions and first launches beside orders, conversion, revenue."""
    rows = _named(spark, data_dir, start, end, SESSION_START, PURCHASE)
    summary = event_summary(rows, tz, ("day",), amount=True)
    return reports.daily_kpis(reports.daily_sessions(rows, tz), reports.daily_purchases(summary))


def write_report(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """Daily purchases stored under its report name and read back."""
    return sinks.write_report(_daily_purchases(spark, data_dir, start, end, tz), "daily_purchases")


def refresh_reports(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """Recompute and store all six reports for one range; row count per report."""
    start, end = _window(spark, data_dir, start, end)
    return refresh.refresh_reports(_export(spark, data_dir), start, end, tz)


def refresh_mailed_reports(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """Recompute and store the two mailed reports; row counts with the digest's range label."""
    start, end = _window(spark, data_dir, start, end)
    return refresh.refresh_mailed_reports(_export(spark, data_dir), start, end, tz)


def scheduled_run(
    spark: SparkSession, data_dir: str, run_time: dt.datetime | None = None, tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """The whole scheduled refresh as of ``run_time``, by default now; the reports with what the digest needs.

    The range ends on the run's date, whatever shards are there.
    """
    return refresh.scheduled_run(_export(spark, data_dir), run_time or dt.datetime.now(dt.timezone.utc), tz)


def incremental_refresh(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None, tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """Replace all six reports, reading only shards that changed since the last such run; every number in one table."""
    start, end = _window(spark, data_dir, start, end)
    path = sources.table_path(data_dir, cfg.EVENTS_TABLE)
    return reports.in_one_table(incremental.refresh_changed(spark, path, start, end, tz))


def banner_revenue(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
) -> DataFrame:
    """Which home banners sell: purchases credited to the user's last banner click in the week before."""
    return reports.banner_revenue(_events(spark, data_dir, start, end))


def clean_event_log(spark: SparkSession, data_dir: str, tz: str = cfg.APP_TIME_ZONE) -> DataFrame:
    """Store a clean event log and the events set aside from all shards; where each shard's rows went."""
    return cleaning.clean_event_log(_export(spark, data_dir, EXPORT_SCHEMA), tz)


# ------------------------------------------------------------ streaming


def _arriving(spark, data_dir: str, table: str, max_files: int | None = None) -> tuple[DataFrame, tuple[str, str]]:
    """A stream of the table's files, and what tells it from others: its path and the version of a single file."""
    path = sources.table_path(data_dir, table)
    found = file_status(spark, path)
    if found is None:
        raise FileNotFoundError(f"no events at {path}")
    folder, glob = (path, None) if found.is_folder else (data_dir, f"{table}.parquet")
    return streams.read_event_stream(spark, folder, glob, max_files), (path, found.version)


def _stream_report(
    spark, data_dir, table, name, start, end, tz, starter, max_files=None, every=None
) -> DataFrame:
    """Run a report stream over the table's new files; the stored table.

    The table may be one file or a folder of shards. A single file that is
    written anew is another source, so its stream starts afresh. ``max_files``
    bounds the files per micro-batch, so a first run over a large backlog proceeds
    in bounded steps. With ``every`` (such as "5 minutes") the stream goes on,
    looking for new files at that interval, until it is stopped.
    """
    events, source = _arriving(spark, data_dir, table, max_files)
    locations = streams.stream_locations(spark, name, *source, start, end, tz)
    trigger = {"processingTime": every} if every else None
    streams.run_to_completion(starter(events, start, end, tz, locations, trigger=trigger))
    return streams.read_stored(spark, locations)


def stream_daily_purchases(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
    max_files_per_trigger: int | None = None, every: str | None = None,
) -> DataFrame:
    """Daily purchases kept current over the export's arriving files; the stored table."""
    start, end = _window(spark, data_dir, start, end)
    return _stream_report(
        spark, data_dir, cfg.EVENTS_TABLE, "stream_daily_purchases", start, end, tz,
        streams.daily_purchases_stream, max_files_per_trigger, every,
    )


def stream_intraday_purchases(
    spark: SparkSession, data_dir: str, day: Date = None, tz: str = cfg.REPORT_TIME_ZONE,
    max_files_per_trigger: int | None = None, every: str | None = None,
) -> DataFrame:
    """Daily purchases kept current over today's intraday export; the stored table."""
    day = _window(spark, data_dir, day, day, cfg.INTRADAY_TABLE)[1]
    return _stream_report(
        spark, data_dir, cfg.INTRADAY_TABLE, "stream_intraday_purchases", day, day, tz,
        streams.daily_purchases_stream, max_files_per_trigger, every,
    )


def stream_top_banners(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
    max_files_per_trigger: int | None = None, every: str | None = None,
) -> DataFrame:
    """The top-30 banner pairs kept current over arriving files; the stored table."""
    start, end = _window(spark, data_dir, start, end)
    return _stream_report(
        spark, data_dir, cfg.EVENTS_TABLE, "stream_top_banners", start, end, tz,
        streams.top_banners_stream, max_files_per_trigger, every,
    )


def stream_dashboard(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    max_files_per_trigger: int | None = None, every: str = "5 minutes",
) -> DataFrame:
    """Home clicks, shopping actions and search methods, kept current with today's events until stopped.

    Reads the daily and the intraday export as one stream. The range is fixed when it
    starts and ends at the newest intraday shard. Returns the stored table once the stream is stopped.
    """
    arriving = [_arriving(spark, data_dir, table, max_files_per_trigger) for table in (cfg.EVENTS_TABLE, cfg.INTRADAY_TABLE)]
    start, end = _window(spark, data_dir, start, end, cfg.INTRADAY_TABLE)
    (daily, daily_source), (today, today_source) = arriving
    locations = streams.stream_locations(spark, "stream_dashboard", *daily_source, *today_source, start, end)
    streams.run_to_completion(
        streams.dashboard_stream(daily.unionByName(today), start, end, locations, trigger={"processingTime": every})
    )
    return streams.read_stored(spark, locations)


# ------------------------------------------------------------ data checks


def purchase_currencies(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """Purchases and summed amounts per day and recorded currency text.

    Revenue adds every amount whatever its currency; this shows how much of
    a day's revenue is recorded in another currency or in another spelling.
    """
    rows = _named(spark, data_dir, start, end, PURCHASE).select(
        dates.local_date("event_timestamp", tz).alias("date"),
        params.event_param("currency").alias("currency"),
        amounts.purchase_amount().alias("amount"),
    )
    return rows.groupBy("date", "currency").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(amounts.exact_sum(F.col("amount")).cast("double"), F.lit(0.0)).alias("amount"),
    )


def top_devices(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    k: int = 10,
) -> DataFrame:
    """The ``k`` devices with the most events in the range and their share of all events.

    An automated test device shows up here with a share far above any user.
    Counting is a partial aggregate per device, so the heaviest device costs
    one row per task before the shuffle; the share divides by a one-row total.
    """
    rows = _events(spark, data_dir, start, end)
    total = rows.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    known = rows.where(F.col("user_pseudo_id").isNotNull())
    devices = aggregates.count_by_keys(known, ["user_pseudo_id"], "events")
    top = ordering.top_k(devices, k, [F.col("events").desc(), F.col("user_pseudo_id").asc()])
    return top.select(
        "user_pseudo_id", "events",
        (F.col("events") / total * F.lit(100.0)).cast("double").alias("share_pct"),
    )


def daily_platform_sessions(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """Session starts per day and platform; a missing platform is its own group."""
    summary = _summary(spark, data_dir, start, end, tz, (SESSION_START,), ("day", "platform"))
    return summary.groupBy(F.col("day").alias("date"), "platform").agg(
        F.sum("rows").cast("long").alias("sessions")
    )


def event_lateness(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.APP_TIME_ZONE,
) -> DataFrame:
    """Per shard: events by how many days before the shard their local date lies.

    ``days_late`` is the shard date minus the event's date in the app's zone
    (negative for clocks ahead). The largest values with many events tell how
    many past shards a refresh must reread to see late rows.
    """
    rows = _events(spark, data_dir, start, end).select(
        "shard_date",
        F.datediff("shard_date", dates.local_date("event_timestamp", tz)).alias("days_late"),
    )
    return aggregates.count_by_keys(rows, ["shard_date", "days_late"], "events")


def refresh_reports_without_heavy_devices(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE, min_share_pct: float = cfg.HEAVY_DEVICE_SHARE_PCT,
) -> DataFrame:
    """All six reports without the events of devices holding a large share of events.

    An automated test device can hold a tenth of all events, mostly screen
    views, interface actions, banner clicks and session starts, which
    dilutes every per-session rate. Devices with at least ``min_share_pct``
    percent of the range's events are left out; the reports are stored as
    ``<report>_without_heavy_devices``. One row per report with its row count.
    """
    start, end = _window(spark, data_dir, start, end)
    return refresh.refresh_reports(
        _export(spark, data_dir), start, end, tz,
        suffix="_without_heavy_devices", exclude_share_pct=min_share_pct,
    )


def top_search_terms(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None, k: int = 20
) -> DataFrame:
    """The ``k`` most searched terms, with full-width and padded variants merged.

    Terms are the first ``search_term`` of each search event, normalized
    (full-width forms to ASCII, outer white space removed); empty terms are
    left out. ``variants`` counts the distinct texts merged into a term.
    Ties are broken by term in code-point order.
    """
    rows = _named(spark, data_dir, start, end, SEARCH).select(
        params.event_param("search_term").alias("raw")
    )
    terms = rows.where(F.col("raw").isNotNull()).withColumn(
        "term", text.normalize_term(F.col("raw"))
    )
    counted = terms.where(F.col("term") != F.lit("")).groupBy("term").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("raw").alias("variants")
    )
    return ordering.top_k(counted, k, [F.col("searches").desc(), F.col("term").asc()])


def conversion_by_platform(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """Daily orders per session start, split by platform, on (day, platform) pairs having both.

    Rows without a platform form their own group. Revenue is summed exactly,
    as in daily purchases.
    """
    summary = _summary(
        spark, data_dir, start, end, tz, (PURCHASE, SESSION_START), ("day", "platform"), True
    )
    is_purchase = F.col("event_name") == F.lit(PURCHASE)

    def count_of(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0)).cast("long")

    revenue = amounts.exact_sum(F.when(is_purchase, F.col("amount"))).cast("double")
    daily = summary.groupBy(F.col("day").alias("date"), "platform").agg(
        count_of(is_purchase).alias("orders"),
        count_of(~is_purchase).alias("sessions"),
        F.coalesce(revenue, F.lit(0.0)).alias("revenue"),
    )
    both = daily.where((F.col("orders") > 0) & (F.col("sessions") > 0))
    return both.withColumn("conversion_rate", F.col("orders") / F.col("sessions")).select(
        "date", "platform", "orders", "sessions", "conversion_rate", "revenue"
    )


def purchases_in_twd(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE, twd_per_usd: float = 32.0,
) -> DataFrame:
    """Daily revenue in TWD: USD amounts converted, spellings of a currency merged.

    An amount in another currency, or without one, has no rate: it is left out
    of the revenue and counted as unconverted.
    """
    currency = F.upper(F.regexp_replace(params.event_param("currency"), r"(?U)^\s+|\s+$", ""))
    rows = _named(spark, data_dir, start, end, PURCHASE).select(
        dates.local_date("event_timestamp", tz).alias("date"),
        amounts.purchase_amount().alias("amount"),
        F.when(currency == "TWD", 1.0).when(currency == "USD", float(twd_per_usd)).alias("rate"),
    )
    return rows.groupBy("date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(amounts.exact_sum(F.col("amount") * F.col("rate")), F.lit(0.0)).alias("revenue_twd"),
        F.count_if(F.col("amount").isNotNull() & F.col("rate").isNull()).alias("unconverted"),
    )


# ------------------------------------------------------------ users over time


def first_session_rows(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
) -> DataFrame:
    """Each user's earliest session start as a whole row, to see where new users come from."""
    start, end = _window(spark, data_dir, start, end)
    rows = _events(spark, data_dir, start, end, EXPORT_SCHEMA).where(filters.name_in(SESSION_START)).select(
        "user_pseudo_id", "event_timestamp", "event_bundle_sequence_id", "platform",
        F.col("geo.country").alias("country"), F.col("app_info.version").alias("app_version"),
    )
    return journeys.first_rows(rows, "user_pseudo_id", rows.columns[1:])


def _active_days(events: DataFrame, tz: str) -> DataFrame:
    return events.where(filters.name_in(SESSION_START)).select(
        F.col("user_pseudo_id").alias("user"), dates.local_date("event_timestamp", tz).alias("date")
    )


def active_users(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """Distinct users per day, 7 days and 28 days, and how many of a month's users come on a day.

    All shards are read, since late events count on the day they happened.
    Without a start the last 18 days are reported.
    """
    _, end = _window(spark, data_dir, start, end)
    start = start or end - dt.timedelta(days=17)
    return journeys.active_users(_active_days(_export(spark, data_dir), tz), start, end)


def retention_cohorts(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """How many of each day's new users had a session so many days later."""
    return journeys.retention(_active_days(_events(spark, data_dir, start, end), tz))


def purchase_funnel(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
) -> DataFrame:
    """Users per platform who get from viewing an item to paying, step by step."""
    ensure_checkpoint_dir(spark)
    steps = ("view_item", "add_to_cart", "begin_check", "checkout_progress", PURCHASE)
    return journeys.funnel(_events(spark, data_dir, start, end), steps)


def daily_visits(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """Visits per day, their mean length, and how many had one moment only or ended in a purchase."""
    visits = journeys.visits(_events(spark, data_dir, start, end), PURCHASE)
    buying = F.count_if("reached")
    return visits.groupBy(dates.local_date("first", tz).alias("date")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(F.col("first") == F.col("last")).alias("bounces"),
        (F.sum(F.col("last") - F.col("first")) / F.count(F.lit(1)) / 1e6).alias("avg_seconds"),
        buying.alias("buying_visits"),
        (buying / F.count(F.lit(1))).alias("conversion_rate"),
    )


def event_volume_check(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
) -> DataFrame:
    """Each day's events per name and platform beside the usual number, to notice when the app stops sending one.

    Without a start the last 17 days are reported.
    """
    _, end = _window(spark, data_dir, start, end)
    start = start or end - dt.timedelta(days=16)
    return journeys.weekday_volumes(_export(spark, data_dir), start, end)


def related_items(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None, k: int = 10,
) -> DataFrame:
    """For each item, the ``k`` items most often viewed by the same users, to recommend on the home screen."""
    views = _named(spark, data_dir, start, end, "view_item").select(
        F.col("user_pseudo_id").alias("user"), params.event_param("item_id").alias("item")
    )
    return related.related_items(views, k).withColumnRenamed("item", "item_id")


def customer_scores(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE,
) -> DataFrame:
    """Buyers scored from 1 to 5 by how recently, how often and for how much they bought, to choose who gets coupons.

    A score tells which fifth of all buyers have less. Repeated rows count once.
    """
    rows = _events(spark, data_dir, start, end, EXPORT_SCHEMA).where(filters.name_in(PURCHASE))
    bought = (
        rows.where(F.col("user_pseudo_id").isNotNull()).distinct().withColumn("amount", amounts.purchase_amount())
        .groupBy("user_pseudo_id").agg(
            F.max(dates.local_date("event_timestamp", tz)).alias("last_purchase"),
            F.count(F.lit(1)).alias("orders"),
            F.round(F.coalesce(amounts.exact_sum(F.col("amount")), F.lit(0.0)), 2).alias("revenue"),
        )
    )
    ensure_checkpoint_dir(spark)
    scored = bought = bought.checkpoint()
    total = F.lit(bought.count())
    scores = {"recency_score": "last_purchase", "frequency_score": "orders", "money_score": "revenue"}
    for score, value in scores.items():
        scored = ordering.count_lower(scored, value, "lower").withColumn(
            score, (F.floor(F.col("lower") * 5 / total) + 1).cast("int")
        ).drop("lower")
    return scored.select(*bought.columns, *scores)


def likely_buyers(spark: SparkSession, data_dir: str, cutoff: Date = None) -> DataFrame:
    """Every user with the learned chance that they buy in the week after ``cutoff``, to aim coupons at them.

    All shards up to the cutoff are learned from. Without one it is a week before the newest
    shard, so that ``bought`` shows how good the scores were.
    """
    cutoff = cutoff or _window(spark, data_dir, None, None)[1] - dt.timedelta(days=buyers.AHEAD_DAYS)
    return buyers.likely_buyers(_export(spark, data_dir), cutoff)


def revenue_settling(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE, hours: tuple[int, ...] = (0, 1, 6, 24, 72),
) -> DataFrame:
    """How much of each day's orders and revenue had arrived so many hours after its end, to time the daily mail.

    A purchase arrives when its upload batch was first received. One without a
    receipt counts only in the final figures. Days and their ends are those of UTC
    unless ``tz`` says otherwise.
    """
    start, end = _window(spark, data_dir, start, end)
    batch = ["event_bundle_sequence_id", "shard_date"]
    purchases = _events(spark, data_dir, start, end, EXPORT_SCHEMA).where(filters.name_in(PURCHASE)).select(
        *batch, dates.local_date("event_timestamp", tz).alias("date"), amounts.purchase_amount().alias("amount")
    )
    log = sources.scan_shards(sources.read_table(spark, data_dir, cfg.RECEIPTS_TABLE, RECEIPTS_SCHEMA), start, end)
    received = log.groupBy(*batch).agg(F.min("received_timestamp").alias("received"))

    def arrived(condition):
        revenue = amounts.exact_sum(F.when(condition, F.col("amount")))
        return F.struct(F.count_if(condition).alias("orders"), F.coalesce(revenue, F.lit(0.0)).alias("revenue"))

    late = F.col("received") - dates.day_end("date", tz)
    daily = purchases.join(received, batch, "left").groupBy("date").agg(
        arrived(F.lit(True)).alias("final"), *[arrived(F.coalesce(late < h * 3_600_000_000, F.lit(False))).alias(f"after_{h}") for h in hours]
    )
    rows = [F.struct(F.lit(h).alias("hours_after"), f"after_{h}.orders", f"after_{h}.revenue") for h in hours]
    return daily.select("date", "final", F.inline(F.array(*rows))).select(
        "date", "hours_after", "orders", "revenue", F.col("final.orders").alias("final_orders"), F.col("final.revenue").alias("final_revenue")
    )


def revenue_outliers(
    spark: SparkSession, data_dir: str, start: Date = None, end: Date = None,
    tz: str = cfg.REPORT_TIME_ZONE, times: float = 50.0,
) -> DataFrame:
    """Daily revenue with and without implausible amounts, as one sent a thousandfold outweighs a whole day.

    An amount is suspicious if it is more than ``times`` the range's median, refunds
    included. Those purchases are stored as the table ``suspicious_purchases`` for review.
    """
    purchases = _events(spark, data_dir, start, end, EXPORT_SCHEMA).where(filters.name_in(PURCHASE)).withColumn(
        "amount", amounts.purchase_amount()
    )
    typical = ordering.exact_median(purchases.select(F.abs("amount").alias("size")), "size")
    suspicious = F.coalesce(F.abs("amount") > F.lit(typical).cast("double") * times, F.lit(False))
    sinks.write_report(purchases.where(suspicious).hint("rebalance"), "suspicious_purchases", files=None)

    def revenue(amount):
        return F.coalesce(amounts.exact_sum(amount), F.lit(0.0))

    return purchases.groupBy(dates.local_date("event_timestamp", tz).alias("date")).agg(
        F.count(F.lit(1)).alias("orders"),
        revenue(F.col("amount")).alias("revenue"),
        F.count_if(suspicious).alias("suspicious"),
        revenue(F.when(~suspicious, F.col("amount"))).alias("plausible_revenue"),
    )


def screen_flow(spark: SparkSession, data_dir: str, start: Date = None, end: Date = None) -> DataFrame:
    """Which screen follows which, where visits begin and where they end, with each move's share of its screen."""
    viewed = F.when(filters.name_in("screen_view"), params.event_param("firebase_screen_class"))
    events = _events(spark, data_dir, start, end).select("user_pseudo_id", "event_timestamp", viewed.alias("screen"))
    return windows.share_within_group(journeys.screen_moves(events), "screen", "moves", "share_pct")


def search_outcomes(spark: SparkSession, data_dir: str, start: Date = None, end: Date = None) -> DataFrame:
    """How often users went on to view, add or buy something after searching for a term, to find gaps in the range of goods."""
    outcomes = {"view_item": "viewed", "add_to_cart": "carted", PURCHASE: "bought"}
    term = F.when(filters.name_in(SEARCH), text.search_key(params.event_param("search_term")))
    actions = _named(spark, data_dir, start, end, SEARCH, *outcomes).select(
        F.col("user_pseudo_id").alias("user"), F.col("event_timestamp").alias("time"), F.nullif(term, F.lit("")).alias("term"), "event_name"
    )
    searches = journeys.followed_searches(actions, outcomes)
    nothing = ~(F.col("viewed") | F.col("carted") | F.col("bought"))
    return searches.groupBy("term").agg(
        F.count(F.lit(1)).alias("searches"),
        *[F.count_if(column).alias(column) for column in outcomes.values()],
        (F.count_if(nothing) / F.count(F.lit(1)) * 100).alias("dead_end_pct"),
    )


def abandoned_carts(
    spark: SparkSession, data_dir: str, now: dt.datetime | None = None, days: int = 7, wait_hours: int = 1,
) -> DataFrame:
    """Who left items in the cart and hasn't bought since, with the items, to send the app's reminder.

    Both exports are read as of ``now``, by default the current time. Items count for ``days``
    days; a user is reminded ``wait_hours`` hours after adding the last one, and once only.
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    moment = (now - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    within = days * 24 * 3_600_000_000
    adds, buys = filters.name_in("add_to_cart"), filters.name_in(PURCHASE)
    reminds = filters.name_in("notification_receive") & (params.event_param("message_name") == F.lit("cart_reminder"))
    time = F.col("event_timestamp")
    events = _export(spark, data_dir).unionByName(_export(spark, data_dir, table=cfg.INTRADAY_TABLE))
    actions = events.where(time.between(moment - within, moment) & (adds | buys | reminds)).select(
        F.col("user_pseudo_id").alias("user"), F.when(adds, params.event_param("item_id")).alias("item"),
        F.when(adds, time).alias("added"), F.when(buys, time).alias("bought"), F.when(reminds, time).alias("reminded"),
    )
    left = journeys.left_in_carts(actions, moment, within, wait_hours * 3_600_000_000)
    return left.withColumnsRenamed({"user": "user_pseudo_id", "item": "item_id"})
