"""The six dashboard reports and the daily KPI row.

Reports are computed from :func:`eventide.plans.events.event_summary`; only
first launches need per-user rows. Each report returns a small DataFrame
(one row per day, category, platform pair or top-k place).
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.amounts import exact_sum, purchase_amount
from eventide.functions.dates import local_date
from eventide.functions.formatting import round_half_even
from eventide.operators.filters import name_in
from eventide.operators.joins import join_latest_before, rate_per_baseline, residual_count
from eventide.operators.aggregates import column_totals
from eventide.operators.ordering import top_k, trim_leading_days
from eventide.operators.sets import append_labelled_row
from eventide.operators.windows import share_within_group
from eventide.plans.events import (
    BANNER_CLICK,
    HOME_CLICKS,
    PURCHASE,
    SEARCH,
    SESSION_ACTIONS,
    SESSION_START,
    UI_OPERATION,
    event_facts,
)

SESSION_ROW = "Session Start"
KEYBOARD = "keyboard"
DISPLAY_PLATFORMS = {"android": "ANDROID", "ios": "IOS"}

# What each summary-based report reads: event names, summary keys, and
# whether it sums purchase amounts.
INPUTS = {
    "home_marketing": ((*HOME_CLICKS, SESSION_START), ("platform", "category"), False),
    "events_per_session": ((*SESSION_ACTIONS, SESSION_START), ("platform", "dated"), False),
    "search_source_mix": ((SEARCH, UI_OPERATION), ("platform", "dated", "source"), False),
    "daily_purchases": ((PURCHASE, SESSION_START), ("day",), True),
    "top_banners": ((BANNER_CLICK,), ("topic", "store"), False),
}
TOP_BANNERS = 30
# The columns that tell a report's rows apart.
KEYS = {
    "daily_sessions": ("date",),
    "home_marketing": ("category",),
    "events_per_session": ("event_name", "platform"),
    "search_source_mix": ("platform", "source"),
    "daily_purchases": ("date",),
    "top_banners": ("topic", "store"),
}
# A purchase is credited to a banner clicked in the seven days before it.
BANNER_CREDIT_MICROS = 7 * 24 * 3_600 * 1_000_000
LEADING_DAYS_DROPPED = 2


def _sum_rows(condition: Column | None = None) -> Column:
    rows = F.col("rows") if condition is None else F.when(condition, F.col("rows"))
    return F.coalesce(F.sum(rows), F.lit(0)).cast("long")


def banner_order() -> list[Column]:
    """Most clicks first; ties by topic, then store, in code-point order."""
    return [F.col("clicks").desc(), F.col("topic").asc(), F.col("store").asc()]


# ---------------------------------------------------------------- sessions


def user_day_sessions(events: DataFrame, tz: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Session starts with a known user per (user, day) and ``keep`` column, with the earliest time.

    The grouping key includes the day, so the rows of one very active device
    (an automated test device, say) spread over as many tasks as it has days,
    and the partial aggregate has already combined them inside each task.
    """
    sessions = events.where(name_in(SESSION_START) & F.col("user_pseudo_id").isNotNull())
    return sessions.groupBy(*keep, "user_pseudo_id", local_date("event_timestamp", tz).alias("date")).agg(
        F.count(F.lit(1)).alias("sessions"), F.min("event_timestamp").alias("first_ts")
    )


def session_series(user_days: DataFrame) -> DataFrame:
    """Per day: session starts with a known user, and users first seen that day.

    A user's first day is the day holding their earliest session start among
    the given rows, so it depends on where the range starts. The flag is set
    with a window over each user's days (a handful of rows per user), so the
    per-day totals come out of one pass. Days without a new user have 0.
    """
    earliest = F.min("first_ts").over(Window.partitionBy("user_pseudo_id"))
    flagged = user_days.withColumn("is_first", F.col("first_ts") == earliest)
    return flagged.groupBy("date").agg(
        F.sum("sessions").cast("long").alias("sessions"),
        F.count_if(F.col("is_first")).cast("long").alias("first_launches"),
    )


def daily_sessions(events: DataFrame, tz: str) -> DataFrame:
    """Sessions and in-range first launches per day, minus the two earliest days.

    ``events`` are the range's rows. First launches are assigned before the
    trim, so a user first seen on a dropped day is never new later. The range
    is scanned once.
    """
    return finish_daily_sessions(user_day_sessions(events, tz))


def finish_daily_sessions(user_days: DataFrame) -> DataFrame:
    """The daily sessions report from one row per user and day."""
    series = session_series(user_days)
    trimmed = trim_leading_days(series, "date", LEADING_DAYS_DROPPED)
    return trimmed.select("date", "first_launches", "sessions")


# ---------------------------------------------------------- home marketing


def home_marketing(
    summary: DataFrame, platforms: Mapping[str, str] = DISPLAY_PLATFORMS
) -> DataFrame:
    """Home clicks by category and platform, plus a ``Session Start`` row.

    ``total`` covers every platform; for the session row it includes sessions
    without a platform. ``pct_of_sessions`` is the category total as a
    percentage of all sessions (it counts events, so it can exceed 100).
    """
    def by_platform() -> list[Column]:
        return [
            _sum_rows(F.col("platform") == F.lit(value)).alias(column)
            for column, value in platforms.items()
        ]

    clicks = summary.where(
        name_in(*HOME_CLICKS) & F.col("platform").isNotNull() & F.col("category").isNotNull()
    )
    categories = clicks.groupBy("category").agg(*by_platform(), _sum_rows().alias("total"))
    sessions = summary.where(name_in(SESSION_START)).agg(
        *by_platform(), _sum_rows().alias("total")
    )
    session_row = sessions.select(F.lit(SESSION_ROW).alias("category"), *sessions.columns)
    session_total = sessions.select("total").scalar()
    table = append_labelled_row(categories, session_row)
    pct = round_half_even(
        F.try_divide(F.col("total"), session_total).cast("double") * F.lit(100.0), 2
    )
    return table.withColumn(
        "pct_of_sessions", F.when(F.col("category") != F.lit(SESSION_ROW), pct)
    )


# ------------------------------------------------------ events per session


def platform_sessions(summary: DataFrame) -> DataFrame:
    """Session starts per platform, among rows with a platform and an event date."""
    rows = summary.where(
        name_in(SESSION_START) & F.col("platform").isNotNull() & F.col("dated")
    )
    return rows.groupBy("platform").agg(_sum_rows().alias("sessions"))


def platform_event_counts(summary: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Events per (name, platform) among rows with a platform and an event date."""
    rows = summary.where(name_in(*names) & F.col("platform").isNotNull() & F.col("dated"))
    return rows.groupBy("event_name", "platform").agg(_sum_rows().alias("events"))


def events_per_session(summary: DataFrame, names: tuple[str, ...] = SESSION_ACTIONS) -> DataFrame:
    """Shopping actions per session start of the same platform, to two places.

    NULL when the platform has no sessions. Counts events, not users, so it is
    not a funnel.
    """
    counts = platform_event_counts(summary, names)
    rated = rate_per_baseline(
        counts, platform_sessions(summary), "platform", "events", "sessions", "rate"
    )
    return rated.select(
        "event_name",
        "platform",
        "events",
        "sessions",
        round_half_even(F.col("rate"), 2).alias("per_session"),
    )


# ------------------------------------------------------- search source mix


def recorded_searches(summary: DataFrame) -> DataFrame:
    """Search operations with a recorded method, per (platform, source)."""
    rows = summary.where(
        name_in(UI_OPERATION) & F.col("platform").isNotNull() & F.col("source").isNotNull()
    )
    return rows.groupBy("platform", "source").agg(_sum_rows().alias("searches"))


def platform_searches(summary: DataFrame) -> DataFrame:
    """Search events per platform, among rows with a platform and an event date."""
    rows = summary.where(name_in(SEARCH) & F.col("platform").isNotNull() & F.col("dated"))
    return rows.groupBy("platform").agg(_sum_rows().alias("searches"))


def keyboard_searches(summary: DataFrame) -> DataFrame:
    """Per platform: search events, recorded operations and the keyboard remainder."""
    recorded = column_totals(recorded_searches(summary), "platform", "searches", "recorded")
    return residual_count(
        platform_searches(summary), recorded, "platform", "searches", "recorded", "keyboard"
    )


def search_methods(summary: DataFrame) -> DataFrame:
    """Recorded methods with the keyboard remainder appended per platform."""
    keyboard = keyboard_searches(summary).select(
        "platform", F.lit(KEYBOARD).alias("source"), F.col("keyboard").alias("searches")
    )
    return append_labelled_row(recorded_searches(summary), keyboard)


def search_source_mix(summary: DataFrame) -> DataFrame:
    """How searches were entered per platform, with shares to one place.

    A platform whose keyboard remainder is negative, or whose searches do not
    sum to a positive number, has NULL shares.
    """
    return share_within_group(search_methods(summary), "platform", "searches", "share_pct", 1)


# --------------------------------------------------------- daily purchases


def purchase_day_totals(rows: DataFrame, weight: Column) -> DataFrame:
    """Per day: purchases, session starts and summed amounts of ``rows``.

    ``rows`` holds ``day``, ``event_name`` and ``amount``; ``weight`` is the
    number of events a row stands for (1 for raw events, ``rows`` for the
    summary). Used by the batch report and by the streaming refresh alike.
    """
    is_purchase = F.col("event_name") == F.lit(PURCHASE)
    is_session = F.col("event_name") == F.lit(SESSION_START)
    return rows.groupBy(F.col("day").alias("date")).agg(
        F.coalesce(F.sum(F.when(is_purchase, weight)), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.sum(F.when(is_session, weight)), F.lit(0)).cast("long").alias("sessions"),
        exact_sum(F.when(is_purchase, F.col("amount"))).cast("double").alias("revenue"),
    )


def finish_daily_purchases(totals: DataFrame) -> DataFrame:
    """Keep days with both purchases and sessions; add the rate and scaled revenue."""
    both = totals.where((F.col("orders") > 0) & (F.col("sessions") > 0))
    revenue = F.coalesce(F.col("revenue"), F.lit(0.0)).cast("double")
    return both.select(
        "date",
        "orders",
        "sessions",
        (F.col("orders") / F.col("sessions")).alias("conversion_rate"),
        revenue.alias("revenue"),
        (revenue / F.lit(1e6)).alias("revenue_millions"),
    )


def daily_purchases(summary: DataFrame) -> DataFrame:
    """Orders, sessions, conversion and revenue per day having both.

    Sessions and purchases count whatever their user or platform; purchases
    without an amount count as orders and add nothing to revenue.
    """
    rows = summary.where(name_in(PURCHASE, SESSION_START))
    return finish_daily_purchases(purchase_day_totals(rows, F.col("rows")))


# ------------------------------------------------------------- top banners


def banner_pairs(summary: DataFrame) -> DataFrame:
    """Clicks per (topic, store), every pair; the literal topic ``null`` is dropped."""
    rows = summary.where(F.col("topic").isNotNull() & (F.col("topic") != F.lit("null")))
    return rows.groupBy("topic", "store").agg(_sum_rows().alias("clicks"))


def top_banners(summary: DataFrame, k: int = TOP_BANNERS) -> DataFrame:
    """The ``k`` most-clicked (topic, store) pairs."""
    return top_k(banner_pairs(summary), k, banner_order())


def banner_revenue(events: DataFrame, within: int = BANNER_CREDIT_MICROS) -> DataFrame:
    """Per (topic, store): clicks, and the purchases and revenue credited to them.

    A purchase is credited once, to its user's last banner click at or before it and
    at most ``within`` microseconds earlier; of clicks at the same time, to the
    smallest topic, then store. Repeated rows count.
    """
    user, time = "user_pseudo_id", "event_timestamp"
    clicks = event_facts(events.where(name_in(BANNER_CLICK)), "UTC", ("topic", "store"), False, keep=(user, time)).where(
        F.col("topic").isNotNull() & (F.col("topic") != F.lit("null"))
    )
    purchases = events.where(name_in(PURCHASE)).select(user, time, purchase_amount().alias("amount"))
    credited = join_latest_before(purchases, clicks.select(user, time, "topic", "store"), user, time, within, name="click")
    orders = credited.where(F.col("click").isNotNull()).select("click.topic", "click.store", "amount", F.lit(True).alias("bought"))
    either = clicks.select("topic", "store").unionByName(orders, allowMissingColumns=True)
    return either.groupBy("topic", "store").agg(
        F.count_if(F.col("bought").isNull()).alias("clicks"),
        F.count("bought").alias("orders"),
        F.coalesce(exact_sum(F.col("amount")), F.lit(0.0)).alias("revenue"),
    )


# --------------------------------------------------------------- daily KPIs


def daily_kpis(sessions_report: DataFrame, purchases_report: DataFrame) -> DataFrame:
    """One row per day of either report; columns of a side lacking the day are NULL."""
    left = sessions_report.select(
        "date", F.col("sessions").alias("user_sessions"), "first_launches"
    )
    right = purchases_report.select("date", "orders", "sessions", "conversion_rate", "revenue")
    return left.join(right, on="date", how="full").select(
        "date", "user_sessions", "first_launches", "orders", "sessions", "conversion_rate", "revenue"
    )


# ------------------------------------------------------ reports in one table


def in_one_table(built: Mapping[str, DataFrame]) -> DataFrame:
    """Every number of the given reports: report, its row's one or two keys as text, measure and value."""
    parts = []
    for name, report in built.items():
        keys = [F.col(key).cast("string") for key in KEYS[name]] + [F.lit(None).cast("string")]
        measures = [column for column in report.columns if column not in KEYS[name]]
        values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        parts.append(report.select(F.lit(name).alias("report"), keys[0].alias("key1"), keys[1].alias("key2"), F.inline(values)))
    return reduce(DataFrame.unionByName, parts)


def dashboard(summary: DataFrame) -> DataFrame:
    """Home clicks, shopping actions and search methods in one table, each with its count and ratio."""
    columns = {
        "home_marketing": (home_marketing(summary), "category", F.lit(None).cast("string"), "total", "pct_of_sessions"),
        "events_per_session": (events_per_session(summary), "event_name", F.col("platform"), "events", "per_session"),
        "search_source_mix": (search_source_mix(summary), "source", F.col("platform"), "searches", "share_pct"),
    }
    return reduce(DataFrame.unionByName, [
        report.select(
            F.lit(name).alias("report"), F.col(label).alias("label"), platform.alias("platform"),
            F.col(events).alias("events"), F.col(ratio).alias("ratio"),
        )
        for name, (report, label, platform, events, ratio) in columns.items()
    ])
