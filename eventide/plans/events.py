"""Event names, patterns and per-row derived fields shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.amounts import exact_sum, purchase_amount
from eventide.functions.dates import local_date
from eventide.functions.params import event_param, has_param_like
from eventide.functions.rules import banner_store, home_click_category, search_source
from eventide.functions.text import extract_topic

SESSION_START = "session_start"
PURCHASE = "ecommerce_purchase"
SEARCH = "search"
UI_OPERATION = "UIOperation"
BANNER_CLICK = "mt_home_banner_click"
HOME_CLICKS = ("mt_home_promo_click", "mt_home_banner_click", "mt_home_product_click")
SHOPPING_EVENTS = (
    "ecommerce_purchase",
    "view_item",
    "search",
    "checkout_progress",
    "begin_check",
    "add_to_cart",
)
# Shopping actions shown per session; view_item and checkout_progress are
# left out because their counts are not reliable.
UNRELIABLE_EVENTS = ("view_item", "checkout_progress")
SESSION_ACTIONS = ("add_to_cart", "begin_check", "ecommerce_purchase", "search")

# LIKE patterns (case-sensitive, "_" is any one character) that select search
# operations and banner clicks by their content text.
SEARCH_USE_PATTERN = "%search_use%"
BANNER_PATTERN = "%anner@%"

CONTENT = "content"


def content() -> Column:
    """Text of the first ``content`` parameter."""
    return event_param(CONTENT)


def is_search_operation() -> Column:
    """A UI operation that records a search method and has a first content text."""
    return (
        (F.col("event_name") == F.lit(UI_OPERATION))
        & has_param_like(CONTENT, SEARCH_USE_PATTERN)
        & content().isNotNull()
    )


def is_banner_hit() -> Column:
    """A banner click whose content names a banner and has a first content text."""
    return (
        (F.col("event_name") == F.lit(BANNER_CLICK))
        & has_param_like(CONTENT, BANNER_PATTERN)
        & content().isNotNull()
    )


def _fact_columns(tz: str) -> dict[str, Column]:
    name = F.col("event_name")
    text = content()
    search_op = is_search_operation()
    banner_hit = is_banner_hit()
    return {
        "event_name": name,
        "platform": F.col("platform"),
        "day": local_date("event_timestamp", tz),
        "dated": F.col("event_date").isNotNull(),
        "category": F.when(name.isin(list(HOME_CLICKS)), home_click_category(name, text)),
        "source": F.when(search_op, search_source(text)),
        "topic": F.when(banner_hit, extract_topic(text)),
        "store": F.when(banner_hit, banner_store(text)),
        "amount": F.when(name == F.lit(PURCHASE), purchase_amount()),
    }


SUMMARY_KEYS = (
    "event_name",
    "platform",
    "day",
    "dated",
    "category",
    "source",
    "topic",
    "store",
)


def event_facts(
    events: DataFrame,
    tz: str,
    keys: tuple[str, ...] = SUMMARY_KEYS,
    amount: bool = True,
    day_for: tuple[str, ...] | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Per event: the fields the reports group by, derived once, and the amount.

    Only ``keys`` (and ``amount`` when asked for) are derived, so a job reads
    just the columns and parameter slots its fields need. Labels and amounts
    are only computed for the event names that carry them; for other rows
    they are NULL. With ``day_for`` only those event names keep their day,
    so rows nobody reads per day are not split by day.
    ``keep`` names columns of ``events`` that are passed on.
    """
    unknown = [k for k in keys if k not in SUMMARY_KEYS]
    if unknown:
        raise ValueError(f"unknown summary keys {unknown}")
    columns = _fact_columns(tz)
    if day_for is not None:
        columns["day"] = F.when(F.col("event_name").isin(list(day_for)), columns["day"])
    wanted = list(dict.fromkeys(("event_name",) + tuple(keys))) + (["amount"] if amount else [])
    return events.select(*keep, *[columns[k].alias(k) for k in wanted])


def event_summary(
    events: DataFrame,
    tz: str,
    keys: tuple[str, ...] = SUMMARY_KEYS,
    amount: bool = True,
    day_for: tuple[str, ...] | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Counts and revenue per day, event name, platform and label, and per ``keep`` column.

    This is the one aggregate every report but first launches is read from;
    a report needs only some of the ``keys`` and a stand-alone job groups by
    just those. Its size is set by days x names x platforms x labels,
    independent of the number of events, and the partial aggregate combines
    each task's rows before the shuffle. ``rows`` counts events (repeated
    rows count) and ``amount`` sums the purchase amounts exactly (NULL when none).
    """
    facts = event_facts(events, tz, keys, amount, day_for, keep)
    group = [c for c in facts.columns if c != "amount"]
    measures = [F.count(F.lit(1)).alias("rows")]
    if amount:
        measures.append(exact_sum(F.col("amount")).alias("amount"))
    return facts.groupBy(*group).agg(*measures)
