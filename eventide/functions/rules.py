"""Ordered substring rules that label rows, first match wins.

A rule applies when its event name is unset or equals the row's event name
and its match text is unset or a case-sensitive substring of the text. Within
a rule set the applying rule with the smallest priority, then the smallest
rule id, gives the label. The whole rule list folds into one ``CASE WHEN``
expression, so labelling is a column expression and needs no join or UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """One labelling rule: which event it applies to, the text it needs, the label it gives."""

    rule_set: str
    event_name: str | None
    match_text: str | None
    label: str | None
    priority: int
    rule_id: int


def _rules(rule_set: str, first_id: int, rows: Sequence[tuple]) -> tuple[Rule, ...]:
    return tuple(
        Rule(rule_set, event, text, label, 10 * (i + 1), first_id + i)
        for i, (event, text, label) in enumerate(rows)
    )


# Marketing categories of home-screen clicks: (event name, substring, category).
# The substrings are the app's own tile texts and must stay exactly as written.
HOME_CLICK_RULES = _rules(
    "home_click",
    1001,
    [
        ("mt_home_banner_click", "f幣", "coin"),
        ("mt_home_banner_click", "折價券", "coupon"),
        ("mt_home_banner_click", "生活提案", "lifestyle"),
        ("mt_home_banner_click", None, "ad_banner"),
        ("mt_home_promo_click", "喜好", "tag"),
        ("mt_home_promo_click", None, "deal"),
        ("mt_home_product_click", "好康", "deal"),
        ("mt_home_product_click", None, "product"),
        (None, None, ""),
    ],
)

# How a search was entered, from the text of a search interface operation.
SEARCH_SOURCE_RULES = _rules(
    "search_source",
    1010,
    [
        (None, "history", "history"),
        (None, "popular", "popular"),
        (None, "ATT", "voice"),
        (None, None, "unknown"),
    ],
)

# Store named by a banner text. Substrings match anywhere, inside words too.
STORE_RULES = _rules(
    "store",
    1014,
    [
        (None, "city", "city'super"),
        (None, "friDay", "friDay"),
        (None, "全站商品", "friDay"),
        (None, "SOGO", "SOGO"),
        (None, "遠東百貨", "遠東百貨"),
        (None, "愛買線上購物", "愛買"),
        (None, None, "Others"),
    ],
)

# Display labels of shopping event names, by substring of the name.
EVENT_LABEL_RULES = _rules(
    "event_label",
    1021,
    [
        (None, "add_to_cart", "Add to cart"),
        (None, "checkout_progress", "Checkout step 2"),
        (None, "ecommerce_purchase", "Purchase"),
        (None, "search", "Search"),
        (None, "view_item", "View item"),
        (None, None, None),
    ],
)

DEFAULT_RULES = HOME_CLICK_RULES + SEARCH_SOURCE_RULES + STORE_RULES + EVENT_LABEL_RULES

def classify_by_rules(
    rules: Iterable[Rule], text: Column, event_name: Column | None = None
) -> Column:
    """Label from the first applying rule, NULL when none applies.

    ``text`` is the string the match texts are searched in; ``event_name`` is
    compared with the rules' event names (rules naming an event never apply
    when it is not given).
    """
    ordered = sorted(rules, key=lambda r: (r.priority, r.rule_id))
    expression = None
    for rule in ordered:
        condition = F.lit(True)
        if rule.event_name is not None:
            if event_name is None:
                continue
            condition = condition & (event_name == F.lit(rule.event_name))
        if rule.match_text is not None:
            condition = condition & text.contains(rule.match_text)
        condition = F.coalesce(condition, F.lit(False))
        label = F.lit(rule.label).cast("string")
        expression = (
            F.when(condition, label) if expression is None else expression.when(condition, label)
        )
        if rule.event_name is None and rule.match_text is None:
            break
    if expression is None:
        return F.lit(None).cast("string")
    return expression.otherwise(F.lit(None).cast("string"))


def ordered_rules(label_rules: DataFrame, rule_set: str) -> DataFrame:
    """One row with column ``rules``: a rule set's rules as an array in the order they are tried.

    Cross-joined to the rows to label, it keeps the rules on the executors, however many they are.
    """
    rule = F.struct("priority", "rule_id", "event_name", "match_text", "label")
    return label_rules.where(F.col("rule_set") == F.lit(rule_set)).agg(F.sort_array(F.collect_list(rule)).alias("rules"))


def first_label(rules: Column, text: Column, event_name: Column) -> Column:
    """Label from the first applying rule of an array made by :func:`ordered_rules`, NULL when none applies."""

    def applies(rule: Column) -> Column:
        event = rule["event_name"].isNull() | (rule["event_name"] == event_name)
        return F.coalesce(event & (rule["match_text"].isNull() | F.contains(text, rule["match_text"])), F.lit(False))

    return F.get(F.filter(rules, applies), F.lit(0))["label"]


def _labelled(rules: Iterable[Rule], text: Column, event_name: Column | None = None) -> Column:
    return F.when(text.isNotNull(), classify_by_rules(rules, text, event_name))


def home_click_category(event_name: Column, content: Column) -> Column:
    """Marketing category of a home click; NULL when the content is NULL."""
    return _labelled(HOME_CLICK_RULES, content, event_name)


def search_source(content: Column) -> Column:
    """How a search was entered; NULL when the content is NULL."""
    return _labelled(SEARCH_SOURCE_RULES, content)


def banner_store(content: Column) -> Column:
    """Store a banner text names; NULL when the content is NULL."""
    return _labelled(STORE_RULES, content)


def event_label(event_name: Column) -> Column:
    """Display label of an event name; NULL when no rule matches."""
    return classify_by_rules(EVENT_LABEL_RULES, event_name)
