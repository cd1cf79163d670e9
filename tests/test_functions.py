"""Edge cases of the column functions."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions import amounts, dates, formatting, params, rules, text
from tests.fixtures import event, events_frame, param


def one(spark, column, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(column).collect()]


def test_local_date_at_midnight_in_taipei_whatever_the_session_zone(spark):
    rows = [(1591459199999999,), (1591459200000000,)]
    for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = one(spark, dates.local_date("t", "Asia/Taipei"), rows, "t long")
        assert [str(d) for d in got] == ["2020-06-06", "2020-06-07"]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")


def test_local_date_in_utc_before_1970_and_far_ahead(spark):
    rows = [(-1,), (0,), (2_000_000_000_000_000,)]
    got = one(spark, dates.local_date("t"), rows, "t long")
    assert [str(d) for d in got] == ["1969-12-31", "1970-01-01", "2033-05-18"]


def test_day_labels(spark):
    import datetime as dt

    frame = spark.createDataFrame([(dt.date(2026, 3, 5),)], "d date")
    row = frame.select(dates.date_key("d"), dates.day_label("d"), dates.range_label(dt.date(2026, 3, 15), dt.date(2026, 4, 14))).first()
    assert tuple(row) == ("20260305", "3/5", "2026/03/15~2026/04/14")


@pytest.mark.parametrize(
    "content, topic",
    [
        ("Banner@{", ""),
        ("Banner@{abc", "ab"),
        ("a@{b@{c}", "b@{c"),
        ("Banner@plain", "anner@plai"),
        ("x Banner@{ 😀 topic }", " 😀 topic "),
        ("", ""),
        (None, None),
    ],
)
def test_extract_topic(spark, content, topic):
    assert one(spark, text.extract_topic(F.col("c")), [(content,)], "c string") == [topic]


def test_first_nonzero_skips_nan_and_zero_and_keeps_negatives(spark):
    schema = "a double, b long, c double, d long"
    rows = [(float("nan"), None, None, 7), (0.0, 0, -3.5, 9), (None, None, None, None), (2.5, 4, None, None)]
    got = one(spark, amounts.first_nonzero(F.col("a"), F.col("b"), F.col("c"), F.col("d")), rows, schema)
    assert got == [7.0, -3.5, None, 2.5]


def test_purchase_amount_ignores_text_and_uses_first_entry_per_key(spark):
    rows = [
        event(1, 1, 1, "ecommerce_purchase", "IOS", "u", [param("value", string="120"), param("price", integer=30)]),
        event(1, 1, 2, "ecommerce_purchase", "IOS", "u", [param("value", double=5.0), param("value", double=9.0)]),
        event(1, 1, 3, "ecommerce_purchase", "IOS", "u", None),
    ]
    got = [r[0] for r in events_frame(spark, rows).select(amounts.purchase_amount()).collect()]
    assert got == [30.0, 5.0, None]


def test_event_param_reads_the_first_entry_and_handles_missing_lists(spark):
    rows = [
        event(1, 1, 1, "x", "IOS", "u", [param("content", "first"), param("content", "second")]),
        event(1, 1, 2, "x", "IOS", "u", []),
        event(1, 1, 3, "x", "IOS", "u", None),
        event(1, 1, 4, "x", "IOS", "u", [param(None, "no key"), param("content", None)]),
    ]
    got = [r[0] for r in events_frame(spark, rows).select(params.event_param("content")).collect()]
    assert got == ["first", None, None, None]


def test_strict_event_param_fails_the_job_on_a_repeated_key(spark):
    rows = [event(1, 1, 1, "x", "IOS", "u", [param("content", "a"), param("content", "b")])]
    frame = events_frame(spark, rows).where(params.has_single_param("content", F.lit(True)))
    with pytest.raises(Exception, match="repeated"):
        frame.collect()
    ok = events_frame(spark, [event(1, 1, 1, "x", "IOS", "u", [param("content", "a")])])
    assert ok.where(params.has_single_param("content", F.lit(True))).select(params.event_param("content")).first()[0] == "a"


def test_has_param_like_is_case_sensitive_and_underscore_is_any_character(spark):
    texts = ["search_use popular", "search-use other", "Search_use popular", "scroll", None]
    rows = [event(1, 1, 1, "UIOperation", "IOS", "u", [param("content", t)]) for t in texts]
    rows.append(event(1, 1, 2, "UIOperation", "IOS", "u", None))
    got = [r[0] for r in events_frame(spark, rows).select(params.has_param_like("content", "%search_use%")).collect()]
    assert got == [True, True, False, False, False, False]


@pytest.mark.parametrize("value, expected", [(0.125, 0.12), (0.575, 0.57), (1.015, 1.01), (2.675, 2.68), (-0.125, -0.12)])
def test_round_half_even_of_the_scaled_double(spark, value, expected):
    got = one(spark, formatting.round_half_even(F.col("x"), 2), [(value,)], "x double")[0]
    assert got == expected


def test_percent_text_rounds_from_the_exact_double(spark):
    rows = [(0.5714285714285714,), (0.12345,), (12.3456,), (None,)]
    got = one(spark, formatting.percent_text(F.col("x")), rows, "x double")
    assert got == ["57.14%", "%.2f%%" % (0.12345 * 100), "1234.56%", None]


def test_classification_rules_first_match_wins_and_match_code_points(spark):
    schema = "event string, content string"
    rows = [
        ("mt_home_banner_click", "折價券 f幣"), ("mt_home_banner_click", "ｆ幣"), ("mt_home_promo_click", "我的喜好"),
        ("mt_home_product_click", "大好康"), ("mt_home_product_click", None), ("other", "x"),
    ]
    got = one(spark, rules.home_click_category(F.col("event"), F.col("content")), rows, schema)
    assert got == ["coin", "ad_banner", "tag", "deal", None, ""]


def test_store_rule_matches_inside_words(spark):
    rows = [("electricity Banner@{x}",), ("friDay Banner@{x}",), ("全站商品 Banner@{x}",), ("plain",), (None,)]
    got = one(spark, rules.banner_store(F.col("c")), rows, "c string")
    assert got == ["city'super", "friDay", "friDay", "Others", None]


def test_search_source_rules(spark):
    rows = [("search_use History",), ("search_use history popular",), ("search_use att",), ("search_use ATT",), (None,)]
    got = one(spark, rules.search_source(F.col("c")), rows, "c string")
    assert got == ["unknown", "history", "unknown", "voice", None]


def test_rules_from_a_table_follow_priority_then_id(spark):
    schema = T.StructType([
        T.StructField("rule_id", T.LongType()), T.StructField("rule_set", T.StringType()),
        T.StructField("event_name", T.StringType()), T.StructField("match_text", T.StringType()),
        T.StructField("label", T.StringType()), T.StructField("priority", T.IntegerType()),
    ])
    table = spark.createDataFrame([
        (2, "s", None, "a", "second-id", 10), (1, "s", None, "a", "first-id", 10),
        (3, "s", "only_this", None, "event-rule", 5), (4, "s", None, None, None, 99),
        (5, "other", None, None, "elsewhere", 1),
    ], schema)
    stored = rules.ordered_rules(table, "s")
    rows = [("only_this", "zzz"), ("e", "abc"), ("e", "zzz")]
    texts = spark.createDataFrame(rows, "e string, c string").coalesce(1).crossJoin(stored)
    got = [r[0] for r in texts.select(rules.first_label(F.col("rules"), F.col("c"), F.col("e"))).collect()]
    assert got == ["event-rule", "first-id", None]


def test_event_labels_match_substrings(spark):
    rows = [("view_item_list",), ("add_to_cart",), ("search",), ("first_open",)]
    got = one(spark, rules.event_label(F.col("n")), rows, "n string")
    assert got == ["View item", "Add to cart", "Search", None]


def test_nan_to_null(spark):
    got = one(spark, amounts.nan_to_null(F.col("x")), [(float("nan"),), (1.5,), (None,)], "x double")
    assert got[0] is None and got[1] == 1.5 and got[2] is None
    assert not any(isinstance(v, float) and math.isnan(v) for v in got)
