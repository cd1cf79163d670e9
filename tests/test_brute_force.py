"""Column functions against plain-Python versions on generated input."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.functions import amounts, rules, text

TEXT = st.text(alphabet=st.sampled_from(list("ab@{} x幣券😀\tＦ")), max_size=12)
SETTINGS = settings(max_examples=25, deadline=None)


def python_topic(content):
    if content is None:
        return None
    p = content.find("@{") + 1
    size = max(len(content) - p - 2, 0)
    return content[p + 1 : p + 1 + size]


def python_first_nonzero(values):
    for v in values:
        if v is not None and not (isinstance(v, float) and math.isnan(v)) and v != 0:
            return float(v)
    return None


def python_rules(rule_list, content, event):
    if content is None:
        return None
    for r in sorted(rule_list, key=lambda r: (r.priority, r.rule_id)):
        if r.event_name is not None and r.event_name != event:
            continue
        if r.match_text is not None and r.match_text not in content:
            continue
        return r.label
    return None


@SETTINGS
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=200))
def test_extract_topic(spark, contents):
    frame = spark.createDataFrame([(c,) for c in contents], "c string")
    got = [r[0] for r in frame.select(text.extract_topic(F.col("c"))).collect()]
    assert got == [python_topic(c) for c in contents]


NUMBER = st.one_of(st.none(), st.just(0.0), st.just(float("nan")), st.floats(-1e6, 1e6, allow_nan=False))
INTEGER = st.one_of(st.none(), st.just(0), st.integers(-10**9, 10**9))


@SETTINGS
@given(st.lists(st.tuples(NUMBER, INTEGER, NUMBER, INTEGER), min_size=1, max_size=200))
def test_first_nonzero(spark, rows):
    frame = spark.createDataFrame(rows, "a double, b long, c double, d long")
    got = [r[0] for r in frame.select(amounts.first_nonzero(*[F.col(c) for c in "abcd"])).collect()]
    assert got == [python_first_nonzero(r) for r in rows]


EVENTS = st.sampled_from(["mt_home_banner_click", "mt_home_promo_click", "mt_home_product_click", "other"])
WORDS = st.lists(st.sampled_from(["f幣", "折價券", "生活提案", "喜好", "好康", "x", "Banner@{"]), max_size=4)


@SETTINGS
@given(st.lists(st.tuples(EVENTS, st.one_of(st.none(), WORDS.map(" ".join))), min_size=1, max_size=200))
def test_home_click_rules(spark, rows):
    frame = spark.createDataFrame(rows, "e string, c string")
    got = [r[0] for r in frame.select(rules.home_click_category(F.col("e"), F.col("c"))).collect()]
    assert got == [python_rules(rules.HOME_CLICK_RULES, c, e) for e, c in rows]


PAIR = st.tuples(st.sampled_from(["a", "b", "é", "😀", "ab", ""]), st.sampled_from(["SOGO", "Others"]), st.integers(0, 5))


@settings(max_examples=10, deadline=None)
@given(st.lists(PAIR, max_size=60, unique_by=lambda p: (p[0], p[1])), st.integers(1, 9))
def test_number_rows_against_a_python_sort(spark, pairs, partitions):
    from eventide.operators.ordering import number_rows

    frame = spark.createDataFrame(pairs, "topic string, store string, clicks long")
    order = [F.col("clicks").desc(), F.col("topic").asc(), F.col("store").asc()]
    got = sorted(tuple(r) for r in number_rows(frame, order, "place", partitions).collect())
    ranked = sorted(pairs, key=lambda p: (-p[2], p[0].encode(), p[1].encode()))
    expected = sorted((t, s, c, i + 1) for i, (t, s, c) in enumerate(ranked))
    assert got == expected


TERM_CHARS = st.sampled_from(list("ａＺ０９！～　 \t\nab好康😀é") + ["\r"])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=TERM_CHARS, max_size=15)), min_size=1, max_size=100))
def test_normalize_term_matches_nfkc_on_full_width_forms(spark, terms):
    import unicodedata

    def python_normalize(term):
        if term is None:
            return None
        mapped = "".join(
            unicodedata.normalize("NFKC", ch) if ch in text.FULL_WIDTH else ch for ch in term
        )
        return mapped.strip(" \t\n\r")

    frame = spark.createDataFrame([(t,) for t in terms], "t string")
    got = [r[0] for r in frame.select(text.normalize_term(F.col("t"))).collect()]
    assert got == [python_normalize(t) for t in terms]
