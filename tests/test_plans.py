"""Physical plans: shards pruned at the scan, columns pruned, no Python in the plan."""

import pytest

from eventide.plans import jobs, reports
from eventide.plans.events import event_summary

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")

ROW_JOBS = [
    "session_start_times", "home_click_contents", "sessions_by_platform", "search_operations",
    "shopping_events", "purchase_amount_candidates", "sessions_and_purchases",
    "banner_click_contents", "scan_shards", "project_events", "filter_events", "event_param",
    "filter_param_like", "explode_params", "drop_incomplete", "exclude_values", "local_date",
    "classify_home_click", "classify_search_source", "classify_store", "extract_topic",
    "label_events", "classify_by_rules", "purchase_amounts", "daily_count", "first_per_key",
    "count_pivot", "count_by_keys", "daily_sum", "row_totals", "column_totals", "value_extent",
    "conversion_rate", "repeated_param_keys", "shard_date_mismatch", "duplicate_events",
    "align_series", "join_daily_revenue", "rate_per_baseline", "residual_count",
    "percent_of_baseline", "select_slice", "share_within_group", "append_labelled_row",
    "top_k", "trim_leading_days", "format_metrics", "date_labels", "daily_kpis",
    "purchase_currencies", "top_devices", "daily_platform_sessions", "event_lateness",
    "top_search_terms", "conversion_by_platform",
]


@pytest.fixture(autouse=True)
def full_scan_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


# Jobs whose result reads a checkpointed summary instead of scanning per branch.
CHECKPOINTED = {"rate_per_baseline", "residual_count", "percent_of_baseline", "share_within_group", "append_labelled_row"}


def plan_text(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ROW_JOBS)
def test_plans_prune_shards_and_stay_in_the_jvm(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert not any(op in text for op in PYTHON_OPERATORS)
    if name in CHECKPOINTED:
        assert "ExistingRDD" in text and "FileScan" not in text
        return
    assert "GreaterThanOrEqual(shard_date,2026-03-15)" in text
    assert "LessThanOrEqual(shard_date,2026-04-14)" in text


def test_daily_purchases_reads_only_the_amount_slots(spark, sf001):
    summary = event_summary(jobs._named(spark, sf001, None, None, "ecommerce_purchase", "session_start"), "UTC", ("day",))
    text = plan_text(reports.daily_purchases(summary))
    scan = text[text.index("FileScan parquet"):]
    read = scan[scan.index("ReadSchema: ") :].split("\n")[0]
    assert "platform" not in read and "user_pseudo_id" not in read and "string_value" not in read
    assert "In(event_name, [ecommerce_purchase,session_start])" in scan


def test_top_banners_is_a_top_k_not_a_sort(spark, sf001):
    summary = event_summary(jobs._named(spark, sf001, None, None, "mt_home_banner_click"), "UTC", ("topic", "store"))
    text = plan_text(reports.top_banners(summary))
    assert "TakeOrderedAndProject" in text
