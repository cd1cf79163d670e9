"""An export stored as one folder per shard reads the same and prunes shards by folder."""

import tempfile

from eventide.plans import jobs
from eventide.schema import EXPORT_SCHEMA


def test_shard_folders_give_the_same_reports_and_partition_filters(spark, sf001):
    folder = tempfile.mkdtemp(prefix="layout-")
    export = spark.read.schema(EXPORT_SCHEMA).parquet(f"{sf001}/app_events.parquet")
    export.repartition("shard_date").sortWithinPartitions("event_name").write.partitionBy(
        "shard_date"
    ).parquet(f"{folder}/app_events.parquet")

    for name in ("daily_purchases", "top_banners", "daily_sessions"):
        got = sorted(tuple(r) for r in getattr(jobs, name)(spark, folder).collect())
        want = sorted(tuple(r) for r in getattr(jobs, name)(spark, sf001).collect())
        assert got == want, name

    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = jobs.scan_shards(spark, folder)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PartitionFilters: [isnotnull(shard_date" in plan
    assert "shard_date#" in plan and ">= 2026-03-15" in plan
