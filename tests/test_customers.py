"""Related items, buyers' scores and late revenue, by brute force and on worked-out rows."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from eventide.operators.ordering import count_lower
from eventide.operators.related import related_items
from eventide.plans import jobs
from eventide.schema import EXPORT_SCHEMA, RECEIPTS_SCHEMA
from tests.fixtures import event, micros, param


@pytest.mark.parametrize("at_once", [2, 1000])
def test_related_items_agree_with_brute_force(spark, at_once):
    """One user viewed every item, others a few of them, some twice."""
    rng = random.Random(at_once)
    items = [f"i{n}" for n in range(25)] + ["É", "Z", "single"]
    views = [("all", item) for item in items[:-1]] + [(f"u{rng.randint(0, 9)}", rng.choice(items[:-1])) for _ in range(90)]
    views += [("one", "single"), (None, "i1"), ("all", None)]
    by_user = defaultdict(set)
    for user, item in views:
        if user and item:
            by_user[user].add(item)
    shared = Counter((a, b) for own in by_user.values() for a in own for b in own if a != b)
    want = []
    for item in {a for a, _ in shared}:
        best = sorted((-n, b) for (a, b), n in shared.items() if a == item)[:4]
        want += [(item, place, b, -n) for place, (n, b) in enumerate(best, 1)]
    got = related_items(spark.createDataFrame(views, "user string, item string"), 4, at_once)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_equal_values_have_equally_many_lower_ones(spark):
    values = [random.Random(3).randint(0, 40) for _ in range(500)] + [7] * 200
    got = count_lower(spark.createDataFrame([(v,) for v in values], "v long").repartition(6), "v", "lower").collect()
    assert sorted(map(tuple, got)) == sorted((v, sum(x < v for x in values)) for v in values)


def test_a_purchase_arrives_with_the_first_receipt_of_its_batch(spark, tmp_path):
    def bought(batch, amount):
        row = event(2, 2, 5, "ecommerce_purchase", "IOS", "u", [param("value", double=amount)])
        return (*row, None, batch, None, None, None, None)

    shard = dt.date(2020, 6, 2)
    spark.createDataFrame([bought(1, 1.0), bought(1, 2.0), bought(2, 4.0), bought(3, 8.0), bought(4, 16.0)], EXPORT_SCHEMA).write.parquet(
        f"{tmp_path}/app_events.parquet"
    )
    receipts = [(1, shard, micros(2, 6)), (1, shard, micros(9, 6)), (2, shard, micros(3, 0)), (2, shard, None), (3, shard, None), (3, dt.date(2020, 6, 3), micros(2, 6))]
    spark.createDataFrame(receipts, RECEIPTS_SCHEMA).write.parquet(f"{tmp_path}/upload_receipts.parquet")
    got = jobs.revenue_settling(spark, str(tmp_path), shard, shard, hours=(0, 1)).collect()
    assert sorted(map(tuple, got)) == [(shard, 0, 2, 3.0, 5, 31.0), (shard, 1, 3, 7.0, 5, 31.0)]
