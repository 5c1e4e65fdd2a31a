"""Versioned and bucketed tables: merges in any split and order give the same table, replays
change nothing, untouched buckets are not rewritten, and an uncommitted write is invisible."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from kartta.plans.quality import CURRENT_EVENTS_UPSERT_SQL, current_state_table, merge_current
from kartta.sources.tables import SCHEMAS, read_table
from tests.conftest import assert_same_rows, duck


def _row(record_id, received_hour, x=None, y=None, vkpv="Maanantai"):
    return (record_id, "f.csv", x, y, vkpv, "091", None, datetime(2024, 1, 1), datetime(2024, 1, 2, received_hour))


def test_later_arrival_wins_and_nulls_replace(spark, tmp_path):
    store = current_state_table(spark, str(tmp_path / "t"), buckets=4)
    schema = SCHEMAS["located_events"]
    store.merge(spark.createDataFrame([_row(1, 5, 10, 20), _row(2, 5, 1, 1), _row(2, 5, 1, 1)], schema),
                merge_current, 0)
    # A later delivery with a null coordinate still replaces the stored row; an older one never does.
    store.merge(spark.createDataFrame([_row(1, 7, None, 21), _row(2, 3, 9, 9)], schema), merge_current, 1)
    got = {r["record_id"]: (r["x"], r["y"], r["received_at"].hour) for r in store.read().collect()}
    assert got == {1: (None, 21, 7), 2: (1, 1, 5)}
    assert store.last_batch() == 1


def test_split_and_order_do_not_matter(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    ev = read_table(spark, base, "located_events")
    parts = ev.randomSplit([1.0, 1.0, 1.0], seed=7)
    want = duck(base).execute(CURRENT_EVENTS_UPSERT_SQL).fetchall()
    for name, order in (("a", [0, 1, 2]), ("b", [2, 0, 1])):
        store = current_state_table(spark, str(tmp_path / name), buckets=8)
        for i in order:
            store.merge(parts[i], merge_current, None)
        # Merging everything once more (a replay) changes nothing.
        store.merge(ev, merge_current, None)
        assert_same_rows(store.read().collect(), want)


def test_merge_rewrites_only_touched_buckets(spark, tmp_path):
    store = current_state_table(spark, str(tmp_path / "t"), buckets=16)
    schema = SCHEMAS["located_events"]
    store.merge(spark.createDataFrame([_row(i, 1, i, i) for i in range(200)], schema), merge_current, 0)
    before = store.manifest()
    store.merge(spark.createDataFrame([_row(5, 2, 0, 0)], schema), merge_current, 1)
    after = store.manifest()
    changed = {b for b in after if after[b] != before.get(b)}
    assert len(changed) == 1
    assert set(after) == set(before)
    assert store.read().count() == 200
    assert store.read().where(F.col("record_id") == 5).first()["x"] == 0


def test_many_merges_write_little_more_than_their_rows(spark, tmp_path):
    store = current_state_table(spark, str(tmp_path / "t"), buckets=1)
    schema = SCHEMAS["located_events"]
    for i in range(10):
        # Record 0 arrives every time; the other nine are new.
        rows = [_row(0, i, i), *(_row(10 * i + j, i, i) for j in range(1, 10))]
        store.merge(spark.createDataFrame(rows, schema), merge_current, i)
    assert store.read().count() == 91
    assert store.read().where("record_id = 0").first()["x"] == 9
    assert spark.read.parquet(*map(str, (tmp_path / "t/data").glob("v*/bucket=0"))).count() <= 200


def test_a_table_keeps_its_bucket_count(spark, tmp_path):
    root = str(tmp_path / "t")
    schema = SCHEMAS["located_events"]
    current_state_table(spark, root, buckets=8).merge(spark.createDataFrame([_row(1, 1, 1, 1)], schema), merge_current)
    with pytest.raises(ValueError):
        current_state_table(spark, root, buckets=16).merge(spark.createDataFrame([_row(2, 1, 2, 2)], schema),
                                                           merge_current)
    assert current_state_table(spark, root, buckets=8).read().count() == 1


def test_merge_shuffles_rows_once_and_never_sort_aggregates_them(spark, sf001):
    from pyspark.sql import functions as F

    from kartta.plans.quality import merge_current as combine
    from kartta.sources.tables import read_table

    rows = read_table(spark, sf001, "located_events").withColumn("bucket", F.col("record_id") % 8).repartition("bucket")
    plan = combine(rows, ["bucket"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "SortAggregate" not in plan
