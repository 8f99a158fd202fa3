"""The log of micro-batches: bounded reads, and nothing lost or doubled by a stop at any point."""

from __future__ import annotations

import os

from rinkstats.streaming import batch_log


def _keep_latest(spark, found):
    rows = batch_log.read_part(spark, found, "rows", "key long, value long")
    return {"rows": rows.groupBy("key").agg({"value": "max", "batch": "max"}).toDF("key", "value", "batch")}


def _add(spark, log, batch, every=4):
    """Batch n sets key n % 3 and a key of its own to n."""
    rows = spark.createDataFrame([(batch % 3, batch), (100 + batch, batch)], "key long, value long").coalesce(1)
    batch_log.add_batch(spark, log, batch, {"rows": rows}, lambda found: _keep_latest(spark, found), every)


def _state(spark, log, before=None):
    rows = _keep_latest(spark, batch_log.entries(spark, log, before))["rows"]
    return {r.key: r.value for r in rows.collect()}


def _expected(batches):
    return {n % 3: n for n in range(batches)} | {100 + n: n for n in range(batches)}


def test_folders_read_stay_bounded_as_the_log_grows(spark, scratch):
    assert _state(spark, scratch) == {}
    for batch in range(30):
        _add(spark, scratch, batch)
        assert len(batch_log.entries(spark, scratch)) <= 5
    assert _state(spark, scratch) == _expected(30)
    assert _state(spark, scratch, before=29) == _expected(29)


def test_a_merge_broken_off_leaves_the_earlier_folders_in_use(spark, scratch):
    for batch in range(4):
        _add(spark, scratch, batch)
    # A merge that stopped after writing its rows, before its mark.
    spark.createDataFrame([(7, 7, 7)], "key long, value long, batch long").write.parquet(
        f"{scratch}/from=4/merged/attempt-0/rows")
    assert _state(spark, scratch) == _expected(4)
    _add(spark, scratch, 4)
    assert _state(spark, scratch) == _expected(5)


def test_a_replayed_batch_counts_once(spark, scratch):
    for batch in (0, 1, 1, 2, 3, 4, 4, 5):
        _add(spark, scratch, batch)
    found = batch_log.entries(spark, scratch)
    assert len(found) == 3  # the merge of batches 0 to 3, then 4 and 5
    assert batch_log.read_part(spark, found, "rows", "key long, value long").where("key = 104").count() == 1
    assert _state(spark, scratch) == _expected(6)


def test_a_batch_broken_off_is_not_read(spark, scratch):
    _add(spark, scratch, 0)
    os.makedirs(f"{scratch}/from=0/batch=1/attempt-0/rows")
    assert _state(spark, scratch) == _expected(1)


def test_merging_more_often_after_a_restart_keeps_every_batch(spark, scratch):
    for batch in range(7):
        _add(spark, scratch, batch, every=50)
    for batch in range(6, 10):  # batch 6 is done again
        _add(spark, scratch, batch, every=2)
    assert _state(spark, scratch) == _expected(10)
