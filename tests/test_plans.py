"""Loads, refresh policy, export and the current-incidents table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from civicflow import jobs
from civicflow.operators.conform import conform_incidents
from civicflow.operators.incidents import current_incidents
from civicflow.plans import upsert
from civicflow.plans.export import incidents_partitioned_export, read_export
from tests import builders as b
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_partitioned_export_round_trip(spark, small, scratch):
    inc = jobs.conform_incidents(spark, small)
    counts = incidents_partitioned_export(spark, inc, scratch).collect()
    assert sum(r["row_count"] for r in counts) == inc.count()
    back = read_export(spark, inc.schema, scratch).select(*inc.columns)
    assert_same_rows(back.toPandas(), inc.toPandas(), "export")
    incidents_partitioned_export(spark, inc, scratch)
    assert read_export(spark, inc.schema, scratch).count() == inc.count()


def test_upsert_grouping_and_replay_do_not_matter(spark, scratch):
    raw = b.shootings(spark, [
        {"id": 1, "race": "W", "loaded_at": b.WEEK1}, {"id": 2, "race": "B", "loaded_at": b.WEEK1},
        {"id": 1, "race": "H", "loaded_at": b.WEEK2}, {"id": 3, "race": None, "loaded_at": b.WEEK2},
        {"id": 3, "race": None, "loaded_at": b.WEEK2}, {"id": 1, "race": "A", "loaded_at": b.WEEK3},
        {"id": 2, "state": None, "loaded_at": b.WEEK3, "date": "2020-02-30"},
    ])
    expected = current_incidents(raw).withColumn("date", F.col("date").try_cast("date")).toPandas()
    whole = upsert.apply_deliveries(spark, raw, f"{scratch}/a").toPandas()
    weekly = upsert.apply_deliveries(spark, raw, f"{scratch}/b", weeks_per_step=1).toPandas()
    cols = list(whole.columns)
    assert_same_rows(weekly[cols], whole, "weekly vs whole")
    assert sorted(whole["race"].fillna("-")) == ["-", "-", "A"]
    # replaying an old delivery into a finished table changes nothing
    upsert.merge_changes(spark, raw.filter(F.col("loaded_at") == b.WEEK1).withColumn("date", F.lit(None).cast("date")), f"{scratch}/b")
    assert_same_rows(upsert.read_current_table(spark, f"{scratch}/b").toPandas()[cols], whole, "replay")
    counts = {r["state"]: r["incidents"] for r in upsert.state_counts(spark, f"{scratch}/b").collect()}
    assert counts == {"AA": 2, None: 1}
    assert len(expected) == 3


def test_only_rows_of_repeated_ids_are_exchanged(spark, scratch, monkeypatch):
    monkeypatch.setattr(upsert, "FEW_BYTES", 0)
    monkeypatch.setattr(upsert, "COMPACT_SHARE", 100)
    ids = list(range(300, 0, -1))
    first = [*({"id": i, "loaded_at": b.WEEK1, "race": "W"} for i in ids), {"id": 7, "loaded_at": b.WEEK2, "race": "B"}]
    upsert.merge_changes(spark, b.shootings(spark, first).coalesce(1), scratch)
    stored = [r["id"] for r in upsert.read_current_table(spark, scratch).collect()]
    assert [i for i in stored if i != 7] == [i for i in ids if i != 7]  # in delivered order, so never exchanged
    later = [{"id": i, "loaded_at": t, "race": "A"} for i, t in ((7, b.WEEK1), (8, b.WEEK2), (301, b.WEEK2), (301, b.WEEK2))]
    upsert.merge_changes(spark, b.shootings(spark, later), scratch)
    want = [(i, {7: "B", 8: "A", 301: "A"}.get(i, "W")) for i in range(1, 302)]
    for _ in range(2):
        assert sorted((r["id"], r["race"]) for r in upsert.read_current_table(spark, scratch).collect()) == want
        upsert.compact(spark, scratch)


def test_upsert_resumes_after_recorded_progress(spark, scratch):
    raw = b.shootings(spark, [{"id": 1, "race": "W", "loaded_at": b.WEEK1}, {"id": 1, "race": "B", "loaded_at": b.WEEK2}])
    upsert.apply_deliveries(spark, raw.filter(F.col("loaded_at") == b.WEEK1), scratch)
    assert upsert.last_applied(spark, scratch) == b.WEEK1
    out = upsert.apply_deliveries(spark, raw, scratch).collect()
    assert [(r["id"], r["race"]) for r in out] == [(1, "B")]
    assert upsert.last_applied(spark, scratch) == b.WEEK2


def test_stopped_merge_changes_nothing_and_small_merges_keep_files(spark, scratch, monkeypatch):
    raw = b.shootings(spark, [{"id": i, "race": "W", "loaded_at": b.WEEK1} for i in range(5)] + [{"id": 1, "race": "B", "loaded_at": b.WEEK2}])
    upsert.apply_deliveries(spark, raw.filter(F.col("loaded_at") == b.WEEK1), scratch)
    files = lambda: {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(f"{scratch}/sets") for f in fs}
    before = files()

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(upsert, "publish_manifest", stop)
        with pytest.raises(KeyboardInterrupt):
            upsert.apply_deliveries(spark, raw, scratch)
    assert {r["race"] for r in upsert.read_current_table(spark, scratch).collect()} == {"W"}
    upsert.apply_deliveries(spark, raw, scratch)
    assert before.items() <= files().items()
    expected = {0: "W", 1: "B", 2: "W", 3: "W", 4: "W"}
    assert {r["id"]: r["race"] for r in upsert.read_current_table(spark, scratch).collect()} == expected
    upsert.compact(spark, scratch)
    assert {r["id"]: r["race"] for r in upsert.read_current_table(spark, scratch).collect()} == expected
    assert upsert.last_applied(spark, scratch) == b.WEEK2
