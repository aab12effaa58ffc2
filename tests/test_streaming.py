"""Streaming jobs: restarts from the checkpoint, and results after each
trigger against plain readings of the rules."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from civicflow.operators.incidents import current_incidents
from civicflow.plans import upsert
from civicflow.streaming import incidents as si
from civicflow.streaming import unemployment as su
from tests import builders as b


def land(spark, raw, folder, deliveries_per_file=1):
    """Writes each delivery as its own file, modification times in order."""
    loads = sorted(r[0] for r in raw.select("loaded_at").distinct().collect())
    os.makedirs(folder, exist_ok=True)
    for i, start in enumerate(range(0, len(loads), deliveries_per_file)):
        part = raw.filter(F.col("loaded_at").isin(loads[start:start + deliveries_per_file]))
        out = os.path.join(folder, f"d{i:04d}")
        part.coalesce(1).write.parquet(out)
        for f in os.listdir(out):
            if f.endswith(".parquet"):
                os.rename(os.path.join(out, f), os.path.join(folder, f"d{i:04d}.parquet"))
                os.utime(os.path.join(folder, f"d{i:04d}.parquet"), (1_600_000_000 + i, 1_600_000_000 + i))


def weekly_rows(spark, n_weeks=10):
    rows, nid = [], 0
    for w in range(n_weeks):
        loaded = dt.datetime(2020, 1, 6, 6) + dt.timedelta(weeks=w)
        for k in range(3):
            nid += 1
            day = (loaded - dt.timedelta(days=3 + 9 * k)).date()
            rows.append({"id": nid, "loaded_at": loaded, "date": day.isoformat(), "state": "AA" if k else None})
        # a late arrival, a correction of an earlier id and a bad date
        rows.append({"id": 1000 + w, "loaded_at": loaded, "date": (loaded - dt.timedelta(days=70)).date().isoformat()})
        if w:
            rows.append({"id": 1, "loaded_at": loaded, "date": "2019-12-31", "race": "B"})
        rows.append({"id": 2000 + w, "loaded_at": loaded, "date": "2020-02-30"})
    return b.shootings(spark, rows)


def brute_force_weekly(rows, delay_days=28):
    """The weekly rule applied delivery by delivery in plain Python."""
    from collections import Counter

    seen, latest, counts = set(), None, Counter()
    for loaded in sorted({r["loaded_at"] for r in rows}):
        mark = latest - dt.timedelta(days=delay_days) if latest else None
        delivery = {r["id"]: r for r in rows if r["loaded_at"] == loaded}
        for i, r in delivery.items():
            if i in seen:
                continue
            try:
                day = dt.date.fromisoformat(r["date"]) if len(r["date"] or "") == 10 else None
            except ValueError:
                day = None
            if day is None:
                continue
            week = day - dt.timedelta(days=day.weekday())
            if mark is not None and week + dt.timedelta(days=7) <= mark:
                continue
            counts[(r["state"], week)] += 1
            latest = day if latest is None else max(latest, day)
        seen |= set(delivery)
    return dict(counts)


def test_weekly_counts_drop_late_rows_also_after_a_restart(spark, scratch):
    raw = weekly_rows(spark)
    landing, later = os.path.join(scratch, "landing"), os.path.join(scratch, "later")
    land(spark, raw, landing)
    os.makedirs(later)
    for file in sorted(f for f in os.listdir(landing) if f.endswith(".parquet"))[4:]:
        os.rename(os.path.join(landing, file), os.path.join(later, file))
    si.run_weekly_counts_stream(spark, landing, raw.schema, f"{scratch}/weeks", f"{scratch}/checkpoint")
    for file in os.listdir(later):
        os.rename(os.path.join(later, file), os.path.join(landing, file))
    si.run_weekly_counts_stream(spark, landing, raw.schema, f"{scratch}/weeks", f"{scratch}/checkpoint")
    got = {(r["state"], r["week_start"]): r["incidents"] for r in si.weekly_counts_result(spark, f"{scratch}/weeks").collect()}
    assert got == brute_force_weekly(raw.collect())


def test_state_counts_are_right_after_every_trigger(spark, scratch):
    raw = weekly_rows(spark, 4)
    landing = os.path.join(scratch, "landing")
    land(spark, raw, landing)
    seen, merge = [], si.merge_changes

    def merged(session, rows, table):
        merge(session, rows, table)
        seen.append({r["state"]: r["incidents"] for r in si.counts_by_state(upsert.read_counts(spark, table)).collect()})

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(si, "merge_changes", merged)
        si.incidents_stream_state_counts(spark, landing, raw.schema, f"{scratch}/table", f"{scratch}/checkpoint", 1)
    loads = sorted(r[0] for r in raw.select("loaded_at").distinct().collect())
    for load, counts in zip(loads, seen, strict=True):
        current = current_incidents(raw.filter(F.col("loaded_at") <= load))
        assert counts == {r["state"]: r["count"] for r in current.groupBy("state").count().collect()}


def test_upsert_stream_survives_restart(spark, scratch):
    raw = weekly_rows(spark, 6)
    landing = os.path.join(scratch, "landing")
    land(spark, raw, landing)
    schema = raw.schema
    files = sorted(os.listdir(landing))
    hidden = os.path.join(scratch, "later")
    os.makedirs(hidden)
    for f in files[3:]:
        os.rename(os.path.join(landing, f), os.path.join(hidden, f))
    si.run_current_upsert_stream(spark, landing, schema, f"{scratch}/t", f"{scratch}/ck", 1)
    for i, f in enumerate(files[3:]):
        os.rename(os.path.join(hidden, f), os.path.join(landing, f))
        os.utime(os.path.join(landing, f), (1_700_000_000 + i, 1_700_000_000 + i))
    out = si.incidents_stream_upsert(spark, landing, schema, f"{scratch}/t", f"{scratch}/ck", 2)
    expected = current_incidents(raw)
    assert out.count() == expected.count()
    got = {r["id"]: r["race"] for r in out.collect()}
    assert got[1] == "B"
    counts = {r["state"]: r["incidents"] for r in upsert.state_counts(spark, f"{scratch}/t").collect()}
    want = {r["state"]: r["count"] for r in expected.groupBy("state").count().collect()}
    assert counts == want


def test_upsert_stream_gathers_a_backlog_once(spark, scratch, monkeypatch):
    raw = weekly_rows(spark, 5)
    raw = raw.unionByName(raw)  # every row comes twice
    landing, table = os.path.join(scratch, "landing"), f"{scratch}/table"
    land(spark, raw, landing)
    run = lambda: si.incidents_stream_upsert(spark, landing, raw.schema, table, f"{scratch}/checkpoint", 1)
    want = sorted((r["id"], r["loaded_at"], r["race"]) for r in current_incidents(raw).collect())

    with monkeypatch.context() as patch:
        patch.setattr(si, "gather_changes", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            run()
    assert len(os.listdir(f"{table}/sets")) == len(upsert.read_manifest(spark, table)[1]["sets"]) == 5
    assert sorted((r["id"], r["loaded_at"], r["race"]) for r in upsert.read_current_table(spark, table).collect()) == want
    assert sorted((r["id"], r["loaded_at"], r["race"]) for r in run().collect()) == want
    assert len(os.listdir(f"{table}/sets")) == 6
    assert len(upsert.read_manifest(spark, table)[1]["sets"]) == 1


def test_upsert_stream_without_deliveries_leaves_an_empty_table(spark, scratch):
    schema = weekly_rows(spark, 1).schema
    os.makedirs(f"{scratch}/landing")
    assert si.incidents_stream_upsert(spark, f"{scratch}/landing", schema, f"{scratch}/table", f"{scratch}/checkpoint").count() == 0


def test_unemployment_stream_replaces_state_rows(spark, scratch):
    one = '{"CountyList":[{"AreaName":"Elm County","AreaType":"04","UnEmpCount":"5","UnEmpRate":"6.45"}]}'
    two = '{"CountyList":[{"AreaName":"Oak County","AreaType":"04","UnEmpCount":"7","UnEmpRate":"2.25"}]}'
    resp = b.responses(spark, [
        {"state_code": "AA", "body": one, "fetched_at": dt.datetime(2020, 1, 1)},
        {"state_code": "BB", "body": one, "fetched_at": dt.datetime(2020, 1, 1)},
        {"state_code": "AA", "body": two, "fetched_at": dt.datetime(2020, 1, 8)},
        {"state_code": "AA", "body": "oops", "status": 500, "fetched_at": dt.datetime(2020, 1, 9)},
        {"state_code": "BB", "body": '{"CountyList":[]}', "fetched_at": dt.datetime(2020, 1, 8)},
    ])
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for i, r in enumerate(sorted(resp.collect(), key=lambda r: r["fetched_at"])):
        out = os.path.join(scratch, f"x{i}")
        spark.createDataFrame([r], resp.schema).coalesce(1).write.parquet(out)
        f = [x for x in os.listdir(out) if x.endswith(".parquet")][0]
        os.rename(os.path.join(out, f), os.path.join(landing, f"r{i}.parquet"))
        os.utime(os.path.join(landing, f"r{i}.parquet"), (1_600_000_000 + i, 1_600_000_000 + i))
    codes = b.state_codes(spark, "AA,BB")
    got = su.unemployment_stream_latest(spark, landing, codes, f"{scratch}/t", f"{scratch}/ck", 1).collect()
    assert [(r["state_id"], r["county"], r["unemployment_count"], r["unemployment_rate"]) for r in got] == [
        ("AA", "Oak", 7, 2.3)]


def test_weekly_counts_checkpoint_only_what_a_trigger_changed(spark, scratch):
    raw = weekly_rows(spark, 4)
    landing = os.path.join(scratch, "landing")
    land(spark, raw, landing)
    si.run_weekly_counts_stream(spark, landing, raw.schema, f"{scratch}/weeks", f"{scratch}/checkpoint", state_partitions=2)
    got = {(r["state"], r["week_start"]): r["incidents"] for r in si.weekly_counts_result(spark, f"{scratch}/weeks").collect()}
    assert got == brute_force_weekly(raw.collect())
    kept = [f for _, _, files in os.walk(f"{scratch}/checkpoint/state") for f in files]
    assert any(f.endswith(".changelog") for f in kept)


def test_later_merges_keep_rows_as_delivered(spark, scratch):
    first, second, third = (dt.datetime(2020, 1, day) for day in (6, 13, 20))
    table = f"{scratch}/table"
    # The first set is the larger one, so the second isn't gathered with it.
    upsert.merge_changes(spark, b.shootings(spark, [{"id": i, "loaded_at": first, "state": "AA", "name": hashlib.sha256(str(i).encode()).hexdigest()} for i in range(4000)]), table)
    upsert.start_counting(spark, table)
    upsert.merge_changes(spark, b.shootings(spark, [{"id": 1, "loaded_at": t, "state": s} for t, s in ((third, "CC"), (second, "BB"))]), table)
    _, newest = upsert.read_manifest(spark, table)[1]["sets"]
    assert spark.read.parquet(f"{table}/sets/{newest}").count() == 2
    want = {"AA": 3999, "CC": 1}
    assert {r["state"]: r["incidents"] for r in upsert.state_counts(spark, table).collect()} == want
    assert {r["state"]: r["incidents"] for r in si.counts_by_state(upsert.read_counts(spark, table)).collect()} == want
