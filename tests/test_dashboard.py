"""The dashboard's dataset and its maintained counts."""

from __future__ import annotations

import pytest

from civicflow.jobs import dashboard_dataset
from civicflow.operators.conform import conform_incidents
from civicflow.operators.counts import COUNTS_SCHEMA, count_all, dashboard_counts
from civicflow.operators.incidents import current_incidents
from civicflow.operators.joins import incident_agency_bridge
from civicflow.operators.places import incident_county
from civicflow.plans import upsert
from civicflow.plans.dashboard import dashboard_rows, read_dashboard, write_dashboard
from civicflow.sources.versions import read_manifest
from tests import builders as b
from tests.compare import assert_same_rows

FIRST = [
    {"id": 1, "race": "B", "mental_illness": True},
    {"id": 2, "city": None, "state": None},
    {"id": 3, "race": "B"},
    {"id": 3, "race": "B"},
    {"id": 5, "city": "Fir", "race": "W"},
]
SECOND = [
    {"id": 1, "race": "W"},
    {"id": 2, "city": None, "state": None, "name": "same group"},
    {"id": 4, "mental_illness": True, "race": "b"},
    {"id": 5, "city": "Yew", "race": "W"},
]


def test_counts_follow_each_delivery(spark, scratch, monkeypatch):
    monkeypatch.setattr(upsert, "COMPACT_SHARE", 100)
    weeks = [b.shootings(spark, [{**r, "loaded_at": at} for r in rows]) for rows, at in ((FIRST, b.WEEK1), (SECOND, b.WEEK3))]
    late = b.shootings(spark, [{"id": 1, "race": "A", "loaded_at": b.WEEK2}, {"id": 6, "loaded_at": b.WEEK2}])
    everything = weeks[0].unionByName(weeks[1]).unionByName(late)

    def check(delivered):
        want = count_all(current_incidents(delivered)).toPandas()
        assert_same_rows(upsert.read_counts(spark, scratch).toPandas(), want)

    upsert.merge_changes(spark, weeks[0], scratch)
    upsert.start_counting(spark, scratch)
    check(weeks[0])
    upsert.merge_changes(spark, weeks[1], scratch)
    check(weeks[0].unionByName(weeks[1]))
    moved = spark.read.schema(COUNTS_SCHEMA).parquet(f"{scratch}/counts/{read_manifest(spark, scratch)[1]['counts'][-1]}")
    assert sorted((r["city"], r["race"], r["incidents"], r["mental_health_incidents"]) for r in moved.collect()) == [
        ("Elm", "Black", -1, -1), ("Elm", "Not Documented", 1, 1), ("Elm", "White", 1, 0), ("Fir", "White", -1, 0), ("Yew", "White", 1, 0),
    ]
    upsert.merge_changes(spark, weeks[1], scratch)
    check(weeks[0].unionByName(weeks[1]))

    with monkeypatch.context() as patch:
        patch.setattr(upsert, "publish_manifest", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            upsert.merge_changes(spark, late, scratch)
    check(weeks[0].unionByName(weeks[1]))
    upsert.merge_changes(spark, late, scratch)
    check(everything)
    upsert.compact(spark, scratch)
    check(everything)
    assert len(read_manifest(spark, scratch)[1]["sets"]) == 1


def test_sets_are_gathered_once_they_are_large(spark, scratch):
    for week in range(4):
        upsert.merge_changes(spark, b.shootings(spark, [{"id": i + week, "loaded_at": b.WEEK2} for i in range(50)]), scratch)
    assert len(read_manifest(spark, scratch)[1]["sets"]) < 4
    assert upsert.read_current_table(spark, scratch).count() == 53


def test_every_choice_of_dimensions_adds_up(spark):
    counts = count_all(current_incidents(b.shootings(spark, FIRST)))
    rates = spark.createDataFrame([("AA", "Oak", "04", 5, 4.9)], "state_id string, county string, area_type string, unemployment_count int, unemployment_rate double")
    got = dashboard_counts(counts, rates).collect()
    sums = {}
    for r in got:
        sums[tuple(r)[:3]] = sums.get(tuple(r)[:3], 0) + r["incidents"]
    assert sums == {(x, y, z): 4 for x in (True, False) for y in (True, False) for z in (True, False)}
    by_band = {r["unemployment_band"]: r["incidents"] for r in got if tuple(r)[:3] == (False, False, True)}
    assert by_band == {"4": 3, None: 1}
    assert dashboard_counts(counts.limit(0), rates).count() == 0


def test_dataset_keeps_each_incident_once(spark, scratch):
    cities = b.cities(spark, [
        {"city": "Elm", "county_name": "Oak", "county_fips": "1"},
        {"city": "Elm", "county_name": "Oak", "county_fips": "1"},
        {"city": "Fir", "county_name": "Zed", "county_fips": "1"},
        {"city": "Yew", "county_name": None, "county_fips": "2"},
    ])
    agencies = b.agencies(spark, [{"id": 10, "name": "Ten", "type": None}, {"id": 9, "name": "Nine"}])
    rows = [{"id": 1, "agency_ids": "10; 9;10;77"}, {"id": 2, "county": None, "city": "Yew"}, {"id": 3, "state": "BB", "agency_ids": "x"}, {"id": 4, "county": "Zed"}]
    current = b.shootings(spark, rows)
    figures = spark.createDataFrame([("AA", "Oak", 50, 5, 1.5)], "state_id string, county string, population long, unemployment_count int, unemployment_rate double")
    made = dashboard_rows(conform_incidents(current), incident_county(current, cities), cities, figures, incident_agency_bridge(current, agencies))
    write_dashboard(spark, made.limit(1), scratch)
    write_dashboard(spark, made, scratch)
    got = {r["id"]: tuple(r)[13:] for r in read_dashboard(spark, scratch).collect()}
    assert got == {
        1: ("1", "Oak", 50, 5, 1.5, ["Nine", "Ten"], ["local_police", None]),
        2: ("2", None, None, None, None, [], []),
        3: (None, None, None, None, None, [], []),
        4: ("1", "Oak", 50, 5, 1.5, [], []),
    }


def test_dataset_picks_current_incidents_once(spark, scratch, monkeypatch):
    tables = {
        "shootings": b.shootings(spark, [
            {"id": 1, "county": None, "city": None, "latitude": 10.0, "longitude": 20.0, "agency_ids": "9"},
            {"id": 1, "county": "Oak", "agency_ids": "9;9", "loaded_at": b.WEEK2},
            {"id": 2, "county": None, "city": None, "latitude": 10.0, "longitude": 20.0},
            {"id": 3, "state": None, "date": None},
            {"id": 3, "state": None, "date": None},
        ]),
        "agencies": b.agencies(spark, [{"id": 9, "name": "Nine"}]),
        "us_cities": b.cities(spark, [{"city": "Elm", "county_name": "Oak", "county_fips": "1"}]),
        "census_segments": b.census(spark, [{}]),
        "unemployment_responses": b.responses(spark, [{"body": "{}"}]),
        "state_codes": b.state_codes(spark, "'AA'"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/in/{name}.parquet")
    feeds = []

    def write(spark, rows, target_dir):
        leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
        plans = [leaves.apply(i) for i in range(leaves.size())]
        feeds.extend(x.nodeName() for x in plans if "agency_ids" in x.output().mkString(" "))
        return write_dashboard(spark, rows, target_dir)

    monkeypatch.setattr("civicflow.plans.dashboard.write_dashboard", write)
    got = {r["id"]: (r["county_fips"], r["agency_names"]) for r in dashboard_dataset(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    assert got == {1: ("1", ["Nine"]), 2: ("1", []), 3: (None, [])}
    assert feeds and all(name.startswith("InMemory") for name in feeds)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
