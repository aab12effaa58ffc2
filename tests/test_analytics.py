"""Jobs without an SQL statement, checked against brute-force versions,
error bounds or an exact round trip."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicflow import jobs
from civicflow.operators import graph as gr
from civicflow.operators import stats as st
from civicflow.operators import validation as vd
from civicflow.operators.incidents import current_incidents
from civicflow.sources import files
from civicflow.tables import INCIDENT_RAW_SCHEMA
from tests import builders as b


def components(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, c in pairs:
        ra, rc = find(a), find(c)
        if ra != rc:
            parent[max(ra, rc)] = min(ra, rc)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_agency_clusters_match_union_find(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    got = {r["agency_id"]: (r["cluster_id"], r["cluster_size"]) for r in jobs.agency_clusters(spark, base).collect()}
    bridge = jobs.incident_agency_bridge(spark, base).collect()
    by_incident = defaultdict(list)
    for r in bridge:
        by_incident[r["incident_id"]].append(r["agency_id"])
    pairs = [(ids[0], x) for ids in by_incident.values() for x in ids[1:]]
    nodes = [r["id"] for r in spark.read.parquet(f"{base}/agencies.parquet").select("id").collect()]
    assert got == components(nodes, pairs)


def test_chain_of_incidents_connects(spark):
    bridge = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (2, 3), (3, 5), (3, 4)], "incident_id long, agency_id long")
    agencies = spark.createDataFrame([(i,) for i in range(1, 8)], "id long")
    got = {r["agency_id"]: (r["cluster_id"], r["cluster_size"]) for r in gr.agency_clusters(agencies, bridge).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 2), 5: (4, 2), 6: (6, 1), 7: (7, 1)}


def test_possible_duplicates_match_all_pairs(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    got = {(r["id_a"], r["id_b"]): r["days_apart"] for r in jobs.possible_duplicate_incidents(spark, base).collect()}
    cur = current_incidents(spark.read.parquet(f"{base}/shootings.parquet")).collect()
    people = defaultdict(list)
    for r in cur:
        if r["name"] is None or r["age"] is None or r["date"] is None or len(r["date"]) != 10:
            continue
        try:
            day = dt.date.fromisoformat(r["date"])
        except ValueError:
            continue
        key = " ".join(r["name"].split()).lower()
        people[(key, r["age"])].append((r["id"], day))
    want = {}
    for group in people.values():
        for i, (a, da) in enumerate(group):
            for c, dc in group[i + 1:]:
                if abs((da - dc).days) <= 30:
                    want[(min(a, c), max(a, c))] = abs((da - dc).days)
    assert got == want


def test_distinct_victims_within_five_percent(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    got = {r["state"]: r["distinct_victims"] for r in jobs.distinct_victims_approx(spark, base).collect()}
    cur = current_incidents(spark.read.parquet(f"{base}/shootings.parquet")).filter(F.col("name").isNotNull())
    exact = defaultdict(set)
    for r in cur.collect():
        exact[r["state"]].add((" ".join(r["name"].split()).lower(), r["age"]))
    assert set(got) == set(exact)
    for s, v in exact.items():
        assert abs(got[s] - len(v)) <= 0.05 * len(v)


def test_age_quantiles_within_rank_error(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    got = {r["race"]: r for r in jobs.victim_age_quantiles(spark, base).collect()}
    inc = jobs.conform_incidents(spark, base).filter(F.col("age").isNotNull()).select("race", "age").collect()
    ages = defaultdict(list)
    for r in inc:
        ages[r["race"]].append(r["age"])
    for race, values in ages.items():
        values.sort()
        n = len(values)
        assert got[race]["n"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got[race][col]]
            assert any(lo <= p <= hi for p in positions), (race, col)


def test_poisson_model_matches_newton_fit(spark):
    rng = np.random.default_rng(7)
    rates = rng.uniform(3, 9, 60)
    pops = rng.integers(20_000, 900_000, 60)
    mu = pops / 1e5 * np.exp(-1.0 + 0.2 * rates)
    incidents = rng.poisson(mu)
    profile = spark.createDataFrame(
        [(f"S{i}", int(c), int(p), float(r)) for i, (c, p, r) in enumerate(zip(incidents, pops, rates))],
        "county string, incidents long, population long, unemployment_rate double")
    got = st.county_incident_model(profile).first()
    x = np.column_stack([np.ones(60), rates])
    off = np.log(pops / 1e5)
    beta = np.zeros(2)
    for _ in range(50):
        m = np.exp(x @ beta + off)
        beta = beta + np.linalg.solve(x.T @ (x * m[:, None]), x.T @ (incidents - m))
    assert got["counties"] == 60
    assert got["intercept"] == pytest.approx(beta[0], abs=1e-6)
    assert got["rate_coef"] == pytest.approx(beta[1], abs=1e-6)


def test_poisson_model_needs_two_rates(spark):
    profile = spark.createDataFrame([(3, 1000, 5.0), (4, 2000, 5.0)], "incidents long, population long, unemployment_rate double")
    got = st.county_incident_model(profile).first()
    assert (got["intercept"], got["rate_coef"], got["counties"]) == (None, None, 2)


def test_correlation_needs_three_counties(spark):
    df = spark.createDataFrame(
        [("AA", 1.0, 2.0), ("AA", 2.0, 4.0), ("AA", 3.0, 7.0), ("BB", 1.0, 1.0), ("BB", 2.0, 2.0)],
        "state_id string, unemployment_rate double, per_100k double")
    got = {r["state_id"]: r for r in st.unemployment_incident_correlation(df).collect()}
    assert got["AA"]["correlation"] == pytest.approx(np.corrcoef([1, 2, 3], [2, 4, 7])[0, 1])
    assert got["BB"]["correlation"] is None and got["BB"]["counties"] == 2


def test_row_validation_names_rules_in_order(spark, scratch):
    raw = b.shootings(spark, [
        {"id": 1, "date": "2020-02-30", "state": "ZZ", "age": 130, "agency_ids": "1;;x", "latitude": None},
        {"id": 2, "latitude": 1.0, "longitude": 2.0, "agency_ids": "3 ; 4", "age": 40},
    ])
    keys = spark.createDataFrame([("AA",)], "state_code string")
    cur = current_incidents(raw)
    got = {r["id"]: r["failed_rules"] for r in vd.incident_row_validation(cur, keys).collect()}
    assert got == {1: ["date_invalid", "state_unknown", "age_out_of_range", "agency_ids_malformed", "coordinates_missing"]}
    failed, passing = vd.quarantine_split(cur, keys, scratch)
    assert [r["id"] for r in passing.collect()] == [2] and passing.columns == cur.columns
    assert {r["id"]: r["failed_rules"] for r in failed.collect()} == got


def test_csv_scans_round_trip(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    raw = spark.read.parquet(f"{base}/shootings.parquet").withColumn("loaded_at", F.date_format("loaded_at", "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    raw.write.option("header", "true").csv(f"{scratch}/inc")
    typed = files.csv_scan_typed(spark, f"{scratch}/inc", INCIDENT_RAW_SCHEMA)
    assert typed.count() == raw.count()
    assert typed.filter(F.col("id").isNull()).count() == 0
    spark.read.parquet(f"{base}/us_cities.parquet").write.option("header", "true").csv(f"{scratch}/cities")
    inferred = files.csv_scan_inferred(spark, f"{scratch}/cities")
    types = dict(inferred.dtypes)
    assert types["lat"] == "double" and types["city"] == "string"


def test_json_records_and_views(spark, scratch):
    # Made-up county records in the service's field spelling.
    recs = spark.createDataFrame(
        [("1", "Elm County", "04"), ("2", "Oak Parish", "04")], "AreaID string, AreaName string, AreaType string"
    )
    recs.write.json(f"{scratch}/recs")
    back = files.json_records_scan(spark, f"{scratch}/recs")
    assert sorted(r["AreaName"] for r in back.collect()) == ["Elm County", "Oak Parish"]
    files.register_views(spark, {"county_records": back})
    got = spark.sql("SELECT count(*) AS n FROM county_records WHERE AreaName LIKE '% County'").first()["n"]
    assert got == 1


def test_clusters_look_only_at_incidents_with_several_agencies(spark, data_dir, monkeypatch):
    seen, bridge = [], jobs.jn.incident_agency_bridge
    monkeypatch.setattr(jobs.jn, "incident_agency_bridge", lambda current, agencies: seen.append(current) or bridge(current, agencies))
    jobs.agency_clusters(spark, os.path.join(data_dir, "sf0.001"))
    assert seen and all(";" in r["agency_ids"] for (current,) in [seen] for r in current.select("agency_ids").collect())
