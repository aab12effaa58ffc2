"""Rates by group, correlations and agency links on rows made up for the
tests, with results worked out by hand."""

from __future__ import annotations

import pytest

from civicflow.functions.text import float32_round1
from civicflow.operators.graph import connected_components
from civicflow.operators.incidents import current_incidents_of_state
from civicflow.operators.reports import agency_state_mismatch, orphan_agency_references, race_rate_by_state
from civicflow.operators.stats import unemployment_incident_correlation
from civicflow.plans.export import incidents_partitioned_export
from tests.builders import WEEK1, WEEK2, agencies, census, cities, shootings


def test_race_rates_count_the_oldest_and_need_full_coverage(spark):
    people = census(spark, [
        {"population": "100"},
        {"population": "300", "min_age": "85", "max_age": None, "race": "White alone"},
        {"population": "600", "county_name": "Elm County"},
        {"population": "50", "race": "HISPANIC OR LATINO"},
        {"population": "999", "sex": None},
    ])
    feed = shootings(spark, [{"id": 1, "race": "W"}, {"id": 2, "race": "H"}, {"id": 3, "race": "B"}, {"id": 4, "race": "O"}])
    got = {r["race"]: tuple(r)[2:] for r in race_rate_by_state(feed, people, cities(spark, [{"city": "Elm"}])).collect()}
    assert got == {"White": (1, 1000, 100.0), "Hispanic": (1, None, None), "Black": (1, None, None)}


def test_links_to_the_same_state_in_other_case_are_no_mismatch(spark):
    feed = shootings(spark, [{"id": 1, "state": "aa", "agency_ids": "1;2"}])
    table = agencies(spark, [{"id": 1, "state": "AA"}, {"id": 2, "state": "BB"}])
    assert [r["agency_id"] for r in agency_state_mismatch(feed, table).collect()] == [2]


def test_a_number_too_long_for_an_id_is_an_unknown_agency(spark):
    feed = shootings(spark, [{"id": 1, "agency_ids": "12345678901234567890; x;1"}])
    got = {r["agency_ref"]: r["reason"] for r in orphan_agency_references(feed, agencies(spark, [{"id": 1}])).collect()}
    assert got == {"12345678901234567890": "unknown_agency", "x": "not_an_integer"}


def test_correlation_is_null_without_spread(spark):
    rows = [("AA", 1.0, 0.0), ("AA", 2.0, 0.0), ("AA", 3.0, 0.0)]
    rows += [("BB", 0.1, 1.0), ("BB", 0.1, 2.0), ("BB", 0.1, 4.0), ("CC", 1.0, 1.0), ("CC", 2.0, 2.0)]
    rows += [("DD", 1.0, 2.0), ("DD", 2.0, 4.0), ("DD", 3.0, 6.0)]
    profile = spark.createDataFrame(rows, "state_id string, unemployment_rate double, per_100k double")
    got = {r["state_id"]: r["correlation"] for r in unemployment_incident_correlation(profile).collect()}
    assert got == {"AA": None, "BB": None, "CC": None, "DD": pytest.approx(1.0)}


def test_large_rates_are_rounded(spark):
    row = spark.createDataFrame([("250000000", "6.45", "x")], "a string, b string, c string")
    assert tuple(row.select(float32_round1("a"), float32_round1("b"), float32_round1("c")).first()) == (250000000.0, 6.4, None)


def test_a_long_chain_is_one_component(spark):
    links = [(i, i + 1) for i in range(300)]
    edges = spark.createDataFrame(links + [(b, a) for a, b in links], "src long, dst long")
    labels = connected_components(edges.selectExpr("src AS id").distinct(), edges)
    assert [r["label"] for r in labels.select("label").distinct().collect()] == [0]


def test_an_incident_moved_to_another_state_leaves_the_first(spark):
    feed = shootings(spark, [{"id": 1, "state": "AA"}, {"id": 1, "state": "BB", "loaded_at": WEEK2}, {"id": 2, "state": "AA", "loaded_at": WEEK1}])
    assert [r["id"] for r in current_incidents_of_state(feed, "AA").collect()] == [2]
    assert [r["id"] for r in current_incidents_of_state(feed, "BB").collect()] == [1]


def test_export_counts_every_row(spark, scratch):
    rows = spark.range(5000).selectExpr("id", "IF(id % 10 = 0, 'AA', 'BB') AS state_id", "DATE'2020-01-01' AS date")
    got = {r["state_id"]: r["row_count"] for r in incidents_partitioned_export(spark, rows, scratch + "/export").collect()}
    assert got == {"AA": 500, "BB": 4500}
