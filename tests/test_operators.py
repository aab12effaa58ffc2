"""Operators on small invented rows, including odd ones: NULLs, repeated
rows, corrections in later deliveries and repeated keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from civicflow.operators import aggregates as agg
from civicflow.operators import conform as cf
from civicflow.operators import joins as jn
from civicflow.operators import reports as rp
from civicflow.operators.incidents import current_incidents
from civicflow.operators.positions import with_positions
from civicflow.sources import unemployment as ue
from tests import builders as b


def test_current_incidents_keeps_latest_version_once(spark):
    raw = b.shootings(spark, [
        {"id": 1, "race": "W", "loaded_at": b.WEEK1},
        {"id": 1, "race": "B", "loaded_at": b.WEEK2},
        {"id": 1, "race": "B", "loaded_at": b.WEEK2},
        {"id": 2, "race": None, "loaded_at": b.WEEK1},
        {"id": 2, "race": None, "loaded_at": b.WEEK1},
    ])
    rows = sorted((r["id"], r["race"]) for r in current_incidents(raw).collect())
    assert rows == [(1, "B"), (2, None)]


def test_conform_incidents_fills_and_recodes(spark):
    raw = b.shootings(spark, [
        {"id": 1, "armed_with": None, "flee": None, "gender": "M", "race": "B;H", "date": "2021-02-30"},
        {"id": 2, "armed_with": "gun", "flee": "car", "gender": "male", "race": "W"},
    ])
    out = {r["id"]: r for r in cf.conform_incidents(current_incidents(raw)).collect()}
    assert (out[1]["armed_with"], out[1]["flee"], out[1]["gender"], out[1]["race"], out[1]["date"]) == (
        "unknown", "N/A", "Female", "Not Documented", None)
    assert (out[2]["gender"], out[2]["race"], out[2]["state_id"]) == ("Male", "White", "AA")


def test_conform_demographics_drops_subtotals_and_unknown_states(spark):
    census = b.census(spark, [
        {"min_age": "20", "max_age": "24", "population": "10"},
        {"min_age": "25", "max_age": "29", "population": "20"},
        {"min_age": None, "max_age": None, "population": "30"},
        {"state_name": "Puerto Rico", "population": "5"},
        {"state_name": "Nowhere", "population": "5"},
        {"county_name": "Elm County", "race": "WHITE A", "population": "5"},
        {"county_name": "Elm County", "race": "WHITE B", "population": "7"},
        {"county_name": "Ash County", "population": "1,234"},
    ])
    cities = b.cities(spark, [{"city": "A", "county_name": "Oak"}, {"city": "B", "county_name": "Oak"},
                              {"city": "C", "county_name": "Elm"}])
    rows = sorted(
        (r["county"], r["race"], r["population"]) for r in cf.conform_demographics(census, cities).collect()
    )
    assert rows == [("Ash", "White", None), ("Elm", "White", 5), ("Elm", "White", 7), ("Oak", "White", 30)]


def test_stage_and_conform_unemployment(spark):
    body_a = ('{"CountyList":[{"AreaID":"1","AreaName":"Elm County","AreaType":"04","Stfips":"01",'
              '"UnEmpCount":"1,147","UnEmpRate":"6.51"},{"AreaID":"1","AreaName":"Elm County","AreaType":"04",'
              '"Stfips":"01","UnEmpCount":"1,147","UnEmpRate":"6.52"}]}')
    older = '{"CountyList":[{"AreaName":"Old County","UnEmpCount":"5"}]}'
    camel = '{"CountyList":[{"areaName":"Camel County","unEmpCount":"9"}]}'
    import datetime as dt
    resp = b.responses(spark, [
        {"state_code": "AA", "body": older, "fetched_at": dt.datetime(2020, 1, 1)},
        {"state_code": "AA", "body": body_a, "fetched_at": dt.datetime(2020, 1, 2)},
        {"state_code": "AA", "body": "<html>busy</html>", "status": 503, "fetched_at": dt.datetime(2020, 1, 3)},
        {"state_code": "BB", "body": camel},
        {"state_code": "CC", "body": '{"CountyList":[]}'},
        {"state_code": "ZZ", "body": older},
    ])
    codes = b.state_codes(spark, " AA,BB , CC,\tAA,,\n")
    keys = sorted(r[0] for r in ue.state_code_keys(codes).collect())
    assert keys == ["AA", "BB", "CC"]
    staged = ue.stage_unemployment(resp, codes)
    assert sorted((r["state_id"], r["area_name"]) for r in staged.collect()) == [
        ("AA", "Elm County"), ("AA", "Elm County"), ("BB", None)]
    conformed = sorted(cf.conform_unemployment(staged).collect(), key=lambda r: r["state_id"])
    assert [(r["state_id"], r["county"], r["unemployment_count"], r["unemployment_rate"]) for r in conformed] == [
        ("AA", "Elm", None, 6.5), ("BB", None, None, None)]


def test_agency_joins_single_and_bridge(spark):
    raw = b.shootings(spark, [
        {"id": 1, "agency_ids": "1"}, {"id": 2, "agency_ids": "1;2"}, {"id": 3, "agency_ids": "99"},
        {"id": 4, "agency_ids": None}, {"id": 5, "agency_ids": " 2 ; 2;x;"},
    ])
    ags = b.agencies(spark, [{"id": 1}, {"id": 2}])
    cur = current_incidents(raw)
    assert sorted(r["incident_id"] for r in jn.incident_agency(cur, ags).collect()) == [1]
    assert sorted((r["incident_id"], r["agency_id"]) for r in jn.incident_agency_bridge(cur, ags).collect()) == [
        (1, 1), (2, 1), (2, 2), (5, 2)]
    orphans = sorted(tuple(r) for r in rp.orphan_agency_references(cur, ags).collect())
    assert orphans == [(3, "99", "unknown_agency"), (5, "x", "not_an_integer")]


def test_incident_city_repeats_for_city_in_two_counties(spark):
    raw = b.shootings(spark, [{"id": 1, "city": "Elm"}, {"id": 2, "city": None}])
    cities = b.cities(spark, [{"city": "Elm", "county_name": "Oak"}, {"city": "Elm", "county_name": "Ash"}])
    rows = jn.incident_city(current_incidents(raw), cities).collect()
    assert sorted(r["county"] for r in rows) == ["Ash", "Oak"]


def test_county_unemployment_never_crosses_states(spark):
    cities = b.cities(spark, [{"city": "A", "county_name": "Elm", "state_id": "AA"},
                              {"city": "B", "county_name": "Elm", "state_id": "BB", "state_name": "Beta"}])
    ue_rows = spark.createDataFrame([("BB", "Elm", "04", 5, 6.5)],
                                    "state_id string, county string, area_type string, unemployment_count int, unemployment_rate double")
    assert jn.county_unemployment(cities, ue_rows, "AA").count() == 0
    assert jn.county_unemployment(cities, ue_rows, "BB").count() == 1


def test_rank_counties_ties_share_rank(spark):
    df = spark.createDataFrame([("S", "a", 30), ("S", "b", 30), ("S", "c", 10), ("S", "d", None)],
                               "state_name string, county_name string, population bigint")
    ranks = {r["county_name"]: r["rank"] for r in agg.rank_counties(df).collect()}
    assert ranks == {"a": 1, "b": 1, "c": 3, "d": 4}


def test_weapon_counts_split_lists_and_null(spark):
    raw = b.shootings(spark, [{"id": 1, "armed_with": "gun;knife"}, {"id": 2, "armed_with": "gun; gun"},
                              {"id": 3, "armed_with": None}, {"id": 4, "armed_with": ""}])
    got = {r["weapon"]: r["incidents"] for r in agg.weapon_counts(current_incidents(raw)).collect()}
    assert got == {"gun": 2, "knife": 1, None: 1}


def test_rollup_levels_add_up(spark):
    inc = spark.createDataFrame(
        [("AA", "Oak", "Elm"), ("AA", "Oak", None), ("AA", None, None), ("BB", "Ash", "Fir")],
        "state_id string, county string, city string")
    rows = rp.incident_rollup(inc).collect()
    for level in range(4):
        assert sum(r["incidents"] for r in rows if r["level"] == level) == 4
    assert len([r for r in rows if r["level"] == 3]) == 1


def test_census_subtotal_check(spark):
    census = b.census(spark, [
        {"sex": "Male", "population": "4"}, {"sex": "Female", "population": "6"},
        {"sex": None, "population": "10"}, {"sex": None, "population": "10"},
        {"sex": None, "population": "12", "county_name": "Elm County"},
        {"sex": None, "population": "12", "county_name": "Ash County", "min_age": None, "max_age": None},
        {"sex": "Male", "population": "12", "county_name": "Ash County", "min_age": None, "max_age": None},
    ])
    rows = sorted((r["county_name"], r["reported"], r["parts_sum"]) for r in rp.census_subtotal_check(census).collect())
    assert rows == [("Elm County", 12, None)]


def test_value_counts_keep_null_and_booleans(spark):
    raw = b.shootings(spark, [{"id": 1, "mental_illness": True}, {"id": 2, "mental_illness": None},
                              {"id": 3, "mental_illness": False}, {"id": 4, "mental_illness": True}])
    got = {(r["column_name"], r["value"]): r["incidents"]
           for r in agg.value_counts(current_incidents(raw), ["mental_illness"]).collect()}
    assert got == {("mental_illness", "true"): 2, ("mental_illness", "false"): 1, ("mental_illness", None): 1}


def test_rolling_trend_counts_missing_months_as_zero(spark):
    import datetime as dt
    df = spark.createDataFrame([("AA", dt.date(2020, 1, 1), 1), ("AA", dt.date(2020, 12, 1), 2),
                                ("AA", dt.date(2021, 1, 1), 4), (None, dt.date(2021, 1, 1), 8)],
                               "state string, month date, incidents bigint")
    got = {(r["state"], r["month"]): r["rolling_12"] for r in agg.rolling_incident_trend(df).collect()}
    assert got[("AA", dt.date(2021, 1, 1))] == 6
    assert got[("AA", dt.date(2020, 12, 1))] == 3
    assert got[(None, dt.date(2021, 1, 1))] == 8


def test_location_check_flags_swapped_coordinates(spark):
    raw = b.shootings(spark, [{"id": 1, "latitude": 10.0, "longitude": 20.0},
                              {"id": 2, "latitude": 20.0, "longitude": 10.0}])
    cities = b.cities(spark, [{"city": "Elm", "county_name": "Oak"}])
    got = [r["incident_id"] for r in rp.incident_location_check(current_incidents(raw), cities).collect()]
    assert got == [2]


def test_unmatched_cities_normalized_flag(spark):
    raw = b.shootings(spark, [{"id": 1, "city": "ELM "}, {"id": 2, "city": "Nowhere"}, {"id": 3, "city": None}])
    cities = b.cities(spark, [{"city": "Elm", "county_name": "Oak"}])
    got = {r["city"]: r["normalized_match"] for r in rp.unmatched_incident_cities(current_incidents(raw), cities).collect()}
    assert got == {"ELM ": True, "Nowhere": False, None: False}


def test_positions_number_rows_across_tasks(spark):
    rows = [(i, None if i % 11 == 0 else i * 7919 % 50) for i in range(1000)]
    df = spark.createDataFrame(rows, "id bigint, score bigint").repartition(7)
    found = with_positions(df, [F.col("score").desc_nulls_last(), F.col("id")]).collect()
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert {r["position"]: (r["id"], r["score"]) for r in found} == dict(enumerate(expected, 1))
    assert with_positions(df.limit(0), [F.col("id")]).count() == 0
