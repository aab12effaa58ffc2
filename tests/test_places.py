"""Counties of incidents, against a search over all places."""

from __future__ import annotations

import math
import random

from civicflow.operators.places import incident_county, nearest_county
from tests import builders as b


def distance(a, c):
    (lat1, lng1), (lat2, lng2) = ([math.radians(x) for x in p] for p in (a, c))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def test_nearest_place_equals_a_full_search(spark):
    rng = random.Random(5)
    centres = [(0, 0), (0.4, 179.9), (89.8, 10), (-89.9, -100), (45, -180), (51.5, 0.01), (33, 90), (-118, 34)]
    near = lambda: (lambda c: (c[0] + rng.uniform(-1.2, 1.2), c[1] + rng.uniform(-1.5, 1.5)))(rng.choice(centres))
    places = [(rng.choice("AB"), f"{i:05d}", *near()) for i in range(300)]
    points = [(i, rng.choice(["A", "B", None]), *near()) for i in range(400)] + [(900, "A", 0.0, 0.0), (901, None, 10.0, 10.0)]
    places += [("A", "00001", 0.0, 0.0), ("A", "00000", 0.0, 0.0), ("A", "x", None, 1.0), ("A", "y", float("nan"), 1.0)]
    got = nearest_county(
        spark.createDataFrame(points, "id long, state_key string, latitude double, longitude double"),
        spark.createDataFrame(places, "state_key string, fips string, lat double, lng double"),
    )
    want = {}
    for number, state, *at in points:
        found = [(distance(at, p[2:]), p[1]) for p in places[:302] if state in (None, p[0])]
        if min(found)[0] <= 100:
            want[number] = min(found)[1]
    assert 100 < len(want) < len(points) and want[900] == "00000"
    assert {r["id"]: r["fips"] for r in got.collect()} == want


def test_first_way_with_one_county_counts(spark):
    cities = b.cities(spark, [
        {"city": "Elm", "county_name": "Oak", "county_fips": "1"},
        {"city": "Elm", "county_name": "Ash", "county_fips": "2", "lat": "10.5"},
        {"city": "Ünal ", "city_ascii": "Unal", "county_name": "Oak", "county_fips": "1"},
        {"city": "Fir", "county_name": "Two", "county_fips": "3", "lat": "60"},
        {"city": "Yew", "county_name": "Two", "county_fips": "4", "lat": "x"},
        {"city": "Box", "county_name": "Lost", "county_fips": None},
    ])
    rows = [
        {"county": " OAK County", "city": "Fir"},
        {"county": "Oak County County", "city": "ünal"},
        {"county": "Two", "city": "yew"},
        {"county": None, "city": "Elm", "latitude": 10.4, "longitude": 20.0},
        {"county": None, "city": None, "state": None, "latitude": 10.1, "longitude": 20.0},
        {"county": "Lost", "city": "Box", "latitude": 30.0, "longitude": 20.0},
        {"county": "Oak", "city": "Elm", "state": "BB"},
    ]
    current = b.shootings(spark, [{"id": i, **r} for i, r in enumerate(rows)])
    got = {r["id"]: (r["county_fips"], r["method"]) for r in incident_county(current, cities).collect()}
    assert got == {0: ("1", "county"), 1: ("1", "city"), 2: ("4", "city"), 3: ("2", "location"), 4: ("1", "location"), 5: (None, "none"), 6: (None, "none")}
    assert incident_county(current, cities.limit(0)).filter("method = 'none'").count() == len(rows)
