"""Small invented input rows for unit tests (all names, places and numbers
are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from civicflow.tables import (
    AGENCY_STAGE_SCHEMA,
    CENSUS_STAGE_SCHEMA,
    CITY_STAGE_SCHEMA,
    INCIDENT_RAW_SCHEMA,
    RESPONSE_SCHEMA,
)

WEEK1 = dt.datetime(2020, 1, 6, 6, 0)
WEEK2 = dt.datetime(2020, 1, 13, 6, 0)
WEEK3 = dt.datetime(2020, 1, 20, 6, 0)


def frame(spark: SparkSession, schema: T.StructType, rows: list[dict]) -> DataFrame:
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def shootings(spark: SparkSession, rows: list[dict]) -> DataFrame:
    base = {"loaded_at": WEEK1, "date": "2020-01-01", "state": "AA", "city": "Elm", "county": "Oak"}
    return frame(spark, INCIDENT_RAW_SCHEMA, [{**base, **r} for r in rows])


def agencies(spark: SparkSession, rows: list[dict]) -> DataFrame:
    base = {"name": "Test Agency", "state": "AA", "type": "local_police"}
    return frame(spark, AGENCY_STAGE_SCHEMA, [{**base, **r} for r in rows])


def cities(spark: SparkSession, rows: list[dict]) -> DataFrame:
    base = {"state_id": "AA", "state_name": "Alpha", "lat": "10.0", "lng": "20.0"}
    out = []
    for r in rows:
        row = {**base, **r}
        row.setdefault("city_ascii", row.get("city"))
        row.setdefault("id", f"{abs(hash((row.get('city'), row.get('county_name')))) % 10**10:010d}")
        out.append(row)
    return frame(spark, CITY_STAGE_SCHEMA, out)


def census(spark: SparkSession, rows: list[dict]) -> DataFrame:
    base = {"state_name": "Alpha", "county_name": "Oak County", "year": "2010", "race": "WHITE ALONE",
            "sex": "Male", "min_age": "20", "max_age": "24", "population": "10"}
    return frame(spark, CENSUS_STAGE_SCHEMA, [{**base, **r} for r in rows])


def responses(spark: SparkSession, rows: list[dict]) -> DataFrame:
    base = {"status": 200, "fetched_at": WEEK1, "state_code": "AA"}
    out = []
    for i, r in enumerate(rows):
        out.append({"response_id": i + 1, **base, **r})
    return frame(spark, RESPONSE_SCHEMA, out)


def state_codes(spark: SparkSession, line: str) -> DataFrame:
    return spark.createDataFrame([(line,)], "line string")
