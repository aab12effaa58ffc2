"""One spec per table: raw (stage) schema, production schema, key, text
lengths, integer columns and the static flag.

The raw tables arrive as Parquet with the layout described here; the CSV
readers in ``civicflow.sources.files`` bind the same schemas by position.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_TABLES = (
    "shootings",
    "agencies",
    "us_cities",
    "census_segments",
    "unemployment_responses",
    "state_codes",
)

INCIDENT_STAGE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("threat_level", T.StringType()),
        T.StructField("flee", T.StringType()),
        T.StructField("armed_with", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("longitude", T.FloatType()),
        T.StructField("latitude", T.FloatType()),
        T.StructField("location_precision", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("race", T.StringType()),
        T.StructField("race_source", T.StringType()),
        T.StructField("mental_illness", T.BooleanType()),
        T.StructField("body_camera", T.BooleanType()),
        T.StructField("agency_ids", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# The incident feed as delivered: the date is still text.
INCIDENT_RAW_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.StringType() if f.name == "date" else f.dataType)
        for f in INCIDENT_STAGE_SCHEMA.fields
    ]
)

AGENCY_STAGE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("oricodes", T.StringType()),
        T.StructField("total_shootings", T.IntegerType()),
    ]
)

CITY_COLUMNS = (
    "city city_ascii state_id state_name county_fips county_name lat lng population density "
    "source military incorporated timezone ranking zips id"
).split()
CITY_STAGE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CITY_COLUMNS])

CENSUS_COLUMNS = "state_name county_name population race sex min_age max_age year".split()
CENSUS_STAGE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CENSUS_COLUMNS])

# Field names of one county record in an unemployment API response.
UNEMPLOYMENT_API_FIELDS = ("AreaID", "AreaName", "AreaType", "Stfips", "UnEmpCount", "UnEmpRate")
UNEMPLOYMENT_STAGE_COLUMNS = (
    "area_id",
    "area_name",
    "area_type",
    "stfips",
    "unemployment_count",
    "unemployment_rate",
)
UNEMPLOYMENT_STAGE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in (*UNEMPLOYMENT_STAGE_COLUMNS, "state_id")]
)

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("state_code", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


@dataclass(frozen=True)
class TableSpec:
    """Declared shape and constraints of one production table."""

    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    text_limits: dict[str, int] = field(default_factory=dict)
    int_columns: tuple[str, ...] = ()
    static: bool = False


PRODUCTION_TABLES: dict[str, TableSpec] = {
    "incidents": TableSpec(
        "incidents",
        (
            "id", "name", "date", "armed_with", "age", "gender", "race", "state_id", "county",
            "city", "mental_illness", "threat_level", "flee", "body_camera", "agency_ids",
        ),
        ("id",),
        {
            "name": 100, "armed_with": 50, "gender": 10, "race": 30, "state_id": 10,
            "county": 100, "city": 100, "threat_level": 50, "flee": 50, "agency_ids": 50,
        },
        ("id", "age"),
    ),
    "agencies": TableSpec(
        "agencies",
        ("id", "name", "type", "state", "total_shootings"),
        ("id",),
        {"name": 100, "type": 50, "state": 10},
        ("id", "total_shootings"),
    ),
    "cities": TableSpec(
        "cities",
        ("state_id", "state_name", "county", "city"),
        ("state_id", "county", "city"),
        {"state_id": 10, "state_name": 50, "county": 50, "city": 50},
        static=True,
    ),
    "demographics": TableSpec(
        "demographics",
        ("state_id", "state_name", "county", "race", "gender", "population", "year"),
        ("state_id", "county", "race", "gender", "year"),
        {"state_id": 10, "state_name": 50, "county": 50, "race": 50, "gender": 10, "year": 50},
        ("population",),
        static=True,
    ),
    "unemployment": TableSpec(
        "unemployment",
        ("state_id", "county", "area_type", "unemployment_count", "unemployment_rate"),
        ("state_id", "county", "area_type"),
        {"state_id": 50, "county": 50, "area_type": 10},
        ("unemployment_count",),
    ),
}

# Order in which the production load conforms and publishes the tables.
PRODUCTION_ORDER = ("agencies", "cities", "demographics", "unemployment", "incidents")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Reads one raw input table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))
