"""Conforming the stage tables into the five production tables, and the
lighter exploration views over the same inputs.

Production tables: incidents (fact), agencies, cities, demographics and
unemployment (dimensions).  Column order follows ``civicflow.tables``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.functions.recode import (
    census_race_notebook,
    census_race_production,
    gender_production,
    incident_race_multi,
    incident_race_single,
)
from civicflow.functions.text import county_stripped, float32_round1, plain_int, strict_date

LEAF_DIMENSIONS = ("race", "sex", "min_age", "max_age")


def date_of(df: DataFrame, c: str = "date"):
    """The column itself when it is already a date (stage tables), else the
    strict parse of its text (raw deliveries)."""
    return F.col(c) if dict(df.dtypes).get(c) == "date" else strict_date(c)


def conform_incidents(current: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Production incidents from the current raw incidents (one row per id).

    Fills: NULL ``armed_with`` becomes ``unknown`` and NULL ``flee`` ``N/A``.
    Gender: only ``male`` becomes ``Male``; every other value, NULL
    included, becomes ``Female``.  Race: single-letter codes to labels,
    anything else ``Not Documented``.  ``state`` is renamed ``state_id``;
    coordinates, location precision, race source and load time are dropped.
    ``keep`` names extra input columns to carry along unchanged.
    """
    return current.select(
        F.col("id").cast("bigint").alias("id"),
        "name",
        date_of(current).alias("date"),
        F.coalesce(F.col("armed_with"), F.lit("unknown")).alias("armed_with"),
        F.col("age").cast("int").alias("age"),
        gender_production("gender").alias("gender"),
        incident_race_single("race").alias("race"),
        F.col("state").alias("state_id"),
        "county",
        "city",
        "mental_illness",
        "threat_level",
        F.coalesce(F.col("flee"), F.lit("N/A")).alias("flee"),
        "body_camera",
        "agency_ids",
        *keep,
    )


def conform_agencies(agencies: DataFrame) -> DataFrame:
    """Production agencies: every agency row without its ORI codes."""
    return agencies.select(
        F.col("id").cast("bigint").alias("id"),
        "name",
        "type",
        "state",
        F.col("total_shootings").cast("int").alias("total_shootings"),
    )


def conform_cities(cities: DataFrame) -> DataFrame:
    """Production cities: state code, state name, county and city of every
    city row; repeated rows are kept and no text is touched."""
    return cities.select(
        "state_id", "state_name", F.col("county_name").alias("county"), "city"
    )


def leaf_rows(census: DataFrame, dims=LEAF_DIMENSIONS) -> DataFrame:
    """Census leaf rows: every segment dimension present.  Rows with a NULL
    dimension are subtotals and would double-count if summed."""
    cond = None
    for d in dims:
        c = F.col(d).isNotNull()
        cond = c if cond is None else cond & c
    return census.filter(cond)


def state_lookup(cities: DataFrame) -> DataFrame:
    """Distinct (state_name, state_id) pairs of the city list.  Its size is
    bounded by the number of states, so joining it never fans rows out."""
    return cities.select("state_name", "state_id").distinct()


def conform_demographics(census: DataFrame, cities: DataFrame) -> DataFrame:
    """Production demographics.

    Leaf rows outside Puerto Rico are summed over age bands, grouped by the
    *raw* county and race text; the county suffix is then removed, the race
    relabelled by prefix and a state code attached from the city list (state
    names absent there drop).  Identical output rows are merged, so two raw
    race labels with one prefix stay two rows unless all values are equal.
    """
    leaves = leaf_rows(census).filter(F.col("state_name") != "Puerto Rico")
    summed = leaves.groupBy("state_name", "county_name", "sex", "race", "year").agg(
        F.sum(plain_int("population")).alias("population")
    )
    labelled = summed.select(
        "state_name",
        county_stripped("county_name").alias("county"),
        census_race_production("race").alias("race"),
        F.col("sex").alias("gender"),
        "population",
        "year",
    )
    joined = labelled.join(state_lookup(cities), "state_name")
    return joined.select(
        "state_id", "state_name", "county", "race", "gender", "population", "year"
    ).distinct()


def conform_unemployment(staged: DataFrame) -> DataFrame:
    """Production unemployment from staged county records: county suffix
    removed, count as integer (plain integer text only), rate as a float
    rounded to one decimal; identical rows merged."""
    return staged.select(
        "state_id",
        county_stripped("area_name").alias("county"),
        "area_type",
        plain_int("unemployment_count").alias("unemployment_count"),
        float32_round1("unemployment_rate").alias("unemployment_rate"),
    ).distinct()


def incidents_normalized(current: DataFrame) -> DataFrame:
    """Exploration view of current incidents: the multi-race recode applied,
    strict date parse, every other field raw (no defaults, gender kept)."""
    return current.select(
        F.col("id").cast("bigint").alias("id"),
        "name",
        date_of(current).alias("date"),
        F.col("armed_with").alias("armed"),
        "age",
        "gender",
        incident_race_multi("race").alias("race"),
        "city",
        "county",
        "state",
        "mental_illness",
        "threat_level",
        "flee",
        "body_camera",
        "agency_ids",
    )


def demographics_normalized(census: DataFrame, year: str = "2010") -> DataFrame:
    """Exploration view of the census: leaf rows of one year with the
    exploration race labels; age bands and county suffixes kept."""
    return leaf_rows(census).filter(F.col("year") == year).select(
        "state_name",
        "county_name",
        census_race_notebook("race").alias("race"),
        "sex",
        plain_int("min_age").alias("min_age"),
        plain_int("max_age").alias("max_age"),
        plain_int("population").alias("population"),
        "year",
    )


def unemployment_normalized(staged: DataFrame) -> DataFrame:
    """Exploration view of staged unemployment: county suffix removed,
    figures left as delivered text; repeated rows stay."""
    return staged.select(
        "state_id",
        county_stripped("area_name").alias("county"),
        "unemployment_count",
        "unemployment_rate",
    )
