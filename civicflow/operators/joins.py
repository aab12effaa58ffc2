"""Equi-joins between incidents, agencies, cities, census and unemployment.

Geography is matched by exact text (case and spaces matter, NULL never
matches), as the sources share no clean key.  Small dimension sides are left
to adaptive execution, which broadcasts them only after measuring their real
size; hot agency ids are split by adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.functions.recode import incident_race_multi
from civicflow.functions.text import DIGITS_PATTERN, county_stripped

SINGLE_ID_PATTERN = r"^ *[0-9]+ *\z"


def single_agency_id(c: str = "agency_ids"):
    """Agency id of a list holding exactly one integer (surrounding spaces
    allowed); NULL for lists, NULL text and anything else."""
    col = F.col(c)
    return F.when(col.rlike(SINGLE_ID_PATTERN), F.trim(col).try_cast("bigint"))


def agency_refs(current: DataFrame) -> DataFrame:
    """One row per trimmed, non-empty item of each incident's agency list:
    ``incident_id, agency_ref, agency_id`` (NULL id when the item is not a
    plain integer)."""
    items = current.select(
        F.col("id").alias("incident_id"),
        F.explode(F.split(F.col("agency_ids"), ";")).alias("item"),
    )
    refs = items.select("incident_id", F.trim("item").alias("agency_ref")).filter(
        F.col("agency_ref") != ""
    )
    return refs.withColumn(
        "agency_id",
        F.when(F.col("agency_ref").rlike(DIGITS_PATTERN), F.col("agency_ref").try_cast("bigint")),
    )


def incident_agency(current: DataFrame, agencies: DataFrame) -> DataFrame:
    """Victims of single-agency incidents with the agency's name, state, type
    and total deaths.  Lists of several ids and NULL lists drop out, as do
    ids with no agency."""
    inc = current.select(
        F.col("id").alias("incident_id"),
        F.col("name").alias("victim_name"),
        single_agency_id().alias("agency_id"),
    ).filter(F.col("agency_id").isNotNull())
    ag = agencies.select(
        F.col("id").alias("agency_id"),
        F.col("name").alias("agency_name"),
        "state",
        F.col("type").alias("department_type"),
        F.col("total_shootings").alias("department_total_shootings"),
    )
    return inc.join(ag, "agency_id").select(
        "incident_id",
        "victim_name",
        "agency_name",
        "state",
        "department_type",
        "department_total_shootings",
    )


def incident_agency_bridge(current: DataFrame, agencies: DataFrame) -> DataFrame:
    """Every incident linked to every agency in its id list, one row per
    distinct (incident, agency) pair; unknown ids drop."""
    refs = (
        agency_refs(current)
        .filter(F.col("agency_id").isNotNull())
        .select("incident_id", "agency_id")
        .distinct()
    )
    ag = agencies.select(
        F.col("id").alias("agency_id"),
        F.col("name").alias("agency_name"),
        F.col("type").alias("agency_type"),
        F.col("state").alias("agency_state"),
    )
    return refs.join(ag, "agency_id").select(
        "incident_id", "agency_id", "agency_name", "agency_type", "agency_state"
    )


def incident_city(current: DataFrame, cities: DataFrame) -> DataFrame:
    """Each incident with county and state name looked up from the city list
    by state code and city name.  A city name found in two counties of a
    state, or a repeated city row, gives several rows."""
    inc = current.select(F.col("id").alias("incident_id"), "city", F.col("state").alias("state_id"))
    cty = cities.select("state_id", "city", F.col("county_name").alias("county"), "state_name")
    return inc.join(cty, ["state_id", "city"]).select(
        "incident_id", "city", "state_id", "county", "state_name"
    )


def county_unemployment(cities: DataFrame, unemployment: DataFrame, state: str) -> DataFrame:
    """For one state, its distinct counties from the city list with their
    production unemployment count and rate.  Matching is on state and
    county, so it never crosses states."""
    counties = (
        cities.filter(F.col("state_id") == state)
        .select("state_id", "state_name", "county_name")
        .distinct()
    )
    ue = unemployment.filter(F.col("state_id") == state).select(
        "state_id",
        F.col("county").alias("county_name"),
        "unemployment_count",
        "unemployment_rate",
    )
    return (
        counties.join(ue, ["state_id", "county_name"])
        .select("state_id", "state_name", "county_name", "unemployment_count", "unemployment_rate")
        .distinct()
    )


def population_unemployment(
    demographics: DataFrame, unemployment: DataFrame, state: str, year: str = "2010"
) -> DataFrame:
    """For one state, population of one census year by county and race
    (summed over gender) beside the county's unemployment figures.  The
    figures repeat on every race row and must not be summed."""
    pop = (
        demographics.filter((F.col("state_id") == state) & (F.col("year") == year))
        .groupBy("state_id", "state_name", "county", "race")
        .agg(F.sum("population").alias("population"))
    )
    ue = unemployment.filter(F.col("state_id") == state).select(
        "state_id", "county", "unemployment_count", "unemployment_rate"
    )
    return pop.join(ue, ["state_id", "county"]).select(
        "state_name",
        F.col("county").alias("county_name"),
        "race",
        "population",
        "unemployment_count",
        "unemployment_rate",
    )


def incident_context(
    current: DataFrame,
    agencies: DataFrame,
    cities: DataFrame,
    staged_unemployment: DataFrame,
    state: str,
) -> DataFrame:
    """For one state: each single-agency incident with its agency, the
    county of its city (from the city list, not the incident) and that
    county's unemployment figures as delivered text.

    Every match is a row: a city name in two counties, repeated city rows or
    repeated unemployment records repeat the incident.  ``current`` may hold
    other states' incidents too.
    """
    inc = current.filter(F.col("state") == state).select(
        F.col("state").alias("state_id"),
        "city",
        "name",
        F.col("armed_with").alias("armed"),
        "age",
        "gender",
        "mental_illness",
        "threat_level",
        "flee",
        "body_camera",
        incident_race_multi("race").alias("race"),
        single_agency_id().alias("agency_id"),
    ).filter(F.col("agency_id").isNotNull())
    ag = agencies.select(
        F.col("id").alias("agency_id"),
        F.col("name").alias("agency_name"),
        F.col("type").alias("agency_dept"),
    )
    cty = cities.filter(F.col("state_id") == state).select(
        "state_id", "city", "state_name", F.col("county_name").alias("county")
    )
    ue = staged_unemployment.filter(F.col("state_id") == state).select(
        "state_id",
        county_stripped("area_name").alias("county"),
        "unemployment_count",
        "unemployment_rate",
    )
    joined = inc.join(ag, "agency_id").join(cty, ["state_id", "city"]).join(ue, ["state_id", "county"])
    return joined.select(
        "state_name",
        "county",
        "name",
        "armed",
        "age",
        "gender",
        "mental_illness",
        "threat_level",
        "flee",
        "body_camera",
        "race",
        "unemployment_count",
        "unemployment_rate",
        "agency_name",
        "agency_dept",
    )
