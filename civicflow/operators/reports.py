"""Dashboard reports: counts by dimension, roll-ups, county and state
profiles, and integration gap reports.

Each input is aggregated to the common grain (county, state, agency) before
it is joined, so repeated city names, split census rows and multi-agency
incidents never inflate a total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.functions.text import DIGITS_PATTERN, plain_int
from civicflow.operators.conform import state_lookup
from civicflow.operators.joins import agency_refs


def _per_100k(incidents: str = "incidents", population: str = "population"):
    pop = F.col(population)
    return F.when(pop.isNotNull() & (pop != 0), F.col(incidents) * F.lit(100000) / pop)


def county_rates(unemployment: DataFrame) -> DataFrame:
    """Highest count and rate per (state_id, county) over county rows
    (area type ``04``) of the production unemployment table."""
    return (
        unemployment.filter(F.col("area_type") == "04")
        .groupBy("state_id", "county")
        .agg(
            F.max("unemployment_count").alias("unemployment_count"),
            F.max("unemployment_rate").alias("unemployment_rate"),
        )
    )


def incidents_by_dimension(incidents: DataFrame, unemployment: DataFrame) -> DataFrame:
    """Production incident counts by (state, city), by race label and by
    whole-percent unemployment band of the incident's own county, computed
    from one scan.  Incidents are counted by place and race first; only these
    counts are joined with the rates and emit one row per dimension."""
    rates = county_rates(unemployment).select("state_id", "county", "unemployment_rate")
    counted = incidents.groupBy("state_id", "county", "city", "race").agg(F.count(F.lit(1)).alias("n"))
    inc = counted.join(rates, ["state_id", "county"], "left")
    null = F.lit(None).cast("string")
    dims = F.array(
        F.struct(F.lit("city").alias("dimension"), F.col("state_id").alias("state_id"), F.col("city").alias("value")),
        F.struct(F.lit("race").alias("dimension"), null.alias("state_id"), F.col("race").alias("value")),
        F.struct(
            F.lit("unemployment_band").alias("dimension"),
            null.alias("state_id"),
            F.floor("unemployment_rate").cast("bigint").cast("string").alias("value"),
        ),
    )
    return (
        inc.select("n", F.inline(dims))
        .groupBy("dimension", "state_id", "value")
        .agg(F.sum("n").alias("incidents"))
    )


def _level(n_dims: int):
    """Depth of a roll-up row: 0 for full detail, ``n`` for the grand total."""
    return F.bit_count(F.grouping_id()).cast("int")


def incident_rollup(incidents: DataFrame) -> DataFrame:
    """Incident counts with subtotals down state, county and city.  ``level``
    tells subtotal rows from NULL data values.  Cities are counted first, so
    subtotals add up counts and not incidents."""
    cities = incidents.groupBy("state_id", "county", "city").agg(F.count(F.lit(1)).alias("n"))
    return (
        cities.rollup("state_id", "county", "city")
        .agg(F.sum("n").alias("incidents"), _level(3).alias("level"))
        .select("state_id", "county", "city", "level", "incidents")
    )


def mental_health_by_area(incidents: DataFrame) -> DataFrame:
    """Incidents and mental-illness-related incidents by county, with state
    subtotals (level 1) and a grand total (level 2), added up from counties."""
    counties = incidents.groupBy("state_id", "county").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("mental_illness")).alias("ill")
    )
    return (
        counties.rollup("state_id", "county")
        .agg(
            F.sum("n").alias("incidents"),
            F.sum("ill").alias("mental_health_incidents"),
            _level(2).alias("level"),
        )
        .select("state_id", "county", "level", "incidents", "mental_health_incidents")
    )


def county_figures(cities: DataFrame, demographics: DataFrame, unemployment: DataFrame, year: str = "2010") -> DataFrame:
    """One row per county of the city list: census population of one year and
    the county's unemployment figures."""
    pop = (
        demographics.filter(F.col("year") == year)
        .groupBy("state_id", "county")
        .agg(F.sum("population").alias("population"))
    )
    counties = cities.select("state_id", "county").distinct()
    return counties.join(pop, ["state_id", "county"], "left").join(county_rates(unemployment), ["state_id", "county"], "left")


def county_profile(
    cities: DataFrame,
    incidents: DataFrame,
    demographics: DataFrame,
    unemployment: DataFrame,
    year: str = "2010",
) -> DataFrame:
    """One row per county of the city list: incidents, census population of
    one year, the county's unemployment figures and incidents per 100,000."""
    inc = incidents.groupBy("state_id", "county").agg(F.count(F.lit(1)).alias("incidents"))
    out = (
        county_figures(cities, demographics, unemployment, year)
        .join(inc, ["state_id", "county"], "left")
        .withColumn("incidents", F.coalesce(F.col("incidents"), F.lit(0)).cast("bigint"))
    )
    return out.select(
        "state_id",
        "county",
        "incidents",
        "population",
        "unemployment_count",
        "unemployment_rate",
        _per_100k().alias("per_100k"),
    )


def state_summary(
    cities: DataFrame, current: DataFrame, demographics: DataFrame, year: str = "2010"
) -> DataFrame:
    """One row per state code of the city list: current incidents, census
    population of one year and incidents per 100,000 residents."""
    states = cities.groupBy("state_id").agg(F.min("state_name").alias("state_name"))
    inc = current.groupBy(F.col("state").alias("state_id")).agg(F.count(F.lit(1)).alias("incidents"))
    pop = (
        demographics.filter(F.col("year") == year)
        .groupBy("state_id")
        .agg(F.sum("population").alias("population"))
    )
    out = (
        states.join(inc, "state_id", "left")
        .join(pop, "state_id", "left")
        .withColumn("incidents", F.coalesce(F.col("incidents"), F.lit(0)).cast("bigint"))
    )
    return out.select("state_id", "state_name", "incidents", "population", _per_100k().alias("per_100k"))


def incidents_by_agency_type(bridge: DataFrame) -> DataFrame:
    """Distinct incidents per agency state and type, counting every agency
    involved; an incident with agencies of two types counts under both."""
    return (
        bridge.select("agency_state", "agency_type", "incident_id")
        .distinct()
        .groupBy("agency_state", "agency_type")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )


def victims_per_capita_by_age_band(
    current: DataFrame, census: DataFrame, cities: DataFrame, year: str = "2010", top_band: int = 85
) -> DataFrame:
    """Victims per 100,000 residents by state and five-year age band against
    the all-race census rows of one year; ages above the top band join it."""
    pop = (
        census.filter(
            (F.col("year") == year)
            & F.col("race").isNull()
            & F.col("sex").isNotNull()
            & F.col("min_age").isNotNull()
        )
        .groupBy("state_name", plain_int("min_age").alias("min_age"))
        .agg(F.sum(plain_int("population")).alias("population"))
        .join(state_lookup(cities), "state_name")
        .groupBy("state_id", "min_age")
        .agg(F.sum("population").alias("population"))
    )
    band = F.least(F.floor(F.col("age") / 5) * 5, F.lit(top_band)).cast("int")
    inc = (
        current.filter(F.col("age").isNotNull() & F.col("state").isNotNull())
        .groupBy(F.col("state").alias("state_id"), band.alias("min_age"))
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    out = pop.join(inc, ["state_id", "min_age"], "left").withColumn(
        "incidents", F.coalesce(F.col("incidents"), F.lit(0)).cast("bigint")
    )
    return out.select("state_id", "min_age", "incidents", "population", _per_100k().alias("per_100k"))


def orphan_agency_references(current: DataFrame, agencies: DataFrame) -> DataFrame:
    """Agency references in current incidents that are not plain integers or
    that name no known agency."""
    refs = agency_refs(current)
    is_number = F.col("agency_ref").rlike(DIGITS_PATTERN)
    bad_text = refs.filter(~is_number).select(
        "incident_id", "agency_ref", F.lit("not_an_integer").alias("reason")
    )
    known = agencies.select(F.col("id").alias("agency_id"))
    unknown = (
        refs.filter(is_number)  # one too long for an id names no agency either
        .join(known, "agency_id", "left_anti")
        .select("incident_id", "agency_ref", F.lit("unknown_agency").alias("reason"))
    )
    return bad_text.unionByName(unknown).distinct()


def agency_total_reconciliation(agencies: DataFrame, bridge: DataFrame) -> DataFrame:
    """Each agency's own death total beside the number of current incidents
    that list it, and their difference."""
    linked = bridge.groupBy("agency_id").agg(F.count_distinct("incident_id").alias("linked_incidents"))
    out = agencies.select("id", "name", "total_shootings").join(
        linked.withColumnRenamed("agency_id", "id"), "id", "left"
    )
    out = out.withColumn("linked_incidents", F.coalesce(F.col("linked_incidents"), F.lit(0)).cast("bigint"))
    return out.select(
        "id",
        "name",
        "total_shootings",
        "linked_incidents",
        (F.col("total_shootings").cast("bigint") - F.col("linked_incidents")).alias("difference"),
    )


def unmatched_incident_cities(current: DataFrame, cities: DataFrame) -> DataFrame:
    """Incident (state, city) pairs with no exact match in the city list,
    with a flag telling whether a trimmed, case-folded match exists."""
    exact = cities.select(F.col("state_id").alias("state"), "city").distinct()
    unmatched = (
        current.groupBy("state", "city")
        .agg(F.count(F.lit(1)).alias("incidents"))
        .join(exact, ["state", "city"], "left_anti")
    )
    norm = (
        cities.select("state_id", F.explode(F.array("city", "city_ascii")).alias("c"))
        .select(F.col("state_id").alias("_s"), F.lower(F.trim("c")).alias("_c"))
        .filter(F.col("_c").isNotNull())
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    keyed = unmatched.withColumn("_s", F.upper(F.trim("state"))).withColumn("_c", F.lower(F.trim("city")))
    out = keyed.join(norm, ["_s", "_c"], "left")
    return out.select(
        "state", "city", "incidents", F.coalesce(F.col("_hit"), F.lit(False)).alias("normalized_match")
    )


EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1, lon1, lat2, lon2):
    """Haversine distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def incident_location_check(current: DataFrame, cities: DataFrame, max_km: float = 100.0) -> DataFrame:
    """Incidents lying more than ``max_km`` from every city of the same name
    in their state; swapped coordinates typically show up here."""
    inc = current.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.col("id").alias("incident_id"),
        "state",
        "city",
        F.col("latitude").cast("double").alias("lat1"),
        F.col("longitude").cast("double").alias("lon1"),
    )
    cty = (
        cities.select(
            F.col("state_id").alias("state"),
            "city",
            F.col("lat").try_cast("double").alias("lat2"),
            F.col("lng").try_cast("double").alias("lon2"),
        )
        .filter(F.col("lat2").isNotNull() & F.col("lon2").isNotNull())
        .distinct()
    )
    d = inc.join(cty, ["state", "city"]).withColumn(
        "d", great_circle_km(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2"))
    )
    nearest = d.groupBy("incident_id", "state", "city").agg(F.min("d").alias("distance_km"))
    return nearest.filter(F.col("distance_km") > max_km)


SEGMENT_KEYS = ("state_name", "county_name", "race", "min_age", "max_age", "year")


def census_subtotal_check(census: DataFrame) -> DataFrame:
    """All-sexes subtotal rows whose population differs from the sum of the
    matching male and female rows (or that have no such rows)."""
    rows = census.distinct()
    pop = plain_int("population", "bigint")
    subtotals = rows.filter(
        F.col("sex").isNull() & F.col("race").isNotNull() & pop.isNotNull()
    ).select(*SEGMENT_KEYS, pop.alias("reported"))
    parts = (
        rows.filter(F.col("sex").isNotNull())
        .groupBy(*[F.col(k).alias(f"p_{k}") for k in SEGMENT_KEYS])
        .agg(F.sum(pop).alias("parts_sum"))
    )
    cond = [subtotals[k].eqNullSafe(parts[f"p_{k}"]) for k in SEGMENT_KEYS]
    joined = subtotals.join(parts, cond, "left")
    return joined.filter(
        F.col("parts_sum").isNull() | (F.col("reported") != F.col("parts_sum"))
    ).select(*SEGMENT_KEYS, "reported", "parts_sum")


def county_coverage_report(cities: DataFrame, demographics: DataFrame, unemployment: DataFrame) -> DataFrame:
    """Which production sources know each (state_id, county), after the
    county-name cleaning of the production tables."""
    tagged = (
        cities.select("state_id", "county", F.lit(1).alias("s"))
        .unionByName(demographics.select("state_id", "county", F.lit(2).alias("s")))
        .unionByName(
            unemployment.filter(F.col("area_type") == "04").select("state_id", "county", F.lit(3).alias("s"))
        )
    )
    return tagged.groupBy("state_id", "county").agg(
        F.max(F.col("s") == 1).alias("in_cities"),
        F.max(F.col("s") == 2).alias("in_census"),
        F.max(F.col("s") == 3).alias("in_unemployment"),
    )


# Incident race labels and the census race label each one is compared with.
# Census race groups overlap (Hispanic or Latino people are also counted in
# a race group), so the rates are indicative, not a partition.
RACE_CROSSWALK = (
    ("White", "WHITE", "prefix"),
    ("Black", "BLACK", "prefix"),
    ("Asian", "ASIAN", "prefix"),
    ("Native", "AMERICAN INDIAN", "prefix"),
    ("Hispanic", "HISPANIC OR LATINO", "exact"),
)


def census_crosswalk_label(c: str = "race"):
    """Incident race label matching a census race text, NULL when none."""
    col = F.upper(c)
    expr = None
    for label, text, how in RACE_CROSSWALK:
        cond = col.startswith(text) if how == "prefix" else col == text
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def race_rate_by_state(
    current: DataFrame, census: DataFrame, cities: DataFrame, year: str = "2010"
) -> DataFrame:
    """Incidents per 100,000 residents by state and race, comparing each
    production incident race label with its census counterpart (leaf rows of
    one census year, the open band of 85 and over included).  A group that
    the census counts in only some of a state's counties has no population
    and no rate there.  Labels without a census counterpart (Other, Not
    Documented) are left out, and so are states without census rows."""
    from civicflow.functions.recode import incident_race_single
    from civicflow.operators.conform import leaf_rows

    leaves = (
        leaf_rows(census, ("race", "sex", "min_age"))
        .filter(F.col("year") == year)
        .select("state_name", "county_name", census_crosswalk_label().alias("race"), plain_int("population").alias("p"))
        .join(state_lookup(cities), "state_name")
    )
    counties = leaves.groupBy("state_id").agg(F.count_distinct("county_name").alias("all_counties"))
    groups = leaves.filter(F.col("race").isNotNull()).groupBy("state_id", "race").agg(
        F.sum("p").alias("p"), F.count_distinct("county_name").alias("counties")
    )
    inc = (
        current.groupBy(F.col("state").alias("state_id"), incident_race_single("race").alias("race"))
        .agg(F.count(F.lit(1)).alias("incidents"))
        .filter(F.col("race").isin([label for label, _, _ in RACE_CROSSWALK]))
    )
    out = groups.join(inc, ["state_id", "race"], "full").join(counties, "state_id").withColumns(
        {
            "incidents": F.coalesce(F.col("incidents"), F.lit(0)).cast("bigint"),
            "population": F.when(F.col("counties") == F.col("all_counties"), F.col("p")),
        }
    )
    return out.select("state_id", "race", "incidents", "population", _per_100k().alias("per_100k"))


def agency_state_mismatch(current: DataFrame, agencies: DataFrame) -> DataFrame:
    """Links between a current incident and a listed agency of another state
    (letter case doesn't count; incidents without a state are left out).
    Federal and state agencies explain some; the rest are integration
    errors in the agency lists."""
    items = current.filter(F.col("state").isNotNull()).select(
        F.col("id").alias("incident_id"),
        F.col("state").alias("incident_state"),
        F.explode(F.split(F.col("agency_ids"), ";")).alias("item"),
    )
    refs = (
        items.select("incident_id", "incident_state", F.trim("item").alias("ref"))
        .filter(F.col("ref").rlike(DIGITS_PATTERN))
        .select("incident_id", "incident_state", F.col("ref").try_cast("bigint").alias("agency_id"))
        .distinct()
    )
    ag = agencies.select(F.col("id").alias("agency_id"), F.col("state").alias("agency_state"), F.col("type").alias("agency_type"))
    return refs.join(ag, "agency_id").filter(F.upper("incident_state") != F.upper("agency_state")).select(
        "incident_id", "incident_state", "agency_id", "agency_state", "agency_type"
    )
