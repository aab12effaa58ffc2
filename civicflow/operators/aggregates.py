"""Frequency tables, census sums, rankings and top-k reports.

Every count and sum is a partial-plus-final hash aggregate, so hot groups
(one state, one weapon) are combined map-side before the shuffle.  Rankings
run over already-aggregated rows whose number is bounded by the number of
counties, states or agency types, never over raw rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions.recode import census_race_notebook, incident_race_multi
from civicflow.functions.text import plain_int, strict_date
from civicflow.operators.conform import leaf_rows
from civicflow.operators.positions import with_positions

MAIN_AGENCY_TYPES = ("local_police", "sheriff", "state_police", "federal")
VALUE_COUNT_COLUMNS = ("mental_illness", "armed_with", "flee", "race_source")


def value_counts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Frequency table of several columns in one scan and one shuffle:
    ``column_name, value, incidents``.  NULL is a value of its own; booleans
    are written ``true``/``false``."""
    columns = list(columns)
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in columns
        ]
    )
    return (
        df.select(F.inline(pairs))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )


def incident_value_counts(current: DataFrame, columns: Iterable[str] = VALUE_COUNT_COLUMNS) -> DataFrame:
    """Frequency tables of mental_illness, armed_with, flee and race_source
    over current incidents, raw values compared exactly."""
    return value_counts(current, columns)


def incident_race_counts(current: DataFrame) -> DataFrame:
    """Number of current incidents per multi-race label."""
    return (
        current.select(incident_race_multi("race").alias("race"))
        .groupBy("race")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )


def agency_totals_by_state(
    agencies: DataFrame, types: Iterable[str] = MAIN_AGENCY_TYPES, k: int = 10
) -> DataFrame:
    """For each agency type, the ``k`` states with the largest summed death
    totals (ties by state), answered for all types in one scan."""
    types = list(types)
    sums = (
        agencies.filter(F.col("type").isin(types) & F.col("total_shootings").isNotNull())
        .groupBy("type", "state")
        .agg(F.sum("total_shootings").alias("total_shootings"))
    )
    w = Window.partitionBy("type").orderBy(F.col("total_shootings").desc(), F.col("state").asc())
    return (
        sums.withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= k)
        .select("type", F.col("position").cast("int"), "state", "total_shootings")
    )


def county_population(census: DataFrame, year: str = "2010") -> DataFrame:
    """Leaf-row population of one census year per raw (state, county) text.
    Repeated rows are summed as they come; Puerto Rico stays."""
    return (
        leaf_rows(census)
        .filter(F.col("year") == year)
        .groupBy("state_name", "county_name")
        .agg(F.sum(plain_int("population")).alias("population"))
    )


def population_by_segment(census: DataFrame, year: str = "2010") -> DataFrame:
    """Population of one census year by state, county, sex and exploration
    race label; raw labels sharing a prefix add into one row."""
    return (
        leaf_rows(census)
        .filter(F.col("year") == year)
        .groupBy("state_name", "county_name", "sex", census_race_notebook("race").alias("race"))
        .agg(F.sum(plain_int("population")).alias("population"))
    )


def county_drilldown(
    census: DataFrame, state_name: str, county_name: str, year: str = "2010"
) -> DataFrame:
    """One county's population by sex and race label, largest first, with
    its position (ties by sex, then race, NULL race last)."""
    one = census.filter((F.col("state_name") == state_name) & (F.col("county_name") == county_name))
    seg = population_by_segment(one, year).select("sex", "race", "population")
    w = Window.orderBy(
        F.col("population").desc_nulls_last(), F.col("sex").asc(), F.col("race").asc_nulls_last()
    )
    return seg.withColumn("position", F.row_number().over(w).cast("int"))


def population_by_race(demographics: DataFrame, state: str, year: str = "2010") -> DataFrame:
    """For one state, production population per county and race of one
    census year, summed over gender and over split rows."""
    return (
        demographics.filter((F.col("state_id") == state) & (F.col("year") == year))
        .groupBy("state_name", "county", "race")
        .agg(F.sum("population").alias("population"))
    )


def rank_counties(county_pop: DataFrame) -> DataFrame:
    """Ranks counties by population, largest first; ties share a rank and
    leave a gap, NULL populations share the last rank.

    The input holds one row per county, so the single ordered partition a
    global rank needs stays as small as the county list.
    """
    w = Window.orderBy(F.col("population").desc_nulls_last())
    return county_pop.select(
        F.rank().over(w).cast("int").alias("rank"), "state_name", "county_name", "population"
    )


def top_agencies(agencies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` agencies with the largest death totals, ties by id.  Each
    partition keeps only its own top ``k`` before the final merge."""
    w = Window.orderBy(F.col("total_shootings").desc(), F.col("id").asc())
    return (
        agencies.filter(F.col("total_shootings").isNotNull())
        .withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= k)
        .select(F.col("position").cast("int"), "id", "name", "type", "state", "total_shootings")
    )


def agency_name_search(agencies: DataFrame, text: str) -> DataFrame:
    """Agencies whose name contains ``text`` (case-sensitive), numbered by
    total deaths descending, NULL totals last, ties by id."""
    found = agencies.filter(F.col("name").contains(text)).select("id", "name", "state", "total_shootings")
    order = [F.col("total_shootings").desc_nulls_last(), F.col("id").asc()]
    return with_positions(found, order).withColumn("position", F.col("position").cast("int"))


def census_race_labels(census: DataFrame) -> DataFrame:
    """Distinct exploration race labels over all census rows, NULL included."""
    return census.select(census_race_notebook("race").alias("race")).distinct()


def census_rows_by_year(census: DataFrame) -> DataFrame:
    """Row count per census year text, all rows counted, in one pass."""
    return census.groupBy("year").agg(F.count(F.lit(1)).alias("row_count"))


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each named table, as one union of global counts."""
    parts = [
        df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def undocumented_race_incidents(current: DataFrame) -> DataFrame:
    """Current incidents whose multi-race label is ``Not Documented``."""
    return current.filter(incident_race_multi("race") == "Not Documented").select(
        "id",
        "name",
        F.col("race").alias("raw_race"),
        "state",
        "city",
        strict_date("date").alias("date"),
    )


def incidents_missing_flee(current: DataFrame) -> DataFrame:
    """Current incidents with a NULL flee status, found before any default
    is filled in."""
    return current.filter(F.col("flee").isNull()).select(
        "id", "name", "state", "city", "threat_level", strict_date("date").alias("date")
    )


def split_items(c: str, sep: str = ";"):
    """Items of a separated list, trimmed of spaces."""
    return F.transform(F.split(F.col(c), sep), lambda x: F.trim(x))


def weapon_counts(current: DataFrame) -> DataFrame:
    """Incidents per weapon; ``gun;knife`` counts under both, a NULL entry is
    one NULL weapon, empty items drop."""
    items = F.when(F.col("armed_with").isNull(), F.array(F.lit(None).cast("string"))).otherwise(
        F.filter(split_items("armed_with"), lambda x: x != "")
    )
    pairs = current.select("id", F.explode(items).alias("weapon")).distinct()
    return pairs.groupBy("weapon").agg(F.count(F.lit(1)).alias("incidents"))


FLEE_BUCKETS = (("flee_not", "not"), ("flee_foot", "foot"), ("flee_car", "car"), ("flee_other", "other"), ("flee_na", "N/A"))


def incident_crosstab(incidents: DataFrame) -> DataFrame:
    """Threat level against flee status over production incidents; the six
    flee columns add up to ``total``."""
    known = [v for _, v in FLEE_BUCKETS]
    aggs = [F.count_if(F.col("flee") == v).alias(name) for name, v in FLEE_BUCKETS]
    aggs.append(F.count_if(~F.col("flee").isin(known) | F.col("flee").isNull()).alias("flee_else"))
    aggs.append(F.count(F.lit(1)).alias("total"))
    return incidents.groupBy("threat_level").agg(*aggs)


def body_camera_rate_by_year(incidents: DataFrame) -> DataFrame:
    """Per incident year, production incidents and the share with a body
    camera reported (NULL counts as not reported)."""
    return (
        incidents.filter(F.col("date").isNotNull())
        .groupBy(F.year("date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.count_if(F.col("body_camera")).alias("with_body_camera"),
        )
        .withColumn("share", F.col("with_body_camera") / F.col("incidents"))
    )


def incidents_by_month(current: DataFrame) -> DataFrame:
    """Current incidents per state (as delivered) and calendar month of a
    valid incident date."""
    d = strict_date("date")
    return (
        current.select("state", F.trunc(d, "month").alias("month"))
        .filter(F.col("month").isNotNull())
        .groupBy("state", "month")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )


def rolling_incident_trend(by_month: DataFrame, months: int = 12) -> DataFrame:
    """Adds the trailing ``months``-month total per state; missing months
    count zero because the frame is a range over a month index."""
    idx = F.year("month") * 12 + F.month("month")
    w = Window.partitionBy("state").orderBy("_m").rangeBetween(-(months - 1), 0)
    return (
        by_month.withColumn("_m", idx)
        .withColumn("rolling_12", F.sum("incidents").over(w))
        .select("state", "month", "incidents", "rolling_12")
    )


def column_fill(df: DataFrame) -> DataFrame:
    """Non-NULL count of every column and the row total, from one global
    aggregate unpivoted into one row per column."""
    names = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count(F.col(c)).alias(f"_f{i}") for i, c in enumerate(names)],
    )
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_f{i}").alias("filled")) for i, c in enumerate(names)]
    )
    return agg.select(F.inline(pairs), F.col("_total").alias("total"))


def agency_ori_codes(agencies: DataFrame) -> DataFrame:
    """One row per agency and ORI code, with the number of distinct agencies
    listing the code."""
    pairs = (
        agencies.select(F.col("id").alias("agency_id"), F.explode(split_items("oricodes")).alias("ori"))
        .filter(F.col("ori") != "")
        .distinct()
    )
    shared = pairs.groupBy("ori").agg(F.count(F.lit(1)).cast("int").alias("shared_by"))
    return pairs.join(shared, "ori").select("agency_id", "ori", "shared_by")


def zip_city_lookup(cities: DataFrame) -> DataFrame:
    """Zip code to city from the city list, with the number of distinct
    cities claiming each zip."""
    rows = (
        cities.select(
            F.explode(F.split(F.col("zips"), r"\s+")).alias("zip"),
            F.col("id").alias("city_id"),
            "city",
            "state_id",
        )
        .filter(F.col("zip") != "")
        .distinct()
    )
    shared = (
        rows.select("zip", "city_id").distinct()
        .groupBy("zip")
        .agg(F.count(F.lit(1)).cast("int").alias("cities_sharing"))
    )
    return rows.join(shared, "zip").select("zip", "city_id", "city", "state_id", "cities_sharing")


def largest_county_drilldown(census: DataFrame, state_name: str, year: str = "2010") -> DataFrame:
    """``county_drilldown`` of the state's most populous county (leaf rows
    of that year; ties by county name), chosen by Spark from the data."""
    in_state = census.filter(F.col("state_name") == state_name)
    top = (
        county_population(in_state, year)
        .withColumn(
            "_r",
            F.row_number().over(
                Window.orderBy(F.col("population").desc_nulls_last(), F.col("county_name").asc())
            ),
        )
        .filter(F.col("_r") == 1)
        .select("county_name")
    )
    one = in_state.join(top, "county_name", "left_semi")
    seg = population_by_segment(one, year).select("sex", "race", "population")
    w = Window.orderBy(
        F.col("population").desc_nulls_last(), F.col("sex").asc(), F.col("race").asc_nulls_last()
    )
    return seg.withColumn("position", F.row_number().over(w).cast("int"))
