"""The dashboard's dataset: every incident in the country with its context."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.sources.versions import publish_manifest, read_manifest

INCIDENT_COLUMNS = (
    "id", "name", "date", "state_id", "city", "age", "gender", "race", "armed_with", "flee",
    "threat_level", "mental_illness", "body_camera",
)


def dashboard_rows(
    incidents: DataFrame, counties: DataFrame, cities: DataFrame, figures: DataFrame, bridge: DataFrame
) -> DataFrame:
    """One row per production incident with its county's name, population and
    unemployment, and its agencies' names and types in the order of their ids.

    ``counties`` gives each incident's county code, ``figures`` each county's
    numbers and ``bridge`` the agencies of each incident.  Every one of them is
    brought to one row per incident or county before it is joined, so no
    incident is lost or repeated.  What isn't found is NULL or an empty list.
    The county's numbers repeat on each of its incidents and must not be summed.
    """
    place = F.min(F.struct("state_id", "county_name")).alias("place")
    named = cities.filter("county_fips is not null and county_name is not null").groupBy("county_fips").agg(place)
    named = named.select("county_fips", F.col("place.state_id").alias("state_id"), F.col("place.county_name").alias("county"))
    context = named.join(figures, ["state_id", "county"], "left").select(
        "county_fips", F.col("county").alias("county_name"), "population", "unemployment_count", "unemployment_rate"
    )
    agency = F.struct("agency_id", "agency_name", "agency_type")
    agencies = bridge.groupBy(F.col("incident_id").alias("id")).agg(F.sort_array(F.collect_list(agency)).alias("agencies"))
    rows = (
        incidents.select(*INCIDENT_COLUMNS)
        .join(counties.select("id", "county_fips"), "id", "left")
        .join(agencies, "id", "left")
        .join(context, "county_fips", "left")
    )
    of = lambda field: F.coalesce(F.col(f"agencies.{field}"), F.array().cast("array<string>"))
    return rows.select(
        *INCIDENT_COLUMNS,
        "county_fips",
        "county_name",
        "population",
        "unemployment_count",
        "unemployment_rate",
        of("agency_name").alias("agency_names"),
        of("agency_type").alias("agency_types"),
    )


def write_dashboard(spark: SparkSession, rows: DataFrame, target_dir: str) -> DataFrame:
    """Writes the dataset as the newest version under ``target_dir`` and reads
    it back.

    Files hold ranges of state and date, so a filter on either skips most of
    them by their statistics; a large state is spread over several files and
    small ones share one.
    """
    number, _ = read_manifest(spark, target_dir)
    run = uuid.uuid4().hex
    ranged = rows.repartitionByRange("state_id", "date", "id").sortWithinPartitions("state_id", "date")
    ranged.write.parquet(f"{target_dir}/runs/{run}")
    publish_manifest(spark, target_dir, number, {"run": run})
    return read_dashboard(spark, target_dir)


def read_dashboard(spark: SparkSession, target_dir: str) -> DataFrame:
    """The newest version of the dataset."""
    return spark.read.parquet(f"{target_dir}/runs/{read_manifest(spark, target_dir)[1]['run']}")
