"""Named jobs over a folder of raw input tables.

Each function takes a Spark session and the folder holding the raw tables
(``shootings``, ``agencies``, ``us_cities``, ``census_segments``,
``unemployment_responses``, ``state_codes`` as Parquet) plus optional
parameters, and returns a DataFrame.  Jobs that write (loads, exports,
streams) take target folders; without one they use a fresh folder under the
session's shared checkpoint directory.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.operators import aggregates as agg
from civicflow.operators import conform as cf
from civicflow.operators import joins as jn
from civicflow.operators import places as pl
from civicflow.operators import quality as qa
from civicflow.operators import reports as rp
from civicflow.operators.incidents import current_incidents, current_incidents_of_state, typed_incidents
from civicflow.sources import unemployment as ue
from civicflow.sources.files import folder_bytes
from civicflow.tables import RAW_TABLES, read_table

DEFAULT_STATE = "CA"
DEFAULT_STATE_NAME = "California"
DEFAULT_YEAR = "2010"
CLUSTER_TASK_BYTES = 16 << 20


class Inputs:
    """Raw tables of one folder and the derived frames most jobs share.

    Frames are built lazily and only once per job, so a job that reads the
    current incidents twice plans one lineage for both.
    """

    def __init__(self, spark: SparkSession, base_dir: str, current_table: str | None = None):
        """``current_table`` names a maintained current-incidents table
        (see ``civicflow.plans.upsert``); when given, current incidents are
        read from it instead of being picked from all deliveries, which
        saves a full shuffle of the incident feed per job."""
        self.spark = spark
        self.base_dir = base_dir
        self.current_table = current_table

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def shootings(self) -> DataFrame:
        return self.raw("shootings")

    @cached_property
    def current(self) -> DataFrame:
        if self.current_table is not None:
            from civicflow.plans.upsert import read_current_raw

            return read_current_raw(self.spark, self.current_table)
        return current_incidents(self.shootings)

    @cached_property
    def agencies_raw(self) -> DataFrame:
        return self.raw("agencies")

    @cached_property
    def cities_raw(self) -> DataFrame:
        return self.raw("us_cities")

    @cached_property
    def census(self) -> DataFrame:
        return self.raw("census_segments")

    @cached_property
    def responses(self) -> DataFrame:
        return self.raw("unemployment_responses")

    @cached_property
    def state_codes(self) -> DataFrame:
        return self.raw("state_codes")

    @cached_property
    def staged_unemployment(self) -> DataFrame:
        return ue.stage_unemployment(self.responses, self.state_codes)

    @cached_property
    def incidents(self) -> DataFrame:
        return cf.conform_incidents(self.current)

    @cached_property
    def agencies(self) -> DataFrame:
        return cf.conform_agencies(self.agencies_raw)

    @cached_property
    def cities(self) -> DataFrame:
        return cf.conform_cities(self.cities_raw)

    @cached_property
    def demographics(self) -> DataFrame:
        return cf.conform_demographics(self.census, self.cities_raw)

    @cached_property
    def unemployment(self) -> DataFrame:
        return cf.conform_unemployment(self.staged_unemployment)

    def production(self) -> dict[str, DataFrame]:
        return {
            "incidents": self.incidents,
            "agencies": self.agencies,
            "cities": self.cities,
            "demographics": self.demographics,
            "unemployment": self.unemployment,
        }

    @cached_property
    def bridge(self) -> DataFrame:
        return jn.incident_agency_bridge(self.current, self.agencies_raw)


# ---------------------------------------------------------------- scans

def incidents_typed_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered incident row with its declared stage types."""
    return typed_incidents(Inputs(spark, base_dir).shootings)


def state_code_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct request keys of the one-line state-code list."""
    return ue.state_code_keys(Inputs(spark, base_dir).state_codes)


def unemployment_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every good landed response unnested to one row per county record."""
    return ue.unemployment_records(Inputs(spark, base_dir).responses)


def unemployment_stage_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The unemployment stage table from each key's latest good response."""
    return Inputs(spark, base_dir).staged_unemployment


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of every raw input table."""
    i = Inputs(spark, base_dir)
    return agg.table_row_counts({name: i.raw(name) for name in RAW_TABLES})


# ---------------------------------------------------------------- conform

def conform_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).incidents


def conform_agencies(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).agencies


def conform_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).cities


def conform_demographics(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).demographics


def conform_unemployment(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).unemployment


def incidents_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    return cf.incidents_normalized(Inputs(spark, base_dir).current)


def demographics_normalized(spark: SparkSession, base_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    return cf.demographics_normalized(Inputs(spark, base_dir).census, year)


def unemployment_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    return cf.unemployment_normalized(Inputs(spark, base_dir).staged_unemployment)


# ---------------------------------------------------------------- joins

def incident_agency(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return jn.incident_agency(i.current, i.agencies_raw)


def incident_agency_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).bridge


def incident_city(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return jn.incident_city(i.current, i.cities_raw)


def county_unemployment(spark: SparkSession, base_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    i = Inputs(spark, base_dir)
    return jn.county_unemployment(i.cities_raw, i.unemployment, state)


def population_unemployment(
    spark: SparkSession, base_dir: str, state: str = DEFAULT_STATE, year: str = DEFAULT_YEAR
) -> DataFrame:
    i = Inputs(spark, base_dir)
    return jn.population_unemployment(i.demographics, i.unemployment, state, year)


def incident_context(spark: SparkSession, base_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """For one state: incidents with agency, county and unemployment."""
    i = Inputs(spark, base_dir)
    current = current_incidents_of_state(i.shootings, state)
    return jn.incident_context(current, i.agencies_raw, i.cities_raw, i.staged_unemployment, state)


def incident_county(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each incident's county code, by county, city or nearest place."""
    i = Inputs(spark, base_dir)
    return pl.incident_county(i.current, i.cities_raw)


# ---------------------------------------------------------------- aggregates

def incident_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return agg.incident_value_counts(Inputs(spark, base_dir).current)


def incident_race_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return agg.incident_race_counts(Inputs(spark, base_dir).current)


def agency_totals_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return agg.agency_totals_by_state(Inputs(spark, base_dir).agencies_raw)


def county_population(spark: SparkSession, base_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    return agg.county_population(Inputs(spark, base_dir).census, year)


def population_by_segment(spark: SparkSession, base_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    return agg.population_by_segment(Inputs(spark, base_dir).census, year)


def county_drilldown(
    spark: SparkSession,
    base_dir: str,
    state_name: str = DEFAULT_STATE_NAME,
    county_name: str | None = None,
    year: str = DEFAULT_YEAR,
) -> DataFrame:
    """One county's population by sex and race.  Without a county name, the
    state's most populous county of that year is drilled into."""
    census = Inputs(spark, base_dir).census
    if county_name is not None:
        return agg.county_drilldown(census, state_name, county_name, year)
    return agg.largest_county_drilldown(census, state_name, year)


def population_by_race(
    spark: SparkSession, base_dir: str, state: str = DEFAULT_STATE, year: str = DEFAULT_YEAR
) -> DataFrame:
    return agg.population_by_race(Inputs(spark, base_dir).demographics, state, year)


def rank_counties(spark: SparkSession, base_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    return agg.rank_counties(agg.county_population(Inputs(spark, base_dir).census, year))


def top_agencies(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return agg.top_agencies(Inputs(spark, base_dir).agencies_raw, k)


def agency_name_search(spark: SparkSession, base_dir: str, text: str = "Police") -> DataFrame:
    return agg.agency_name_search(Inputs(spark, base_dir).agencies_raw, text)


def census_race_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return agg.census_race_labels(Inputs(spark, base_dir).census)


def census_rows_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return agg.census_rows_by_year(Inputs(spark, base_dir).census)


def undocumented_race_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    return agg.undocumented_race_incidents(Inputs(spark, base_dir).current)


def incidents_missing_flee(spark: SparkSession, base_dir: str) -> DataFrame:
    return agg.incidents_missing_flee(Inputs(spark, base_dir).current)


def weapon_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return agg.weapon_counts(Inputs(spark, base_dir).current)


def incident_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    return agg.incident_crosstab(Inputs(spark, base_dir).incidents)


def body_camera_rate_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return agg.body_camera_rate_by_year(Inputs(spark, base_dir).incidents)


def incidents_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return agg.incidents_by_month(Inputs(spark, base_dir).current)


def rolling_incident_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return agg.rolling_incident_trend(agg.incidents_by_month(Inputs(spark, base_dir).current))


def incident_column_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    return agg.column_fill(Inputs(spark, base_dir).current)


def agency_ori_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return agg.agency_ori_codes(Inputs(spark, base_dir).agencies_raw)


def zip_city_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return agg.zip_city_lookup(Inputs(spark, base_dir).cities_raw)


# ---------------------------------------------------------------- reports

def incidents_by_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return rp.incidents_by_dimension(i.incidents, i.unemployment)


def incident_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.incident_rollup(Inputs(spark, base_dir).incidents)


def mental_health_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.mental_health_by_area(Inputs(spark, base_dir).incidents)


def county_profile(spark: SparkSession, base_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    i = Inputs(spark, base_dir)
    return rp.county_profile(i.cities, i.incidents, i.demographics, i.unemployment, year)


def state_summary(spark: SparkSession, base_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    i = Inputs(spark, base_dir)
    return rp.state_summary(i.cities_raw, i.current, i.demographics, year)


def incidents_by_agency_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.incidents_by_agency_type(Inputs(spark, base_dir).bridge)


def victims_per_capita_by_age_band(spark: SparkSession, base_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    i = Inputs(spark, base_dir)
    return rp.victims_per_capita_by_age_band(i.current, i.census, i.cities_raw, year)


def orphan_agency_references(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return rp.orphan_agency_references(i.current, i.agencies_raw)


def agency_total_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return rp.agency_total_reconciliation(i.agencies_raw, i.bridge)


def unmatched_incident_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return rp.unmatched_incident_cities(i.current, i.cities_raw)


def incident_location_check(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return rp.incident_location_check(i.current, i.cities_raw)


def census_subtotal_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.census_subtotal_check(Inputs(spark, base_dir).census)


def county_coverage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return rp.county_coverage_report(i.cities, i.demographics, i.unemployment)


# ---------------------------------------------------------------- quality

def check_distinct_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.check_distinct_rows(Inputs(spark, base_dir).production())


def check_primary_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.check_primary_keys(Inputs(spark, base_dir).production())


def check_column_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.check_column_bounds(Inputs(spark, base_dir).production())


def check_date_format(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.check_date_format(Inputs(spark, base_dir).current)


def check_duplicate_victims(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.check_duplicate_victims(Inputs(spark, base_dir).incidents)


def quality_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    from civicflow.plans import loads

    return loads.quality_gate(spark, base_dir)


def incident_row_validation(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Current incidents breaking a validation rule, with the rules named.  All
    are written to ``quarantine_dir`` (a fresh folder under the shared directory
    by default), those that fail apart from those that pass."""
    from civicflow.operators import validation as vd
    from civicflow.session import run_dir

    i = Inputs(spark, base_dir)
    keys = ue.state_code_keys(i.state_codes)
    failed, _ = vd.quarantine_split(i.current, keys, quarantine_dir or run_dir(spark, "quarantine"))
    return vd.broken_rules(failed)


# ---------------------------------------------------------------- history

def incident_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    from civicflow.operators import history as hs

    return hs.incident_versions(Inputs(spark, base_dir).shootings)


def incident_report_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    from civicflow.operators import history as hs

    return hs.incident_report_lag(Inputs(spark, base_dir).shootings)


def incident_nowcast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly incidents reported so far and expected after late reports."""
    from civicflow.operators import history as hs

    return hs.incident_nowcast(Inputs(spark, base_dir).shootings)


def possible_duplicate_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    from civicflow.operators import history as hs

    return hs.possible_duplicate_incidents(Inputs(spark, base_dir).current)


def distinct_victims_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    from civicflow.operators import history as hs

    return hs.distinct_victims_approx(Inputs(spark, base_dir).current)


def victim_age_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    from civicflow.operators import history as hs

    return hs.victim_age_quantiles(Inputs(spark, base_dir).incidents)


def unemployment_history(spark: SparkSession, base_dir: str) -> DataFrame:
    from civicflow.operators import history as hs

    return hs.unemployment_history(Inputs(spark, base_dir).responses)


def unemployment_change(spark: SparkSession, base_dir: str) -> DataFrame:
    from civicflow.operators import history as hs

    return hs.unemployment_change(hs.unemployment_history(Inputs(spark, base_dir).responses))


def unemployment_fetch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    from civicflow.operators import history as hs

    return hs.unemployment_fetch_report(Inputs(spark, base_dir).responses)


# ---------------------------------------------------------------- statistics

def unemployment_incident_correlation(spark: SparkSession, base_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    from civicflow.operators import stats as st

    return st.unemployment_incident_correlation(county_profile(spark, base_dir, year))


def county_incident_model(spark: SparkSession, base_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    from civicflow.operators import stats as st

    return st.county_incident_model(county_profile(spark, base_dir, year))


def agency_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    from civicflow.operators import graph as gr

    i = Inputs(spark, base_dir)
    # Rows are small, so tasks are sized by the feed's files and not by what is exchanged.
    tasks = 1 + sum(folder_bytes(spark, f) for f in i.shootings.inputFiles()) // CLUSTER_TASK_BYTES
    versions = i.shootings.select("id", "loaded_at", "agency_ids").repartition(tasks, "id")
    # An incident with a single agency links none, and most are such.
    shared = current_incidents(versions).filter(F.col("agency_ids").contains(";"))
    return gr.agency_clusters(i.agencies_raw, jn.incident_agency_bridge(shared, i.agencies_raw))


# ---------------------------------------------------------------- loads and exports

def stage_load(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    from civicflow.plans import loads

    return loads.stage_load(spark, base_dir, target_dir)


def production_load(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    from civicflow.plans import loads

    return loads.production_load(spark, base_dir, target_dir)


def static_table_refresh(
    spark: SparkSession, base_dir: str, target_dir: str | None = None, force: bool = False
) -> DataFrame:
    from civicflow.plans import loads

    return loads.static_table_refresh(spark, base_dir, target_dir, force)


def incidents_partitioned_export(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    from civicflow.plans import export
    from civicflow.session import run_dir

    return export.incidents_partitioned_export(
        spark, Inputs(spark, base_dir).incidents, target_dir or run_dir(spark, "export")
    )


def incidents_current_upsert(
    spark: SparkSession, base_dir: str, table_dir: str | None = None, weeks_per_step: int | None = None
) -> DataFrame:
    """Applies the weekly deliveries, by id, to a persistent current table."""
    from civicflow.plans import upsert
    from civicflow.session import run_dir

    return upsert.apply_deliveries(
        spark, Inputs(spark, base_dir).shootings, table_dir or run_dir(spark, "current"), weeks_per_step
    )


def dashboard_counts_refresh(
    spark: SparkSession, base_dir: str, table_dir: str | None = None, weeks_per_step: int | None = 200
) -> DataFrame:
    """Applies the deliveries that the current-incidents table doesn't have yet
    and returns the dashboard's counts, which each of them changed only in the
    groups that its incidents left or entered.  The first run has years of
    deliveries to catch up with and takes ``weeks_per_step`` at a time."""
    from civicflow.operators.counts import dashboard_counts
    from civicflow.plans import upsert
    from civicflow.session import run_dir

    i, table_dir = Inputs(spark, base_dir), table_dir or run_dir(spark, "counted")
    upsert.start_counting(spark, table_dir)
    upsert.apply_deliveries(spark, i.shootings, table_dir, weeks_per_step)
    return dashboard_counts(upsert.read_counts(spark, table_dir), i.unemployment)


def dashboard_dataset(spark: SparkSession, base_dir: str, target_dir: str | None = None, year: str = DEFAULT_YEAR) -> DataFrame:
    """Every incident with its county's figures and its agencies, written as
    the table that the dashboard reads.

    Incidents, counties and agencies all start from the current incidents, so
    these are picked from the deliveries once and kept on the executors' disks,
    dealt out by id as the joins need them, until the table is written."""
    from civicflow.plans import dashboard
    from civicflow.session import run_dir

    i = Inputs(spark, base_dir)
    i.current = i.current.drop("location_precision", "race_source", "loaded_at").persist(StorageLevel.DISK_ONLY)
    try:
        figures = rp.county_figures(i.cities, i.demographics, i.unemployment, year)
        rows = dashboard.dashboard_rows(i.incidents, pl.incident_county(i.current, i.cities_raw), i.cities_raw, figures, i.bridge)
        return dashboard.write_dashboard(spark, rows, target_dir or run_dir(spark, "dashboard"))
    finally:
        i.current.unpersist()


def race_rate_by_state(spark: SparkSession, base_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    """Incidents per 100,000 residents by state and race (census crosswalk)."""
    i = Inputs(spark, base_dir)
    return rp.race_rate_by_state(i.current, i.census, i.cities_raw, year)


def agency_state_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incident-agency links that cross state lines."""
    i = Inputs(spark, base_dir)
    return rp.agency_state_mismatch(i.current, i.agencies_raw)
