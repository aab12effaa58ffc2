"""Incident counts that are kept up to date by what changed.

Counts are held per state, county, city and race.  A change of an incident's
version is a row less in its old group and one more in its new group, so a
delivery gives a few rows to add and everything else stays as it is.  The
unemployment band is joined when counts are read: new figures need no recount.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.functions.recode import incident_race_single
from civicflow.operators.reports import county_rates

GROUP = ("state_id", "county", "city", "race")
COUNTS = ("incidents", "mental_health_incidents")
COUNTS_SCHEMA = "state_id string, county string, city string, race string, incidents bigint, mental_health_incidents bigint"


def group_of(weight: int) -> Column:
    """An incident's group, with its weight in each of the counts."""
    unwell = F.coalesce(F.col("mental_illness"), F.lit(False)).cast("bigint") * weight
    fields = (F.col("state"), F.col("county"), F.col("city"), incident_race_single("race"), F.lit(weight).cast("bigint"), unwell)
    return F.struct(*(f.alias(name) for f, name in zip(fields, (*GROUP, *COUNTS))))


def added_up(counts: DataFrame) -> DataFrame:
    """One row per group; groups without incidents are left out."""
    sums = counts.groupBy(*GROUP).agg(*(F.sum(c).alias(c) for c in COUNTS))
    return sums.filter(" or ".join(f"{c} != 0" for c in COUNTS))


def count_all(current: DataFrame) -> DataFrame:
    """Counts of current incidents."""
    return added_up(current.select(F.inline(F.array(group_of(1)))))


def count_moves(current: DataFrame, versions: DataFrame) -> DataFrame:
    """What ``versions``, one per id, change in the counts of ``current``.
    A version that isn't newer than the current one changes nothing."""
    old = current.select("id", F.col("loaded_at").alias("old_at"), group_of(-1).alias("old"))
    new = versions.select("id", "loaded_at", group_of(1).alias("new"))
    moved = new.join(old, "id", "left").filter("old_at is null or loaded_at > old_at")
    return added_up(moved.select(F.inline(F.array_compact(F.array("new", "old")))))


def dashboard_counts(counts: DataFrame, unemployment: DataFrame) -> DataFrame:
    """Counts by city (with its state), race and unemployment band, for each
    choice of these dimensions, from none to all.

    ``by_city``, ``by_race`` and ``by_band`` tell the chosen ones; the others'
    columns are NULL, which is also a value of its own in a chosen one.  The
    band is the whole percent of the county's unemployment rate.
    """
    band = F.floor("unemployment_rate").cast("bigint").cast("string").alias("unemployment_band")
    rates = county_rates(unemployment).select("state_id", "county", band)
    parts = {"by_city": ["state_id", "city"], "by_race": ["race"], "by_band": ["unemployment_band"]}
    columns = [c for part in parts.values() for c in part]
    sums = [F.sum(c).alias(c) for c in COUNTS]
    finest = counts.join(rates, ["state_id", "county"], "left").groupBy(*columns).agg(*sums)
    choices = [[F.col(c) for part, kept in zip(parts.values(), choice) if kept for c in part] for choice in product((True, False), repeat=3)]
    flags = [(F.grouping(part[-1]) == 0).alias(name) for name, part in parts.items()]
    found = finest.groupingSets(choices, *columns).agg(*flags, *sums)
    return found.filter("incidents is not null").select(*parts, *columns, *COUNTS)
