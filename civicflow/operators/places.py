"""The county of each incident, as a FIPS code that joins the sources.

Names are tried first, then the nearest listed place.  For that, places and
incidents are dealt to cubes of 100 km in space, not to cells of latitude and
longitude: a point within 100 km lies in the same cube or one that touches it,
also near the poles and where longitudes jump from 180 to -180.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.operators.reports import EARTH_RADIUS_KM, great_circle_km

MAX_KM = 100.0
AXES = ("x", "y", "z")


def name_of(c: str) -> Column:
    """A name without outer spaces, in lower case."""
    return F.lower(F.trim(c))


def county_name_of(c: str) -> Column:
    """A county's name like :func:`name_of`, without one final `` county``."""
    return F.regexp_replace(name_of(c), r" county\z", "")


def only_county(places: DataFrame, name: Column) -> DataFrame:
    """``state_key, name, fips`` of the names that one county alone has in its
    state.  ``name`` may be an array of names."""
    named = places.select("state_key", name.alias("name"), "fips").filter("state_key is not null and name is not null")
    counties = named.groupBy("state_key", "name").agg(F.min("fips").alias("fips"), F.max("fips").alias("last"))
    return counties.filter("fips = last").drop("last")


def cube(latitude: str, longitude: str) -> dict[str, Column]:
    """The numbers of the cube that a point on the sphere lies in."""
    lat, lng = F.radians(latitude), F.radians(longitude)
    at = (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    return {axis: F.floor(part * EARTH_RADIUS_KM / MAX_KM).cast("int") for axis, part in zip(AXES, at)}


def nearest_county(points: DataFrame, places: DataFrame) -> DataFrame:
    """``id, fips`` of the nearest place within 100 km of each point, in its
    state if it has one; among equally near places the smallest code counts.

    Places, the smaller side, are copied to the 27 cubes around them; a point is
    in one cube.  The distances to a point's places are reduced before they are
    exchanged by its id.
    """
    located = places.filter("lat is not null and lng is not null and not isnan(lat) and not isnan(lng)")
    located = located.select("state_key", "fips", "lat", "lng").distinct().withColumns(cube("lat", "lng"))
    for axis in AXES:
        located = located.withColumn(axis, F.explode(F.array(*(F.col(axis) + step for step in (-1, 0, 1)))))
    located = located.withColumnRenamed("state_key", "place_state")
    near = points.withColumns(cube("latitude", "longitude")).join(located, list(AXES))
    near = near.filter("state_key is null or state_key = place_state")
    km = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lng"))
    nearest = near.select("id", F.struct(km.alias("km"), "fips").alias("place")).filter(F.col("place.km") <= MAX_KM)
    return nearest.groupBy("id").agg(F.min("place").getField("fips").alias("fips"))


def incident_county(current: DataFrame, cities: DataFrame) -> DataFrame:
    """``id, county_fips, method`` per current incident.

    The first of these that gives exactly one code counts: ``county``, the
    places of the incident's state whose county has its county's name; ``city``,
    those with its city's name; ``location``, the nearest place.  Otherwise the
    code is NULL and the method ``none``.
    """
    places = cities.filter("county_fips is not null").select(
        F.col("county_fips").alias("fips"),
        name_of("state_id").alias("state_key"),
        county_name_of("county_name").alias("county_key"),
        F.array(name_of("city"), name_of("city_ascii")).alias("city_keys"),
        F.col("lat").try_cast("double").alias("lat"),
        F.col("lng").try_cast("double").alias("lng"),
    )
    incidents = current.select(
        "id",
        name_of("state").alias("state_key"),
        county_name_of("county").alias("county_key"),
        name_of("city").alias("city_key"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
    )
    by_county = only_county(places, F.col("county_key")).toDF("state_key", "county_key", "by_county")
    by_city = only_county(places, F.explode("city_keys")).toDF("state_key", "city_key", "by_city")
    named = incidents.join(by_county, ["state_key", "county_key"], "left").join(by_city, ["state_key", "city_key"], "left")
    unnamed = named.filter("by_county is null and by_city is null and not isnan(latitude) and not isnan(longitude)")
    nearest = nearest_county(unnamed.select("id", "state_key", "latitude", "longitude"), places)
    found = named.select("id", "by_county", "by_city").join(nearest.withColumnRenamed("fips", "by_location"), "id", "left")
    ways = ("county", "city", "location")
    method = F.coalesce(*(F.when(F.col(f"by_{way}").isNotNull(), way) for way in ways), F.lit("none"))
    return found.select("id", F.coalesce(*(f"by_{way}" for way in ways)).alias("county_fips"), method.alias("method"))
