"""Column functions and recodes on hand-picked odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from civicflow.functions.recode import (
    census_race_notebook,
    census_race_production,
    gender_production,
    incident_race_multi,
    incident_race_single,
)
from civicflow.functions.text import (
    county_stripped,
    float32_round1,
    monday_of,
    name_key,
    plain_int,
    strict_date,
    utc_date,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strict_date_accepts_only_iso_calendar_dates(spark):
    got = one_col(spark, ["2019-03-07", "2019-3-7", "03/07/2019", " 2019-03-07", "2021-02-30",
                          "2019-13-01", "2019-03-07\n", None], strict_date)
    assert got == [dt.date(2019, 3, 7)] + [None] * 7


def test_plain_int_rejects_commas_decimals_and_padding(spark):
    got = one_col(spark, ["1147", "1,147", "12.7", "N/A", " 12", "-3", "99999999999", None], plain_int)
    assert got == [1147, None, None, None, None, -3, None, None]


def test_rate_rounds_at_float_precision(spark):
    got = one_col(spark, ["2.25", "6.45", "6.51", "6.52", "", "N/A", "7"], float32_round1)
    assert got == [2.3, 6.4, 6.5, 6.5, None, None, 7.0]


def test_county_suffix_removed_everywhere(spark):
    got = one_col(spark, ["Elm County", "Elm County Line County", "Oak Parish", None], county_stripped)
    assert got == ["Elm", "Elm Line", "Oak Parish", None]


def test_name_key_trims_collapses_and_folds_case(spark):
    got = one_col(spark, ["  Ána  María\tLÓPEZ ", "ana maría lópez", None], name_key)
    assert got == ["ána maría lópez", "ana maría lópez", None]


def test_gender_recode_keeps_only_male(spark):
    got = one_col(spark, ["male", "female", "M", "non-binary", None], gender_production)
    assert got == ["Male", "Female", "Female", "Female", "Female"]


def test_incident_race_recodes(spark):
    assert one_col(spark, ["W", "B;H", "--", None, "w"], incident_race_single) == [
        "White", "Not Documented", "Not Documented", "Not Documented", "Not Documented"]
    assert one_col(spark, ["B;H", "b;h"], incident_race_multi) == ["Black and Hispanic", "Not Documented"]


def test_census_race_prefixes(spark):
    values = ["WHITE ALONE", "TWO OR MORE RACES", "white", None, "BLACK ALONE"]
    assert one_col(spark, values, census_race_production) == ["White", "Mixed", None, None, "Black"]
    assert one_col(spark, values, census_race_notebook)[-1] == "African American"


def test_utc_date_and_monday(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 12, 23, 30),)], "t timestamp")
    row = df.select(utc_date("t").alias("d"), monday_of(utc_date("t")).alias("m")).first()
    assert row["d"] == dt.date(2020, 1, 12)
    assert row["m"] == dt.date(2020, 1, 6)
