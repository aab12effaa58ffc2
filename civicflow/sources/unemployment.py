"""Unemployment API responses: request keys, landed bodies and county records.

The service answers one request per state code with a JSON object whose
``CountyList`` array holds one record per county.  Responses are landed once
(``response_id, state_code, fetched_at, status, body``); everything after
landing is parsed here with ``from_json`` on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.functions.text import trim_ws
from civicflow.operators.incidents import latest_per_key
from civicflow.tables import UNEMPLOYMENT_API_FIELDS, UNEMPLOYMENT_STAGE_COLUMNS

# One county record; from_json matches these names case-sensitively, so a
# record spelled in camel case yields NULL fields.
COUNTY_RECORD = T.StructType([T.StructField(f, T.StringType()) for f in UNEMPLOYMENT_API_FIELDS])
RESPONSE_BODY = T.StructType([T.StructField("CountyList", T.ArrayType(COUNTY_RECORD))])


def state_code_keys(state_codes: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct request keys from comma-separated code lines.

    Items are trimmed of spaces, tabs and line breaks; empty items drop; case
    is kept.  Returns one column ``state_code``.
    """
    items = state_codes.select(F.explode(F.split(F.col(line_col), ",")).alias("item"))
    return (
        items.select(trim_ws("item").alias("state_code"))
        .filter(F.col("state_code") != "")
        .distinct()
    )


def is_json_object(body: str = "body"):
    """True when the text parses as a JSON object (any keys)."""
    return F.json_object_keys(F.col(body)).isNotNull()


def good_responses(responses: DataFrame) -> DataFrame:
    """Responses with status 200 whose body is a JSON object."""
    return responses.filter((F.col("status") == 200) & is_json_object())


def parsed_county_list(body: str = "body"):
    return F.from_json(F.col(body), RESPONSE_BODY).getField("CountyList")


def unemployment_records(responses: DataFrame) -> DataFrame:
    """One row per ``CountyList`` element of every good response, with its
    1-based position, the request key as ``state_id`` and the fetch time.
    Field values stay text."""
    exploded = good_responses(responses).select(
        "response_id",
        F.col("state_code").alias("state_id"),
        "fetched_at",
        F.posexplode(parsed_county_list()).alias("pos", "rec"),
    )
    return exploded.select(
        "response_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "state_id",
        "fetched_at",
        *[
            F.col("rec").getField(src).alias(dst)
            for src, dst in zip(UNEMPLOYMENT_API_FIELDS, UNEMPLOYMENT_STAGE_COLUMNS)
        ],
    )


def latest_good_responses(responses: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Per state code, the good response with the latest ``fetched_at``
    (ties: the largest ``response_id``).  With ``keys``, only codes that
    are request keys are kept."""
    good = good_responses(responses)
    if keys is not None:
        good = good.join(keys, good["state_code"] == keys["state_code"], "left_semi")
    return latest_per_key(
        good, ["state_code"], [F.col("fetched_at").desc(), F.col("response_id").desc()]
    )


def stage_unemployment(responses: DataFrame, state_codes: DataFrame) -> DataFrame:
    """The unemployment stage table: per request key, one row per county
    record of its latest good response, all fields text, ``state_id`` = key.
    Repeated records stay; keys without a good response give no rows."""
    keys = state_code_keys(state_codes)
    latest = latest_good_responses(responses, keys)
    recs = latest.select(
        F.col("state_code").alias("state_id"), F.explode(parsed_county_list()).alias("rec")
    )
    return recs.select(
        *[
            F.col("rec").getField(src).alias(dst)
            for src, dst in zip(UNEMPLOYMENT_API_FIELDS, UNEMPLOYMENT_STAGE_COLUMNS)
        ],
        "state_id",
    )
