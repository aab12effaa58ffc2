"""The incident feed: typed rows and the current version of each incident.

Weekly deliveries repeat an incident id when a later delivery corrects it, and
a delivery can repeat a row exactly.  Most questions are asked of the
*current* incidents: per id, the row of the latest delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions.text import strict_date
from civicflow.tables import INCIDENT_STAGE_SCHEMA


def typed_incidents(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The feed with its declared stage types: the date text becomes a date
    when it is exactly ``YYYY-MM-DD`` and a real calendar date, else NULL.
    Every row stays, repeats and all versions included.  ``keep`` names further
    columns to carry along."""
    cols = []
    for f in INCIDENT_STAGE_SCHEMA.fields:
        if f.name == "date":
            cols.append(strict_date("date").alias("date"))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return raw.select(*cols, *keep)


def latest_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keeps one row per key: the first by ``order``.

    Planned as a ``row_number() = 1`` window, which Spark splits into a
    partial group limit before the shuffle and a final one after it, so a key
    repeated many times is cut down map-side and never lands whole in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def current_incidents(raw: DataFrame) -> DataFrame:
    """Per incident id, the row of the latest delivery (``loaded_at``).

    Rows equal in id and loaded_at are copies, so the pick is deterministic.
    The raw columns are kept as delivered.
    """
    return latest_per_key(raw, ["id"], [F.col("loaded_at").desc()])


def current_incidents_of_state(raw: DataFrame, state: str) -> DataFrame:
    """Current incidents of one state.  Only ids with some version there are
    looked at, so other states' deliveries drop out before the versions are
    compared; an id that a later delivery moved elsewhere drops out after."""
    here = F.col("state") == state
    ids = raw.filter(here).select("id").distinct()
    return current_incidents(raw.join(ids, "id", "left_semi")).filter(here)


def current_typed_incidents(raw: DataFrame) -> DataFrame:
    """Current incidents with the strict date parse applied."""
    return typed_incidents(current_incidents(raw))
