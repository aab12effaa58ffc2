"""Label mappings and the recodes that apply them.

The mappings are data, not code: each recode is a CASE expression built from
one of the tables below, so a caller can pass another mapping.  All matches
are case-sensitive and nothing is trimmed, as in the production tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Incident race codes to labels used by the production incidents table.
INCIDENT_RACE_SINGLE: dict[str, str] = {
    "A": "Asian",
    "B": "Black",
    "N": "Native",
    "H": "Hispanic",
    "W": "White",
    "O": "Other",
}

# Exploration views add one multi-race code to the production mapping.
INCIDENT_RACE_MULTI: dict[str, str] = {**INCIDENT_RACE_SINGLE, "B;H": "Black and Hispanic"}

UNDOCUMENTED = "Not Documented"

# Production gender recode: only "male" is kept apart; everything else,
# NULL included, is labelled "Female".
GENDER_LABELS: dict[str, str] = {"male": "Male"}
GENDER_DEFAULT = "Female"

# Census race label prefixes in matching order (first match wins), with the
# production labels.
CENSUS_PREFIXES_PRODUCTION: list[tuple[str, str]] = [
    ("AMERICAN INDIAN", "American Indian"),
    ("SOME OTHER RACE", "Other"),
    ("WHITE", "White"),
    ("ASIAN", "Asian"),
    ("NATIVE HAWAIIAN", "Native Hawaiian"),
    ("TWO OR MORE", "Mixed"),
    ("BLACK", "Black"),
]

# The exploration views label the last prefix "African American" instead.
CENSUS_PREFIXES_NOTEBOOK: list[tuple[str, str]] = [
    *CENSUS_PREFIXES_PRODUCTION[:-1],
    ("BLACK", "African American"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode_exact(c: Column | str, mapping: Mapping[str, str], default: str | None) -> Column:
    """Maps exact values through ``mapping``; anything else, NULL included,
    becomes ``default``."""
    c = _col(c)
    expr = None
    for code, label in mapping.items():
        expr = F.when(c == code, label) if expr is None else expr.when(c == code, label)
    fallback = F.lit(default).cast("string")
    return fallback if expr is None else expr.otherwise(fallback)


def recode_prefix(c: Column | str, prefixes: Sequence[tuple[str, str]]) -> Column:
    """Label of the first matching case-sensitive prefix; NULL when none matches."""
    c = _col(c)
    expr = None
    for prefix, label in prefixes:
        cond = c.startswith(prefix)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit(None).cast("string"))


def incident_race_single(c: Column | str = "race") -> Column:
    return recode_exact(c, INCIDENT_RACE_SINGLE, UNDOCUMENTED)


def incident_race_multi(c: Column | str = "race") -> Column:
    return recode_exact(c, INCIDENT_RACE_MULTI, UNDOCUMENTED)


def gender_production(c: Column | str = "gender") -> Column:
    return recode_exact(c, GENDER_LABELS, GENDER_DEFAULT)


def census_race_production(c: Column | str = "race") -> Column:
    return recode_prefix(c, CENSUS_PREFIXES_PRODUCTION)


def census_race_notebook(c: Column | str = "race") -> Column:
    return recode_prefix(c, CENSUS_PREFIXES_NOTEBOOK)
