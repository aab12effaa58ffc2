"""Column expressions shared by the operators: strict parsing, text cleaning
and the label mappings used by the recodes."""

from civicflow.functions.text import (
    county_stripped,
    digits_int,
    float32_round1,
    name_key,
    plain_int,
    strict_date,
    trim_ws,
    utc_date,
)
from civicflow.functions.recode import (
    CENSUS_PREFIXES_NOTEBOOK,
    CENSUS_PREFIXES_PRODUCTION,
    GENDER_LABELS,
    INCIDENT_RACE_MULTI,
    INCIDENT_RACE_SINGLE,
    census_race_notebook,
    census_race_production,
    recode_exact,
    recode_prefix,
)

__all__ = [
    "CENSUS_PREFIXES_NOTEBOOK",
    "CENSUS_PREFIXES_PRODUCTION",
    "GENDER_LABELS",
    "INCIDENT_RACE_MULTI",
    "INCIDENT_RACE_SINGLE",
    "census_race_notebook",
    "census_race_production",
    "county_stripped",
    "digits_int",
    "float32_round1",
    "name_key",
    "plain_int",
    "recode_exact",
    "recode_prefix",
    "strict_date",
    "trim_ws",
    "utc_date",
]
