"""Row-level validation of current incidents with a quarantine split.

Each rule is a boolean expression; a row's ``failed_rules`` lists the names
of the rules it breaks, in rule order.  Failing rows are set aside with their
rule names and passing rows continue to the production load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.functions.text import DIGITS_PATTERN, strict_date
from civicflow.sources.files import write_table

MAX_AGE = 110


def _rules(known_state) -> list[tuple[str, object]]:
    items = F.transform(F.split(F.col("agency_ids"), ";"), lambda x: F.trim(x))
    bad_item = F.exists(items, lambda x: (x == "") | ~x.rlike(DIGITS_PATTERN))
    return [
        ("date_invalid", strict_date("date").isNull()),
        ("state_unknown", F.col("state").isNull() | ~known_state),
        ("age_out_of_range", F.col("age").isNotNull() & ((F.col("age") < 0) | (F.col("age") > MAX_AGE))),
        ("agency_ids_malformed", F.col("agency_ids").isNotNull() & bad_item),
        ("coordinates_missing", F.col("latitude").isNull() | F.col("longitude").isNull()),
    ]


def with_failed_rules(current: DataFrame, state_keys: DataFrame) -> DataFrame:
    """Adds ``failed_rules`` (empty when the row passes every rule).

    State codes are checked against the request keys with a left join on a
    distinct key list, whose size is bounded by the number of codes.
    """
    keys = state_keys.select(F.col("state_code").alias("state"), F.lit(True).alias("_known")).distinct()
    tagged = current.join(keys, "state", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    names = [F.when(cond, F.lit(name)) for name, cond in _rules(known)]
    return tagged.withColumn(
        "failed_rules", F.filter(F.array(*names), lambda x: x.isNotNull())
    ).drop("_known")


def broken_rules(tagged: DataFrame) -> DataFrame:
    """``id, failed_rules`` of the incidents that break a rule."""
    return tagged.filter(F.size("failed_rules") > 0).select("id", "failed_rules")


def incident_row_validation(current: DataFrame, state_keys: DataFrame) -> DataFrame:
    """``id, failed_rules`` of every current incident breaking a rule."""
    return broken_rules(with_failed_rules(current, state_keys))


def quarantine_split(current: DataFrame, state_keys: DataFrame, target_dir: str) -> tuple[DataFrame, DataFrame]:
    """Writes the current incidents with the rules they break, in one pass, and
    returns those set aside and those that passed, for the production load.
    The two lie in folders of their own, so reading one skips the other."""
    tagged = with_failed_rules(current, state_keys).withColumn("passed", F.size("failed_rules") == 0)
    write_table(tagged, target_dir, partition_by=["passed"])
    written = current.sparkSession.read.schema(tagged.schema).parquet(target_dir)
    columns = current.columns
    return written.filter("not passed").select(*columns, "failed_rules"), written.filter("passed").select(*columns)
