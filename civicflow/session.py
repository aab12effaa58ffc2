"""Session helpers: the shared working folder and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a deployment should carry; the library never forces them on a
# caller's session.  Adaptive execution measures shuffle output at run time,
# so small dimension sides are broadcast only once their real size is known
# and skewed join partitions (hot agencies, one large state) are split.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint directory.

    The directory comes from the session (``spark.checkpoint.dir`` or an
    explicit ``setCheckpointDir``).  Only a local-mode session without one
    gets a fresh temporary folder; a cluster session without one is an
    error, since executor-local folders are not shared.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        base = tempfile.mkdtemp(prefix="civicflow-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    return "/".join([base.rstrip("/"), *parts])


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared directory for one run of a job."""
    return shared_dir(spark, f"{name}-{uuid.uuid4().hex[:12]}")
