"""Statistics over county profiles: correlation and a Poisson rate model."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def unemployment_incident_correlation(profile: DataFrame, min_counties: int = 3) -> DataFrame:
    """Per state, the Pearson correlation across counties between the
    unemployment rate and incidents per 100,000 residents.  NULL with fewer
    than ``min_counties`` counties or zero variance, which equal extremes
    show exactly where a computed deviation may not."""
    rows = profile.filter(F.col("unemployment_rate").isNotNull() & F.col("per_100k").isNotNull())
    out = rows.groupBy("state_id").agg(
        F.count(F.lit(1)).alias("counties"),
        F.covar_pop("unemployment_rate", "per_100k").alias("together"),
        (F.stddev_pop("unemployment_rate") * F.stddev_pop("per_100k")).alias("apart"),
        (F.min("unemployment_rate") < F.max("unemployment_rate")).alias("rates_vary"),
        (F.min("per_100k") < F.max("per_100k")).alias("incidents_vary"),
    )
    ok = (F.col("counties") >= min_counties) & F.col("rates_vary") & F.col("incidents_vary")
    return out.select("state_id", "counties", F.when(ok, F.try_divide("together", "apart")).alias("correlation"))


MODEL_SCHEMA = T.StructType(
    [
        T.StructField("intercept", T.DoubleType()),
        T.StructField("rate_coef", T.DoubleType()),
        T.StructField("counties", T.LongType()),
    ]
)


def county_incident_model(profile: DataFrame, per: float = 100000.0) -> DataFrame:
    """Poisson regression of county incidents on the unemployment rate with
    population exposure: ``incidents ~ Poisson(population / per *
    exp(intercept + rate_coef * rate))``, fitted without penalty by Spark
    ML's distributed IRLS.  Coefficients are NULL when the data cannot
    identify them (fewer than two distinct rates, or no incidents)."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    spark = profile.sparkSession
    rows = profile.filter(
        (F.col("population") > 0) & F.col("unemployment_rate").isNotNull()
    ).select(
        F.col("incidents").cast("double").alias("label"),
        F.col("unemployment_rate").cast("double").alias("rate"),
        F.log(F.col("population").cast("double") / F.lit(per)).alias("offset"),
    )
    stats = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("rate").alias("rates"),
        F.coalesce(F.sum("label"), F.lit(0.0)).alias("events"),
    ).first()
    intercept = coef = None
    if stats["rates"] >= 2 and stats["events"] > 0:
        data = VectorAssembler(inputCols=["rate"], outputCol="features").transform(rows)
        steps = 25
        while True:
            glm = GeneralizedLinearRegression(
                family="poisson", link="log", offsetCol="offset", regParam=0.0, maxIter=steps, tol=1e-12
            )
            model = glm.fit(data)
            if model.summary.numIterations < steps:
                break
            steps *= 4
        intercept, coef = float(model.intercept), float(model.coefficients[0])
        if not (math.isfinite(intercept) and math.isfinite(coef)):
            intercept = coef = None
    return spark.createDataFrame([(intercept, coef, int(stats["n"]))], MODEL_SCHEMA)
