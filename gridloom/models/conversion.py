"""Linear conversion curves from a unit's power to its output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.analytics.points import OUTPUT, POWER, point_where
from gridloom.schemas import INSTALLATION_KEY


def fit_conversion_curves(readings: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Fit a least-squares regression of output on power for each unit, using timestamps with positive power.

    The fit uses aggregates that combine map-side, so it scales to any number of points per unit.
    """
    power = F.col("power")
    output = F.col("output")
    parameter = F.col("parameter_name")
    pairs = (
        readings.filter(parameter.isin(POWER, OUTPUT))
        .groupBy(*INSTALLATION_KEY, "ts")
        .agg(
            point_where(parameter == POWER).alias("power"),
            point_where(parameter == OUTPUT).alias("output"),
        )
        .filter((power > 0) & output.isNotNull())
    )
    covariance = F.covar_pop(power, output)
    slope = F.try_divide(covariance, F.var_pop(power))
    r_squared = F.least(F.try_divide(slope * covariance, F.var_pop(output)), F.lit(1.0))
    return (
        pairs.groupBy(*INSTALLATION_KEY)
        .agg(
            F.count("*").alias("pair_count"),
            slope.alias("slope"),
            (F.avg(output) - slope * F.avg(power)).alias("intercept"),
            F.when(F.min(output) < F.max(output), r_squared).alias("r_squared"),
            (F.min(power) < F.max(power)).alias("power_varies"),
        )
        .filter((F.col("pair_count") >= min_pairs) & F.col("power_varies"))
        .drop("power_varies")
    )
