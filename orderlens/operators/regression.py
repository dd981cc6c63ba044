"""Least squares within groups, from sums that Spark gathers."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Smallest eigenvalue of the drivers' correlation matrix at which their effects can be told apart.
LEAST_EIGENVALUE = 1e-10


def within_groups(rows: DataFrame, value: str, drivers: Sequence[str], group: str) -> DataFrame:
    """How ``value`` moves with all ``drivers`` together, with a separate constant for each ``group``.

    One row per driver: its coefficient, the classical standard error, and the rows and groups used. Only
    differences within a group count, so each group adds its covariances, and one row of sums reaches
    the driver. Coefficients are null when the drivers' effects can't be told apart, and errors
    also when there are too few rows.
    """
    names = [*drivers, value]
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    moments = [(F.covar_pop(names[i], names[j]) * F.count("*")).alias(f"m{i}_{j}") for i, j in pairs]
    sums = (rows.groupBy(group).agg(F.count("*").alias("rows"), *moments)
            .agg(F.coalesce(F.sum("rows"), F.lit(0)), F.count("*"), *[F.sum(f"m{i}_{j}") for i, j in pairs]).first())
    count, groups = sums[:2]
    products = np.zeros((len(names), len(names)))
    for (i, j), moment in zip(pairs, sums[2:]):
        products[i, j] = products[j, i] = moment or 0.0
    size = len(drivers)
    inner, outer, scale = products[:size, :size], products[:size, size], np.sqrt(np.diag(products)[:size])
    coefficients, errors = [None] * size, [None] * size
    if (scale > 0).all() and np.linalg.eigvalsh(inner / np.outer(scale, scale))[0] > LEAST_EIGENVALUE:
        inverse = np.linalg.inv(inner / np.outer(scale, scale)) / np.outer(scale, scale)
        found = inverse @ outer
        coefficients, free = found.tolist(), count - groups - size
        if free > 0:
            left = max(products[size, size] - found @ outer, 0.0)
            errors = np.sqrt(left / free * np.diag(inverse)).tolist()
    return rows.sparkSession.createDataFrame(
        [(name, coefficient, error, count, groups) for name, coefficient, error in zip(drivers, coefficients, errors)],
        f"driver string, coefficient double, std_error double, rows long, {group.removesuffix('_id')}s long")
