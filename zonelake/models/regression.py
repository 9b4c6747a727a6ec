"""Least-squares regression on the current prevalence table."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.analytics.prevalence import SERIES_KEYS, unpivot_series

# Predictors count as collinear when their correlation matrix has an eigenvalue below this.
_MIN_EIGENVALUE = 1e-12


def fit_least_squares(
    df: DataFrame, target: str, predictors: Sequence[str]
) -> DataFrame:
    """Fit OLS on rows without missing values; return one row per predictor, plus the intercept.

    Spark aggregates the data to its means and covariances in one pass; only that small matrix is
    solved on the driver. Coefficients and `r_squared` are null if the solution is not unique.
    """
    columns = [*predictors, target]
    upper = np.triu_indices(len(columns))
    covariances_sql = ", ".join(
        f"covar_pop(`{columns[i]}`, `{columns[j]}`)" for i, j in zip(*upper)
    )
    means_sql = ", ".join(f"avg(`{column}`)" for column in columns)
    complete_rows = df.dropna(subset=columns)
    count, means, moments = complete_rows.selectExpr(
        "count(*)", f"array({means_sql})", f"array({covariances_sql})"
    ).first()

    coefficients = [None] * len(columns)
    r_squared = None
    if count > len(predictors):
        covariance = np.empty((len(columns), len(columns)))
        covariance[upper] = covariance.T[upper] = moments
        coefficients, r_squared = _solve_normal_equations(
            np.array(means), covariance
        ) or (coefficients, None)
    coefficient_table = pa.table(
        {
            "predictor": [*predictors, "intercept"],
            "coefficient": pa.array(coefficients, pa.float64()),
        }
    )
    return df.sparkSession.createDataFrame(coefficient_table).withColumns(
        {
            "row_count": F.lit(count).cast("bigint"),
            "r_squared": F.lit(r_squared).cast("double"),
        }
    )


def forecast(
    prevalence: DataFrame, years_ahead: int = 3, min_values: int = 5
) -> DataFrame:
    """Extrapolate each prevalence series along its least-squares trend line.

    A forecast year that overflows INT is returned as null; only an invalid input year causes this.
    """
    trends = (
        unpivot_series(prevalence)
        .groupBy(SERIES_KEYS)
        .agg(
            F.count("*").alias("value_count"),
            F.max("year").cast("bigint").alias("last_year"),
            F.avg("year").alias("mean_year"),
            F.avg("percentage").alias("mean_value"),
            F.regr_slope("percentage", "year").alias("slope"),
        )
        .filter(F.col("value_count") >= min_values)
    )
    years = F.sequence(F.col("last_year") + 1, F.col("last_year") + years_ahead)
    return trends.withColumn("forecast_year", F.explode(years)).selectExpr(
        *SERIES_KEYS,
        "try_cast(forecast_year AS INT) AS forecast_year",
        "mean_value + slope * (forecast_year - mean_year) AS forecast",
        "value_count",
    )


def _solve_normal_equations(
    means: np.ndarray, covariance: np.ndarray
) -> tuple[list[float], float | None] | None:
    """Return `([*slopes, intercept], r_squared)`. The target is the last variable."""
    stddevs = np.sqrt(np.diag(covariance)[:-1])
    if (
        not np.isfinite(covariance).all()
        or (stddevs <= 1e-12 * np.abs(means[:-1])).any()
    ):
        return None
    correlation = covariance[:-1, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlation)[0] < _MIN_EIGENVALUE:
        return None
    target_covariance = covariance[:-1, -1]
    target_variance = covariance[-1, -1]
    slopes = np.linalg.solve(correlation, target_covariance / stddevs) / stddevs
    r_squared = (
        float(slopes @ target_covariance / target_variance) if target_variance else None
    )
    return [*slopes, means[-1] - slopes @ means[:-1]], r_squared
