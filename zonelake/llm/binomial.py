"""The exact binomial test, as a column expression."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def binomial_p_value(failures: Column, trials: Column, rate: float) -> Column:
    """Return the lower-tail p-value P(X <= failures) for X ~ Binomial(trials, rate).

    The p-value is at most d exactly when the Clopper-Pearson upper bound at confidence 1 - d is at
    most `rate`. More failures than expected are no evidence of a lower rate, so the result is 1.
    """
    log_pmf = (
        _log_factorial(trials)
        - _log_factorial(failures)
        - _log_factorial(trials - failures)
        + failures * math.log(rate)
        + (trials - failures) * math.log1p(-rate)
    )

    def horner_step(acc: Column, k: Column) -> Column:
        return 1 + acc * k / (trials - k + 1) * ((1 - rate) / rate)

    # Truncate the series: lower terms are under 1e-20 of the sum, beyond double precision.
    min_k = F.greatest(failures - F.ceil(10 * F.sqrt(failures)) - 50, F.lit(0))
    cdf_over_pmf = F.aggregate(F.sequence(min_k, failures), F.lit(0.0), horner_step)
    return F.when(failures <= trials * rate, F.exp(log_pmf) * cdf_over_pmf).otherwise(
        1.0
    )


def _log_factorial(n: Column) -> Column:
    """Return log(n!) to double precision, by table lookup up to 20 and Stirling's series above."""
    x = n.cast("double")
    series = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - 1 / (1680 * x**7)
    stirling = x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + series
    return F.when(n <= 20, F.log(F.factorial(n))).otherwise(stirling)
