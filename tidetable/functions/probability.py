"""Tail probabilities of test statistics.

They are evaluated once per aggregated row using the Apache Commons Math bundled with Spark, so
testing millions of groups requires neither SciPy nor a Python worker.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import java_method, lit, nanvl, when

# Smaller probabilities are reported as 0, because doubles lose precision just below this value.
MIN_P_VALUE = 1e-300


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    """Call a Commons Math special function, returning null if any argument is null."""
    args = [arg.cast("double") for arg in args]
    result = java_method(
        lit(f"org.apache.commons.math3.special.{class_name}"), lit(method), *args
    )
    return when(sum(args[1:], args[0]).isNotNull(), result.cast("double"))


def _clamp_p_value(p: Column) -> Column:
    return when(p < MIN_P_VALUE, 0.0).otherwise(nanvl(p, lit(None)))


def normal_upper_tail(z: Column) -> Column:
    """Return the probability that a standard normal variable exceeds ``z``."""
    return _clamp_p_value(_call_special_function("Erf", "erfc", z / math.sqrt(2)) / 2)


def normal_two_sided_p_value(z: Column) -> Column:
    """Return the two-sided p-value ``P(|Z| > z)`` for a standard normal variable ``Z``."""
    return when(z <= 0, 1.0).otherwise(
        _clamp_p_value(_call_special_function("Erf", "erfc", z / math.sqrt(2)))
    )


def chi2_upper_tail(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail probability of a chi-square statistic with ``dof`` degrees of freedom."""
    return _clamp_p_value(
        _call_special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)
    )


def f_test_p_value(
    r_squared: Column, num_features: int, residual_dof: Column
) -> Column:
    """Return the F-test p-value of a linear model with ``num_features`` predictors.

    This is the probability that unrelated predictors explain at least ``r_squared`` of the
    variance. With one feature it is equivalent to the two-sided t-test of a correlation.
    """
    a, b = lit(num_features / 2), residual_dof / 2
    # With very large samples a tiny r_squared matters, and 1 - r_squared would round it away.
    is_small_r2 = r_squared * (a + b + 2) < a + 1
    p = when(
        is_small_r2,
        1 - _call_special_function("Beta", "regularizedBeta", r_squared, a, b),
    ).otherwise(_call_special_function("Beta", "regularizedBeta", 1 - r_squared, b, a))
    return _clamp_p_value(p)
