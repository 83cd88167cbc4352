"""Naive reference implementations of the statistics, written directly from their definitions."""

from __future__ import annotations

import csv
import io
import math
import re
from collections import Counter
from datetime import datetime

import numpy as np
import pandas as pd

from tests.helpers import is_finite

NULL_TOKENS = (None, "", "NA", "N/A", "NaN", "null")
DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def _clamp_p_value(p: float) -> float:
    return 0.0 if p < 1e-300 else min(p, 1.0)


def incomplete_beta(x: float, a: float, b: float) -> float:
    """Compute the regularized incomplete beta function using its hypergeometric series."""
    if x <= 0 or x >= 1:
        return float(x >= 1)
    if x > (a + 1) / (a + b + 2):
        return 1 - incomplete_beta(1 - x, b, a)
    series, term, n = 0.0, 1.0, 0
    while term > 1e-18 * series:
        series += term
        term *= (a + b + n) / (a + 1 + n) * x
        n += 1
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) * series / a


def f_test_p_value(r_squared: float, n_features: int, residual_dof: int) -> float:
    return _clamp_p_value(
        incomplete_beta(1 - r_squared, residual_dof / 2, n_features / 2)
    )


def chi2_p(statistic: float, dof: int) -> float:
    """Compute the upper-tail probability by recurrence from one or two degrees of freedom."""
    half = statistic / 2
    if dof <= 2:
        return _clamp_p_value(
            math.erfc(math.sqrt(half)) if dof == 1 else math.exp(-half)
        )
    term = half ** (dof / 2 - 1) * math.exp(-half) / math.gamma(dof / 2)
    return _clamp_p_value(chi2_p(statistic, dof - 2) + term)


def pearson(pairs) -> tuple:
    """Return the number of finite pairs, their Pearson correlation and its p-value."""
    pairs = [pair for pair in pairs if all(map(is_finite, pair))]
    if len(pairs) < 3 or any(len(set(column)) == 1 for column in zip(*pairs)):
        return len(pairs), None, None
    r = float(np.corrcoef(np.array(pairs).T)[0, 1])
    return len(pairs), r, f_test_p_value(r * r, 1, len(pairs) - 2)


def spearman(pairs) -> tuple:
    finite_pdf = pd.DataFrame([pair for pair in pairs if all(map(is_finite, pair))])
    return pearson(finite_pdf.rank().to_numpy().tolist())


def chi2(pairs) -> tuple:
    """Return the sample size, chi-squared statistic, degrees of freedom and p-value."""
    observed, n = Counter(pairs), len(pairs)
    row_totals = Counter(a for a, _ in pairs)
    column_totals = Counter(b for _, b in pairs)
    dof = (len(row_totals) - 1) * (len(column_totals) - 1)
    if dof == 0:
        return n, 0.0, 0, 1.0
    statistic = 0.0
    for a in row_totals:
        for b in column_totals:
            expected = row_totals[a] * column_totals[b] / n
            deviation = max(
                abs(observed[a, b] - expected) - (0.5 if dof == 1 else 0), 0
            )
            statistic += deviation**2 / expected
    return n, statistic, dof, chi2_p(statistic, dof)


def mann_whitney(x, y) -> tuple:
    """Return both sample sizes, U for ``x``, and the two-sided, less and greater p-values."""
    n0, n1 = len(x), len(y)
    if not n0 or not n1:
        return n0, n1, None, None, None, None
    y_array = np.array(y)
    u = float(
        sum((y_array < value).sum() + (y_array == value).sum() / 2 for value in x)
    )
    tie_counts = Counter([*x, *y]).values()
    n = n0 + n1
    if len(tie_counts) == 1:
        return n0, n1, u, None, None, None
    stddev = math.sqrt(
        n0 * n1 / 12 * (n + 1 - sum(t**3 - t for t in tie_counts) / (n * (n - 1)))
    )
    p_less, p_greater = (
        math.erfc((value - n0 * n1 / 2 - 0.5) / stddev / math.sqrt(2)) / 2
        for value in (n0 * n1 - u, u)
    )
    return (
        n0,
        n1,
        u,
        _clamp_p_value(2 * min(p_less, p_greater)),
        _clamp_p_value(p_less),
        _clamp_p_value(p_greater),
    )


def summary_statistics(values) -> tuple:
    """Return the count, mean, standard deviation, min, quartiles and max of the finite values."""
    values = np.array([value for value in values if is_finite(value)], dtype=float)
    if not len(values):
        return (0, *[None] * 7)
    stddev = float(values.std(ddof=1)) if len(values) > 1 else None
    quantiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1]).tolist()
    return len(values), float(values.mean()), stddev, *quantiles


def least_squares(x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the intercept and minimum-norm coefficients of the least-squares fit."""
    coefficients = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=None)[0]
    return float(y.mean() - x.mean(axis=0) @ coefficients), coefficients


def parse_sale_time(text: str | None) -> datetime | None:
    """Parse a sale timestamp, or return None if it does not round-trip to the same string."""
    try:
        parsed = datetime.strptime(text[5:], "%d %b %Y %H:%M:%S GMT")
    except (TypeError, ValueError):
        return None
    days = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
    return (
        parsed
        if text in [f"{day}, {parsed:%d %b %Y %H:%M:%S} GMT" for day in days]
        else None
    )


def kendall(pairs) -> tuple[int, float | None]:
    """Return the number of finite pairs and Kendall's tau-b, computed by all-pairs comparison."""
    x, y = (
        np.array([pair for pair in pairs if all(map(is_finite, pair))], float)
        .reshape(-1, 2)
        .T
    )
    sign_products = np.zeros((2, 2))
    for a, b in zip(x, y):
        signs = np.sign([x - a, y - b])
        sign_products += signs @ signs.T
    denominator = math.sqrt(sign_products[0, 0] * sign_products[1, 1])
    return len(x), float(sign_products[0, 1] / denominator) if denominator else None


def parse_common_timestamp(text: str | None) -> datetime | None:
    text = (text or "").strip(" ")
    for fmt in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%b %d %Y"):
        try:
            parsed = datetime.strptime(text, fmt)
        except ValueError:
            continue
        if text in (parsed.strftime(fmt), f"{parsed:%b} {parsed.day} {parsed.year}"):
            return parsed
    return None


def csv_table(text: str) -> tuple[list[str], list[list[str]]]:
    """Parse CSV text into a header and records."""
    rows = [row for row in csv.reader(io.StringIO(text.removeprefix("﻿"), "")) if row]
    return (rows[0], rows[1:]) if rows else ([], [])


def cast_text(text: str | None, data_type: str):
    if text in NULL_TOKENS:
        return None
    if data_type == "string":
        return text
    pattern, convert = (
        (r"[+-]?\d+", int) if data_type == "bigint" else (DECIMAL_PATTERN, float)
    )
    return convert(text) if re.fullmatch(pattern, text.strip()) else None
