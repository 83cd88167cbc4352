from __future__ import annotations

import math
from datetime import date, datetime

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal, at
from tidetable.operators.resample import resample
from tidetable.scratch import literal_table

STATISTICS = ("size", "count", "sum", "mean", "min", "max")
AGGREGATIONS = {name: ("v", name) for name in STATISTICS}
SCHEMA = "t timestamp_ntz, v double"


def test_resample_fills_empty_february_in_leap_year(spark):
    rows = [(at("2012-01-31 23:59"), 1.0), (at("2012-03-01"), 3.0), (None, 9.0)]
    assert_rows_equal(
        resample(literal_table(spark, rows, SCHEMA), "t", "month", AGGREGATIONS),
        [
            (date(2012, 1, 31), 1, 1, 1.0, 1.0, 1.0, 1.0),
            (date(2012, 2, 29), 0, 0, 0.0, None, None, None),
            (date(2012, 3, 31), 1, 1, 3.0, 3.0, 3.0, 3.0),
        ],
    )


@pytest.mark.parametrize(
    ("frequency", "rule"), [("day", "D"), ("month", "ME"), ("year", "YE")]
)
@given(
    rows=st.lists(
        st.tuples(
            st.datetimes(datetime(1967, 1, 1), datetime(1973, 1, 1)),
            st.floats(-100, 100) | st.just(math.nan),
        ),
        min_size=3,
        max_size=30,
    )
)
def test_resample_matches_pandas(spark, frequency, rule, rows):
    timestamps, values = zip(*rows)
    resampled_pdf = (
        pd.Series(values, pd.DatetimeIndex(timestamps))
        .resample(rule)
        .agg(list(STATISTICS))
    )
    expected = [
        (label.date(), *[None if pd.isna(stat) else stat for stat in stats])
        for label, *stats in resampled_pdf.itertuples()
    ]
    assert_rows_equal(
        resample(literal_table(spark, rows, SCHEMA), "t", frequency, AGGREGATIONS),
        expected,
    )


def test_resample_rejects_unknown_frequency_or_statistic(spark):
    df = literal_table(spark, [], SCHEMA)
    with pytest.raises(ValueError, match="fortnight"):
        resample(df, "t", "fortnight", AGGREGATIONS)
    with pytest.raises(ValueError, match="mode"):
        resample(df, "t", "day", {"v": ("v", "mode")})
