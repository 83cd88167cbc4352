from __future__ import annotations

import math
from collections import Counter

import pytest

from tests import brute_force
from tests.helpers import is_finite, read_rows, collect_tuples
from tidetable.operators.quality import quality_report
from tidetable.plans.energy import energy_profile, energy_quality_report
from tidetable.scratch import literal_table


def index_findings(report_df):
    rows = collect_tuples(report_df)

    def get_findings(section, metric, column=None, other_column=None) -> dict:
        return {
            row[4]: row[5]
            for row in rows
            if row[:4] == (section, column, other_column, metric)
        }

    return get_findings


def test_energy_quality_report(spark, awkward_dir):
    rows = [
        {
            name: None if isinstance(v, float) and math.isnan(v) else v
            for name, v in row.items()
        }
        for row in read_rows(awkward_dir, "daily_energy")
    ]
    row_counts = Counter(tuple(row.values()) for row in rows)
    wind_counts = Counter(row["wind"] + 0.0 for row in rows if row["wind"] is not None)
    pairs = [(row["wind"], row["solar"]) for row in rows]
    get_findings = index_findings(energy_quality_report(spark, awkward_dir))

    assert get_findings("overview", "n_rows") == {None: len(rows)}
    assert get_findings("overview", "n_duplicate_rows") == {
        None: len(rows) - len(row_counts)
    }
    assert max(get_findings("duplicates", "n_rows").values()) == max(
        row_counts.values()
    )
    inferred_types = [
        col_type
        for name in rows[0]
        for col_type in get_findings("columns", "kind", name)
    ]
    assert inferred_types == [
        "identifier",
        "date text",
        "numeric",
        "numeric",
        "numeric",
    ]

    date_strings = [row["date_text"] for row in rows if row["date_text"] is not None]
    n_unparseable = sum(
        brute_force.parse_common_timestamp(text) is None for text in date_strings
    )
    assert get_findings("warnings", "unreadable dates", "date_text") == {
        None: n_unparseable
    }
    assert get_findings("warnings", "infinite values", "solar") == {None: 4}
    assert not get_findings("warnings", "infinite values", "wind")

    null_patterns = Counter(
        ", ".join(name for name in row if row[name] is None) for row in rows
    )
    assert get_findings("missing", "pattern") == null_patterns
    lowest_value_counts = {
        float(label): n
        for label, n in get_findings("extremes", "lowest", "wind").items()
    }
    assert lowest_value_counts == dict(sorted(wind_counts.items())[:10])
    median = brute_force.summary_statistics(wind_counts.elements())[5]
    assert get_findings("statistics", "q2", "wind") == {None: median}
    profile = energy_profile(spark, awkward_dir).filter("column_name = 'wind'").first()
    for metric in (
        "n_values",
        "mean_value",
        "std_value",
        "max_value",
        "skew",
        "excess_kurtosis",
    ):
        assert get_findings("statistics", metric, "wind") == {
            None: pytest.approx(profile[metric])
        }
    null_indicators = [
        (float(wind is None), float(solar is None)) for wind, solar in pairs
    ]
    actual = get_findings("missing", "correlation", "wind", "solar")
    assert actual == {None: pytest.approx(brute_force.pearson(null_indicators)[1])}
    for method in (brute_force.pearson, brute_force.spearman, brute_force.kendall):
        actual = get_findings("correlations", method.__name__, "wind", "solar")
        assert actual == {None: pytest.approx(method(pairs)[1])}
    cell_counts = get_findings("interactions", "n_rows", "wind", "solar")
    assert sum(cell_counts.values()) == sum(all(map(is_finite, pair)) for pair in pairs)


def test_column_types_are_inferred_from_values(spark):
    rows = [
        (None, "x", n % 2 == 0, f"{n}.5", "ab"[n % 2], f"note {n}") for n in range(60)
    ]
    schema = "a string, b string, c boolean, d string, e string, f string"
    get_findings = index_findings(quality_report(literal_table(spark, rows, schema)))
    inferred_types = [
        col_type
        for name in "abcdef"
        for col_type in get_findings("columns", "kind", name)
    ]
    assert inferred_types == [
        "empty",
        "constant",
        "boolean",
        "numeric text",
        "categorical",
        "text",
    ]
    assert get_findings("warnings", "all values distinct", "f") == {None: 60}
    assert not get_findings("warnings", "duplicate rows")
