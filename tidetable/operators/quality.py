"""An automatic data-quality profile of any table, as one long table of findings.

The table is read four times: to count its values, its rows, its patterns of gaps and its pairs of
numbers. Every finding is derived from those counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    expr,
    lit,
    when,
)

from tidetable.functions.binning import histogram_bin_index, equal_width_edges
from tidetable.functions.dates import parse_common_formats
from tidetable.functions.numeric import count_rows, parse_double
from tidetable.functions.quoting import text_sql
from tidetable.operators.columns import (
    cast_columns,
    nan_to_null,
    numeric_columns,
    union_tables,
)
from tidetable.operators.frequencies import row_counts, value_counts_by_column
from tidetable.operators.histograms import Ranges, histogram
from tidetable.operators.ordering import first_n_per_group
from tidetable.operators.pair_counts import PAIR_KEYS, PairCounts
from tidetable.operators.profiling import (
    pivot_value_counts,
    missing_patterns,
    moments_from_counts,
)
from tidetable.operators.quantiles import QUARTILES, quantiles
from tidetable.operators.summaries import pad_summary
from tidetable.scratch import literal_table, materialize, pin_summary
from tidetable.session import run_concurrently

# Text is taken for dates or numbers if at least this share of it reads as such.
MIN_PARSEABLE_FRACTION = 0.9

_COLUMN_KIND_SQL = f"""CASE
    WHEN n_present = 0 THEN 'empty'
    WHEN is_key THEN 'identifier'
    WHEN n_distinct = 1 THEN 'constant'
    WHEN data_type = 'boolean' THEN 'boolean'
    WHEN data_type = 'date' OR data_type LIKE 'timestamp%' THEN 'date'
    WHEN n_numbers > 0 THEN 'numeric'
    WHEN n_date_texts >= {MIN_PARSEABLE_FRACTION} * n_present THEN 'date text'
    WHEN n_number_texts >= {MIN_PARSEABLE_FRACTION} * n_present THEN 'numeric text'
    WHEN n_distinct <= 50 OR n_distinct <= n_present / 2 THEN 'categorical'
    ELSE 'text' END"""

# Per warning: when it is raised, and the figure that goes with it.
_COLUMN_WARNINGS = {
    "missing values": ("n_missing > 0.01 * n_rows", "n_missing / n_rows"),
    "many zeros": ("kind = 'numeric' AND n_zeros > 0.01 * n_rows", "n_zeros / n_rows"),
    "infinite values": ("n_infinite > 0", "n_infinite"),
    "constant": ("kind = 'constant'", "n_present"),
    "all values distinct": (
        "NOT is_key AND n_distinct = n_rows AND n_rows > 1",
        "n_distinct",
    ),
    "high cardinality": ("kind = 'categorical' AND n_distinct > 50", "n_distinct"),
    "unreadable dates": (
        "kind = 'date text' AND n_date_texts < n_present",
        "n_present - n_date_texts",
    ),
    "padded text": ("n_padded > 0", "n_padded"),
}
SKEW_WARNING_THRESHOLD = 20
CORRELATION_WARNING_THRESHOLD = 0.9


def _to_report_rows(
    df: DataFrame,
    section: str,
    metric: str,
    value: str,
    column: str = "NULL",
    other: str = "NULL",
    label: str = "NULL",
) -> DataFrame:
    """``df`` in the layout of the report; all arguments but ``section`` are SQL."""
    return df.selectExpr(
        f"{text_sql(section)} AS section",
        f"string({column}) AS column_name",
        f"string({other}) AS other_column",
        f"{metric} AS metric",
        f"string({label}) AS label",
        f"double({value}) AS value",
    )


def _unpivot_metrics(
    df: DataFrame, section: str, names: Sequence[str], column: str
) -> DataFrame:
    figures = ", ".join(f"{text_sql(name)}, double({name})" for name in names)
    stacked = df.selectExpr("*", f"stack({len(names)}, {figures}) AS (metric, figure)")
    return _to_report_rows(stacked, section, "metric", "figure", column)


def _profile_columns(
    df: DataFrame, counts: DataFrame, n_rows: int, keys: Sequence[str]
) -> DataFrame:
    """One row per column. Text is examined once per distinct value, not once per row."""
    tallies = {
        "n_numbers": expr("number_value IS NOT NULL"),
        "n_zeros": expr("number_value = 0"),
        "n_negative": expr("number_value < 0"),
        "n_infinite": expr("abs(number_value) = double('Infinity')"),
        "n_padded": expr("text_value != trim(text_value)"),
        "n_date_texts": parse_common_formats("text_value").isNotNull(),
        "n_number_texts": parse_double("text_value").isNotNull(),
    }
    of_values = counts.groupBy("column_name").agg(
        count("*").alias("n_distinct"),
        F.sum("n_rows").alias("n_present"),
        *[
            F.sum(when(holds, col("n_rows"))).alias(name)
            for name, holds in tallies.items()
        ],
    )
    columns = [(name, kind, n_rows) for name, kind in df.dtypes]
    return pin_summary(
        literal_table(
            df.sparkSession,
            columns,
            "column_name string, data_type string, n_rows long",
        )
        .join(of_values, "column_name", "left")
        .na.fill(0)
        .withColumn("n_missing", expr("n_rows - n_present"))
        .withColumn("is_key", col("column_name").isin(*keys))
        .withColumn("kind", expr(_COLUMN_KIND_SQL))
    )


def _column_sections(
    df: DataFrame, counts: DataFrame, n_rows: int, keys: Sequence[str], top: int
) -> list[DataFrame]:
    """Everything that follows from how often each value of each column occurs."""
    facts = _profile_columns(df, counts, n_rows, keys)
    shape = facts.selectExpr(
        "max(n_rows) AS n_rows",
        "count(*) AS n_columns",
        "sum(n_missing) AS n_missing_cells",
    )
    checks = ", ".join(
        f"{text_sql(name)}, double(if({condition}, {figure}, NULL))"
        for name, (condition, figure) in _COLUMN_WARNINGS.items()
    )
    warnings = facts.selectExpr(
        "column_name", f"stack({len(_COLUMN_WARNINGS)}, {checks}) AS (warning, figure)"
    ).filter("figure IS NOT NULL")
    tallies = [
        "n_present",
        "n_missing",
        "n_distinct",
        "n_zeros",
        "n_negative",
        "n_infinite",
    ]
    sections = [
        _unpivot_metrics(shape, "overview", shape.columns, "NULL"),
        _to_report_rows(
            facts, "columns", "'kind'", "NULL", "column_name", label="kind"
        ),
        _unpivot_metrics(facts, "columns", tallies, "column_name"),
        _to_report_rows(warnings, "warnings", "warning", "figure", "column_name"),
    ]
    numbers = counts.filter("number_value IS NOT NULL")
    for section, metric, rows, order in (
        (
            "common_values",
            "'n_rows'",
            counts,
            [desc("n_rows"), "number_value", "text_value"],
        ),
        ("extremes", "'lowest'", numbers, [asc("number_value")]),
        ("extremes", "'highest'", numbers, [desc("number_value")]),
    ):
        leading = first_n_per_group(rows, top, order, ["column_name"])
        shown = "coalesce(text_value, string(number_value))"
        sections.append(
            _to_report_rows(
                leading, section, metric, "n_rows", "column_name", label=shown
            )
        )
    return sections


def _row_sections(df: DataFrame, top: int) -> list[DataFrame]:
    """The repeated rows."""
    fields = df.toDF(*[f"c{place}" for place in range(len(df.columns))])
    content = ", ".join(
        f"{text_sql(name)}, c{place}" for place, name in enumerate(df.columns)
    )
    repeated = materialize(
        row_counts(fields, keep_incomplete=True)
        .filter("n_rows > 1")
        .selectExpr(f"to_json(named_struct({content})) AS content", "n_rows")
    )
    surplus = repeated.selectExpr("coalesce(sum(n_rows - 1), 0) AS n")
    most_repeated = repeated.orderBy(desc("n_rows"), "content").limit(top)
    return [
        _to_report_rows(surplus, "overview", "'n_duplicate_rows'", "n"),
        _to_report_rows(surplus.filter("n > 0"), "warnings", "'duplicate rows'", "n"),
        _to_report_rows(
            most_repeated, "duplicates", "'n_rows'", "n_rows", label="content"
        ),
    ]


def _gap_sections(
    patterns: DataFrame, columns: Sequence[str], n_rows: int
) -> list[DataFrame]:
    """The columns that go missing together."""
    label = "array_join(missing_columns, ', ')"
    sections = [
        _to_report_rows(patterns, "missing", "'pattern'", "n_rows", label=label)
    ]

    def lacking(*names: str) -> str:
        lacks_all = " AND ".join(
            f"array_contains(missing_columns, {text_sql(n)})" for n in names
        )
        return f"try_divide(sum(if({lacks_all}, n_rows, 0)), {n_rows})"

    shares = [
        f"{text_sql(a)}, {text_sql(b)}, {lacking(a)}, {lacking(b)}, {lacking(a, b)}"
        for a, b in combinations(columns, 2)
    ]
    if shares:
        stacked = f"stack({len(shares)}, {', '.join(shares)}) AS (column_a, column_b, a, b, both)"
        r = expr("try_divide(both - a * b, sqrt(a * (1 - a) * b * (1 - b)))")
        linked = patterns.selectExpr(stacked).withColumn("r", r).filter("r IS NOT NULL")
        sections.append(
            _to_report_rows(linked, "missing", "'correlation'", "r", *PAIR_KEYS)
        )
    return sections


def _measure_sections(
    values: DataFrame, moments: DataFrame, measures: Sequence[str], ranges: Ranges
) -> list[DataFrame]:
    counts = pivot_value_counts(values, measures)
    quartiles = quantiles(counts, measures, QUARTILES, weight="_count").drop("n_values")
    profile = pad_summary(moments.join(quartiles, "column_name"), measures)
    skewed = moments.filter(F.abs("skew") > SKEW_WARNING_THRESHOLD)
    number = "concat('bin ', bin_no)"
    span = "concat(lower_edge, ' to ', upper_edge)"
    bins = histogram(counts, measures, weight="_count", ranges=ranges)
    return [
        _unpivot_metrics(profile, "statistics", profile.columns[1:], "column_name"),
        _to_report_rows(skewed, "warnings", "'skewed'", "skew", "column_name"),
        _to_report_rows(
            bins, "histograms", number, "n_values", "column_name", label=span
        ),
    ]


def _pair_sections(
    df: DataFrame, measures: Sequence[str], ranges: Ranges
) -> list[DataFrame]:
    pairs = PairCounts(df, measures)

    def coefficient(method: Callable[[], DataFrame]) -> DataFrame:
        return pin_summary(method().withColumn("method", lit(method.__name__)))

    def bin_of(axis: str, column: str) -> Column:
        numbers = [
            when(
                col(column) == name,
                histogram_bin_index(axis, equal_width_edges(*ends, 10)),
            )
            for name, ends in ranges.items()
        ]
        return coalesce(*numbers, lit(None).cast("int"))

    methods = [
        partial(coefficient, m) for m in (pairs.pearson, pairs.spearman, pairs.kendall)
    ]
    related = union_tables(run_concurrently(df.sparkSession, *methods))
    strong = related.filter(F.abs("r") > CORRELATION_WARNING_THRESHOLD)
    cell = concat_ws(",", bin_of("_x", "column_a"), bin_of("_y", "column_b"))
    cells = pairs.points.groupBy(*PAIR_KEYS, cell.alias("cell")).agg(
        F.sum("n_rows").alias("n_rows")
    )
    return [
        _to_report_rows(related, "correlations", "method", "r", *PAIR_KEYS),
        _to_report_rows(
            strong, "warnings", "'high correlation'", "r", *PAIR_KEYS, "method"
        ),
        _to_report_rows(
            cells, "interactions", "'n_rows'", "n_rows", *PAIR_KEYS, "cell"
        ),
    ]


def quality_report(df: DataFrame, keys: Sequence[str] = (), top: int = 10) -> DataFrame:
    """``(section, column_name, other_column, metric, label, value)``, one row per finding.

    ============= ==============================================================================
    overview      Numbers of rows, columns, missing cells and surplus copies of rows
    columns       Each column's detected kind, and its present, distinct and special values
    warnings      What deserves a look, with the share or count that raised the warning
    statistics    Moments and exact quartiles of each numeric column
    histograms    Ten equal-width bins of each numeric column
    common_values The ``top`` most frequent values of each column, with their counts
    extremes      The ``top`` lowest and highest numbers of each column, with their counts
    duplicates    The ``top`` most repeated rows, as JSON
    missing       Each set of columns missing together, and how their absence correlates
    correlations  Pearson's, Spearman's and Kendall's coefficient for each pair of numeric columns
    interactions  The joint histogram of each such pair, labelled by the two bin numbers
    ============= ==============================================================================

    ``keys`` are identifiers: they are counted, but not treated as measurements.
    """
    df = nan_to_null(df)
    measures = [name for name in numeric_columns(df) if name not in keys]
    # Keys are labels, so they are counted as text.
    labelled = cast_columns(df, dict.fromkeys(keys, "string"))
    counts, patterns = run_concurrently(
        df.sparkSession,
        partial(materialize, value_counts_by_column(labelled)),
        partial(materialize, missing_patterns(df)),
    )
    n_rows = patterns.agg(count_rows("n_rows")).first()[0]
    values = counts.selectExpr("column_name", "number_value AS x", "n_rows")
    values = values.filter("abs(x) < double('Infinity')")
    moments = moments_from_counts(values)
    ranges = {
        row.column_name: (row.min_value, row.max_value) for row in moments.collect()
    }
    steps = [
        partial(_column_sections, df, counts, n_rows, keys, top),
        partial(_row_sections, df, top),
        partial(_gap_sections, patterns, df.columns, n_rows),
    ]
    if measures:
        steps.append(partial(_measure_sections, values, moments, measures, ranges))
    if len(measures) > 1:
        steps.append(partial(_pair_sections, df, measures, ranges))
    return union_tables(chain.from_iterable(run_concurrently(df.sparkSession, *steps)))
