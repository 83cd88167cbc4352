"""Min-max scaling that is fitted on one table and applied to any other."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidetable.functions.missing import finite_sql
from tidetable.functions.quoting import double_sql
from tidetable.operators.columns import replace_columns
from tidetable.operators.histograms import column_ranges
from tidetable.scratch import literal_table


@dataclass(frozen=True)
class MinMaxScaler:
    """Scaler storing each column's finite min and max, both None if it had no finite values."""

    ranges: Mapping[str, tuple[float, float] | tuple[None, None]]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> MinMaxScaler:
        """Compute the min and max of all ``columns`` in a single scan."""
        ranges = column_ranges(train_df, columns)
        return cls({name: ranges.get(name, (None, None)) for name in columns})

    def transform(self, df: DataFrame) -> DataFrame:
        """Scale each fitted range to [0, 1] without clipping; constant columns are only shifted.

        The result is null for non-finite values and for columns fitted without any values.
        """

        def scale_sql(name: str, low: float | None, high: float | None) -> str:
            if low is None:
                return "double(NULL)"
            return f"({finite_sql(name)} - {double_sql(low)}) / {double_sql(high - low or 1)}"

        expressions = {
            name: scale_sql(name, *bounds) for name, bounds in self.ranges.items()
        }
        return replace_columns(df, expressions)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the fitted ranges to a DataFrame with one row per column."""
        rows = [(name, *bounds) for name, bounds in self.ranges.items()]
        return literal_table(
            spark, rows, "column_name string, min_value double, max_value double"
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> MinMaxScaler:
        """Restore a fitted scaler from the output of ``to_table``."""
        return cls(
            {row.column_name: (row.min_value, row.max_value) for row in table.collect()}
        )
