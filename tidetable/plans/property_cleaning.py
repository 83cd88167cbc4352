"""Data cleaning and feature engineering for the property data."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, try_divide

from tidetable.functions.binning import cut
from tidetable.functions.missing import indicator
from tidetable.operators import cleaning
from tidetable.operators.cleaning import QuantileBins
from tidetable.operators.columns import (
    cast_columns,
    nan_to_null,
    pad_to_schema,
    split_by_type,
)
from tidetable.plans.properties import (
    CITY_OF_LA,
    LOOKUP_NAMES,
    STUDY_YEAR,
    assemble_properties,
    county,
)
from tidetable.scratch import materialize
from tidetable.sources.catalog import load_table, read_table
from tidetable.sources.output import JobOutput


@dataclass(frozen=True)
class HomeCleaningRules:
    """Filtering and imputation rules for selecting valid single-unit homes."""

    land_uses: Sequence[int]
    area_above: float
    prune: Callable[[DataFrame], DataFrame]
    unused: Sequence[str]
    fills: Mapping[str, float | str]
    below: Mapping[str, float]

    def apply(self, assembled: DataFrame) -> DataFrame:
        """Filter to homes with complete data, add ``county`` and drop the ``unused`` columns.

        Sparse columns dropped by ``prune`` are added back as all-null columns, so the schema never
        depends on the data. They are not imputed and are ignored when dropping incomplete rows.
        """
        filter_columns = [
            "bedroomcnt",
            "bathroomcnt",
            "unitcnt",
            "calculatedfinishedsquarefeet",
        ]
        homes = nan_to_null(assembled, filter_columns).filter(
            col("propertylandusetypeid").isin(*self.land_uses)
            & expr("bedroomcnt > 0 AND bathroomcnt > 0 AND coalesce(unitcnt, 1) <= 1")
            & (col("calculatedfinishedsquarefeet") > self.area_above)
        )
        pruned = self.prune(homes)
        fill_values = {
            name: value for name, value in self.fills.items() if name in pruned.columns
        }
        complete_rows = cleaning.drop_incomplete_rows(
            pruned.drop(*self.unused).na.fill(fill_values)
        )
        return (
            pad_to_schema(complete_rows, homes.drop(*self.unused).schema)
            .filter(
                " AND ".join(f"{name} < {limit}" for name, limit in self.below.items())
            )
            .withColumn("county", county())
        )


# Identifiers, near-duplicate columns and local codes that aren't useful as features.
_REDUNDANT_COLUMNS = (
    "id",
    "calculatedbathnbr",
    "finishedsquarefeet12",
    "fullbathcnt",
    "heatingorsystemtypeid",
    "propertycountylandusecode",
    "propertylandusetypeid",
    "propertyzoningdesc",
    "censustractandblock",
    "propertylandusedesc",
)

# land_uses lists single-unit home codes. Lot size and quality are imputed with typical values.
BASIC_RULES = HomeCleaningRules(
    land_uses=(261, 262, 263, 264, 266, 268, 273, 276, 279),
    area_above=350,
    prune=partial(cleaning.drop_sparse_required, column_share=0.5, row_share=0.7),
    unused=_REDUNDANT_COLUMNS,
    fills={
        "unitcnt": 1,
        "heatingorsystemdesc": "None",
        "lotsizesquarefeet": 7313,
        "buildingqualitytypeid": 6,
    },
    below={"taxvaluedollarcnt": 5_000_000},
)
MODELLING_RULES = HomeCleaningRules(
    land_uses=(260, 261, 262, 263, 264, 265, 266, 267, 268, 269, 273, 275, 276, 279),
    area_above=500,
    prune=partial(
        cleaning.drop_sparse_allowed, column_share=0.6, row_share=0.7, keys=["parcelid"]
    ),
    unused=(
        *_REDUNDANT_COLUMNS,
        "heatingorsystemdesc",
        "assessmentyear",
        "regionidcounty",
    ),
    fills={"unitcnt": 1, "lotsizesquarefeet": 7265, "buildingqualitytypeid": 7},
    below={"taxvaluedollarcnt": 5_000_000, "calculatedfinishedsquarefeet": 12_500},
)

# Rarely populated lookups. Their columns go through the usual null checks but aren't returned.
_SPARSE_LOOKUPS = [
    name for name in LOOKUP_NAMES if name not in ("heatingorsystem", "propertylanduse")
]

# Reference year for home_age in the modelling table.
AGE_REFERENCE_YEAR = 2021

# Modelling table schema: source column -> (output name, data type).
MODELLING_COLUMNS = {
    "parcelid": ("parcelid", "bigint"),
    "latitude": ("latitude", "double"),
    "longitude": ("longitude", "double"),
    "fips": ("fips", "bigint"),
    "bedroomcnt": ("bedrooms", "bigint"),
    "bathroomcnt": ("bathrooms", "double"),
    "roomcnt": ("roomcnt", "bigint"),
    "unitcnt": ("unitcnt", "bigint"),
    "yearbuilt": ("yearbuilt", "bigint"),
    "calculatedfinishedsquarefeet": ("sqft", "double"),
    "lotsizesquarefeet": ("lot_sqft", "double"),
    "taxvaluedollarcnt": ("home_value", "double"),
    "structuretaxvaluedollarcnt": ("structure_value", "double"),
    "landtaxvaluedollarcnt": ("land_value", "double"),
    "buildingqualitytypeid": ("property_quality", "bigint"),
    "regionidzip": ("zip_code", "bigint"),
    "regionidcity": ("regionidcity", "double"),
    "logerror": ("logerror", "double"),
    "transactiondate": ("transactiondate", "string"),
    "county": ("county", "string"),
    "home_age": ("home_age", "bigint"),
}

SQUARE_FEET_PER_ACRE = 43_560

# Each label is the bin index divided by the number of bins.
_TEN_BIN_LABELS = [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
_FIFTEEN_BIN_LABELS = [
    0.0,
    0.066,
    0.133,
    0.2,
    0.266,
    0.333,
    0.4,
    0.466,
    0.533,
    0.6,
    0.666,
    0.733,
    0.8,
    0.866,
    0.933,
]

# Binned feature -> (source column, bin edges, labels).
FEATURE_BINS = {
    "age_bin": (
        "age",
        [0, 5, 10, 20, 30, 40, 50, 60, 70, 80, 90, 100, 110, 120, 130, 140],
        _FIFTEEN_BIN_LABELS,
    ),
    "acres_bin": (
        "acres",
        [0, 0.1, 0.15, 0.25, 0.5, 1, 5, 10, 20, 50, 200],
        _TEN_BIN_LABELS,
    ),
    "sqft_bin": (
        "calculatedfinishedsquarefeet",
        [0, 800, 1000, 1250, 1500, 2000, 2500, 3000, 4000, 7000, 12000],
        _TEN_BIN_LABELS,
    ),
    "structure_dollar_sqft_bin": (
        "structure_dollar_per_sqft",
        [0, 25, 50, 75, 100, 150, 200, 300, 500, 1000, 1500],
        _TEN_BIN_LABELS,
    ),
    "lot_dollar_sqft_bin": (
        "land_dollar_per_sqft",
        [0, 1, 5, 20, 50, 100, 250, 500, 1000, 1500, 2000],
        _TEN_BIN_LABELS,
    ),
}

# Ratio feature -> (numerator, denominator).
FEATURE_RATIOS = {
    "structure_dollar_per_sqft": (
        "structuretaxvaluedollarcnt",
        "calculatedfinishedsquarefeet",
    ),
    "land_dollar_per_sqft": ("landtaxvaluedollarcnt", "lotsizesquarefeet"),
    "bath_bed_ratio": ("bathroomcnt", "bedroomcnt"),
}


def build_modelling_table(assembled: DataFrame) -> DataFrame:
    """Apply ``MODELLING_RULES``, then cast and rename columns according to ``MODELLING_COLUMNS``."""
    homes = MODELLING_RULES.apply(assembled).withColumn(
        "home_age", AGE_REFERENCE_YEAR - col("yearbuilt")
    )
    typed = cast_columns(
        homes, {source: dtype for source, (_, dtype) in MODELLING_COLUMNS.items()}
    )
    return typed.selectExpr(
        *[f"{source} AS {target}" for source, (target, _) in MODELLING_COLUMNS.items()]
    )


def clean_for_modelling(assembled: DataFrame) -> tuple[DataFrame, QuantileBins]:
    """Return the cleaned homes and the fitted ``logerror`` quartile bins.

    This is the DataFrame-level transformation behind ``clean_properties_full``.
    """
    homes = materialize(build_modelling_table(assembled))
    quartiles = QuantileBins.fit(homes, "logerror")
    return homes.withColumn("logerror_quartiles", quartiles.label()), quartiles


def with_features(properties: DataFrame, year: int = STUDY_YEAR) -> DataFrame:
    """Add age as of ``year``, acreage, ratios, binned features and the City of LA flag ``cola``."""
    enriched = properties.withColumns(
        {
            "age": year - col("yearbuilt"),
            "acres": col("lotsizesquarefeet") / SQUARE_FEET_PER_ACRE,
            **{
                name: try_divide(*operands) for name, operands in FEATURE_RATIOS.items()
            },
            "cola": indicator(col("regionidcity") == CITY_OF_LA),
        }
    )
    return nan_to_null(enriched).withColumns(
        {name: cut(*spec) for name, spec in FEATURE_BINS.items()}
    )


def clean_properties_basic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter the assembled properties to single-unit homes with complete data and add the county.

    Reads the output of ``assemble_properties`` from ``output_dir``, building it if missing.
    """
    homes = BASIC_RULES.apply(
        assemble_properties(spark, data_dir, output_dir, cached=True)
    )
    return homes.drop(
        *[name + suffix for name in _SPARSE_LOOKUPS for suffix in ("typeid", "desc")]
    )


def clean_properties_full(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean, cast and rename the assembled properties for modelling, and add ``logerror`` quartiles.

    Reads the output of ``assemble_properties`` from ``output_dir``, building it if missing.
    Writes the ``quartile_edges`` report, which shows any duplicate bin edges.
    """
    assembled = assemble_properties(spark, data_dir, output_dir, cached=True)
    homes, quartiles = clean_for_modelling(assembled)
    JobOutput(spark, output_dir).save(quartile_edges=quartiles.report(spark))
    return homes


def property_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive age, acreage, value ratios, five binned features and a city flag for each property."""
    return with_features(read_table(spark, data_dir, "properties_2017")).select(
        "parcelid",
        "age",
        "age_bin",
        "acres",
        "acres_bin",
        "sqft_bin",
        "structure_dollar_per_sqft",
        "structure_dollar_sqft_bin",
        "land_dollar_per_sqft",
        "lot_dollar_sqft_bin",
        "bath_bed_ratio",
        "cola",
    )


def _prune_sparse_properties(
    spark: SparkSession, data_dir: str, output_dir: str | None, rules: HomeCleaningRules
) -> DataFrame:
    properties = read_table(spark, data_dir, "properties_2017")
    pruned = nan_to_null(rules.prune(properties))
    JobOutput(spark, output_dir).save(dense_properties=pruned)
    return pad_to_schema(pruned, properties.schema)


def drop_sparse_required(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep columns that are at least 50% non-null, then rows that are at least 70% non-null.

    Dropped columns are all null in the result and omitted from the ``dense_properties`` table.
    """
    return _prune_sparse_properties(spark, data_dir, output_dir, BASIC_RULES)


def drop_sparse_allowed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop columns that are more than 60% null, then rows that are more than 70% null.

    Dropped columns are all null in the result and omitted from the ``dense_properties`` table.
    """
    return _prune_sparse_properties(spark, data_dir, output_dir, MODELLING_RULES)


def fill_with_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing lot sizes and quality grades with their exact medians across all properties."""
    columns = ["lotsizesquarefeet", "buildingqualitytypeid"]
    properties = load_table(spark, data_dir, "properties_2017").select(
        "parcelid", *columns
    )
    return cleaning.fill_with_medians(properties, columns)


def select_columns_by_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the key and string columns; write the key and remaining columns to ``other_columns``."""
    string_df, other_df = split_by_type(
        load_table(spark, data_dir, "properties_2017"), ["parcelid"]
    )
    JobOutput(spark, output_dir).save(other_columns=other_df)
    return string_df


def logerror_quartiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label each transaction with its exact ``logerror`` quartile.

    Writes the ``quartile_edges`` report, which shows any duplicate bin edges.
    """
    transactions = load_table(spark, data_dir, "predictions_2017")
    quartiles = QuantileBins.fit(transactions, "logerror")
    JobOutput(spark, output_dir).save(quartile_edges=quartiles.report(spark))
    return transactions.withColumn("quartile", quartiles.label())
