"""Join properties with their transactions and lookup descriptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tidetable.functions.binning import map_codes
from tidetable.operators.joins import lookup_join
from tidetable.operators.ordering import latest_per_key
from tidetable.sources.catalog import load_table
from tidetable.sources.output import JobOutput

# Transaction year covered by the analysis.
STUDY_YEAR = 2017

# County names by FIPS code. Null and unlisted codes default to OTHER_COUNTY.
LOS_ANGELES_FIPS, ORANGE_FIPS = 6037, 6059
COUNTIES = {LOS_ANGELES_FIPS: "Los_Angeles", ORANGE_FIPS: "Orange"}
OTHER_COUNTY = "Ventura"

# regionidcity value for the city of Los Angeles.
CITY_OF_LA = 12447

# Each lookup maps the property column <name>typeid to <name>desc.
LOOKUP_NAMES = (
    "airconditioning",
    "architecturalstyle",
    "buildingclass",
    "heatingorsystem",
    "propertylanduse",
    "story",
    "typeconstruction",
)

_HAS_COORDINATES = "latitude IS NOT NULL AND longitude IS NOT NULL"


def county() -> Column:
    """Map ``fips`` to the county name."""
    return map_codes("fips", COUNTIES, OTHER_COUNTY)


def load_transactions(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Load transactions inner-joined to the given property columns, without deduplicating."""
    properties = load_table(spark, data_dir, "properties_2017").select(
        "parcelid", *columns
    )
    transactions = load_table(spark, data_dir, "predictions_2017")
    return lookup_join(transactions, properties, ["parcelid"], "inner")


def with_descriptions(properties: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add a description column for each lookup. Null or unmatched codes get a null description."""
    for name in LOOKUP_NAMES:
        lookup_df = lookups.filter(col("lookup_name") == name).selectExpr(
            f"double(type_code) AS {name}typeid", f"type_desc AS {name}desc"
        )
        properties = lookup_join(properties, lookup_df, [f"{name}typeid"])
    return properties


def join_property_tables(
    properties: DataFrame, transactions: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Join geocoded properties to their latest transactions and lookup descriptions.

    Returns one row per ``(parcelid, logerror)`` whose latest transaction is in ``STUDY_YEAR``. The
    year filter runs after the aggregation, so keys that reappear in a later year are excluded.
    """
    date = col("transactiondate")
    year = str(STUDY_YEAR)
    # Filter earlier years out at the scan; they can't be the latest date of any retained key.
    recent_transactions = transactions.filter(date >= year)
    latest_transactions = (
        recent_transactions.groupBy("parcelid", "logerror")
        .agg(F.max(date).alias("transactiondate"))
        .filter(date.startswith(year))
    )
    geocoded = properties.filter(_HAS_COORDINATES)
    joined = lookup_join(
        latest_transactions,
        geocoded,
        ["parcelid"],
        "inner",
        key_source=recent_transactions,
    )
    joined = joined.select(*properties.columns, "logerror", "transactiondate")
    return with_descriptions(joined, lookups)


def assemble_properties(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cached: bool = False,
) -> DataFrame:
    """Build the table of geocoded properties with a 2017 transaction and seven lookup descriptions.

    Writes ``assembled_properties``. If ``cached`` is set, an existing table is reused.
    """
    table_names = ("properties_2017", "predictions_2017", "property_lookups")
    table = JobOutput(spark, output_dir).table("assembled_properties")
    return table.load_or_build(
        lambda: join_property_tables(
            *[load_table(spark, data_dir, name) for name in table_names]
        ),
        cached,
    )


def latest_transaction_per_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each geocoded property's latest 2017 transaction; ties go to the highest ``logerror``."""
    transactions = load_table(spark, data_dir, "predictions_2017").filter(
        col("transactiondate").startswith(str(STUDY_YEAR))
    )
    geocoded = load_table(spark, data_dir, "properties_2017").filter(_HAS_COORDINATES)
    return (
        latest_per_key(transactions, ["parcelid"], ["transactiondate", "logerror"])
        .join(geocoded, "parcelid")
        .select("parcelid", "transactiondate", "logerror", "latitude", "longitude")
    )
