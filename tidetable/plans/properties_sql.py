"""DuckDB reference queries for the jobs in ``properties`` and ``property_cleaning``."""

from __future__ import annotations

from collections.abc import Sequence

from tidetable.plans.properties import LOOKUP_NAMES
from tidetable.plans.property_cleaning import (
    BASIC_RULES,
    FEATURE_BINS,
    MODELLING_RULES,
    HomeCleaningRules,
)
from tidetable.plans.shared_sql import COUNTY_NAME_SQL, with_quartile, without_nan
from tidetable.sources.catalog import SCHEMAS

_ROLL = without_nan("properties_2017")
_TRANSACTIONS = without_nan("predictions_2017")
_PROPERTY_COLUMNS = SCHEMAS["properties_2017"].names
_ASSEMBLED_COLUMNS = [*_PROPERTY_COLUMNS, "logerror", "transactiondate"] + [
    f"{name}desc" for name in LOOKUP_NAMES
]

_DESCRIPTION_COLUMNS = ", ".join(
    f"""(SELECT type_desc FROM property_lookups
         WHERE lookup_name = '{name}' AND type_code = {name}typeid) AS {name}desc"""
    for name in LOOKUP_NAMES
)
ASSEMBLED_PROPERTIES = f"""
SELECT *, {_DESCRIPTION_COLUMNS}
FROM {_ROLL}
JOIN (SELECT parcelid, logerror, max(transactiondate) AS transactiondate
      FROM {_TRANSACTIONS} GROUP BY ALL) USING (parcelid)
WHERE starts_with(transactiondate, '2017') AND latitude IS NOT NULL AND longitude IS NOT NULL
"""

LATEST_TRANSACTIONS = f"""
SELECT parcelid, transactiondate, logerror, latitude, longitude
FROM {_TRANSACTIONS} JOIN {_ROLL} USING (parcelid)
WHERE starts_with(transactiondate, '2017') AND latitude IS NOT NULL AND longitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY parcelid
                           ORDER BY transactiondate DESC, logerror DESC NULLS LAST) = 1
"""

# Minimum non-null counts as (per column, per row) templates; {} is the total number of values.
_MIN_NON_NULL_LIMITS = (
    "round_even(0.5::DOUBLE * {}, 0)",
    "round_even(0.7::DOUBLE * {}, 0)",
)
_MAX_NULL_LIMITS = ("(1 - 0.6::DOUBLE) * {}", "(1 - 0.7::DOUBLE) * {}")


def _drop_sparse_sql(
    source: str, columns: Sequence[str], thresholds: tuple[str, str], key: str = ""
) -> str:
    """Build CTEs that null out the sparse columns of ``source`` and then drop its sparse rows."""
    value_columns = [name for name in columns if name != key]
    keep_flags = ", ".join(
        f"count({c}) >= {thresholds[0].format('count(*)')} AS {c}"
        for c in value_columns
    )
    masked_columns = ", ".join(
        f"if((SELECT {c} FROM kept), {c}, NULL) AS {c}" for c in value_columns
    )
    n_kept_columns = (
        f"(SELECT {' + '.join(f'{name}::INT' for name in value_columns)} FROM kept)"
    )
    n_non_null = " + ".join(f"({name} IS NOT NULL)::INT" for name in value_columns)
    return f"""
    WITH candidates AS ({source}), kept AS (SELECT {keep_flags} FROM candidates),
    dense AS (FROM (SELECT * REPLACE ({masked_columns}) FROM candidates)
              WHERE {n_non_null} >= {thresholds[1].format(n_kept_columns)})"""


def _clean_homes_sql(
    rules: HomeCleaningRules, thresholds: tuple[str, str], key: str = ""
) -> str:
    single_unit_query = f"""
        FROM ({ASSEMBLED_PROPERTIES})
        WHERE propertylandusetypeid IN {tuple(rules.land_uses)} AND bedroomcnt > 0
          AND bathroomcnt > 0 AND calculatedfinishedsquarefeet > {rules.area_above}
          AND (unitcnt IS NULL OR unitcnt <= 1)"""
    fill_exprs = ", ".join(
        f"if((SELECT {name} FROM kept), coalesce({name}, {value!r}), NULL) AS {name}"
        for name, value in rules.fills.items()
    )
    conditions = [f"{name} < {limit}" for name, limit in rules.below.items()] + [
        f"({name} IS NOT NULL OR NOT (SELECT {name} FROM kept))"
        for name in _ASSEMBLED_COLUMNS
        if name not in (key, *rules.unused)
    ]
    return f"""{_drop_sparse_sql(single_unit_query, _ASSEMBLED_COLUMNS, thresholds, key)},
    homes AS (SELECT *, {COUNTY_NAME_SQL} AS county FROM (SELECT * REPLACE ({fill_exprs}) FROM dense)
              WHERE {" AND ".join(conditions)})"""


PROPERTIES_WITH_MIN_NON_NULLS = f"{_drop_sparse_sql(_ROLL, _PROPERTY_COLUMNS, _MIN_NON_NULL_LIMITS)} SELECT * FROM dense"
PROPERTIES_WITH_MAX_NULLS = f"{_drop_sparse_sql(_ROLL, _PROPERTY_COLUMNS, _MAX_NULL_LIMITS, 'parcelid')} SELECT * FROM dense"

BASIC_HOMES = f"""{_clean_homes_sql(BASIC_RULES, _MIN_NON_NULL_LIMITS)}
SELECT parcelid, latitude, longitude, fips, bedroomcnt, bathroomcnt, roomcnt, unitcnt, yearbuilt,
       calculatedfinishedsquarefeet, lotsizesquarefeet, taxvaluedollarcnt,
       structuretaxvaluedollarcnt, landtaxvaluedollarcnt, buildingqualitytypeid, regionidzip,
       regionidcity, regionidcounty, assessmentyear, logerror, transactiondate,
       heatingorsystemdesc, county
FROM homes
"""

MODELLING_HOMES = f"""{_clean_homes_sql(MODELLING_RULES, _MAX_NULL_LIMITS, "parcelid")},
named AS (
    SELECT parcelid, latitude, longitude, try_cast(trunc(fips) AS BIGINT) AS fips,
           try_cast(trunc(bedroomcnt) AS BIGINT) AS bedrooms, bathroomcnt AS bathrooms,
           try_cast(trunc(roomcnt) AS BIGINT) AS roomcnt,
           try_cast(trunc(unitcnt) AS BIGINT) AS unitcnt,
           try_cast(trunc(yearbuilt) AS BIGINT) AS yearbuilt, calculatedfinishedsquarefeet AS sqft,
           lotsizesquarefeet AS lot_sqft, taxvaluedollarcnt AS home_value,
           structuretaxvaluedollarcnt AS structure_value, landtaxvaluedollarcnt AS land_value,
           try_cast(trunc(buildingqualitytypeid) AS BIGINT) AS property_quality,
           try_cast(trunc(regionidzip) AS BIGINT) AS zip_code, regionidcity, logerror,
           transactiondate, county, try_cast(trunc(2021 - homes.yearbuilt) AS BIGINT) AS home_age
    FROM homes)
{with_quartile("named", "logerror_quartiles")}
"""


def _bin_sql(name: str) -> str:
    source, edges, labels = FEATURE_BINS[name]
    cases = " ".join(
        f"WHEN {source} > {lower}::DOUBLE AND {source} <= {upper}::DOUBLE THEN {label}::DOUBLE"
        for lower, upper, label in zip(edges, edges[1:], labels)
    )
    return f"CASE {cases} END AS {name}"


def _ratio_sql(numerator: str, denominator: str) -> str:
    return f"nullif({numerator} / nullif({denominator}, 0), 'NaN')"


PROPERTY_FEATURES = f"""
SELECT parcelid, 2017 - yearbuilt AS age, {_bin_sql("age_bin")}, lotsizesquarefeet / 43560 AS acres,
       {_bin_sql("acres_bin")}, {_bin_sql("sqft_bin")},
       {_ratio_sql("structuretaxvaluedollarcnt", "calculatedfinishedsquarefeet")}
           AS structure_dollar_per_sqft,
       {_bin_sql("structure_dollar_sqft_bin")},
       {_ratio_sql("landtaxvaluedollarcnt", "lotsizesquarefeet")} AS land_dollar_per_sqft,
       {_bin_sql("lot_dollar_sqft_bin")}, {_ratio_sql("bathroomcnt", "bedroomcnt")} AS bath_bed_ratio,
       if(regionidcity = 12447, 1, 0) AS cola
FROM {_ROLL}
"""

_MEDIAN_FILL_TEMPLATE = "coalesce({0}, (SELECT median({0}) FROM properties_2017 WHERE isfinite({0}))) AS {0}"
MEDIAN_FILLED = f"""
SELECT parcelid, {_MEDIAN_FILL_TEMPLATE.format("lotsizesquarefeet")}, {_MEDIAN_FILL_TEMPLATE.format("buildingqualitytypeid")}
FROM {_ROLL}
"""

TEXT_COLUMNS = "SELECT parcelid, propertycountylandusecode, propertyzoningdesc FROM properties_2017"

ERROR_QUARTILES = with_quartile(_TRANSACTIONS, "quartile")
