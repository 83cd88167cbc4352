"""Data splitting, scaling, feature selection and evaluation for property valuation models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidetable.operators import regression, scoring
from tidetable.operators.regression import Moments
from tidetable.operators.scaling import MinMaxScaler
from tidetable.operators.splitting import assign_splits, stable_split_name
from tidetable.plans.properties import assemble_properties, load_transactions
from tidetable.plans.property_cleaning import build_modelling_table
from tidetable.scratch import literal_table, materialize
from tidetable.sources.catalog import load_table, measure_columns, read_table
from tidetable.sources.output import JobOutput

SEED = 3210

# Input features for each method. Order matters: ties are broken by position in the list.
OLS_FEATURES = (
    "bedroomcnt",
    "calculatedfinishedsquarefeet",
    "taxvaluedollarcnt",
    "yearbuilt",
)
RFE_FEATURES = (
    "bathroomcnt",
    "bedroomcnt",
    "calculatedfinishedsquarefeet",
    "latitude",
    "longitude",
    "lotsizesquarefeet",
    "roomcnt",
    "taxvaluedollarcnt",
    "yearbuilt",
)
_QUALITY_AND_TAX_FEATURES = (
    "buildingqualitytypeid",
    "landtaxvaluedollarcnt",
    "structuretaxvaluedollarcnt",
)
K_BEST_FEATURES = tuple(sorted(RFE_FEATURES + _QUALITY_AND_TAX_FEATURES))

# Modelling table columns considered during feature selection in logerror_model.
CANDIDATE_FEATURES = (
    "bathrooms",
    "bedrooms",
    "home_age",
    "home_value",
    "land_value",
    "latitude",
    "longitude",
    "lot_sqft",
    "property_quality",
    "roomcnt",
    "sqft",
)


def split_three_way(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Randomly split the properties into train, validation and test sets of exactly 56/24/20%.

    Writes ``splits`` with all property columns, partitioned by ``split_name``.
    """
    split_df = assign_splits(
        load_table(spark, data_dir, "properties_2017"), ["parcelid"], seed
    )
    table = JobOutput(spark, output_dir).table("splits", partition_by=["split_name"])
    table.overwrite(split_df)
    return table.read().select("parcelid", "split_name")


def min_max_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Min-max scale every numeric property column, fitting on the training set only.

    Writes the fitted scaler to ``scale``; restore it with ``MinMaxScaler.from_table``.
    """
    columns = measure_columns("properties_2017")
    properties = read_table(spark, data_dir, "properties_2017").select(
        "parcelid", stable_split_name("parcelid", seed).alias("split_name"), *columns
    )
    scaler = MinMaxScaler.fit(properties.filter("split_name = 'train'"), columns)
    JobOutput(spark, output_dir).save(scale=scaler.to_table(spark))
    return scaler.transform(properties)


def valuation_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual value and residual for each valuation."""
    scored = scoring.with_residual(
        load_table(spark, data_dir, "valuations"), "actual", "predicted"
    )
    return scored.select("valuation_id", "model_name", "actual", "residual")


def regression_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sums of squares, MSE and RMSE for each valuation model."""
    valuations = load_table(spark, data_dir, "valuations")
    metrics = scoring.regression_errors(
        valuations, "actual", "predicted", ["model_name"]
    )
    return metrics.drop("better_than_baseline")


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate mean and median baselines per model and flag models that beat the mean baseline."""
    valuations = load_table(spark, data_dir, "valuations")
    return scoring.baseline_comparison(
        valuations, "actual", "predicted", ["model_name"]
    )


def ols_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an OLS model of ``logerror`` and report its explained variance and F-test."""
    transactions = load_transactions(spark, data_dir, OLS_FEATURES)
    return Moments.of(transactions, OLS_FEATURES, "logerror").fit().significance(spark)


def select_k_best(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Select the top ``k`` of ``K_BEST_FEATURES`` by univariate score against ``logerror``."""
    transactions = load_transactions(spark, data_dir, K_BEST_FEATURES)
    return regression.select_k_best(transactions, K_BEST_FEATURES, "logerror", k)


def recursive_feature_elimination(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Repeatedly fit a ``logerror`` model and drop the weakest feature until ``k`` remain."""
    transactions = load_transactions(spark, data_dir, RFE_FEATURES)
    return regression.eliminate_features(transactions, RFE_FEATURES, "logerror", k)


def logerror_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 8,
    seed: int = SEED,
) -> DataFrame:
    """Run the full pipeline: assemble, clean, split, scale, select ``k`` features, fit and evaluate.

    The model is fitted on the training set only. Writes ``scale``, ``features`` (correlations for
    all candidates and coefficients for the selected ones), ``significance`` (on the training set)
    and ``scores`` (per split). Returns the prediction and residual for each home.
    """
    keys = ["parcelid", "logerror"]
    homes = build_modelling_table(assemble_properties(spark, data_dir, output_dir))
    homes = assign_splits(
        materialize(homes.select(*keys, *CANDIDATE_FEATURES)), keys, seed
    )
    scaler = MinMaxScaler.fit(homes.filter("split_name = 'train'"), CANDIDATE_FEATURES)
    # Features pruned as sparse during cleaning are all null, so filling makes them constant.
    scaled = scaler.transform(homes).na.fill(0, list(CANDIDATE_FEATURES))

    moments = Moments.of(
        scaled.filter("split_name = 'train'"), CANDIDATE_FEATURES, "logerror"
    )
    correlations = {name: moments.correlation(name) for name in CANDIDATE_FEATURES}
    model = moments.fit(regression.top_k_by_magnitude(correlations, k))
    predictions = scaled.select(*keys, "split_name", model.predict().alias("predicted"))

    coefficients = model.coefficients
    JobOutput(spark, output_dir).save(
        scale=scaler.to_table(spark),
        features=literal_table(
            spark,
            [
                (name, r, name in coefficients, coefficients.get(name))
                for name, r in correlations.items()
            ],
            "feature string, correlation double, chosen boolean, coefficient double",
        ),
        significance=model.significance(spark),
        scores=scoring.regression_errors(
            predictions, "logerror", "predicted", ["split_name"]
        ),
    )
    return scoring.with_residual(predictions, "logerror", "predicted")
