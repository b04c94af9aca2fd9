"""Query entry points that run the models on a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from laborlake import snapshot, storage
from laborlake.models import (
    anomalies,
    clusters,
    effects,
    forecasts,
    imputation,
    similarity,
)


def similar_counties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each county's five nearest neighbors by unemployment history over the last ten years."""
    return similarity.find_similar_counties(snapshot.read_raw(spark, sf_dir))


def county_and_year_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each county-year's unemployed count with the count expected from county and year fixed effects."""
    return effects.county_and_year_effects(snapshot.read_raw(spark, sf_dir))


def forecast_county_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each county's rate one year ahead, for 2022 and five backtest years."""
    return forecasts.forecast_county_rates(
        snapshot.read_raw(spark, sf_dir), storage.scratch_folder(spark, "forecast")
    )


def predict_unemployment_onset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each county's probability of entering high unemployment, for 2022 and five backtest years."""
    return forecasts.predict_unemployment_onset(
        snapshot.read_raw(spark, sf_dir), storage.scratch_folder(spark, "onset")
    )


def cluster_county_histories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group counties into five clusters by their normalized rates over the last twenty years."""
    return clusters.cluster_county_histories(
        snapshot.read_raw(spark, sf_dir), storage.scratch_folder(spark, "clusters")
    )


def impute_unreported_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute unreported rates, plus held-out observed rates for evaluating accuracy."""
    return imputation.impute_unreported_rates(snapshot.read_raw(spark, sf_dir))


def score_unusual_counties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute an anomaly score for each county-year, with a rank and reason for those flagged for review."""
    return anomalies.score_county_anomalies(snapshot.read_raw(spark, sf_dir))
