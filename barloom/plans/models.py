"""Machine learning jobs on historical data: forecasting, clustering, similarity search and anomaly detection."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barloom.operators import anomalies, forecasts, neighbours
from barloom.operators.clusters import fit_clustering, build_trading_profiles
from barloom.operators.forecasts import LinearModel
from barloom.operators.history import DAY_BAR_KEY
from barloom.operators.trades import get_distinct_trades
from barloom.session import checkpoint_dataframe, run_concurrently, resolve_output_dir
from barloom.sources.landed import read_feed
from barloom.sources.models import load_model, save_model
from barloom.sources.reports import write_csv_report

HOLDOUT_START_DT = "20210101"

# Fallback models for when there is too little training data.
DIRECTION_BASELINE = LinearModel("binomial", 0.0, {})
VOLUME_BASELINE = LinearModel("gaussian", 0.0, {"log_volume": 1.0})


def _save_model_and_metrics(
    model: LinearModel, metrics: DataFrame, output_dir: str | None, name: str
) -> None:
    spark = metrics.sparkSession
    output_dir = resolve_output_dir(spark, output_dir)
    run_concurrently(
        spark,
        partial(save_model, model.to_frame(spark), output_dir, name),
        partial(
            write_csv_report,
            metrics,
            output_dir,
            name,
            metrics.columns,
            order=["predictor"],
        ),
    )


def next_day_direction_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: str = HOLDOUT_START_DT,
) -> DataFrame:
    """Fit a logistic regression for the probability of a higher next close, and score the holdout set.

    Saves the model and reports its ROC AUC alongside a last-return baseline.
    """
    examples = checkpoint_dataframe(
        forecasts.build_direction_examples(read_feed(spark, data_dir, "day_bars"))
    )
    training, holdout = forecasts.split_by_date(examples, held_out_from)
    model = (
        forecasts.fit(training, forecasts.DIRECTION_FEATURES, "binomial")
        or DIRECTION_BASELINE
    )
    predictors = {"model": model.predict(), "last_return": col("last_return")}
    _save_model_and_metrics(
        model,
        forecasts.compute_auc(holdout, predictors),
        output_dir,
        "next_day_direction",
    )
    return holdout.select(
        *DAY_BAR_KEY,
        (col("label") == 1).alias("went_up"),
        model.predict().alias("probability_up")
    )


def volume_forecast_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: str = HOLDOUT_START_DT,
) -> DataFrame:
    """Fit a linear regression to forecast the next bar's log volume, and score the holdout set.

    Saves the model and reports its RMSE alongside a naive baseline that repeats the last volume.
    """
    examples = checkpoint_dataframe(
        forecasts.build_volume_examples(read_feed(spark, data_dir, "day_bars"))
    )
    training, holdout = forecasts.split_by_date(examples, held_out_from)
    model = (
        forecasts.fit(training, forecasts.VOLUME_FEATURES, "gaussian")
        or VOLUME_BASELINE
    )
    predictors = {"model": model.predict(), "last_volume": VOLUME_BASELINE.predict()}
    _save_model_and_metrics(
        model,
        forecasts.compute_rmse(holdout, predictors),
        output_dir,
        "volume_forecast",
    )
    return holdout.select(
        *DAY_BAR_KEY,
        col("label").alias("actual_log_volume"),
        model.predict().alias("predicted_log_volume")
    )


def instrument_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, clusters: int = 6
) -> DataFrame:
    """Cluster stocks by volatility, liquidity and price level, and save the centroids and scaling parameters."""
    profiles = checkpoint_dataframe(
        build_trading_profiles(read_feed(spark, data_dir, "day_bars"))
    )
    model = fit_clustering(profiles, clusters)
    save_model(
        model.to_frame(spark),
        resolve_output_dir(spark, output_dir),
        "instrument_clusters",
    )
    return profiles.withColumn("cluster_id", model.assign())


def similar_price_patterns(
    spark: SparkSession, data_dir: str, days: int = 20, count: int = 5
) -> DataFrame:
    """Find each stock's nearest neighbours across all markets, based on recent daily returns."""
    patterns = neighbours.build_recent_patterns(
        read_feed(spark, data_dir, "day_bars"), days
    )
    return neighbours.find_nearest_patterns(patterns, count)


def unusual_trading_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and save each stock's price and trade size baselines, and score every trade against them."""
    output_dir = resolve_output_dir(spark, output_dir)
    trades = checkpoint_dataframe(
        get_distinct_trades(read_feed(spark, data_dir, "ticks"))
    )
    save_model(
        anomalies.compute_baselines(trades, read_feed(spark, data_dir, "day_bars")),
        output_dir,
        "normal_trading",
    )
    return anomalies.score_trades(
        trades, load_model(spark, output_dir, "normal_trading")
    )
