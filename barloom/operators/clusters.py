"""K-means clustering of stocks by trading behaviour."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    max_by,
    stddev_pop,
    stddev_samp,
)

from barloom.operators.history import get_priced_bars, with_returns
from barloom.session import cached, run_concurrently

FEATURES = ("volatility", "liquidity", "price_level")

_CODES_PER_TASK = 200_000
# Round for reproducibility: distributed floating-point sums vary slightly between runs.
_DECIMALS = 9


@dataclass(frozen=True)
class Clustering:
    """A fitted clustering: feature means and standard deviations, and cluster centres in standardised units."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def standardised(self) -> list[Column]:
        return [
            (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in zip(FEATURES, self.means, self.deviations)
        ]

    def assign(self) -> Column:
        """Return the 0-based index of the nearest cluster centre."""
        point = self.standardised()
        distances = array(
            *(
                sum((x - coord) ** 2 for x, coord in zip(point, centre))
                for centre in self.centres
            )
        )
        return (array_position(distances, array_min(distances)) - 1).cast("int")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise the clustering to a single-row DataFrame. Restore it with ``Clustering(**row.asDict())``."""
        return spark.range(1, numPartitions=1).select(
            *(lit(value).alias(name) for name, value in vars(self).items())
        )


def build_trading_profiles(day_bars: DataFrame, min_returns: int = 20) -> DataFrame:
    """Compute volatility, liquidity and price level for each stock with at least ``min_returns`` daily returns."""
    return (
        with_returns(get_priced_bars(day_bars, "volume"))
        .groupBy("stock_code")
        .agg(
            count("day_return").alias("returns"),
            stddev_samp("day_return").alias("volatility"),
            avg(log1p(greatest("volume", lit(0)))).alias("liquidity"),
            log(max_by("close_price", "dt")).alias("price_level"),
        )
        .filter(col("returns") >= min_returns)
        .drop("returns")
    )


def _aggregate_features(agg_func: Callable[[str], Column]) -> Column:
    return array(
        *(F.round(coalesce(agg_func(name), lit(0.0)), _DECIMALS) for name in FEATURES)
    )


def fit_clustering(
    profiles: DataFrame, num_clusters: int = 6, num_runs: int = 4
) -> Clustering:
    """Fit k-means on the standardised profiles with several seeds and return the lowest-cost result.

    k-means initialisation depends on partitioning and row order. Points are partitioned and sorted by stock
    code so that the result is independent of file layout and Spark cluster size.
    """
    num_codes, means, stddevs = profiles.agg(
        count("*"), _aggregate_features(avg), _aggregate_features(stddev_pop)
    ).first()
    scaler = Clustering(means, stddevs, [[0.0] * len(FEATURES)])
    if not any(stddevs):
        return scaler
    points = (
        profiles.repartition(num_codes // _CODES_PER_TASK + 1, "stock_code")
        .sortWithinPartitions("stock_code")
        .select(array_to_vector(array(*scaler.standardised())).alias("features"))
    )
    with cached(points):
        fit_tasks = [
            partial(KMeans(k=num_clusters, seed=seed, tol=1e-2).fit, points)
            for seed in range(num_runs)
        ]
        best_model = min(
            run_concurrently(profiles.sparkSession, *fit_tasks),
            key=lambda model: round(model.summary.trainingCost, 6),
        )
    return Clustering(
        means,
        stddevs,
        sorted(
            centre.round(_DECIMALS).tolist() for centre in best_model.clusterCenters()
        ),
    )
