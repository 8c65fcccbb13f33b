"""Next-bar forecasting from a stock's own history: features, a time-based train/test split and linear models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    create_map,
    exp,
    explode,
    lead,
    lit,
    log,
    map_from_arrays,
    row_number,
    sqrt,
    tanh,
    try_divide,
)

from barloom.operators.history import (
    DAY_BAR_KEY,
    day_order_window,
    lag_bars,
    get_priced_bars,
    with_returns,
)
from barloom.operators.ordering import with_running_aggregates
from barloom.session import checkpoint_dataframe

# Number of preceding bars required before a bar is used as an example.
WARM_UP_BARS = 5
DIRECTION_FEATURES = ("last_return", "return_before", "week_return")
VOLUME_FEATURES = (
    "log_volume",
    "week_volume",
    "month_volume",
    "usual_volume",
    "last_move",
)

# Returns are soft-clipped at about this magnitude so that a stock split or bad price cannot dominate the fit.
_RETURN_SCALE = 0.05
# A small L2 penalty keeps the fit well defined when features are constant or collinear.
_RIDGE_PENALTY = 1e-6
# Round weights for reproducibility: distributed floating-point sums vary slightly between runs.
_WEIGHT_DECIMALS = 7


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. Scoring is a column expression, so it needs neither vectors nor Python workers."""

    family: str
    intercept: float
    weights: dict[str, float]

    def predict(self) -> Column:
        linear_predictor = sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return (
            1 / (1 + exp(-linear_predictor))
            if self.family == "binomial"
            else linear_predictor
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a single-row DataFrame. Restore it with ``LinearModel(**row.asDict())``."""
        weights = create_map(
            *(lit(item) for pair in self.weights.items() for item in pair)
        )
        return spark.range(1, numPartitions=1).select(
            lit(self.family).alias("family"),
            lit(self.intercept).alias("intercept"),
            weights.cast("map<string,double>").alias("weights"),
        )


def _soft_clip_return(value: Column) -> Column:
    return tanh(value / _RETURN_SCALE)


def _trailing_mean(column: str, window_size: int | None) -> Column:
    return avg(column).over(
        day_order_window().rowsBetween(
            1 - window_size if window_size else Window.unboundedPreceding, 0
        )
    )


def _build_examples(
    bars: DataFrame, features: Sequence[str], label: Column
) -> DataFrame:
    window_columns = {
        "bar_no": row_number().over(day_order_window()),
        "next_dt": lead("dt").over(day_order_window()),
    }
    return (
        bars.withColumns({**window_columns, "label": label.cast("double")})
        .filter((col("bar_no") > WARM_UP_BARS) & col("next_dt").isNotNull())
        .select(*DAY_BAR_KEY, "next_dt", *features, "label")
    )


def build_direction_examples(day_bars: DataFrame) -> DataFrame:
    """Build examples with recent returns as features. The ``label`` is 1 if the next close is higher."""
    bars = (
        with_returns(get_priced_bars(day_bars))
        .withColumn("last_return", _soft_clip_return(col("day_return")))
        .withColumns(
            {
                "return_before": lag_bars("last_return"),
                "week_return": _trailing_mean("last_return", 5),
            }
        )
    )
    return _build_examples(
        bars,
        DIRECTION_FEATURES,
        lead("close_price").over(day_order_window()) > col("close_price"),
    )


def build_volume_examples(day_bars: DataFrame) -> DataFrame:
    """Build examples from moving averages of log volume. The ``label`` is the next traded bar's log volume."""
    window_sizes = {"week_volume": 5, "month_volume": 20, "usual_volume": None}
    bars = (
        with_returns(get_priced_bars(day_bars.filter(col("volume") > 0), "volume"))
        .withColumns(
            {
                "log_volume": log("volume"),
                "last_move": _soft_clip_return(F.abs("day_return")),
            }
        )
        .withColumns(
            {
                name: _trailing_mean("log_volume", size)
                for name, size in window_sizes.items()
            }
        )
    )
    return _build_examples(
        bars, VOLUME_FEATURES, lead("log_volume").over(day_order_window())
    )


def split_by_date(examples: DataFrame, cutoff_date: str) -> tuple[DataFrame, DataFrame]:
    """Split into a training set (label known before the cutoff) and a holdout set (dated on or after it)."""
    return examples.filter(col("next_dt") < cutoff_date), examples.filter(
        col("dt") >= cutoff_date
    )


def fit(
    training: DataFrame, features: Sequence[str], family: str
) -> LinearModel | None:
    """Fit a ``binomial`` or ``gaussian`` GLM to ``label``. Return None if there are fewer than two distinct labels."""
    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return None
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(training)
    model = GeneralizedLinearRegression(family=family, regParam=_RIDGE_PENALTY).fit(
        assembled
    )
    weights = [
        round(float(weight), _WEIGHT_DECIMALS)
        for weight in (model.intercept, *model.coefficients)
    ]
    return LinearModel(family, weights[0], dict(zip(features, weights[1:])))


def _unpivot_scores(scored: DataFrame, predictors: dict[str, Column]) -> DataFrame:
    scores = map_from_arrays(lit(list(predictors)), array(*predictors.values()))
    return scored.select("label", explode(scores).alias("predictor", "score"))


def compute_auc(scored: DataFrame, predictors: dict[str, Column]) -> DataFrame:
    """Compute ROC AUC per predictor: the probability that a positive example scores higher than a negative one."""
    counts = (
        _unpivot_scores(scored, predictors)
        .groupBy("predictor", "score")
        .agg(F.sum("label").alias("ups"), F.sum(1 - col("label")).alias("others"))
    )
    cumulative_counts = with_running_aggregates(
        checkpoint_dataframe(counts),
        ["predictor"],
        ["score"],
        sums={"others_so_far": col("others")},
    )
    u_statistic = F.sum(col("ups") * (col("others_so_far") - col("others") / 2))
    return cumulative_counts.groupBy("predictor").agg(
        F.sum(col("ups") + col("others")).cast("long").alias("examples"),
        try_divide(u_statistic, F.sum("ups") * F.sum("others")).alias(
            "area_under_curve"
        ),
    )


def compute_rmse(scored: DataFrame, predictors: dict[str, Column]) -> DataFrame:
    """Compute each predictor's root mean squared error against the label."""
    rmse = sqrt(avg((col("score") - col("label")) ** 2)).alias(
        "root_mean_squared_error"
    )
    return (
        _unpivot_scores(scored, predictors)
        .groupBy("predictor")
        .agg(count("*").alias("examples"), rmse)
    )
