"""Sentiment, liquidity and valuation metrics derived from warrant quotes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    try_divide,
    when,
)

from barloom.functions.options import implied_volatility, intrinsic_value
from barloom.functions.text import (
    integer,
    is_valid_date,
    magnitude,
    nonzero_magnitude,
    number,
    real_date,
    text,
    trimmed,
)
from barloom.operators.asof import as_of_lookup
from barloom.operators.history import get_priced_bars
from barloom.operators.joins import prefilter_by_keys
from barloom.operators.ordering import compute_exact_medians
from barloom.operators.series import get_valid_closes
from barloom.operators.warrant_screens import QUOTE_KEY, maturity_month
from barloom.session import checkpoint_dataframe

# Values of right_type: vanilla, digital and knock-out warrants.
CALL, PUT = "콜", "풋"
CALL_TYPES = (CALL, "DC", "조기종료콜")
PUT_TYPES = (PUT, "DP", "조기종료풋")

# Metrics that the broker also reports.
KEY_RATIOS = ("parity", "gearing", "breakeven")
DAYS_PER_YEAR = 365


def compute_put_call_ratios(quotes: DataFrame) -> DataFrame:
    """Compute the put/call volume ratio per poll, underlying and maturity month."""
    is_call = col("right_type").isin(*CALL_TYPES)
    volume = col("volume")
    return (
        quotes.withColumns(
            {
                "underlying": text("underlying"),
                "right_type": text("right_type"),
                "volume": integer("volume"),
            }
        )
        .filter(
            col("right_type").isin(*CALL_TYPES, *PUT_TYPES) & (col("underlying") != "")
        )
        .filter((volume >= 0) & is_valid_date(trimmed("maturity")))
        .groupBy("polled_at", "underlying", maturity_month().alias("maturity_month"))
        .agg(
            count_if(is_call).alias("calls"),
            count_if(~is_call).alias("puts"),
            F.sum(when(is_call, volume).otherwise(0)).alias("call_volume"),
            F.sum(when(~is_call, volume).otherwise(0)).alias("put_volume"),
        )
        .withColumn("put_call_ratio", try_divide("put_volume", "call_volume"))
    )


def compute_issuer_liquidity(quotes: DataFrame) -> DataFrame:
    """Compute each issuer's volume share and exact median bid-ask spread (in percent) per poll."""
    issuer_key = ["polled_at", "issuer"]
    ask = col("ask")
    bid = col("bid")
    is_traded = col("volume") > 0
    issues = quotes.withColumns(
        {
            "issuer": text("issuer"),
            "volume": integer("volume"),
            "ask": magnitude("ask"),
            "bid": magnitude("bid"),
        }
    ).withColumn(
        "spread", when((bid > 0) & (bid <= ask), 200.0 * (ask - bid) / (ask + bid))
    )
    issuer_totals = issues.groupBy(*issuer_key).agg(
        count("*").alias("issues"),
        count_if(is_traded).alias("traded_issues"),
        F.sum(when(is_traded, col("volume")).otherwise(0)).alias("volume"),
    )
    poll_totals = issuer_totals.groupBy("polled_at").agg(
        F.sum("volume").alias("poll_volume")
    )
    return (
        issuer_totals.join(poll_totals, "polled_at")
        .select(
            *issuer_totals.columns,
            try_divide("volume", "poll_volume").alias("volume_share"),
        )
        .join(
            compute_exact_medians(issues, issuer_key, "spread", "median_spread"),
            issuer_key,
            "left",
        )
    )


def get_vanilla_warrants(quotes: DataFrame, *broker_metrics: str) -> DataFrame:
    """Return vanilla calls and puts with a positive strike and conversion ratio, parsed for valuation."""
    return (
        quotes.filter(text("right_type").isin(CALL, PUT))
        .select(
            *QUOTE_KEY,
            col("polled_at").cast("date").alias("poll_date"),
            text("underlying").alias("underlying"),
            (text("right_type") == CALL).alias("is_call"),
            number("strike").alias("strike"),
            number("conversion_ratio").alias("conversion_ratio"),
            nonzero_magnitude("price").alias("price"),
            real_date(trimmed("maturity")).alias("maturity"),
            *(number(name).alias(f"broker_{name}") for name in broker_metrics),
        )
        .filter((col("strike") > 0) & (col("conversion_ratio") > 0))
    )


def get_index_spots(series_feed: DataFrame) -> DataFrame:
    return get_valid_closes(series_feed).toDF("underlying", "spot_date", "spot")


def get_stock_spots(
    underlyings: DataFrame,
    series_feed: DataFrame,
    instruments: DataFrame,
    day_bars: DataFrame,
) -> DataFrame:
    """Return closes for underlyings not in the series feed. Ambiguous names resolve to the lowest stock code."""
    codes = checkpoint_dataframe(
        instruments.groupBy(text("stock_name").alias("underlying"))
        .agg(F.min("stock_code").alias("stock_code"))
        .join(underlyings.select("underlying").distinct(), "underlying", "left_semi")
        .join(
            series_feed.select(col("symbol").alias("underlying")),
            "underlying",
            "left_anti",
        )
    )
    closes = get_priced_bars(
        prefilter_by_keys(day_bars, codes.select("stock_code"))
    ).join(codes, "stock_code")
    return closes.select(
        "underlying",
        real_date("dt").alias("spot_date"),
        col("close_price").cast("double").alias("spot"),
    ).filter(col("spot_date").isNotNull())


def with_spots(warrants: DataFrame, spots: DataFrame) -> DataFrame:
    """Join each warrant to its underlying's latest close before the poll date, dropping unmatched warrants.

    The data is heavily skewed toward one underlying, so the close is looked up once per underlying and day.
    """
    matched = as_of_lookup(
        warrants, spots, ["underlying"], "poll_date", "spot_date", strictly_before=True
    )
    return matched.filter(col("spot").isNotNull() & (col("underlying") != ""))


def _intrinsic() -> Column:
    return intrinsic_value(col("is_call"), col("spot"), col("strike"))


def with_moneyness(warrants: DataFrame) -> DataFrame:
    """Compute moneyness (spot / strike) and intrinsic value per warrant."""
    return warrants.select(
        *QUOTE_KEY,
        "spot_date",
        "spot",
        (col("spot") / col("strike")).alias("moneyness"),
        (col("conversion_ratio") * _intrinsic()).alias("intrinsic_value"),
    )


def compute_key_ratios(warrants: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Compute comparison metrics for priced warrants from the spot price.

    ``parity`` is above 100 when in the money. ``gearing`` is the value of the underlying per KRW of premium.
    ``breakeven`` is the spot at which the payoff equals the price; ``breakeven_rate`` is the percent move to reach it.

    ``disputed`` lists the metrics whose broker value is missing or differs from the computed value by more than
    the relative ``tolerance``. The default allows for movement in the underlying since its last close.
    """
    is_call = col("is_call")
    spot = col("spot")
    strike = col("strike")
    premium = col("price") / col("conversion_ratio")
    breakeven = strike + when(is_call, premium).otherwise(-premium)
    ratios = warrants.filter(col("price").isNotNull()).select(
        *QUOTE_KEY,
        "spot",
        (100 * when(is_call, spot / strike).otherwise(strike / spot)).alias("parity"),
        (spot / premium).alias("gearing"),
        breakeven.alias("breakeven"),
        (100 * (breakeven - spot) / spot).alias("breakeven_rate"),
        *(f"broker_{name}" for name in KEY_RATIOS),
    )

    def flag_mismatch(name: str) -> Column:
        within_tolerance = F.abs(
            col(f"broker_{name}") - col(name)
        ) <= tolerance * F.abs(name)
        return when(~within_tolerance.eqNullSafe(True), name)

    return ratios.withColumn(
        "disputed", concat_ws(",", *map(flag_mismatch, KEY_RATIOS))
    )


def with_implied_volatility(warrants: DataFrame) -> DataFrame:
    """Return priced, unexpired warrants with their per-unit ``premium`` and implied ``volatility``."""
    unexpired = warrants.filter(
        col("price").isNotNull() & (col("maturity") > col("poll_date"))
    ).withColumns(
        {
            "premium": col("price") / col("conversion_ratio"),
            "years": datediff("maturity", "poll_date") / DAYS_PER_YEAR,
        }
    )
    time_value = col("premium") - _intrinsic()
    return unexpired.withColumn(
        "volatility",
        implied_volatility(time_value, col("spot"), col("strike"), col("years")),
    )
