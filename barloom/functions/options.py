"""Black-Scholes calculations for European options, assuming zero interest rates and no dividends."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, pandas_udf, when

from barloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_VOLATILITY = 0.01
MAX_VOLATILITY = 5.0
# Below this time value, volatility cannot be reliably inferred from the price.
MIN_TIME_VALUE = 0.001

_TOLERANCE = 1e-12
_MAX_ITERATIONS = 100


def intrinsic_value(is_call: Column, spot: Column, strike: Column) -> Column:
    """Return the payoff of immediate exercise, per unit of the underlying."""
    return greatest(when(is_call, spot - strike).otherwise(strike - spot), lit(0.0))


def implied_volatility(
    time_value: Column, spot: Column, strike: Column, years: Column
) -> Column:
    """Return the annualized volatility implied by the time value, or null if there is no solution.

    At zero interest, a call and a put with the same strike have equal time value, so the option type is not needed.
    """
    return pandas_udf(_solve_implied_volatility, "double")(
        time_value, spot, strike, years
    )


def _normal_cdf(x: np.ndarray) -> np.ndarray:
    return np.fromiter(map(math.erfc, (-x / math.sqrt(2)).tolist()), float, len(x)) / 2


def _value_and_vega(
    volatility, min_price, max_price, sqrt_years
) -> tuple[np.ndarray, np.ndarray]:
    """Return the time value and vega, given the minimum and maximum of spot and strike."""
    total_volatility = volatility * sqrt_years
    d1 = np.log(min_price / max_price) / total_volatility + total_volatility / 2
    value = min_price * _normal_cdf(d1) - max_price * _normal_cdf(d1 - total_volatility)
    return value, min_price * sqrt_years * np.exp(-(d1**2) / 2) / math.sqrt(2 * math.pi)


def _solve_implied_volatility(
    time_value: pd.Series, spot: pd.Series, strike: pd.Series, years: pd.Series
) -> pd.Series:
    """Solve a batch with vectorized Newton's method, falling back to bisection when a step leaves the bracket."""
    target = time_value.to_numpy()
    inputs = np.array(
        [np.minimum(spot, strike), np.maximum(spot, strike), np.sqrt(years)]
    )
    low = np.full(len(target), MIN_VOLATILITY)
    high = np.full(len(target), MAX_VOLATILITY)
    is_bracketed = (_value_and_vega(low, *inputs)[0] <= target) & (
        target <= _value_and_vega(high, *inputs)[0]
    )
    volatility = np.where(is_bracketed & (target >= MIN_TIME_VALUE), 0.3, np.nan)
    unconverged = np.flatnonzero(~np.isnan(volatility))
    for _ in range(_MAX_ITERATIONS):
        if not unconverged.size:
            break
        guess = volatility[unconverged]
        value, vega = _value_and_vega(guess, *inputs[:, unconverged])
        residual = value - target[unconverged]
        lower = low[unconverged] = np.where(residual < 0, guess, low[unconverged])
        upper = high[unconverged] = np.where(residual > 0, guess, high[unconverged])
        with np.errstate(all="ignore"):
            candidate = guess - residual / vega
        volatility[unconverged] = np.where(
            (lower <= candidate) & (candidate <= upper), candidate, (lower + upper) / 2
        )
        unconverged = unconverged[np.abs(volatility[unconverged] - guess) > _TOLERANCE]
    return pd.Series(volatility)
