"""Pairwise correlation of daily returns between stocks in the same theme.

To avoid a self-join, each stock's returns are collected into one row and each theme is split into blocks of
bounded size. One task correlates a pair of blocks (a tile) using matrix multiplication. Larger themes
produce more tiles rather than larger ones.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from barloom.operators.components import connected_components
from barloom.operators.history import get_priced_bars, with_returns
from barloom.operators.joins import join_summary
from barloom.operators.market import get_theme_members
from barloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

CODES_PER_BLOCK = 512

# A variance this small relative to its sum of squares may be just floating-point error.
_VARIANCE_TOLERANCE = 1e-6


def compute_theme_correlations(
    day_bars: DataFrame, instruments: DataFrame, min_days: int = 30
) -> DataFrame:
    """Correlate each pair of stocks that share a theme and at least ``min_days`` days of returns."""

    def build_pair_table(
        codes: pa.Array, idx_a, idx_b, common_days, correlation
    ) -> pa.Table:
        return pa.table(
            {
                "code_a": codes.take(idx_a),
                "code_b": codes.take(idx_b),
                "common_days": common_days,
                "correlation": pa.array(correlation, from_pandas=True),
            }
        )

    schema = "code_a string, code_b string, common_days bigint, correlation double"
    per_theme = _map_correlation_tiles(
        day_bars, instruments, min_days, build_pair_table, schema
    )
    return per_theme.groupBy("code_a", "code_b", "common_days").agg(
        F.max("correlation").alias("correlation")
    )


def find_comovement_groups(
    day_bars: DataFrame,
    instruments: DataFrame,
    min_correlation: float = 0.6,
    min_days: int = 30,
) -> DataFrame:
    """Label each instrument with the minimum code and size of its connected component of strongly correlated stocks.

    Each tile emits a spanning forest instead of all its edges, so it outputs at most one edge per stock.
    """

    def build_spanning_forest(
        codes: pa.Array, idx_a, idx_b, _common_days, correlation
    ) -> pa.Table:
        is_correlated = correlation >= min_correlation
        roots = _label_local_components(
            len(codes), idx_a[is_correlated], idx_b[is_correlated]
        )
        non_roots = np.flatnonzero(roots != np.arange(len(codes)))
        return pa.table(
            {"node": codes.take(non_roots), "root": codes.take(roots[non_roots])}
        )

    roots = connected_components(
        _map_correlation_tiles(
            day_bars,
            instruments,
            min_days,
            build_spanning_forest,
            "node string, root string",
        )
    )
    roots = roots.toDF("stock_code", "group_code")
    group_sizes = roots.groupBy("group_code").agg((count("*") + 1).alias("group_size"))
    codes = instruments.join(roots, "stock_code", "left")
    grouped = codes.withColumn("group_code", coalesce("group_code", "stock_code"))
    with_sizes = join_summary(grouped, group_sizes, ["group_code"], "left").fillna(
        {"group_size": 1}
    )
    return with_sizes.select("stock_code", "group_code", "group_size")


def _map_correlation_tiles(
    day_bars: DataFrame,
    instruments: DataFrame,
    min_days: int,
    build_output: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Compute correlations per tile and convert its stock codes and pairs to rows with ``build_output``."""
    return_series = (
        with_returns(get_priced_bars(day_bars))
        .where(col("day_return").isNotNull())
        .groupBy("stock_code")
        .agg(collect_list(struct("dt", "day_return")).alias("returns"))
        .where(array_size("returns") >= min_days)
    )
    members = get_theme_members(instruments)
    block_counts = members.groupBy("theme").agg(
        ceil(count("*") / CODES_PER_BLOCK).alias("blocks")
    )
    tiles = (
        join_summary(members, block_counts, ["theme"])
        .join(return_series, "stock_code")
        .withColumn("block", pmod(xxhash64("stock_code"), "blocks"))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
    )

    def correlate_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("stock_code")
        return build_output(
            tile["stock_code"].combine_chunks(), *_correlate_tile_pairs(tile, min_days)
        )

    return tiles.groupBy("theme", "low_block", "high_block").applyInArrow(
        correlate_tile, schema
    )


def _build_return_matrix(returns: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Build a stock-by-day return matrix (0 where missing) and a mask that is 1 where a return is present."""
    entries = returns.flatten()
    days = pc.unique(entries.field("dt")).sort()
    indices = (
        pc.list_parent_indices(returns).to_numpy(),
        pc.index_in(entries.field("dt"), days).to_numpy(),
    )
    values, mask = np.zeros((2, len(returns), len(days)))
    values[indices], mask[indices] = entries.field("day_return").to_numpy(), 1
    return values, mask


def _correlate_tile_pairs(tile: pa.Table, min_days: int) -> tuple[np.ndarray, ...]:
    """Return each pair's lower and higher row index, common day count and Pearson correlation (NaN if undefined)."""
    values, mask = _build_return_matrix(tile["returns"].combine_chunks())
    blocks = tile["block"].to_numpy()
    low = tile["low_block"][0].as_py()
    high = tile["high_block"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    x = values[left]
    mask_x = mask[left]
    y = values[right].T
    mask_y = mask[right].T

    overlap_counts = mask_x @ mask_y
    pairs = np.nonzero(
        (overlap_counts >= min_days) & ((low != high) | np.less.outer(left, right))
    )
    idx_a = left[pairs[0]]
    idx_b = right[pairs[1]]
    common_days = overlap_counts[pairs]
    sum_x = (x @ mask_y)[pairs]
    sum_y = (mask_x @ y)[pairs]
    sum_sq_x = (x**2 @ mask_y)[pairs]
    sum_sq_y = (mask_x @ y**2)[pairs]
    sq_dev_x = sum_sq_x - sum_x**2 / common_days
    sq_dev_y = sum_sq_y - sum_y**2 / common_days
    with np.errstate(all="ignore"):
        correlation = ((x @ y)[pairs] - sum_x * sum_y / common_days) / np.sqrt(
            sq_dev_x * sq_dev_y
        )

    for pair in np.flatnonzero(
        (sq_dev_x < _VARIANCE_TOLERANCE * sum_sq_x)
        | (sq_dev_y < _VARIANCE_TOLERANCE * sum_sq_y)
    ):
        rows = [idx_a[pair], idx_b[pair]]
        common_returns = values[rows][:, mask[rows].all(axis=0)]
        correlation[pair] = (
            np.corrcoef(common_returns)[0, 1]
            if np.ptp(common_returns, axis=1).all()
            else np.nan
        )
    return (
        np.minimum(idx_a, idx_b),
        np.maximum(idx_a, idx_b),
        common_days.astype(np.int64),
        np.clip(correlation, -1, 1),
    )


def _label_local_components(
    size: int, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Label each of ``size`` nodes with the minimum index in its component, given edges ``(one[i], other[i])``."""
    roots = np.arange(size)
    while (roots[one] != roots[other]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[one], roots[other]),
            np.minimum(roots[one], roots[other]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
