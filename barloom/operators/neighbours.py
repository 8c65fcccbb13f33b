"""Nearest-neighbour search for stocks with similar recent returns, using an inverted-file (IVF) index.

Once centred and normalised to unit length, the dot product of two return series is their correlation. A sample
of these vectors serves as landmarks. Each stock is indexed in the cell of its nearest landmark and probes only
the cells of its few nearest landmarks, so the fraction of pairs compared shrinks as the market grows. The
search is approximate; the correlations it reports are exact.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    stddev_pop,
    struct,
    transform,
    xxhash64,
)

from barloom.operators.history import DAY_BAR_KEY, get_priced_bars, with_returns
from barloom.operators.ordering import top_n_per_group
from barloom.operators.recency import get_latest_bars
from barloom.session import checkpoint_dataframe, register_pickle_by_value

register_pickle_by_value(__name__)

# Limits the broadcast size to about 10 MB for 20-day patterns.
MAX_LANDMARKS = 65_536
# A task compares about this many query vectors with about this many indexed vectors, regardless of cell size.
CODES_PER_TILE = 2048


def build_recent_patterns(day_bars: DataFrame, days: int = 20) -> DataFrame:
    """Build each stock's ``pattern``: its centred, unit-length returns over the last ``days`` trading days.

    Stocks with missing or constant returns are excluded. A stock that has all those days has them among its
    own latest bars, so older history is pruned first.
    """
    recent_bars = with_returns(get_latest_bars(get_priced_bars(day_bars), days + 1))
    returns = checkpoint_dataframe(
        recent_bars.select(*DAY_BAR_KEY, "day_return").dropna()
    )
    last_days = returns.select("dt").distinct().orderBy(desc("dt")).limit(days)
    norm = col("deviation") * math.sqrt(days)
    return (
        returns.join(broadcast(last_days), "dt", "left_semi")
        .groupBy("stock_code")
        .agg(
            sort_array(collect_list(struct("dt", "day_return")))["day_return"].alias(
                "returns"
            ),
            avg("day_return").alias("mean"),
            stddev_pop("day_return").alias("deviation"),
        )
        .filter(
            (array_size("returns") == days)
            & (array_min("returns") < array_max("returns"))
        )
        .select(
            "stock_code",
            transform("returns", lambda value: (value - col("mean")) / norm).alias(
                "pattern"
            ),
        )
    )


def choose_index_params(codes: int) -> tuple[int, int]:
    """Return the number of landmarks to sample and the number of cells to probe per query.

    The heuristic keeps recall above 90% on independent random returns, the worst case for the index.
    """
    landmark_count = min(math.ceil(2 * math.sqrt(codes)), codes, MAX_LANDMARKS)
    return landmark_count, min(landmark_count, math.ceil(8.5 * landmark_count**0.3))


def find_nearest_patterns(patterns: DataFrame, k: int = 5) -> DataFrame:
    """Find up to ``k`` approximate nearest neighbours of each stock by ``correlation``, excluding itself."""
    patterns = checkpoint_dataframe(_mark_candidates(patterns, k))
    landmark_count, probe_count = choose_index_params(
        patterns.filter("candidate").count()
    )
    sample = (
        patterns.filter("candidate")
        .orderBy(xxhash64("stock_code"), "stock_code")
        .limit(landmark_count)
    )
    landmarks = patterns.sparkSession.sparkContext.broadcast(
        np.array([row.pattern for row in sample.collect()])
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_size = max(1, CODES_PER_TILE**2 // landmark_count)
            for chunk in (
                batch.slice(start, chunk_size)
                for start in range(0, len(batch), chunk_size)
            ):
                nearest = _top_k_indices(
                    _to_matrix(chunk["pattern"]) @ landmarks.value.T, probe_count
                )
                cells = pa.FixedSizeListArray.from_arrays(
                    nearest.ravel(), probe_count
                ).cast(pa.list_(pa.int64()))
                yield chunk.append_column("cells", cells)

    def search_tile(queries: pa.Table, index: pa.Table) -> pa.Table:
        scores = np.zeros((len(queries), len(index)))
        if scores.size:
            index = index.sort_by("stock_code")
            scores = (
                _to_matrix(queries["pattern"].combine_chunks())
                @ _to_matrix(index["pattern"].combine_chunks()).T
            )
        top_k = _top_k_indices(scores, k + 1)
        query_rows = np.repeat(np.arange(len(queries)), top_k.shape[1])
        return pa.table(
            {
                "stock_code": queries["stock_code"].take(query_rows),
                "neighbour_code": index["stock_code"].take(top_k.ravel()),
                "correlation": np.clip(scores[query_rows, top_k.ravel()], -1, 1),
            }
        )

    schema = "stock_code string, pattern array<double>, candidate boolean, cells array<bigint>"
    queries, index = _build_search_tiles(
        checkpoint_dataframe(patterns.mapInArrow(assign_cells, schema))
    )
    tile_key = ["cell", "seeker_part", "filed_part"]
    matches = (
        queries.groupBy(*tile_key)
        .cogroup(index.groupBy(*tile_key))
        .applyInArrow(
            search_tile, "stock_code string, neighbour_code string, correlation double"
        )
        .filter(col("stock_code") != col("neighbour_code"))
    )
    return top_n_per_group(
        matches, ["stock_code"], [desc("correlation"), "neighbour_code"], k, "place"
    ).drop("place")


def _mark_candidates(patterns: DataFrame, k: int) -> DataFrame:
    """Flag up to ``k + 1`` stocks per distinct pattern as candidates for indexing.

    Stocks with identical patterns tie in every search, so omitting the rest does not reduce recall.
    """
    candidates = top_n_per_group(
        patterns, ["pattern"], ["stock_code"], k + 1, "place"
    ).select("stock_code", "place")
    return patterns.join(candidates, "stock_code", "left").select(
        "stock_code", "pattern", col("place").isNotNull().alias("candidate")
    )


def _build_search_tiles(cell_assignments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the query and index sides of the search, salting large cells into a grid of bounded-size tiles."""
    probes = cell_assignments.select(
        "stock_code", "pattern", "candidate", posexplode("cells").alias("turn", "cell")
    )
    is_indexed = col("candidate") & (col("turn") == 0)
    grid = probes.groupBy("cell").agg(
        ceil(count("*") / CODES_PER_TILE).alias("seeker_parts"),
        ceil(count_if(is_indexed) / CODES_PER_TILE).alias("filed_parts"),
    )
    # Safe to broadcast: the grid has one row per landmark.
    probes = probes.join(broadcast(grid.filter(col("filed_parts") > 0)), "cell")

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.select(
            *(col(name).alias(name) for name in ("stock_code", "pattern", "cell")),
            pmod(F.hash("stock_code"), f"{side}_parts").alias(f"{side}_part"),
            explode(sequence(lit(0), col(f"{other_side}_parts") - 1)).alias(
                f"{other_side}_part"
            ),
        )

    return assign_tiles(probes, "seeker", "filed"), assign_tiles(
        probes.filter(is_indexed), "filed", "seeker"
    )


def _to_matrix(patterns: pa.ListArray) -> np.ndarray:
    return patterns.flatten().to_numpy().reshape(len(patterns), -1)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` highest scores, in descending score order."""
    if scores.shape[1] <= k:
        return np.argsort(-scores, axis=1)
    top_k = np.argpartition(-scores, k, axis=1)[:, :k]
    return np.take_along_axis(
        top_k, np.argsort(-np.take_along_axis(scores, top_k, axis=1), axis=1), axis=1
    )
