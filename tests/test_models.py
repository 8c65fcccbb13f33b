"""Validate approximate algorithms and ML models against brute-force results and holdout metrics."""

import csv
import datetime
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from barloom.operators import correlation, neighbours
from barloom.operators.clusters import FEATURES, Clustering
from barloom.operators.forecasts import LinearModel, build_direction_examples
from barloom.plans import markets, markets_sql, models, ticks
from barloom.sources.landed import read_feed
from barloom.sources.models import load_model
from barloom.sources.reports import get_latest_report_path
from tests.rows import history, make_trade
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_timestamp,
    connect_duckdb,
    read_report_lines,
)


def load_bars_with_returns(sample: str, predicate: str = "true") -> pd.DataFrame:
    bars = (
        connect_duckdb(sample)
        .sql(
            f"SELECT DISTINCT * FROM day_bars WHERE close_price > 0 AND {predicate} ORDER BY dt"
        )
        .df()
    )
    by_code = bars.groupby("stock_code")
    return bars.assign(
        day_return=by_code.close_price.pct_change(),
        earlier_bars=by_code.cumcount(),
        next_close=by_code.close_price.shift(-1),
        next_volume=by_code.volume.shift(-1),
    )


def held_out(bars: pd.DataFrame, scores_df) -> pd.DataFrame:
    examples = bars[
        (bars.earlier_bars >= 5) & bars.next_close.notna() & (bars["dt"] >= "20210101")
    ]
    joined = examples.merge(
        scores_df.toPandas(),
        on=["stock_code", "dt"],
        how="outer",
        indicator="side",
        validate="1:1",
    )
    assert (joined.side == "both").all()
    return joined


def area_under_curve(scores: pd.Series, is_positive: pd.Series) -> float:
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def quality(spark, out: str, report_name: str) -> dict[str, float]:
    rows = csv.reader(
        read_report_lines(get_latest_report_path(spark, out, report_name))
    )
    return {row[0]: float(row[2]) for row in rows if row[0] != "predictor"}


def test_direction_model_holdout_auc_is_comparable_to_last_return_baseline(
    spark, sample, out
):
    scores_df = models.next_day_direction_model(spark, sample, out)
    holdout = held_out(load_bars_with_returns(sample), scores_df)
    assert (holdout.went_up == (holdout.next_close > holdout.close_price)).all()
    assert holdout.probability_up.between(0, 1).all()
    auc = area_under_curve(holdout.probability_up, holdout.went_up)
    assert auc >= area_under_curve(holdout.day_return, holdout.went_up) - 0.02
    assert quality(spark, out, "next_day_direction")["model"] == pytest.approx(auc)

    saved_model = LinearModel(
        **load_model(spark, out, "next_day_direction").first().asDict()
    )
    examples_df = build_direction_examples(read_feed(spark, sample, "day_bars")).where(
        "dt >= '20210101'"
    )
    assert_rows_equal(
        examples_df.select("stock_code", "dt", saved_model.predict()),
        scores_df.drop("went_up"),
    )


def test_volume_model_outperforms_last_volume_baseline(spark, sample, out):
    holdout = held_out(
        load_bars_with_returns(sample, "volume > 0"),
        models.volume_forecast_model(spark, sample, out),
    )
    assert np.allclose(holdout.actual_log_volume, np.log(holdout.next_volume))
    rmse = {
        name: np.sqrt(np.mean((prediction - holdout.actual_log_volume) ** 2))
        for name, prediction in {
            "model": holdout.predicted_log_volume,
            "last_volume": np.log(holdout.volume),
        }.items()
    }
    assert rmse["model"] < rmse["last_volume"]
    assert quality(spark, out, "volume_forecast") == pytest.approx(rmse)


@pytest.mark.parametrize(
    "job", [models.next_day_direction_model, models.volume_forecast_model]
)
def test_forecasts_have_no_lookahead_bias(spark, land, job):
    def run_forecasts(future_seed: int) -> list[tuple]:
        bars = []
        for code in "ABC":
            past_rng = random.Random(code)
            future_rng = random.Random(future_seed)
            for row in history(code, [1] * 90, first_day=300):
                rng = past_rng if row["dt"] <= "20210110" else future_rng
                bars.append(
                    {
                        **row,
                        "close_price": rng.randint(95, 105),
                        "volume": rng.randint(1, 999),
                    }
                )
        scores_df = job(spark, land(day_bars=bars)).where("dt <= '20210110'")
        return [(row.stock_code, row.dt, row[-1]) for row in scores_df.collect()]

    first_run = run_forecasts(1)
    assert len(first_run) == 30
    assert sorted(first_run) == sorted(run_forecasts(2))


def test_forecasts_fall_back_on_constant_training_data(spark, land):
    data_dir = land(day_bars=history("flat", [5] * 30, first_day=350))
    assert {
        row.probability_up
        for row in models.next_day_direction_model(spark, data_dir).collect()
    } == {0.5}
    assert {
        row.predicted_log_volume
        for row in models.volume_forecast_model(spark, data_dir).collect()
    } == {np.log(10)}


def inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def lloyd_kmeans(points: np.ndarray, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = [rng.choice(points)]
    while len(centroids) < 6:
        distances = (
            ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2).min(axis=1)
        )
        centroids.append(rng.choice(points, p=distances / distances.sum()))
    for _ in range(100):
        labels = (
            ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2).argmin(axis=1)
        )
        centroids = [points[labels == label].mean(axis=0) for label in set(labels)]
    return labels


def test_clusters_are_reproducible_and_close_to_best_reference_inertia(
    spark, sample, out
):
    clusters_df = models.instrument_clusters(spark, sample, out)
    actual = clusters_df.toPandas().set_index("stock_code").sort_index()
    by_code = (
        load_bars_with_returns(sample)
        .assign(liquidity=lambda bars: np.log1p(bars.volume.clip(0)))
        .groupby("stock_code")
    )
    features = [
        by_code.day_return.std(),
        by_code.liquidity.mean(),
        np.log(by_code.close_price.last()),
    ]
    feature_matrix = pd.concat(features, axis=1)[
        by_code.day_return.count() >= 20
    ].to_numpy()
    assert np.allclose(actual[list(FEATURES)], feature_matrix)
    points = (feature_matrix - feature_matrix.mean(axis=0)) / feature_matrix.std(axis=0)
    assert set(actual.cluster_id) <= set(range(6))
    best_inertia = min(
        inertia(points, lloyd_kmeans(points, seed)) for seed in range(10)
    )
    assert inertia(points, actual.cluster_id.to_numpy()) <= 1.25 * best_inertia

    saved_model = Clustering(
        **load_model(spark, out, "instrument_clusters").first().asDict()
    )
    assert_rows_equal(
        clusters_df.withColumn("cluster_id", saved_model.assign()),
        models.instrument_clusters(spark, sample),
    )


@pytest.mark.parametrize("levels", [[], [5, 5], [5, 5, 50]])
def test_fewer_distinct_codes_than_clusters(spark, land, levels):
    data_dir = land(
        day_bars=[
            row
            for code, level in enumerate(levels)
            for row in history(str(code), [level] * 21)
        ]
    )
    actual = models.instrument_clusters(spark, data_dir).collect()
    assert (len(actual), len({row.cluster_id for row in actual})) == (
        len(levels),
        len(set(levels)),
    )


def test_similar_patterns_have_high_recall_with_many_duplicate_series(
    spark, land, monkeypatch
):
    monkeypatch.setattr(neighbours, "CODES_PER_TILE", 64)
    closes = (
        1e6
        * np.cumprod(1 + np.random.default_rng(0).normal(0, 0.02, (3000, 21)), axis=1)
    ).astype(int)
    closes[2000:] = closes[0]
    edge_case_bars = history("flat", [7] * 21) + history(
        "short", closes[1][1:], first_day=1
    )
    data_dir = land(
        day_bars=[
            row
            for code, series in enumerate(closes)
            for row in history(str(code), series)
        ]
        + edge_case_bars
    )
    exact_corr = np.corrcoef(closes[:, 1:] / closes[:, :-1] - 1)
    np.fill_diagonal(exact_corr, -2)
    fifth_best_corr = np.sort(exact_corr, axis=1)[:, -5]

    actual = models.similar_price_patterns(spark, data_dir).toPandas()
    codes = actual.stock_code.astype(int)
    neighbour_codes = actual.neighbour_code.astype(int)
    assert (
        codes.value_counts().max() == 5
        and not actual.duplicated(["stock_code", "neighbour_code"]).any()
    )
    assert np.allclose(actual.correlation, exact_corr[codes, neighbour_codes])
    hits = actual.correlation >= fifth_best_corr[codes] - 1e-12
    assert hits[codes < 2000].sum() >= 0.85 * 5 * 2000
    assert hits[codes >= 2000].sum() == 5 * 1000


def test_theme_split_into_many_blocks_gives_same_pairs_and_groups(
    spark, land, monkeypatch
):
    monkeypatch.setattr(correlation, "CODES_PER_BLOCK", 7)
    rng = np.random.default_rng(4)
    shocks = rng.normal(0, 0.01, (64, 120))
    # Consecutive series share most of their shocks, so correlated pairs form chains that span blocks.
    series = {
        f"{rng.integers(10**6):06d}": 1e6
        * np.cumprod(1 + shocks[n : n + 3].sum(axis=0))
        for n in range(60)
    }
    series |= {
        "flat": [5] * 120,
        "flat_at_first": [5] * 50 + [6, 7] * 35,
        "short": rng.integers(5, 9, 40),
    }
    series |= {"tripling": [3**day for day in range(33)], "too_short": [1, 2] * 15}
    bars = [
        row
        for code in series
        for row in history(code, series[code])
        if code.isalpha() or rng.random() < 0.97
    ]
    data_dir = land(
        day_bars=bars,
        instruments=[
            {"stock_code": code, "themes": ["all", code[0]]} for code in series
        ],
    )
    assert_matches_sql(
        markets.theme_pair_correlations(spark, data_dir),
        markets_sql.THEME_PAIR_CORRELATIONS,
        data_dir,
    )
    assert_matches_sql(
        markets.comovement_groups(spark, data_dir),
        markets_sql.COMOVEMENT_GROUPS,
        data_dir,
    )


def test_injected_price_and_size_anomalies_are_flagged(spark, land):
    rng = random.Random(8)
    normal_trades = [
        make_trade(
            n,
            "10:00",
            round(rng.gauss(5000, 25)),
            round(rng.lognormvariate(4, 0.7)) + 1,
        )
        for n in range(2000)
    ]
    illiquid_bad_print = make_trade(-3, "10:00", 900, stock_code="thin")
    anomalies = {
        "bad_print": [
            make_trade(-1, "10:00", 50_000, 50),
            make_trade(-2, "10:00", 500, 50),
            illiquid_bad_print,
        ],
        "unusual_price": [make_trade(-4, "10:00", 5400, 50)],
        "unusual_size": [make_trade(-5, "10:00", 5000, -90_000)],
    }
    feed = [
        *normal_trades,
        *normal_trades[:9],
        make_trade(-6, "10:00", 7, stock_code="new"),
    ]
    feed += [row for rows in anomalies.values() for row in rows]
    data_dir = land(
        ticks=feed, day_bars=history("A", [5000, 5040] * 9) + history("thin", [90])
    )
    scored_rows = models.unusual_trading_scores(spark, data_dir).collect()
    assert len(scored_rows) == 2006
    flagged = {
        row.tick_id: row.verdict for row in scored_rows if row.verdict != "normal"
    }
    assert flagged == {
        row["tick_id"]: verdict for verdict, rows in anomalies.items() for row in rows
    }


def test_sustained_intraday_move_is_not_flagged_as_bad_print(spark, land):
    minute_prices = [
        (f"{9 + minute // 60:02d}:{minute % 60:02d}", 1000 if minute < 92 else 1250)
        for minute in range(130)
    ]
    feed = [
        make_trade(n, trade_time, price)
        for n, (trade_time, price) in enumerate(minute_prices * 2)
    ] + [make_trade(-1, "09:30", 1250)]
    scores_df = models.unusual_trading_scores(
        spark, land(ticks=feed, day_bars=history("A", [1000, 1005] * 9))
    )
    assert {
        row.tick_id: row.verdict
        for row in scores_df.collect()
        if row.verdict != "normal"
    } == {-1: "bad_print"}


@pytest.fixture(scope="module")
def busy_feed(land):
    """Write a tick feed with more codes and trades than the sketches can represent exactly."""
    rng = random.Random(6)
    codes = rng.choices(
        ["hot", "warm", "mild", "", None], [33, 1.1, 0.4, 2, 63.5], k=120_000
    )
    rows = [
        {
            **make_trade(n, "09:00", 5, rng.randint(1, 10**6)),
            "stock_code": f"C{rng.randrange(50_000)}" if code is None else code,
            "ts": make_timestamp("09:00")
            + datetime.timedelta(n % 2, rng.randrange(3600)),
        }
        for n, code in enumerate(codes)
    ]
    return land(ticks=rows + rows[:100]), rows


def test_size_quantile_rank_error_is_within_half_a_percent(spark, busy_feed):
    data_dir, rows = busy_feed
    sizes = {}
    for row in rows:
        sizes.setdefault(row["stock_code"], []).append(
            int(row["tick_fields"][1]["val"])
        )
    actual = ticks.approx_trade_size_quantiles(spark, data_dir).collect()
    assert {row.stock_code: row.trades for row in actual} == {
        code: len(sizes[code]) for code in sizes if code
    }
    for code, count, *estimates in actual:
        ranks = [sorted(sizes[code]).index(estimate) + 1 for estimate in estimates]
        assert all(
            abs(rank - q * count) <= 0.005 * count + 1
            for rank, q in zip(ranks, (0.5, 0.9, 0.99))
        )


def test_active_code_counts_are_within_five_percent(spark, busy_feed):
    data_dir, rows = busy_feed
    period_codes = {
        (key, row["stock_code"])
        for row in rows
        for key in (
            "all",
            f"{row['ts']:%Y%m%d}",
            f"{row['ts']:%Y%m%d%H}{row['ts'].minute // 30 * 30:02d}",
        )
    }
    actual = {
        row.period_key: row.active_codes
        for row in ticks.approx_active_codes(spark, data_dir).collect()
    }
    assert actual == pytest.approx(
        dict(Counter(key for key, code in period_codes if code)), rel=0.05
    )


def test_heavy_hitters_are_found_with_counts_within_tolerance(spark, busy_feed):
    data_dir, rows = busy_feed
    counts = Counter((row["ts"].date(), row["stock_code"]) for row in rows + rows[:100])
    actual = ticks.approx_busiest_codes(spark, data_dir).collect()
    assert Counter(row.stock_code for row in actual) == {"hot": 2, "warm": 2, "": 2}
    assert all(
        total == 60_050 and abs(messages - counts[day, code]) <= 121
        for day, code, messages, total in actual
    )
