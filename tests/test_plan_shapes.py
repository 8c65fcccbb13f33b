"""Properties of physical plans that the jobs rely on at scale."""

import re

import pytest

from barloom.plans import (
    day_history,
    disclosures,
    executions,
    landing,
    listings,
    markets,
    technicals,
    ticks,
    warrants,
)
from tests.support import get_executed_plan


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


# Deduplication takes one shuffle; all operations ordered per stock code must share a second one.
SHUFFLE_COUNTS = {
    day_history.ohlcv_history: 2,
    day_history.latest_bars_per_code: 2,
    day_history.week_bars_from_days: 2,
    technicals.daily_change: 2,
    technicals.high_low_250: 2,
    technicals.max_drawdown: 2,
    technicals.moving_average_crossings: 2,
    technicals.exponential_indicators: 2,
    disclosures.statement_cells: 1,
    disclosures.balance_sheet_totals: 1,
    warrants.warrant_parameter_screens: 1,
    ticks.approx_busiest_codes: 1,
}


@pytest.mark.parametrize("job", SHUFFLE_COUNTS, ids=lambda job: job.__name__)
def test_number_of_shuffles(large, sample, job):
    assert (
        get_executed_plan(job(large, sample)).count("Exchange") == SHUFFLE_COUNTS[job]
    )


@pytest.mark.parametrize(
    "job",
    [
        listings.code_universe,
        listings.code_coverage_audit,
        landing.upsert_change_log,
        day_history.ohlcv_value_as_of,
        ticks.day_bars_from_ticks,
        markets.cap_weighted_index,
        markets.theme_pair_correlations,
        warrants.warrant_moneyness,
        executions.resolve_execution_codes,
        disclosures.filing_price_reaction,
    ],
    ids=lambda job: job.__name__,
)
def test_large_table_joins_avoid_broadcasts_and_cartesian_products(large, sample, job):
    assert not re.search(
        "Broadcast|CartesianProduct", get_executed_plan(job(large, sample))
    )


@pytest.mark.parametrize("job", [markets.top_movers, warrants.warrant_top_by_order])
def test_top_n_applies_partial_limit_before_shuffle(large, sample, job):
    assert re.search(
        r"row_number\(\), [12]0, Partial", get_executed_plan(job(large, sample))
    )


def test_rolling_high_low_sorts_bars_once(large, sample):
    # Each sort buffers all of a task's bars, and sorts in the same stage hold their buffers concurrently.
    assert (
        get_executed_plan(technicals.high_low_250(large, sample)).count("Sort [") == 1
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(large, sample):
    plan = get_executed_plan(technicals.max_drawdown(large, sample))
    assert "GreaterThan(close_price,0)" in plan
    assert "ReadSchema: struct<stock_code:string,dt:string,close_price:bigint>" in plan


def test_each_field_and_page_is_parsed_once(large, sample):
    # Price and quantity each have one regex check for plain text and one for padded text.
    assert (
        get_executed_plan(ticks.day_bars_from_ticks(large, sample)).count("RLIKE") == 4
    )
    assert (
        get_executed_plan(disclosures.balance_sheet_totals(large, sample)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_as_of_lookup_pushes_code_filter_down_to_both_scans(large, sample):
    assert (
        get_executed_plan(
            day_history.ohlcv_value_as_of(large, sample, codes=["A"])
        ).count("EqualTo(stock_code,A)")
        == 2
    )


@pytest.mark.parametrize(
    "job", [ticks.day_bars_from_ticks, ticks.minute_bars_from_ticks]
)
def test_bars_are_built_without_sort_aggregate(large, sample, job):
    assert "SortAggregate" not in get_executed_plan(job(large, sample))
