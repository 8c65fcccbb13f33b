"""Check that every job expressible in SQL returns the same columns and rows as its reference query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from barloom.plans import (
    day_history,
    day_history_sql,
    disclosures,
    disclosures_sql,
    executions,
    executions_sql,
    harvest,
    harvest_sql,
    landing,
    landing_sql,
    listings,
    listings_sql,
    markets,
    markets_sql,
    technicals,
    technicals_sql,
    ticks,
    ticks_sql,
    warrants,
    warrants_sql,
)
from barloom.streaming import (
    live_bars,
    live_bars_sql,
    monitors,
    monitors_sql,
    order_notices,
    tick_feed,
    tick_feed_sql,
)
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    harvest.harvest_day_bars: harvest_sql.HARVEST_DAY_BARS,
    harvest.harvest_minute_bars: harvest_sql.HARVEST_MINUTE_BARS,
    harvest.harvest_week_bars: harvest_sql.HARVEST_WEEK_BARS,
    harvest.harvest_month_bars: harvest_sql.HARVEST_MONTH_BARS,
    harvest.harvest_snapshots: harvest_sql.HARVEST_SNAPSHOTS,
    harvest.run_all_harvests: harvest_sql.WAREHOUSE_CONTENTS,
    listings.code_universe: listings_sql.CODE_UNIVERSE,
    listings.harvest_work_list: listings_sql.HARVEST_WORK_LIST,
    listings.harvest_restart_list: listings_sql.HARVEST_RESTART_LIST,
    listings.code_coverage_audit: listings_sql.CODE_COVERAGE_AUDIT,
    landing.request_page_audit: landing_sql.REQUEST_PAGE_AUDIT,
    landing.bar_reject_report: landing_sql.BAR_REJECT_REPORT,
    landing.decode_status_codes: landing_sql.DECODE_STATUS_CODES,
    landing.collection_counts: landing_sql.COLLECTION_COUNTS,
    landing.day_summary_report: landing_sql.DAY_SUMMARY_REPORT,
    landing.ohlcv_first_page: landing_sql.OHLCV_FIRST_PAGE,
    landing.upsert_change_log: landing_sql.UPSERT_CHANGE_LOG,
    landing.period_bar_audit: landing_sql.PERIOD_BAR_AUDIT,
    day_history.ohlcv_history: day_history_sql.OHLCV_HISTORY,
    day_history.ohlcv_value_as_of: day_history_sql.OHLCV_VALUE_AS_OF,
    day_history.latest_bars_per_code: day_history_sql.LATEST_BARS_PER_CODE,
    day_history.week_bars_from_days: day_history_sql.WEEK_BARS_FROM_DAYS,
    day_history.month_bars_from_days: day_history_sql.MONTH_BARS_FROM_DAYS,
    day_history.bar_constraint_report: day_history_sql.BAR_CONSTRAINT_REPORT,
    day_history.split_day_bars_by_market: day_history_sql.SPLIT_DAY_BARS_BY_MARKET,
    day_history.renumber_one_market: day_history_sql.RENUMBER_ONE_MARKET,
    day_history.missing_bar_gaps: day_history_sql.MISSING_BAR_GAPS,
    day_history.backfill_day_gaps: day_history_sql.BACKFILLED_DAYS,
    day_history.back_adjust_history: day_history_sql.BACK_ADJUST_HISTORY,
    technicals.daily_change: technicals_sql.DAILY_CHANGE,
    technicals.high_low_250: technicals_sql.HIGH_LOW_250,
    technicals.year_high_low: technicals_sql.YEAR_HIGH_LOW,
    technicals.volume_surges: technicals_sql.VOLUME_SURGES,
    technicals.moving_average_crossings: technicals_sql.MOVING_AVERAGE_CROSSINGS,
    technicals.max_drawdown: technicals_sql.MAX_DRAWDOWN,
    technicals.exponential_indicators: technicals_sql.EXPONENTIAL_INDICATORS,
    markets.stack_fx_and_index: markets_sql.STACK_FX_AND_INDEX,
    markets.closes_in_dollars: markets_sql.CLOSES_IN_DOLLARS,
    markets.index_beta: markets_sql.INDEX_BETA,
    markets.market_breadth: markets_sql.MARKET_BREADTH,
    markets.top_movers: markets_sql.TOP_MOVERS,
    markets.cap_weighted_index: markets_sql.CAP_WEIGHTED_INDEX,
    markets.valuation_ranks: markets_sql.VALUATION_RANKS,
    markets.snapshot_change_history: markets_sql.SNAPSHOT_CHANGE_HISTORY,
    markets.theme_daily_stats: markets_sql.THEME_DAILY_STATS,
    markets.theme_pair_correlations: markets_sql.THEME_PAIR_CORRELATIONS,
    markets.comovement_groups: markets_sql.COMOVEMENT_GROUPS,
    ticks.decode_tick_fields: ticks_sql.DECODE_TICK_FIELDS,
    ticks.day_bars_from_ticks: ticks_sql.DAY_BARS_FROM_TICKS,
    ticks.minute_bars_from_ticks: ticks_sql.MINUTE_BARS_FROM_TICKS,
    ticks.tick_running_totals: ticks_sql.TICK_RUNNING_TOTALS,
    ticks.tick_capture_audit: ticks_sql.TICK_CAPTURE_AUDIT,
    ticks.trades_by_session_state: ticks_sql.TRADES_BY_SESSION_STATE,
    warrants.warrant_screen_report: warrants_sql.WARRANT_SCREEN_REPORT,
    warrants.warrant_maturity_report: warrants_sql.WARRANT_MATURITY_REPORT,
    warrants.warrant_rank_report: warrants_sql.WARRANT_RANK_REPORT,
    warrants.load_warrant_quotes: warrants_sql.TYPED_WARRANT_QUOTES,
    warrants.warrant_parameter_screens: warrants_sql.WARRANT_PARAMETER_SCREENS,
    warrants.warrant_screen_changes: warrants_sql.WARRANT_SCREEN_CHANGES,
    warrants.warrant_top_by_order: warrants_sql.WARRANT_TOP_BY_SORT_ORDER,
    warrants.warrant_change_ranking: warrants_sql.WARRANT_CHANGE_RANKING,
    warrants.warrant_put_call_ratio: warrants_sql.WARRANT_PUT_CALL_RATIO,
    warrants.warrant_issuer_liquidity: warrants_sql.WARRANT_ISSUER_LIQUIDITY,
    warrants.warrant_moneyness: warrants_sql.WARRANT_MONEYNESS,
    warrants.warrant_key_ratios: warrants_sql.WARRANT_KEY_RATIOS,
    executions.execution_holdings: executions_sql.EXECUTION_HOLDINGS,
    executions.execution_classes: executions_sql.EXECUTION_CLASSES,
    executions.holding_returns: executions_sql.HOLDING_RETURNS,
    executions.resolve_execution_codes: executions_sql.RESOLVE_EXECUTION_CODES,
    executions.order_fill_summary: executions_sql.ORDER_FILL_SUMMARY,
    executions.execution_slippage: executions_sql.EXECUTION_SLIPPAGE,
    disclosures.filing_section_links: disclosures_sql.FILING_SECTION_LINKS,
    tick_feed.stream_tick_subscription: tick_feed_sql.SUBSCRIBED_TICKS,
    tick_feed.stream_price_trigger: tick_feed_sql.BUY_INTENTS,
    tick_feed.stream_session_state: tick_feed_sql.SESSION_STATES,
    live_bars.stream_minute_bars: live_bars_sql.LIVE_MINUTE_BARS,
    live_bars.stream_bar_upsert: live_bars_sql.UPSERTED_DAY_BARS,
    monitors.stream_drop_alerts: monitors_sql.DROP_ALERTS,
    monitors.stream_quote_board: monitors_sql.QUOTE_BOARD,
    monitors.stream_feed_silences: monitors_sql.FEED_GAPS,
    order_notices.stream_execution_classes: executions_sql.EXECUTION_CLASSES,
}


@pytest.fixture(scope="module", params=["sample", "awkward"])
def comparisons(request, spark):
    """Submit parity checks for the selected jobs on one dataset, concurrently because small jobs leave cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]

    def check_parity(job) -> None:
        assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)

    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(check_parity, job) for job in dict.fromkeys(selected_jobs)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
