"""Live jobs fed batch by batch, with a restart from saved progress before every batch."""

import re
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from barloom.functions.ticks import SESSION_SIGNAL
from barloom.operators.holdings import BUY, SELL
from barloom.sources import journal
from barloom.sources.folders import Folder
from barloom.sources.landed import Feed
from barloom.sources.logs import read_log
from barloom.sources.quarantine import read_quarantine
from barloom.sources.warehouse import open_table
from barloom.streaming import live_bars, monitors, order_notices, tick_feed
from barloom.streaming.delivery import await_termination
from tests.rows import make_bar, make_day_bar, make_notice, page, tick, make_trade
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_timestamp,
    get_executed_plan,
)
from tests.test_sql_parity import SQL_BY_JOB


@pytest.fixture
def land_file(feed_frame, tmp_path):
    """Adds one file to a feed's folder."""

    def add(feed: str, rows: list[dict]) -> None:
        feed_frame(feed, rows).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/{feed}.parquet"
        )

    return add


@pytest.fixture
def deliver(spark, feed_frame, tmp_path):
    """Lands one more batch and runs the job, freshly started, until it has caught up."""

    def run(start, feed: str, rows: list[dict]) -> None:
        inbox = str(tmp_path / "inbox")
        feed_frame(feed, rows).write.mode("append").parquet(inbox)
        await_termination(start(Feed(feed, Folder(spark, inbox)).stream()))

    return run


def test_redelivered_ticks_never_trigger_twice_and_late_ones_still_do(
    spark, deliver, out
):
    start = partial(
        tick_feed.start_price_trigger,
        output_dir=out,
        codes="A; B;",
        limit=100,
        quantity=3,
    )
    morning = [
        make_trade(1, "09:00", -99),
        make_trade(2, "09:00", 100),
        make_trade(3, "09:00", 1, stock_code="C"),
    ]
    deliver(start, "ticks", morning * 2)
    deliver(start, "ticks", [*morning, make_trade(4, "15:00", 0)])
    deliver(start, "ticks", [*morning, make_trade(5, "08:00", 7, delay=7 * 3600)])
    intents = read_log(spark, out, tick_feed.INTENT_TABLE)
    assert_rows_equal(
        intents.select("tick_id", "tick_price", "quantity"),
        [(1, 99, 3), (4, 0, 3), (5, 7, 3)],
    )


@pytest.mark.parametrize(
    ("start", "table"),
    [
        (
            partial(tick_feed.start_price_trigger, codes="A", limit=9, quantity=1),
            tick_feed.INTENT_TABLE,
        ),
        (
            partial(tick_feed.start_tick_subscription, codes="A", fields="10"),
            tick_feed.SUBSCRIPTION_TABLE,
        ),
        (tick_feed.start_session_state, tick_feed.SESSION_TABLE),
    ],
)
def test_ticks_count_in_any_batch_order_even_after_one_stamped_years_ahead(
    spark, deliver, out, start, table
):
    signal = partial(tick, values={10: "5"}, real_type=SESSION_SIGNAL)
    later = [signal(2, "11:00"), signal(3, "10:00", delay=1e9)]
    for batch in (later, [signal(1, "09:00"), *later]):
        deliver(partial(start, output_dir=out), "ticks", batch)
    assert_rows_equal(read_log(spark, out, table).select("tick_id"), [(1,), (2,), (3,)])


def test_a_blank_code_list_subscribes_to_all_codes(spark, land):
    feed = [
        tick(1, "09:00", {27: "-5", 99: " x "}),
        tick(2, "09:01", {27: "?"}, stock_code=""),
        make_trade(3, "09:02", 5),
    ]
    delivered = tick_feed.stream_tick_subscription(
        spark, land(ticks=feed), codes=" ", fields="27;99"
    )
    assert_rows_equal(
        delivered.select("tick_id", "best_ask", "field_99"),
        [(1, 5, "x"), (2, None, None)],
    )


def test_signals_without_a_state_are_kept_and_counted(spark, deliver, out):
    signals = [
        tick(n, "09:00", {215: state}, real_type=SESSION_SIGNAL)
        for n, state in enumerate(["3", " ", None])
    ]
    deliver(
        partial(tick_feed.start_session_state, output_dir=out), "ticks", signals * 2
    )
    assert tick_feed.count_signals_missing_state(spark, out) == 2
    assert read_log(spark, out, tick_feed.SESSION_TABLE).count() == 3


def select_minute_bar_columns(bars):
    return bars.select(
        bars.conclusion_time.substr(9, 4), "open_price", "close_price", "trades"
    )


def test_a_minute_bar_is_published_once_and_only_when_finished(spark, deliver, out):
    start = partial(live_bars.start_minute_bars, output_dir=out)

    def published():
        return select_minute_bar_columns(read_log(spark, out, live_bars.MINUTE_TABLE))

    from_the_future = make_trade(2, "14:00", 8, delay=-(4 * 3600 + 56 * 60))
    deliver(start, "ticks", [make_trade(1, "09:04", 5), from_the_future])
    assert published().isEmpty()
    just_in_time = make_trade(3, "09:00", 4, delay=600)
    too_late = make_trade(4, "09:01", 1, delay=601)
    deliver(
        start,
        "ticks",
        [make_trade(1, "09:04", 5), just_in_time, too_late, make_trade(5, "09:30", 6)],
    )
    assert_rows_equal(published(), [("0900", 4, 5, 2)])
    deliver(start, "ticks", [make_trade(1, "09:04", 5), too_late])
    live_bars.MinuteBarAggregator(spark, out).finish()
    assert_rows_equal(
        published(), [("0900", 4, 5, 2), ("0930", 6, 6, 1), ("1400", 8, 8, 1)]
    )
    assert_rows_equal(
        read_log(spark, out, live_bars.LATE_TABLE).select("tick_id"), [(4,)]
    )


def test_a_timely_trade_delivered_after_its_bar_closed_corrects_the_bar(
    spark, deliver, out
):
    start = partial(live_bars.start_minute_bars, output_dir=out)
    deliver(start, "ticks", [make_trade(2, "09:01", 5), make_trade(3, "09:20", 6)])
    deliver(start, "ticks", [make_trade(1, "09:00", 4), make_trade(4, "09:21", 7)])
    assert_rows_equal(
        select_minute_bar_columns(live_bars.read_minute_bars(spark, out)),
        [("0900", 4, 5, 2)],
    )


def test_an_older_page_never_replaces_a_newer_bar(spark, deliver, out):
    start = partial(live_bars.start_bar_upsert, output_dir=out)
    deliver(
        start,
        "bar_pages",
        [page(5, "A", [make_bar("20210310", "5"), make_bar("20191230", "5")])],
    )
    deliver(
        start,
        "bar_pages",
        [
            page(
                2,
                "A",
                [make_bar("20210310", "2"), make_bar("20210309", "2"), make_bar("")],
            )
        ],
    )
    stored = live_bars.open_day_table(spark, out).read()
    assert_rows_equal(
        stored.select("dt", "close_price"),
        [("20210310", 5), ("20210309", 2), ("20191230", 5)],
    )
    assert_rows_equal(
        read_quarantine(spark, out, live_bars.DAY_TABLE).select("reason"),
        [("bar_time: blank_time",)],
    )


def test_a_late_or_partial_tick_leaves_newer_quotes_alone(spark, deliver, out):
    start = partial(monitors.start_quote_board, output_dir=out)
    deliver(start, "ticks", [tick(1, "10:00", {10: "-5", 27: "6"})])
    assert_rows_equal(
        monitors.read_quote_board(spark, out),
        [("A", 5, 6, None, make_timestamp("10:00"))],
    )
    deliver(
        start,
        "ticks",
        [tick(2, "09:00", {10: "1", 28: "4"}), tick(3, "11:00", {10: "0", 27: "7"})],
    )
    assert_rows_equal(
        monitors.read_quote_board(spark, out), [("A", 5, 7, 4, make_timestamp("11:00"))]
    )


def test_a_late_tick_shortens_a_silence(spark, deliver, out):
    start = partial(monitors.start_feed_activity, output_dir=out)
    deliver(start, "ticks", [make_trade(1, "09:00", 5), make_trade(2, "11:00", 5)])
    assert_rows_equal(
        monitors.read_feed_gaps(spark, out),
        [("A", make_timestamp("09:00"), make_timestamp("11:00"), 7200)],
    )
    deliver(start, "ticks", [make_trade(3, "09:30", 5)])
    assert_rows_equal(
        monitors.read_feed_gaps(spark, out),
        [("A", make_timestamp("09:30"), make_timestamp("11:00"), 5400)],
    )


def test_the_alert_is_the_lowest_triggering_tick_id(spark, deliver, out):
    closes = spark.createDataFrame(
        [("A", 100)], "stock_code string, reference_close bigint"
    )
    start = partial(monitors.start_drop_alerts, closes=closes, output_dir=out)
    deliver(
        start,
        "ticks",
        [
            make_trade(1, "09:00", 97),
            make_trade(5, "09:01", 90),
            make_trade(6, "09:02", 1, stock_code="new"),
        ],
    )
    deliver(start, "ticks", [make_trade(3, "09:05", 96), make_trade(7, "09:06", 50)])
    alerts = open_table(spark, out, monitors.ALERT_TABLE, monitors.ALERT_SPEC).read()
    assert_rows_equal(alerts.select("tick_id", "price"), [(3, 96)])


NOTICE_SCENARIO = [
    (BUY, "5", {}, "new_partial"),
    (BUY, "0", {"event_kind": "1"}, "balance"),
    (BUY, "0", {"event_kind": "4"}, "ignored"),
    (BUY, "0", {"stock_code": None}, "bad_code"),
    (BUY, " ", {}, "blank_quantity"),
    (BUY, "00", {}, "keep_buying"),
    (None, "0", {}, "ignored"),
    (BUY, "0", {}, "buy_finished"),
    (BUY, "2", {}, "rebuy"),
    (SELL, "2", {}, "partly_sold"),
    (SELL, "0", {}, "sold_out"),
    (SELL, "0", {}, "new_full"),
]
NOTICES = [
    make_notice(n, side, unfilled, **fields)
    for n, (side, unfilled, fields, _) in enumerate(NOTICE_SCENARIO)
]
EXPECTED_CLASSES = [(n, step[-1]) for n, step in enumerate(NOTICE_SCENARIO)]


def test_holdings_outlive_batches_folds_and_redelivery(
    spark, deliver, out, monkeypatch
):
    monkeypatch.setattr(journal, "ENTRIES_PER_FOLD", 2)
    for delivered in (5, 11, 11, 12):
        deliver(
            partial(order_notices.start_execution_classes, output_dir=out),
            "executions",
            NOTICES[:delivered],
        )
    classes = order_notices.read_execution_classes(spark, out)
    assert_rows_equal(classes.select("event_id", "event_class"), EXPECTED_CLASSES)


def test_an_overtaken_notice_is_classified_if_it_needs_no_state_and_else_quarantined(
    spark, deliver, out
):
    start = partial(order_notices.start_execution_classes, output_dir=out)
    later = [make_notice(8, BUY, "0"), make_notice(9, BUY, "0", event_kind="1")]
    earlier = [
        make_notice(1, BUY, "0", event_kind="1", stock_code="B"),
        make_notice(2, SELL, "0"),
    ]
    earlier.append(make_notice(3, BUY, "1", stock_code="B"))
    deliver(start, "executions", later)
    deliver(start, "executions", earlier + later)
    classes = order_notices.read_execution_classes(spark, out).select(
        "event_id", "event_class"
    )
    assert_rows_equal(
        classes, [(1, "balance"), (3, "new_partial"), (8, "new_full"), (9, "balance")]
    )
    set_aside = read_quarantine(spark, out, order_notices.CLASS_TABLE)
    assert_rows_equal(set_aside.select("event_id", "reason"), [(2, "out_of_order")])


def test_a_batch_reads_only_the_partitions_of_its_accounts(
    spark, deliver, feed_frame, out
):
    opened = [
        make_notice(account, BUY, "0", account_id=account) for account in range(8)
    ]
    deliver(
        partial(order_notices.start_execution_classes, output_dir=out),
        "executions",
        opened,
    )
    table = order_notices.open_position_table(spark, out)
    table.fold()
    positions = order_notices.read_batch_positions(
        feed_frame("executions", opened[:1]), table
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*account_group#\d+ = ", get_executed_plan(positions)
    )
    assert_rows_equal(positions.select("account_id", "held"), [(0, True)])


@pytest.mark.parametrize(
    ("table", "published"),
    [("positions/journal", False), ("positions/journal", True), ("positions", True)],
)
def test_a_stop_at_a_write_loses_and_doubles_nothing(
    spark, land_file, tmp_path, out, monkeypatch, table, published
):
    monkeypatch.setattr(journal, "ENTRIES_PER_FOLD", 1)
    mark = Folder.mark

    def mark_or_stop(folder: Folder, name: str) -> None:
        stopping = folder.path.endswith(f"tables/{table}/load=000000002")
        if published or not stopping:
            mark(folder, name)
        if stopping:
            raise InterruptedError

    monkeypatch.setattr(Folder, "mark", mark_or_stop)
    land_file("executions", NOTICES[:6])
    land_file("executions", NOTICES[6:])
    job = partial(
        order_notices.stream_execution_classes,
        spark,
        str(tmp_path),
        out,
        files_per_batch=1,
    )
    with pytest.raises(StreamingQueryException):
        job()
    assert_rows_equal(job().select("event_id", "event_class"), EXPECTED_CLASSES)
    assert not Path(out, "quarantine").exists()


def test_every_job_carries_on_after_each_of_five_files(spark, land_file, tmp_path):
    data = str(tmp_path)
    code = tick_feed.DEFAULT_WATCHLIST.partition(";")[0]
    live_jobs = [job for job in SQL_BY_JOB if job.__name__.startswith("stream_")]

    def restart(job) -> None:
        assert_matches_sql(job(spark, data, f"{data}/out"), SQL_BY_JOB[job], data)

    land_file("day_bars", [make_day_bar(code, "20210309")])
    for step, clock in enumerate(["09:00", "09:01", "10:00", "09:20", "12:00"]):
        signal = tick(10 + step, clock, {215: "3"}, real_type=SESSION_SIGNAL)
        copy = make_trade(0, "09:00", 90, stock_code=code)
        land_file(
            "ticks", [make_trade(step, clock, 90 + step, stock_code=code), copy, signal]
        )
        land_file("executions", NOTICES[: 3 * step + 1])
        land_file(
            "bar_pages",
            [page(step * 3 % 5, code, [make_bar("20210310", str(step + 1))])],
        )
        with ThreadPoolExecutor(len(live_jobs)) as pool:
            assert len(list(pool.map(restart, live_jobs))) == 9


def test_a_job_with_an_interval_keeps_running(spark, feed_frame, tmp_path, out):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    ticks = Feed("ticks", Folder(spark, str(inbox))).stream()
    query = monitors.start_quote_board(ticks, out, every="100 milliseconds")
    try:
        for price in (5, 6):
            feed_frame("ticks", [make_trade(price, "09:00", price)]).write.mode(
                "append"
            ).parquet(str(inbox))
            query.processAllAvailable()
            assert monitors.read_quote_board(spark, out).first().price == price
    finally:
        query.stop()


def test_a_job_that_caught_up_can_go_on_to_follow_its_feed_until_it_is_stopped(
    spark, land_file, tmp_path, out
):
    land_file("ticks", [make_trade(1, "09:00", 5)])
    tick_feed.stream_price_trigger(spark, str(tmp_path), out, "A")
    with ThreadPoolExecutor() as pool:
        job = pool.submit(
            tick_feed.stream_price_trigger,
            spark,
            str(tmp_path),
            out,
            "A",
            every="100 milliseconds",
        )
        while not (spark.streams.active or job.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for tick_id in (1, 2):
                land_file("ticks", [make_trade(tick_id, "09:00", 5)])
                query.processAllAvailable()
        finally:
            query.stop()
        assert_rows_equal(job.result().select("tick_id"), [(1,), (2,)])
