"""Parse and validate bar responses. Responses are paginated; each page is an array of raw bars, newest first."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    get,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from barloom.functions.text import (
    blank_as_zero,
    integer,
    is_blank,
    is_valid_date,
    is_real_time,
    size_or_zero,
    magnitude,
    text,
    trimmed,
    equals_trimmed,
)
from barloom.operators.joins import join_summary, prefilter_by_keys
from barloom.operators.ordering import (
    last_per_key,
    with_running_aggregates,
    top_n_per_group,
)
from barloom.sources.schemas import (
    AMOUNTS,
    BAR_FIELDS,
    MINUTE_AMOUNTS,
    MINUTE_INTERVALS,
    OHLCV,
    minute_kind,
)

# The prev_next value indicating that the request has more pages.
MORE_PAGES = "2"
# Sort columns that put bars in arrival order.
ARRIVAL_ORDER = ["page_id", "position"]
# Join key for market listings, and the columns that identify a page's source.
LISTING_KEY = ["market_type", "stock_code"]
PAGE_LINEAGE_COLUMNS = ["request_id", "page_id", "bar_kind", *LISTING_KEY]


def filter_pages(pages: DataFrame, *kinds: str) -> DataFrame:
    """Return pages of the given kinds, trimming stock codes and dropping pages with a blank code."""
    return (
        pages.filter(col("bar_kind").isin(*kinds))
        .withColumn("stock_code", trimmed("stock_code"))
        .filter(col("stock_code") != "")
    )


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate by ``page_id``. This shuffles the bars, so jobs that tolerate duplicates skip it."""
    return pages.dropDuplicates(["page_id"])


def select_page_headers(pages: DataFrame) -> DataFrame:
    """Trim the stock code and replace ``bars`` with ``bar_count``. Does not deduplicate."""
    columns = {
        "stock_code": trimmed("stock_code"),
        "bar_count": size_or_zero("bars.bar_time"),
    }
    return pages.withColumns(columns).drop("bars")


def explode_bars(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per bar, with the page columns, 0-based ``position`` and raw bar fields."""
    header_columns = [name for name in pages.columns if name != "bars"]
    return pages.select(
        *header_columns, posexplode("bars").alias("position", "bar")
    ).select(*header_columns, "position", "bar.*")


def select_pages_to_load(
    pages: DataFrame, listings: DataFrame, max_bars: int
) -> DataFrame:
    """Return deduplicated pages for ``listings``, with stock names, limited to each request's first ``max_bars`` bars.

    A ``max_bars`` of 0 means no limit. Page selection and per-page limits are computed from headers only.
    The bars are shuffled once, by ``page_id``, for both the deduplication and the join to the headers.
    """
    columns = [*PAGE_LINEAGE_COLUMNS, "stock_name"]
    headers = join_summary(select_page_headers(pages), listings, LISTING_KEY)
    if not max_bars:
        stock_names = deduplicate_pages(headers.select("page_id", "stock_name"))
        return (
            deduplicate_pages(pages)
            .join(stock_names, "page_id")
            .select(*columns, "bars")
        )
    page_sizes = (
        headers.filter(col("bar_count") > 0)
        .select("request_id", "page_id", "stock_name", "bar_count")
        .distinct()
    )
    cumulative_bars = F.sum("bar_count").over(
        Window.partitionBy("request_id").orderBy("page_id")
    )
    page_limits = (
        top_n_per_group(page_sizes, ["request_id"], ["page_id"], max_bars, "turn")
        .select(
            "page_id",
            "stock_name",
            (max_bars - cumulative_bars + col("bar_count")).alias("room"),
        )
        .filter(col("room") > 0)
    )
    return (
        deduplicate_pages(pages.withColumn("bars", F.slice("bars", 1, max_bars)))
        .join(page_limits, "page_id")
        .select(*columns, F.slice("bars", 1, col("room").cast("int")).alias("bars"))
    )


def with_arrival_number(bars: DataFrame) -> DataFrame:
    """Add ``arrival_no``, the bar's 1-based row number within its request, across continuation pages."""
    numbered = with_running_aggregates(
        bars, ["request_id"], ARRIVAL_ORDER, sums={"arrival_no": lit(1)}
    )
    return numbered.withColumn("arrival_no", col("arrival_no").cast("int"))


def _parse_amount(name: str) -> Column:
    """Parse a numeric field, returning null if invalid. A close of exactly '0' means no trades, so volume is 0."""
    value = blank_as_zero(name, magnitude(name))
    return (
        when(equals_trimmed("close_price", "0"), 0).otherwise(value)
        if name == "volume"
        else value
    )


def _time_error_reason(intraday: Column) -> Column:
    bar_time = trimmed("bar_time")
    is_valid = when(intraday, is_real_time(bar_time)).otherwise(is_valid_date(bar_time))
    return when(
        ~is_valid, when(is_blank("bar_time"), "blank_time").otherwise("bad_time")
    )


def _cast_and_validate(
    bars: DataFrame, values: dict[str, Column], *extra_errors: Column
) -> DataFrame:
    """Replace raw fields with ``values``. Bars with a null value or other error get a ``reason`` and keep ``raw``."""
    typed = bars.withColumns(
        {"raw": struct(*BAR_FIELDS), "bar_time": text("bar_time"), **values}
    )
    cast_errors = [when(col(name).isNull(), f"{name}: not_integer") for name in values]
    return typed.withColumn("reason", coalesce(*extra_errors, *cast_errors)).withColumn(
        "raw", when(col("reason").isNotNull(), col("raw"))
    )


def clean_bars(bars: DataFrame, intraday: bool = False) -> DataFrame:
    """Cast raw bars for storage: convert blanks to 0, strip direction signs and validate the bar time."""
    time_error = concat(lit("bar_time: "), _time_error_reason(lit(intraday)))
    return _cast_and_validate(
        bars,
        {
            name: _parse_amount(name)
            for name in (MINUTE_AMOUNTS if intraday else AMOUNTS)
        },
        time_error,
    )


def select_valid_bars(validated_bars: DataFrame) -> DataFrame:
    return validated_bars.filter(col("reason").isNull()).drop("reason", "raw")


def select_rejected_bars(validated_bars: DataFrame) -> DataFrame:
    """Return bars that failed validation, with their lineage, rejection reason and raw fields."""
    return validated_bars.filter(col("reason").isNotNull()).select(
        *PAGE_LINEAGE_COLUMNS, "position", "reason", "raw.*"
    )


def get_bars_for_days(days: DataFrame, pages: DataFrame) -> DataFrame:
    """Return cleaned bars for each stock and ``dt`` in ``days``. ``market_type`` comes from ``days``, not the page."""
    bars = explode_bars(
        prefilter_by_keys(pages, days.select("stock_code").distinct()).drop(
            "market_type"
        )
    )
    return clean_bars(
        bars.withColumn("dt", trimmed("bar_time")).join(days, ["stock_code", "dt"])
    )


def find_invalid_fields(pages: DataFrame) -> DataFrame:
    """Return one row per invalid bar field. Deduplication runs last, when few rows remain."""
    reasons = {
        name: when(_parse_amount(name).isNull(), "not_integer") for name in AMOUNTS
    }
    reasons["bar_time"] = _time_error_reason(
        col("bar_kind").isin(*map(minute_kind, MINUTE_INTERVALS))
    )
    checks = [
        struct(
            lit(name).alias("field_name"),
            reason.alias("reason"),
            col(name).alias("raw_value"),
        )
        for name, reason in reasons.items()
    ]
    return (
        explode_bars(pages)
        .filter(coalesce(*reasons.values()).isNotNull())
        .select(
            "page_id",
            (col("position") + 1).alias("bar_no"),
            "stock_code",
            inline(array(*checks)),
        )
        .filter(col("reason").isNotNull())
        .withColumn("stock_code", trimmed("stock_code"))
        .select("page_id", "bar_no", "field_name", "stock_code", "reason", "raw_value")
        .distinct()
    )


def get_latest_summaries(pages: DataFrame) -> DataFrame:
    """Return the first bar of each summary request, with OHLCV cast. Date and change rate stay unvalidated strings."""
    summary_pages = pages.filter(
        (col("bar_kind") == "summary") & (size_or_zero("bars") > 0)
    ).withColumns({"stock_code": trimmed("stock_code"), "bars": F.slice("bars", 1, 1)})
    first_bars = explode_bars(
        top_n_per_group(summary_pages, ["request_id"], ["page_id"], 1, "turn").drop(
            "turn"
        )
    )
    typed = _cast_and_validate(
        first_bars, {name: blank_as_zero(name, magnitude(name)) for name in OHLCV}
    )
    return typed.withColumn("change_rate", text("change_rate"))


def get_first_page_bars(pages: DataFrame) -> DataFrame:
    """Strictly parse the day bars of each stock's latest successful first page: keep signs and reject blanks.

    The broker signals an empty result with a blank date in the first bar, so those pages are skipped.
    """
    first_pages = filter_pages(pages, "day").filter(
        (col("page_no") == 1) & (col("status_code") == 0)
    )
    latest = last_per_key(first_pages, ["stock_code"], ["page_id"]).filter(
        ~is_blank(get("bars", 0)["bar_time"])
    )
    return _cast_and_validate(
        explode_bars(latest), {name: integer(name) for name in OHLCV}
    )


def get_latest_day_values(pages: DataFrame, values: dict[str, Column]) -> DataFrame:
    """For each stock and ``dt``, return ``values`` from the last received day bar in which all are non-null."""
    bars = explode_bars(
        pages.filter(col("bar_kind") == "day").withColumn(
            "stock_code", trimmed("stock_code")
        )
    )
    non_null_bars = bars.select(
        "stock_code",
        trimmed("bar_time").alias("dt"),
        *ARRIVAL_ORDER,
        *(value.alias(name) for name, value in values.items()),
    ).dropna()
    return last_per_key(non_null_bars, ["stock_code", "dt"], ARRIVAL_ORDER).drop(
        *ARRIVAL_ORDER
    )


def get_request_outcomes(pages: DataFrame) -> DataFrame:
    """Classify each request's paginated response as failed, gap, unfinished, empty or complete."""
    headers = select_page_headers(pages).drop("market_type", "received_at")
    requests = (
        headers.groupBy(*headers.columns)
        .agg(count("*").alias("copies"))
        .groupBy("request_id")
        .agg(
            F.sum("copies").alias("delivered"),
            count("*").alias("page_count"),
            F.sum("bar_count").alias("bar_count"),
            bool_or(col("status_code") != 0).alias("failed"),
            count_distinct(when(col("page_no") >= 1, col("page_no"))).alias(
                "page_numbers"
            ),
            F.max(
                struct("page_no", "page_id", "prev_next", "bar_kind", "stock_code")
            ).alias("last"),
        )
    )
    has_gap = (col("page_numbers") != col("page_count")) | (
        col("last.page_no") != col("page_count")
    )
    outcome = (
        when(col("failed"), "failed")
        .when(has_gap, "gap")
        .when(col("last.prev_next") == MORE_PAGES, "unfinished")
        .when(col("bar_count") == 0, "empty")
        .otherwise("complete")
    )
    return requests.withColumn("outcome", outcome).select(
        "request_id",
        "last.bar_kind",
        "last.stock_code",
        "delivered",
        "page_count",
        "bar_count",
        "outcome",
    )


def summarise_collection_by_code(
    pages: DataFrame, listing_counts: DataFrame
) -> DataFrame:
    """Count requests, pages and bars per stock code, and join each market's totals and listing count."""
    market_keys = ["bar_kind", "market_type"]
    headers = select_page_headers(pages).select(
        *market_keys, "stock_code", "request_id", "page_id", "status_code", "bar_count"
    )
    per_code = (
        headers.distinct()
        .groupBy(*market_keys, "stock_code")
        .agg(
            count_distinct("request_id").alias("requests"),
            count("*").alias("page_count"),
            count_if(col("status_code") != 0).alias("failed_pages"),
            F.sum("bar_count").alias("bar_count"),
        )
    )
    per_market = (
        per_code.groupBy(*market_keys)
        .agg(count("*").alias("market_codes"), F.sum("bar_count").alias("market_bars"))
        .join(listing_counts, "market_type", "left")
        .fillna({"listed_codes": 0})
    )
    return join_summary(per_code, per_market, market_keys)
