"""Fundamentals snapshots: cleaning, version history and valuation ranks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    struct,
    when,
)

from barloom.functions.clock import format_date
from barloom.functions.text import (
    blank_as_zero,
    integer,
    number,
    text,
    trimmed,
    unsigned_integer,
    unsigned_number,
)
from barloom.operators.ordering import (
    last_per_key,
    with_running_aggregates,
    rank_distinct_values,
)
from barloom.operators.slicing import assign_slices
from barloom.session import checkpoint_dataframe
from barloom.sources.schemas import SNAPSHOT_FIELDS

TRACKED_FIELDS = ("listed_stock", "earnings_per_share", "net_profit")
RATIO_FIELDS = {
    "per": "price_earnings_ratio",
    "pbr": "price_on_book_value_ratio",
    "roe": "return_on_equity",
}


def _clean_stock_codes(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("stock_code", text("stock_code")).filter(
        col("stock_code") != ""
    )


def _parse_field(name: str, dtype: str, keep_signs: bool) -> Column:
    if dtype == "string":
        return text(name)
    if name == "standard_price":
        return integer(name)
    parse_signed, parse_unsigned = (
        (integer, unsigned_integer) if dtype == "bigint" else (number, unsigned_number)
    )
    return blank_as_zero(
        name, parse_signed(name) if keep_signs else parse_unsigned(name)
    )


def clean_snapshots(snapshots: DataFrame, keep_signs: bool = False) -> DataFrame:
    """Cast the 45 snapshot fields to their schema types and add the run date as ``dt``.

    The stored table holds absolute values, so negative values become positive unless ``keep_signs`` is set.
    The standard price always keeps its sign and must not be blank. Invalid rows report their first
    ``failing_field`` and retain their original values in ``raw``.
    """
    fields = {
        name: _parse_field(name, dtype, keep_signs)
        for name, dtype in SNAPSHOT_FIELDS.items()
    }
    failures = [
        when(col(name).isNull(), name)
        for name, dtype in SNAPSHOT_FIELDS.items()
        if dtype != "string"
    ]
    return (
        snapshots.withColumns(
            {
                **fields,
                "raw": struct(*SNAPSHOT_FIELDS),
                "dt": format_date(col("received_at")),
            }
        )
        .withColumn(
            "failing_field",
            coalesce(when(col("stock_code") == "", "stock_code"), *failures),
        )
        .withColumn("raw", when(col("failing_field").isNotNull(), col("raw")))
    )


def versions(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per stock code, with a new version when share count or signed earnings change.

    The number of snapshots per code is unbounded, so change detection and version numbering run in slices.
    Each version's ``valid_to`` comes from a self-join on the next version number.
    """
    key_cols, order_cols = ["stock_code"], ["row_id"]
    tracked_cols = [integer(name).alias(name) for name in TRACKED_FIELDS]
    df = checkpoint_dataframe(
        _clean_stock_codes(snapshots)
        .select(*key_cols, *order_cols, "received_at", *tracked_cols)
        .distinct()
    )
    df = assign_slices(df, key_cols, order_cols).withColumn(
        "tracked", struct(*TRACKED_FIELDS)
    )
    lagged = with_running_aggregates(
        df,
        key_cols,
        order_cols,
        highs={"before": struct("row_id", "tracked")},
        inclusive=False,
    )
    change_flag = (~col("tracked").eqNullSafe(col("before.tracked"))).cast("int")
    history = checkpoint_dataframe(
        with_running_aggregates(
            lagged, key_cols, order_cols, sums={"version_no": change_flag}
        )
        .groupBy(
            "stock_code",
            col("version_no").cast("int").alias("version_no"),
            *TRACKED_FIELDS,
        )
        .agg(
            min_by("received_at", "row_id").alias("valid_from"),
            count("*").alias("snapshots"),
        )
    )
    end_times = history.selectExpr(
        "stock_code", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    return history.join(end_times, ["stock_code", "version_no"], "left").select(
        "stock_code",
        "version_no",
        *TRACKED_FIELDS,
        "valid_from",
        "valid_to",
        "snapshots",
    )


def get_daily_share_counts(snapshots: DataFrame) -> DataFrame:
    """Return the latest positive share count for each stock code and date received."""
    return (
        snapshots.withColumns(
            {"stock_code": trimmed("stock_code"), "shares": integer("listed_stock")}
        )
        .filter(col("shares") > 0)
        .groupBy("stock_code", col("received_at").cast("date").alias("known_on"))
        .agg(max_by("shares", struct("received_at", "row_id")).alias("shares"))
    )


def rank_valuations(snapshots: DataFrame) -> DataFrame:
    """Rank each market's companies by lowest PER, lowest PBR, highest ROE and the sum of the three ranks."""
    ratios = _clean_stock_codes(snapshots).select(
        "stock_code",
        "market_type",
        "row_id",
        *(number(field).alias(name) for name, field in RATIO_FIELDS.items()),
    )
    companies = (
        last_per_key(ratios, ["stock_code"], ["row_id"])
        .filter((col("per") > 0) & (col("pbr") > 0) & col("roe").isNotNull())
        .drop("row_id")
    )
    score_by_ratio = map_from_arrays(
        lit(list(RATIO_FIELDS)), array("per", "pbr", -col("roe"))
    )
    scores = companies.select("*", explode(score_by_ratio).alias("ratio", "score"))
    ranks = [
        F.max(when(col("ratio") == name, col("first_place"))).alias(f"{name}_rank")
        for name in RATIO_FIELDS
    ]
    ranked = checkpoint_dataframe(
        scores.join(
            rank_distinct_values(scores, ["market_type", "ratio"], "score"),
            ["market_type", "ratio", "score"],
        )
        .groupBy(*companies.columns)
        .agg(*ranks, F.sum("first_place").alias("rank_sum"))
    )
    return ranked.join(
        rank_distinct_values(ranked, ["market_type"], "rank_sum"),
        ["market_type", "rank_sum"],
    ).select(
        *companies.columns,
        *(f"{name}_rank" for name in RATIO_FIELDS),
        col("first_place").alias("overall_rank"),
    )
