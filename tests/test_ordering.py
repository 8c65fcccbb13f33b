"""Check that skew-resistant operators match standard window functions and distribute hot keys."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, row_number

from barloom.operators import joins
from barloom.operators.asof import as_of_join, as_of_lookup
from barloom.operators.components import connected_components
from barloom.operators.ordering import (
    compute_exact_medians,
    last_per_key,
    number_rows,
    with_running_aggregates,
    rank_distinct_values,
)
from barloom.operators.slicing import SLICE, SPLIT, assign_slices
from tests.support import assert_rows_equal, get_executed_plan

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: the 'hot' and null keys each hold a third of the rows, and most rows share one time."""
    return spark.range(NUM_ROWS).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE concat('cold', id % 500) END AS name",
        "IF(id % 10 < 7, 5, hash(id) % 50) AS time",
        "nullif(hash(id, 1) % 20, 0) AS value",
    )


def test_hot_keys_are_split_despite_tied_times(skewed):
    slices = (
        assign_slices(skewed, ["name"], ["time", "id"])
        .groupBy("name", SPLIT, SLICE)
        .count()
        .collect()
    )
    assert {row["name"] for row in slices if row[SPLIT]} == {"hot", None}
    assert max(row["count"] for row in slices) < NUM_ROWS / 8


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates_match_window_functions(skewed, inclusive):
    value_col = col("value")
    window = (
        Window.partitionBy("name")
        .orderBy("time", "id")
        .rowsBetween(Window.unboundedPreceding, inclusive - 1)
    )
    aggregates = {
        "sums": {"total": value_col},
        "lows": {"low": value_col},
        "highs": {"high": value_col},
    }
    assert_rows_equal(
        with_running_aggregates(
            skewed, ["name"], ["time", "id"], **aggregates, inclusive=inclusive
        ),
        skewed.select(
            "*",
            *(agg_func(value_col).over(window) for agg_func in (F.sum, F.min, F.max)),
        ),
    )


def test_numbering_across_many_partitions_matches_row_number(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(5000).selectExpr(
        "id", "least(id % 9, 3) AS name", "nullif(hash(id) % 7, 0) AS value"
    )
    order_by = [desc_nulls_last("value"), "id"]
    expected_df = df.withColumn(
        "place", row_number().over(Window.partitionBy("name").orderBy(*order_by))
    )
    assert_rows_equal(number_rows(df, ["name"], order_by, "place"), expected_df)


def test_distinct_value_ranks_match_window_rank(skewed):
    rank = F.rank().over(Window.partitionBy("name").orderBy("value"))
    expected_df = skewed.dropna(subset="value").select("name", "value", rank).distinct()
    assert_rows_equal(
        rank_distinct_values(skewed, ["name"], "value").drop("last_place"), expected_df
    )


def test_exact_medians(spark):
    groups = {
        "odd": [5, 1, 9],
        "even": [1, 2, 10, 20],
        "tied": [3, 3, 3, 8],
        "one": [4],
        "large": range(0, 9000, 2),
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    df = spark.createDataFrame(
        [*rows, ("odd", None), ("none", None)], "name string, value double"
    )
    expected = [
        (name, float(statistics.median(values))) for name, values in groups.items()
    ]
    assert_rows_equal(compute_exact_medians(df, ["name"], "value", "median"), expected)


def test_last_per_key_applies_group_limit_before_shuffle(skewed):
    assert "row_number(), 1, Partial" in get_executed_plan(
        last_per_key(skewed, ["name"], ["id"])
    )


def test_join_summary_uses_skew_join_for_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(NUM_ROWS, numPartitions=8).selectExpr(
        "IF(id % 20 = 0, id, 0) AS key", "id"
    )
    joined_df = joins.join_summary(df, df.groupBy("key").count(), ["key"], "left")
    assert len(joined_df.collect()) == NUM_ROWS
    assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize(("most_bytes", "kept"), [("1k", 2), ("10", 5), ("-1", 5)])
def test_codes_are_broadcast_only_below_size_threshold(spark, most_bytes, kept):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", most_bytes)
    df = session.range(5).selectExpr("string(id) AS stock_code")
    filtered_df = joins.prefilter_by_keys(df, df.filter("stock_code < '2'"))
    assert (filtered_df.count(), "Broadcast" in get_executed_plan(filtered_df)) == (
        kept,
        kept == 2,
    )


@pytest.mark.parametrize("strict", [False, True])
def test_as_of_joins_match_brute_force_search(spark, strict):
    rng = random.Random(3)
    lookups = [
        (row_no, rng.choice("aaabc"), rng.randrange(5000)) for row_no in range(6000)
    ]
    version_times = {key: rng.sample(range(100, 5000), 300) for key in "abd"}
    expected = [
        (
            row_no,
            key,
            time,
            max(
                (
                    since
                    for since in version_times.get(key, [])
                    if since <= time - strict
                ),
                default=None,
            ),
        )
        for row_no, key, time in lookups
    ]
    lookups_df = spark.createDataFrame(lookups, "row_no int, key string, time int")
    versions_df = spark.createDataFrame(
        [(key, since) for key in version_times for since in version_times[key]],
        "key string, since int",
    )
    join_args = (lookups_df, versions_df, ["key"], "time", "since")
    assert_rows_equal(as_of_join(*join_args, strictly_before=strict), expected)
    assert_rows_equal(
        as_of_join(*join_args, strictly_before=strict, in_slices=True), expected
    )
    assert_rows_equal(
        as_of_lookup(*join_args, strictly_before=strict).select(
            *lookups_df.columns, "since"
        ),
        expected,
    )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(5).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 500)),
        (999, 200),
        (700, 700),
    ]
    expected = [
        *((node, 0) for node in range(1, 100)),
        *((node, 200) for node in (*range(201, 500), 999)),
    ]
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges, "one int, other int")),
        expected,
    )
