"""Tests for semi-joins and anti-joins that use a bounded-size membership filter."""

import pytest
from pyspark.sql.functions import col, xxhash64

from barloom.llm import sieve
from barloom.llm.sieve import Sieve, semi_join_keys, anti_join_keys
from tests.support import assert_rows_equal


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    key_hash = xxhash64("id")
    candidates = Sieve.of(spark.range(5_000), key_hash).passed(
        spark.range(200_000), key_hash
    )
    assert candidates.filter("id < 5000").count() == 5_000
    assert candidates.count() < 5_020


@pytest.mark.parametrize("slots", [1, sieve.SLOTS])
def test_semi_and_anti_joins_are_exact_even_when_filter_is_saturated(
    spark, monkeypatch, slots
):
    monkeypatch.setattr(sieve, "SLOTS", slots)
    df = spark.range(900).selectExpr(
        "nullif(id, 3) AS id", "1 AS listed_key", "2 AS sieve_slot"
    )
    keys = spark.range(0, 900, 3).selectExpr("nullif(id, 3)")
    assert Sieve.of(df, xxhash64("id")).words.count() <= slots
    assert_rows_equal(
        semi_join_keys(df, col("id"), keys),
        [(n, 1, 2) for n in range(0, 900, 3) if n != 3],
    )
    assert_rows_equal(
        anti_join_keys(df, col("id"), keys),
        [(n, 1, 2) for n in [None, *range(900)] if n is None or n % 3],
    )
