"""Tests for source mix target allocation and systematic sampling."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from barloom.llm import jobs
from barloom.llm.mixing import MixConfig, build_mix, plan_mix
from tests.llm.texts import SCHEMAS, document
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = rng.choices(["hot", "b", "c", "d"], [60, 20, 12, 8], k=1500)
    return [
        document(n, "w " * int(rng.lognormvariate(3, 1.2)), source)
        for n, source in enumerate(sources)
    ]


def test_weights_cycle_in_code_point_order_and_excess_over_cap_is_redistributed(
    spark, corpus
):
    # Source "Z" hits its cap first, and its excess then caps "a". The rest split 2000 - 30 - 330 in a 1:5:2 ratio.
    sizes = {"": 0, "A": 0, "B": 0, "Z": 10, "a": 110, "￿": 880, "😀": 500, None: 500}
    targets = [0.0, 0.0, 0.0, 30.0, 330.0, 205.0, 1025.0, 410.0]
    docs = [
        document(n, "w " * size or None, source)
        for n, (source, size) in enumerate(sizes.items())
    ]
    plan = sorted(jobs.source_mix(spark, corpus(documents=docs)).collect())
    assert_rows_equal(
        [row[:4] for row in plan],
        zip(range(8), sizes.values(), sizes.values(), targets),
    )
    assert [row.taken for row in plan[:5]] == [0, 0, 0, 30, 330]


def test_copies_round_expected_count_and_source_totals_are_within_one_document_of_target(
    frame, rows
):
    plan = plan_mix(
        frame(rows), MixConfig({"hot": 1, "b": 2, "c": 3}, budget=0.9)
    ).collect()
    for row in plan:
        assert (
            math.floor(row.target / row.source_size)
            <= row.copies
            <= math.ceil(row.target / row.source_size)
            <= 3
        )
    targets = {row.source: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(0.9 * sum(row.size for row in plan))
    assert targets["d"] == 0
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert abs(sum(row.size * row.copies for row in source_rows) - target) < max(
            row.size for row in source_rows
        )


def test_mix_depends_on_seed_but_not_partitioning(spark, frame, rows):
    def get_copy_counts(docs, seed: int = 0) -> dict[int, int]:
        return {
            row.doc_id: row.copies
            for row in plan_mix(docs, MixConfig([5, 2, 1], seed=seed)).collect()
        }

    baseline = get_copy_counts(frame(rows))
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    assert (
        get_copy_counts(other_session.createDataFrame(rows[::-1], SCHEMAS["documents"]))
        == baseline
    )
    assert get_copy_counts(frame(rows), seed=1) != baseline


def test_mix_preserves_columns_for_duplicate_null_and_long_rows(frame):
    duplicate = document(None, "w " * 25_000, None, None)
    long = document(1, "w " * 100_000, "long")
    extra_columns = dict.fromkeys(("row", "rank", "origin", "size", "copy_no"), lit(0))
    mix = build_mix(
        frame([duplicate] * 4 + [long]).withColumns(extra_columns),
        MixConfig({None: 1, "long": 4}, budget=1.25),
    )
    assert mix.columns[5:] == ["row", "rank", "origin", "size", "copy_no"]
    assert Counter((row[:5], row.copy_no) for row in mix.collect()) == {
        (duplicate, 1): 2,
        (long, 1): 1,
        (long, 2): 1,
    }
