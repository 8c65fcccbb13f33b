"""Tests for benchmark contamination detection against a brute-force sliding-window comparison."""

import hashlib
import math
import random
import re

import pytest
from pyspark.sql.functions import lit

from barloom.llm import contamination, jobs
from tests.llm.texts import BLANK_TEXTS, document, numbered, generate_prose
from tests.support import assert_rows_equal, get_executed_plan

BENCHMARK_ITEM = "One two three, four five six seven eight nine ten eleven twelve?"


def digest(item_ids: str) -> str:
    return hashlib.sha256(item_ids.encode()).hexdigest()


def brute_force_overlaps(
    docs: list[str], items: list[str], window: int, shingle: int, percent: int
) -> set[tuple]:
    overlaps = set()
    for item_id, item in enumerate(map(str.split, items)):
        length = min(window, len(item))
        width = min(shingle, length)
        offsets = range(length - width + 1)
        for item_window in (
            item[start : start + length] for start in range(len(item) - length + 1)
        ):
            for doc_id, doc in enumerate(map(str.split, docs)):
                for start in range(len(doc) - length + 1):
                    matches = sum(
                        doc[start + i : start + i + width] == item_window[i : i + width]
                        for i in offsets
                    )
                    if matches >= math.ceil(len(offsets) * percent / 100):
                        overlaps.add((doc_id, item_id, start, start + length))
    return overlaps


@pytest.mark.parametrize(("window", "shingle", "percent"), [(5, 3, 100), (7, 2, 60)])
def test_prefix_join_matches_brute_force(frame, window, shingle, percent):
    rng = random.Random(window)
    docs = [
        " ".join(rng.choices("abcd", [8, 4, 2, 1], k=rng.randrange(40)))
        for _ in range(60)
    ]
    items = [
        " ".join(rng.choices("abcde", [8, 4, 2, 1, 1], k=length))
        for length in (1, 2, 3, 4, 6, 9, 15, 20)
    ]
    benchmark = frame(list(enumerate(items)), "benchmark")
    passages = contamination.find_contaminated_passages(
        frame(numbered(docs)), benchmark, window, shingle, percent
    )
    assert not re.search("Python|Cartesian|NestedLoop", get_executed_plan(passages))
    assert_rows_equal(
        passages.drop("text_hash"),
        brute_force_overlaps(docs, items, window, shingle, percent),
    )


def test_handles_edge_case_duplicate_and_long_rows(spark, corpus):
    items = [
        (9, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (10, "ten ELEVEN"),
        (None, "nameless"),
        (11, "École"),
        *enumerate([*BLANK_TEXTS, "?!"]),
    ]
    rows = [
        *numbered(BLANK_TEXTS),
        *[document(3, f"x {BENCHMARK_ITEM.upper()} x")] * 2,
        document(3, "one two three four five six seven eight nine"),
        document(None, "a nameless école", None, None),
        document(4, f"{generate_prose(random.Random(1), 150_000)} {BENCHMARK_ITEM}"),
    ]
    assert_rows_equal(
        jobs.benchmark_overlap(spark, corpus(documents=rows, benchmark=items)),
        [
            *[(doc_id, 0, 0, 0, digest(""), False) for doc_id in range(3)],
            *[(3, 14, 12, 2, digest("10,9"), True)] * 2,
            (3, 9, 0, 0, digest(""), False),
            (None, 3, 1, 0, digest(""), True),
            (4, 150_012, 12, 2, digest("10,9"), True),
        ],
    )


def test_drop_contaminated_preserves_clean_rows_with_conflicting_column_names(frame):
    clean_rows = [document(1, "harmless"), document(None, None)] * 2
    extra_columns = dict.fromkeys(("text_hash", "token", "words", "item_id"), lit(0))
    docs = frame(
        [*clean_rows, document(1, BENCHMARK_ITEM), document(None, BENCHMARK_ITEM)]
    ).withColumns(extra_columns)
    passages = contamination.find_contaminated_passages(
        docs, frame([(1, BENCHMARK_ITEM)], "benchmark")
    )
    assert_rows_equal(
        contamination.drop_contaminated(docs, passages),
        [(*row, 0, 0, 0, 0) for row in clean_rows],
    )


def test_empty_benchmark_has_no_overlap(spark, corpus):
    assert_rows_equal(
        jobs.benchmark_overlap(spark, corpus(documents=numbered([BENCHMARK_ITEM]))),
        [(0, 12, 0, 0, digest(""), False)],
    )
