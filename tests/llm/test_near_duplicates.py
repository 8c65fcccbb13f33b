"""Tests for near-duplicate grouping against exact pairwise Jaccard similarity."""

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from barloom.llm import near_duplicates
from barloom.llm.minhash import BATCH_SIZE, BATCHES, Similarity
from barloom.llm.near_duplicates import drop_duplicates, find_duplicate_groups
from tests.llm.texts import BLANK_TEXTS, document, numbered, words
from tests.support import assert_rows_equal


def brute_force_duplicate_groups(
    texts: list[str], similarity: Similarity
) -> list[tuple]:
    width, roots = similarity.shingle_words, list(range(len(texts)))
    tokenised = [text.encode().lower().split() for text in texts]
    shingles = [
        {tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))}
        for tokens in tokenised
    ]
    for left, right in combinations(range(len(texts)), 2):
        if 100 * len(shingles[left] & shingles[right]) >= similarity.percent * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted((roots[left], roots[right]))
            roots = [low if root == high else root for root in roots]
    return [(doc_id, len(shingles[doc_id]), root) for doc_id, root in enumerate(roots)]


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    positions = rng.sample(range(len(original)), n_edits)
    return [
        f"edit{rng.random()}" if i in positions else word
        for i, word in enumerate(original)
    ]


@pytest.mark.parametrize(
    ("similarity", "block_load"), [(Similarity(), 600_000), (Similarity(3, 85), 15_000)]
)
def test_clusters_near_threshold_match_brute_force_regardless_of_tiling(
    frame, similarity, block_load
):
    rng, texts = random.Random(1), []
    for size in (1, 1, 2, 5, 20, 120):
        cluster = [words(rng, 110)]
        while len(cluster) < size:
            cluster.append(
                apply_random_edits(rng, rng.choice(cluster[:8]), rng.randrange(5))
            )
        texts += map(" ".join, cluster)
    texts += ["a b", "A\tB", "b a", "É", "é", "a b", "x " * 50, "x " * 7]
    rng.shuffle(texts)
    expected = brute_force_duplicate_groups(texts, similarity)
    assert 20 < len({root for *_, root in expected}) < 120
    assert_rows_equal(
        find_duplicate_groups(frame(numbered(texts)), similarity, block_load), expected
    )


def test_links_pair_at_threshold_but_not_below(frame):
    texts = [
        " ".join(f"{prefix}{n}" for n in range(count))
        for prefix, count in zip("aabb", (104, 84, 104, 83))
    ]
    assert_rows_equal(
        find_duplicate_groups(frame(numbered(texts))),
        [(0, 100, 0), (1, 80, 0), (2, 100, 2), (3, 79, 3)],
    )


def test_lsh_bands_and_pruning_stay_within_false_negative_bound():
    similarity = Similarity(miss=1e-4)
    prune_probability = sum(
        math.comb(batch * BATCH_SIZE, matches)
        * 0.8**matches
        * 0.2 ** (batch * BATCH_SIZE - matches)
        for batch, min_matches in enumerate(similarity.least_matches, 1)
        for matches in range(min_matches)
    )
    assert (
        1e-5
        < prune_probability + (1 - 0.8**similarity.band_rows) ** similarity.bands
        <= 1e-4
    )


def test_bayesian_pruning_drops_dissimilar_pairs_and_keeps_similar_pairs():
    rng = random.Random(2)
    similarity = Similarity(1, 80)
    original = [f"w{n}" for n in range(450)]
    variants = [
        apply_random_edits(rng, original, n_edits)
        for n_edits in [0] + [50] * 300 + [150] * 300
    ]
    signatures = (
        similarity.signatures(pa.array(map(" ".join, variants)))
        .field("signature")
        .to_pylist()
    )
    batched = np.frombuffer(b"".join(signatures), np.uint8).reshape(
        -1, BATCHES, BATCH_SIZE
    )
    assert similarity.survivors(batched, 0, np.arange(1, 601)).tolist() == list(
        range(1, 301)
    )


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the row count of every tile that is compared."""
    sizes, original_link = [], near_duplicates._link

    def link_spy(tiles, *args):
        sizes.extend(
            row["count"]
            for row in tiles.groupBy("circle", "low", "high").count().collect()
        )
        return original_link(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_link", link_spy)
    return sizes


def test_many_near_duplicates_near_misses_and_templated_texts_avoid_large_tiles_and_quadratic_work(
    frame, tile_sizes
):
    rng = random.Random(3)
    duplicate_base, near_miss_base, template = (words(rng, 200) for _ in range(3))
    texts = [apply_random_edits(rng, duplicate_base, 1) for _ in range(1000)] + [
        apply_random_edits(rng, near_miss_base, 9) for _ in range(1000)
    ]
    bodies = [words(rng, 40) for _ in range(500)]
    texts += [
        [*template, *body, suffix] for body in bodies for suffix in ("one", "other")
    ]
    groups = find_duplicate_groups(
        frame(numbered(map(" ".join, texts))), block_load=60_000
    )
    expected = (
        [0] * 1000
        + list(range(1000, 2000))
        + [doc_id // 2 * 2 for doc_id in range(2000, 3000)]
    )
    assert_rows_equal(groups.select("doc_id", "component_id"), enumerate(expected))
    assert max(tile_sizes) < 150
    assert sum(tile_sizes) < 10 * len(texts)


def test_handles_edge_case_duplicate_and_long_rows_with_conflicting_columns(frame):
    long_tokens = words(random.Random(4), 150_000)
    retained_rows = [
        *numbered(BLANK_TEXTS * 2),
        document(7, "same text", None),
        document(20, " ".join(long_tokens)),
    ]
    retained_rows += [document(None, "same text")] * 2
    dropped_rows = [
        retained_rows[6],
        document(7, "other text"),
        document(8, "Other  text"),
        document(21, " ".join(long_tokens[9:])),
    ]
    docs = frame(retained_rows + dropped_rows).withColumns(
        dict.fromkeys(("component_id", "row", "rank", "count"), lit(0))
    )
    groups = find_duplicate_groups(docs)
    assert_rows_equal(
        groups.drop("n_shingles"),
        [
            *zip(range(6), range(6)),
            *[(7, 7)] * 3,
            (8, 7),
            (20, 20),
            (21, 20),
            *[(None, None)] * 2,
        ],
    )
    assert_rows_equal(
        drop_duplicates(docs, groups), [(*row, 0, 0, 0, 0) for row in retained_rows]
    )
