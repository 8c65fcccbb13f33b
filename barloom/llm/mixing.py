"""Mix sources to target weights using systematic sampling.

Within each source, the cumulative sum of expected copies is shifted by a single random offset, and a document is
sampled once for every integer in its interval. Each document's copy count is therefore its expected count, rounded
up or down. Documents are sorted by size so that rounding errors cancel: a source's sampled word count differs from
its target by less than the length of its longest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from barloom.llm.corpus import WHITESPACE_WORD_PATTERN, one_based_indices, text_or_empty
from barloom.operators.joins import join_summary
from barloom.operators.ordering import number_rows
from barloom.session import checkpoint_dataframe, get_shuffle_partitions


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a mix that allocates ``budget`` times the corpus word count across sources by weight.

    ``weights`` maps sources to weights, defaulting to 0; a list is assigned round-robin to the sources in code
    point order, nulls last. Each target is capped at ``most_copies`` times the source size, and the excess is
    redistributed to the other sources. The same ``seed`` gives the same mix regardless of input partitioning.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    most_copies: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(
                (
                    self.weights.values()
                    if isinstance(self.weights, Mapping)
                    else self.weights
                ),
                default=-1,
            )
            < 0
        ):
            raise ValueError("Give at least one weight, and none below 0.")


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies`` per input row.

    Null is treated as its own source. Null or empty text has size 0 and is sampled normally, but a source with no
    words gets no copies. Duplicate rows count as separate documents; rows tie only if id and text are equal, in
    which case either may get the extra copy. Other columns are ignored, and no text is shuffled.
    """
    plan_df = _plan_copies(docs, struct("doc_id", "source"), config)
    return plan_df.select("row.*", "size", "source_size", "target", "copies")


def build_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix described by ``plan_mix``: one full row per copy, with a new one-based ``copy_no`` column."""
    plan_df = _plan_copies(docs.drop("copy_no"), struct("*"), config)
    return plan_df.select(
        "row.*", explode(one_based_indices(col("copies"))).alias("copy_no")
    )


def _plan_copies(docs: DataFrame, row: Column, config: MixConfig) -> DataFrame:
    sort_hash = shiftrightunsigned(xxhash64("doc_id", "text", lit(config.seed)), 1)
    # Slices are ranges of the sort hash, so they spread a skewed size across tasks without changing the sort order.
    partition_keys = {
        "origin": struct("source"),
        "size": regexp_count(text_or_empty(), lit(WHITESPACE_WORD_PATTERN)).cast(
            "long"
        ),
        "slice": shiftright(
            shiftright(sort_hash, 32) * get_shuffle_partitions(docs.sparkSession), 31
        ),
    }
    partition_cols = [column.alias(name) for name, column in partition_keys.items()]
    keyed_df = docs.select(row.alias("row"), *partition_cols, sort_hash.alias("draw"))

    slices_df = checkpoint_dataframe(
        keyed_df.groupBy(*partition_keys).agg(count("*").alias("docs"))
    )
    sources_df = slices_df.groupBy("origin").agg(
        F.sum(col("size") * col("docs")).alias("source_size")
    )
    targets_df = _allocate_targets(
        checkpoint_dataframe(_with_source_weights(sources_df, config.weights)),
        config.budget,
        config.most_copies,
    )
    slice_offsets_df = join_summary(
        _compute_slice_offsets(slices_df), targets_df, ["origin"]
    )

    # Expected copies are constant within a source, so the cumulative sum is that value times the rank.
    rank = col("before") + row_number().over(
        Window.partitionBy(*partition_keys).orderBy("draw")
    )
    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0))
    offset = shiftrightunsigned(xxhash64("origin", lit(config.seed)), 11) / 2**53
    ranked_df = keyed_df.join(slice_offsets_df, list(partition_keys)).withColumn(
        "rank", rank
    )
    return ranked_df.withColumn(
        "copies", _systematic_sample_counts(expected_copies, col("rank"), offset)
    )


def _systematic_sample_counts(
    expected_copies: Column, rank: Column, offset: Column
) -> Column:
    """Compute copy counts, sampling only the fractional part so floating-point error cannot add an extra copy."""
    fraction = expected_copies - floor(expected_copies)
    return floor(expected_copies) + least(
        floor(fraction * rank + offset) - floor(fraction * (rank - 1) + offset), lit(1)
    )


def _with_source_weights(
    sources_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    source = col("origin.source")
    if isinstance(weights, Mapping):
        weights_by_source = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        lookup = map_from_arrays(
            lit(list(weights_by_source)), lit(list(weights_by_source.values()))
        ).cast("map<string, double>")
        weight = when(source.isNull(), float(weights.get(None, 0))).otherwise(
            try_element_at(lookup, source)
        )
        return sources_df.withColumn("weight", coalesce(weight, lit(0.0)))
    round_robin_weight = get(
        lit([float(weight) for weight in weights]),
        ((col("turn") - 1) % len(weights)).cast("int"),
    )
    return number_rows(sources_df, [], [source.asc_nulls_last()], "turn").withColumn(
        "weight", round_robin_weight
    )


def _allocate_targets(
    sources_df: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Allocate targets by water-filling: raise words per unit weight until uncapped sources absorb the remainder."""
    size = col("source_size")
    weight = col("weight")
    capacity = (size * max_copies).cast("double")
    words_per_weight = 0.0
    prev_capped_count = -1
    while True:
        is_capped = capacity <= words_per_weight * weight
        remaining_budget = budget * F.sum(size) - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        capped_count, next_words_per_weight = sources_df.agg(
            count_if(is_capped),
            try_divide(remaining_budget, F.sum(when(~is_capped, weight))),
        ).first()
        if capped_count <= prev_capped_count or next_words_per_weight is None:
            return sources_df.select(
                "origin",
                size,
                least(capacity, words_per_weight * weight).alias("target"),
            )
        words_per_weight = next_words_per_weight
        prev_capped_count = capped_count


def _compute_slice_offsets(slices_df: DataFrame) -> DataFrame:
    """Count the documents that precede each slice within its source.

    Both window partitions are bounded: one holds a source's distinct sizes, limited by the longest text, and the
    other holds the slices of a single size.
    """
    doc_count = col("docs")
    size_offset = (
        F.sum(doc_count).over(Window.partitionBy("origin").orderBy("size")) - doc_count
    )
    offset_within_size = (
        F.sum(doc_count).over(Window.partitionBy("origin", "size").orderBy("slice"))
        - doc_count
    )
    size_counts_df = slices_df.groupBy("origin", "size").agg(
        F.sum(doc_count).alias("docs")
    )
    joined_df = slices_df.join(
        size_counts_df.select("origin", "size", size_offset.alias("smaller")),
        ["origin", "size"],
    )
    return joined_df.select(
        "origin", "size", "slice", (col("smaller") + offset_within_size).alias("before")
    )
