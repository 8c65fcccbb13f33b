"""Benchmark contamination detection with a prefix-filtered set similarity join, using only DataFrame operations.

A benchmark window is a set of word shingles with their offsets. A document span that contains a given fraction
of them must contain one of the window's rarest shingles, its prefix (Chaudhuri et al., "A Primitive Operator for
Similarity Joins in Data Cleaning", 2006). Only prefixes are joined, which avoids shuffling common phrases.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from barloom.llm.corpus import (
    count_normalised_words,
    extract_normalised_words,
    let,
    one_based_indices,
    text_or_empty,
)
from barloom.llm.sieve import Sieve, anti_join_keys
from barloom.operators.joins import join_summary
from barloom.session import checkpoint_dataframe


def find_contaminated_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shingle: int = 3,
    percent: int = 100,
) -> DataFrame:
    """Find every document span that matches a window of a benchmark item (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item, or the entire item if it is shorter. A document span of equal
    length matches if at least ``percent`` of the window's shingles appear at the same offsets; 100 requires identical
    words. The result has ``doc_id``, ``text_hash``, ``item_id`` and the word offsets ``start`` (zero-based) and
    ``end`` (exclusive). It is deduplicated, even if input rows or items repeat.

    Full texts are compared, ignoring ASCII case and punctuation. Texts that are null or have no words never match, on
    either side. Ids may be null or duplicated: ``text_hash`` distinguishes texts that share an id. Other columns are
    ignored.
    """
    if min(window, shingle) < 1 or not 0 < percent <= 100:
        raise ValueError(
            "window and shingle must be positive, and percent from 1 to 100."
        )
    benchmark_shingles = checkpoint_dataframe(
        _window_shingles(benchmark, window, shingle)
    )
    # Only items shorter than a shingle add a new width, so at most ``shingle`` widths are collected.
    widths = benchmark_shingles.agg(collect_set("width")).first()[0]
    doc_shingles = _document_shingles(docs, sorted(widths) or [shingle])
    prefixes = checkpoint_dataframe(
        _prefix_shingles(benchmark_shingles, doc_shingles, percent)
    )

    context_start = greatest(col("at") - window + 1, lit(0))
    candidates = Sieve.of(prefixes, col("token")).passed(doc_shingles, col("token"))
    candidates = candidates.withColumns(
        {
            "n_words": size("words"),
            "first": context_start,
            "context": F.slice("words", context_start + 1, 2 * window - 1),
        }
    ).drop("words", "width")

    length = size("window")
    start = col("at") - col("offset")
    in_bounds = (length <= col("n_words")) & start.between(0, col("n_words") - length)
    overlap = let(
        F.slice("context", start - col("first") + 1, length), _count_shared_shingles
    )
    return (
        candidates.join(prefixes, "token")
        .filter(when(in_bounds, overlap >= col("needed")))
        .select(
            "doc_id",
            "text_hash",
            "item_id",
            start.alias("start"),
            (start + length).alias("end"),
        )
        .distinct()
    )


def _window_shingles(benchmark: DataFrame, window: int, shingle: int) -> DataFrame:
    """Return one row per item, distinct window and shingle, with the shingle's hash in ``token``."""

    def build_windows(words: Column) -> Column:
        window_count = least(size(words), greatest(size(words) - window + 1, lit(1)))
        return transform(
            one_based_indices(window_count), lambda start: F.slice(words, start, window)
        )

    shingle_hashes = transform(
        _shingle_starts(),
        lambda start: xxhash64(F.slice("window", start, col("width"))),
    )
    return (
        benchmark.select(
            "item_id",
            explode(
                let(extract_normalised_words(text_or_empty()), build_windows)
            ).alias("window"),
        )
        .distinct()
        .withColumn("width", least(size("window"), lit(shingle)))
        .select("*", posexplode(shingle_hashes).alias("offset", "token"))
    )


def _shingle_starts() -> Column:
    return one_based_indices(size("window") - col("width") + 1)


def _document_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per word position and shingle width. Codegen passes ``words`` by reference, avoiding copies."""
    position, width = col("at"), col("width")
    # xxhash64 skips nulls and hashes arrays element by element, so this equals the hash of the slice.
    shingle_hash = xxhash64(
        *(when(width > i, get("words", position + i)) for i in range(max(widths)))
    )
    words = explode(array(extract_normalised_words(text_or_empty()))).alias("words")
    return (
        docs.select("doc_id", xxhash64("text").alias("text_hash"), words)
        .select("*", explode(lit(widths)).alias("width"))
        .filter(size("words") >= width)
        .select("*", explode(sequence(lit(0), size("words") - width)).alias("at"))
        .withColumn("token", shingle_hash)
    )


def _prefix_shingles(
    shingles: DataFrame, doc_shingles: DataFrame, percent: int
) -> DataFrame:
    """Select each window's rarest shingles (allowed mismatches plus one), then drop any absent from the corpus."""
    counts = (
        Sieve.of(shingles, col("token"))
        .passed(doc_shingles, col("token"))
        .groupBy("token")
        .count()
    )
    by_rarity = sort_array(
        collect_list(
            struct(coalesce("count", lit(0)).alias("count"), "offset", "token")
        )
    )
    return (
        join_summary(shingles, counts, ["token"], "left")
        .groupBy("item_id", "window", "width")
        .agg(by_rarity.alias("ranked"))
        .withColumn("needed", ceil(size("ranked") * percent / 100).cast("int"))
        .select("*", inline(F.slice("ranked", 1, size("ranked") - col("needed") + 1)))
        .filter(col("count") > 0)
        .drop("ranked", "count")
    )


def _count_shared_shingles(stretch: Column) -> Column:
    def matches_at(start: Column) -> Column:
        return F.slice(stretch, start, col("width")) == F.slice(
            "window", start, col("width")
        )

    return size(F.filter(_shingle_starts(), matches_at))


def _text_key(text_hash: Column) -> Column:
    """Build a null-safe join key from ``doc_id`` and the text hash. Structs compare equal even when the id is null."""
    return struct("doc_id", text_hash.alias("text_hash"))


def build_contamination_report(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` (words covered by any passage) and sorted ``item_ids`` per input row.

    Items with a null id count toward ``n_hit`` but are omitted from ``item_ids``.
    """
    spans = collect_set(struct("start", "end"))
    positions = array_distinct(
        flatten(transform(spans, lambda span: sequence(span["start"], span["end"] - 1)))
    )
    match_stats = passages.groupBy(_text_key(col("text_hash")).alias("key")).agg(
        size(positions).alias("n_hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    word_counts = docs.select(
        _text_key(xxhash64("text")).alias("key"),
        count_normalised_words(text_or_empty()).alias("n_words"),
    )
    return join_summary(word_counts, match_stats, ["key"], "left").select(
        "key.doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).cast("long").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Drop documents that contain any of the passages, preserving all columns."""
    contaminated_keys = checkpoint_dataframe(
        passages.select(_text_key(col("text_hash"))).distinct()
    )
    return anti_join_keys(docs, _text_key(xxhash64("text")), contaminated_keys)
