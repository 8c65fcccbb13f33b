"""Near-duplicate detection using MinHash LSH candidates, Bayesian pruning and exact shingle-set verification.

Documents with identical shingle sets are first deduplicated to one representative. LSH buckets with the same minimum
document ID are then merged into a candidate group (the ``circle`` column), so a cluster of near duplicates is
compared a few times rather than once per band. Oversized buckets, such as those caused by a shared template, are
first pruned using exact bounds. Candidate groups are compared in tiles (block pairs) of bounded size. Each tile
skips pairs that are already connected and returns a spanning forest instead of emitting every matching pair.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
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
    count,
    count_if,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    max_by,
    md5,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from barloom.llm.corpus import append_struct_fields, text_or_empty
from barloom.llm.minhash import (
    BATCH_SIZE,
    BATCHES,
    SIGNATURE_SCHEMA,
    SKETCH_SCHEMA,
    Similarity,
)
from barloom.llm.ragged import map_text_chunks
from barloom.llm.sieve import Sieve, semi_join_keys, anti_join_keys
from barloom.operators.components import connected_components
from barloom.operators.joins import join_summary
from barloom.session import checkpoint_dataframe, register_pickle_by_value

register_pickle_by_value(__name__)

# Fixed load per document, on top of its shingle count. Bounds the number of documents, and thus pairs, per block.
_DOCUMENT_OVERHEAD = 1_000


def find_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity(), block_load: int = 600_000
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum ID in its connected component) per input row.

    The full text is tokenized on ASCII whitespace, with A-Z lowercased. Null texts and texts without words have no
    shingles and match nothing. Rows with the same ID count as one document, which can match through any of its texts.
    Rows with a null ID match nothing and get a null component. Other columns are ignored.

    ``block_load`` is the approximate number of shingles per block; each task holds two blocks. It does not affect
    the result.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    sketches = checkpoint_dataframe(
        append_struct_fields(
            texts, map_text_chunks(similarity.sketches, col("text"), SKETCH_SCHEMA)
        ).drop("text")
    )
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    representative_ids = valid_sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first")
    )
    with_representative = join_summary(
        valid_sketches, representative_ids, ["fingerprint"]
    )

    members = checkpoint_dataframe(
        _build_candidate_groups(
            with_representative.filter("doc_id = first"), block_load
        )
    )
    member_texts = _get_member_texts(members, texts).distinct()
    candidates = checkpoint_dataframe(
        append_struct_fields(
            member_texts,
            map_text_chunks(similarity.signatures, col("text"), SIGNATURE_SCHEMA),
        )
    )

    if not members.filter("crowded").isEmpty():
        split_members = _split_oversized_groups(
            members.filter("crowded"), candidates, similarity, block_load
        )
        members = members.filter("NOT crowded").unionByName(
            split_members, allowMissingColumns=True
        )
    members = checkpoint_dataframe(_with_blocks(members, block_load))

    edges = _link(_tiles_within_blocks(members), candidates, similarity)
    roots = connected_components(
        edges.union(with_representative.select("doc_id", "first"))
    )
    groups = _relabel_to_roots(sketches.withColumn("label", col("doc_id")), roots)
    if not (multi_block_members := members.filter("blocks > 1")).isEmpty():
        tiles = _tiles_across_blocks(
            _relabel_to_roots(multi_block_members, roots), block_load
        )
        groups = _relabel_to_roots(
            groups,
            connected_components(
                _link(
                    tiles,
                    _get_member_texts(multi_block_members, candidates),
                    similarity,
                )
            ),
        )
    return groups.select("doc_id", "n_shingles", col("label").alias("component_id"))


def drop_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the row with the lowest ID in each duplicate group, breaking ties by the greatest text.

    All columns are preserved. Rows with a null ID are always kept.
    """
    row_counts = groups.groupBy("doc_id", "component_id").count()
    duplicates = checkpoint_dataframe(
        row_counts.filter("doc_id != component_id OR count > 1")
    )
    join_key = col("doc_id").cast("long")
    tied_docs = semi_join_keys(
        docs, join_key, duplicates.filter("doc_id = component_id").select("doc_id")
    )
    row = struct("*")
    ranked = tied_docs.select(
        "doc_id", row.alias("row"), struct("text", md5(to_json(row))).alias("rank")
    )
    deduplicated = (
        ranked.groupBy("doc_id").agg(max_by("row", "rank").alias("row")).select("row.*")
    )
    return anti_join_keys(docs, join_key, duplicates.select("doc_id")).union(
        deduplicated
    )


def _get_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    return semi_join_keys(texts, col("doc_id"), members.select("doc_id"))


def _relabel_to_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each row's ``label`` (the lowest ID it is known to be connected to) with that ID's component root."""
    with_roots = df.join(roots.toDF("label", "root"), "label", "left")
    return with_roots.withColumn("label", coalesce("root", "label")).drop("root")


def _estimate_load() -> Column:
    return col("n_shingles") + _DOCUMENT_OVERHEAD


def _build_candidate_groups(representatives: DataFrame, block_load: int) -> DataFrame:
    """Return one row per candidate group (``circle``) and member, with the ``bands`` that put it in the group.

    Oversized buckets are merged separately from the rest.
    """
    postings = representatives.select(
        "doc_id", "n_shingles", posexplode("buckets").alias("band", "bucket")
    )
    is_oversized = F.sum(_estimate_load()) > block_load
    buckets = postings.groupBy("bucket").agg(
        xxhash64(F.min("doc_id"), is_oversized).alias("circle"),
        is_oversized.alias("crowded"),
        count("*").alias("members"),
    )
    shared_buckets = checkpoint_dataframe(buckets.filter("members > 1").drop("members"))
    return (
        Sieve.of(shared_buckets, col("bucket"))
        .passed(postings, col("bucket"))
        .join(shared_buckets, "bucket")
        .groupBy("circle", "crowded", "doc_id", "n_shingles")
        .agg(collect_set("band").alias("bands"), lit(0).alias("n_rare"))
    )


def _split_oversized_groups(
    members: DataFrame, candidates: DataFrame, similarity: Similarity, block_load: int
) -> DataFrame:
    """Split oversized candidate groups using prefix filtering, without losing any matching pair.

    With shingles ordered by document frequency among the members, a matching pair's first shared shingle is in both
    prefixes. If that shingle is rare, the few documents containing it form a new group. If it is common, so are all
    of the pair's shared shingles, and only members that could match on common shingles alone stay in the original group.
    """
    texts = _get_member_texts(members, candidates)
    profiles = checkpoint_dataframe(
        _rarity_profiles(
            texts, similarity, most_holders=block_load // _DOCUMENT_OVERHEAD // 2
        )
    )
    size = col("n_shingles")
    percent = similarity.percent
    rare_groups = profiles.withColumns(
        {"circle": explode("circles"), "bands": lit(list(range(similarity.bands)))}
    )

    # Size of the largest shingle set that a text can match using only its common shingles.
    max_match_size = floor((size - col("n_rare")) * (100 + percent) / percent) - size
    eligible = members.drop("n_rare").join(
        profiles.filter(100 * max_match_size >= percent * size),
        ["doc_id", "n_shingles"],
    )
    size_bounds = eligible.groupBy("circle").agg(
        F.min(size).alias("smallest"), F.max(max_match_size).alias("farthest")
    )
    common_groups = join_summary(eligible, size_bounds, ["circle"]).filter(
        (max_match_size >= col("smallest")) & (size <= col("farthest"))
    )
    columns = ["circle", "doc_id", "n_shingles", "n_rare", "bands"]
    return rare_groups.select(columns).union(common_groups.select(columns))


def _rarity_profiles(
    texts: DataFrame, similarity: Similarity, most_holders: int
) -> DataFrame:
    """Return each text's ``n_rare`` and the candidate groups (``circles``) of the rare shingles in its prefix.

    Texts that share too few shingles to match any other are omitted.
    """
    shingle_sets = texts.select(
        "doc_id",
        map_text_chunks(similarity.shingle_lists, col("text"), "array<bigint>").alias(
            "set"
        ),
    )
    key_columns = [
        "doc_id",
        F.hash("set").alias("version"),
        F.size("set").cast("long").alias("n_shingles"),
    ]
    shingles = (
        shingle_sets.select(*key_columns, "set")
        .withColumn("shingle", explode_outer("set"))
        .drop("set")
    )
    doc_frequencies = shingles.groupBy("shingle").agg(
        count("*").alias("holders"), xxhash64(F.min("doc_id")).alias("circle")
    )

    is_rare = col("holders") <= most_holders
    size = col("n_shingles")
    rare_shingles = sort_array(
        collect_list(when(is_rare, struct("holders", "shingle", "circle")))
    )
    # Shingles unique to this text sort first in the prefix; this is the length that remains after them.
    prefix_length = (count("*") - ceil(size * similarity.percent / 100) + 1).cast("int")
    return (
        join_summary(shingles, doc_frequencies.filter("holders > 1"), ["shingle"])
        .groupBy("doc_id", "version", size)
        .agg(
            prefix_length.alias("prefix"),
            rare_shingles.alias("rare"),
            (size - count_if(~is_rare)).alias("n_rare"),
        )
        .filter("prefix > 0")
        .select(
            "doc_id",
            size,
            "n_rare",
            array_distinct(F.slice("rare.circle", 1, col("prefix"))).alias("circles"),
        )
    )


def _with_blocks(members: DataFrame, block_load: int) -> DataFrame:
    """Add each candidate group's number of ``blocks`` and its ``pivot``, the member with the fewest rare shingles."""
    pivot = F.min(struct("n_rare", "doc_id"))["doc_id"].alias("pivot")
    group_stats = members.groupBy("circle").agg(
        _block_count(F.sum(_estimate_load()), block_load, "blocks"), pivot
    )
    members = members.select(
        "circle", "doc_id", "n_shingles", "bands", col("doc_id").alias("label")
    )
    return join_summary(members, group_stats, ["circle"])


def _block_count(load: Column, block_load: int, output_col: str) -> Column:
    return ceil(load / block_load).alias(output_col)


def _assign_block(block_count_col: str) -> Column:
    return pmod(xxhash64("circle", "doc_id"), col(block_count_col))


def _tiles_within_blocks(members: DataFrame) -> DataFrame:
    """Build tiles that compare each block with itself, replicating the pivot to every block.

    Single-block groups need no other tiles.
    """
    all_blocks = sequence(lit(0), col("blocks") - 1)
    assigned_blocks = when(col("doc_id") == col("pivot"), all_blocks).otherwise(
        array(_assign_block("blocks"))
    )
    block_members = members.withColumn("block", explode(assigned_blocks))
    return block_members.withColumns({"low": col("block"), "high": col("block")})


def _tiles_across_blocks(members: DataFrame, block_load: int) -> DataFrame:
    """Build tiles for the pairs in multi-block groups that could still merge components.

    A group's largest known connected component (its ``core``) needs no internal comparisons. Only non-core members
    are compared with every block, so the cost for a large cluster of near duplicates is proportional to its size
    times its number of non-core members.
    """
    cores = (
        members.groupBy("circle", "label")
        .agg(F.sum(_estimate_load()).alias("load"))
        .groupBy("circle")
        .agg(
            F.max(struct("load", "label"))["label"].alias("core"),
            _block_count(F.max("load"), block_load, "core_blocks"),
            _block_count(F.sum("load") - F.max("load"), block_load, "stray_blocks"),
        )
        .filter("stray_blocks > 0")
    )
    in_core = col("label") == col("core")
    n_non_core_blocks = col("stray_blocks")
    n_compared_blocks = when(in_core, n_non_core_blocks).otherwise(
        n_non_core_blocks + col("core_blocks")
    )
    return (
        join_summary(members, cores, ["circle"])
        .withColumn(
            "block",
            when(in_core, n_non_core_blocks + _assign_block("core_blocks")).otherwise(
                _assign_block("stray_blocks")
            ),
        )
        .withColumn("other", explode(sequence(lit(0), n_compared_blocks - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
    )


def _link(tiles: DataFrame, candidates: DataFrame, similarity: Similarity) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "ascending"), ("doc_id", "ascending")])
        old_labels = tile["label"].to_numpy()
        new_labels = _merge_tile_labels(tile, similarity)
        return pa.table(
            {
                "node": old_labels[old_labels != new_labels],
                "root": new_labels[old_labels != new_labels],
            }
        )

    tile_rows = tiles.select(
        "circle", "low", "high", "block", "doc_id", "label", "bands"
    ).join(candidates, "doc_id")
    return tile_rows.groupBy("circle", "low", "high").applyInArrow(
        find_tile_edges, "node bigint, root bigint"
    )


def _merge_tile_labels(tile: pa.Table, similarity: Similarity) -> np.ndarray:
    """Return the lowest label connected to each row through verified matches within the tile."""
    n_rows = len(tile)
    labels = tile["label"].to_numpy().copy()
    blocks = tile["block"].to_numpy()
    buckets = pc.list_flatten(tile["buckets"]).to_numpy().reshape(n_rows, -1)
    signatures = np.frombuffer(
        b"".join(tile["signature"].to_pylist()), np.uint8
    ).reshape(n_rows, BATCHES, BATCH_SIZE)
    bands = tile["bands"].combine_chunks()
    band_in_group = np.zeros(buckets.shape, bool)
    band_in_group[
        pc.list_parent_indices(bands).to_numpy(), bands.flatten().to_numpy()
    ] = True

    second_block_start = int(np.searchsorted(blocks, blocks[-1]))
    shingle_sets = None
    for left in range(second_block_start or n_rows - 1):
        right_indices = np.arange(max(left + 1, second_block_start), n_rows)
        right_indices = right_indices[labels[right_indices] != labels[left]]
        # A pair that shares several buckets is compared only in the candidate group of the first shared bucket.
        bucket_matches = buckets[right_indices] == buckets[left]
        right_indices = right_indices[
            bucket_matches.any(axis=1)
            & band_in_group[left, bucket_matches.argmax(axis=1)]
        ]
        for right in similarity.survivors(signatures, left, right_indices):
            shingle_sets = shingle_sets or similarity.shingle_sets(
                tile["text"].combine_chunks()
            )
            if labels[left] != labels[right] and similarity.holds(
                shingle_sets[left], shingle_sets[right]
            ):
                low, high = sorted((labels[left], labels[right]))
                labels[labels == high] = low
    return labels
